"""DuckDB reference queries that define the expected results for this package's tests."""

from reelmart.plans.expected_sql import (
    CREDITED_RENTALS,
    FULL_NAME,
    KIOSK_DAY,
    PAID_RENTALS,
    COMPLETE_RENTALS_WITH_OPTIONAL_PAYMENTS,
    RENTALS_WITH_INVENTORY,
    CUSTOMER_VERSIONS,
    calendar_sql,
    total,
    date_key_sql,
)

CUSTOMER_DIMENSION = f"""
    SELECT * RENAME (customer_id AS customer_key), {FULL_NAME} AS full_name FROM rental_customer
"""

FILM_DIMENSION = "SELECT * RENAME (film_id AS film_key) FROM film"

STORE_DIMENSION = "SELECT * RENAME (store_id AS store_key) FROM store"

PAID_RENTAL_CALENDAR = calendar_sql(PAID_RENTALS)

CONTROL_TOTALS = f"""
    SELECT 'fact_rental' AS table_name, count(*) AS row_count, {total("amount")} AS total_amount
    FROM {PAID_RENTALS}
    UNION ALL SELECT 'fact_rental_sql', count(*), {total("amount")} FROM {COMPLETE_RENTALS_WITH_OPTIONAL_PAYMENTS}
    UNION ALL SELECT 'dim_customer', count(*), NULL FROM rental_customer
    UNION ALL SELECT 'dim_film', count(*), NULL FROM film
    UNION ALL SELECT 'dim_store', count(*), NULL FROM store
    UNION ALL SELECT 'dim_date', count(DISTINCT rental_date::DATE), NULL
    FROM (SELECT rental_date FROM {PAID_RENTALS} UNION SELECT rental_date FROM {COMPLETE_RENTALS_WITH_OPTIONAL_PAYMENTS})
"""

WIDE_RENTALS = f"""
    SELECT amount, {date_key_sql("rental_date")} AS date_id, year(rental_date)::INTEGER AS year,
           quarter(rental_date)::INTEGER AS quarter, dayname(rental_date) AS day_of_week,
           isodow(rental_date) >= 6 AS is_weekend, p.customer_id, full_name, active, p.film_id,
           title, category, rating, p.store_id, city
    FROM {PAID_RENTALS} p
    LEFT JOIN ({CUSTOMER_DIMENSION}) c ON customer_key = p.customer_id
    LEFT JOIN film f ON f.film_id = p.film_id
    LEFT JOIN store s ON s.store_id = p.store_id
"""

LATEST_CUSTOMERS = f"""
    SELECT * EXCLUDE (change_id) RENAME (customer_id AS customer_key), {FULL_NAME} AS full_name,
           change_id
    FROM {CUSTOMER_VERSIONS}
    QUALIFY row_number() OVER (
        PARTITION BY customer_id
        ORDER BY last_update DESC NULLS LAST, change_id DESC NULLS LAST) = 1
"""

CUSTOMER_HISTORY = f"""
    WITH settled AS (
        SELECT * FROM {CUSTOMER_VERSIONS}
        QUALIFY row_number() OVER (
            PARTITION BY customer_id, last_update ORDER BY change_id DESC NULLS LAST) = 1
    ), changes AS (
        SELECT * FROM settled
        WINDOW w AS (PARTITION BY customer_id ORDER BY last_update NULLS FIRST)
        QUALIFY row_number() OVER w = 1
             OR lag(store_id) OVER w IS DISTINCT FROM store_id
             OR lag(email) OVER w IS DISTINCT FROM email
             OR lag(active) OVER w IS DISTINCT FROM active
    )
    SELECT customer_id AS customer_key, (row_number() OVER w)::INTEGER AS version_no, store_id,
           email, active, last_update AS valid_from, lead(last_update) OVER w AS valid_to,
           lead(customer_id) OVER w IS NULL AS is_current
    FROM changes
    WINDOW w AS (PARTITION BY customer_id ORDER BY last_update NULLS FIRST)
"""

REPLAYED_RENTALS = f"""
    WITH held AS (
        SELECT rental_id, customer_id,
               customer_id IN (SELECT customer_id FROM customer_update) AS known
        FROM {RENTALS_WITH_INVENTORY} JOIN film USING (film_id)
        WHERE customer_id IS NOT NULL
          AND customer_id NOT IN (SELECT customer_id FROM rental_customer)
    )
    SELECT rental_id, held.customer_id, if(known, 'loaded', 'waiting') AS status,
           count(*) FILTER (known) AS fact_rows, {total("if(known, amount, 0)")} AS revenue
    FROM held LEFT JOIN payment USING (rental_id)
    GROUP BY rental_id, held.customer_id, known
"""

REJECTED_RENTALS = f"""
    SELECT r.rental_id, r.rental_date,
           CASE WHEN i.inventory_id IS NULL THEN 'inventory' WHEN st.staff_id IS NULL THEN 'staff'
                WHEN s.store_id IS NULL THEN 'store' WHEN p.rental_id IS NULL THEN 'payment'
           END AS paid_fact_reason,
           CASE WHEN i.inventory_id IS NULL THEN 'inventory' WHEN f.film_id IS NULL THEN 'film'
                WHEN c.customer_id IS NULL THEN 'customer' WHEN st.staff_id IS NULL THEN 'staff'
                WHEN s.store_id IS NULL THEN 'store'
           END AS all_fact_reason,
           coalesce(p.amount, 0)::DECIMAL(18, 2) AS paid_amount
    FROM rental r
    LEFT JOIN inventory i ON i.inventory_id = r.inventory_id
    LEFT JOIN film f ON f.film_id = i.film_id
    LEFT JOIN rental_customer c ON c.customer_id = r.customer_id
    LEFT JOIN staff st ON st.staff_id = r.staff_id
    LEFT JOIN store s ON s.store_id = st.store_id
    LEFT JOIN (SELECT rental_id, {total("amount")} AS amount FROM payment GROUP BY rental_id) p
        ON p.rental_id = r.rental_id
    WHERE paid_fact_reason IS NOT NULL OR all_fact_reason IS NOT NULL
"""

COPIES_OUT = f"""
    SELECT d.store_id, snapshot_day, count(rental_id) AS copies_out
    FROM (SELECT store_id, unnest(generate_series(
              DATE '2020-12-01', DATE '2025-01-31', INTERVAL 1 DAY))::DATE AS snapshot_day
          FROM store) d
    LEFT JOIN {CREDITED_RENTALS} r
        ON r.store_id = d.store_id AND rental_date::DATE <= snapshot_day
        AND coalesce(return_date::DATE, DATE '9999-12-31') > snapshot_day
    GROUP BY d.store_id, snapshot_day
"""

RENTAL_LIFECYCLE = f"""
    SELECT rental_id, customer_id, film_id, store_id, {date_key_sql("rental_date")} AS rented_date_id,
           {date_key_sql("rental_date::DATE + rental_duration")} AS due_date_id,
           {date_key_sql("return_date")} AS returned_date_id,
           min({date_key_sql("payment_date")}) AS first_paid_date_id,
           max({date_key_sql("payment_date")}) AS last_paid_date_id,
           (return_date::DATE - rental_date::DATE)::INTEGER AS days_out,
           count(payment_id) AS payments, {total("amount")} AS paid_amount,
           (coalesce(any_value(rental_rate), 0) - paid_amount)::DECIMAL(18, 2) AS balance
    FROM {COMPLETE_RENTALS_WITH_OPTIONAL_PAYMENTS} GROUP BY 1, 2, 3, 4, 5, 6, 7, 10
"""

VALIDATED_DELIVERIES = f"""
    SELECT e.*, {KIOSK_DAY} AS rental_day,
           CASE WHEN rental_id IS NULL THEN 'missing_id' WHEN rental_day IS NULL THEN 'bad_date'
                WHEN amount IS NULL OR NOT isfinite(amount) THEN 'bad_amount'
                WHEN c.customer_id IS NULL THEN 'unknown_customer'
                WHEN f.film_id IS NULL THEN 'unknown_film'
           END AS reject_reason
    FROM rental_export e
    LEFT JOIN rental_customer c ON c.customer_id = e.customer_id
    LEFT JOIN film f ON f.film_id = e.film_id
"""

ALL_RENTALS = "SELECT * FROM rental"

ALL_COPIES = "SELECT * FROM inventory"

TAGGED_PAYMENTS = "SELECT *, 'static' AS partition_date FROM payment"

FACTS_BY_FIRST_CONDITION_MET = f"""
    SELECT amount, rental_date, {date_key_sql("rental_date")} AS date_id, customer_id, film_id,
           store_id, 'static' AS partition_date,
           CASE WHEN year(payment_date) = 2024 THEN 1 WHEN amount >= 3 THEN 2 ELSE 3 END AS load_no
    FROM {PAID_RENTALS}
"""

FACTS_AFTER_ERASURE = f"""
    SELECT amount, rental_date, {date_key_sql("rental_date")} AS date_id,
           if(c.customer_id IS NOT NULL AND s.customer_id IS NULL, NULL, p.customer_id)
               AS customer_id,
           film_id, p.store_id, 'static' AS partition_date,
           c.customer_id IS NOT NULL AND s.customer_id IS NOT NULL AS in_dimension
    FROM {PAID_RENTALS} p
    LEFT JOIN rental_customer c ON c.customer_id = p.customer_id
    LEFT JOIN customer_snapshot s ON s.customer_id = p.customer_id
"""

TOTALS_OF_CONDITIONAL_LOADS = f"""
    SELECT version, count(load_no) AS row_count, {total("amount")} AS total_amount
    FROM range(1, 5) AS runs(version)
    LEFT JOIN ({FACTS_BY_FIRST_CONDITION_MET}) ON load_no = version
    GROUP BY version
"""

PAYMENTS_OF_OLDEST_OPEN_RENTALS = """
    SELECT * FROM payment WHERE rental_id IN (
        SELECT rental_id FROM rental WHERE return_date IS NULL AND rental_date IS NOT NULL
        ORDER BY rental_date, rental_id LIMIT 100)
"""

HISTORY_OF_DECEMBER_CUSTOMERS = f"""
    SELECT customer_id, min(rental_date) AS first_rental, count(*) AS fact_rows,
           {total("amount")} AS revenue, {total("if(in_month, amount, NULL)")} AS revenue_in_month
    FROM (SELECT *, strftime(rental_date, '%Y-%m') = '2024-12' AS in_month FROM {PAID_RENTALS})
    WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING bool_or(in_month)
"""
