"""DuckDB reference queries that define the expected results for the data quality tests."""

from reelmart.plans.expected_sql import (
    CREDITED_RENTALS,
    PAID_RENTALS,
    RENTALS_WITH_INVENTORY,
    total,
    month_key_sql,
)

KEY_AUDIT = " UNION ALL ".join(
    f"""
    SELECT '{table}.{key}' AS link, count(*) AS row_count,
           count(*) FILTER (a.{key} IS NULL) AS null_rows,
           count(a.{key}) FILTER (b.{key} IS NULL) AS orphan_rows,
           count(DISTINCT a.{key}) FILTER (b.{key} IS NULL) AS orphan_keys
    FROM {table} a LEFT JOIN {parent_table} b ON a.{key} = b.{key}
    """
    for table, key, parent_table in [
        ("payment", "rental_id", "rental"),
        ("rental", "inventory_id", "inventory"),
        ("rental", "customer_id", "rental_customer"),
        ("rental", "staff_id", "staff"),
        ("inventory", "film_id", "film"),
        ("staff", "store_id", "store"),
    ]
)

COLUMN_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
           (SELECT coalesce(max(n), 0)
            FROM (SELECT count({column}) AS n FROM {table} GROUP BY {column})) AS top_count
    FROM {table}
    """
    for table, columns in {
        "rental": "rental_id rental_date inventory_id customer_id staff_id return_date",
        "payment": "payment_id rental_id customer_id staff_id amount payment_date",
    }.items()
    for column in columns.split()
)

VARIANT_DIFF = f"""
    SELECT coalesce({month_key_sql("rental_date")}, 0) AS month_id,
           count(*) FILTER (known AND paid) AS both_rows,
           count(*) FILTER (NOT known) AS paid_only_rows,
           count(*) FILTER (NOT paid) AS unpaid_only_rows,
           {total("if(known, amount, 0)")} AS both_amount,
           {total("if(known, 0, amount)")} AS paid_only_amount
    FROM (SELECT rental_date, amount, payment_id IS NOT NULL AS paid,
                 f.film_id IS NOT NULL AND c.customer_id IS NOT NULL AS known
          FROM {RENTALS_WITH_INVENTORY} t
          LEFT JOIN film f ON f.film_id = t.film_id
          LEFT JOIN rental_customer c ON c.customer_id = t.customer_id
          LEFT JOIN payment p ON p.rental_id = t.rental_id)
    WHERE known OR paid
    GROUP BY ALL
"""

PAYMENT_OUTCOMES = f"""
    SELECT coalesce({month_key_sql("payment_date")}, 0) AS month_id,
           CASE WHEN rental_id IS NULL THEN 'no_rental_id'
                WHEN rental_id NOT IN (SELECT rental_id FROM rental) THEN 'unknown_rental'
                WHEN rental_id NOT IN (SELECT rental_id FROM {RENTALS_WITH_INVENTORY}) THEN 'dropped_rental'
                ELSE 'loaded' END AS outcome,
           count(*) AS payments, {total("amount")} AS amount
    FROM payment
    GROUP BY 1, 2
"""

MISSING_MEMBERS = f"""
    SELECT 'customer' AS dimension, customer_id AS missing_key, count(*) AS fact_rows,
           {total("amount")} AS revenue
    FROM {PAID_RENTALS} ANTI JOIN rental_customer USING (customer_id) GROUP BY customer_id
    UNION ALL
    SELECT 'film', film_id, count(*), {total("amount")}
    FROM {PAID_RENTALS} ANTI JOIN film USING (film_id) GROUP BY film_id
"""

DUPLICATE_PAYMENTS = """
    SELECT payment_id, lag(payment_id) OVER w AS previous_payment_id, rental_id, amount,
           payment_date
    FROM payment
    WHERE rental_id IS NOT NULL AND payment_date IS NOT NULL AND amount > 0
    WINDOW w AS (PARTITION BY rental_id, amount ORDER BY payment_date, payment_id)
    QUALIFY payment_date <= lag(payment_date) OVER w + INTERVAL 120 SECOND
"""

OVERLAPPING_RENTALS = """
    SELECT rental_id, inventory_id, rental_date,
           max(return_date) OVER (PARTITION BY inventory_id ORDER BY rental_date, rental_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS out_until
    FROM rental
    WHERE inventory_id IS NOT NULL AND rental_date IS NOT NULL
    QUALIFY out_until > rental_date
"""

CALENDAR_GAPS = f"""
    SELECT store_id, lag(d) OVER w + 1 AS gap_start, d - 1 AS gap_end,
           (d - lag(d) OVER w - 1)::INTEGER AS gap_days
    FROM (SELECT DISTINCT store_id, rental_date::DATE AS d FROM {CREDITED_RENTALS} WHERE d IS NOT NULL)
    WINDOW w AS (PARTITION BY store_id ORDER BY d)
    QUALIFY gap_days > 0
"""

VOLUME_ANOMALIES = f"""
    WITH daily AS (
        SELECT store_id, rental_date::DATE AS rental_day, count(*) AS rentals
        FROM {CREDITED_RENTALS} WHERE rental_date IS NOT NULL GROUP BY ALL
    )
    SELECT a.store_id, a.rental_day, a.rentals, quantile_disc(b.rentals, 0.5) AS usual_rentals,
           2 * (sqrt(a.rentals) - sqrt(usual_rentals)) AS score
    FROM daily a
    JOIN daily b ON b.store_id = a.store_id AND dayname(b.rental_day) = dayname(a.rental_day)
                AND b.rental_day BETWEEN a.rental_day - 56 AND a.rental_day - 7
    GROUP BY 1, 2, 3 HAVING count(*) >= 4 AND abs(score) > 4
"""
