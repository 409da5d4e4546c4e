"""DuckDB reference queries that define the expected results for the report tests."""

from reelmart.plans.expected_sql import (
    CREDITED_RENTALS,
    PAID_RENTALS,
    COMPLETE_RENTALS_WITH_OPTIONAL_PAYMENTS,
    is_holiday_sql,
    total,
    month_key_sql,
)

_DATED_PAID_FACTS = f"(SELECT *, rental_date::DATE AS d FROM {PAID_RENTALS} WHERE rental_date IS NOT NULL)"

STORE_TREND = f"""
    WITH daily AS (
        SELECT store_id, d AS rental_day, count(DISTINCT rental_id) AS rentals,
               {total("amount")} AS revenue
        FROM {_DATED_PAID_FACTS} GROUP BY ALL
    )
    SELECT a.*,
           {total("if(a.rental_day - b.rental_day < 7, b.revenue, 0)")} AS revenue_7d,
           {total("if(a.rental_day - b.rental_day < 28, b.revenue, 0)")} AS revenue_28d,
           {total("if(year(a.rental_day) = year(b.rental_day), b.revenue, 0)")} AS revenue_ytd
    FROM daily a
    JOIN daily b ON a.store_id = b.store_id AND a.rental_day - b.rental_day BETWEEN 0 AND 366
    GROUP BY ALL
"""

REVENUE_ROLLUP = f"""
    SELECT CASE WHEN month IS NOT NULL THEN 'month' WHEN quarter IS NOT NULL THEN 'quarter'
                WHEN year IS NOT NULL THEN 'year' WHEN store_id IS NOT NULL THEN 'store'
                ELSE 'total' END AS level,
           store_id, year, quarter, month, count(*) AS fact_rows, {total("amount")} AS revenue,
           count(DISTINCT customer_id) AS customers
    FROM (SELECT *, year(d)::INTEGER AS year, quarter(d)::INTEGER AS quarter,
                 month(d)::INTEGER AS month FROM {_DATED_PAID_FACTS})
    GROUP BY ROLLUP (store_id, year, quarter, month)
    HAVING count(*) > 0
"""

ISO_WEEKS = f"""
    WITH weekly AS (
        SELECT store_id, isoyear(d)::INTEGER AS iso_year, week(d)::INTEGER AS week_of_year,
               date_trunc('week', d)::DATE AS week_start, {total("amount")} AS revenue
        FROM {_DATED_PAID_FACTS} GROUP BY ALL
    )
    SELECT w.*, p.revenue AS previous_week_revenue, y.revenue AS last_year_revenue
    FROM weekly w
    LEFT JOIN weekly p ON p.store_id = w.store_id AND p.week_start = w.week_start - 7
    LEFT JOIN weekly y ON y.store_id = w.store_id AND y.iso_year = w.iso_year - 1
                      AND y.week_of_year = w.week_of_year
"""

DEMAND_BY_DAY_TYPE = f"""
    SELECT year(d)::INTEGER AS year,
           CASE WHEN {is_holiday_sql("d")} THEN 'holiday' WHEN isodow(d) >= 6 THEN 'weekend'
                ELSE 'weekday' END AS day_type,
           count(DISTINCT d) AS days, count(DISTINCT rental_id) AS rentals,
           {total("amount")} AS revenue, revenue::DOUBLE / days AS revenue_per_day
    FROM {_DATED_PAID_FACTS} WHERE year(d) >= 1986
    GROUP BY 1, 2
"""

ATTRIBUTION_MATRIX = f"""
    SELECT store_id AS credited_store_id, owner_store_id, count(*) AS fact_rows,
           {total("amount")} AS revenue,
           count(*) / sum(count(*)) OVER (PARTITION BY store_id) AS row_share
    FROM {PAID_RENTALS} GROUP BY store_id, owner_store_id
"""

REVENUE_BY_CITY_AND_RATING = f"""
    SELECT city, rating, count(*) AS payments, count(DISTINCT rental_id) AS rentals,
           {total("amount")} AS revenue
    FROM {PAID_RENTALS} JOIN film USING (film_id) JOIN store USING (store_id)
    GROUP BY city, rating
"""

TOP_FILMS = f"""
    SELECT year, category,
           (row_number() OVER (PARTITION BY year, category ORDER BY revenue DESC, film_id))::INTEGER
               AS position,
           film_id, title, rentals, revenue
    FROM (SELECT year(d)::INTEGER AS year, category, film_id, title,
                 count(DISTINCT rental_id) AS rentals, {total("amount")} AS revenue
          FROM {_DATED_PAID_FACTS} JOIN film USING (film_id) GROUP BY ALL)
    QUALIFY position <= 10
"""

FILM_PARETO = f"""
    SELECT film_id, position, revenue, so_far::DOUBLE / everything::DOUBLE AS cumulative_share,
           CASE WHEN so_far - revenue < 0.80 * everything THEN 'A'
                WHEN so_far - revenue < 0.95 * everything THEN 'B' ELSE 'C' END AS abc_class
    FROM (SELECT *, row_number() OVER w AS position, sum(revenue) OVER w AS so_far,
                 sum(revenue) OVER () AS everything
          FROM (SELECT film_id, {total("amount")} AS revenue FROM {PAID_RENTALS}
                WHERE film_id IS NOT NULL GROUP BY film_id HAVING revenue > 0)
          WINDOW w AS (ORDER BY revenue DESC, film_id))
"""

CATEGORY_RATING_CUBE = f"""
    SELECT grouping(category) = 1 AS all_categories, grouping(rating) = 1 AS all_ratings,
           category, rating, count(DISTINCT rental_id) AS rentals,
           count(*) FILTER (payment_id IS NULL) AS unpaid_rentals,
           count(DISTINCT customer_id) AS customers, {total("amount")} AS revenue
    FROM {COMPLETE_RENTALS_WITH_OPTIONAL_PAYMENTS} GROUP BY CUBE (category, rating) HAVING count(*) > 0
"""

FILM_PAIRS = """
    WITH lines AS (
        SELECT DISTINCT dense_rank() OVER (ORDER BY customer_id, staff_id, rental_date) AS checkout,
               film_id
        FROM rental JOIN inventory USING (inventory_id)
        WHERE customer_id IS NOT NULL AND staff_id IS NOT NULL AND rental_date IS NOT NULL
          AND film_id IS NOT NULL
    ), counted AS (SELECT *, count(*) OVER (PARTITION BY film_id) AS own FROM lines)
    SELECT a.film_id AS film_a, b.film_id AS film_b, count(*) AS checkouts,
           count(*) * (SELECT max(checkout) FROM lines) / (a.own * b.own) AS lift
    FROM counted a JOIN counted b ON a.checkout = b.checkout AND a.film_id < b.film_id
    GROUP BY a.film_id, b.film_id, a.own, b.own HAVING count(*) >= 2
"""

CUSTOMER_VALUE = f"""
    WITH facts AS {COMPLETE_RENTALS_WITH_OPTIONAL_PAYMENTS},
    favourite AS (
        SELECT customer_id, category FROM facts WHERE category IS NOT NULL GROUP BY 1, 2
        QUALIFY row_number() OVER (
            PARTITION BY customer_id ORDER BY count(DISTINCT rental_id) DESC, category) = 1
    )
    SELECT customer_id AS customer_key, count(DISTINCT rental_id) AS rentals,
           count(rental_id) FILTER (payment_id IS NULL) AS unpaid_rentals,
           {total("amount")} AS revenue, min(rental_date) AS first_rental,
           max(rental_date) AS last_rental, favourite.category AS top_category
    FROM rental_customer LEFT JOIN facts USING (customer_id) LEFT JOIN favourite USING (customer_id)
    GROUP BY customer_id, favourite.category
"""

RFM_SCORES = f"""
    SELECT *,
           (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER
               AS recency_score,
           (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INTEGER
               AS frequency_score,
           (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INTEGER AS spend_score
    FROM (SELECT customer_id, (DATE '2025-02-01' - max(d))::INTEGER AS recency_days,
                 count(DISTINCT rental_id) AS frequency, {total("amount")} AS spend
          FROM {_DATED_PAID_FACTS} WHERE customer_id IS NOT NULL AND d < DATE '2025-02-01'
          GROUP BY customer_id)
"""

COHORT_RETENTION = """
    WITH months AS (
        SELECT customer_id, date_trunc('month', rental_date)::DATE AS month FROM rental
        WHERE customer_id IS NOT NULL AND rental_date IS NOT NULL
    ), members AS (
        SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
        FROM (SELECT customer_id, min(month) AS cohort_month FROM months GROUP BY customer_id)
    )
    SELECT cohort_month, date_diff('month', cohort_month, month)::INTEGER AS months_since,
           count(DISTINCT customer_id) AS active_customers, cohort_size,
           active_customers / cohort_size AS retention
    FROM months JOIN members USING (customer_id)
    GROUP BY cohort_month, months_since, cohort_size
"""

RUNNING_SPEND = """
    SELECT payment_id, customer_id, payment_date, amount, row_number() OVER w AS payment_no,
           (sum(coalesce(amount, 0)) OVER w)::DECIMAL(18, 2) AS running_amount
    FROM payment WHERE customer_id IS NOT NULL AND payment_date IS NOT NULL
    WINDOW w AS (PARTITION BY customer_id ORDER BY payment_date, payment_id)
"""

UNPAID_AGING = f"""
    SELECT store_id,
           CASE WHEN age IS NULL THEN 'undated' WHEN age <= 30 THEN '0-30'
                WHEN age <= 90 THEN '31-90' WHEN age <= 365 THEN '91-365' ELSE 'over 365'
           END AS age_band,
           count(*) AS rentals, count(DISTINCT customer_id) AS customers,
           {total("rental_rate")} AS list_value
    FROM (SELECT *, DATE '2025-02-01' - rental_date::DATE AS age FROM {COMPLETE_RENTALS_WITH_OPTIONAL_PAYMENTS})
    WHERE payment_id IS NULL GROUP BY 1, 2
"""

PAYMENT_DELAYS = f"""
    SELECT store_id, count(*) AS payments,
           min(delay) FILTER (100 * place >= 50 * n) AS p50_seconds,
           min(delay) FILTER (100 * place >= 90 * n) AS p90_seconds,
           min(delay) FILTER (100 * place >= 99 * n) AS p99_seconds,
           count(*) FILTER (payment_date::DATE > d) AS later_day_payments
    FROM (SELECT *, date_diff('microsecond', rental_date, payment_date) // 1000000 AS delay,
                 row_number() OVER (PARTITION BY store_id ORDER BY delay) AS place,
                 count(*) OVER (PARTITION BY store_id) AS n
          FROM {_DATED_PAID_FACTS} WHERE payment_date IS NOT NULL)
    GROUP BY store_id
"""

LATE_RETURNS = f"""
    SELECT store_id, {month_key_sql("rental_date")} AS month_id, count(*) AS rentals,
           count(*) FILTER (return_date IS NULL) AS open_rentals,
           count(*) FILTER (late > 0) AS late_rentals,
           coalesce(sum(late) FILTER (late > 0), 0)::BIGINT AS late_days
    FROM (SELECT r.*, return_date::DATE - rental_date::DATE - rental_duration AS late
          FROM {CREDITED_RENTALS} r JOIN inventory USING (inventory_id) JOIN film USING (film_id)
          WHERE rental_date IS NOT NULL AND rental_duration IS NOT NULL)
    GROUP BY 1, 2
"""

IDLE_COPIES = """
    SELECT inventory_id, i.film_id, store_id, title, count(rental_date) AS rentals,
           max(rental_date) AS last_rental
    FROM inventory i LEFT JOIN rental USING (inventory_id) LEFT JOIN film f ON f.film_id = i.film_id
    GROUP BY ALL HAVING last_rental IS NULL OR last_rental < DATE '2024-02-01'
"""
