"""DuckDB reference queries that define the expected results for this package's tests."""

from reelmart.jobs.expected_sql import LATEST_CUSTOMERS
from reelmart.plans.expected_sql import calendar_sql, total

RENTAL_CALENDAR = calendar_sql("rental")

PAYMENT_MATCHES = """
    SELECT r.rental_id, payment_id, r.customer_id, rental_date, amount, payment_date,
           if(payment_id IS NULL, 'overdue', 'paid') AS status
    FROM rental r
    LEFT JOIN payment p ON p.rental_id = r.rental_id
        AND payment_date BETWEEN rental_date AND rental_date + INTERVAL 168 HOUR
    WHERE rental_date IS NOT NULL
"""

DAILY_REVENUE = f"""
    SELECT store_id, payment_date::DATE AS payment_day, count(*) AS payments,
           count(*) FILTER (amount < 0) AS refunds, {total("amount")} AS takings
    FROM payment JOIN staff USING (staff_id) JOIN store USING (store_id)
    WHERE payment_date IS NOT NULL
    GROUP BY ALL
"""

CURRENT_CUSTOMERS = f"SELECT * EXCLUDE (change_id) FROM ({LATEST_CUSTOMERS})"

DISTINCT_DELIVERIES = "SELECT DISTINCT * EXCLUDE (batch_no) FROM rental_export"
