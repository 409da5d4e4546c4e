"""DuckDB reference SQL that defines the expected results of this package's queries in tests.

The upper-case fragments at the top are shared with the other packages.
"""


def date_key_sql(date_expr: str) -> str:
    return f"CAST(strftime({date_expr}, '%Y%m%d') AS INTEGER)"


def month_key_sql(date_expr: str) -> str:
    return f"CAST(strftime({date_expr}, '%Y%m') AS INTEGER)"


def total(amount_expr: str) -> str:
    return f"CAST(coalesce(sum({amount_expr}), 0) AS DECIMAL(18, 2))"


def is_holiday_sql(day: str) -> str:
    def is_fixed_holiday(date_expr: str) -> str:
        return f"""(strftime({date_expr}, '%m-%d') IN ('01-01', '07-04', '11-11', '12-25')
                    OR strftime({date_expr}, '%m-%d') = '06-19' AND year({date_expr}) >= 2021)"""

    weekday_ordinal = f"(day({day}) + 6) // 7"
    return f"""CASE WHEN year({day}) >= 1986 THEN
        {is_fixed_holiday(day)}
        OR dayname({day}) = 'Friday' AND {is_fixed_holiday(f"{day} + 1")}
        OR dayname({day}) = 'Monday' AND {is_fixed_holiday(f"{day} - 1")}
        OR dayname({day}) = 'Monday' AND (month({day}), {weekday_ordinal}) IN ((1, 3), (2, 3), (9, 1), (10, 2))
        OR dayname({day}) = 'Monday' AND month({day}) = 5 AND month({day} + 7) = 6
        OR dayname({day}) = 'Thursday' AND month({day}) = 11 AND {weekday_ordinal} = 4 END"""


def calendar_sql(relation: str) -> str:
    return f"""
        SELECT d AS rental_date, {date_key_sql("d")} AS date_id, day(d)::INTEGER AS day,
               month(d)::INTEGER AS month, year(d)::INTEGER AS year, dayname(d) AS day_of_week,
               week(d)::INTEGER AS week_of_year, quarter(d)::INTEGER AS quarter,
               isodow(d) >= 6 AS is_weekend, {is_holiday_sql("d")} AS is_holiday
        FROM (SELECT DISTINCT rental_date::DATE AS d FROM {relation} WHERE rental_date IS NOT NULL)
    """


def _select_per_rental(expression: str) -> str:
    return f"SELECT rental_id, rental_date, {expression} FROM rental"


CREDITED_RENTALS = """(
    SELECT r.*, s.store_id FROM rental r
    JOIN staff s ON s.staff_id = r.staff_id JOIN store ON store.store_id = s.store_id)"""

RENTALS_WITH_INVENTORY = f"""(
    SELECT c.*, i.film_id, i.store_id AS owner_store_id
    FROM {CREDITED_RENTALS} c JOIN inventory i USING (inventory_id))"""

PAID_RENTALS = f"""(
    SELECT t.*, p.payment_id, p.amount, p.payment_date
    FROM {RENTALS_WITH_INVENTORY} t JOIN payment p USING (rental_id))"""

COMPLETE_RENTALS = f"""(
    SELECT t.*, f.category, f.rating, f.rental_duration, f.rental_rate FROM {RENTALS_WITH_INVENTORY} t
    JOIN film f USING (film_id) JOIN rental_customer USING (customer_id))"""

COMPLETE_RENTALS_WITH_OPTIONAL_PAYMENTS = f"""(
    SELECT c.*, p.payment_id, p.amount, p.payment_date
    FROM {COMPLETE_RENTALS} c LEFT JOIN payment p USING (rental_id))"""

CUSTOMER_VERSIONS = """(
    SELECT *, NULL::BIGINT AS change_id FROM rental_customer
    UNION ALL BY NAME SELECT DISTINCT * FROM customer_update)"""

FULL_NAME = "concat_ws(' ', first_name, last_name)"

KIOSK_DAY = """CASE WHEN regexp_full_match(
        trim(rental_date, ' '), '\\d{4}-\\d\\d-\\d\\d([ T]([01]\\d|2[0-3]):[0-5]\\d:[0-5]\\d)?')
    AND NOT starts_with(trim(rental_date, ' '), '0000')
    THEN try_cast(left(trim(rental_date, ' '), 10) AS DATE) END"""

PAID_FACTS = f"""
    SELECT amount, rental_date, {date_key_sql("rental_date")} AS date_id, customer_id, film_id,
           store_id, 'static' AS partition_date
    FROM {PAID_RENTALS}
"""

ALL_RENTAL_FACTS = f"""
    SELECT rental_id, rental_date, {date_key_sql("rental_date")} AS date_id, customer_id, film_id,
           store_id, amount, payment_date, 'static' AS partition_date
    FROM {COMPLETE_RENTALS_WITH_OPTIONAL_PAYMENTS}
"""

RENTAL_DAYS = """
    SELECT DISTINCT rental_date::DATE AS rental_date FROM rental WHERE rental_date IS NOT NULL
"""

RENTAL_DATE_SPINE = """
    SELECT unnest(generate_series(
        min(rental_date)::DATE, max(rental_date)::DATE, INTERVAL 1 DAY))::DATE AS date
    FROM rental
"""

GAPLESS_CALENDAR = f"""
    SELECT {date_key_sql("date")} AS date_key, date, year(date)::INTEGER AS year,
           month(date)::INTEGER AS month, day(date)::INTEGER AS day,
           (isodow(date) - 1)::INTEGER AS weekday
    FROM ({RENTAL_DATE_SPINE})
"""

DISTRICT_CALENDAR = f"""
    SELECT s.district, {date_key_sql("rental_date")} AS date_id, rental_date,
           isodow(rental_date) >= 6 AS is_weekend, count(h.district) > 0 AS is_holiday,
           min(holiday_name) AS holiday_name
    FROM (SELECT DISTINCT district FROM store WHERE district IS NOT NULL) s
    JOIN ({RENTAL_DAYS}) d ON true
    LEFT JOIN local_holiday h ON h.district = s.district AND holiday_date = rental_date
    GROUP BY s.district, rental_date
"""

RENTALS_WITH_CUSTOMER_STATE = f"""
    SELECT r.rental_id, r.customer_id, r.rental_date, v.store_id AS home_store_id, v.active,
           v.last_update AS version_time
    FROM rental r
    LEFT JOIN {CUSTOMER_VERSIONS} v ON v.customer_id = r.customer_id AND v.last_update <= r.rental_date
    QUALIFY row_number() OVER (
        PARTITION BY r.rental_id ORDER BY v.last_update DESC, v.change_id DESC NULLS LAST) = 1
"""

CUSTOMERS_WITH_INFERRED = f"""
    SELECT * RENAME (customer_id AS customer_key), {FULL_NAME} AS full_name, false AS is_inferred
    FROM rental_customer
    UNION ALL BY NAME
    SELECT DISTINCT customer_id AS customer_key, true AS is_inferred
    FROM {PAID_RENTALS} ANTI JOIN rental_customer USING (customer_id) WHERE customer_id IS NOT NULL
"""

_CHANGED_COLUMNS = ", ".join(
    f"if(o.{name} IS DISTINCT FROM n.{name}, '{name}', NULL)"
    for name in "store_id first_name last_name email phone active create_date last_update".split()
)

CUSTOMER_CHANGES = f"""
    SELECT n.customer_id, if(o.customer_id IS NULL, 'insert', 'update') AS change,
           if(change = 'update', concat_ws(',', {_CHANGED_COLUMNS}), NULL) AS changed_columns,
           n.* EXCLUDE (customer_id)
    FROM customer_snapshot n LEFT JOIN rental_customer o ON o.customer_id = n.customer_id
    WHERE changed_columns IS DISTINCT FROM ''
    UNION ALL
    SELECT customer_id, 'delete', NULL, * EXCLUDE (customer_id)
    FROM rental_customer ANTI JOIN customer_snapshot USING (customer_id)
"""

KIOSK_FACTS = f"""
    SELECT *, {date_key_sql(KIOSK_DAY)} AS date_id, 'static' AS partition_date FROM rental_export
"""

COMBINED_REVENUE = f"""
    SELECT 'shop' AS origin, date_id, customer_id, film_id, store_id, amount::DOUBLE AS amount,
           NULL::INTEGER AS batch_no
    FROM ({PAID_FACTS})
    UNION ALL
    SELECT 'kiosk', date_id, customer_id, film_id, NULL, amount, batch_no FROM ({KIOSK_FACTS})
"""

KIOSK_TOTALS = f"""
    SELECT count(*) AS row_count, count(usable) AS amount_count, {total("usable")} AS total_amount
    FROM (SELECT CASE WHEN isfinite(amount) AND abs(amount) < 1e9
                 THEN round(amount::VARCHAR::DECIMAL(38, 24), 2) END AS usable
          FROM rental_export)
"""

EARLIEST_RENTAL = f"""
    SELECT *, {date_key_sql("rental_date")} AS date_id FROM rental
    WHERE rental_date IS NOT NULL ORDER BY rental_date, rental_id LIMIT 1
"""

SELECTED_MEMBERS = """
    SELECT 'customer' AS dimension, customer_id AS member_key, email AS label
    FROM rental_customer WHERE active
    UNION ALL SELECT 'film', film_id, title FROM film WHERE category = 'Sci-Fi'
    UNION ALL SELECT 'store', store_id, address FROM store WHERE city = 'Quillmarrow'
"""

STAFF_WITH_KEYS = (
    "SELECT * RENAME (staff_id AS staff_key, store_id AS store_key) FROM staff"
)

PROJECTED_PAYMENTS = f"""
    SELECT amount, {date_key_sql("payment_date")} AS date_id, customer_id AS payer_id, payment_id
    FROM payment
"""

TAGGED_RENTALS = "SELECT *, 'static' AS partition_date FROM rental"

RENTALS_WITH_PAYMENTS = """
    SELECT rental.*, amount, payment_date FROM rental JOIN payment USING (rental_id)
"""

RENTALS_WITH_OPTIONAL_PAYMENTS = """
    SELECT rental.*, amount, payment_date FROM rental LEFT JOIN payment USING (rental_id)
"""

RENTALS_WITH_FILM = """
    SELECT inventory_id, rental.* EXCLUDE (inventory_id), film_id
    FROM rental JOIN inventory USING (inventory_id)
"""

INVENTORY_OF_KNOWN_FILMS = """
    SELECT film_id, inventory_id, store_id FROM inventory JOIN film USING (film_id)
"""

RENTALS_OF_KNOWN_CUSTOMERS = """
    SELECT customer_id, rental.* EXCLUDE (customer_id)
    FROM rental JOIN rental_customer USING (customer_id)
"""

RENTALS_WITH_STORE = """
    SELECT staff_id, rental.* EXCLUDE (staff_id), store_id FROM rental JOIN staff USING (staff_id)
"""

STAFF_OF_KNOWN_STORES = """
    SELECT store_id, staff.* EXCLUDE (store_id) FROM staff JOIN store USING (store_id)
"""

ALL_RENTAL_FACT_COUNT = (
    f"SELECT count(*) AS row_count FROM {COMPLETE_RENTALS_WITH_OPTIONAL_PAYMENTS}"
)

RENTAL_DATE_KEY = _select_per_rental(f"{date_key_sql('rental_date')} AS date_id")
RENTAL_DAY = _select_per_rental("rental_date::DATE AS rental_day")
RENTAL_DAY_OF_MONTH = _select_per_rental("day(rental_date)::INTEGER AS day")
RENTAL_MONTH = _select_per_rental("month(rental_date)::INTEGER AS month")
RENTAL_YEAR = _select_per_rental("year(rental_date)::INTEGER AS year")
RENTAL_QUARTER = _select_per_rental("quarter(rental_date)::INTEGER AS quarter")
RENTAL_DAY_NAME = _select_per_rental("dayname(rental_date) AS day_of_week")
RENTAL_WEEK = _select_per_rental("week(rental_date)::INTEGER AS week_of_year")
RENTAL_ON_WEEKEND = _select_per_rental("isodow(rental_date) >= 6 AS is_weekend")
RENTAL_ON_HOLIDAY = _select_per_rental(
    f"{is_holiday_sql('rental_date::DATE')} AS is_holiday"
)

CUSTOMER_FULL_NAME = (
    f"SELECT customer_id, {FULL_NAME} AS full_name FROM rental_customer"
)
