"""Declared schemas of the source tables.

Timestamps are wall-clock values without a time zone. In the seven database tables the first column
is the primary key; all other columns are nullable, and any foreign key may be orphaned.
"""

_ACCOUNT = """
    customer_id bigint, store_id bigint, first_name string, last_name string, email string,
    phone string, active boolean, create_date timestamp_ntz, last_update timestamp_ntz
"""

SCHEMAS = {
    "rental": """
        rental_id bigint, rental_date timestamp_ntz, inventory_id bigint, customer_id bigint,
        staff_id bigint, return_date timestamp_ntz
    """,
    "payment": """
        payment_id bigint, rental_id bigint, customer_id bigint, staff_id bigint,
        amount decimal(9,2), payment_date timestamp_ntz
    """,
    "inventory": "inventory_id bigint, film_id bigint, store_id bigint",
    "film": """
        film_id bigint, title string, description string, category string, length bigint,
        rating string, release_year int, rental_duration int, rental_rate decimal(9,2)
    """,
    "rental_customer": _ACCOUNT,
    "staff": """
        staff_id bigint, store_id bigint, first_name string, last_name string, active boolean
    """,
    "store": """
        store_id bigint, manager_staff_id bigint, address string, city string, district string
    """,
    # File feeds delivered separately from the database.
    "customer_update": f"change_id bigint, {_ACCOUNT}",
    "customer_snapshot": _ACCOUNT,
    "rental_export": """
        rental_id bigint, customer_id bigint, film_id bigint, rental_date string, amount double,
        batch_no int
    """,
    "local_holiday": "holiday_date date, district string, holiday_name string",
}
