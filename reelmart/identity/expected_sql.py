"""DuckDB reference queries that define the expected results for this package's tests."""

DUPLICATE_GROUPS = """
    WITH RECURSIVE contacts AS (
        SELECT customer_id, translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                      'abcdefghijklmnopqrstuvwxyz') AS contact
        FROM rental_customer WHERE contains(email, '@')
        UNION ALL
        SELECT customer_id, regexp_replace(phone, '[^0-9]', '', 'g') AS digits
        FROM rental_customer WHERE length(digits) >= 7
    ), links AS (
        SELECT a.customer_id AS here, b.customer_id AS there
        FROM contacts a JOIN contacts b USING (contact)
    ), reach AS (
        SELECT customer_id AS start, customer_id AS reached FROM rental_customer
        UNION
        SELECT start, there FROM reach JOIN links ON here = reached
    )
    SELECT start AS customer_key, min(reached) AS master_key, count(*) AS group_size
    FROM reach GROUP BY start
"""
