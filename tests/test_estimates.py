"""Tests that sketch estimates stay within their error bounds of the exact results."""

import pytest

from reelmart.jobs.queries import approx_distinct_customers
from reelmart.plans.expected_sql import PAID_RENTALS, month_key_sql
from reelmart.reports import queries
from tests.compare import connect_duckdb


@pytest.fixture(params=["large_sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_customers_within_error_bounds(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(f"""
        SELECT store_id, {month_key_sql("rental_date")} AS month_id, count(*), count(DISTINCT customer_id)
        FROM {PAID_RENTALS} WHERE customer_id IS NOT NULL AND rental_date IS NOT NULL
        GROUP BY CUBE (store_id, month_id) HAVING count(*) > 0
    """)
    expected = {(store, month): counts for store, month, *counts in exact.fetchall()}
    estimates = approx_distinct_customers(spark, data_dir).collect()
    assert len(estimates) == len(expected)
    for row in estimates:
        fact_count, customer_count = expected[row.store_id, row.month_id]
        grouping_dims = [
            name for name in ("store", "month") if row[f"{name}_id"] is not None
        ]
        assert (row.level, row.fact_rows) == (
            "_".join(grouping_dims) or "total",
            fact_count,
        )
        assert abs(row.customers - customer_count) <= max(2, 0.03 * customer_count)


def test_approx_rental_time_quantiles_within_error_bounds(spark, data_dir):
    exact = connect_duckdb(data_dir).sql("""
        SELECT category, list(date_diff('microsecond', rental_date, return_date) // 1000000)
        FROM rental JOIN inventory USING (inventory_id) JOIN film USING (film_id)
        WHERE return_date >= rental_date GROUP BY category
    """)
    durations = dict(exact.fetchall())
    estimates = queries.approx_rental_time_quantiles(spark, data_dir).collect()
    assert {(row.category, row.percentile) for row in estimates} == {
        (category, percentile) for category in durations for percentile in (50, 90, 99)
    }
    for row in estimates:
        values = durations[row.category]
        assert row.rentals == len(values)
        assert row.seconds in values
        assert sum(v < row.seconds for v in values) * 100 <= (row.percentile + 1) * len(
            values
        )
        assert sum(v <= row.seconds for v in values) * 100 >= (
            row.percentile - 1
        ) * len(values)


def test_approx_heavy_keys_within_error_bounds(spark, data_dir):
    conn = connect_duckdb(data_dir)
    (total,) = conn.sql(f"SELECT count(*) FROM {PAID_RENTALS}").fetchall()[0]
    exact = {
        (name, key): count
        for name in ("customer_id", "film_id", "store_id")
        for key, count in conn.sql(
            f"SELECT {name}, count(*) FROM {PAID_RENTALS} GROUP BY 1"
        ).fetchall()
        if key is not None
    }
    estimates = queries.approx_heavy_keys(spark, data_dir).collect()
    reported_keys = {(row.column_name, row.key_value) for row in estimates}
    assert len(reported_keys) == len(estimates)
    assert reported_keys >= {
        key for key, count in exact.items() if count >= total / 100
    }
    for row in estimates:
        count = exact[row.column_name, row.key_value]
        assert row.total_rows == total
        assert count >= total / 200
        assert abs(row.estimated_rows - count) <= total / 400
