from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import Row

from reelmart.operators.totals import total_amount
from reelmart.plans import calendar, dimensions, facts, kiosk, lookups, step_queries
from tests.compare import collect_sorted
from tests.tables import parse_timestamp, make_source_df, payment, rental, make_source


def test_customer_dimension_keeps_inactive_customers_and_unknown_columns(spark):
    customers = spark.createDataFrame(
        [
            Row(
                customer_id=1,
                first_name="Ann",
                last_name="Lee",
                tier="gold",
                active=True,
            ),
            Row(
                customer_id=2,
                first_name="Bo",
                last_name="Kim",
                tier="none",
                active=False,
            ),
        ]
    )
    actual = dimensions.dim_customer(customers)
    assert actual.columns == ["customer_key", *customers.columns[1:], "full_name"]
    assert collect_sorted(actual.select("active", "full_name")) == [
        (False, "Bo Kim"),
        (True, "Ann Lee"),
    ]


@pytest.mark.parametrize(
    ("build", "name"), [(dimensions.dim_film, "film"), (dimensions.dim_store, "store")]
)
def test_dimension_renames_only_its_key(spark, build, name):
    df = spark.createDataFrame(
        [("x", 1, 2), ("x", 2, 3)], ["label", f"{name}_id", "manager_id"]
    )
    assert build(df).columns == ["label", f"{name}_key", "manager_id"]
    assert collect_sorted(build(df)) == collect_sorted(df)
    with pytest.raises(ValueError, match="missing"):
        build(df.drop(f"{name}_id"))
    with pytest.raises(ValueError, match="taken"):
        build(df.withColumnRenamed("label", f"{name}_key"))


def test_date_range_includes_start_and_end(spark):
    assert collect_sorted(
        calendar.dim_date_range(spark, "2024-02-28", date(2024, 3, 1))
    ) == [
        (20240228, date(2024, 2, 28), 2024, 2, 28, 2),
        (20240229, date(2024, 2, 29), 2024, 2, 29, 3),
        (20240301, date(2024, 3, 1), 2024, 3, 1, 4),
    ]
    assert collect_sorted(calendar.date_range(spark, date.min, date.min)) == [
        (date.min,)
    ]
    with pytest.raises(ValueError, match="after the end"):
        calendar.dim_date_range(spark, "2025-01-02", "2025-01-01")


def test_dim_date_deduplicates_dates_without_filling_gaps(spark):
    timestamps = ["2024-12-28 01:00", "2024-12-28 23:00", None, "2024-12-30"]
    rentals = make_source_df(
        spark, "rental", [rental(i, ts) for i, ts in enumerate(timestamps)]
    )
    assert collect_sorted(calendar.dim_date(rentals)) == [
        (date(2024, 12, 28), 20241228, 28, 12, 2024, "Saturday", 52, 4, True, False),
        (date(2024, 12, 30), 20241230, 30, 12, 2024, "Monday", 1, 4, False, False),
    ]


def test_sort_dates_returns_distinct_dates_in_order(spark, awkward_dir):
    dates = [
        row.rental_date for row in step_queries.sort_dates(spark, awkward_dir).collect()
    ]
    assert dates == sorted(set(dates))


def test_each_fact_table_applies_its_own_join_rules(spark):
    source = make_source(
        spark,
        rental=[
            rental(1),
            rental(2, "2024-01-11"),
            rental(3, None, customer_id=99),
            rental(4, inventory_id=None),
            rental(5, staff_id=99),
        ],
        payment=[
            payment(1, 1),
            payment(2, 1),
            *(payment(i, i, "2.50") for i in (3, 4, 5)),
        ],
    )
    rental_date = parse_timestamp("2024-01-10")
    split_payment_row = (Decimal("1.00"), rental_date, 20240110, 1, 5, 7, "static")
    unknown_customer_row = (Decimal("2.50"), None, None, 99, 5, 7, "static")
    paid_facts = facts.fact_rental(*source.tables(*facts.PAID_FACT_TABLES))
    assert collect_sorted(paid_facts) == [
        split_payment_row,
        split_payment_row,
        unknown_customer_row,
    ]

    all_facts = facts.fact_rental_sql(*source.tables(*facts.ALL_FACT_TABLES))
    actual = collect_sorted(all_facts.select("rental_id", "store_id", "amount"))
    assert actual == [(1, 7, Decimal("1.00")), (1, 7, Decimal("1.00")), (2, 7, None)]


def test_duplicate_lookup_key_fans_out_join(spark):
    customers = make_source_df(spark, "rental_customer", [{"customer_id": 1}] * 2)
    assert (
        lookups.join_customer(
            make_source_df(spark, "rental", [rental(1)]), customers
        ).count()
        == 2
    )


@pytest.mark.parametrize("day", ["2025-01-10", date(2025, 1, 10)])
def test_transform_keeps_rows_columns_and_amounts(spark, day):
    rows = [(1, day, 1.1), (2, None, 2.2)]
    joined = spark.createDataFrame(rows, ["rental_id", "rental_date", "amount"])
    actual = kiosk.rental_transform(joined)
    assert actual.dtypes == [
        *joined.dtypes,
        ("date_id", "int"),
        ("partition_date", "string"),
    ]
    assert collect_sorted(actual.select("rental_id", "date_id")) == [
        (1, 20250110),
        (2, None),
    ]
    assert collect_sorted(total_amount(actual)) == [(2, 2, Decimal("3.30"))]
