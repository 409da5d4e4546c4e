"""Tests for catalog table registration, size statistics and bucketing."""

import pytest
from pyspark.sql.functions import spark_partition_id

from reelmart.jobs import facts, star
from reelmart.plans import colocated
from reelmart.sources import FrameSource, open_source
from reelmart.sources.bucketed import stage_bucketed_tables
from reelmart.sources.catalog import describe_table, trial_database
from reelmart.storage.catalog import register
from tests.compare import collect_sorted
from tests.faults import crash_at_move, data_files
from tests.plans import get_executed_plan
from tests.tables import parse_timestamp, payment, rental, make_source


@pytest.fixture
def database(spark):
    with trial_database(spark) as name:
        yield name


def test_refresh_and_register_star_is_idempotent(spark, warehouse, database):
    change = dict(
        change_id=1,
        customer_id=1,
        first_name="New",
        last_update=parse_timestamp("2024-01-01"),
    )
    source = make_source(
        spark, rental=[rental(1)], payment=[payment(1, 1)], customer_update=[change] * 2
    )
    star.refresh_and_register_star(source, warehouse, database)
    assert collect_sorted(
        spark.table(f"{database}.dim_customer").select("full_name")
    ) == [("New",)]
    names = [
        table.name
        for table in spark.catalog.listTables(database)
        if not table.isTemporary
    ]
    entries = [describe_table(spark, database, name) for name in names]
    assert len(entries) == 6
    with crash_at_move(0):
        star.refresh_and_register_star(source, warehouse, database)
    assert [describe_table(spark, database, name) for name in names] == entries


def generate_source(spark, rental_id_expr: str) -> FrameSource:
    """Generate 30,000 rentals and 60,000 payments, with `rental_id_expr` as the payment join key."""
    rentals = spark.range(30_000).selectExpr(
        "id AS rental_id",
        "NULL AS rental_date",
        "1 AS inventory_id",
        "1 AS customer_id",
        "1 AS staff_id",
    )
    payments = spark.range(60_000).selectExpr(
        "id AS payment_id",
        f"{rental_id_expr} AS rental_id",
        "id / 100 AS amount",
        "NULL AS payment_date",
    )
    return FrameSource(
        spark, {"rental": rentals, "payment": payments}, make_source(spark)
    )


def test_bucketed_rental_payment_join_avoids_shuffle(spark, tmp_path, database):
    source = generate_source(spark, "id DIV 3")
    for _ in range(2):
        stage_bucketed_tables(source, database, str(tmp_path), buckets=4)
    assert (
        len([file for file in data_files(str(tmp_path)) if "payment" in file.parts])
        == 2 * 4
    )

    staged = open_source(spark, f"buckets:{database}")
    for how, expected_count in (("inner", 60_000), ("left", 70_000)):
        joined = colocated.join_payment(*staged.tables("rental", "payment"), how)
        plan = get_executed_plan(joined)
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        assert joined.count() == expected_count
    fact_df = colocated.fact_rental_sql(
        *staged.tables(*facts.FACTS["fact_rental_sql"][1])
    )
    assert "Exchange hashpartitioning" not in get_executed_plan(fact_df)


def test_skewed_payments_are_spread_across_partitions(
    spark, settings, tmp_path, warehouse, database
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    source = generate_source(
        spark, "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END"
    )
    staged = stage_bucketed_tables(source, database, f"{tmp_path}/staged", buckets=8)
    _, hot_key_source = staged.lanes()
    partition_counts = (
        hot_key_source.table("payment")
        .groupBy("rental_id", spark_partition_id())
        .count()
        .collect()
    )
    assert (
        sum(row["count"] for row in partition_counts)
        == 40_000
        > 5 * max(row["count"] for row in partition_counts)
    )
    for name, (build, inputs) in facts.FACTS.items():
        facts.load_fact(staged, warehouse, name)
        assert collect_sorted(warehouse.read(name)) == collect_sorted(
            build(*source.tables(*inputs))
        )


def test_table_without_staging_marker_cannot_be_read_or_overwritten(
    spark, tmp_path, database
):
    source = make_source(spark, rental=[rental(1)], payment=[])
    stage_bucketed_tables(source, database, str(tmp_path), lookups=(), buckets=2)
    spark.sql(
        f"ALTER TABLE {database}.payment UNSET TBLPROPERTIES ('reelmart.staging')"
    )
    with pytest.raises(ValueError, match="no finished staging"):
        open_source(spark, f"buckets:{database}").table("rental")
    with pytest.raises(ValueError, match="was not staged"):
        stage_bucketed_tables(source, database, str(tmp_path))
