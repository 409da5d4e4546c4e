"""Test that physical plans scale to large tables."""

import re
from collections import Counter
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    nullif,
    sha2,
    spark_partition_id,
    when,
    xxhash64,
)

from reelmart.jobs.facts import read_source_tables
from reelmart.jobs.incremental import KeyRange
from reelmart.operators import joins
from reelmart.operators.joins import (
    join_lookup,
    join_null_safe,
    narrow_to,
    split_by_keys,
)
from reelmart.operators.skew import (
    KeyCounts,
    KeySample,
    hot_key_threshold,
    replicate_rows,
)
from reelmart.operators.sql import sql_over_frames
from reelmart.plans import calendar, facts, lookups, rentals
from reelmart.reports import queries as reports
from reelmart.reports.revenue import CITY_RATING_REVENUE
from reelmart.sources import FolderSource, FrameSource
from reelmart.streaming.facts import build_batch_facts
from tests.compare import collect_sorted
from tests.plans import get_executed_plan
from tests.tables import make_df


@pytest.fixture
def source(spark, settings, awkward_dir):
    """Edge-case source tables, with Spark configured to plan them all as large tables."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )
    return FolderSource(spark, awkward_dir)


def make_skewed_df(spark, key: str) -> DataFrame:
    """Create a multi-partition DataFrame in which a third of the rows have key 0."""
    value = when(col("id") % 3 == 0, 0).otherwise(col("id") % 2000)
    return (
        spark.range(30_000, numPartitions=8)
        .select(value, xxhash64("id"))
        .toDF(key, "amount")
    )


def test_incremental_load_pushes_down_key_range_and_prunes_columns(source):
    inputs = read_source_tables(
        source, facts.PAID_FACT_TABLES, KeyRange("rental_id", 5, 90).condition
    )
    plan = get_executed_plan(facts.fact_rental(*inputs))
    assert plan.count("GreaterThan(rental_id,5), LessThanOrEqual(rental_id,90)") == 2
    assert "ReadSchema: struct<rental_id:bigint,amount:decimal(9,2)>" in plan
    assert "return_date" not in plan


def test_all_rental_fact_joins_lookups_once(source):
    plan = get_executed_plan(
        facts.fact_rental_sql(*source.tables(*facts.ALL_FACT_TABLES))
    )
    assert len(re.findall(r"FileScan .*/rental\.parquet", plan)) == 1
    assert "Broadcast" not in plan


def test_each_table_is_sampled_once_and_payments_are_scanned_once(spark, source):
    uniform_df = source.table("payment").withColumn("rental_id", col("payment_id"))
    inputs = FrameSource(spark, {"payment": uniform_df}, source).tables(
        *facts.ALL_FACT_TABLES
    )
    with patch.object(
        type(uniform_df), "sample", autospec=True, side_effect=type(uniform_df).sample
    ) as sample_spy:
        fact_df = facts.fact_rental_sql(*inputs)
    # One sample each for rental, inventory and payment.
    assert sample_spy.call_count == 3
    assert (
        len(re.findall(r"FileScan .*/payment\.parquet", get_executed_plan(fact_df)))
        == 1
    )


def test_hot_key_threshold_depends_on_shuffle_partition_count(spark, source, settings):
    df = spark.range(1_000_000).select(greatest(col("id"), lit(5_000)).alias("key"))
    assert KeySample(df, "key").hot(["key"]) == []
    settings({"spark.sql.shuffle.partitions": "1000"})
    assert (hot_key_threshold(df), len(KeySample(df, "key").hot(["key"]))) == (0.001, 1)


def get_shuffle_row_counts(df: DataFrame) -> list[int]:
    """Run the query and return the row count written by each shuffle. AQE must be disabled."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    row_counts = []
    for node in nodes:
        nodes += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Exchange":
            row_counts.append(node.metrics().apply("shuffleRecordsWritten").value())
    return row_counts


def test_batch_spanning_full_id_range_shuffles_only_matching_rows(
    source, no_adaptive_help
):
    rental_df, *other_dfs = source.tables(*facts.ALL_FACT_TABLES)
    counts = (
        facts.fact_rental_sql(rental_df, *other_dfs)
        .groupBy("rental_id")
        .count()
        .collect()
    )
    ids = [rental_id for rental_id, count in counts if count == 1]
    batch_df = rental_df.where(col("rental_id").isin(min(ids), max(ids)))
    fact_df = build_batch_facts(batch_df, source)
    # Only the 20-row staff table is shuffled in full.
    assert max(get_shuffle_row_counts(fact_df)) <= 20
    assert collect_sorted(fact_df) == collect_sorted(
        facts.fact_rental_sql(batch_df, *other_dfs)
    )


def test_narrow_to_filters_without_shuffle(spark, no_adaptive_help):
    filtered_df = narrow_to(
        spark.range(100_000), make_df(spark, [(0,), (99_999,), (None,)], "id int")
    )
    assert (collect_sorted(filtered_df), get_shuffle_row_counts(filtered_df)) == (
        [(0,), (99_999,)],
        [],
    )


def test_sql_report_aggregates_hot_keys_before_join(spark, no_adaptive_help):
    def make_range_df(num_rows: int, *columns: str) -> DataFrame:
        return spark.range(num_rows).select(
            *(col("id").alias(name) for name in columns)
        )

    skewed_key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 50)
    rental_df = (
        spark.range(30_000)
        .select("id", skewed_key, skewed_key)
        .toDF("rental_id", "staff_id", "inventory_id")
    )
    frames = {
        "rental": rental_df,
        "payment": make_range_df(30_000, "rental_id", "amount"),
        "inventory": make_range_df(50, "inventory_id", "film_id"),
        "film": make_range_df(50, "film_id", "rating"),
        "staff": make_range_df(50, "staff_id", "store_id"),
        "store": make_range_df(50, "store_id", "city"),
    }
    row_counts = sorted(
        get_shuffle_row_counts(sql_over_frames(spark, CITY_RATING_REVENUE, frames))
    )
    # Only the two shuffles on rental_id write all rows.
    assert row_counts[-2:] == [30_000, 30_000]
    assert row_counts[-3] <= 50 * 32


def test_small_lookups_are_broadcast_even_when_built_from_joins(spark, awkward_dir):
    tables = FolderSource(spark, awkward_dir).tables(*rentals.DIMENSION_JOIN_TABLES)
    assert "Exchange hashpartitioning" not in get_executed_plan(
        rentals.join_rental_dimensions(*tables)
    )


@pytest.mark.parametrize("count, is_broadcast", [(2_000, True), (20_000, False)])
def test_wide_table_keys_are_broadcast_only_below_threshold(
    spark, settings, tmp_path, count, is_broadcast
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "64k"})
    ids_df = spark.range(count, numPartitions=1).toDF("rental_id")
    noise = when(col("rental_id") < 2_000, sha2(col("rental_id").cast("string"), 256))
    empty_columns = {f"note_{i}": lit("") for i in range(20)}
    ids_df.withColumns({"noise": noise, **empty_columns}).write.parquet(
        f"{tmp_path}/wide"
    )
    wide_df = spark.read.parquet(f"{tmp_path}/wide")
    rental_df = spark.range(30_000).toDF("rental_id")

    unmatched_df = join_lookup(
        rental_df, wide_df.select("rental_id"), "rental_id", "left_anti"
    )
    for joined_df in (unmatched_df, lookups.unpaid(rental_df, wide_df)):
        assert ("BroadcastExchange" in get_executed_plan(joined_df)) == is_broadcast
        assert collect_sorted(joined_df) == [(i,) for i in range(count, 30_000)]


def test_dim_date_reads_only_rental_date(source):
    plan = get_executed_plan(calendar.dim_date(source.table("rental")))
    assert re.findall(r"ReadSchema: (.*)", plan) == [
        "struct<rental_date:timestamp_ntz>"
    ]


def largest_task_share(df: DataFrame) -> float:
    partition_counts = Counter(
        row[0] for row in df.select(spark_partition_id()).collect()
    )
    return max(partition_counts.values()) / partition_counts.total()


@pytest.fixture
def no_adaptive_help(settings, source):
    settings(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"}
    )


def test_payment_join_spreads_hot_rental_across_partitions(spark, no_adaptive_help):
    payment_df = make_skewed_df(spark, "rental_id").withColumn(
        "payment_id", col("amount")
    )
    joined_df = lookups.join_payment_left(
        spark.range(2100).toDF("rental_id"), payment_df, ["amount"]
    )
    assert largest_task_share(joined_df) < 0.1


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("hot", [0, None])
def test_salting_spreads_hot_key_and_preserves_results(
    spark, no_adaptive_help, how, hot
):
    key = when(col("key") > 0, col("key")).otherwise(hot)
    df = make_skewed_df(spark, "key").withColumn("key", key)
    lookup_df = spark.range(0, 1500).select(
        col("id").cast("int").alias("key"), lit("known")
    )
    joined_df = join_lookup(df, lookup_df, "key", how, spread_by="amount")
    assert collect_sorted(joined_df) == collect_sorted(df.join(lookup_df, "key", how))
    assert largest_task_share(joined_df) < 0.1


@pytest.mark.parametrize("hot", [0, None])
def test_salting_with_key_counts_spreads_hot_key(spark, no_adaptive_help, hot):
    key = when(col("key") > 0, col("key")).otherwise(hot)
    df = make_skewed_df(spark, "key").withColumn("key", key)
    lookup_df = spark.range(1500).toDF("key")
    counts = KeyCounts(df.groupBy("key").count(), "key", "count")
    joined_df = join_lookup(
        df, lookup_df, "key", "left", spread_by="amount", keys_from=counts
    )
    assert len(counts.hot(["key"])) == 1
    assert collect_sorted(joined_df) == collect_sorted(df)
    assert largest_task_share(joined_df) < 0.1


def test_replicate_rows_spreads_large_count_across_partitions(spark, no_adaptive_help):
    counts_df = make_df(
        spark, [("hot", 5000), ("few", 2), ("none", 0)], "name string, n long"
    )
    replicated_df = replicate_rows(counts_df, col("n"), "copy", block=30).select(
        "name", "copy"
    )
    assert collect_sorted(replicated_df) == [
        ("few", 0),
        ("few", 1),
        *(("hot", i) for i in range(5000)),
    ]
    assert largest_task_share(replicated_df) < 0.15


def test_self_join_with_aggregate_uses_aqe_skew_join(spark, source):
    df = make_skewed_df(spark, "key")
    joined_df = join_null_safe(df, df.groupBy("key").count(), ["key"])
    aggregated_df = joined_df.groupBy("key").agg(F.max(col("amount") % col("count")))
    assert "skew=true" in get_executed_plan(aggregated_df)


def test_top_films_are_limited_before_shuffle(spark, source):
    plan = get_executed_plan(reports.top_films_by_category(spark, source.folder))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_running_spend_splits_hot_customer_into_ranges(spark, source):
    plan = get_executed_plan(reports.customer_running_spend(spark, source.folder))
    # One exchange shuffles the payments, the other the hot customer's per-range aggregates.
    assert (
        len(re.findall(r"Exchange hashpartitioning\(_range#\d+, customer_id", plan))
        == 2
    )
    assert not re.search("SinglePartition|Cartesian|NestedLoop|EvalPython", plan)


@pytest.mark.parametrize("words, most_others", [(1024, 0.03), (64, 0.9)])
def test_keys_over_broadcast_limit_use_filter_without_false_negatives(
    spark, source, monkeypatch, words, most_others
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 100)
    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    df = spark.range(60_000).select(nullif(col("id"), lit(1)).alias("id"))
    keys_df = df.where("id % 20 = 0 OR id IS NULL").select(col("id").cast("int"))
    expected_ids = {row.id for row in keys_df.collect()}

    splits = split_by_keys(df, keys_df)
    candidate_ids, excluded_ids = (
        {row.id for row in split_df.collect()} for split_df in splits
    )
    assert (
        expected_ids <= candidate_ids
        and len(candidate_ids - expected_ids) < most_others * 57_000
    )
    assert (
        not candidate_ids & excluded_ids and len(candidate_ids | excluded_ids) == 60_000
    )
    assert not re.search(
        "SortMergeJoin|ShuffledHashJoin|NestedLoop", get_executed_plan(splits[0])
    )


def test_keys_over_filter_limit_exclude_no_rows(spark, source, monkeypatch):
    monkeypatch.setattr(joins, "MAX_FILTER_KEYS", 5)
    assert [
        split_df.count() for split_df in split_by_keys(spark.range(50), spark.range(6))
    ] == [50, 0]
