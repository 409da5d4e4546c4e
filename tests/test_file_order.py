"""Tests for data-skipping file layouts: sorting, Bloom filters and Z-ordering."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

from reelmart.storage import clustering, lookups
from tests.compare import collect_sorted
from tests.faults import data_files
from tests.plans import count_scanned_rows
from tests.tables import make_df


def generate_facts(spark, num_rows):
    """Generate four years of facts for 64 stores plus a hot store with a third of the rows. Some dates are null."""
    date_expr = (
        "if(id % 50 = 0, NULL, date_add('2021-01-01', int(pmod(hash(id), 1460))))"
    )
    return spark.range(num_rows).selectExpr(
        f"int(date_format({date_expr}, 'yyyyMMdd')) AS date_id",
        "if(id % 3 = 0, 500, pmod(xxhash64(id), 64) * 1000) AS store_id",
        "xxhash64(id, 1) AS amount",
        "'static' AS part",
    )


def test_lookup_of_100_keys_skips_most_row_groups(spark, tmp_path):
    df = spark.range(400_000).select(
        xxhash64("id").alias("key"), col("id").alias("other")
    )
    lookups.write_for_lookups(df, f"{tmp_path}/t", "key", ["other"], row_group_rows=500)
    files = data_files(f"{tmp_path}/t")
    assert sum(pq.read_metadata(file).num_row_groups for file in files) >= 800
    keys = pq.read_table(min(files))["key"].to_pylist()
    assert keys == sorted(keys)

    stored_df = spark.read.parquet(f"{tmp_path}/t")
    expected = df.where("other % 4000 = 77")
    # For the unsorted column, only the Bloom filters can skip row groups.
    for column in ("key", "other"):
        actual = lookups.look_up(stored_df, expected.select(column))
        assert collect_sorted(actual) == collect_sorted(expected)
        assert count_scanned_rows(actual) <= 115 * 500


@pytest.mark.parametrize("pushed", [512, 1])
def test_lookup_handles_null_duplicate_and_unknown_keys(
    spark, monkeypatch, tmp_path, pushed
):
    monkeypatch.setattr(lookups, "MAX_PUSHED_KEYS", pushed)
    values = [(1, "a"), (1, "a"), (None, "b"), (2, None), (3, "c")]
    df = make_df(spark, values, "n long, text string")
    lookups.write_for_lookups(df, f"{tmp_path}/t", "n", ["text"])
    stored_df = spark.read.parquet(f"{tmp_path}/t")
    keys = make_df(spark, [(1,), (1,), (None,), (2,), (9,)], "n int")
    assert collect_sorted(lookups.look_up(stored_df, keys)) == [
        (1, "a"),
        (1, "a"),
        (2, None),
    ]
    assert collect_sorted(lookups.look_up(stored_df, keys.limit(0))) == []


def test_hot_key_is_spread_across_files(spark, tmp_path):
    df = spark.range(6400).withColumn("key", expr("if(id % 2 = 0, 7, id)"))
    lookups.write_for_lookups(df, f"{tmp_path}/t", "key", row_group_rows=25)
    assert (
        max(pq.read_metadata(file).num_rows for file in data_files(f"{tmp_path}/t"))
        < 1600
    )


@pytest.mark.parametrize("columns", [1, 2, 5])
def test_z_order_value_interleaves_bits(spark, columns):
    ranks = [pmod(F.hash("id", lit(i)), 4096) for i in range(columns)]
    for *values, z in (
        spark.range(200).select(*ranks, clustering.z_order_value(ranks, 12)).collect()
    ):
        bit_groups = zip(*(f"{value:012b}" for value in values))
        assert z == int("".join(map("".join, bit_groups)), 2)
