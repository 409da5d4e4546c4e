"""Helpers for inspecting Spark query plans and execution metrics."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrame, SparkSession

from reelmart.operators.sizes import collect_leaves


def get_executed_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def count_scanned_rows(df: DataFrame) -> int:
    """Return the number of rows read from Parquet after data skipping.

    The DataFrame must consist only of filters over a single scan.
    """
    df = df.select("*")
    df.collect()
    (scan,) = collect_leaves(df._jdf.queryExecution().executedPlan())
    return scan.metrics().apply("numOutputRows").value()


@contextmanager
def sampled_keys(spark: SparkSession) -> Iterator[list[set[str]]]:
    """Record the columns hashed by each hot-key sampling scan inside the `with` block."""
    df_class = type(spark.range(0))
    scans, original_sample = [], df_class.sample

    def record_sample(df: DataFrame, **options) -> DataFrame:
        hash_exprs = df._jdf.queryExecution().analyzed().expressions().toString()
        scans.append(set(re.findall(r"(\w+)#\d+L?,", hash_exprs)))
        return original_sample(df, **options)

    with patch.object(df_class, "sample", record_sample):
        yield scans
