"""Helpers for renaming columns, tagging partitions, and filtering and unioning DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

PARTITION_COLUMN = "partition_date"
STATIC_PARTITION = "static"


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename the columns in `mapping`, preserving other columns and the column order.

    Unlike Spark, this raises on missing columns and duplicate target names. Matching is
    case-insensitive, consistent with Spark and Parquet readers.
    """
    renames = {old.lower(): new for old, new in mapping.items()}
    missing = renames.keys() - {name.lower() for name in df.columns}
    if missing:
        raise ValueError(f"Cannot rename missing columns: {', '.join(sorted(missing))}")
    new_names = [renames.get(name.lower(), name) for name in df.columns]
    lowercase_names = [name.lower() for name in new_names]
    duplicates = [
        new for new in renames.values() if lowercase_names.count(new.lower()) > 1
    ]
    if duplicates:
        raise ValueError(f"Column names already taken: {', '.join(sorted(duplicates))}")
    return df.toDF(*new_names)


def tag_partition(df: DataFrame, value: str | Column = STATIC_PARTITION) -> DataFrame:
    """Add the fact table partition column, from a literal or a column expression."""
    return df.withColumn(PARTITION_COLUMN, lit(value))


def filter_equals(df: DataFrame, column: str, value: object) -> DataFrame:
    """Return the rows where `column` equals `value` exactly. Nulls never match."""
    return df.where(col(column) == lit(value))


def first_by_key(df: DataFrame, key: str, *tie_breakers: str) -> DataFrame:
    """Return the row with the lowest non-null key, using a per-task top-1 with no full sort."""
    return df.where(col(key).isNotNull()).orderBy(key, *tie_breakers).limit(1)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
