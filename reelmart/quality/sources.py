"""Data quality checks to run on the source tables before loading them."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    grouping,
    lit,
    when,
)

from reelmart.operators.columns import union_by_name
from reelmart.sources import Source

# Foreign keys that the fact jobs join on: (child table, key column, parent table).
FOREIGN_KEYS = (
    ("payment", "rental_id", "rental"),
    ("rental", "inventory_id", "inventory"),
    ("rental", "customer_id", "rental_customer"),
    ("rental", "staff_id", "staff"),
    ("inventory", "film_id", "film"),
    ("staff", "store_id", "store"),
)


def audit_foreign_keys(source: Source) -> DataFrame:
    """Count the rows with a null or orphaned value for each foreign key."""
    return union_by_name(
        audit_foreign_key(
            source.table(table), source.table(parent_table), key, f"{table}.{key}"
        )
        for table, key, parent_table in FOREIGN_KEYS
    )


def audit_foreign_key(
    child: DataFrame, parent: DataFrame, key: str, fk_name: str
) -> DataFrame:
    # Pre-aggregate by key so the join is one-to-one regardless of skew.
    key_counts = (
        child.groupBy(key)
        .count()
        .join(parent.select(key, lit(1).alias("known")), key, "left")
    )
    is_null = col(key).isNull()
    is_orphan = ~is_null & col("known").isNull()
    return key_counts.agg(
        lit(fk_name).alias("link"),
        _count_rows_where(lit(True)).alias("row_count"),
        _count_rows_where(is_null).alias("null_rows"),
        _count_rows_where(is_orphan).alias("orphan_rows"),
        count_if(is_orphan).alias("orphan_keys"),
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's row count, null count, exact distinct count and top value frequency."""
    return union_by_name(
        _profile_table(df).select(lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )


def _profile_table(df: DataFrame) -> DataFrame:
    """Profile all columns, without casting, in one scan and one shuffle of partial counts."""
    columns = df.columns
    column_name = coalesce(*(when(grouping(name) == 0, name) for name in columns))
    value_counts = df.groupingSets([[name] for name in columns], *columns).agg(
        column_name.alias("column_name"), count("*").alias("count")
    )
    is_null = coalesce(
        *(when(col(name).isNotNull(), False) for name in columns), lit(True)
    )
    # Add a zero-count row per column so every column is reported even if the table is empty.
    zero_counts = df.sparkSession.range(1).select(
        explode(lit(columns)).alias("column_name"), lit(True), lit(0)
    )
    counts = value_counts.select(
        "column_name", is_null.alias("is_null"), "count"
    ).union(zero_counts)
    has_value = ~col("is_null")
    return counts.groupBy("column_name").agg(
        F.sum("count").alias("row_count"),
        _count_rows_where(~has_value).alias("null_count"),
        count_if(has_value).alias("distinct_count"),
        F.max(when(has_value, col("count")).otherwise(0)).alias("top_count"),
    )


def _count_rows_where(condition: Column) -> Column:
    return coalesce(F.sum(when(condition, col("count"))), lit(0))
