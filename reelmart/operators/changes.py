"""Diff two DataFrames, either as a keyed change feed or as row count mismatches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, count_if, lit, struct, when


def diff_snapshots(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Return one row per changed key, with `change` set to 'insert', 'update' or 'delete'.

    `key` must be unique in both snapshots. Inserts and updates carry the new values, deletes the
    old ones. For updates, `changed_columns` is a comma-separated list of the modified columns.
    """
    value_columns = [name for name in new_df.columns if name != key]
    before, after = col("_before"), col("_after")
    joined = old_df.select(key, struct(*value_columns).alias("_before")).join(
        new_df.select(key, struct(*value_columns).alias("_after")), key, "full"
    )
    change_type = (
        when(before.isNull(), "insert")
        .when(after.isNull(), "delete")
        .otherwise("update")
    )
    changed_columns = (
        when(~before[name].eqNullSafe(after[name]), name) for name in value_columns
    )
    return joined.where(~before.eqNullSafe(after)).select(
        key,
        change_type.alias("change"),
        when(change_type == "update", concat_ws(",", *changed_columns)).alias(
            "changed_columns"
        ),
        *(coalesce(after, before)[name].alias(name) for name in value_columns),
    )


def find_count_mismatches(
    stored_df: DataFrame,
    expected_df: DataFrame,
    columns: Sequence[str],
    include_threshold: int | None = None,
) -> DataFrame:
    """Return the value combinations of `columns` whose counts differ between the DataFrames.

    Those with a stored count of at least `include_threshold` are included even if counts match.
    """
    tagged = stored_df.select(*columns, lit(True).alias("is_stored")).unionByName(
        expected_df.select(*columns, lit(False).alias("is_stored"))
    )
    counts = tagged.groupBy(*columns).agg(
        count_if("is_stored").alias("stored_count"),
        count_if(~col("is_stored")).alias("expected_count"),
    )
    should_include = col("stored_count") != col("expected_count")
    if include_threshold is not None:
        should_include |= col("stored_count") >= include_threshold
    return counts.where(should_include)
