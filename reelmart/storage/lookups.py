"""Write and query Parquet files optimized for point lookups.

Sorting by the key gives each row group and page narrow min/max statistics. A secondary key, such
as a payment's rental ID, is scattered across those ranges, so each row group gets a Bloom filter
for it. Both are standard Parquet features that other engines can also use.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, xxhash64
from pyspark.sql.types import IntegralType, StringType

from reelmart.operators.joins import filter_by_keys
from reelmart.storage.table import COMPRESSION

ROW_GROUP_ROWS = 200_000
ROW_GROUPS_PER_FILE = 32
# A false positive on any lookup key causes a needless row group read: 1 in 1,000 for 100 keys.
FALSE_POSITIVE_RATE = 1e-5
MAX_FILTER_BYTES = 16 << 20
MAX_PUSHED_KEYS = 512


def write_for_lookups(
    df: DataFrame,
    path: str,
    key: str,
    also: Sequence[str] = (),
    row_group_rows: int = ROW_GROUP_ROWS,
    mode: str = "errorifexists",
) -> None:
    """Write Snappy Parquet sorted by `key`, with Bloom filters on `key` and the `also` columns.

    Each filter takes about five bytes per row. Parquet omits it when the row group's dictionary
    serves the same purpose. Rows with a skewed key are spread across as many files as their count
    requires.
    """
    options = {
        "parquet.block.row.count.limit": row_group_rows,
        "parquet.bloom.filter.max.bytes": MAX_FILTER_BYTES,
    }
    for column in (key, *also):
        name = df.schema[column].name
        options[f"parquet.bloom.filter.enabled#{name}"] = True
        options[f"parquet.bloom.filter.expected.ndv#{name}"] = row_group_rows
        options[f"parquet.bloom.filter.fpp#{name}"] = FALSE_POSITIVE_RATE
    num_files = max(math.ceil(df.count() / (row_group_rows * ROW_GROUPS_PER_FILE)), 1)
    partitioned_df = df.repartitionByRange(num_files, key, xxhash64(*df.columns))
    writer = partitioned_df.sortWithinPartitions(key).write.options(**options)
    writer.parquet(path, mode=mode, compression=COMPRESSION)


def look_up(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of `df` that match the single-column DataFrame `keys`. Nulls never match.

    Up to MAX_PUSHED_KEYS integer or string keys are pushed down to the Parquet reader, which prunes
    by statistics and Bloom filters. Larger key sets would prune little, so they use a join instead.
    """
    (column,) = keys.columns
    data_type = df.schema[column].dataType
    keys = (
        keys.select(col(column).try_cast(data_type).alias(column)).dropna().distinct()
    )
    if isinstance(data_type, (IntegralType, StringType)):
        values = [value for (value,) in keys.take(MAX_PUSHED_KEYS + 1)]
        if len(values) <= MAX_PUSHED_KEYS:
            return df.where(_any_of([col(column) == lit(value) for value in values]))
    return filter_by_keys(df, keys)


def _any_of(conditions: Sequence[Column]) -> Column:
    """Build a balanced OR tree, since Parquet only prunes by the min and max of an IN list."""
    if len(conditions) <= 1:
        return conditions[0] if conditions else lit(False)
    mid = len(conditions) // 2
    return _any_of(conditions[:mid]) | _any_of(conditions[mid:])
