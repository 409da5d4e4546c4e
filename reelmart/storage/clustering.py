"""Z-order a table's files to enable data skipping on any of several columns.

Parquet readers skip row groups based on min/max statistics. A regular sort only helps the first
column. Z-ordering interleaves the bits of all columns, so a filter on one of two columns reads
about sqrt(n) of n files. Ranks are interleaved instead of raw values, so no bits are wasted on
gaps (as in yyyyMMdd integers) or skew (such as one store with a third of the rows).
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    conv,
    expr,
    lit,
    percentile_approx,
    shiftleft,
    split,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from reelmart.operators.digests import digest_aggregates
from reelmart.operators.skew import input_bytes
from reelmart.storage.compaction import (
    DEFAULT_FILE_BYTES,
    CompactionResult,
    CompactionError,
)
from reelmart.storage.table import FILE, POSITION, Table

FACT_CLUSTERING_COLUMNS = ("date_id", "store_id")
CLUSTERED = "clustered"
MAX_RANK_BITS = 12
# Extra rank bits beyond what the file count needs, so each file covers a tight bounding box.
SPARE_BITS = 3


def cluster(
    table: Table,
    by: Sequence[str] = FACT_CLUSTERING_COLUMNS,
    file_bytes: int = DEFAULT_FILE_BYTES,
    full_rewrite: bool = False,
) -> CompactionResult:
    """Z-order the files added since the last clustering run, within their partitions.

    `by` names up to five numeric columns; nulls sort first. All files are rewritten if the columns
    have changed or `full_rewrite` is set, which is worthwhile after many small incremental runs.
    The new files are committed only if their row digest matches that of the old files.
    """
    last_run = table.progress.get(CLUSTERED, {})
    since = (
        last_run["version"]
        if last_run.get("by") == list(by) and not full_rewrite
        else 0
    )
    paths = table.addresses(table.files_since(since))
    source_df = table.read_files(paths)
    df = source_df.drop(FILE, POSITION)
    is_numeric = all(isinstance(df.schema[name].dataType, NumericType) for name in by)
    if not (is_numeric and 1 <= len(by) <= 63 // MAX_RANK_BITS):
        raise ValueError(f"Cluster by one to five numeric columns, not by {list(by)}")
    if not paths:
        table.tidy()
        return CompactionResult(0, 0, 0)

    num_files = math.ceil(input_bytes(df) / file_bytes)
    bits = min(math.ceil(math.log2(num_files) / len(by)) + SPARE_BITS, MAX_RANK_BITS)
    probabilities = expr(
        f"array({', '.join(f'{i / 2**bits}D' for i in range(1, 2**bits))})"
    )
    quantiles = (
        percentile_approx(col(name).cast("double"), probabilities) for name in by
    )
    summary = df.agg(struct(*digest_aggregates(df)).alias("digest"), *quantiles).first()

    def validate(written_df: DataFrame) -> None:
        actual = written_df.select(df.columns).agg(*digest_aggregates(df)).first()
        if actual != summary.digest:
            raise CompactionError(
                f"The rows' digest is {actual} and should be {summary.digest}"
            )

    ranks = [
        _rank(col(name), bounds or [], bits) for name, bounds in zip(by, summary[1:])
    ]
    ranked = source_df.select("*", array(*ranks).alias("_ranks"))
    with_z = ranked.withColumn(
        "_z", z_order_value([col("_ranks")[i] for i in range(len(by))], bits)
    )
    order_by = [*filter(None, [table.partition_by]), "_z"]
    # Salt by source file and position to spread rows sharing a Z-value, even exact duplicates.
    salted = with_z.withColumn("_draw", xxhash64(FILE, POSITION)).drop(
        FILE, POSITION, "_ranks"
    )
    ordered = salted.repartitionByRange(
        num_files, *order_by, "_draw"
    ).sortWithinPartitions(*order_by)

    files_before = set(table.files())
    progress = {CLUSTERED: {"by": list(by), "version": table.version + 1}}
    row_count = table.replace_files(
        paths, ordered.drop("_z", "_draw"), validate, progress=progress
    )
    return CompactionResult(
        len(paths), len(set(table.files()) - files_before), row_count
    )


def z_order_value(ranks: Sequence[Column], bits: int) -> Column:
    """Interleave the lowest `bits` bits of integer columns, the first being most significant."""
    # Parsing binary digits in base 2 ** n inserts n - 1 zero bits between them.
    spread = (
        conv(F.bin(rank % 2**bits), 2 ** len(ranks), 10).cast("long") for rank in ranks
    )
    return reduce(lambda acc, x: shiftleft(acc, 1).bitwiseOR(x), spread)


def _rank(value: Column, bounds: list[float], bits: int) -> Column:
    """Count how many of the 2 ** bits - 1 ascending bounds are below `value`, by binary search."""
    if not bounds:
        return lit(0)
    bounds_array = split(lit(",".join(map(repr, bounds))), ",").cast("array<double>")
    steps = lit([1 << bit for bit in reversed(range(bits))])
    return aggregate(
        steps,
        lit(0),
        lambda rank, step: when(
            value > bounds_array[rank + step - 1], rank + step
        ).otherwise(rank),
    )
