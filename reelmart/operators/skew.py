"""Mitigate data skew by distributing hot keys across tasks.

Adaptive query execution (AQE) also splits skewed partitions, but detects them by compressed size.
It misses hot keys whose rows compress well and cannot split a single map task's output. This module
detects the hottest keys by row count and salts them, leaving moderate skew to AQE.
"""

import math
from collections.abc import Sequence
from functools import cached_property
from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from reelmart.operators.sizes import (
    WORD_BYTES,
    estimated_bytes,
    collect_leaves,
    estimate_scan_bytes,
)

SALT = "_salt"

# A key is hot once it would fill a partition or reaches this fraction of rows, whichever is lower.
HOT_KEY_FRACTION = 0.01
SAMPLE_FRACTION = 0.01
MIN_SAMPLED_ROWS = 5
MIN_HOT_ROWS = round(MIN_SAMPLED_ROWS / SAMPLE_FRACTION)


class KeySample:
    """Lazily detects hot values for several keys of a table in a single scan."""

    def __init__(self, df: DataFrame, *keys: str | Sequence[str]):
        self.rows = df
        self._keys = [(key,) if isinstance(key, str) else tuple(key) for key in keys]

    def hot(self, key: Sequence[str]) -> list[int]:
        """Return the hashes of the key's hot values, or an empty list if the table is small."""
        return self._hot.get(tuple(key), [])

    @cached_property
    def _hot(self) -> dict[tuple[str, ...], list[int]]:
        if is_broadcastable(self.rows):
            return {}
        threshold = hot_key_threshold(self.rows)
        max_hot_keys = math.ceil(1 / threshold)
        top_k_args = lit(max_hot_keys), lit(
            min(max(10 * max_hot_keys, 10_000), 1_000_000)
        )
        hashes = array(*(xxhash64(*key) for key in self._keys)).alias("hashes")
        sample = self.rows.select(hashes).sample(fraction=SAMPLE_FRACTION, seed=0)
        top_k_exprs = (
            call_function("approx_top_k", col("hashes")[i], *top_k_args)
            for i in range(len(self._keys))
        )
        sample_count, *top_k_results = sample.agg(F.count("*"), *top_k_exprs).first()
        min_count = max(MIN_SAMPLED_ROWS, sample_count * threshold)
        return {
            key: [key_hash for key_hash, count in top_k if count >= min_count]
            for key, top_k in zip(self._keys, top_k_results)
        }


class SharedKeySample(KeySample):
    """A thread-safe `KeySample`. The first caller runs the scan while the others block."""

    def __init__(self, df: DataFrame, *keys: str | Sequence[str]):
        super().__init__(df, *keys)
        self._lock = Lock()

    def hot(self, key: Sequence[str]) -> list[int]:
        with self._lock:
            return super().hot(key)


class KeyCounts(KeySample):
    """Detects a key's hot values from precomputed row counts instead of sampling.

    `counts` has one row per value with its `count`, and may omit counts below MIN_HOT_ROWS.
    """

    def __init__(self, counts: DataFrame, key: str | Sequence[str], count: str):
        super().__init__(counts, key)
        self._count = col(count)

    @cached_property
    def _hot(self) -> dict[tuple[str, ...], list[int]]:
        (key,) = self._keys
        # Salting replicates a lookup row once per partition, which is not worth it for rarer values.
        frequent_keys = self.rows.where(
            self._count >= max(MIN_HOT_ROWS, shuffle_partitions(self.rows))
        )
        top_keys = frequent_keys.orderBy(self._count.desc()).limit(
            math.ceil(1 / hot_key_threshold(self.rows))
        )
        return {
            key: [key_hash for (key_hash,) in top_keys.select(xxhash64(*key)).collect()]
        }


def hot_key_threshold(df: DataFrame) -> float:
    return min(HOT_KEY_FRACTION, 1 / shuffle_partitions(df))


def salt_join_inputs(
    df: DataFrame,
    lookup: DataFrame,
    on: list[str],
    spread_by: str | None = None,
    keys_from: DataFrame | KeySample | None = None,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both sides of a many-to-one join and the join keys, adding `SALT` if any key is hot.

    Rows with a hot key are distributed across all partitions by the `spread_by` column, or by
    source partition ID if it is omitted. Only lookup rows for hot keys are replicated. Hot keys
    are sampled eagerly; pass `keys_from` as the sample source if `df` is expensive to compute.
    """
    if not isinstance(keys_from, KeySample):
        keys_from = KeySample(df if keys_from is None else keys_from, on)
    hot_hashes = [] if df.isStreaming else keys_from.hot(on)
    if not hot_hashes:
        return df, lookup, on

    # Equal keys must have the same hash on both sides, even if one side's type is wider.
    key_hash = xxhash64(*(col(name).try_cast(df.schema[name].dataType) for name in on))
    num_salts = shuffle_partitions(df)
    salt_source = xxhash64(spread_by) if spread_by else spark_partition_id()
    row_salt = when(
        key_hash.isin(hot_hashes), pmod(salt_source, num_salts).cast("int")
    ).otherwise(0)
    max_salt = when(key_hash.isin(hot_hashes), num_salts - 1).otherwise(0)
    return (
        df.withColumn(SALT, row_salt),
        lookup.withColumn(SALT, explode(sequence(lit(0), max_salt))),
        [*on, SALT],
    )


def replicate_rows(
    df: DataFrame, count: Column, index_col: str, block: int = 10_000
) -> DataFrame:
    """Replicate each row `count` times, with a zero-based copy index in `index_col`.

    Large counts are first split into blocks and repartitioned, so no single task explodes them.
    """
    last_index = count.cast("long") - 1
    block_starts = explode(sequence(lit(0), last_index, lit(block)))
    blocks = (
        df.where(count > 0)
        .withColumn("_start", block_starts)
        .repartition(*df.columns, "_start")
    )
    indices = sequence("_start", least(col("_start") + block - 1, last_index))
    return blocks.withColumn(index_col, explode(indices)).drop("_start")


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated scan size of `df` is within the session's broadcast threshold."""
    return estimate_scan_bytes(df) <= _broadcast_threshold(df)


def is_size_underestimated(df: DataFrame) -> bool:
    """Return whether Spark would plan to broadcast `df` even though it exceeds the threshold.

    Spark scales compressed file size by the fraction of columns read, so it can estimate millions
    of IDs at a few megabytes. `df` is only counted when Spark estimates its size this way.
    """
    threshold = _broadcast_threshold(df)
    if threshold < 0 or is_broadcastable(df):
        return False
    plan = df._jdf.queryExecution().optimizedPlan()
    if estimated_bytes(plan) > threshold or plan.stats().rowCount().isDefined():
        return False
    return df.count() * WORD_BYTES * (1 + len(df.columns)) > threshold


def _broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def input_bytes(df: DataFrame) -> int:
    """Estimate the unpruned size of the tables `df` reads. Unknown sizes yield a very large value."""
    return sum(
        map(estimated_bytes, collect_leaves(df._jdf.queryExecution().analyzed()))
    )


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
