"""Skew-resistant joins for data with hot keys."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    getbit,
    lit,
    max_by,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from reelmart.operators.skew import (
    SALT,
    KeySample,
    is_broadcastable,
    is_size_underestimated,
    salt_join_inputs,
)

# 16 MB of hashes.
MAX_BROADCAST_KEYS = 2_000_000
# A 16 MB Bloom filter. The false positive rate is 1% at 10 million keys and 50% at 64 million.
FILTER_WORDS = 1 << 21
BITS_PER_KEY = 3
MAX_FILTER_KEYS = 64_000_000
MAX_STREAM_LOOKUP_ROWS = 100_000


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    null_safe: bool = False,
    spread_by: str | None = None,
    keys_from: DataFrame | KeySample | None = None,
) -> DataFrame:
    """Join `rows` many-to-one to `lookup`. `how` must be inner or a left join type.

    The lookup is broadcast if its inputs are small. Spark would miss many of these cases because it
    estimates a join's size as the product of its sides. For larger lookups, both sides are shuffled
    and hot keys are salted; see `skew.salt_join_inputs` for `spread_by` and `keys_from`.

    Set `null_safe` if null is a valid key or the lookup is an aggregate; see `join_null_safe`.
    """
    on = [on] if isinstance(on, str) else list(on)
    # A stream cannot be sampled for hot keys, so count the lookup if its size is unknown.
    if is_broadcastable(lookup) or (
        rows.isStreaming and lookup.count() <= MAX_STREAM_LOOKUP_ROWS
    ):
        lookup = broadcast(lookup)
    else:
        rows, lookup, on = salt_join_inputs(
            rows, avoid_broadcast_if_large(lookup), on, spread_by, keys_from
        )
    joined = (
        join_null_safe(rows, lookup, on, how)
        if null_safe
        else rows.join(lookup, on, how)
    )
    return joined.drop(SALT)


def avoid_broadcast_if_large(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join if Spark would underestimate the size of `df` and broadcast it."""
    return df.hint("merge") if is_size_underestimated(df) else df


def narrow_to(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Prefilter `rows` to those that may match `keys` on its columns, without a shuffle.

    Use this before joining a large history table to a small batch. It is only an optimization:
    false positives may remain; see `split_by_keys`.
    """
    return split_by_keys(rows, keys)[0]


def filter_by_keys(
    rows: DataFrame, keys: DataFrame, keys_from: KeySample | None = None
) -> DataFrame:
    """Return exactly the rows that match the distinct `keys`, using null-safe equality.

    Only rows that pass the prefilter are shuffled, and none are if `keys` can be broadcast.
    """
    candidates = rows if is_broadcastable(keys) else narrow_to(rows, keys)
    return join_lookup(
        candidates, keys, keys.columns, "left_semi", null_safe=True, keys_from=keys_from
    )


def split_by_keys(rows: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches for `keys` and definite non-matches, shuffling neither.

    Broadcasts the key hashes if there are few, otherwise a fixed-size Bloom filter. All rows are
    returned as possible matches if `rows` is small or the keys would saturate the filter.
    """
    if is_broadcastable(rows) or (key_count := keys.count()) > MAX_FILTER_KEYS:
        return rows, rows.limit(0)
    digest = xxhash64(
        *(col(name).try_cast(rows.schema[name].dataType) for name in keys.columns)
    )
    if key_count <= MAX_BROADCAST_KEYS:
        key_filter = keys.select(digest.alias("_wanted"))
        condition = digest == col("_wanted")
    else:
        key_filter, condition = _build_bloom_filter(keys, digest)
    key_filter = broadcast(key_filter)
    return rows.join(key_filter, condition, "left_semi"), rows.join(
        key_filter, condition, "left_anti"
    )


def _build_bloom_filter(keys: DataFrame, digest: Column) -> tuple[DataFrame, Column]:
    """Return a Bloom filter with one row per 64-bit word, and the join condition to probe it.

    All bits for a given key are stored in the same word.
    """
    word_index = pmod(shiftright(digest, 6 * BITS_PER_KEY), lit(FILTER_WORDS))
    bits = [
        shiftright(digest, 6 * i).bitwiseAND(63).cast("int")
        for i in range(BITS_PER_KEY)
    ]
    masks = (call_function("shiftleft", lit(1).cast("long"), bit) for bit in bits)
    bitmap = bit_or(reduce(lambda a, b: a.bitwiseOR(b), masks)).alias("_bits")
    bit_checks = (getbit("_bits", bit) == 1 for bit in bits)
    condition = reduce(operator.and_, bit_checks, word_index == col("_word"))
    return keys.groupBy(word_index.alias("_word")).agg(bitmap), condition


def flag_known_keys(
    rows: DataFrame, known_keys: DataFrame, key: str, flag_col: str, **join_options
) -> DataFrame:
    """Add a boolean column indicating whether each row's key is in `known_keys`.

    The key must be unique in `known_keys`.
    """
    joined = join_lookup(
        rows,
        known_keys.select(key, lit(True).alias(flag_col)),
        key,
        "left",
        **join_options,
    )
    return joined.select(*rows.columns, col(flag_col).isNotNull().alias(flag_col))


def join_null_safe(
    rows: DataFrame, other: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on shared column names with null-safe equality. `how` must be inner or a left join type.

    Also useful for joining rows to an aggregate on the same key. A regular join would reuse the
    aggregate's partitioning, which prevents adaptive query execution (AQE) from splitting a hot
    key. A null-safe join key forces the separate shuffle on each side that AQE needs.
    """
    aliases = {name: f"_other_{name}" for name in on}
    conditions = (col(name).eqNullSafe(col(alias)) for name, alias in aliases.items())
    joined = rows.join(
        other.withColumnsRenamed(aliases), reduce(operator.and_, conditions), how
    )
    return joined.drop(*aliases.values())


def latest_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key according to `order_by`, with nulls sorting lowest.

    Uses an aggregate instead of a window so partial aggregation reduces hot keys before the shuffle.
    """
    value_cols = [name for name in rows.columns if name not in key]
    latest = max_by(struct(*value_cols), struct(*order_by)).alias("_latest")
    return rows.groupBy(*key).agg(latest).select(*key, "_latest.*").select(rows.columns)
