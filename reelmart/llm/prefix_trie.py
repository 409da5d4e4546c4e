"""Build a trie of conversation prefixes to measure the savings from prefix caching.

Turns are hashed to 128-bit digests before any shuffle. Conversations are sharded by id range to
avoid skew, even when a third of them share the same first turn or are exact duplicates.

1. Each shard builds an inverted index from (position, turn) to a bitset of its conversations. In a
   depth-first traversal, ANDing a node's bitset with those postings gives its children. Their
   popcounts are the conversation counts, and the remaining bits are conversations that end there.
2. A node that spans multiple shards is owned by the shard with its smallest conversation id.
3. Each shard computes partial counts over its subtrees, which are then aggregated by node.
"""

import hashlib
import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    concat,
    left,
    length,
    lit,
    octet_length,
    sha2,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelmart.llm.documents import ship_library, text_or_empty
from reelmart.llm.words import lengths_to_offsets
from reelmart.operators.joins import join_lookup
from reelmart.operators.skew import input_bytes
from reelmart.scratch import Scratch, materialize

SHARD_TURNS = 16_384
TURN_BYTES_PER_TASK = 32 << 20
KEY_BYTES = 16
BATCH_ROWS = 8192

ROOT_KEY = bytes(KEY_BYTES)

# A shard is identified by its first conversation id. Its nodes are numbered in preorder, so a
# subtree is the contiguous range of `n_nodes` nodes starting at `number`.
_SHARD_NODES_SCHEMA = """
    shard long, number int, parent_number int, n_nodes int, node binary, depth long, conv_id long,
    n_convs long, n_bytes long, ends array<long>
"""
_PARTIAL_COUNTS_SCHEMA = """
    node binary, parent binary, conv_id long, depth long, parent_conv_id long, n_convs long,
    n_children long, n_leaves long, saved_bytes long
"""

Conversation = tuple[int, list[tuple[bytes, int]]]


@dataclass(frozen=True)
class PrefixTrie:
    """`nodes` has one row per distinct conversation prefix, including the root at `depth` 0:

    - `node` and `parent`: digests of the prefix with and without its last turn;
    - `conv_id` and `parent_conv_id`: the smallest conversation id with each of those prefixes;
    - `n_convs`, `n_children`, `n_leaves`: counts of its conversations, children and subtree leaves;
    - `saved_bytes`: bytes of UTF-8 text saved by storing each turn in its subtree once.

    `ends` lists in `conv_ids` the conversations that end at a `node`. A long list is split across
    rows, each an ascending run, and the runs of a node never overlap.
    """

    nodes: DataFrame
    ends: DataFrame


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    shard_turns: int = SHARD_TURNS,
) -> PrefixTrie:
    """Build the prefix trie from `turns`, which has columns `conv_id`, `turn`, `role` and `text`.

    Turns are equal if their role and text match, treating nulls as empty strings. They are ordered
    by `turn`, nulls first, with ties broken by digest. Duplicate rows count as separate turns, and
    rows with a null `conv_id` are dropped. `conversations` may supply additional ids in `conv_id`;
    those without turns end at the root. If there are no conversations, the trie has no root.
    A task holds about `shard_turns` digests in memory, or one conversation's if that is longer.
    """
    spark = turns.sparkSession

    def build_shard_tries(rows: Iterator[tuple]) -> Iterator[tuple]:
        return chain.from_iterable(
            map(_iter_shard_nodes, _iter_shards(rows, shard_turns))
        )

    with Scratch(spark) as scratch:
        digests = scratch.materialize(_hash_turns(turns, conversations))
        n_partitions = math.ceil(input_bytes(digests) / TURN_BYTES_PER_TASK)
        n_partitions = max(n_partitions, spark.sparkContext.defaultParallelism)
        partitioned = digests.repartitionByRange(n_partitions, "conv_id")
        sorted_turns = partitioned.sortWithinPartitions("conv_id", "turn", "key").drop(
            "turn"
        )
        shard_nodes = materialize(
            _map_partitions_in_order(
                sorted_turns, build_shard_tries, _SHARD_NODES_SCHEMA
            )
        )

    ends = shard_nodes.where(F.size("ends") > 0).select(
        "node", col("ends").alias("conv_ids")
    )
    return PrefixTrie(_merge_partial_counts(shard_nodes), ends)


def compute_end_digests(ends: DataFrame) -> DataFrame:
    """Hash the comma-separated decimal ids of each `node` in `PrefixTrie.ends` as `ends_sha256`.

    Runs are hashed incrementally, so a node's full id list is never held in memory.
    """

    def hash_runs(rows: Iterable[tuple[bytes, str]]) -> Iterator[tuple[bytes, str]]:
        for node, runs in groupby(rows, itemgetter(0)):
            digest = hashlib.sha256(next(runs)[1].encode())
            for _, run in runs:
                digest.update(f",{run}".encode())
            yield node, digest.hexdigest()

    sorted_runs = ends.repartition("node").sortWithinPartitions(
        "node", col("conv_ids")[0]
    )
    run_strings = sorted_runs.select(
        "node", array_join(col("conv_ids").cast("array<string>"), ",")
    )
    return _map_partitions_in_order(
        run_strings, hash_runs, "node binary, ends_sha256 string"
    )


def _hash_turns(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Compute each turn's `key` and `n_bytes`, adding a null-key row per id in `conversations`."""
    role = coalesce(col("role").cast("string"), lit(""))
    hash_input = concat(length(role).cast("string"), lit(":"), role, text_or_empty())
    conv_id = col("conv_id").cast("long")
    hashed_turns = turns.select(
        conv_id,
        "turn",
        unhex(left(sha2(hash_input, 256), lit(2 * KEY_BYTES))).alias("key"),
        octet_length(text_or_empty()).alias("n_bytes"),
    )
    if conversations is not None:
        distinct_ids = conversations.select(conv_id).distinct()
        hashed_turns = hashed_turns.unionByName(distinct_ids, allowMissingColumns=True)
    return hashed_turns.dropna(subset="conv_id")


def _iter_shards(
    rows: Iterable[tuple], shard_turns: int
) -> Iterator[list[Conversation]]:
    shard, size = [], 0
    for conv_id, turns in groupby(rows, itemgetter(0)):
        path = [(key, n_bytes) for _, key, n_bytes in turns if key]
        shard.append((conv_id, path))
        size += len(path) + 1
        if size >= shard_turns:
            yield shard
            shard, size = [], 0
    if shard:
        yield shard


def _iter_shard_nodes(shard: list[Conversation]) -> Iterator[tuple]:
    """Generate `_SHARD_NODES_SCHEMA` rows. Bit i of a bitset is the shard's i-th conversation."""
    postings = defaultdict(int)
    ends_by_depth = defaultdict(int)
    for conv_index, (_, path) in enumerate(shard):
        bit = 1 << conv_index
        ends_by_depth[len(path)] |= bit
        for position, (turn, _) in enumerate(path):
            postings[position, turn] |= bit

    nodes, parents = [], []
    stack = [((1 << len(shard)) - 1, ROOT_KEY, 0, 0, 0, -1)]
    while stack:
        members, node, depth, first_index, n_bytes, parent = stack.pop()
        ended = members & ends_by_depth[depth]
        ended_ids = [shard[conv_index][0] for conv_index in _places(ended)]
        nodes.append(
            (
                node,
                depth,
                shard[first_index][0],
                members.bit_count(),
                n_bytes,
                ended_ids,
            )
        )
        parents.append(parent)
        remaining = members ^ ended
        while remaining:
            first_index = _lowest_set_bit(remaining)
            turn, n_bytes = shard[first_index][1][depth]
            child_members = remaining & postings[depth, turn]
            key = hashlib.blake2b(node + turn, digest_size=KEY_BYTES).digest()
            stack.append(
                (child_members, key, depth + 1, first_index, n_bytes, len(nodes) - 1)
            )
            remaining ^= child_members

    subtree_sizes = [1] * len(nodes)
    for node_index in range(len(nodes) - 1, 0, -1):
        subtree_sizes[parents[node_index]] += subtree_sizes[node_index]
    return (
        (shard[0][0], i, parents[i], subtree_sizes[i], *node)
        for i, node in enumerate(nodes)
    )


def _lowest_set_bit(bitset: int) -> int:
    return (bitset & -bitset).bit_length() - 1


def _places(bitset: int) -> Iterator[int]:
    while bitset:
        yield _lowest_set_bit(bitset)
        bitset &= bitset - 1


def _merge_partial_counts(shard_nodes: DataFrame) -> DataFrame:
    shard_nodes = shard_nodes.withColumn(
        "goes_on", col("n_convs") > F.size("ends")
    ).drop("ends")
    cross_shard_nodes = shard_nodes.groupBy("node").agg(
        F.min("conv_id").alias("first"),
        F.max("conv_id").alias("last"),
        bool_or("goes_on").alias("has_child"),
    )
    cross_shard_nodes = cross_shard_nodes.where(col("first") != col("last")).drop(
        "last"
    )
    enriched_nodes = join_lookup(
        shard_nodes, cross_shard_nodes, "node", "left", spread_by="shard"
    ).withColumns(
        {
            "first": coalesce("first", "conv_id"),
            "has_child": coalesce("has_child", "goes_on"),
        }
    )
    partial_counts = enriched_nodes.groupBy("shard").applyInArrow(
        _compute_partial_counts, _PARTIAL_COUNTS_SCHEMA
    )
    sum_columns = ("n_convs", "n_children", "n_leaves", "saved_bytes")
    grouped = partial_counts.groupBy(
        [name for name in partial_counts.columns if name not in sum_columns]
    )
    return grouped.agg(*(F.sum(name).alias(name) for name in sum_columns))


def _compute_partial_counts(shard: pa.Table) -> pa.Table:
    """Compute one shard's contribution to the counts of each of its nodes."""
    shard = shard.sort_by("number")
    node_index, parent_index, n_nodes, n_convs, n_bytes = (
        shard[name].to_numpy()
        for name in ("number", "parent_number", "n_nodes", "n_convs", "n_bytes")
    )
    is_owned = shard["first"].to_numpy() == shard["conv_id"].to_numpy()

    def sum_subtrees(values: np.ndarray) -> np.ndarray:
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[node_index + n_nodes] - prefix_sums[node_index]

    nullable_parent_index = pa.array(parent_index, mask=parent_index < 0)
    return pa.table(
        {
            "node": shard["node"],
            "parent": shard["node"].take(nullable_parent_index),
            "conv_id": shard["first"],
            "depth": shard["depth"],
            "parent_conv_id": shard["first"].take(nullable_parent_index),
            "n_convs": n_convs,
            "n_children": np.bincount(
                parent_index[is_owned & (parent_index >= 0)], minlength=len(shard)
            ),
            "n_leaves": sum_subtrees(is_owned & ~shard["has_child"].to_numpy()),
            "saved_bytes": sum_subtrees((n_convs - is_owned) * n_bytes),
        }
    )


def _map_partitions_in_order(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str
) -> DataFrame:
    """Apply `func` to each partition's rows in order, holding one Arrow batch at a time."""
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        row_batches = (zip(*batch.to_pydict().values()) for batch in batches)
        results = func(chain.from_iterable(row_batches))
        while output_rows := list(islice(results, BATCH_ROWS)):
            yield pa.record_batch(list(map(list, zip(*output_rows))), arrow_schema)

    return df.mapInArrow(process_partition, schema)
