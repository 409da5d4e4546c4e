"""Group near-duplicate documents by the Hamming distance of their SimHash fingerprints.

Fingerprints are deduplicated first, so any number of exact duplicates becomes one node. The 64 bits
are split into bands, and two fingerprints within the radius differ in at most `radius` bands. Each
combination of matching bands defines a table whose keys are hash-partitioned into cells. Cells are
compared with `bit_sliced`, and oversized cells are split into tiles across tasks. Each tile returns
only a spanning forest.
"""

import math
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from reelmart.llm.bit_sliced import find_close_pairs
from reelmart.llm.documents import (
    select_corpus_columns,
    apply_text_udf,
    row_key,
    repartition_if_small,
)
from reelmart.llm.words import Words, segment_positions
from reelmart.operators.components import connected_components
from reelmart.operators.joins import join_lookup
from reelmart.operators.skew import shuffle_partitions
from reelmart.scratch import materialize

TILE_ROWS = 8192
ROWS_PER_KEY = 256
MAX_TABLES = 128

_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


def near_duplicate_groups(
    docs: DataFrame, shingle_size: int = 4, radius: int = 4, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return `doc_id`, `fingerprint`, `component_id` and `row_key` (from id and text) per document.

    Fingerprints are linked if at most `radius` bits differ, and `component_id` is the smallest
    doc_id in the connected component. Texts without words all have fingerprint 0. Rows with null
    ids are linked as usual, and `component_id` is null only if every id in the group is null.
    """
    return _assign_groups(docs, shingle_size, radius, tile_rows).drop("group")


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 4, radius: int = 4
) -> DataFrame:
    """Keep one unchanged copy of the row with the smallest id in each near-duplicate group."""
    groups = _assign_groups(docs, shingle_size, radius, TILE_ROWS)
    min_id_rows = groups.where(col("doc_id").eqNullSafe(col("component_id")))
    canonical_keys = min_id_rows.groupBy("group").agg(
        F.min(struct("row_key", "doc_id")).alias("first")
    )
    # Plain non-null key columns let the join and the deduplication share one shuffle.
    canonical_keys = canonical_keys.select(
        "first.row_key", coalesce("first.doc_id", lit(0)).alias("id")
    )
    non_null_id = coalesce(col("doc_id").cast("long"), lit(0))
    rows = docs.select(
        row_key().alias("row_key"), non_null_id.alias("id"), struct("*").alias("row")
    )
    canonical_rows = rows.join(canonical_keys, ["row_key", "id"], "left_semi")
    return canonical_rows.dropDuplicates(["row_key", "id"]).select("row.*")


def compute_fingerprints(texts: pa.Array, shingle_size: int) -> np.ndarray:
    """Compute each text's SimHash as the strict bitwise majority of its shingle hashes.

    Shingles are hashed with XXH64 (seed 42) after ASCII lowercasing, and every occurrence counts.
    A text with fewer than `shingle_size` words is a single shingle.
    """
    words = Words.of(pc.ascii_lower(texts))
    shingle_counts = np.maximum(
        words.counts - shingle_size + 1, np.minimum(words.counts, 1)
    )
    text_indices = np.repeat(np.arange(len(texts)), shingle_counts)
    starts = words.offsets[text_indices] + segment_positions(shingle_counts)
    shingles = words.phrases(
        starts, np.minimum(starts + shingle_size, words.offsets[text_indices + 1])
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(42)), "<u8", len(starts)
    )

    bit_counts = np.empty((len(texts), 8, 8))
    for byte_index, byte_values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
        histogram = np.bincount(
            text_indices << 8 | byte_values, minlength=len(texts) << 8
        ).reshape(-1, 256)
        bit_counts[:, byte_index] = histogram.astype(float) @ _BITS_OF_BYTE
    majority = 2 * bit_counts.reshape(-1, 64) > shingle_counts[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()


def link_fingerprints(
    fingerprints: DataFrame, radius: int, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return edges connecting distinct `fingerprint`s just as all pairs within `radius` would."""
    if not 0 <= radius < 32:
        raise ValueError(f"radius must be from 0 to 31, not {radius}")
    n_fingerprints = fingerprints.count()
    masks = build_key_masks(n_fingerprints, radius)
    n_cells = math.ceil(
        max(
            2 * n_fingerprints / tile_rows,
            shuffle_partitions(fingerprints) / len(masks),
        )
    )
    keyed = fingerprints.select(
        "fingerprint", explode(lit(masks).cast("array<long>")).alias("mask")
    )
    key = xxhash64(col("fingerprint").bitwiseAND(col("mask")))
    keyed = keyed.withColumn("cell", pmod(key, lit(n_cells)))

    slice_counts = keyed.groupBy("mask", "cell").agg(
        ceil(count("*") / tile_rows).alias("slices")
    )
    oversized_cells = materialize(slice_counts.where(col("slices") > 1))
    sliced = join_lookup(
        keyed, oversized_cells, ["mask", "cell"], "left", spread_by="fingerprint"
    )
    n_slices = coalesce("slices", lit(1))
    tiles = sliced.select(
        *("fingerprint", "mask", "cell"),
        pmod(xxhash64("fingerprint", "mask"), n_slices).alias("slice"),
        explode(sequence(lit(0), n_slices - 1)).alias("other"),
    ).withColumns({"low": least("slice", "other"), "high": greatest("slice", "other")})
    grouped_tiles = tiles.drop("other").groupBy("mask", "cell", "low", "high")
    return grouped_tiles.applyInArrow(
        lambda tile: _build_spanning_forest(tile, radius), "a long, b long"
    )


def build_key_masks(n_fingerprints: int, radius: int) -> list[int]:
    """Return each table's key bitmask as a signed long. Larger corpora get more and longer keys.

    This affects only performance: every pair within `radius` shares a key in at least one table.
    """
    n_bands = radius + 1
    while (
        n_fingerprints > ROWS_PER_KEY << 64 * (n_bands - radius) // n_bands
        and math.comb(n_bands + 1, radius) <= MAX_TABLES
    ):
        n_bands += 1
    band_masks = [
        sum(1 << bit for bit in range(band, 64, n_bands)) for band in range(n_bands)
    ]
    masks = (sum(subset) for subset in combinations(band_masks, n_bands - radius))
    return [mask - (mask >> 63 << 64) for mask in masks]


def _assign_groups(
    docs: DataFrame, shingle_size: int, radius: int, tile_rows: int
) -> DataFrame:
    def fingerprint_batch(texts: pa.Array) -> dict:
        return {"bits": compute_fingerprints(texts, shingle_size)}

    fingerprint = apply_text_udf(docs.sparkSession, fingerprint_batch, "bits long")[
        "bits"
    ].alias("fingerprint")
    rows = materialize(
        repartition_if_small(select_corpus_columns(docs)).select(
            "doc_id", fingerprint, row_key().alias("row_key")
        )
    )
    distinct_fingerprints = materialize(
        rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    edges = link_fingerprints(distinct_fingerprints, radius, tile_rows)
    roots = connected_components(edges).toDF("fingerprint", "root")
    nodes = distinct_fingerprints.join(roots, "fingerprint", "left").select(
        "fingerprint", "first_id", coalesce("root", "fingerprint").alias("group")
    )
    nodes = materialize(nodes)
    component_ids = nodes.groupBy("group").agg(F.min("first_id").alias("component_id"))
    labelled_nodes = join_lookup(
        nodes, component_ids, "group", null_safe=True, spread_by="fingerprint"
    )
    joined = join_lookup(rows, labelled_nodes, "fingerprint", spread_by="row_key")
    return joined.select("doc_id", "fingerprint", "component_id", "row_key", "group")


def _build_spanning_forest(tile: pa.Table, radius: int) -> pa.Table:
    """Link a tile's close fingerprints that share a key, within one slice or across two."""
    mask, low, high = (tile[name][0].as_py() for name in ("mask", "low", "high"))
    fingerprints = tile["fingerprint"].to_numpy()
    is_candidate = tile["slice"].to_numpy() == high
    order = np.lexsort((fingerprints & mask, is_candidate))
    fingerprints = fingerprints[order]
    candidate_offset = int((~is_candidate).sum())
    candidates = fingerprints[candidate_offset:]
    queries = candidates if low == high else fingerprints[:candidate_offset]
    search = partial(np.searchsorted, candidates & mask, queries & mask)
    starts = np.arange(1, len(candidates) + 1) if low == high else search("left")

    roots = np.arange(len(fingerprints))
    free_bits = [bit for bit in range(64) if not mask >> bit & 1]
    unsigned = queries.view(np.uint64), candidates.view(np.uint64)
    for query_indices, candidate_indices in find_close_pairs(
        *unsigned, starts, search("right"), radius, free_bits
    ):
        roots = _union_sets(roots, query_indices, candidate_indices + candidate_offset)
    has_parent = roots != np.arange(len(fingerprints))
    return pa.table(
        {"a": fingerprints[has_parent], "b": fingerprints[roots[has_parent]]}
    )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge each pair's sets (union-find). `roots` maps every member to its set's minimum."""
    while True:
        left, right = roots[left], roots[right]
        is_disjoint = left != right
        if not is_disjoint.any():
            return roots
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
