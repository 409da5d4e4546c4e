"""Exact self-join of documents on the Jaccard similarity of their word shingle sets.

Documents with identical sets are deduplicated into one equivalence class. Two sets match, or are
linked, if they meet the similarity threshold. A set of n shingles can have at most
n - ceil(similarity * n) of them, its slack, missing from a match. No step below drops a match:

1. Pruning: a set with more unique shingles (found in no other set) than its slack has no match.
   Counting them in the lowest part of the hash range is enough to prune most of a corpus.
2. Prefix filtering: matching sets share one of their slack + 1 rarest shingles. Each shingle maps
   to a blocking key, `cell`, and a set is assigned to the cells of its prefix. Shingles from the
   same passage mostly map to the same cell.
3. Verification: a task indexes a cell and uses `t_occurrence` to find sets with enough overlap.
4. Skew handling: a cell too large for one task is split into slices, each searched together with
   the cell's most central set, its hub. Sets connected to the hub are marked `settled`. Only the
   rest are searched against the other slices, so a huge group of near-duplicates costs about as
   much as scanning it.

Shingles are compared by 64-bit hashes, and sets by 128-bit digests.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftleft,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from reelmart.llm.documents import (
    select_corpus_columns,
    apply_text_udf,
    row_key,
    repartition_if_small,
)
from reelmart.llm.t_occurrence import InvertedIndex
from reelmart.llm.words import Words, lengths_to_offsets
from reelmart.operators.components import connected_components
from reelmart.operators.joins import join_lookup, narrow_to
from reelmart.operators.skew import input_bytes, shuffle_partitions
from reelmart.scratch import Scratch, materialize

SHINGLE_SIZE = 5
MIN_SIMILARITY = 0.8
SETS_PER_SLICE = 512
# A larger set counts as several, which limits a slice to about 2 million shingles.
SHINGLES_PER_PLACE = 4096
# Step 1 samples a fraction RANGE_MARGIN * (1 - similarity) of the hash range.
RANGE_MARGIN = 1.6
HASH_BYTES_PER_TASK = 8 << 20

_CLASS_COLUMNS = ["digest", "digest_low"]
_TILE_COLUMNS = ["cell", "low", "high"]


@dataclass(frozen=True)
class SimilarPairs:
    """Result of `find_similar_pairs`.

    `members` has `doc_id`, `n_shingles` and `class_id`, the smallest id with the same shingle set.
    `pairs` has one row per matching pair of classes: `class_a`, `class_b`, `overlap`, `similarity`.
    """

    members: DataFrame
    pairs: DataFrame


def find_similar_groups(
    docs: DataFrame,
    shingle: int = SHINGLE_SIZE,
    min_similarity: float = MIN_SIMILARITY,
    slice_sets: int = SETS_PER_SLICE,
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns one row per document: `doc_id`, `n_shingles`, `component_id` (the smallest id in its
    component) and `class_id` (the smallest id with the same shingle set).

    Only ASCII letters are lowercased. A text with fewer than `shingle` words is a single shingle.
    A null text or one without words matches nothing. Each row is a separate document, even with a
    duplicate or null id. An output id is null only if all the rows it represents have null ids.
    """
    tables = _JoinTables(docs, shingle, min_similarity, slice_sets)
    roots = connected_components(tables.spanning_links())
    nodes = tables.sets.join(roots, "node", "left").select(
        *_CLASS_COLUMNS, "class_id", coalesce("root", "node").alias("group")
    )
    nodes = materialize(nodes)
    component_ids = nodes.groupBy("group").agg(F.min("class_id").alias("component_id"))
    labeled = join_lookup(
        nodes, component_ids, "group", null_safe=True, spread_by="digest"
    )
    classes = tables.classes.join(
        labeled.select(*_CLASS_COLUMNS, "component_id"), _CLASS_COLUMNS, "left"
    )
    component_id = coalesce("component_id", "class_id").alias("component_id")
    return tables.members(classes).select(
        "doc_id", "n_shingles", component_id, "class_id"
    )


def find_similar_pairs(
    docs: DataFrame,
    shingle: int = SHINGLE_SIZE,
    min_similarity: float = MIN_SIMILARITY,
    slice_sets: int = SETS_PER_SLICE,
) -> SimilarPairs:
    """Find every matching pair of classes.

    `find_similar_groups` handles edge cases the same way, but finds only enough pairs to connect
    each component. Exact duplicates are never expanded into pairs, but n distinct near-duplicates
    of one text can produce n^2 / 2 pairs.
    """
    tables = _JoinTables(docs, shingle, min_similarity, slice_sets)
    members = tables.members(tables.classes).select("doc_id", "n_shingles", "class_id")
    return SimilarPairs(members, tables.all_links())


def link_counts(
    docs: DataFrame,
    shingle: int = SHINGLE_SIZE,
    min_similarity: float = MIN_SIMILARITY,
    slice_sets: int = SETS_PER_SLICE,
) -> DataFrame:
    """Count the other rows that each document matches.

    Returns one row per document: `doc_id`, `n_shingles`, `class_id` and the count, `n_links`.

    Exact duplicates are counted without being paired, so the cost is that of `find_similar_pairs`.
    Edge cases follow `find_similar_groups`: duplicate rows match each other, and a row without
    words matches nothing.
    """
    tables = _JoinTables(docs, shingle, min_similarity, slice_sets)
    directions = (
        struct(col(a).alias("node"), col(b).alias("partner")) for a, b in ("ab", "ba")
    )
    edges = materialize(tables.node_links().select(inline(array(*directions))))
    nodes = tables.sets.select(*_CLASS_COLUMNS, "node")
    weights = nodes.join(tables.classes, _CLASS_COLUMNS).select(
        col("node").alias("partner"), "copies"
    )
    match_counts = join_lookup(edges, weights, "partner", spread_by="node").groupBy(
        "node"
    )
    match_counts = match_counts.agg(F.sum("copies").alias("others")).join(nodes, "node")
    members = tables.members(tables.classes.join(match_counts, _CLASS_COLUMNS, "left"))
    n_links = zeroifnull(col("copies") - 1) + zeroifnull("others")
    return members.select("doc_id", "n_shingles", "class_id", n_links.alias("n_links"))


def build_shingle_sets(texts: pa.Array, shingle: int) -> list[np.ndarray]:
    """Return the distinct shingle hashes of each text in ascending order."""
    words = Words.of(pc.ascii_lower(texts))
    starts = words.window_starts(shingle)
    hashes = words.window_hashes(starts, shingle).view(np.int64)
    sets = []
    for start, end in pairwise(np.searchsorted(starts, words.offsets).tolist()):
        sorted_hashes = np.sort(hashes[start:end])
        sets.append(
            np.delete(
                sorted_hashes, np.flatnonzero(sorted_hashes[1:] == sorted_hashes[:-1])
            )
        )
    for i in np.flatnonzero((words.counts > 0) & (words.counts < shingle)):
        text_hash = xxhash.xxh3_64_digest(
            words.hashes[words.offsets[i] : words.offsets[i + 1]]
        )
        sets[i] = np.frombuffer(text_hash, np.int64)
    return sets


class _JoinTables:
    """Intermediate tables of the join, each materialized once in the shared scratch directory."""

    def __init__(
        self, docs: DataFrame, shingle: int, min_similarity: float, slice_sets: int
    ):
        if not 0 < min_similarity <= 1:
            raise ValueError(
                f"min_similarity must be above 0 and at most 1, not {min_similarity}"
            )
        self._shingle = shingle
        self._slice_sets = slice_sets
        self._bar = Fraction(min_similarity).limit_denominator(1_000_000)
        self._texts = repartition_if_small(select_corpus_columns(docs)).withColumn(
            "row_key", row_key()
        )
        with Scratch(docs.sparkSession) as scratch:
            summaries = scratch.materialize(self._summaries())
            self._rows = materialize(summaries.drop("lowest"))
            self.classes = materialize(self._classes(summaries))
        self.sets = materialize(self._sets())
        self._places = materialize(self._cells())

    def members(self, classes: DataFrame) -> DataFrame:
        """Join each document to its class. A document without shingles forms its own class."""
        docs = self._rows.withColumnRenamed("size", "n_shingles")
        docs = join_lookup(
            docs, classes.drop("row_key"), _CLASS_COLUMNS, "left", spread_by="row_key"
        )
        singleton_id = when(col("n_shingles") == 0, col("doc_id"))
        return docs.withColumn("class_id", singleton_id.otherwise(col("class_id")))

    def spanning_links(self) -> DataFrame:
        """Return edges between the `node`s of `sets` that give the same components as all links."""
        cells = self._places.groupBy("cell").agg(
            F.min("node").alias("hub"),
            F.max("node").alias("last"),
            self._slices().alias("slices"),
        )
        cells = materialize(cells.where(col("hub") != col("last")))
        assignments = join_lookup(self._places, cells, "cell", spread_by="node")
        hashed_slice = array(pmod(xxhash64("node"), col("slices")))
        slice_ids = when(
            col("node") == col("hub"), _index_range(col("slices"))
        ).otherwise(hashed_slice)
        sliced = assignments.withColumn("slice", explode(slice_ids)).withColumn(
            "other", col("slice")
        )
        schema = "cell long, node long, size long, shared long, root long"
        components = materialize(self._search(sliced, _Tile.components, schema))

        skewed_cells = cells.where(col("slices") > 1)
        if not skewed_cells.isEmpty():
            skewed_nodes = join_lookup(
                components, skewed_cells, "cell", spread_by="node"
            ).distinct()
            skewed_nodes = skewed_nodes.withColumn("settled", col("root") == col("hub"))
            components = components.union(
                self._search(self._paired(skewed_nodes), _Tile.components, schema)
            )
        return components.select("node", "root")

    def node_links(self) -> DataFrame:
        """Return one row per matching pair of nodes, `a` and `b`."""
        tiles = self._paired(self._places.withColumn("settled", lit(False)))
        schema = "a long, b long, class_a long, class_b long, overlap long, similarity double"
        return self._search(tiles, _Tile.links, schema).distinct()

    def all_links(self) -> DataFrame:
        links = self.node_links()
        class_ids = sort_array(array("class_a", "class_b"))
        return links.withColumns(
            {"class_a": class_ids[0], "class_b": class_ids[1]}
        ).drop("a", "b")

    def _summaries(self) -> DataFrame:
        """Compute each document's set size, set digest and hashes in the sampled range (`lowest`)."""
        shingle = self._shingle
        sample_fraction = RANGE_MARGIN * (1 - self._bar)
        hash_cutoff = min(int(sample_fraction * 2**64), 2**64 - 1) - 2**63

        def summarise(texts: pa.Array) -> dict:
            sets = build_shingle_sets(texts, shingle)
            digests = np.frombuffer(
                b"".join(map(xxhash.xxh3_128_digest, sets)), np.int64
            )
            return {
                "size": list(map(len, sets)),
                "digest": digests[0::2],
                "digest_low": digests[1::2],
                "lowest": _to_list_array(
                    [hashes[: hashes.searchsorted(hash_cutoff)] for hashes in sets]
                ),
            }

        schema = "size long, digest long, digest_low long, lowest array<long>"
        summary = apply_text_udf(self._texts.sparkSession, summarise, schema).alias(
            "summary"
        )
        return self._texts.select("*", summary).select("doc_id", "row_key", "summary.*")

    def _classes(self, summaries: DataFrame) -> DataFrame:
        """Deduplicate shingle sets into classes, each with a representative `row_key`.

        `copies` is the number of documents in the class, and `own` is a lower bound on the number
        of shingles unique to it.
        """
        postings = summaries.select("digest", explode("lowest").alias("shingle"))
        digest_ranges = postings.groupBy("shingle").agg(
            F.min("digest").alias("digest"), F.max("digest").alias("last")
        )
        unique_counts = (
            digest_ranges.where(col("digest") == col("last")).groupBy("digest").count()
        )
        classes = self._rows.where(col("size") > 0).groupBy(*_CLASS_COLUMNS, "size")
        classes = classes.agg(
            F.min("doc_id").alias("class_id"),
            F.min("row_key").alias("row_key"),
            F.count("*").alias("copies"),
        )
        # Postings store only half of the digest, so ignore the count if two classes collide on it.
        is_unique_digest = F.count("*").over(Window.partitionBy("digest")) == 1
        n_unique = coalesce(when(is_unique_digest, col("count")), lit(0))
        return (
            classes.join(unique_counts, "digest", "left")
            .withColumn("own", n_unique)
            .drop("count")
        )

    def _sets(self) -> DataFrame:
        """Return the classes that may have a match, with all their `shingles` and a `node` id.

        Sets with a lower fraction of unique shingles get lower ids, so central sets sort first.
        """
        shingle = self._shingle
        classes = self.classes.where(col("own") <= self._slack())

        def hash_shingles(texts: pa.Array) -> dict:
            return {"shingles": _to_list_array(build_shingle_sets(texts, shingle))}

        texts = narrow_to(self._texts, classes.select("row_key")).dropDuplicates(
            ["row_key"]
        )
        shingles = apply_text_udf(
            texts.sparkSession, hash_shingles, "shingles array<long>"
        )["shingles"]
        uniqueness_bits = shiftleft(floor(127 * col("own") / col("size")), 56)
        node = (uniqueness_bits + monotonically_increasing_id()).alias("node")
        candidates = texts.join(classes, "row_key")
        return candidates.select(
            *_CLASS_COLUMNS, "class_id", "size", node, shingles.alias("shingles")
        )

    def _cells(self) -> DataFrame:
        """Assign each set to the cells of its prefix shingles, returning one row per set and cell.

        `shared` counts the set's shingles that also occur in another set. A shingle's cell is the
        smallest node id containing it. All sets order their shingles by frequency and then by cell,
        which is enough to determine the cells of a prefix.
        """
        postings = self.sets.select(
            "node", "size", explode("shingles").alias("shingle")
        )
        shingle_stats = postings.groupBy("shingle").agg(
            F.count("*").alias("frequency"), F.min("node").alias("cell")
        )
        shingle_stats = materialize(shingle_stats.where(col("frequency") > 1))
        shared_postings = join_lookup(
            postings, shingle_stats, "shingle", spread_by="node"
        )
        runs = shared_postings.groupBy("node", "size", "frequency", "cell").count()

        node_window = Window.partitionBy("node").orderBy("frequency", "cell")
        full_window = node_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        running_window = node_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        runs = runs.withColumns(
            {
                "shared": F.sum("count").over(full_window),
                "reached": F.sum("count").over(running_window),
            }
        )
        n_preceding = col("size") - col("shared") + col("reached") - col("count")
        prefix = runs.where(n_preceding <= self._slack())
        return prefix.select("cell", "node", "size", "shared").distinct()

    def _paired(self, assignments: DataFrame) -> DataFrame:
        """Hash each cell's sets into slices and pair every unsettled slice with every slice."""
        is_settled = col("settled")
        slice_counts = assignments.groupBy("cell").agg(
            self._slices(~is_settled).alias("n_open"),
            self._slices(is_settled).alias("n_settled"),
        )
        assignments = join_lookup(
            assignments, materialize(slice_counts), "cell", spread_by="node"
        )
        node_hash = xxhash64("node")
        n_open = col("n_open")
        n_settled = col("n_settled")
        slice_id = when(is_settled, n_open + pmod(node_hash, n_settled)).otherwise(
            pmod(node_hash, n_open)
        )
        paired_slice_ids = _index_range(
            when(is_settled, n_open).otherwise(n_open + n_settled)
        )
        sliced = assignments.where(n_open > 0).withColumn("slice", slice_id)
        return sliced.withColumn("other", explode(paired_slice_ids))

    def _search(
        self, assignments: DataFrame, method: Callable, schema: str
    ) -> DataFrame:
        """Apply a `_Tile` method to each pair of slices."""
        threshold = self._bar
        tiles = assignments.select(
            *("cell", "node", "shared", "slice"),
            least("slice", "other").alias("low"),
            greatest("slice", "other").alias("high"),
        ).join(self.sets.drop(*_CLASS_COLUMNS), "node")
        n_tasks = math.ceil(input_bytes(self.sets) / HASH_BYTES_PER_TASK)
        tiles = tiles.repartition(
            max(n_tasks, shuffle_partitions(tiles)), *_TILE_COLUMNS
        )
        return tiles.groupBy(*_TILE_COLUMNS).applyInArrow(
            lambda table: method(_Tile(table, threshold)), schema
        )

    def _slack(self) -> Column:
        scaled_slack = col("size") * (self._bar.denominator - self._bar.numerator)
        return call_function("div", scaled_slack, lit(self._bar.denominator))

    def _slices(self, condition: Column | None = None) -> Column:
        weight = ceil(col("size") / SHINGLES_PER_PLACE)
        weight = weight if condition is None else weight * condition.cast("int")
        return ceil(F.sum(weight) / self._slice_sets)


class _Tile:
    """In-memory similarity search within one slice or across two slices."""

    def __init__(self, table: pa.Table, threshold: Fraction):
        self._rows = table.sort_by("node")
        self._bar = threshold
        shingles = self._rows["shingles"].combine_chunks()
        self._sizes, self._shared, self._slices = (
            self._rows[name].to_numpy() for name in ("size", "shared", "slice")
        )
        self._is_across = table["low"][0] != table["high"][0]
        self._index = InvertedIndex(
            shingles.flatten().to_numpy(), lengths_to_offsets(self._sizes)
        )

    def components(self) -> pa.Table:
        """Label each set with its `root`, the smallest node in its connected component.

        Uses breadth-first search, excluding visited sets from later index lookups.
        """
        roots = np.arange(len(self._rows))
        unvisited = np.ones(len(self._rows), bool)
        for root in range(len(roots)):
            queue, unvisited[root] = [root] if unvisited[root] else [], False
            for member in queue:
                matches = [match for match, _ in self._partners(member, unvisited)]
                roots[matches], unvisited[matches] = root, False
                queue += matches
        nodes = self._rows.select(["cell", "node", "size", "shared"])
        return nodes.append_column("root", nodes["node"].take(roots))

    def links(self) -> pa.Table:
        indices = np.arange(len(self._rows))
        matches = [
            (a, *match) for a in indices for match in self._partners(a, indices > a)
        ]
        a, b, overlap = np.array(matches, np.int64).reshape(-1, 3).T
        nodes = self._rows["node"]
        class_ids = self._rows["class_id"]
        return pa.table(
            {
                "a": nodes.take(a),
                "b": nodes.take(b),
                "class_a": class_ids.take(a),
                "class_b": class_ids.take(b),
                "overlap": overlap,
                "similarity": overlap / (self._sizes[a] + self._sizes[b] - overlap),
            }
        )

    def _partners(
        self, query: int, is_candidate: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield the index and intersection size of each candidate set that matches `query`."""
        numerator = self._bar.numerator
        denominator = self._bar.denominator
        min_overlap = -(
            -numerator * (self._sizes + self._sizes[query]) // (numerator + denominator)
        )
        is_candidate = is_candidate & (
            min_overlap <= np.minimum(self._shared, self._shared[query])
        )
        if self._is_across:
            is_candidate &= self._slices != self._slices[query]
        if candidates := np.flatnonzero(is_candidate).tolist():
            for candidate, overlap in self._index.search(
                query, candidates, min_overlap[is_candidate].min()
            ):
                if overlap >= min_overlap[candidate]:
                    yield candidate, overlap


def _to_list_array(arrays: list[np.ndarray]) -> pa.ListArray:
    offsets = lengths_to_offsets(np.fromiter(map(len, arrays), np.int64, len(arrays)))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), np.concatenate(arrays))


def _index_range(count: Column) -> Column:
    """Return the array 0 to count - 1. `count` must be at least 1."""
    return sequence(lit(0), count - 1)
