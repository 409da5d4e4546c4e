"""Align the tokens of two tokenizers, A and B, for cross-tokenizer model distillation.

Both token sequences decode to the same bytes, so each token has a cumulative end offset. B's end
offsets go into a hash table that maps offset to index, which is probed with A's. The shared offsets
split both id sequences into groups that decode to the same bytes. A link is a pair of tokens with
the same end offset, i.e. the last A token and the last B token of a group.

In a link, one token is a suffix of the other. The number of distinct pairs is therefore bounded by
roughly the total bytes in both vocabularies (under a million), so the pair counts can be broadcast
for any corpus.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from reelmart.llm.documents import (
    select_corpus_columns,
    map_chunks,
    ship_library,
    repartition_if_small,
)
from reelmart.llm.spelled_tokens import TokenizerPair, prepend_space
from reelmart.llm.words import (
    iter_chunks,
    from_bytes,
    lengths_to_offsets,
    to_python_strings,
    raw_bytes,
    segment_sums,
)
from reelmart.scratch import materialize

# Alignment uses 100x the text size in memory, so process chunks that fit in the CPU cache.
RUN_BYTES = 64 << 10

_ALIGNMENT_SCHEMA = """
    doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, links binary
"""
_LINK_COUNTS_SCHEMA = "a_id long, b_id long, count long"


def align_tokens(docs_df: DataFrame, tokenizer_a: str, tokenizer_b: str) -> DataFrame:
    """Align the two tokenizations of each full text, with a space prepended.

    Tokenizers are given as file paths; see `spelled_tokens`. Returns one row per input row, with
    `doc_id`, the token counts `n_a` and `n_b`, `n_groups`, `n_links`, and:

    - `groups`: the token ids in decimal, e.g. `a1,a2|b1;a3|b2,b3`.
    - `links`: the packed A and B ids of each link, in order. Decode them with `unpack_links`.

    Special tokens are neither added nor recognised. Text that is null, empty, or does not round-trip
    byte for byte through both tokenizers yields no tokens: all counts are 0 and `groups` is empty.
    """
    contents = []
    for path in (tokenizer_a, tokenizer_b):
        with open(path, "rb") as file:
            contents.append(file.read())
    # The broadcast is only a few megabytes, regardless of corpus size.
    broadcast_tokenizers = docs_df.sparkSession.sparkContext.broadcast(tuple(contents))

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        aligner = _get_cached_aligner(*broadcast_tokenizers.value)
        for batch in batches:
            for chunk, columns in aligner.align(batch["text"]):
                yield {"doc_id": batch["doc_id"][chunk]} | columns

    return map_chunks(
        repartition_if_small(select_corpus_columns(docs_df)),
        align_batches,
        _ALIGNMENT_SCHEMA,
    )


def link_counts(aligned_df: DataFrame) -> DataFrame:
    """Return the `count` of links for each (`a_id`, `b_id`) pair across `aligned_df`."""
    ship_library(aligned_df.sparkSession)

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.empty(0, np.int64)
        counts = np.empty(0, np.int64)
        for batch in batches:
            for chunk in iter_chunks(batch["links"]):
                keys = _pack_pair_keys(batch["links"][chunk], batch["n_links"][chunk])
                chunk_pairs, chunk_counts = pc.value_counts(keys).flatten()
                pairs, inverse = np.unique(
                    np.append(pairs, chunk_pairs), return_inverse=True
                )
                counts = np.bincount(inverse, np.append(counts, chunk_counts)).astype(
                    np.int64
                )
        yield pa.record_batch(
            {"a_id": pairs >> 32, "b_id": pairs & 0xFFFFFFFF, "count": counts}
        )

    partial_counts_df = aligned_df.select("links", "n_links").mapInArrow(
        count_pairs, _LINK_COUNTS_SCHEMA
    )
    return partial_counts_df.groupBy("a_id", "b_id").agg(F.sum("count").alias("count"))


def score_links(aligned_df: DataFrame) -> DataFrame:
    """Replace `links` with scores based on their corpus-wide frequency. Other columns pass through.

    `count_sum` is the sum of the corpus counts of a document's links. `n_best` is the number of its
    links whose pair is the most frequent of all pairs with that B id, including ties.
    """
    aligned_df = materialize(aligned_df)
    counts_table = link_counts(aligned_df).toArrow()
    a_ids, b_ids, counts = (column.to_numpy() for column in counts_table.columns)
    max_counts = np.zeros(b_ids.max(initial=0) + 1, np.int64)
    np.maximum.at(max_counts, b_ids, counts)
    sc = aligned_df.sparkSession.sparkContext
    broadcast_stats = sc.broadcast(
        (a_ids << 32 | b_ids, counts, counts == max_counts[b_ids])
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, pair_counts, is_best = broadcast_stats.value
        for rows in (
            batch[chunk] for batch in batches for chunk in iter_chunks(batch["links"])
        ):
            keys = _pack_pair_keys(rows["links"], rows["n_links"])
            pair_idx = pc.index_in(keys, pa.array(pairs)).to_numpy()
            offsets = lengths_to_offsets(rows["n_links"].to_numpy())
            rows = rows.drop_columns("links")
            rows = rows.append_column(
                "n_best", pa.array(segment_sums(is_best[pair_idx], offsets))
            )
            yield rows.append_column(
                "count_sum", pa.array(segment_sums(pair_counts[pair_idx], offsets))
            )

    score_columns = dict.fromkeys(("n_best", "count_sum"), lit(None).cast("long"))
    return aligned_df.mapInArrow(
        score_batches, aligned_df.drop("links").withColumns(score_columns).schema
    )


def unpack_links(links: bytes | np.ndarray, n_links: int) -> np.ndarray:
    """Decode one (A id, B id) row per link. Ids are little-endian and only as wide as needed."""
    width = len(links) // (2 * n_links) if n_links else 1
    return np.frombuffer(links, f"<u{width}").reshape(-1, 2)


def _pack_pair_keys(links: pa.Array, n_links: pa.Array) -> pa.Array:
    ids = unpack_links(raw_bytes(links)[0], int(n_links.to_numpy().sum()))
    return pa.array(ids[:, 0].astype(np.int64) << 32 | ids[:, 1])


@lru_cache(maxsize=1)
def _get_cached_aligner(content_a: bytes, content_b: bytes) -> "_Aligner":
    """Return one aligner per worker process, so its encoded-word cache is reused across tasks."""
    return _Aligner(content_a, content_b)


class _Aligner:
    def __init__(self, content_a: bytes, content_b: bytes):
        self._pair = TokenizerPair(content_a, content_b)
        self._n_ids = max(
            len(tokenizer.spellings) for tokenizer in self._pair.tokenizers
        )
        self._id_type = np.dtype("<u2" if self._n_ids <= 1 << 16 else "<u4")
        # Preformat every id with each delimiter: mid-list, end of A's list, of B's, and of a text.
        delimiters = (",", "|", ";", "")
        self._labels = pa.array(
            f"{n}{delimiter}" for delimiter in delimiters for n in range(self._n_ids)
        )

    def align(self, texts: pa.Array) -> Iterator[tuple[slice, dict]]:
        """Yield the slice and the result columns for each chunk of `texts`."""
        is_nonempty = pc.binary_length(texts).to_numpy() > 0
        encoded = self._pair.encode(texts.filter(is_nonempty))
        tokenizations = [
            _Tokens(ids, offsets[lengths_to_offsets(is_nonempty)], tokenizer.spellings)
            for (ids, offsets), tokenizer in zip(encoded, self._pair.tokenizers)
        ]
        expected = prepend_space(texts).view(pa.binary())
        for chunk in iter_chunks(texts, RUN_BYTES):
            a, b = (tokens[chunk] for tokens in tokenizations)
            if not (
                is_lossless := a.spell(expected[chunk]) & b.spell(expected[chunk])
            ).all():
                a, b = a.only(is_lossless), b.only(is_lossless)
            yield chunk, self._columns(a, b)

    def _columns(self, a: "_Tokens", b: "_Tokens") -> dict:
        # All texts are aligned at once, since each text boundary is an end offset in both A and B.
        index_in_b = pc.index_in(a.ends, value_set=b.ends)
        last_a = np.flatnonzero(index_in_b.is_valid().to_numpy(zero_copy_only=False))
        last_b = index_in_b.drop_null().to_numpy()
        group_offsets = np.searchsorted(last_a, a.offsets)

        a_labels = a.ids.astype(np.int32)
        b_labels = b.ids.astype(np.int32)
        a_labels[last_a] += self._n_ids
        b_labels[last_b] += 2 * self._n_ids
        b_labels[np.unique(b.offsets)[1:] - 1] += self._n_ids
        label_bytes, label_offsets = raw_bytes(
            self._labels.take(_interleave_slices(a_labels, last_a, b_labels, last_b))
        )
        links = (
            np.column_stack([a.ids[last_a], b.ids[last_b]])
            .astype(self._id_type)
            .ravel()
        )
        return {
            "n_a": np.diff(a.offsets),
            "n_b": np.diff(b.offsets),
            "n_groups": np.diff(group_offsets),
            "n_links": np.diff(group_offsets),
            "groups": from_bytes(
                label_bytes, label_offsets[a.offsets + b.offsets]
            ).view(pa.string()),
            "links": from_bytes(links, group_offsets * 2 * self._id_type.itemsize),
        }


@dataclass
class _Tokens:
    """Concatenated token `ids` for a batch of texts, the text `offsets`, and each id's bytes."""

    ids: np.ndarray
    offsets: np.ndarray
    spellings: pa.Array

    def __getitem__(self, text_slice: slice) -> "_Tokens":
        offsets = self.offsets[text_slice.start : text_slice.stop + 1]
        return _Tokens(
            self.ids[offsets[0] : offsets[-1]], offsets - offsets[0], self.spellings
        )

    def only(self, mask: np.ndarray) -> "_Tokens":
        """Return a copy in which texts not selected by `mask` have no tokens."""
        counts = np.diff(self.offsets)
        return _Tokens(
            self.ids[mask.repeat(counts)],
            lengths_to_offsets(counts * mask),
            self.spellings,
        )

    def spell(self, expected: pa.Array) -> np.ndarray:
        """Return whether each text's tokens decode to exactly the `expected` bytes."""
        data, byte_offsets = self._bytes
        return to_python_strings(
            pc.equal(from_bytes(data, byte_offsets[self.offsets]), expected)
        )

    @property
    def ends(self) -> pa.Array:
        return pa.array(self._bytes[1][1:])

    @cached_property
    def _bytes(self) -> tuple[np.ndarray, np.ndarray]:
        return raw_bytes(self.spellings.take(self.ids))


def _interleave_slices(
    a: np.ndarray, last_a: np.ndarray, b: np.ndarray, last_b: np.ndarray
) -> np.ndarray:
    """Interleave each group's A and B slices. `last_a` and `last_b` are inclusive end indices."""
    lengths = np.column_stack([np.diff(last, prepend=-1) for last in (last_a, last_b)])
    is_a = np.repeat(np.tile([True, False], len(lengths)), lengths.ravel())
    merged = np.empty(len(is_a), a.dtype)
    merged[np.flatnonzero(is_a)], merged[np.flatnonzero(~is_a)] = a, b
    return merged
