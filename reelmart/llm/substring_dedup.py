"""Deduplicate passages across documents, using a count-min sketch as a prefilter.

The sketch is sharded by window hash, so it scales with the corpus and is never broadcast. A single
shuffle partitions the documents into blocks of a few megabytes and is reused by three passes:

1. Each block sends its local sketch to the shards in sparse form. Each shard merges the sketches
   and returns one bit per entry, set if the window is estimated to occur in two or more documents.
   The sketch never underestimates.
2. Each block sends a 128-bit digest and its minimum doc_id for the candidate windows only. Each
   shard groups by digest and returns one bit per entry, set if another block has a smaller doc_id.
3. Each block drops the words covered by windows that occur in an earlier document.

Windows are deduplicated within a block before being sent, which limits skew: even a passage in a
third of all documents adds only one entry per block to its shard. The `routing` module handles the
exchange of requests and responses.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod

from reelmart.llm.documents import select_corpus_columns, row_key, ship_library
from reelmart.llm.routing import FAN_OUT, Routes, decode_responses
from reelmart.llm.words import ROW_BYTES, Words, mix64

BLOCK_BYTES = 4 << 20
SKETCH_DEPTH = 3
CELLS_PER_ENTRY = 4

_SKETCH_FIELDS = {"entries": np.uint32}
_DIGEST_FIELDS = {"digests": "V16", "doc_ids": np.int64}
_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, text string"
_NO_ID = np.iinfo(np.int64).max


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 13,
    block_bytes: int = BLOCK_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Remove every sequence of `window` words that also occurs in a row with a smaller doc_id.

    Returns `doc_id`, `n_words`, `n_removed` and `text` (the remaining words, joined by single
    spaces). Duplicates are detected on the original input. Repeats within a document, or across
    rows with the same id, are kept. Rows with a null id neither lose words nor cause removals from
    other rows. `block_bytes` and `fan_out` affect only the query plan, not the result.
    """
    spark = docs.sparkSession
    ship_library(spark)
    total_bytes = (
        select_corpus_columns(docs)
        .agg(F.sum(octet_length("text") + ROW_BYTES))
        .first()[0]
        or 0
    )
    shards = max(
        math.ceil(total_bytes / block_bytes), spark.sparkContext.defaultParallelism
    )
    block_id = pmod(row_key(), lit(shards)).cast("int").alias("block")
    blocks = select_corpus_columns(docs, block_id).repartition("block").groupBy("block")
    load_block = partial(_WindowBlock, window=window, shards=shards)
    sketch_routes = Routes.among(shards, _SKETCH_FIELDS, fan_out)
    digest_routes = Routes.among(shards, _DIGEST_FIELDS, fan_out)

    def build_sketch(rows):
        return load_block(rows).sketch(sketch_routes)

    def build_digests(rows, responses):
        return load_block(rows).digests(responses, digest_routes)

    def remove_duplicates(rows, responses):
        return load_block(rows).kept(responses)

    sketches = blocks.applyInArrow(build_sketch, sketch_routes.schema)
    candidate_flags = sketch_routes.ask(
        sketches, _flag_candidate_duplicates
    ).withColumn("exact", lit(False))
    candidate_flags = candidate_flags.repartition("block")
    candidates = blocks.cogroup(candidate_flags.groupBy("block")).applyInArrow(
        build_digests, digest_routes.schema
    )
    duplicate_flags = digest_routes.ask(candidates, _has_earlier_occurrence).withColumn(
        "exact", lit(True)
    )
    responses = candidate_flags.unionByName(duplicate_flags)
    return blocks.cogroup(responses.groupBy("block")).applyInArrow(
        remove_duplicates, _RESULT_SCHEMA
    )


def count_min_estimates(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Add `counts` to a count-min sketch, and return each key's estimated total."""
    width = 1 << max(CELLS_PER_ENTRY * len(keys), 1).bit_length()
    estimates = np.full(len(keys), np.iinfo(np.uint32).max, np.uint32)
    for row in range(1, SKETCH_DEPTH + 1):
        cells = mix64(keys.astype(np.uint64) | np.uint64(row << 32)).view(np.int64) & (
            width - 1
        )
        counters = np.zeros(width, np.uint32)
        np.add.at(counters, cells, counts)
        np.minimum(estimates, counters[cells], out=estimates)
    return estimates


def _flag_candidate_duplicates(entries: np.ndarray) -> np.ndarray:
    return count_min_estimates(entries >> 1, (entries & 1) + 1) > 1


def _has_earlier_occurrence(digests: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    group_ids = _group_digests(digests.tobytes()).indices.to_numpy()
    return _min_doc_id_per_group(doc_ids, group_ids)[group_ids] < doc_ids


class _WindowBlock:
    """The word windows of one block. Entry order is deterministic across passes and retries."""

    def __init__(self, rows: pa.Table, window: int, shards: int):
        self._rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self._number = rows["block"][0].as_py()
        self._window = window
        self._words = words = Words.of(self._rows["text"].combine_chunks())
        doc_ids = self._rows["doc_id"].combine_chunks()
        starts = words.window_starts(window)
        has_id = doc_ids.is_valid().to_numpy(zero_copy_only=False)
        self._starts = starts[has_id[words.text_index[starts]]]
        self._owners = doc_ids.fill_null(0).to_numpy()[words.text_index[self._starts]]

        # Address layout: shard in the high 32 bits, 31 hash bits, 1 bit reserved for the count.
        hashes = words.window_hashes(self._starts, window)
        addresses = ((hashes >> 32) % np.uint64(shards) << 32) | (
            hashes & np.uint64(0xFFFFFFFE)
        )
        self._addresses, self._address_of = np.unique(addresses, return_inverse=True)

    def sketch(self, routes: Routes) -> pa.Table:
        """Build the block's sparse sketch, flagging addresses that occur in multiple documents."""
        in_later_doc = (
            self._owners
            > _min_doc_id_per_group(self._owners, self._address_of)[self._address_of]
        )
        entries = self._addresses.astype(np.uint32)
        entries[self._address_of[in_later_doc]] |= 1
        return routes.send(self._number, self._addresses >> 32, entries=entries)

    def digests(self, responses: pa.Table, routes: Routes) -> pa.Table:
        candidates, encoded_digests, shard_ids, order = self._suspects(responses)
        min_doc_ids = _min_doc_id_per_group(
            self._owners[candidates], encoded_digests.indices.to_numpy()
        )[order]
        digests = np.frombuffer(
            encoded_digests.dictionary.buffers()[1] or b"", "V16", len(order)
        )
        return routes.send(
            self._number, shard_ids[order], digests=digests[order], doc_ids=min_doc_ids
        )

    def kept(self, responses: pa.Table) -> pa.Table:
        candidates, encoded_digests, _, order = self._suspects(responses)
        group_ids = encoded_digests.indices.to_numpy()
        doc_ids = self._owners[candidates]
        earlier_in_other_block = np.empty(len(order), bool)
        earlier_in_other_block[order] = _decode_flags(responses, exact=True)
        is_duplicate = earlier_in_other_block[group_ids] | (
            doc_ids > _min_doc_id_per_group(doc_ids, group_ids)[group_ids]
        )
        words = self._words
        retained_words = words.where(
            ~words.covered(self._starts[candidates][is_duplicate], self._window)
        )
        return pa.table(
            {
                "doc_id": self._rows["doc_id"],
                "n_words": words.counts,
                "n_removed": words.counts - retained_words.counts,
                "text": retained_words.joined(),
            }
        )

    def _suspects(self, responses: pa.Table):
        """Return the candidate window indices, their dictionary-encoded digests, the shard of each
        distinct digest, and the indices that sort the distinct digests by shard.
        """
        candidates = np.flatnonzero(
            _decode_flags(responses, exact=False)[self._address_of]
        )
        starts = self._starts[candidates]
        phrases = self._words.phrases(starts, starts + self._window)
        encoded_digests = _group_digests(b"".join(map(xxhash.xxh3_128_digest, phrases)))
        shard_ids = np.empty(len(encoded_digests.dictionary), np.uint64)
        shard_ids[encoded_digests.indices.to_numpy()] = (
            self._addresses[self._address_of[candidates]] >> 32
        )
        return (
            candidates,
            encoded_digests,
            shard_ids,
            np.argsort(shard_ids, kind="stable"),
        )


def _decode_flags(responses: pa.Table, exact: bool) -> np.ndarray:
    return decode_responses(responses.filter(responses["exact"].to_numpy() == exact))


def _group_digests(digests: bytes) -> pa.DictionaryArray:
    values = pa.Array.from_buffers(
        pa.binary(16), len(digests) // 16, [None, pa.py_buffer(digests)]
    )
    return values.dictionary_encode()


def _min_doc_id_per_group(doc_ids: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    min_doc_ids = np.full(group_ids.max(initial=-1) + 1, _NO_ID)
    np.minimum.at(min_doc_ids, group_ids, doc_ids)
    return min_doc_ids
