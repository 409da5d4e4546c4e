"""Build training sequences by power-of-two decomposition, avoiding padding and attention masks.

See Pouransari et al., "Dataset Decomposition" (2024). Each document is split according to the binary
representation of its length, longest piece first. Each piece is a sequence, and sequences of equal
length form a bucket from which batches with a fixed token count are drawn.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import call_function, col, desc, expr, lit

from reelmart.filesystem import escape_pattern
from reelmart.llm.documents import (
    shard_by_id_range,
    shard_by_input_partition,
    map_chunks,
    exclusive_running_total,
)
from reelmart.llm.tokenizing import ID_TYPE, encoder_for, broadcast_tokenizer
from reelmart.llm.words import from_bytes, lengths_to_offsets
from reelmart.operators.joins import join_lookup

_PIECES_SCHEMA = "shard int, rank long, doc_id long, start long, doc_tokens long, ids binary, length long"
_INDEX_SCHEMA = "shard int, length long, first_sequence long, first_in_bucket long"


def write_buckets(
    docs: DataFrame,
    path: str,
    tokenizer: str,
    end_id: int,
    max_length: int = 2048,
    by_id: bool = True,
) -> None:
    """Tokenize documents, append `end_id`, and write to a new `path`, partitioned by piece length.

    An empty text yields one sequence containing only `end_id`. Rows with duplicate or null document
    ids are all packed.

    `by_id` sorts the documents first, making sequence ids independent of the input partitioning.
    Otherwise each document is split by the task that reads it, and only piece counts are shuffled.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError(f"max_length must be a power of two, not {max_length}")
    spark = docs.sparkSession
    tokenizer_broadcast = broadcast_tokenizer(spark, tokenizer)

    def tokenize_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        encoder = encoder_for(tokenizer_broadcast.value)
        bucket_counts = dict.fromkeys(
            (1 << bit for bit in range(max_length.bit_length())), 0
        )
        for batch in batches:
            token_ids, doc_offsets = encoder.encode(batch["text"], end_id)
            doc_lengths = np.diff(doc_offsets)
            doc_indices, lengths = decompose(doc_lengths, max_length)
            piece_offsets = lengths_to_offsets(lengths)
            ranks = np.empty(len(lengths), np.int64)
            for length, next_rank in bucket_counts.items():
                piece_indices = np.flatnonzero(lengths == length)
                ranks[piece_indices] = next_rank + np.arange(len(piece_indices))
                bucket_counts[length] += len(piece_indices)
            yield {
                "shard": batch["shard"].take(doc_indices),
                "rank": ranks,
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": piece_offsets[:-1] - doc_offsets[doc_indices],
                "doc_tokens": doc_lengths[doc_indices],
                "ids": from_bytes(token_ids, piece_offsets * ID_TYPE.itemsize),
                "length": lengths,
            }

    pieces = map_chunks(
        shard_by_id_range(docs) if by_id else shard_by_input_partition(docs),
        tokenize_and_split,
        _PIECES_SCHEMA,
    )
    pieces.write.partitionBy("length").option("compression", "zstd").parquet(
        f"{path}/pieces"
    )

    piece_counts = _read_pieces(spark, path).groupBy("shard", "length").count()
    first_sequence = exclusive_running_total("count", desc("length"), "shard").alias(
        "first_sequence"
    )
    bucket_start = expr("min(first_sequence) OVER (PARTITION BY length)")
    index = piece_counts.select("shard", "length", first_sequence)
    index = index.withColumn("first_in_bucket", col("first_sequence") - bucket_start)
    index.write.parquet(f"{path}/index")


def read_buckets(
    spark: SparkSession, path: str, batch_tokens: int = 1 << 19
) -> DataFrame:
    """Read one row per sequence: `doc_id`, `start`, `length`, `doc_tokens` and `ids` (uint32).

    `start` is the token offset within the document. `sequence_id` is zero-based and ordered by
    bucket (longest first), then by document and `start`. `batch` is the batch index within the
    bucket, at `batch_tokens` tokens per batch.
    """
    pieces = _read_pieces(spark, path)
    index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{escape_pattern(path)}/index")
    token_offset = (col("first_in_bucket") + col("rank")) * col("length")
    return join_lookup(pieces, index, ["shard", "length"]).select(
        (col("first_sequence") + col("rank")).alias("sequence_id"),
        call_function("div", token_offset, lit(batch_tokens)).alias("batch"),
        *("doc_id", "start", "length", "doc_tokens", "ids"),
    )


def decompose(
    doc_lengths: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and length of each power-of-two piece, in order."""
    lengths = max_length >> np.arange(max_length.bit_length())
    counts = doc_lengths[:, None] // lengths
    counts[:, 1:] &= 1
    doc_indices = np.repeat(np.arange(len(doc_lengths)), counts.sum(axis=1))
    return doc_indices, np.repeat(np.tile(lengths, len(doc_lengths)), counts.ravel())


def _read_pieces(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_PIECES_SCHEMA).parquet(f"{escape_pattern(path)}/pieces")
