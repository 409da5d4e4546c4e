"""Write and read a corpus as a single stream of Simple-8b encoded token ids.

A token store is a directory of two Parquet datasets, so writes use Spark's commit protocol:

- `segments`: batches of whole documents. `payload` holds their token ids as a `simple8b` segment,
  `doc_ids` and `lengths` map the tokens to documents, and `position` is the segment's token offset
  within its `shard`.
- `index`: the global token offset of each shard. It is written last.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from reelmart.filesystem import escape_pattern
from reelmart.llm import simple8b
from reelmart.llm.documents import (
    shard_by_id_range,
    map_chunks,
    ship_library,
    exclusive_running_total,
)
from reelmart.llm.tokenizing import ID_TYPE, encoder_for, broadcast_tokenizer
from reelmart.llm.words import from_bytes, lengths_to_offsets
from reelmart.operators.joins import join_lookup

_SEGMENTS_SCHEMA = (
    "shard int, position long, n_tokens long, "
    "doc_ids array<long>, lengths array<long>, payload binary"
)
_INDEX_SCHEMA = "shard int, shard_start long"
_DOCUMENTS_SCHEMA = "shard int, doc_id long, start long, n_tokens long, ids binary"

# Keep row groups small, since readers load a whole row group into memory.
_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


def write_token_store(
    docs: DataFrame, path: str, tokenizer_file: str, end_id: int
) -> None:
    """Write each document's token ids plus `end_id` to a new directory, in ascending doc_id order.

    An empty text produces only `end_id`. Null doc_ids sort first; duplicate doc_ids are all written.
    """
    spark = docs.sparkSession
    broadcast_definition = broadcast_tokenizer(spark, tokenizer_file)

    def encode_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        encoder = encoder_for(broadcast_definition.value)
        position = 0
        for batch in batches:
            ids, offsets = encoder.encode(batch["text"], end_id)
            yield {
                "shard": batch["shard"][:1],
                "position": [position],
                "n_tokens": [len(ids)],
                "doc_ids": pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"]),
                "lengths": [np.diff(offsets)],
                "payload": [simple8b.encode(ids)],
            }
            position += len(ids)

    segments = map_chunks(shard_by_id_range(docs), encode_segments, _SEGMENTS_SCHEMA)
    segments.write.options(**_WRITE_OPTIONS).parquet(f"{path}/segments")
    shard_sizes = (
        _read_segments(spark, path)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    index = shard_sizes.select(
        "shard", exclusive_running_total("n_tokens", "shard").alias("shard_start")
    )
    index.write.parquet(f"{path}/index")


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Return `doc_id`, `start` (offset in the stream), `n_tokens` and `ids` for each document.

    `ids` holds little-endian unsigned 32-bit integers, which can be read with `numpy.frombuffer`.
    """
    ship_library(spark)
    documents = _read_segments(spark, path).mapInArrow(
        _decode_segments, _DOCUMENTS_SCHEMA
    )
    index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{escape_pattern(path)}/index")
    joined = join_lookup(
        documents, index, "shard", keys_from=_read_segments(spark, path)
    )
    start = col("shard_start") + col("start")
    return joined.select("doc_id", start.alias("start"), "n_tokens", "ids")


def _read_segments(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SEGMENTS_SCHEMA).parquet(
        f"{escape_pattern(path)}/segments"
    )


def _decode_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            lengths = batch["lengths"][row].values
            offsets = lengths_to_offsets(lengths.to_numpy())
            ids = simple8b.decode(batch["payload"][row].as_py())
            yield pa.record_batch(
                {
                    "shard": pa.repeat(batch["shard"][row], len(lengths)),
                    "doc_id": batch["doc_ids"][row].values,
                    "start": offsets[:-1] + batch["position"][row].as_py(),
                    "n_tokens": lengths,
                    "ids": from_bytes(ids, offsets * ID_TYPE.itemsize),
                }
            )
