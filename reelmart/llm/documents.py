"""Helpers for reading and partitioning document DataFrames and running Arrow UDFs on them."""

import io
import os
import zipfile
from collections.abc import Callable, Iterator
from importlib import resources

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import reelmart
from reelmart.filesystem import FileSystem
from reelmart.llm.words import iter_chunks
from reelmart.operators.skew import input_bytes, shuffle_partitions
from reelmart.scratch import new_scratch_path

WORKER_ARCHIVE_NAME = "reelmart-workers.zip"
SMALLEST_SPLIT_BYTES = 4 << 20
RANGE_BYTES = 128 << 20
# Spark's size estimate exceeds this value when the input size is unknown.
UNKNOWN_BYTES = 1 << 60


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def select_corpus_columns(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select only `doc_id`, `text` (nulls as empty) and `extra_cols` to avoid name collisions."""
    return docs.select(
        col("doc_id").cast("long"), text_or_empty().alias("text"), *extra_cols
    )


def row_key() -> Column:
    """Hash the id and text to distinguish documents sharing an id and avoid skew on null ids."""
    return xxhash64(col("doc_id").cast("long"), text_or_empty())


def repartition_if_small(docs: DataFrame) -> DataFrame:
    """Repartition the input if it is too small for its scan to produce a task per core."""
    cores = docs.sparkSession.sparkContext.defaultParallelism
    if input_bytes(docs) >= cores * SMALLEST_SPLIT_BYTES:
        return docs
    return docs.repartition(cores, row_key())


def shard_by_id_range(docs: DataFrame) -> DataFrame:
    """Range-partition and sort the corpus by ascending id, adding the partition id as `shard`.

    Null ids sort first, and ties are broken by a hash of the text. An input that is too large for
    the session's shuffle partition count gets one partition per RANGE_BYTES.
    """
    sort_keys = ["doc_id", xxhash64("text")]
    size_bytes = input_bytes(docs)
    is_large = shuffle_partitions(docs) * RANGE_BYTES < size_bytes < UNKNOWN_BYTES
    partition_args = [-(-size_bytes // RANGE_BYTES)] if is_large else []
    sorted_docs = (
        select_corpus_columns(docs)
        .repartitionByRange(*partition_args, *sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    return sorted_docs.withColumn("shard", spark_partition_id())


def shard_by_input_partition(docs: DataFrame) -> DataFrame:
    """Add the partition id as `shard`, keeping the input partitioning unless the input is small."""
    return repartition_if_small(select_corpus_columns(docs)).withColumn(
        "shard", spark_partition_id()
    )


def exclusive_running_total(count: str, *order_by: str | Column) -> Column:
    """Sum the `count` column over all preceding rows.

    The window is unpartitioned and runs in one task, so it suits tables with a few rows per shard.
    """
    preceding_rows = Window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return coalesce(F.sum(count).over(preceding_rows), lit(0))


def apply_text_udf(
    spark: SparkSession, measure: Callable[[pa.Array], dict], schema: str
) -> Column:
    """Apply `measure` to `text` in size-bounded chunks and return the result as a struct column."""
    ship_library(spark)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def measure_batch(texts: pa.Array) -> pa.Array:
        batches = [
            pa.record_batch(measure(texts[chunk]), arrow_schema)
            for chunk in iter_chunks(texts)
        ]
        return (
            pa.Table.from_batches(batches, arrow_schema)
            .to_struct_array()
            .combine_chunks()
        )

    return arrow_udf(measure_batch, spark_schema)(text_or_empty())


def map_chunks(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each partition, passed as Arrow batches with a bounded amount of `text`."""
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[chunk] for batch in batches for chunk in iter_chunks(batch["text"])
        )
        return (pa.record_batch(columns, arrow_schema) for columns in func(chunks))

    return df.mapInArrow(map_partition, schema)


def ship_library(spark: SparkSession) -> None:
    """Make this library importable in the Python workers of current and future executors."""
    sc = spark.sparkContext
    if sc.master.partition("[")[0] == "local":
        # In local mode the workers run on this machine, so setting PYTHONPATH is enough.
        import_root = os.path.dirname(
            os.path.dirname(os.path.abspath(reelmart.__file__))
        )
        python_paths = sc.environment.get("PYTHONPATH", "").split(os.pathsep)
        if import_root not in python_paths:
            sc.environment["PYTHONPATH"] = os.pathsep.join(
                filter(None, [import_root, *python_paths])
            )
        return
    if any(name.endswith(WORKER_ARCHIVE_NAME) for name in sc.listFiles):
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        pending = [(reelmart.__name__, resources.files(reelmart))]
        for name, entry in pending:
            if entry.is_dir():
                pending.extend(
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                )
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    archive_path = f"{new_scratch_path(spark, 'code')}/{WORKER_ARCHIVE_NAME}"
    fs = FileSystem(spark, archive_path)
    fs.create_bytes(archive_path, zip_buffer.getvalue())
    sc.addPyFile(fs.qualified(archive_path))
