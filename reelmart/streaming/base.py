"""Helpers for reading file streams and writing streams to tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reelmart.filesystem import escape_pattern
from reelmart.jobs.report import failures_reported, report_write
from reelmart.schemas import SCHEMAS
from reelmart.storage.table import Table


def read_source_stream(
    spark: SparkSession, path: str, table_name: str, batch_files: int | None = None
) -> DataFrame:
    """Read a source table's Parquet files as a stream, using its declared schema.

    `path` is a landing folder or a single file. `batch_files` limits the files per micro-batch.
    """
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if batch_files:
        reader = reader.option("maxFilesPerTrigger", batch_files)
    # Spark requires a plain streaming path to be a directory, but a glob can also match a file.
    return reader.parquet(escape_pattern(path.rstrip("/")) + "{,}")


def start(
    stream: DataFrame,
    table: Table,
    write_batch: Callable[[DataFrame, int], int],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that calls `write_batch(batch_df, batch_id)` on each micro-batch.

    `write_batch` returns the number of rows written. It must be idempotent, because Spark replays
    the last batch after an interruption. The checkpoint is stored with the table's commit log so
    that both are kept or lost together. `every` is the trigger interval, such as '5 minutes'.
    Without it, the query processes all available data and stops.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with failures_reported(table):
            report_write(table, write_batch(batch_df, batch_id))

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{table.work_folder}/checkpoint")
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )
