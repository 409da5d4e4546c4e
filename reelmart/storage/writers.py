"""Parquet writers and file layout helpers."""

from pyspark.sql import DataFrame

from reelmart.storage.table import COMPRESSION, Table


def write_parquet_snappy(df: DataFrame, path: str, mode: str = "append") -> None:
    """Write unpartitioned Snappy Parquet, with no idempotency guarantee."""
    df.write.parquet(path, mode=mode, compression=COMPRESSION)


def write_partitioned_append(df: DataFrame, path: str, partition_by: str) -> None:
    """Append files under `partition_by=<value>/` folders. Rerunning duplicates the rows."""
    df.write.parquet(
        path, mode="append", partitionBy=partition_by, compression=COMPRESSION
    )


def write_single_file_replace(df: DataFrame, table: Table, order_by: str) -> int:
    """Overwrite a table with a single sorted file.

    The write runs in one task, so use this only for tables of bounded size, such as a calendar.
    """
    return table.overwrite(df.repartition(1).sortWithinPartitions(order_by))


def rebalance_by_partition(df: DataFrame, partition_by: str | None) -> DataFrame:
    """Rebalance rows so that each partition gets a few large files instead of one per task.

    Adaptive query execution splits a large partition across as many tasks as its size requires.
    """
    return df.hint("rebalance", partition_by) if partition_by else df
