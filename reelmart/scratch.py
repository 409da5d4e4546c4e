"""Shared scratch storage for intermediate results, so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from reelmart.filesystem import ManagedDirectory, escape_pattern


def get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions fall back to a temporary directory."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if context.master != "local" and not context.master.startswith("local["):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="reelmart-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/reelmart/{label}-{uuid.uuid4().hex}"


class Scratch:
    """Context manager for intermediate results that are deleted on exit."""

    def __init__(self, spark: SparkSession):
        self._folder = ManagedDirectory(
            spark, f"{get_scratch_root(spark)}/reelmart", "scratch"
        )

    def materialize(self, df: DataFrame, *partition_by: str) -> DataFrame:
        """Materialize `df` to Parquet. Later filters on `partition_by` can prune partitions."""
        return _materialize_to_parquet(
            df, f"{self._folder.path}/{uuid.uuid4().hex}", *partition_by
        )

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        self._folder.remove()


_active_scratch_runs: list[Scratch] = []


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to Parquet and read it back, so the caller can reuse it without recomputation.

    Unlike a checkpoint, Parquet gives later steps column pruning and accurate size statistics.
    As with a checkpoint, the files are not cleaned up, unless this is called within `tidy_run`.
    """
    if _active_scratch_runs:
        return _active_scratch_runs[-1].materialize(df)
    return _materialize_to_parquet(df, new_scratch_path(df.sparkSession, "rows"))


@contextmanager
def tidy_run(spark: SparkSession) -> Iterator[None]:
    """On exit, delete all files that `materialize` wrote within the block."""
    with Scratch(spark) as scratch:
        _active_scratch_runs.append(scratch)
        try:
            yield
        finally:
            _active_scratch_runs.remove(scratch)


def _materialize_to_parquet(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    df.write.parquet(path, partitionBy=list(partition_by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(escape_pattern(path))
