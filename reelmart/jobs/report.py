"""Logging and result reporting for jobs."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame

from reelmart.storage.table import Table

log = logging.getLogger("reelmart")


@dataclass(frozen=True)
class WriteResult:
    """The output path and number of rows written by a job."""

    path: str
    rows: int


def report_write(table: Table, row_count: int) -> WriteResult:
    log.info("Wrote %d rows to %s", row_count, table.path)
    return WriteResult(table.path, row_count)


def rebuild_table(table: Table, df: DataFrame) -> WriteResult:
    """Overwrite the table with `df` and log success or failure."""
    with failures_reported(table):
        return report_write(table, table.overwrite(df))


@contextmanager
def failures_reported(table: Table) -> Iterator[None]:
    """Log any exception with the affected table's path, then re-raise it."""
    try:
        yield
    except Exception as error:
        log.error("Loading %s failed: %s", table.path, error)
        raise
