"""Incrementally load rows whose key is above the watermark, the highest key loaded so far.

The watermark is committed atomically with the rows, so a failure cannot leave them out of sync.
A watermark does not detect updates, deletes or late-arriving rows below it. `correct_loaded`
handles those for tables that retain their key, and `corrections` handles them for fact tables.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from reelmart.jobs.report import WriteResult, failures_reported, report_write
from reelmart.storage.merge import synchronize
from reelmart.storage.table import Table

WATERMARK = "mark"
LOAD_NO = "load_no"


@dataclass(frozen=True)
class KeyRange:
    """Integer keys from `after` (exclusive) to `up_to` (inclusive). None means unbounded."""

    key: str
    after: int | None = None
    up_to: int | None = None

    @property
    def condition(self) -> str:
        """The range as a standard SQL predicate, valid in both Spark and source databases."""
        predicates = [f"{self.key} IS NOT NULL"]
        if self.after is not None:
            predicates.append(f"{self.key} > {self.after:d}")
        if self.up_to is not None:
            predicates.append(f"{self.key} <= {self.up_to:d}")
        return " AND ".join(predicates)


def new_keys(rows: DataFrame, key: str, mark: int | None) -> KeyRange | None:
    """Return the range from the watermark to the current maximum key, or None if nothing is new.

    Fixing the upper bound first defers rows that arrive during the load to the next run.
    """
    max_key = rows.where(KeyRange(key, mark).condition).agg(F.max(key)).first()[0]
    return None if max_key is None else KeyRange(key, mark, int(max_key))


def incremental_read(
    rows: DataFrame, key: str, mark: int | None
) -> tuple[DataFrame, int | None]:
    """Return the rows above the watermark and the watermark to commit once they are written."""
    key_range = new_keys(rows, key, mark)
    return (
        (rows.where(key_range.condition), key_range.up_to)
        if key_range
        else (rows.limit(0), mark)
    )


def incremental_load(
    table: Table,
    rows: DataFrame,
    key: str,
    build: Callable[[KeyRange], DataFrame],
    numbered: bool = False,
    progress: Mapping | None = None,
    find_keys: Callable[[DataFrame, str, int | None], KeyRange | None] = new_keys,
) -> WriteResult:
    """Append the output of `build` for the new key range in `rows` and advance the watermark.

    `build` must read lookup tables in full, since a new row may reference an old one. `numbered`
    adds a `load_no` column, incremented by each run that finds new keys. Loads of the same
    `rows` into multiple tables can share one scan for new keys through `find_keys`.
    """
    with failures_reported(table):
        if table.exists() and WATERMARK not in table.progress:
            raise ValueError(
                f"{table.path} has no mark; set one, or a load would double rows"
            )
        watermark = table.progress.get(WATERMARK)
        key_range = find_keys(rows, key, watermark)
        if not key_range and table.exists():
            return report_write(table, 0)

        load_no = table.progress.get(LOAD_NO, 0) + (1 if key_range else 0)
        # Create a readable table even when the source is empty.
        new_df = build(key_range) if key_range else build(KeyRange(key)).limit(0)
        if numbered:
            new_df = new_df.withColumn(LOAD_NO, lit(load_no))
        new_progress = {
            WATERMARK: key_range.up_to if key_range else None,
            LOAD_NO: load_no,
        }
        return report_write(
            table, table.append(new_df, {**(progress or {}), **new_progress})
        )


def correct_loaded(table: Table, rows: DataFrame, key: str) -> WriteResult:
    """Reconcile the table with `rows` up to the watermark, leaving the watermark unchanged.

    Both sides are hashed per range of the unique `key`, and only mismatched ranges are compared
    row by row. An updated row is counted twice: once for its old version and once for its new one.
    """
    with failures_reported(table):
        return report_write(
            table,
            synchronize(table, rows.where(loaded_keys_predicate(table, key)), [key]),
        )


def sync_table(table: Table, rows: DataFrame, key: str) -> WriteResult:
    """Sync the table with `rows`: reconcile loaded rows, then append those above the watermark."""
    corrected_count = (
        correct_loaded(table, rows, key).rows if WATERMARK in table.progress else 0
    )
    appended_count = incremental_load(
        table, rows, key, lambda key_range: rows.where(key_range.condition)
    ).rows
    return WriteResult(table.path, corrected_count + appended_count)


def set_watermark(table: Table, mark: int | None) -> None:
    """Set the watermark of a table that was populated outside of an incremental load."""
    table.append(table.read().limit(0), {WATERMARK: mark})


def loaded_keys_predicate(table: Table, key: str) -> str:
    """Return a SQL predicate for the loaded key range, or for all keys if no watermark is tracked.

    Jobs that rebuild rows must stay within this range, or the next load would duplicate them.
    """
    if WATERMARK in table.progress and table.progress[WATERMARK] is None:
        return "1 = 0"
    return KeyRange(key, up_to=table.progress.get(WATERMARK)).condition
