"""Updates, deletes and idempotent inserts that modify only the affected files.

The default is copy-on-write: files are rewritten without their deleted rows, so any Parquet reader
sees the correct data. Streams open tables with `masking` (merge-on-read) to write less: deleted
rows are masked, and a file is rewritten only once its masked fraction exceeds MAX_MASKED_SHARE.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, struct, when
from pyspark.sql.types import IntegralType

from reelmart.operators.changes import find_count_mismatches
from reelmart.operators.digests import filter_differing_ranges
from reelmart.operators.joins import (
    join_lookup,
    latest_per_key,
    narrow_to,
    filter_by_keys,
)
from reelmart.operators.skew import (
    MIN_HOT_ROWS,
    KeyCounts,
    is_broadcastable,
    replicate_rows,
)
from reelmart.scratch import Scratch
from reelmart.storage.table import FILE, POSITION, Table
from reelmart.storage.writers import rebalance_by_partition

MAX_MASKED_SHARE = 0.1


@dataclass(frozen=True)
class RowDiffCounts:
    """Counts of rows removed from and added to a table. An updated row counts in both."""

    removed: int = 0
    added: int = 0


def delete_and_insert(
    table: Table, outgoing: DataFrame, on: Sequence[str], incoming: DataFrame
) -> int:
    """Delete `outgoing` and insert `incoming` in one commit. Return the number of rows written.

    `outgoing` must come from `Table.read_with_file` and is matched on the `on` columns with
    null-safe equality. It is evaluated twice. One row per affected file is collected to the driver.
    """
    files = _collect_file_paths(outgoing)
    with Scratch(table.spark) as scratch:
        # Materialized keys have a known size, so a small set is broadcast even for a large table.
        keys = scratch.materialize(outgoing.select(*on).distinct()) if files else None
        return _replace_rows(table, files, keys, incoming)


def purge_masked_rows(table: Table) -> None:
    """Rewrite files with masked rows so that the table's folder contains only live rows."""
    if files := table.addresses(table.masked_files()):
        table.replace_files(files, table.read_files(files).drop(FILE, POSITION))
    else:
        table.tidy()


def finish_pending_changes(table: Table) -> None:
    """Complete any cleanup left by an earlier run when the current run has nothing to commit."""
    if table.masking:
        table.tidy()
    else:
        purge_masked_rows(table)


def reconcile(
    table: Table,
    stored: DataFrame,
    wanted: DataFrame,
    finish: Callable[[DataFrame], DataFrame] = lambda df: df,
    progress: Mapping | None = None,
    is_whole: bool = False,
) -> RowDiffCounts:
    """Update the `stored` subset of a keyless table to match `wanted`, in one commit.

    Rows are compared as multisets over the columns of `wanted`. `stored` must come from
    `Table.read_with_file` and include either all duplicates of a row or none. `finish` adds the
    table's remaining columns to new rows. If nothing differs, no rows or `progress` are written.

    The comparison also identifies the hot keys in `stored`. Set `is_whole` if `stored` covers the
    entire table, so that the files to rewrite do not need to be sampled for skew either.
    """
    columns = wanted.columns
    actual = col("stored_count")
    expected = col("expected_count")
    with Scratch(table.spark) as scratch:
        mismatches = scratch.materialize(
            find_count_mismatches(stored, wanted, columns, MIN_HOT_ROWS)
        )
        totals = (
            F.sum(greatest(diff, lit(0)))
            for diff in (actual - expected, expected - actual)
        )
        removed, added = (count or 0 for count in mismatches.agg(*totals).first())
        if not removed and not added:
            finish_pending_changes(table)
            return RowDiffCounts()

        # Duplicates are indistinguishable, so if a row has too many copies, replace them all.
        num_copies = when(actual > expected, expected).otherwise(expected - actual)
        incoming = finish(
            replicate_rows(mismatches, num_copies, "_copy").select(columns)
        )
        surplus = mismatches.where(actual > expected).select(columns)
        key_counts = KeyCounts(mismatches, columns, "stored_count")
        files = (
            _collect_file_paths(filter_by_keys(stored, surplus, key_counts))
            if removed
            else []
        )
        _replace_rows(
            table, files, surplus, incoming, progress, key_counts if is_whole else None
        )
        return RowDiffCounts(removed, added)


def synchronize(table: Table, wanted: DataFrame, key: Sequence[str]) -> int:
    """Apply inserts, updates and deletes to match `wanted`. Return the number of differing rows.

    If the first key column is an integer, large tables are first compared by key range digests,
    and only rows in differing ranges are shuffled. `wanted` is then read up to three times.
    """
    if not table.exists():
        return table.append(rebalance_by_partition(wanted, table.partition_by))
    stored = table.read_with_file().unionByName(
        wanted.limit(0), allowMissingColumns=True
    )
    if isinstance(
        wanted.schema[key[0]].dataType, IntegralType
    ) and not is_broadcastable(stored):
        stored, wanted = filter_differing_ranges(stored, wanted, col(key[0]))
    signed = stored.withColumn("_surplus", lit(1))
    combined = signed.unionByName(
        wanted.withColumn("_surplus", lit(-1)), allowMissingColumns=True
    )
    net_counts = combined.groupBy(*wanted.columns).agg(
        F.sum("_surplus").alias("_surplus"), F.max(FILE).alias(FILE)
    )
    with Scratch(table.spark) as scratch:
        changes = scratch.materialize(net_counts.where("_surplus != 0"))
        if change_count := changes.count():
            incoming = changes.where("_surplus < 0").select(wanted.columns)
            delete_and_insert(table, changes.where("_surplus > 0"), key, incoming)
        else:
            finish_pending_changes(table)
        return change_count


def upsert(
    table: Table, df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> int:
    """Upsert `df`, keeping the latest stored or incoming row by `order_by` for each non-null key.

    The operation is idempotent and independent of batch order. Return the number of changed keys.
    """
    latest_df = latest_per_key(df, key, order_by)
    if not table.exists():
        return table.append(rebalance_by_partition(latest_df, table.partition_by))

    # The stored schema may predate one of the `order_by` columns.
    stored = table.read_with_file().unionByName(df.limit(0), allowMissingColumns=True)
    # Prefilter to the incoming keys to avoid shuffling the table when the batch is small.
    existing_df = narrow_to(stored, df.select(*key)).select(
        *key, FILE, struct(*order_by).alias("_stored")
    )
    is_newer = col(FILE).isNull() | (struct(*order_by) > col("_stored"))
    with Scratch(table.spark) as scratch:
        changes = scratch.materialize(
            latest_df.join(existing_df, list(key), "left")
            .where(is_newer)
            .select(*df.columns, FILE)
        )
        delete_and_insert(table, changes.dropna(subset=FILE), key, changes.drop(FILE))
        return changes.count()


def insert_new_rows(table: Table, df: DataFrame, prune_by: str | None = None) -> int:
    """Append the rows that are not already in the table, comparing all columns.

    Null equals null and NaN equals NaN. Only stored rows that match an incoming row are shuffled.
    With `prune_by`, the scan skips stored rows outside that column's range in `df`.
    """
    if table.exists():
        stored = table.read().select(df.columns)
        if prune_by:
            low, high = df.agg(F.min(prune_by), F.max(prune_by)).first()
            stored = stored.where(
                col(prune_by).between(low, high) | col(prune_by).isNull()
            )
        df = join_lookup(
            df, narrow_to(stored, df), df.columns, "left_anti", null_safe=True
        )
    return table.append(df)


def _collect_file_paths(df: DataFrame) -> list[str]:
    return [row[FILE] for row in df.select(FILE).distinct().collect()]


def _replace_rows(
    table: Table,
    files: list[str],
    keys: DataFrame | None,
    incoming: DataFrame,
    progress: Mapping | None = None,
    key_counts: KeyCounts | None = None,
) -> int:
    """Delete the rows matching `keys` from `files` and insert `incoming`."""

    def read_and_join(paths: Iterable[str], how: str) -> DataFrame:
        stored = table.read_files(paths)
        return join_lookup(
            stored, keys, keys.columns, how, null_safe=True, keys_from=key_counts
        )

    df = rebalance_by_partition(incoming, table.partition_by)
    to_rewrite = files
    masked_df = None
    if not table.masking:
        to_rewrite = table.addresses(
            {*map(table.name_of, files), *table.masked_files()}
        )
    elif files:
        live_ratio = F.count("*") / (F.max(POSITION) + 1)
        file_ratios = (
            read_and_join(files, "left_anti").groupBy(FILE).agg(live_ratio).collect()
        )
        to_mask = {file for file, ratio in file_ratios if ratio >= 1 - MAX_MASKED_SHARE}
        to_rewrite = [file for file in files if file not in to_mask]
        masked_df = read_and_join(to_mask, "left_semi") if to_mask else None
    if to_rewrite:
        # Copy retained rows to the new files without a shuffle, preserving their order.
        retained = (
            read_and_join(to_rewrite, "left_anti")
            if files
            else table.read_files(to_rewrite)
        )
        df = retained.drop(FILE, POSITION).unionByName(df, allowMissingColumns=True)
    return table.replace_files(to_rewrite, df, hide=masked_df, progress=progress)
