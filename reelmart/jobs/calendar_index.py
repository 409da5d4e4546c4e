"""Refresh the calendar from only new or changed fact files, with the same result as a full rebuild.

An index alongside the star schema records the days in each file, as one 64-bit bitmap per 64-day
block. A refresh reconciles it with the fact directories. Files are identified by path, size and
modification time, so added or overwritten files are read, and replaced or deleted files lose their
index entries. A file spanning four years takes about twenty index rows, regardless of its size.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    date_from_unix_date,
    explode,
    getbit,
    lit,
    sequence,
    shiftright,
    unix_date,
    unix_millis,
)

from reelmart.filesystem import escape_pattern
from reelmart.functions.dates import day_of
from reelmart.jobs.dimensions import (
    get_calendar_fact_tables,
    read_rental_dates,
    update_calendar,
)
from reelmart.jobs.report import failures_reported, log
from reelmart.operators.columns import union_by_name
from reelmart.scratch import Scratch
from reelmart.sources.layouts import require_no_hidden_files
from reelmart.storage.table import FILE, Table
from reelmart.warehouse import Warehouse

_FILE_IDENTITY_COLUMNS = ["address", "size", "modified"]
_INDEX_SCHEMA = "address string, size long, modified long, run int, days long"


@dataclass(frozen=True)
class CalendarRefreshResult:
    """Counts of files read and files removed from the index, and whether the calendar changed."""

    files_read: int
    files_forgotten: int
    changed: bool


def refresh_dim_date(
    warehouse: Warehouse, fact_folders: Sequence[str] = ()
) -> CalendarRefreshResult:
    """Produce the same calendar as `load_dim_date` without rereading indexed files.

    Only files with masked rows are read on every run, since a mask changes their visible rows.
    Nothing is written if nothing changed. The calendar is always derived from the full index, so
    a rerun recovers from an interruption between the index write and the calendar write.
    """
    spark = warehouse.spark
    index = warehouse.table("fact_days")
    facts = {
        fact.path: fact for fact in get_calendar_fact_tables(warehouse, fact_folders)
    }
    index_df = (
        index.read() if index.exists() else spark.read.schema(_INDEX_SCHEMA).parquet()
    )
    with failures_reported(index), Scratch(spark) as scratch:
        current_files = scratch.materialize(
            union_by_name(map(_list_unmasked_files, facts.values()))
        )
        new_files = current_files.join(index_df, _FILE_IDENTITY_COLUMNS, "left_anti")
        files_to_read = {folder: [] for folder in facts}
        for folder, path in new_files.select("folder", "path").collect():
            files_to_read[folder].append(path.removeprefix(f"{folder}/"))
        removed_count = (
            index_df.join(current_files, _FILE_IDENTITY_COLUMNS, "left_anti")
            .select("address")
            .distinct()
            .count()
        )

        if removed_count or any(files_to_read.values()) or not index.exists():
            dates = union_by_name(
                read_rental_dates(facts[path], files_to_read[path]) for path in facts
            )
            # The left join keeps one row for a file with no dates, so it is not reread either.
            new_entries = new_files.select(_FILE_IDENTITY_COLUMNS).join(
                _build_day_bitmaps(dates), "address", "left"
            )
            updated_index = index_df.join(
                current_files, _FILE_IDENTITY_COLUMNS, "left_semi"
            ).unionByName(new_entries)
            index.overwrite(updated_index.hint("rebalance"))

    masked_files = {path: sorted(fact.masked_files()) for path, fact in facts.items()}
    unindexed_dates = (
        read_rental_dates(facts[path], names)
        for path, names in masked_files.items()
        if names
    )
    changed = update_calendar(
        warehouse, union_by_name([_decode_day_bitmaps(index.read()), *unindexed_dates])
    )
    result = CalendarRefreshResult(
        sum(map(len, [*files_to_read.values(), *masked_files.values()])),
        removed_count,
        changed,
    )
    log.info("Refreshed the calendar of %s: %s", warehouse.root, result)
    return result


def _list_unmasked_files(fact: Table) -> DataFrame:
    """List active files with no masked rows. Tasks read file metadata without opening the files."""
    spark = fact.spark
    masked_files = fact.masked_files()
    file_names = [
        name for name in fact.files() + fact.guest_files() if name not in masked_files
    ]
    require_no_hidden_files(spark, fact.path, file_names)
    paths = [escape_pattern(f"{fact.path}/{name}") for name in file_names]
    files = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    return files.select(
        lit(fact.path).alias("folder"),
        "path",
        col("_metadata.file_path").alias("address"),
        col("length").alias("size"),
        unix_millis("modificationTime").alias("modified"),
    ).coalesce(spark.sparkContext.defaultParallelism)


def _build_day_bitmaps(dates: DataFrame) -> DataFrame:
    """Encode each file's dates as bitmaps. Bit i of `days` is day 64 * `run` + i since 1970-01-01."""
    epoch_day = unix_date(day_of("rental_date"))
    bit = call_function("shiftleft", lit(1).cast("long"), epoch_day.bitwiseAND(63))
    blocks = dates.dropna().groupBy(
        col(FILE).alias("address"), shiftright(epoch_day, 6).alias("run")
    )
    return blocks.agg(bit_or(bit).alias("days"))


def _decode_day_bitmaps(index_df: DataFrame) -> DataFrame:
    bitmaps = index_df.groupBy("run").agg(bit_or("days").alias("days"))
    bits = bitmaps.withColumn("bit", explode(sequence(lit(0), lit(63))))
    day = date_from_unix_date(col("run") * 64 + col("bit")).cast("timestamp_ntz")
    return bits.where(getbit("days", "bit") == 1).select(day.alias("rental_date"))
