"""Load and update the dimension tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from reelmart.jobs.incremental import (
    WATERMARK,
    KeyRange,
    incremental_load,
    set_watermark,
)
from reelmart.jobs.report import (
    WriteResult,
    failures_reported,
    rebuild_table,
    report_write,
)
from reelmart.operators.columns import union_by_name
from reelmart.operators.widening import widen_to_schema
from reelmart.plans import calendar, dimensions, history
from reelmart.scratch import Scratch
from reelmart.sources import Source
from reelmart.sources.layouts import read_with_widened_schema
from reelmart.storage.merge import upsert
from reelmart.storage.table import FILE, Table
from reelmart.storage.writers import write_single_file_replace
from reelmart.warehouse import Warehouse


@dataclass(frozen=True)
class Dimension:
    source_table: str
    id_column: str
    key_column: str
    build: Callable[[DataFrame], DataFrame]


DIMENSIONS = {
    "dim_customer": Dimension(
        "rental_customer", "customer_id", "customer_key", dimensions.dim_customer
    ),
    "dim_film": Dimension("film", "film_id", "film_key", dimensions.dim_film),
    "dim_store": Dimension("store", "store_id", "store_key", dimensions.dim_store),
}


def load_dimension(source: Source, warehouse: Warehouse, name: str) -> WriteResult:
    """Overwrite a dimension with the current rows of its source table.

    The old dimension stays readable until the new one has been written.
    """
    dimension = DIMENSIONS[name]
    return rebuild_table(
        warehouse.table(name), dimension.build(source.stored(dimension.source_table))
    )


def append_new_members(
    source: Source, warehouse: Warehouse, name: str, numbered: bool = False
) -> WriteResult:
    """Append the members whose id is above the watermark, leaving existing files untouched.

    After a full load, the watermark starts at the highest key in the dimension.
    """
    dimension = DIMENSIONS[name]
    table = warehouse.table(name)
    if table.exists():
        stored_df = table.read()
        if "change_id" in stored_df.columns:
            raise ValueError(
                f"{table.path} follows the change feed, which brings new members too"
            )
        if WATERMARK not in table.progress:
            set_watermark(table, stored_df.agg(F.max(dimension.key_column)).first()[0])

    source_df = source.stored(dimension.source_table)

    def build_new_members(key_range: KeyRange) -> DataFrame:
        return dimension.build(source_df.where(key_range.condition))

    return incremental_load(
        table, source_df, dimension.id_column, build_new_members, numbered
    )


def apply_customer_changes(warehouse: Warehouse, updates: DataFrame) -> WriteResult:
    """Upsert a change feed of full account rows into the customer dimension."""
    table = warehouse.table("dim_customer")
    with failures_reported(table):
        return report_write(table, upsert_customers(table, updates))


def upsert_customers(table: Table, updates: DataFrame) -> int:
    """Upsert customers, storing `change_id` so replayed or late changes never replace newer rows."""
    return upsert(
        table, dimensions.dim_customer(updates), ["customer_key"], history.VERSION_ORDER
    )


def load_customer_history(source: Source, warehouse: Warehouse) -> WriteResult:
    """Rebuild the SCD Type 2 customer dimension, with one row per validity period."""
    periods = history.customer_history(
        *source.tables("rental_customer", "customer_update")
    )
    return rebuild_table(warehouse.table("dim_customer_history"), periods)


def load_dim_date(
    warehouse: Warehouse, fact_folders: Sequence[str] = ()
) -> WriteResult:
    """Rebuild the calendar, as one sorted file, from the dates in the stored facts.

    Reads the warehouse's paid-rental fact table unless `fact_folders` is given. Every Parquet file
    under a folder is included, even if written externally, except those a job replaced or never
    committed. Only one column is read, which may be stored as a timestamp, date or ISO 8601 string.
    """
    facts = get_calendar_fact_tables(warehouse, fact_folders)
    table = warehouse.table("dim_date")
    with failures_reported(table):
        dates = (
            read_rental_dates(fact, fact.files() + fact.guest_files()) for fact in facts
        )
        calendar_df = calendar.dim_date(union_by_name(dates))
        return report_write(
            table, write_single_file_replace(calendar_df, table, "rental_date")
        )


def update_calendar(warehouse: Warehouse, dates: DataFrame) -> bool:
    """Sync the calendar to exactly the days in `rental_date` and return whether it changed."""
    table = warehouse.table("dim_date")
    with failures_reported(table), Scratch(warehouse.spark) as scratch:
        calendar_df = calendar.dim_date(dates)
        if table.exists():
            calendar_df = scratch.materialize(calendar_df)
            # With one row per day, both calendars are small enough to collect to the driver.
            if sorted(calendar_df.collect()) == sorted(table.read().collect()):
                table.tidy()
                return False
        report_write(
            table, write_single_file_replace(calendar_df, table, "rental_date")
        )
        return True


def get_calendar_fact_tables(
    warehouse: Warehouse, fact_folders: Sequence[str]
) -> list[Table]:
    """Return the calendar's input tables: `fact_folders`, or the paid-rental fact by default."""
    if fact_folders:
        return [Table(warehouse.spark, folder) for folder in fact_folders]
    if not (fact := warehouse.table("fact_rental")).exists():
        raise ValueError(
            f"{warehouse.root} has no paid-rental fact to take the dates from"
        )
    return [fact]


def read_rental_dates(fact: Table, file_names: Sequence[str]) -> DataFrame:
    """Read `rental_date` and `FILE` for the current rows in the given managed or external files."""
    schema = StructType.fromDDL("rental_date timestamp_ntz")
    managed_files = (
        set(fact.files()).intersection(file_names) if fact.has_schema() else set()
    )
    file_path = col("_metadata.file_path").alias(FILE)
    external_df = read_with_widened_schema(
        fact.spark,
        fact.path,
        sorted(set(file_names) - managed_files),
        schema,
        file_path,
    )
    if not managed_files:
        return external_df
    return widen_to_schema(
        fact.read_with_file(sorted(managed_files)), schema, col(FILE)
    ).union(external_df)
