"""Streaming updates to the calendar and customer dimensions."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from reelmart.jobs.dimensions import upsert_customers
from reelmart.plans import calendar
from reelmart.scratch import Scratch
from reelmart.storage.writers import write_single_file_replace
from reelmart.streaming.base import start
from reelmart.warehouse import Warehouse


def stream_calendar(
    rentals: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Add new rental dates to the calendar dimension, keeping it in a single sorted file."""

    def add_new_dates(batch_df: DataFrame, _: int) -> int:
        table = warehouse.table("dim_date")
        dates = calendar.dim_date(batch_df)
        if not table.exists():
            return write_single_file_replace(dates, table, "rental_date")
        with Scratch(warehouse.spark) as scratch:
            new_dates = scratch.materialize(
                dates.join(table.read(), "rental_date", "left_anti")
            )
            added_count = new_dates.count()
            if added_count:
                write_single_file_replace(
                    table.read().unionByName(new_dates), table, "rental_date"
                )
            return added_count

    return start(rentals, warehouse.table("dim_date"), add_new_dates, every)


def stream_customer_changes(
    updates: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert incoming changes into the customer dimension, ignoring stale versions."""

    def upsert_batch(batch_df: DataFrame, _: int) -> int:
        return upsert_customers(
            warehouse.with_masking().table("dim_customer"), batch_df
        )

    return start(updates, warehouse.table("dim_customer"), upsert_batch, every)
