"""Maintain sketches per store and month to estimate distinct paying customers without fact scans."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from reelmart.functions.dates import month_key
from reelmart.jobs.report import WriteResult, failures_reported, report_write
from reelmart.plans.facts import SOURCE_COLUMNS
from reelmart.plans.rentals import get_paid_rentals
from reelmart.reports import estimates
from reelmart.sources import FrameSource, Source
from reelmart.warehouse import Warehouse


def update_customer_sketches(
    source: Source, warehouse: Warehouse, months: Sequence[int] = ()
) -> WriteResult:
    """Recompute the sketches for `months` (yyyyMM) and keep the rest. Defaults to all months.

    The table has only one row per store and month, so it is overwritten in full.
    """
    table = warehouse.table("customer_sketches")
    with failures_reported(table), source.frozen(SOURCE_COLUMNS) as snapshot:
        rental = snapshot.table("rental")
        if months:
            rental = rental.where(month_key("rental_date").isin(list(months)))
        filtered_source = FrameSource(source.spark, {"rental": rental}, snapshot)
        sketches = estimates.build_customer_sketches(get_paid_rentals(filtered_source))
        if months and table.exists():
            unchanged_sketches = table.read().where(~col("month_id").isin(list(months)))
            sketches = sketches.unionByName(unchanged_sketches)
        return report_write(table, table.overwrite(sketches))


def estimate_distinct_customers(warehouse: Warehouse) -> DataFrame:
    """Estimate distinct paying customers by store, month, both and overall from sketches alone."""
    return estimates.distinct_customers(warehouse.read("customer_sketches"))
