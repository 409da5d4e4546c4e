"""Build the full star schema, validate it, and report its control totals."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from reelmart.functions.money import MONEY_TYPE, money_sum
from reelmart.jobs.corrections import correct_frozen_facts, require_correction_columns
from reelmart.jobs.dimensions import DIMENSIONS, load_dim_date, load_dimension
from reelmart.jobs.erasure import apply_past_erasures
from reelmart.jobs.facts import FACTS, SharedScans, load_fact
from reelmart.jobs.publish import PublishedStar
from reelmart.jobs.report import (
    WriteResult,
    failures_reported,
    rebuild_table,
    report_write,
)
from reelmart.jobs.star_digests import StarDigests
from reelmart.operators.columns import union_by_name
from reelmart.operators.joins import latest_per_key
from reelmart.plans import history, wide
from reelmart.scratch import Scratch
from reelmart.sources import FrameSource, Source
from reelmart.storage.catalog import register, require_no_name_conflict
from reelmart.storage.merge import synchronize
from reelmart.warehouse import Warehouse


class IntegrityError(RuntimeError):
    """Raised when the written tables are inconsistent with their sources or each other."""


def build_star(
    source: Source, warehouse: Warehouse, monthly: bool = False, digests: bool = False
) -> DataFrame:
    """Load and validate both fact tables and all four dimensions, and return `control_totals`.

    The build is idempotent: facts resume from their watermarks and dimensions are overwritten, so
    rerunning a completed or interrupted build creates no duplicates.

    Enabling `digests` adds scans but no row shuffle, and lets even the first correction join only
    changed rows. Digests mark every fact as correct, so only a build from scratch saves them.
    """
    if digests and not any(
        warehouse.table(name).exists() for name in (*FACTS, "erased_accounts")
    ):
        with source.frozen() as snapshot, Scratch(warehouse.spark) as scratch:
            star_digests = StarDigests(snapshot, warehouse, scratch)
            load_star(snapshot, warehouse, list(FACTS), monthly)
            star_digests.save()
    else:
        load_star(source, warehouse, list(FACTS), monthly)
    check_calendar(warehouse)
    return control_totals(warehouse)


def load_star(
    source: Source,
    warehouse: Warehouse,
    fact_names: Sequence[str],
    monthly: bool = False,
) -> None:
    """Load the given fact tables and the dimensions, then build `dim_date` from those facts."""
    fact_loader = partial(
        load_fact, source, warehouse, monthly=monthly, shared=SharedScans()
    )
    # These loads are independent, so run them concurrently to keep the cluster busy.
    with ThreadPoolExecutor(len(fact_names) + len(DIMENSIONS)) as pool:
        futures = [
            *(pool.submit(fact_loader, name) for name in fact_names),
            *(
                pool.submit(_load_and_check_row_count, source, warehouse, name)
                for name in DIMENSIONS
            ),
        ]
    for future in futures:
        future.result()
    # Because of unpaid rentals, the all-rental fact has dates that the paid-rental fact lacks.
    load_dim_date(warehouse, [warehouse.table(name).path for name in fact_names])


def refresh_star(
    source: Source, warehouse: Warehouse, follow_feed: bool = False
) -> None:
    """Update all six tables to match a full build, writing only the differences.

    Missing tables are created, and tables loaded by any other job are reused. A run with no changes
    is a no-op, and a rerun after an interruption does only the remaining work; see `corrections`.
    With `follow_feed`, each customer is the latest version from its account row and the change feed.
    """
    with source.frozen() as snapshot, ThreadPoolExecutor(1 + len(DIMENSIONS)) as pool:
        # Build the plans first, so an incomplete source fails before any table is modified.
        members = {
            name: _members(snapshot, warehouse, name, follow_feed)
            for name in DIMENSIONS
        }
        require_correction_columns(snapshot, warehouse)
        futures = [pool.submit(correct_frozen_facts, snapshot, warehouse)]
        for name, df in members.items():
            futures.append(pool.submit(_refresh_dimension, warehouse, name, df))
        for future in futures:
            future.result()


def refresh_and_register_star(
    source: Source, warehouse: Warehouse, database: str
) -> None:
    """Refresh the star schema, including account changes, and register it in a catalog database.

    Afterwards, any tool gets exactly a table's current rows, whether it reads by path or by name.
    """
    table_names = [*FACTS, *wide.DIMENSIONS]
    for name in table_names:
        require_no_name_conflict(warehouse.table(name), database)
    refresh_star(source, warehouse, follow_feed=True)
    with ThreadPoolExecutor(len(table_names)) as pool:
        list(
            pool.map(
                lambda name: register(warehouse.table(name), database), table_names
            )
        )


def _members(
    source: Source, warehouse: Warehouse, name: str, follow_feed: bool
) -> DataFrame:
    dimension = DIMENSIONS[name]
    source_df = source.stored(dimension.source_table)
    if name != "dim_customer":
        return dimension.build(source_df)
    if follow_feed:
        versions_df = union_by_name([source_df, source.table("customer_update")])
        source_df = latest_per_key(versions_df, ["customer_id"], history.VERSION_ORDER)
    return apply_past_erasures(warehouse, dimension.build(source_df))


def _refresh_dimension(warehouse: Warehouse, name: str, members: DataFrame) -> None:
    table = warehouse.table(name)
    with failures_reported(table):
        report_write(table, synchronize(table, members, [DIMENSIONS[name].key_column]))


def check_calendar(warehouse: Warehouse) -> None:
    """Raise `IntegrityError` unless each non-null fact `date_id` is in `dim_date` exactly once."""
    fact_dates_df = union_by_name(
        warehouse.read(name).select("date_id") for name in FACTS
    )
    date_counts_df = warehouse.read("dim_date").groupBy("date_id").count()
    unique_dates_df = date_counts_df.where(col("count") == 1)
    violations = (
        fact_dates_df.dropna()
        .distinct()
        .join(unique_dates_df, "date_id", "left_anti")
        .head(1)
    )
    if violations:
        raise IntegrityError(
            f"date_id {violations[0].date_id} is not in the calendar exactly once"
        )


def control_totals(warehouse: Warehouse | PublishedStar) -> DataFrame:
    """Compute each table's `row_count`, plus `total_amount` for fact tables, from its files."""

    def compute_totals(name: str) -> DataFrame:
        amount = money_sum("amount") if name in FACTS else lit(None).cast(MONEY_TYPE)
        return warehouse.read(name).agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            amount.alias("total_amount"),
        )

    return union_by_name(map(compute_totals, [*FACTS, *wide.DIMENSIONS]))


def export_wide(warehouse: Warehouse) -> WriteResult:
    """Join the stored paid-rental fact to all four dimensions and write a wide reporting table."""
    dimensions = {name: warehouse.read(name) for name in wide.DIMENSIONS}
    wide_df = wide.denormalize_facts(warehouse.read("fact_rental"), dimensions)
    return rebuild_table(warehouse.table("wide_rentals"), wide_df)


def _load_and_check_row_count(source: Source, warehouse: Warehouse, name: str) -> None:
    table = DIMENSIONS[name].source_table
    with source.frozen() as snapshot:
        source_df = snapshot.stored(table)
        loaded_count = load_dimension(
            FrameSource(source.spark, {table: source_df}), warehouse, name
        ).rows
        expected_count = source_df.count()
    if loaded_count != expected_count:
        raise IntegrityError(
            f"{name} has {loaded_count} rows and its source has {expected_count}"
        )
