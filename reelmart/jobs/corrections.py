"""Reconcile the stored facts to match a full rebuild, at a cost proportional to the changes.

1. `star_digests` finds the rental timestamps whose rentals or related rows may have changed.
2. Only rentals with those timestamps are rejoined, with lookup tables filtered to their keys.
3. The result is compared with the stored facts for the same timestamps, and the diff is written.

A star schema built without digests gets a full comparison on the first run, as does one with
widespread changes. New digests are saved last, so a rerun after an interruption checks the same
timestamps again.
"""

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, zeroifnull

from reelmart.functions.dates import month_key
from reelmart.functions.money import money_sum
from reelmart.jobs.dimensions import update_calendar
from reelmart.jobs.erasure import apply_past_erasures
from reelmart.jobs.facts import FACTS, SharedScans, load_fact, get_partition_value
from reelmart.jobs.incremental import LOAD_NO, WATERMARK
from reelmart.jobs.keyed_facts import FACT_KEY_COLUMNS, KEYED_PAYMENT_COLUMNS
from reelmart.jobs.report import failures_reported, log
from reelmart.jobs.star_digests import STORED_TABLES, StarDigests
from reelmart.operators.columns import tag_partition, union_by_name
from reelmart.operators.joins import narrow_to, filter_by_keys
from reelmart.operators.skew import is_broadcastable
from reelmart.plans import facts
from reelmart.plans.lookups import join_payment_inner, join_payment_left
from reelmart.plans.rentals import (
    DIMENSION_JOIN_TABLES,
    STORE_INVENTORY_JOIN_TABLES,
    join_rental_dimensions,
    join_rental_store_and_inventory,
)
from reelmart.scratch import Scratch, materialize
from reelmart.sources import FrameSource, Source
from reelmart.storage.merge import RowDiffCounts, reconcile, finish_pending_changes
from reelmart.warehouse import Warehouse

# At or above this fraction of a table, filtering costs more in scans than it saves in joins.
MAX_SUSPECT_SHARE = 0.5


def correct_facts(source: Source, warehouse: Warehouse) -> dict[str, RowDiffCounts]:
    """Apply source inserts, updates and deletes of any age to both fact tables and the calendar.

    Returns the diff counts per fact table. A missing table is loaded. An existing one keeps its
    schema and partitioning, and erased accounts stay erased. The watermark advances past any added
    rentals, so incremental loads and corrections can be interleaved.
    """
    with source.frozen(facts.SOURCE_COLUMNS) as frozen_source:
        require_correction_columns(frozen_source, warehouse)
        return correct_frozen_facts(frozen_source, warehouse)


def restate_revenue(source: Source, warehouse: Warehouse) -> DataFrame:
    """Correct the facts and return row counts and revenue before and after, by store and month."""
    totals_before = materialize(_compute_monthly_totals(warehouse, "before"))
    correct_facts(source, warehouse)
    totals = union_by_name([totals_before, _compute_monthly_totals(warehouse, "after")])
    counts = (
        zeroifnull(F.sum(name)).alias(name) for name in ("rows_before", "rows_after")
    )
    sums = (money_sum(name).alias(name) for name in ("revenue_before", "revenue_after"))
    return materialize(
        totals.groupBy("table_name", "store_id", "month_id").agg(*counts, *sums)
    )


def require_correction_columns(source: Source, warehouse: Warehouse) -> None:
    """Raise if a source table or stored fact table lacks a column required for corrections."""
    requirements = [
        (name, source.table(name), columns)
        for name, columns in facts.SOURCE_COLUMNS.items()
    ]
    for table in map(warehouse.table, FACTS):
        if table.exists():
            requirements.append((table.path, table.read(), ["rental_date", "amount"]))
    for name, df, columns in requirements:
        if missing := sorted(set(columns) - set(df.columns)):
            raise ValueError(f"{name} lacks {', '.join(missing)}")


def correct_frozen_facts(
    source: Source, warehouse: Warehouse
) -> dict[str, RowDiffCounts]:
    """Correct the facts like `correct_facts`, given a source that guarantees repeatable reads."""
    with Scratch(warehouse.spark) as scratch, ThreadPoolExecutor(len(FACTS)) as pool:
        digests = StarDigests(source, warehouse, scratch)
        facts_exist = all(warehouse.table(name).exists() for name in FACTS)
        drift = digests.drift() if facts_exist else None
        if drift and not drift.ranges:
            for name in STORED_TABLES:
                finish_pending_changes(warehouse.table(name))
            return dict.fromkeys(FACTS, RowDiffCounts())

        timestamps = None
        if drift and drift.share < MAX_SUSPECT_SHARE:
            timestamps = digests.moments(drift)
            source = _filter_source_by_timestamps(source, timestamps, scratch)
        scans = SharedScans()
        futures = {
            name: pool.submit(_correct_fact, source, warehouse, name, timestamps, scans)
            for name in FACTS
        }
        corrections = {name: future.result() for name, future in futures.items()}
        update_calendar(warehouse, digests.fact_days())
        digests.save()
        return corrections


def _filter_source_by_timestamps(
    source: Source, moments: DataFrame, scratch: Scratch
) -> Source:
    """Filter rentals to the given timestamps, and large related tables to roughly their keys."""
    tables = {
        name: source.table(name).select(*cols)
        for name, cols in facts.SOURCE_COLUMNS.items()
    }
    tables["rental"] = scratch.materialize(filter_by_keys(tables["rental"], moments))
    for name, join_key, key_source in (
        ("payment", "rental_id", "rental"),
        ("rental_customer", "customer_id", "rental"),
        ("inventory", "inventory_id", "rental"),
        ("film", "film_id", "inventory"),
    ):
        if not is_broadcastable(tables[name]):
            keys = tables[key_source].select(join_key)
            tables[name] = scratch.materialize(narrow_to(tables[name], keys))
    return FrameSource(source.spark, tables)


def _correct_fact(
    source: Source,
    warehouse: Warehouse,
    name: str,
    moments: DataFrame | None,
    scans: SharedScans,
) -> RowDiffCounts:
    table = warehouse.table(name)
    if not table.exists():
        load_counts = RowDiffCounts(
            added=load_fact(source, warehouse, name, shared=scans).rows
        )
        if not warehouse.table("erased_accounts").exists():
            return load_counts
        table = warehouse.table(name)

    with failures_reported(table):
        stored_df = table.read_with_file()
        rebuilt_df = _build_fact_with_ids(
            source, name, get_partition_value(table), scans.samples(source)
        )
        rebuilt_df = apply_past_erasures(warehouse, rebuilt_df)
        common_fields = [
            field for field in stored_df.schema if field.name in rebuilt_df.columns
        ]
        expected_df = rebuilt_df.select(
            *(col(field.name).cast(field.dataType) for field in common_fields)
        )

        progress, extra_columns = {}, {}
        if WATERMARK in table.progress:
            key_range = scans.new_keys(
                source.table("rental"), "rental_id", table.progress[WATERMARK]
            )
            progress[WATERMARK] = (
                key_range.up_to if key_range else table.progress[WATERMARK]
            )
        if LOAD_NO in stored_df.columns:
            progress[LOAD_NO] = table.progress.get(LOAD_NO, 0) + 1
            extra_columns[LOAD_NO] = lit(progress[LOAD_NO])

        is_full_diff = moments is None
        candidates_df = (
            stored_df if is_full_diff else filter_by_keys(stored_df, moments)
        )
        diff = reconcile(
            table,
            candidates_df,
            expected_df,
            lambda df: df.withColumns(extra_columns),
            progress,
            is_full_diff,
        )
        log.info(
            "Removed %d rows from %s and added %d", diff.removed, table.path, diff.added
        )
        return diff


def _build_fact_with_ids(
    source: Source, name: str, partition: str | Column, samples: facts.Samples
) -> DataFrame:
    """Build fact rows with the rental and payment ids, which tables loaded by key also store."""
    payment = source.table("payment")
    if name == "fact_rental":
        store_rentals = join_rental_store_and_inventory(
            *source.tables(*STORE_INVENTORY_JOIN_TABLES), keys_from=samples.rental
        )
        paid_rentals = join_payment_inner(
            store_rentals, payment, KEYED_PAYMENT_COLUMNS, samples.payment
        )
        return facts.build_paid_fact_rows(
            paid_rentals, partition, also=FACT_KEY_COLUMNS
        )
    complete_rentals = join_rental_dimensions(
        *source.tables(*DIMENSION_JOIN_TABLES), keys_from=samples.rental
    )
    joined = join_payment_left(
        facts.select_rental_keys(complete_rentals),
        payment,
        KEYED_PAYMENT_COLUMNS,
        samples.payment,
    )
    return tag_partition(joined, partition)


def _compute_monthly_totals(warehouse: Warehouse, suffix: str) -> DataFrame:
    month = coalesce(month_key("rental_date"), lit(0)).alias("month_id")
    facts_df = union_by_name(
        warehouse.read(name).select(
            lit(name).alias("table_name"), "store_id", month, "amount"
        )
        for name in FACTS
    )
    return facts_df.groupBy("table_name", "store_id", "month_id").agg(
        count("*").alias(f"rows_{suffix}"),
        money_sum("amount").alias(f"revenue_{suffix}"),
    )
