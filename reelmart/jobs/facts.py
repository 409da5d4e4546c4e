"""Load the fact tables."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from reelmart.jobs.incremental import KeyRange, incremental_load, new_keys
from reelmart.jobs.report import WriteResult, rebuild_table
from reelmart.operators.columns import PARTITION_COLUMN, STATIC_PARTITION, union_by_name
from reelmart.plans import colocated, facts, snapshots
from reelmart.sources import BucketedSource, JdbcSource, Source
from reelmart.sources.jdbc import JdbcPartitioning, scan_jdbc_query
from reelmart.storage.table import Table
from reelmart.storage.writers import rebalance_by_partition
from reelmart.warehouse import Warehouse

MONTHLY = "monthly"

# Fact table name -> (builder, source table names).
FACTS = {
    "fact_rental": (facts.fact_rental, facts.PAID_FACT_TABLES),
    "fact_rental_sql": (facts.fact_rental_sql, facts.ALL_FACT_TABLES),
}
BUCKETED_FACT_BUILDERS = {
    "fact_rental": colocated.fact_rental,
    "fact_rental_sql": colocated.fact_rental_sql,
}


class SharedScans:
    """Cache of pre-join scan results, shared by all fact loads in a run.

    The loads must read the same rentals from the same source. They may run concurrently.
    """

    def __init__(self):
        self._lock = Lock()
        self._keys, self._samples = {}, {}

    def new_keys(
        self, rental: DataFrame, key: str, mark: int | None
    ) -> KeyRange | None:
        """Return the result of `incremental.new_keys`, cached per watermark."""
        with self._lock:
            if mark not in self._keys:
                self._keys[mark] = new_keys(rental, key, mark)
            return self._keys[mark]

    def samples(
        self, frozen_source: Source, rental_filter: str | None = None
    ) -> facts.Samples:
        """Return a frozen source's rental and payment samples, filtered by `read_source_tables`."""
        samples = facts.Samples.of(
            *read_source_tables(frozen_source, ("rental", "payment"), rental_filter)
        )
        with self._lock:
            return self._samples.setdefault((frozen_source, rental_filter), samples)


def load_fact(
    source: Source,
    warehouse: Warehouse,
    name: str,
    monthly: bool = False,
    numbered: bool = False,
    up_to: int | None = None,
    shared: SharedScans | None = None,
) -> WriteResult:
    """Incrementally append rentals that have not been loaded yet to one of the two `FACTS`.

    `monthly` partitions a new table by month instead of using the single partition 'static'.
    `numbered` adds the `load_no` column. Rentals with ids above `up_to` are left for a later run.
    Pass the same `shared` when loading both fact tables in one run.
    """
    builder, table_names = FACTS[name]
    find_keys = shared.new_keys if shared else new_keys
    rental = source.table("rental").where(KeyRange("rental_id", up_to=up_to).condition)
    with source.frozen(facts.SOURCE_COLUMNS) as frozen_source:

        def build(key_range: KeyRange, partition: str | Column) -> DataFrame:
            if not isinstance(frozen_source, BucketedSource):
                tables = read_source_tables(
                    frozen_source, table_names, key_range.condition
                )
                samples = (
                    shared.samples(frozen_source, key_range.condition)
                    if shared
                    else facts.NO_SAMPLES
                )
                return builder(*tables, partition=partition, samples=samples)
            bucketed_tables, *skewed_splits = (
                read_source_tables(split, table_names, key_range.condition)
                for split in frozen_source.lanes()
            )
            parts = [
                BUCKETED_FACT_BUILDERS[name](*bucketed_tables, partition=partition)
            ]
            return union_by_name(
                parts
                + [builder(*split, partition=partition) for split in skewed_splits]
            )

        return _load_fact_incrementally(
            rental, warehouse.table(name), build, monthly, numbered, find_keys
        )


def load_fact_rental_joined(
    source: JdbcSource, warehouse: Warehouse, monthly: bool = False
) -> WriteResult:
    """Load the paid-rental fact like `load_fact`, pushing the join down to the source database.

    Only the joined columns of new rentals are transferred, and Spark avoids a shuffle. This suits a
    daily increment on indexed tables; an initial full-history load is better joined in Spark.
    """

    def build(key_range: KeyRange, partition: str | Column) -> DataFrame:
        rental_filter = replace(key_range, key="r.rental_id").condition
        query = facts.build_paid_rentals_sql(source.own_name, rental_filter)
        bounds = None if key_range.after is None else (key_range.after, key_range.up_to)
        partitioning = JdbcPartitioning("rental_id", source.connection.slices, bounds)
        joined = scan_jdbc_query(source.spark, source.connection, query, partitioning)
        return facts.build_paid_fact_rows(
            joined.to(StructType.fromDDL(facts.EXTRACT_SCHEMA)), partition
        )

    return _load_fact_incrementally(
        source.table("rental"), warehouse.table("fact_rental"), build, monthly
    )


def load_copies_out(
    source: Source, warehouse: Warehouse, start: date, end: date
) -> WriteResult:
    """Rebuild the daily snapshot of open rental counts per store."""
    with source.frozen() as frozen_source:
        snapshot = snapshots.build_daily_open_rentals_snapshot(
            *frozen_source.tables("rental", "staff", "store"), start, end
        )
        return rebuild_table(warehouse.table("fact_copies_out"), snapshot)


def load_lifecycle(source: Source, warehouse: Warehouse) -> WriteResult:
    """Rebuild the accumulating snapshot of each rental's checkout, return and payment."""
    with source.frozen() as frozen_source:
        lifecycle = snapshots.build_rental_lifecycle_snapshot(
            *frozen_source.tables(*facts.ALL_FACT_TABLES)
        )
        return rebuild_table(warehouse.table("fact_rental_lifecycle"), lifecycle)


def read_source_tables(
    source: Source, names: Sequence[str], rental_filter: str | None
) -> list[DataFrame]:
    """Read rentals and payments filtered by a `rental_id` predicate, and lookup tables in full."""
    return [
        source.table(name, rental_filter if name in ("rental", "payment") else None)
        for name in names
    ]


def is_monthly(table: Table) -> bool:
    return table.progress.get(MONTHLY, False)


def get_partition_value(table: Table) -> str | Column:
    """Return the partition value for the partitioning set by the table's initial load."""
    return facts.month_partition() if is_monthly(table) else STATIC_PARTITION


def repartition_if_monthly(table: Table, df: DataFrame) -> DataFrame:
    """Repartition fact rows by month for appending, if the table has monthly partitions."""
    return rebalance_by_partition(df, PARTITION_COLUMN) if is_monthly(table) else df


def _load_fact_incrementally(
    rental: DataFrame,
    table: Table,
    build: Callable[[KeyRange, str | Column], DataFrame],
    monthly: bool,
    numbered: bool = False,
    find_keys: Callable[[DataFrame, str, int | None], KeyRange | None] = new_keys,
) -> WriteResult:
    if monthly and table.exists() and not is_monthly(table):
        raise ValueError(f"{table.path} was not created with monthly partitions")
    monthly = monthly or is_monthly(table)

    def build_new_facts(key_range: KeyRange) -> DataFrame:
        if monthly:
            return rebalance_by_partition(
                build(key_range, facts.month_partition()), PARTITION_COLUMN
            )
        return build(key_range, STATIC_PARTITION)

    progress = {MONTHLY: monthly}
    return incremental_load(
        table, rental, "rental_id", build_new_facts, numbered, progress, find_keys
    )
