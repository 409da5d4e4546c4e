"""Repair fact tables after source changes or bad loads, and quarantine rejected rentals."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from reelmart.functions.dates import date_key
from reelmart.jobs.facts import (
    FACTS,
    repartition_if_monthly,
    is_monthly,
    get_partition_value,
    read_source_tables,
)
from reelmart.jobs.incremental import loaded_keys_predicate
from reelmart.jobs.keyed_facts import is_keyed
from reelmart.jobs.report import (
    WriteResult,
    failures_reported,
    rebuild_table,
    report_write,
)
from reelmart.operators.changes import find_count_mismatches
from reelmart.operators.columns import PARTITION_COLUMN, tag_partition
from reelmart.operators.joins import join_lookup
from reelmart.operators.skew import replicate_rows
from reelmart.plans.facts import SOURCE_COLUMNS
from reelmart.quality.facts import rejected_rentals
from reelmart.scratch import Scratch, materialize
from reelmart.sources import Source
from reelmart.storage.merge import delete_and_insert
from reelmart.storage.table import FILE, Table
from reelmart.warehouse import Warehouse

# Derived from `rental_date`, so redundant when comparing fact rows.
_DERIVED_COLUMNS = ("date_id", PARTITION_COLUMN)


def rebuild_months(
    source: Source,
    warehouse: Warehouse,
    start_month: str,
    end_month: str,
    name: str = "fact_rental",
) -> WriteResult:
    """Overwrite only the partitions from `start_month` to `end_month` (yyyy-MM, inclusive)."""
    months = range(_parse_month_index(start_month), _parse_month_index(end_month) + 1)
    if not months:
        raise ValueError(
            f"The first month {start_month} lies after the last month {end_month}"
        )
    table = warehouse.table(name)
    if not is_monthly(table):
        raise ValueError(f"{table.path} has no monthly partitions")

    rental_date = col("rental_date")
    in_date_range = (rental_date >= _month_start_date(months.start)) & (
        rental_date < _month_start_date(months.stop)
    )
    partition_values = [_month_start_date(month).isoformat()[:7] for month in months]
    with failures_reported(table), source.frozen(SOURCE_COLUMNS) as snapshot:
        rebuilt_df = repartition_if_monthly(
            table, _build_expected_rows(snapshot, table, in_date_range)
        )
        return report_write(
            table, table.replace_partitions(partition_values, rebuilt_df)
        )


def audit_and_repair(
    source: Source, warehouse: Warehouse, name: str = "fact_rental"
) -> DataFrame:
    """Reconcile a fact table with its sources and return the differences found.

    Removes duplicates caused by reruns, and backfills late-arriving payments and rentals below the
    watermark. Rows are compared by occurrence count because identical facts can be valid, such as
    the two halves of a split payment. Only files that contain surplus rows are rewritten.
    """
    table = warehouse.table(name)
    with failures_reported(table), source.frozen(SOURCE_COLUMNS) as snapshot:
        expected_df = _build_expected_rows(snapshot, table, lit(True))
        compare_columns = [
            column for column in expected_df.columns if column not in _DERIVED_COLUMNS
        ]
        differences = materialize(
            find_count_mismatches(table.read(), expected_df, compare_columns)
        )
        if not differences.isEmpty():
            report_write(
                table,
                _repair_differences(
                    table, differences, compare_columns, expected_df.columns
                ),
            )
        return differences


def _repair_differences(
    table: Table,
    differences: DataFrame,
    compare_columns: list[str],
    output_columns: list[str],
) -> int:
    """Insert missing rows. For surplus rows, delete all copies and reinsert the expected number."""
    stored_count = col("stored_count")
    expected_count = col("expected_count")
    insert_count = when(stored_count > expected_count, expected_count).otherwise(
        expected_count - stored_count
    )
    with_date_id = differences.withColumn("date_id", date_key("rental_date"))
    rows_to_insert = replicate_rows(
        tag_partition(with_date_id, get_partition_value(table)), insert_count, "copy"
    )

    surplus_df = differences.where(stored_count > expected_count).select(
        compare_columns
    )
    matched_df = join_lookup(
        table.read_with_file(), surplus_df, compare_columns, "left_semi", null_safe=True
    )
    with Scratch(table.spark) as scratch:
        rows_to_delete = scratch.materialize(
            matched_df.select(*compare_columns, FILE).distinct()
        )
        return delete_and_insert(
            table,
            rows_to_delete,
            compare_columns,
            rows_to_insert.select(output_columns),
        )


def quarantine_rejected(source: Source, warehouse: Warehouse) -> WriteResult:
    """Rebuild the quarantine table of rejected rentals, with a rejection reason per fact table."""
    with source.frozen(SOURCE_COLUMNS) as snapshot:
        return rebuild_table(
            warehouse.table("rejected_rentals"), rejected_rentals(snapshot)
        )


def _build_expected_rows(
    source: Source, table: Table, rental_filter: Column
) -> DataFrame:
    """Build the expected facts for rentals in the loaded key range that match `rental_filter`."""
    if is_keyed(table):
        raise ValueError(
            f"{table.path} is loaded by payment id, and a repair would lose those ids"
        )
    builder, source_names = FACTS[table.name]
    rental, *other_tables = read_source_tables(
        source, source_names, loaded_keys_predicate(table, "rental_id")
    )
    return builder(
        rental.where(rental_filter), *other_tables, partition=get_partition_value(table)
    )


def _parse_month_index(year_month: str) -> int:
    month_start = date.fromisoformat(f"{year_month}-01")
    return month_start.year * 12 + month_start.month - 1


def _month_start_date(month_index: int) -> date:
    year, month = divmod(month_index, 12)
    return date(year, month + 1, 1)
