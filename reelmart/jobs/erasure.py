"""Erase accounts from the star schema, keeping their revenue as anonymized fact rows."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, sha2, when

from reelmart.jobs.facts import FACTS
from reelmart.jobs.report import failures_reported, log
from reelmart.operators.joins import flag_known_keys
from reelmart.scratch import Scratch
from reelmart.storage.merge import insert_new_rows
from reelmart.storage.table import FILE, POSITION, Table
from reelmart.warehouse import Warehouse


@dataclass(frozen=True)
class ErasureResult:
    """Deleted or updated row counts per table, and the folders of old files awaiting purge."""

    rows: dict[str, int]
    to_purge: list[str]


def erase_customers(warehouse: Warehouse, accounts: DataFrame) -> ErasureResult:
    """Remove each `customer_id` in `accounts` from the customer dimension and both fact tables.

    Affected files are rewritten rather than masked, so no file in a table's folder contains the
    account afterwards. The erasure is complete only once `to_purge` is empty; see
    `Warehouse.purge`. A rerun completes an interrupted erasure and is otherwise a no-op.
    Hashes of the ids are stored so that corrections do not restore them. Exports and other
    tables must be rebuilt.
    """
    table_names = ("dim_customer", *FACTS)
    with Scratch(warehouse.spark) as scratch:
        ids = scratch.materialize(accounts.select("customer_id").dropna().distinct())
        tables = map(warehouse.table, table_names)
        row_counts = {
            table.name: _erase_from_table(table, ids)
            for table in tables
            if table.exists()
        }
        insert_new_rows(
            warehouse.table("erased_accounts"), ids.select(_hash_id("customer_id"))
        )
    result = ErasureResult(row_counts, warehouse.purge(table_names))
    log.info(
        "Erased %s; folders of old files that remain: %s", row_counts, result.to_purge
    )
    return result


def apply_past_erasures(warehouse: Warehouse, df: DataFrame) -> DataFrame:
    """Reapply past erasures to fact or customer rows rebuilt from the source."""
    erased_accounts = warehouse.table("erased_accounts")
    if not erased_accounts.exists():
        return df
    key = "customer_key" if "customer_key" in df.columns else "customer_id"
    flagged_df = flag_known_keys(
        df.select("*", _hash_id(key)), erased_accounts.read(), "id_sha256", "_erased"
    )
    return _erase_flagged_rows(flagged_df.drop("id_sha256"), key)


def _hash_id(column: str) -> Column:
    return sha2(col(column).cast("long").cast("string"), 256).alias("id_sha256")


def _erase_flagged_rows(flagged_df: DataFrame, key: str) -> DataFrame:
    """Drop flagged dimension rows, or set the customer id to null in flagged fact rows."""
    not_erased = ~col("_erased")
    if key == "customer_key":
        return flagged_df.where(not_erased).drop("_erased")
    return flagged_df.withColumn(key, when(not_erased, col(key))).drop("_erased")


def _erase_from_table(table: Table, ids: DataFrame) -> int:
    key = "customer_id" if table.name in FACTS else "customer_key"

    def flag_erased(df: DataFrame) -> DataFrame:
        return flag_known_keys(df, ids.toDF(key), key, "_erased")

    with failures_reported(table):
        counts_by_file = (
            flag_erased(table.read_with_file())
            .where("_erased")
            .groupBy(FILE)
            .count()
            .collect()
        )
        # Masked rows are hidden from reads but may be earlier versions of an erased account.
        file_names = {
            table.name_of(row[FILE]) for row in counts_by_file
        } | table.masked_files()
        file_paths = table.addresses(file_names)
        scrubbed_df = _erase_flagged_rows(
            flag_erased(table.read_files(file_paths)), key
        )
        table.replace_files(file_paths, scrubbed_df.drop(FILE, POSITION))
        return sum(row["count"] for row in counts_by_file)
