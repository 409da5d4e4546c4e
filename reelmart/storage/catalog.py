"""Register stored tables as external catalog tables, for tools that cannot read the commit log."""

import posixpath
from urllib.parse import unquote

from reelmart.filesystem import FileSystem
from reelmart.sources.catalog import describe_table, quote_table_name, quote_sql_string
from reelmart.storage.merge import purge_masked_rows
from reelmart.storage.table import Table

VERSION_PROPERTY = "reelmart.version"


def register(table: Table, database: str) -> bool:
    """Create or update the table's catalog entry in `database`. Return whether it changed.

    The table is external, so registering copies no data and dropping the entry deletes none.
    Masked rows are purged first, then the schema, partitions and row count (used by query planners
    and `sizes`) are synced. The version is recorded last, so a rerun completes an interrupted run.
    """
    spark = table.spark
    name = quote_table_name(database, table.name)
    entry = require_no_name_conflict(table, database)
    if untracked := table.guest_files():
        raise ValueError(
            f"{table.path} holds {untracked[0]}, which is no file of the table"
        )
    purge_masked_rows(table)
    if entry and entry.get("table_properties", {}).get(VERSION_PROPERTY) == str(
        table.version
    ):
        return False

    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_table_name(database)}")
    _register_schema(table, name, is_listed=bool(entry))
    if table.partition_by:
        _register_partitions(table, name)
    spark.catalog.refreshTable(name)
    spark.sql(f"ANALYZE TABLE {name} COMPUTE STATISTICS")
    spark.sql(
        f"ALTER TABLE {name} SET TBLPROPERTIES ('{VERSION_PROPERTY}' = '{table.version}')"
    )
    return True


def require_no_name_conflict(table: Table, database: str) -> dict | None:
    """Return the table's catalog entry, if any. Raise if the name belongs to another object."""
    entry = describe_table(table.spark, database, table.name)
    if entry:
        location = entry["type"] == "EXTERNAL" and entry["location"]
        if (
            not location
            or FileSystem(table.spark, location).qualified(location) != table.path
        ):
            raise ValueError(f"{database}.{table.name} exists, and is not {table.path}")
    return entry


def _register_schema(table: Table, name: str, is_listed: bool) -> None:
    def to_ddl(columns: list[tuple[str, str]]) -> str:
        return ", ".join(f"`{column}` {data_type}" for column, data_type in columns)

    spark, columns = table.spark, table.read().dtypes
    if is_listed:
        catalog_columns = spark.table(name).dtypes
        if set(catalog_columns) <= set(columns):
            if new_columns := [
                column for column in columns if column not in catalog_columns
            ]:
                spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({to_ddl(new_columns)})")
            return
        # The catalog cannot drop a Parquet table's column or change its type, so recreate it.
        spark.sql(f"DROP TABLE {name}")
    partition_clause = (
        f"PARTITIONED BY ({table.partition_by})" if table.partition_by else ""
    )
    spark.sql(
        f"CREATE TABLE {name} ({to_ddl(columns)}) USING parquet {partition_clause} "
        f"LOCATION {quote_sql_string(table.path)}"
    )


def _register_partitions(table: Table, name: str) -> None:
    """Sync catalog partitions from the commit log, which avoids listing directories."""

    def build_partition_specs(folders: set[str]) -> list[str]:
        values = sorted(
            quote_sql_string(unquote(folder.partition("=")[2])) for folder in folders
        )
        return [f"PARTITION ({table.partition_by} = {value})" for value in values]

    stored = set(map(posixpath.dirname, table.files()))
    registered = {
        folder for (folder,) in table.spark.sql(f"SHOW PARTITIONS {name}").collect()
    }
    if to_add := build_partition_specs(stored - registered):
        table.spark.sql(f"ALTER TABLE {name} ADD {' '.join(to_add)}")
    if to_drop := build_partition_specs(registered - stored):
        table.spark.sql(f"ALTER TABLE {name} DROP {', '.join(to_drop)}")
