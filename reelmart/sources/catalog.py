"""Sources backed by a Spark catalog, such as a Hive metastore."""

import json
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from reelmart.filesystem import FileSystem
from reelmart.scratch import new_scratch_path
from reelmart.sources.base import Source
from reelmart.sources.files import FolderSource


def quote_table_name(database: str, *table: str) -> str:
    """Return a quoted SQL identifier. `database` may be qualified as `catalog.database`."""
    return ".".join(
        "`" + part.replace("`", "``") + "`" for part in [*database.split("."), *table]
    )


def quote_sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def describe_table(spark: SparkSession, database: str, table: str) -> dict | None:
    """Return table metadata, such as `type` and `location`, or None if the table does not exist."""
    qualified_name = quote_table_name(database, table)
    if not spark.catalog.tableExists(qualified_name):
        return None
    return json.loads(
        spark.sql(f"DESCRIBE TABLE EXTENDED {qualified_name} AS JSON").collect()[0][0]
    )


def scan_catalog(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Read all columns of a catalog table."""
    return spark.table(quote_table_name(database, table))


class CatalogSource(Source):
    """Source backed by a database in the session's catalog."""

    def __init__(
        self, spark: SparkSession, database: str, names: Mapping[str, str] | None = None
    ):
        super().__init__(spark, names)
        self.database = database

    def stored(self, name: str) -> DataFrame:
        return scan_catalog(self.spark, self.database, self.own_name(name))


@contextmanager
def trial_database(spark: SparkSession) -> Iterator[str]:
    """Create a temporary catalog database, yield its name and drop it on exit."""
    database = f"reelmart_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {database} LOCATION {quote_sql_string(new_scratch_path(spark, 'database'))}"
    )
    try:
        yield database
    finally:
        spark.sql(f"DROP DATABASE {database} CASCADE")


@contextmanager
def registered(source: FolderSource, *names: str) -> Iterator[CatalogSource]:
    """Register a directory's tables in a temporary catalog database that is dropped on exit.

    The tables are external: no data is copied, and dropping them leaves the files intact.
    """
    spark = source.spark
    with trial_database(spark) as database:
        for name in names:
            path = FileSystem(spark, source.folder).qualified(source.path(name))
            spark.catalog.createTable(f"{database}.{name}", path=path, source="parquet")
        yield CatalogSource(spark, database)
