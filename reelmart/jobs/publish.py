"""Publish the star schema to a flat object store, where only single-object PUTs are atomic.

    versions/<version>/<table>/*.parquet    immutable data files
    current.json                            manifest pointing readers to the current version
    dim_date/dim_date.snappy.parquet        date dimension, for tools that need a fixed path

Nothing visible to readers is renamed or modified in place. A single PUT of `current.json` commits
all tables atomically. The manifest never references an incomplete run, so a retry starts clean.
"""

import json
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelmart.filesystem import FileSystem, escape_pattern, unique_name
from reelmart.jobs.dimensions import DIMENSIONS
from reelmart.jobs.facts import FACTS
from reelmart.jobs.report import log
from reelmart.operators.columns import PARTITION_COLUMN, union_by_name
from reelmart.plans import calendar
from reelmart.sources import Source
from reelmart.storage.table import COMPRESSION

CALENDAR_FILE = "dim_date/dim_date.snappy.parquet"


class PublishedStar:
    """Read-only view of the star schema version that was current when this object was created."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._current = json.loads(
            FileSystem(spark, root).read_text(f"{self.root}/current.json")
        )

    def read(self, name: str) -> DataFrame:
        if name == "dim_date":
            return self.spark.read.parquet(
                escape_pattern(f"{self.root}/{CALENDAR_FILE}")
            )
        return _read_published_table(
            self.spark, self.root, self._current["tables"][name]
        )


def publish_star(source: Source, root: str) -> None:
    """Build all six tables from the source and publish them as the new current version."""
    spark, root, version = source.spark, root.rstrip("/"), unique_name("versions/star")
    fs = FileSystem(spark, root)

    def write_table(name: str, df: DataFrame, partition_by: str | None = None) -> dict:
        folder = f"{version}/{name}"
        df.write.parquet(
            f"{root}/{folder}", partitionBy=partition_by, compression=COMPRESSION
        )
        file_names = fs.data_files(f"{root}/{folder}")
        return {
            "folder": folder,
            "files": len(file_names),
            "schema": df.schema.jsonValue(),
        }

    with source.frozen() as snapshot, ThreadPoolExecutor(
        len(FACTS) + len(DIMENSIONS)
    ) as pool:
        futures = {
            name: pool.submit(
                write_table,
                name,
                builder(*snapshot.tables(*source_names)),
                PARTITION_COLUMN,
            )
            for name, (builder, source_names) in FACTS.items()
        }
        for name, dimension in DIMENSIONS.items():
            futures[name] = pool.submit(
                write_table,
                name,
                dimension.build(snapshot.stored(dimension.source_table)),
            )
        table_entries = {name: future.result() for name, future in futures.items()}

    rental_dates = union_by_name(
        _read_published_table(spark, root, table_entries[name]).select("rental_date")
        for name in FACTS
    )
    dim_date_df = (
        calendar.dim_date(rental_dates)
        .repartition(1)
        .sortWithinPartitions("rental_date")
    )
    table_entries["dim_date"] = write_table("dim_date", dim_date_df)
    folder = f"{root}/{table_entries['dim_date']['folder']}"
    (file_name,) = fs.data_files(folder)

    # Publish the date dimension (one row per day) first so facts never reference a missing date.
    fs.put(f"{root}/{CALENDAR_FILE}", fs.read_bytes(f"{folder}/{file_name}"))
    manifest = {"job": spark.sparkContext.appName, "tables": table_entries}
    fs.put(f"{root}/current.json", json.dumps(manifest).encode())
    log.info("Published %s/%s", root, version)


def _read_published_table(
    spark: SparkSession, root: str, table_entry: dict
) -> DataFrame:
    """Read a table from its manifest entry. On a flat store, a table with no files has no folder."""
    schema = StructType.fromJson(table_entry["schema"])
    paths = (
        [escape_pattern(f"{root}/{table_entry['folder']}")]
        if table_entry["files"]
        else []
    )
    return spark.read.schema(schema).parquet(*paths).select(schema.names)
