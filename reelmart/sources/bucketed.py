"""Staged copies of the source tables, with rentals and payments bucketed by `rental_id`.

Rentals and payments are by far the largest tables, and both fact tables and most reports join them.
Once they are staged, that join needs no shuffle: each task merges one pair of matching buckets.

A `rental_id` with very many payments would create an oversized bucket, and buckets cannot be split.
These hot keys go to a separate partition of both tables (`lane=hot`), which is joined like any
other skewed table.
"""

import math
import posixpath
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when, xxhash64

from reelmart.filesystem import FileSystem
from reelmart.operators.columns import union_by_name
from reelmart.operators.skew import KeySample, input_bytes
from reelmart.sources.base import FrameSource, Source
from reelmart.sources.catalog import CatalogSource, describe_table, quote_table_name
from reelmart.sources.files import scan_parquet_prefix

BUCKETED_TABLES = ("rental", "payment")
LOOKUP_TABLES = ("inventory", "film", "rental_customer", "staff", "store")
LANE_COLUMN = "lane"
BUCKET_BYTES = 256 << 20
MAX_BUCKETS = 1 << 16
STAGING_PROPERTY = "reelmart.staging"

_EVEN, _HOT = "even", "hot"


class BucketedSource(CatalogSource):
    """Source backed by a catalog database populated by `stage_bucketed_tables`."""

    def stored(self, name: str) -> DataFrame:
        if name not in BUCKETED_TABLES:
            return super().stored(name)
        return union_by_name(self._lane(name, lane) for lane in self._lanes)

    def lanes(self) -> list[Source]:
        """Return one source per `lane` partition: evenly bucketed rows, then hot keys, if any."""
        return [
            FrameSource(
                self.spark,
                {name: self._lane(name, lane) for name in BUCKETED_TABLES},
                self,
            )
            for lane in self._lanes
        ]

    def _lane(self, name: str, lane: str) -> DataFrame:
        even_df = (
            super().stored(name).where(col(LANE_COLUMN) == _EVEN).drop(LANE_COLUMN)
        )
        if lane == _EVEN:
            return even_df
        # Read the hot partition as plain files so Spark splits it by size rather than by bucket.
        hot_partition_path = f"{self._entries[name]['location']}/{LANE_COLUMN}={_HOT}"
        return scan_parquet_prefix(self.spark, hot_partition_path, even_df.schema)

    @cached_property
    def _entries(self) -> dict[str, dict | None]:
        return {
            name: describe_table(self.spark, self.database, name)
            for name in BUCKETED_TABLES
        }

    @cached_property
    def _lanes(self) -> list[str]:
        staging_ids = set(map(_get_staging_property, self._entries.values()))
        if len(staging_ids) > 1 or None in staging_ids:
            raise ValueError(
                f"{self.database} holds no finished staging; stage it again"
            )
        partitions = self.spark.sql(
            f"SHOW PARTITIONS {quote_table_name(self.database, 'payment')}"
        ).collect()
        return [_EVEN, _HOT] if (f"{LANE_COLUMN}={_HOT}",) in partitions else [_EVEN]


def stage_bucketed_tables(
    source: Source,
    database: str,
    folder: str,
    lookups: Sequence[str] = LOOKUP_TABLES,
    buckets: int | None = None,
) -> BucketedSource:
    """Stage rentals, payments and `lookups` in `database`, using a new directory under `folder`.

    Each bucket is one sorted file. The default bucket count is based on the payment table's size.
    Tables are swapped in only after all writes finish. The caller must clean up files from earlier
    staging runs. Tables that were not created by a staging run are never replaced.
    """
    spark = source.spark
    staging_id = uuid.uuid4().hex
    names = [*BUCKETED_TABLES, *lookups]
    for name in names:
        if (
            entry := describe_table(spark, database, name)
        ) and not _get_staging_property(entry):
            raise ValueError(
                f"{database}.{name} exists, and was not staged by this job"
            )
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_table_name(database)}")
    staging_root = FileSystem(spark, folder).qualified(
        posixpath.join(folder, f"staging-{staging_id}")
    )

    with source.frozen() as snapshot, ThreadPoolExecutor(len(names)) as pool:
        payment = snapshot.table("payment")
        buckets = buckets or _estimate_bucket_count(payment)
        is_hot_key = xxhash64("rental_id").isin(
            KeySample(payment, "rental_id").hot(["rental_id"])
        )

        def write_staging_table(name: str) -> str:
            staging_table = quote_table_name(database, f"{name}_{staging_id}")
            if name in BUCKETED_TABLES:
                df = snapshot.table(name).withColumn(
                    LANE_COLUMN, when(is_hot_key, _HOT).otherwise(_EVEN)
                )
                # Bucketing and repartitioning use the same hash, so each task gets a whole bucket.
                shuffle_key = when(is_hot_key, col(f"{name}_id")).otherwise(
                    col("rental_id")
                )
                writer = df.repartition(buckets, shuffle_key).write.partitionBy(
                    LANE_COLUMN
                )
                writer = writer.bucketBy(buckets, "rental_id").sortBy("rental_id")
            else:
                writer = snapshot.stored(name).write
            writer.saveAsTable(
                staging_table,
                "parquet",
                path=f"{staging_root}/{name}",
                compression="snappy",
            )
            spark.sql(
                f"ALTER TABLE {staging_table} SET TBLPROPERTIES ('{STAGING_PROPERTY}' = '{staging_id}')"
            )
            return staging_table

        staging_tables = dict(zip(names, pool.map(write_staging_table, names)))

    for name, staging_table in staging_tables.items():
        spark.sql(f"DROP TABLE IF EXISTS {quote_table_name(database, name)}")
        spark.sql(
            f"ALTER TABLE {staging_table} RENAME TO {quote_table_name(database, name)}"
        )
    return BucketedSource(spark, database)


def _get_staging_property(entry: dict | None) -> str | None:
    return (entry or {}).get("table_properties", {}).get(STAGING_PROPERTY)


def _estimate_bucket_count(payment: DataFrame) -> int:
    size_bytes = input_bytes(payment)
    parallelism = payment.sparkSession.sparkContext.defaultParallelism
    if size_bytes >= 1 << 62:
        # Spark has no size statistics, so estimate about 32 bytes per payment row.
        size_bytes = 32 * payment.count()
    return min(max(math.ceil(size_bytes / BUCKET_BYTES), parallelism), MAX_BUCKETS)
