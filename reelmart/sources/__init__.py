"""Data sources backed by a Parquet directory, a catalog database or a JDBC connection."""

from pyspark.sql import SparkSession

from reelmart.sources.base import FrameSource, Source
from reelmart.sources.bucketed import BucketedSource
from reelmart.sources.catalog import CatalogSource
from reelmart.sources.files import FolderSource
from reelmart.sources.jdbc import Connection, JdbcSource

__all__ = [
    "BucketedSource",
    "CatalogSource",
    "Connection",
    "FolderSource",
    "FrameSource",
    "JdbcSource",
    "Source",
    "open_source",
]


def open_source(
    spark: SparkSession,
    address: str | Source,
    names: dict[str, str] | None = None,
    verify: bool = False,
) -> Source:
    """Open `catalog:<database>`, `buckets:<database>`, `connection:<name>` or a directory path.

    `names` maps logical table names to physical names where they differ. `verify` makes a directory
    source cast columns to their declared types, as the other sources always do. An existing
    `Source` is returned unchanged.
    """
    if isinstance(address, Source):
        return address
    scheme, _, name = address.partition(":")
    if scheme == "catalog":
        return CatalogSource(spark, name, names)
    if scheme == "buckets":
        return BucketedSource(spark, name)
    if scheme == "connection":
        return JdbcSource(spark, Connection.named(spark, name), names)
    return FolderSource(spark, address, names, verify)
