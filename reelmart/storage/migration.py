"""Migrate a folder of fact files whose column types have drifted to a single schema."""

import re
from dataclasses import dataclass, replace

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, nullif, regexp_extract, url_decode
from pyspark.sql.types import StringType, StructField, StructType

from reelmart.operators.columns import PARTITION_COLUMN, STATIC_PARTITION, union_by_name
from reelmart.operators.widening import common_schema, widen_to_schema
from reelmart.sources.layouts import find_layouts
from reelmart.storage.table import Table

_PARTITION_FILE_PATTERN = re.compile(f"{PARTITION_COLUMN}=[^/]+/[^/]+")


@dataclass(frozen=True)
class MigrationResult:
    schema: str
    files_kept: int
    files_rewritten: int
    rows_rewritten: int


def migrate_fact(spark: SparkSession, folder: str) -> MigrationResult:
    """Recursively migrate all Parquet files under `folder` into one table with a single schema.

    Each column is widened to its `common_type`. Files that already have that schema and are in a
    partition folder are kept; the rest are rewritten file by file, without a shuffle. A row's
    partition value comes from its path, falling back to its partition column and then to 'static'.

    The migration is a single `Table` commit, so incompatible column types, malformed date strings
    or an interruption leave the original files intact. Rerunning a completed migration is a no-op.
    """
    table = Table(spark, folder, PARTITION_COLUMN)
    if table.partition_by != PARTITION_COLUMN:
        raise ValueError(f"{table.path} is not partitioned by {PARTITION_COLUMN}")
    untracked, masked = table.guest_files(), table.masked_files()
    groups = find_layouts(spark, table.path, table.files() + untracked)
    table_schemas = [table.read().schema] if table.has_schema() else []
    if not groups and not table_schemas:
        raise ValueError(f"{table.path} holds no Parquet file")
    data_schema = common_schema(
        map(_drop_partition_field, table_schemas + [group.schema for group in groups])
    )
    schema = StructType([*data_schema, StructField(PARTITION_COLUMN, StringType())])

    def is_conforming(name: str, file_schema: StructType) -> bool:
        return file_schema.simpleString() == data_schema.simpleString() and bool(
            _PARTITION_FILE_PATTERN.fullmatch(name)
        )

    conformance = {
        name: is_conforming(name, group.schema)
        for group in groups
        for name in group.names
    }
    to_rewrite = [name for name, conforms in conformance.items() if not conforms]
    untracked = [name for name in untracked if name in conformance]
    if table_schemas and not to_rewrite and not untracked:
        table.tidy()
        return MigrationResult(schema.simpleString(), len(conformance), 0, 0)

    dfs = [
        spark.read.schema(schema)
        .parquet()
        .withColumn("_folder", lit(None).cast("string"))
    ]
    if masked_to_rewrite := masked.intersection(to_rewrite):
        dfs.append(
            widen_to_schema(
                table.read_files(table.addresses(masked_to_rewrite)), schema
            )
        )
    for group in groups:
        if names := [
            name for name in group.names if not conformance[name] and name not in masked
        ]:
            dfs.append(
                replace(group, names=names).read(
                    spark, schema, _partition_value_from_path()
                )
            )
    partition = coalesce("_folder", PARTITION_COLUMN, lit(STATIC_PARTITION))
    df = union_by_name(dfs).withColumn(PARTITION_COLUMN, partition).drop("_folder")
    row_count = table.retype(to_rewrite, df, untracked)
    return MigrationResult(
        schema.simpleString(),
        len(conformance) - len(to_rewrite),
        len(to_rewrite),
        row_count,
    )


def _drop_partition_field(schema: StructType) -> StructType:
    return StructType(
        [field for field in schema if field.name.lower() != PARTITION_COLUMN]
    )


def _partition_value_from_path() -> Column:
    """Extract the partition value from the innermost partition folder in each row's file path."""
    value = regexp_extract("_metadata.file_path", f".*/{PARTITION_COLUMN}=([^/]+)/", 1)
    # The value is percent-encoded twice: once in the folder name and again in the file URI.
    for _ in range(2):
        value = url_decode(F.replace(value, lit("+"), lit("%2B")))
    return nullif(value, lit("")).alias("_folder")
