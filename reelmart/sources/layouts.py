"""Read Parquet files with conflicting column types, which a single Spark scan cannot handle."""

import posixpath
from collections import defaultdict
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelmart.filesystem import FileSystem, escape_pattern
from reelmart.operators.columns import union_by_name
from reelmart.operators.widening import common_schema, widen_to_schema

FOOTER_THREADS = 64
# The driver can read this many footers in roughly the time it takes to run a Spark job.
DRIVER_FOOTERS = 256
PROBES = 8


@dataclass(frozen=True)
class FileGroup:
    """Files under `folder` that can be read with `schema` in a single scan."""

    folder: str
    names: list[str]
    schema: StructType

    def read(self, spark: SparkSession, schema: StructType, *also: Column) -> DataFrame:
        """Read the files in one scan, without partition discovery, and widen them to `schema`."""
        paths = (escape_pattern(f"{self.folder}/{name}") for name in self.names)
        df = spark.read.schema(self.schema).parquet(*paths, recursiveFileLookup=True)
        return widen_to_schema(df, schema, *also)


def find_layouts(
    spark: SparkSession, folder: str, names: Sequence[str]
) -> list[FileGroup]:
    """Group files by the schema in their footers.

    Spark has no API for scanning per-file schemas, so footers are read in driver threads, similar
    to file listing. Rows and row-group statistics are skipped, and one schema is kept per group.
    """
    require_no_hidden_files(spark, folder, names)
    jvm = spark._jvm
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    hadoop_path = getattr(jvm, "org.apache.hadoop.fs.Path")
    read_footer = getattr(jvm, "org.apache.parquet.hadoop.ParquetFileReader").readFooter
    converter = getattr(
        jvm, "org.apache.parquet.format.converter.ParquetMetadataConverter"
    )
    fs = hadoop_path(folder).getFileSystem(hadoop_conf)
    schema_only = converter.SKIP_ROW_GROUPS

    def read_footer_schema(name: str) -> str | None:
        status = fs.getFileStatus(hadoop_path(f"{folder}/{name}"))
        if status.isDirectory():
            return None
        return (
            read_footer(hadoop_conf, status, schema_only)
            .getFileMetaData()
            .getSchema()
            .toString()
        )

    def build_file_group(file_names: list[str]) -> FileGroup:
        first_file_df = spark.read.parquet(escape_pattern(f"{folder}/{file_names[0]}"))
        return FileGroup(folder, file_names, first_file_df.schema)

    files_by_schema = defaultdict(list)
    with ThreadPoolExecutor(min(FOOTER_THREADS, 1 + len(names) // 4)) as pool:
        for name, schema in zip(names, pool.map(read_footer_schema, names)):
            if schema:
                files_by_schema[schema].append(name)
        return list(pool.map(build_file_group, files_by_schema.values()))


def group_files_by_compatible_schema(
    spark: SparkSession, folder: str, names: Sequence[str]
) -> list[FileGroup]:
    """Group files with compatible column types, reading most footers on the executors.

    Types tend to change between folders or time periods, so files adjacent by name usually match.
    If the files sampled from a range share a schema, the range goes to Spark's parallel schema
    merge. If they differ or the merge fails, it is bisected. Apart from the samples, the driver
    only reads the footers around each type change.
    """

    def split_by_schema(chunk: Sequence[str]) -> Iterator[FileGroup]:
        if len(chunk) <= DRIVER_FOOTERS:
            yield from find_layouts(spark, folder, chunk)
            return
        samples = sorted(
            {chunk[i * (len(chunk) - 1) // (PROBES - 1)] for i in range(PROBES)}
        )
        samples_match = len(find_layouts(spark, folder, samples)) == 1
        if samples_match and (schema := _try_merge_schemas(spark, folder, chunk)):
            yield FileGroup(folder, list(chunk), schema)
        else:
            yield from split_by_schema(chunk[: len(chunk) // 2])
            yield from split_by_schema(chunk[len(chunk) // 2 :])

    require_no_hidden_files(spark, folder, names)
    # Exclude directories named like data files, or their contents would be read twice.
    files = sorted(
        set(names) - {parent for name in names for parent in _iter_parent_dirs(name)}
    )
    files_by_schema = defaultdict(list)
    for group in split_by_schema(files):
        files_by_schema[group.schema].extend(group.names)
    return [
        FileGroup(folder, file_names, schema)
        for schema, file_names in files_by_schema.items()
    ]


def read_with_widened_schema(
    spark: SparkSession,
    folder: str,
    names: Sequence[str],
    schema: StructType | None = None,
    *also: Column,
) -> DataFrame:
    """Read the files as one DataFrame with `schema`, by default their narrowest common schema."""
    groups = group_files_by_compatible_schema(spark, folder.rstrip("/"), names)
    schema = (
        common_schema(group.schema for group in groups) if schema is None else schema
    )
    groups = groups or [FileGroup(folder, [], schema)]
    return union_by_name(group.read(spark, schema, *also) for group in groups)


def require_no_hidden_files(
    spark: SparkSession, folder: str, names: Sequence[str]
) -> None:
    """Raise ValueError for a hidden file, which Spark would silently skip."""
    for path in (f"{folder}/{name}" for name in names):
        is_hidden = posixpath.basename(path).startswith(("_", "."))
        if is_hidden and not FileSystem(spark, folder).is_folder(path):
            raise ValueError(
                f"Spark cannot read {path}: its name starts with '_' or '.'"
            )


def _try_merge_schemas(
    spark: SparkSession, folder: str, names: Sequence[str]
) -> StructType | None:
    paths = (escape_pattern(f"{folder}/{name}") for name in names)
    try:
        return spark.read.parquet(
            *paths, mergeSchema=True, recursiveFileLookup=True
        ).schema
    except Py4JJavaError as error:
        if "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise
        return None


def _iter_parent_dirs(name: str) -> Iterator[str]:
    while name := posixpath.dirname(name):
        yield name
