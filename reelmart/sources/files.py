"""Sources backed by Parquet files."""

from collections.abc import Mapping

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelmart.filesystem import FileSystem, escape_pattern
from reelmart.schemas import SCHEMAS
from reelmart.sources.base import Source
from reelmart.sources.layouts import read_with_widened_schema


class FolderSource(Source):
    """Source backed by a directory with one `<table>.parquet` file or dataset per table.

    Columns missing from the files are dropped, so a query that needs one fails with an error naming
    it. Tables are read with their declared schema, which avoids a schema inference job. With
    `verify=True`, columns stored as other types are cast.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        names: Mapping[str, str] | None = None,
        verify: bool = False,
    ):
        super().__init__(spark, names)
        self.folder = folder.rstrip("/")
        self._verify = verify

    def path(self, name: str) -> str:
        return f"{self.folder}/{self.own_name(name)}.parquet"

    def stored(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def table(self, name: str, where: str | None = None) -> DataFrame:
        if self._verify:
            return super().table(name, where)
        df = self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))
        if file_columns := {column.lower() for column in get_first_file_columns(df)}:
            if missing_columns := [
                column for column in df.columns if column not in file_columns
            ]:
                df = df.drop(*missing_columns)
        return df.where(where) if where else df


def get_first_file_columns(df: DataFrame) -> list[str]:
    """Return the column names from the Parquet footer of the first input file of `df`, if any."""
    # Keep the list in the JVM: `DataFrame.inputFiles` would make one Py4J call per file.
    files = df._jdf.inputFiles()
    spark = df.sparkSession
    if not len(files):
        return []
    jvm = spark._jvm
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    path = getattr(jvm, "org.apache.hadoop.fs.Path")(
        getattr(jvm, "java.net.URI")(files[0])
    )
    footer = getattr(jvm, "org.apache.parquet.hadoop.ParquetFileReader").readFooter(
        hadoop_conf, path
    )
    file_schema = footer.getFileMetaData().getSchema()
    return [file_schema.getFieldName(i) for i in range(file_schema.getFieldCount())]


def scan_parquet_prefix(
    spark: SparkSession, prefix: str, schema: StructType | str | None = None
) -> DataFrame:
    """Recursively read all `*.parquet` files under a prefix into one DataFrame.

    Columns are matched by name and are null in files that lack them. Partition discovery is
    disabled. Directories that start with '_' or '.' are included. Spark cannot read files with
    such names, so they raise an error instead of being silently skipped.

    With a schema, an empty or missing prefix returns no rows. Without one, the schema is inferred
    from all footers, finding no files is an error, and column types that differ between files are
    widened; see `common_type`.
    """
    reader = spark.read.options(recursiveFileLookup=True, pathGlobFilter="*.parquet")
    reader = (
        reader.option("mergeSchema", True) if schema is None else reader.schema(schema)
    )
    fs = FileSystem(spark, prefix)
    if schema is not None and not fs.exists(prefix):
        return reader.parquet()
    root_paths = [prefix]
    for path in fs.hidden_paths(prefix):
        if fs.is_folder(path):
            root_paths.append(path)
        elif path.endswith(".parquet"):
            raise ValueError(
                f"Spark cannot read {path}: its name starts with '_' or '.'"
            )
    try:
        return reader.parquet(*map(escape_pattern, root_paths))
    except Py4JJavaError as error:
        if "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise
    return read_with_widened_schema(spark, prefix, fs.parquet_files(prefix))
