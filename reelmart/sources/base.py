"""Common interface for all sources of the rental tables."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from reelmart.schemas import SCHEMAS


class Source(ABC):
    """Base class for reading source tables by their logical names in `reelmart.schemas`."""

    def __init__(self, spark: SparkSession, names: Mapping[str, str] | None = None):
        self.spark = spark
        self._names = dict(names or {})

    def own_name(self, name: str) -> str:
        """Return the table's physical name in this source."""
        return self._names.get(name, name)

    @abstractmethod
    def stored(self, name: str) -> DataFrame:
        """Read the raw table, including any columns outside the declared schema."""

    def table(self, name: str, where: str | None = None) -> DataFrame:
        """Read the table's declared columns, cast to their declared types.

        `where` is a standard SQL predicate, which is pushed down as far as possible.
        """
        df = conform_to_schema(self.stored(name), name)
        return df.where(where) if where else df

    def tables(self, *names: str) -> list[DataFrame]:
        return [self.table(name) for name in names]

    def frozen(
        self, columns: Mapping[str, Sequence[str]] | None = None
    ) -> AbstractContextManager["Source"]:
        """Return a context manager that provides repeatable reads of this source.

        Files already support repeatable reads. Tables in a live database must be snapshotted;
        `columns` can limit each snapshot to the columns that the job needs.
        """
        return nullcontext(self)


class FrameSource(Source):
    """Source backed by existing DataFrames. Any other table is read from `fallback`."""

    def __init__(
        self,
        spark: SparkSession,
        frames: Mapping[str, DataFrame],
        fallback: Source | None = None,
    ):
        super().__init__(spark)
        self._frames = dict(frames)
        self._fallback = fallback

    def stored(self, name: str) -> DataFrame:
        if name in self._frames or not self._fallback:
            return self._frames[name]
        return self._fallback.stored(name)

    def table(self, name: str, where: str | None = None) -> DataFrame:
        if name in self._frames or not self._fallback:
            return super().table(name, where)
        return self._fallback.table(name, where)


def conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Select and cast a table's declared columns, skipping any that are missing from `df`.

    A missing column therefore fails only the jobs that use it, and is never treated as all nulls.
    """
    existing_columns = {column.lower() for column in df.columns}
    declared_fields = [
        field
        for field in StructType.fromDDL(SCHEMAS[name])
        if field.name in existing_columns
    ]
    cast_columns = [
        col(field.name).cast(field.dataType).alias(field.name)
        for field in declared_fields
    ]
    return df.select(cast_columns)
