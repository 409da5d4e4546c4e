"""JDBC extracts from SQL databases, using named connections defined in the Spark config."""

import math
import os
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from itertools import pairwise
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, hour, make_dt_interval, minute, pmod
from pyspark.sql.types import StructType, TimestampNTZType

from reelmart.schemas import SCHEMAS
from reelmart.scratch import Scratch
from reelmart.sources.base import Source, conform_to_schema

FETCH_SIZE = 10_000
DEFAULT_NUM_PARTITIONS = 8

# These tables do not grow with business volume, so partitioned reads are not worth the overhead.
_SMALL_TABLES = {"staff", "store", "local_holiday"}


@dataclass(frozen=True)
class Connection:
    """JDBC URL and credentials for a database. Both are excluded from the repr."""

    name: str
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    slices: int = field(default=DEFAULT_NUM_PARTITIONS, repr=False)

    @classmethod
    def named(cls, spark: SparkSession, name: str) -> "Connection":
        """Look up the settings `spark.reelmart.connection.<name>.<option>`.

        `url` is required. `slices` is how many reads of one table the database should get at once.
        `passwordVariable` names an environment variable that holds the password. All other
        options, such as `user` and `password`, go to Spark's JDBC source.
        """
        prefix = f"spark.reelmart.connection.{name}."
        settings = spark.conf.getAll.items()
        options = {
            key[len(prefix) :]: value
            for key, value in settings
            if key.startswith(prefix)
        }
        if "url" not in options:
            raise ValueError(f"Unknown connection '{name}': {prefix}url is not set")
        if "passwordVariable" in options:
            options["password"] = os.environ[options.pop("passwordVariable")]
        url = options.pop("url")
        num_partitions = int(options.pop("slices", DEFAULT_NUM_PARTITIONS))
        return cls(name, url, options, num_partitions)


@dataclass(frozen=True)
class JdbcPartitioning:
    """Partitioning options for a parallel JDBC read.

    `column` is an integer column, split into `count` equal-width ranges between `bounds`, which are
    queried if omitted. If the column is skewed, set `spread_by` to a non-null integer column: any
    value with more rows than an average partition is then read separately, in ranges of that
    column.
    """

    column: str
    count: int = DEFAULT_NUM_PARTITIONS
    bounds: tuple[int, int] | None = None
    spread_by: str | None = None

    def __post_init__(self):
        if self.count < 1:
            raise ValueError("At least one slice is needed")


def scan_jdbc_table(
    spark: SparkSession,
    connection: Connection,
    table: str,
    partitioning: JdbcPartitioning | None = None,
    where: str | None = None,
) -> DataFrame:
    """Read a table, pushing the SQL predicate `where` down to the database."""
    relation = f"(SELECT * FROM {table} WHERE {where}) filtered" if where else table
    return _scan(spark, connection, relation, partitioning)


def scan_jdbc_query(
    spark: SparkSession,
    connection: Connection,
    query: str,
    partitioning: JdbcPartitioning | None = None,
) -> DataFrame:
    """Run a query in the database and read its result."""
    return _scan(spark, connection, f"({query}) extracted", partitioning)


class JdbcSource(Source):
    """Source backed by a JDBC connection. Large tables are partitioned by primary key range."""

    def __init__(
        self,
        spark: SparkSession,
        connection: Connection,
        names: Mapping[str, str] | None = None,
    ):
        super().__init__(spark, names)
        self.connection = connection

    def stored(self, name: str, where: str | None = None) -> DataFrame:
        partitioning = None
        if name in SCHEMAS and name not in _SMALL_TABLES:
            primary_key = StructType.fromDDL(SCHEMAS[name]).names[0]
            partitioning = JdbcPartitioning(primary_key, self.connection.slices)
        return scan_jdbc_table(
            self.spark, self.connection, self.own_name(name), partitioning, where
        )

    def table(self, name: str, where: str | None = None) -> DataFrame:
        # Filter first so the partition bounds reflect the matching rows, not the whole table.
        return conform_to_schema(self.stored(name, where), name)

    @contextmanager
    def frozen(
        self, columns: Mapping[str, Sequence[str]] | None = None
    ) -> Iterator[Source]:
        """Snapshot each table to scratch storage on first read, which also tells Spark its size."""
        with Scratch(self.spark) as scratch:
            yield _ExtractCache(self, scratch, columns or {})


class _ExtractCache(Source):
    """Thread-safe cache that serves identical reads from the same materialized extract."""

    def __init__(
        self,
        database: JdbcSource,
        scratch: Scratch,
        columns: Mapping[str, Sequence[str]],
    ):
        super().__init__(database.spark)
        self._database = database
        self._scratch = scratch
        self._columns = columns
        self._extracts: dict[tuple, DataFrame] = {}
        self._locks: dict[tuple, Lock] = {}

    def stored(self, name: str) -> DataFrame:
        return self._once((name,), lambda: self._database.stored(name))

    def table(self, name: str, where: str | None = None) -> DataFrame:
        if where and (name, None) in self._extracts and name not in self._columns:
            return self._extracts[name, None].where(where)

        def load_table() -> DataFrame:
            df = self._database.table(name, where)
            selected_columns = self._columns.get(name, df.columns)
            return df.select(
                [column for column in df.columns if column in selected_columns]
            )

        return self._once((name, where or None), load_table)

    def _once(self, key: tuple, loader: Callable[[], DataFrame]) -> DataFrame:
        with self._locks.setdefault(key, Lock()):
            if key not in self._extracts:
                self._extracts[key] = self._scratch.materialize(loader())
            return self._extracts[key]


def build_range_predicates(
    column: str, lower_bound: int, upper_bound: int, num_partitions: int
) -> list[str]:
    """Build equal-width range predicates that together cover every non-null value exactly once."""
    boundaries = sorted(
        {
            lower_bound + (upper_bound - lower_bound + 1) * i // num_partitions
            for i in range(1, num_partitions)
        }
        - {lower_bound}
    )
    if not boundaries:
        return [f"{column} IS NOT NULL"]
    inner_predicates = [
        f"{column} >= {start} AND {column} < {end}"
        for start, end in pairwise(boundaries)
    ]
    return [
        f"{column} < {boundaries[0]}",
        *inner_predicates,
        f"{column} >= {boundaries[-1]}",
    ]


def _scan(
    spark: SparkSession,
    connection: Connection,
    relation: str,
    partitioning: JdbcPartitioning | None,
) -> DataFrame:
    schema = _read_jdbc(spark, connection, relation).schema
    predicates = (
        _build_partition_predicates(spark, connection, relation, partitioning)
        if partitioning
        else None
    )

    # JDBC shifts timestamps by the JVM's time zone. Read them as strings to keep wall-clock values.
    timestamp_columns = [
        column.name
        for column in schema
        if isinstance(column.dataType, TimestampNTZType)
    ]
    read_options = (
        {"customSchema": ", ".join(f"`{name}` string" for name in timestamp_columns)}
        if timestamp_columns
        else {}
    )
    cast_columns = {
        column.name: col(f"`{column.name}`").cast(column.dataType) for column in schema
    }
    if timestamp_columns and connection.url.startswith("jdbc:derby:"):
        relation, corrected_columns = _correct_dst_gap_timestamps(
            relation, {name: cast_columns[name] for name in timestamp_columns}
        )
        cast_columns.update(corrected_columns)
    df = _read_jdbc(spark, connection, relation, predicates, **read_options)
    return df.select(*cast_columns.values()).toDF(
        *(name.lower() for name in cast_columns)
    )


def _correct_dst_gap_timestamps(
    relation: str, timestamp_columns: dict[str, Column]
) -> tuple[str, dict[str, Column]]:
    """Correct Derby timestamps that fall in a DST gap of the JVM's time zone.

    Derby formats a skipped time, such as 02:30 in spring, as a later one. Its HOUR and MINUTE
    functions are unaffected, so their values are also fetched and used to undo the shift.
    """
    minute_exprs, corrected_columns = [], {}
    for index, (name, timestamp) in enumerate(timestamp_columns.items()):
        minute_exprs.append(f'HOUR("{name}") * 60 + MINUTE("{name}") AS minute_{index}')
        offset_minutes = pmod(
            hour(timestamp) * 60 + minute(timestamp) - col(f"minute_{index}"), 24 * 60
        )
        corrected_columns[name] = timestamp - make_dt_interval(mins=offset_minutes)
    subquery = f"(SELECT * FROM {relation}) wanted"
    return (
        f"(SELECT wanted.*, {', '.join(minute_exprs)} FROM {subquery}) timed",
        corrected_columns,
    )


def _read_jdbc(
    spark: SparkSession,
    connection: Connection,
    relation: str,
    predicates: Sequence[str] | None = None,
    **options: str,
) -> DataFrame:
    defaults = {"fetchsize": str(FETCH_SIZE), "preferTimestampNTZ": "true"}
    properties = {**defaults, **connection.properties, **options}
    return spark.read.jdbc(
        connection.url, relation, predicates=predicates, properties=properties
    )


def _build_partition_predicates(
    spark: SparkSession,
    connection: Connection,
    relation: str,
    partitioning: JdbcPartitioning,
) -> list[str]:
    """Build one predicate per partition. Every row matches exactly one, regardless of bounds."""
    column = partitioning.column
    num_partitions = partitioning.count
    spread_by = partitioning.spread_by

    def run_query(query: str) -> list:
        return _read_jdbc(spark, connection, f"({query}) summary").collect()

    if partitioning.bounds:
        lower_bound, upper_bound = sorted(partitioning.bounds)
    else:
        lower_bound, upper_bound = run_query(
            f"SELECT MIN({column}) AS low, MAX({column}) AS high FROM {relation}"
        )[0]
    range_predicates = build_range_predicates(
        column, int(lower_bound or 0), int(upper_bound or 0), num_partitions
    )

    hot_key_ranges = {}
    if spread_by:
        rows_per_partition = max(
            1,
            run_query(f"SELECT COUNT(*) AS row_count FROM {relation}")[0][0]
            // num_partitions,
        )
        # The result is small: fewer than `num_partitions` values can exceed `rows_per_partition`.
        for value, row_count, spread_min, spread_max in run_query(
            f"SELECT {column} AS hot_value, COUNT(*) AS row_count, MIN({spread_by}) AS low, "
            f"MAX({spread_by}) AS high FROM {relation} GROUP BY {column} HAVING COUNT(*) > {rows_per_partition}"
        ):
            hot_key_ranges[value] = build_range_predicates(
                spread_by,
                int(spread_min),
                int(spread_max),
                math.ceil(row_count / rows_per_partition),
            )

    null_key_ranges = hot_key_ranges.pop(None, None)
    if hot_key_ranges:
        hot_keys_sql = ", ".join(str(value) for value in hot_key_ranges)
        range_predicates = [
            f"{predicate} AND {column} NOT IN ({hot_keys_sql})"
            for predicate in range_predicates
        ]
    hot_key_predicates = [
        f"{column} = {value} AND {predicate}"
        for value, predicates in hot_key_ranges.items()
        for predicate in predicates
    ]
    if null_key_ranges:
        return [
            *range_predicates,
            *hot_key_predicates,
            *(f"{column} IS NULL AND {predicate}" for predicate in null_key_ranges),
        ]
    return [
        f"({range_predicates[0]}) OR {column} IS NULL",
        *range_predicates[1:],
        *hot_key_predicates,
    ]
