"""An in-memory Derby database embedded in the test JVM. It does not open a network port."""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession

from reelmart.sources import Connection
from tests.tables import make_arrow_table

_SQL_TYPES = {
    "int64": "BIGINT",
    "int32": "INTEGER",
    "bool": "BOOLEAN",
    "string": "VARCHAR(200)",
    "timestamp[us]": "TIMESTAMP",
    "decimal128(9, 2)": "DECIMAL(9,2)",
}


def create(spark: SparkSession, tables: dict[str, list[dict]]) -> Connection:
    """Create and populate a database, and register a named connection to it."""
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    name = f"shop_{uuid.uuid4().hex}"
    spark.conf.set(
        f"spark.reelmart.connection.{name}.url", f"jdbc:derby:memory:{name};create=true"
    )
    connection = Connection.named(spark, name)
    for table, rows in tables.items():
        column_defs = ", ".join(
            f"{f.name} {_SQL_TYPES[str(f.type)]}"
            for f in make_arrow_table(table, []).schema
        )
        with _open_connection(spark, connection) as jdbc_conn:
            jdbc_conn.createStatement().execute(f"CREATE TABLE {table} ({column_defs})")
        insert_rows(spark, connection, table, rows)
    return connection


def insert_rows(
    spark: SparkSession, connection: Connection, table: str, rows: list[dict]
) -> None:
    """Insert rows using string parameters, the only way to avoid JVM time zone conversion."""
    arrow_table = make_arrow_table(table, rows)
    with _open_connection(spark, connection) as jdbc_conn:
        placeholders = ", ".join("?" * arrow_table.num_columns)
        statement = jdbc_conn.prepareStatement(
            f"INSERT INTO {table} VALUES ({placeholders})"
        )
        for row in arrow_table.to_pylist():
            for position, value in enumerate(row.values(), 1):
                statement.setString(position, None if value is None else str(value))
            statement.execute()


def _open_connection(spark: SparkSession, connection: Connection) -> closing:
    return closing(spark._jvm.java.sql.DriverManager.getConnection(connection.url))
