"""Estimate DataFrame scan sizes from file listings and catalog statistics without running a job."""

import json

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

# Spark's per-row overhead, and the size of each fixed-width column.
WORD_BYTES = 8

_VARIABLE_WIDTH = (StringType, BinaryType, ArrayType, MapType, StructType)


def estimate_scan_bytes(df: DataFrame) -> int:
    """Estimate the bytes `df` reads from its inputs. Unknown sizes yield a very large value.

    Accounts for partition pruning. If the catalog has a table's row count from ANALYZE TABLE, the
    width of the selected columns is also used: the ID column of a wide table can be small, while
    a billion highly compressible rows are still large in memory.
    """
    execution = df._jdf.queryExecution()
    relations = collect_leaves(execution.analyzed())
    if not any(map(_may_be_pruned, relations)) or df.isStreaming:
        return sum(map(estimated_bytes, relations))
    return sum(
        _scan_bytes(df.sparkSession, scan)
        for scan in collect_leaves(execution.sparkPlan())
    )


def collect_leaves(plan: JavaObject) -> list[JavaObject]:
    leaves = plan.collectLeaves()
    return [leaves.apply(i) for i in range(leaves.size())]


def estimated_bytes(logical_plan: JavaObject) -> int:
    return int(logical_plan.stats().sizeInBytes())


def _may_be_pruned(relation: JavaObject) -> bool:
    """Return whether pruning may apply to `relation`, making a physical plan worth building."""
    node_name = relation.nodeName()
    if node_name != "LogicalRelation":
        return node_name in ("HiveTableRelation", "DataSourceV2Relation")
    if relation.catalogTable().isDefined():
        return True
    base_relation = relation.relation()
    is_file_source = base_relation.getClass().getSimpleName() == "HadoopFsRelation"
    return is_file_source and base_relation.partitionSchema().nonEmpty()


def _scan_bytes(spark: SparkSession, scan: JavaObject) -> int:
    if scan.getClass().getSimpleName() != "FileSourceScanExec":
        return estimated_bytes(scan.logicalLink().get())
    file_bytes = scan.selectedPartitions().totalFileSize()
    rows_per_byte = _rows_per_byte(spark, scan.tableIdentifier())
    if rows_per_byte is None:
        return file_bytes
    schema = StructType.fromJson(json.loads(scan.schema().json()))
    fixed_width_bytes = int(file_bytes * rows_per_byte) * WORD_BYTES * (1 + len(schema))
    is_fixed_width = not any(
        isinstance(field.dataType, _VARIABLE_WIDTH) for field in schema
    )
    return fixed_width_bytes if is_fixed_width else max(fixed_width_bytes, file_bytes)


def _rows_per_byte(spark: SparkSession, table: JavaObject) -> float | None:
    """Return the table's rows per byte from catalog statistics, or None if unavailable.

    A ratio applies to any partition and stays roughly accurate as the table grows.
    """
    if table.isEmpty():
        return None
    stats = (
        spark._jsparkSession.sessionState()
        .catalog()
        .getTableMetadata(table.get())
        .stats()
    )
    if stats.isEmpty() or stats.get().rowCount().isEmpty():
        return None
    row_count = int(stats.get().rowCount().get())
    size_bytes = int(stats.get().sizeInBytes())
    return row_count / size_bytes if row_count and size_bytes else None
