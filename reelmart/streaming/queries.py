"""Standalone runs of the streaming jobs: each processes all available data in a source directory
into a new, empty warehouse in the cluster's shared directory, and returns the resulting table.
"""

from pyspark.sql import DataFrame, SparkSession

from reelmart.jobs.dimensions import load_dimension
from reelmart.sources import FolderSource
from reelmart.streaming import dimensions, facts, kiosk
from reelmart.streaming.base import read_source_stream
from reelmart.warehouse import Warehouse


def stream_fact_rental_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the all-rental fact table from the rental stream."""
    source = FolderSource(spark, data_dir)
    warehouse = Warehouse.empty(spark)
    facts.stream_all_rental_fact(
        _read_stream(source, "rental"), source, warehouse
    ).awaitTermination()
    return warehouse.read("fact_rental_sql")


def stream_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension from the rental stream."""
    source = FolderSource(spark, data_dir)
    warehouse = Warehouse.empty(spark)
    dimensions.stream_calendar(
        _read_stream(source, "rental"), warehouse
    ).awaitTermination()
    return warehouse.read("dim_date")


def stream_rental_payment_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the rental and payment streams to find rentals paid within seven days or overdue."""
    source = FolderSource(spark, data_dir)
    warehouse = Warehouse.empty(spark)
    rentals = _read_stream(source, "rental")
    payments = _read_stream(source, "payment")
    facts.stream_payment_match(rentals, payments, warehouse).awaitTermination()
    return facts.read_payment_matches(warehouse)


def stream_store_daily_takings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the payment stream into daily revenue per store."""
    source = FolderSource(spark, data_dir)
    warehouse = Warehouse.empty(spark)
    facts.stream_store_revenue(
        _read_stream(source, "payment"), source, warehouse
    ).awaitTermination()
    return warehouse.read("fact_store_takings")


def stream_customer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load of the customer dimension, then upsert records from the change stream."""
    source = FolderSource(spark, data_dir)
    warehouse = Warehouse.empty(spark)
    load_dimension(source, warehouse, "dim_customer")
    changes = _read_stream(source, "customer_update")
    dimensions.stream_customer_changes(changes, warehouse).awaitTermination()
    return warehouse.read("dim_customer").drop("change_id")


def stream_export_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the rows in the kiosk delivery stream."""
    source = FolderSource(spark, data_dir)
    warehouse = Warehouse.empty(spark)
    kiosk.stream_deliveries(
        _read_stream(source, "rental_export"), warehouse
    ).awaitTermination()
    return warehouse.read("kiosk_received")


def _read_stream(source: FolderSource, table_name: str) -> DataFrame:
    return read_source_stream(source.spark, source.path(table_name), table_name)
