"""Entry points that run data quality checks against the source at a given address."""

from pyspark.sql import DataFrame, SparkSession

from reelmart.plans.rentals import join_staff_store, get_paid_rentals
from reelmart.quality import anomalies, facts, sources
from reelmart.sources import open_source


def source_key_audit(spark: SparkSession, address: str) -> DataFrame:
    """Count null and orphaned foreign keys for each join in the fact jobs."""
    return sources.audit_foreign_keys(open_source(spark, address))


def source_column_profile(spark: SparkSession, address: str) -> DataFrame:
    """Profile nulls, cardinality and skew for each column of the rental and payment tables."""
    source = open_source(spark, address)
    return sources.profile_columns(
        {name: source.table(name) for name in ("rental", "payment")}
    )


def fact_variant_diff(spark: SparkSession, address: str) -> DataFrame:
    """Break down the differences between the two fact tables by month."""
    return facts.compare_fact_variants(open_source(spark, address))


def payment_reconciliation(spark: SparkSession, address: str) -> DataFrame:
    """Reconcile all payments with the paid-rental fact, including rejection reasons."""
    return facts.reconcile_payments(open_source(spark, address))


def star_integrity_check(spark: SparkSession, address: str) -> DataFrame:
    """Find customer and film keys in the paid-rental fact with no matching dimension row."""
    source = open_source(spark, address)
    dimensions = {
        "customer": source.table("rental_customer"),
        "film": source.table("film"),
    }
    return facts.find_missing_dimension_members(get_paid_rentals(source), dimensions)


def duplicate_payments(spark: SparkSession, address: str) -> DataFrame:
    """Find payments that are likely duplicate charges."""
    return anomalies.find_duplicate_payments(
        open_source(spark, address).table("payment")
    )


def overlapping_rentals(spark: SparkSession, address: str) -> DataFrame:
    """Find rentals that start before an earlier rental of the same copy was returned."""
    return anomalies.find_overlapping_rentals(
        open_source(spark, address).table("rental")
    )


def store_calendar_gaps(spark: SparkSession, address: str) -> DataFrame:
    """Find date ranges in which a store has no rentals, suggesting an outage or missed load."""
    tables = open_source(spark, address).tables("rental", "staff", "store")
    return anomalies.find_calendar_gaps(join_staff_store(*tables))


def store_volume_anomalies(spark: SparkSession, address: str) -> DataFrame:
    """Find days when a store's rental count deviates sharply from its day-of-week baseline."""
    tables = open_source(spark, address).tables("rental", "staff", "store")
    return anomalies.find_volume_anomalies(join_staff_store(*tables))
