"""End-to-end trial runs of the jobs. Each loads a directory of source tables into a new, empty
warehouse on the cluster's shared storage and returns the result read back from the output files.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelmart.functions.money import MONEY_TYPE, to_money
from reelmart.jobs import (
    dimensions,
    erasure,
    facts,
    keyed_facts,
    kiosk,
    late_customers,
    maintenance,
    sketches,
    star,
)
from reelmart.operators.columns import PARTITION_COLUMN, tag_partition
from reelmart.operators.joins import flag_known_keys
from reelmart.plans import calendar
from reelmart.reports.customers import get_history_for_month_customers
from reelmart.scratch import materialize, new_scratch_path
from reelmart.sources import FolderSource
from reelmart.sources.bucketed import BUCKETED_TABLES, stage_bucketed_tables
from reelmart.sources.catalog import CatalogSource, registered, trial_database
from reelmart.storage import clustering, lookups, writers
from reelmart.storage.catalog import register
from reelmart.warehouse import Warehouse

# The date range in which the stores have been operating.
FIRST_DAY = date(2020, 12, 1)
LAST_DAY = date(2025, 1, 31)

# Filter predicates for four consecutive loads.
_LOAD_PREDICATES = (
    "payment_date >= '2024-01-01' AND payment_date < '2025-01-01'",
    "amount >= 3.00",
    None,
    None,
)


def fact_rental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the paid-rental fact table."""
    source, warehouse = _create_source_and_warehouse(spark, data_dir)
    facts.load_fact(source, warehouse, "fact_rental")
    return warehouse.read("fact_rental")


def fact_rental_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the all-rental fact table, which includes both paid and unpaid rentals."""
    source, warehouse = _create_source_and_warehouse(spark, data_dir)
    facts.load_fact(source, warehouse, "fact_rental_sql")
    return warehouse.read("fact_rental_sql")


def fact_rental_bucketed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the sources as bucketed tables and load the paid-rental fact table from them."""
    return _load_fact_from_buckets(spark, data_dir, "fact_rental")


def fact_rental_sql_bucketed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the sources as bucketed tables and load the all-rental fact table from them."""
    return _load_fact_from_buckets(spark, data_dir, "fact_rental_sql")


def fact_rental_clustered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the paid-rental fact table and cluster its files for filtering by date or store."""
    source, warehouse = _create_source_and_warehouse(spark, data_dir)
    facts.load_fact(source, warehouse, "fact_rental")
    clustering.cluster(warehouse.table("fact_rental"))
    return warehouse.read("fact_rental")


def payment_lookup(
    spark: SparkSession, data_dir: str, num_rentals: int = 100
) -> DataFrame:
    """Write all payments for point lookups, then fetch those for the oldest open rentals."""
    source = FolderSource(spark, data_dir)
    path = new_scratch_path(spark, "payments")
    payment = source.table("payment")
    lookups.write_for_lookups(
        payment, path, "payment_id", also=["rental_id", "customer_id"]
    )
    open_rentals = source.table(
        "rental", "return_date IS NULL AND rental_date IS NOT NULL"
    )
    oldest_rental_ids = (
        open_rentals.orderBy("rental_date", "rental_id")
        .limit(num_rentals)
        .select("rental_id")
    )
    return lookups.look_up(
        spark.read.schema(payment.schema).parquet(path), oldest_rental_ids
    )


def month_customer_history(
    spark: SparkSession, data_dir: str, month: str = "2024-12"
) -> DataFrame:
    """Register a monthly fact table in the catalog and return all facts for a month's customers."""
    source, warehouse = _create_source_and_warehouse(spark, data_dir)
    facts.load_fact(source, warehouse, "fact_rental", monthly=True)
    with trial_database(spark) as database:
        register(warehouse.table("fact_rental"), database)
        fact_df = CatalogSource(spark, database).stored("fact_rental")
        return materialize(get_history_for_month_customers(fact_df, month))


def fact_load_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run four predicate loads and return the row counts and revenue recorded at write time."""
    source, warehouse = _create_source_and_warehouse(spark, data_dir)
    for condition in _LOAD_PREDICATES:
        keyed_facts.load_paid_facts(source, warehouse, condition, numbered=True)
    revenue = to_money(col("totals")["amount"].cast(MONEY_TYPE)).alias("total_amount")
    history_df = warehouse.table("fact_rental").history()
    return history_df.select("version", col("rows").alias("row_count"), revenue)


def fact_predicate_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load paid-rental facts in four runs: paid in 2024, amount >= 3.00, the rest, and a no-op."""
    source, warehouse = _create_source_and_warehouse(spark, data_dir)
    for condition in _LOAD_PREDICATES:
        keyed_facts.load_paid_facts(source, warehouse, condition, numbered=True)
    return warehouse.read("fact_rental").drop(*keyed_facts.FACT_KEY_COLUMNS)


def customer_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase customers missing from the later snapshot and return the paid-rental facts."""
    source, warehouse = _create_source_and_warehouse(spark, data_dir)
    dimensions.load_dimension(source, warehouse, "dim_customer")
    for name in facts.FACTS:
        facts.load_fact(source, warehouse, name)
    previous_customers, current_customers = source.tables(
        "rental_customer", "customer_snapshot"
    )
    erasure.erase_customers(
        warehouse,
        previous_customers.join(current_customers, "customer_id", "left_anti"),
    )
    dimension_keys = warehouse.read("dim_customer").selectExpr(
        "customer_key AS customer_id"
    )
    return flag_known_keys(
        warehouse.read("fact_rental"), dimension_keys, "customer_id", "in_dimension"
    )


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a customer sketch per store and month, then estimate distinct counts from them."""
    source, warehouse = _create_source_and_warehouse(spark, data_dir)
    sketches.update_customer_sketches(source, warehouse)
    return sketches.estimate_distinct_customers(warehouse)


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the customer dimension from the catalog."""
    return _load_dimension_from_catalog(spark, data_dir, "dim_customer")


def dim_film(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the film dimension from the catalog."""
    return _load_dimension_from_catalog(spark, data_dir, "dim_film")


def dim_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the store dimension from the catalog."""
    return _load_dimension_from_catalog(spark, data_dir, "dim_store")


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the paid-rental fact table and build the date dimension from its files."""
    source, warehouse = _create_source_and_warehouse(spark, data_dir)
    facts.load_fact(source, warehouse, "fact_rental")
    dimensions.load_dim_date(warehouse)
    return warehouse.read("dim_date")


def star_schema_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all six tables and return their control totals."""
    return star.build_star(*_create_source_and_warehouse(spark, data_dir))


def star_wide_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the paid-rental fact table and dimensions, then export one denormalized table."""
    source, warehouse = _create_source_and_warehouse(spark, data_dir)
    star.load_star(source, warehouse, ["fact_rental"])
    star.export_wide(warehouse)
    return warehouse.read("wide_rentals")


def dim_customer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the customer dimension and merge the change feed into it."""
    source, warehouse = _create_source_and_warehouse(spark, data_dir)
    dimensions.load_dimension(source, warehouse, "dim_customer")
    dimensions.apply_customer_changes(warehouse, source.table("customer_update"))
    return warehouse.read("dim_customer")


def dim_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the customer dimension with validity periods (SCD Type 2)."""
    source, warehouse = _create_source_and_warehouse(spark, data_dir)
    dimensions.load_customer_history(source, warehouse)
    return warehouse.read("dim_customer_history")


def fact_late_customer_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the all-rental fact table, then replay held rentals for customers in the change feed."""
    source, warehouse = _create_source_and_warehouse(spark, data_dir)
    late_customers.load_and_hold(source, warehouse)
    change_feed, payment = source.tables("customer_update", "payment")
    return late_customers.replay_held_rentals(warehouse, change_feed, payment)


def fact_rejected_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the rentals rejected by the fact loads, with their rejection reasons."""
    source, warehouse = _create_source_and_warehouse(spark, data_dir)
    maintenance.quarantine_rejected(source, warehouse)
    return warehouse.read("rejected_rentals")


def copies_out_daily(
    spark: SparkSession, data_dir: str, start: date = FIRST_DAY, end: date = LAST_DAY
) -> DataFrame:
    """Load the daily snapshot of open rentals per store."""
    source, warehouse = _create_source_and_warehouse(spark, data_dir)
    facts.load_copies_out(source, warehouse, start, end)
    return warehouse.read("fact_copies_out")


def fact_rental_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the accumulating snapshot fact table, with one row per rental and its milestones."""
    source, warehouse = _create_source_and_warehouse(spark, data_dir)
    facts.load_lifecycle(source, warehouse)
    return warehouse.read("fact_rental_lifecycle")


def rental_export_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the kiosk batches into accepted and rejected rows and return their union."""
    source, warehouse = _create_source_and_warehouse(spark, data_dir)
    kiosk.validate_and_split(source, warehouse)
    accepted = warehouse.read("kiosk_accepted")
    rejected = warehouse.read("kiosk_rejected")
    return accepted.unionByName(rejected, allowMissingColumns=True)


def scan_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rentals from the catalog by database and table name."""
    with registered(FolderSource(spark, data_dir), "rental") as catalog:
        return catalog.stored("rental")


def write_partitioned_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the payments to a partitioned Parquet dataset."""
    path = new_scratch_path(spark, "payments")
    payments = tag_partition(FolderSource(spark, data_dir).table("payment"))
    writers.write_partitioned_append(payments, path, PARTITION_COLUMN)
    return spark.read.schema(payments.schema).parquet(path)


def write_parquet_snappy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the inventory table as unpartitioned, Snappy-compressed Parquet."""
    path = new_scratch_path(spark, "inventory")
    writers.write_parquet_snappy(FolderSource(spark, data_dir).table("inventory"), path)
    return spark.read.parquet(path)


def _create_source_and_warehouse(
    spark: SparkSession, data_dir: str
) -> tuple[FolderSource, Warehouse]:
    return FolderSource(spark, data_dir), Warehouse.empty(spark)


def _load_dimension_from_catalog(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    source, warehouse = _create_source_and_warehouse(spark, data_dir)
    with registered(source, dimensions.DIMENSIONS[name].source_table) as catalog:
        dimensions.load_dimension(catalog, warehouse, name)
    return warehouse.read(name)


def _load_fact_from_buckets(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    source, warehouse = _create_source_and_warehouse(spark, data_dir)
    unbucketed_tables = [
        table for table in facts.FACTS[name][1] if table not in BUCKETED_TABLES
    ]
    with trial_database(spark) as database:
        staged_source = stage_bucketed_tables(
            source, database, new_scratch_path(spark, "buckets"), unbucketed_tables
        )
        facts.load_fact(staged_source, warehouse, name)
    return warehouse.read(name)
