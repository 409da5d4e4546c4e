"""Stream rentals and payments into fact tables."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    make_ym_interval,
    sequence,
    trunc,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from reelmart.functions.dates import day_of, month_label
from reelmart.functions.money import money_sum
from reelmart.jobs.facts import read_source_tables
from reelmart.jobs.incremental import WATERMARK, KeyRange
from reelmart.jobs.late_payments import match_payments
from reelmart.operators.columns import PARTITION_COLUMN, tag_partition
from reelmart.operators.joins import narrow_to
from reelmart.plans import facts
from reelmart.plans.rentals import join_staff_store
from reelmart.scratch import Scratch
from reelmart.sources import Source
from reelmart.storage.merge import upsert
from reelmart.streaming.base import start
from reelmart.warehouse import Warehouse

LAST_BATCH_KEY = "last_batch"
PAYMENT_TERM = timedelta(hours=168)


def stream_all_rental_fact(
    rentals: DataFrame, source: Source, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append facts for incoming rentals, rereading the other tables from `source` per batch."""
    if WATERMARK in warehouse.table("fact_rental_sql").progress:
        raise ValueError(
            "The all-rental fact is loaded in batches; a stream would double its rows"
        )

    def append_batch(batch_df: DataFrame, batch_id: int) -> int:
        table = warehouse.table("fact_rental_sql")
        if batch_id <= table.progress.get(LAST_BATCH_KEY, -1):
            return 0
        with source.frozen(facts.SOURCE_COLUMNS) as snapshot:
            return table.append(
                build_batch_facts(batch_df, snapshot), {LAST_BATCH_KEY: batch_id}
            )

    return start(rentals, warehouse.table("fact_rental_sql"), append_batch, every)


def build_batch_facts(batch_df: DataFrame, source: Source) -> DataFrame:
    """Build all-rental facts for a micro-batch, prefiltering each large table before any shuffle.

    A stream-static join would shuffle the full payment, inventory and customer tables per batch.
    """
    min_id, max_id = batch_df.agg(F.min("rental_id"), F.max("rental_id")).first()
    id_filter = KeyRange("rental_id", (min_id or 0) - 1, max_id or 0).condition
    payment, inventory, film, customer, staff, store = read_source_tables(
        source, facts.ALL_FACT_TABLES[1:], id_filter
    )
    batch_inventory = narrow_to(inventory, batch_df.select("inventory_id"))
    return facts.fact_rental_sql(
        batch_df,
        narrow_to(payment, batch_df.select("rental_id")),
        batch_inventory,
        narrow_to(film, batch_inventory.select("film_id")),
        narrow_to(customer, batch_df.select("customer_id")),
        staff,
        store,
    )


def stream_store_revenue(
    payments: DataFrame, source: Source, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Aggregate payment counts, refund counts and revenue, with one state row per store and day."""
    dated_payments = payments.where(col("payment_date").isNotNull())
    key = ["store_id", "payment_day"]
    totals = (
        join_staff_store(dated_payments, *source.tables("staff", "store"))
        .withColumn("payment_day", day_of("payment_date"))
        .groupBy(*key)
        .agg(
            count("*").alias("payments"),
            count_if(col("amount") < 0).alias("refunds"),
            money_sum("amount").alias("takings"),
        )
    )

    def upsert_batch(batch_df: DataFrame, _: int) -> int:
        # Evaluating the batch updates the state store, so it must be evaluated exactly once. Rows
        # are cumulative totals, so for a given day the one with more payments is more recent.
        with Scratch(warehouse.spark) as scratch:
            table = warehouse.table("fact_store_takings")
            return upsert(table, scratch.materialize(batch_df), key, ["payments"])

    return start(
        totals, warehouse.table("fact_store_takings"), upsert_batch, every, "update"
    )


def stream_payment_match(
    rentals: DataFrame,
    payments: DataFrame,
    warehouse: Warehouse,
    term: timedelta = PAYMENT_TERM,
    every: str | None = None,
) -> StreamingQuery:
    """Match rentals with the payments made within `term`; see `read_payment_matches`.

    A stream-stream outer join needs a watermark, which would drop late rows and could not retract
    an 'overdue' result. Instead, both streams are merged into a table partitioned by rental month.
    """
    rental_columns = ["rental_id", "customer_id", "rental_date"]
    payment_columns = ["rental_id", "payment_id", "amount", "payment_date"]
    events = rentals.select(rental_columns).unionByName(
        payments.select(payment_columns), allowMissingColumns=True
    )
    rental_date = col("rental_date")
    payment_date = col("payment_date")

    def add_status_and_partition(df: DataFrame) -> DataFrame:
        status = when(col("payment_id").isNotNull(), "paid").otherwise("overdue")
        return tag_partition(df.withColumn("status", status), month_label(rental_date))

    def merge_batch(batch_df: DataFrame, _: int) -> int:
        return match_payments(
            warehouse.with_masking().table("fact_payment_match"),
            warehouse.with_masking().table("unmatched_payments"),
            batch_df.where(rental_date.isNotNull()).select(rental_columns),
            batch_df.where(payment_date.isNotNull()),
            add_status_and_partition,
            matches=payment_date.between(rental_date, rental_date + term),
            scope=col(PARTITION_COLUMN).isin(_get_affected_months(batch_df, term)),
        )

    return start(events, warehouse.table("fact_payment_match"), merge_batch, every)


def read_payment_matches(
    warehouse: Warehouse, as_of: date | None = None, term: timedelta = PAYMENT_TERM
) -> DataFrame:
    """Return one 'paid' row per matched payment and one 'overdue' row per unmatched rental.

    While the streams run, pass `as_of` to report unpaid rentals still within their term as 'open'.
    """
    is_open = lit(False) if as_of is None else col("rental_date") + term >= as_of
    status = when((col("status") == "overdue") & is_open, "open").otherwise(
        col("status")
    )
    return warehouse.read("fact_payment_match").select(
        "rental_id",
        "payment_id",
        "customer_id",
        "rental_date",
        "amount",
        "payment_date",
        status.alias("status"),
    )


def _get_affected_months(batch_df: DataFrame, term: timedelta) -> list[str]:
    """Return the months covering the batch's rows and any rentals or payments they could match."""

    def to_month(value: Column) -> Column:
        return trunc(day_of(value), "month")

    latest = coalesce(col("rental_date") + term, "payment_date")
    earliest = coalesce("rental_date", col("payment_date") - term)
    ranges = batch_df.select(
        to_month(earliest).alias("first"), to_month(latest).alias("last")
    ).distinct()
    months = explode(sequence("first", "last", make_ym_interval(months=lit(1))))
    labels = (
        ranges.select(months.alias("month")).select(month_label("month")).distinct()
    )
    return [row[0] for row in labels.collect()]
