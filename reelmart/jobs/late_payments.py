"""Keep a fact table consistent when rentals and their payments arrive late or out of order."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit, log2, struct, when

from reelmart.functions.dates import month_label
from reelmart.jobs.report import WriteResult, failures_reported, report_write
from reelmart.operators.columns import union_by_name
from reelmart.operators.joins import join_lookup, narrow_to, avoid_broadcast_if_large
from reelmart.operators.skew import KeyCounts, KeySample
from reelmart.plans import facts
from reelmart.plans.lookups import PAYMENT_COLUMNS, unpaid
from reelmart.plans.rentals import DIMENSION_JOIN_TABLES, join_rental_dimensions
from reelmart.scratch import Scratch
from reelmart.sources import Source
from reelmart.storage.merge import delete_and_insert
from reelmart.storage.table import FILE, Table
from reelmart.warehouse import ID_BUCKET_COLUMN, Warehouse

# Log-scale buckets, 16 per doubling of the id, keep the bucket count under 700 at any table size.
BUCKETS_PER_DOUBLING = 16
MIN_DOUBLING_SIZE = 1 << 22

_PAYMENT_FIELDS = ["rental_id", "payment_id", *PAYMENT_COLUMNS]


def merge_delivery(
    source: Source,
    warehouse: Warehouse,
    rental: DataFrame,
    payment: DataFrame,
    load_no: int,
) -> WriteResult:
    """Merge a batch of rentals and payments into the payment-grain all-rental fact table.

    `source` provides the lookup tables. `first_load` records the load that inserted each row. The
    table is range-partitioned by `rental_id`, and only partitions affected by the batch are read.
    """

    def select_output_columns(df: DataFrame) -> DataFrame:
        non_key_columns = [
            name for name in df.columns if name not in ("rental_id", "payment_id")
        ]
        metadata_columns = lit(load_no).alias("first_load"), _id_bucket().alias(
            ID_BUCKET_COLUMN
        )
        return df.select("rental_id", "payment_id", *non_key_columns, *metadata_columns)

    table = warehouse.table("fact_rental_payment")
    held_table = warehouse.table("held_payments")
    with failures_reported(table), source.frozen(facts.SOURCE_COLUMNS) as snapshot:
        enriched_rentals = join_rental_dimensions(
            rental, *snapshot.tables(*DIMENSION_JOIN_TABLES[1:])
        )
        rentals = facts.select_rental_keys(enriched_rentals)
        row_count = match_payments(
            table,
            held_table,
            rentals,
            payment,
            select_output_columns,
            bucket=_id_bucket(),
        )
        return report_write(table, row_count)


def _id_bucket() -> Column:
    magnitude = log2(F.abs(col("rental_id").cast("double")) + MIN_DOUBLING_SIZE)
    return floor(magnitude * BUCKETS_PER_DOUBLING).cast("int")


def match_payments(
    table: Table,
    held_table: Table,
    rentals: DataFrame,
    payments: DataFrame,
    transform_output: Callable[[DataFrame], DataFrame],
    matches: Column | None = None,
    scope: Column | None = None,
    bucket: Column | None = None,
) -> int:
    """Incrementally maintain `table` as the left join of all rentals and payments received so far.

    An unpaid rental is stored as a placeholder with a null `payment_id`, which is deleted when its
    first payment arrives. Payments that arrive before their rental are buffered in `held_table`.
    Every step is idempotent, so a batch can be replayed, even after a partial failure.

    `matches` is an additional join condition. `scope` filters existing rows to those this batch can
    affect; it also filters `held_table` if that table is partitioned (by payment month). If `table`
    is partitioned by an expression of `rental_id`, pass it as `bucket` to enable partition pruning.
    `transform_output` adds the table-specific columns. Returns the number of rows written.
    """
    payments = payments.where(col("rental_id").isNotNull()).select(_PAYMENT_FIELDS)
    with Scratch(table.spark) as scratch:
        rentals = scratch.materialize(rentals)
        scope = lit(True) if scope is None else scope
        batch_ids, key_stats = None, KeySample(payments, "rental_id")
        if table.exists() or held_table.exists():
            # Scan the batch once to find the affected rental ids for all later steps.
            payment_counts = scratch.materialize(
                _count_payments_per_rental(rentals, payments)
            )
            batch_ids, key_stats = payment_counts.select("rental_id"), KeyCounts(
                payment_counts, "rental_id", "payments"
            )

        held_payments = released_payments = _empty_with_file_column(payments)
        if held_table.exists():
            held_payments = held_table.read_with_file().where(
                scope if held_table.partition_by else lit(True)
            )
            # Materialize to avoid rebuilding and rebroadcasting the batch's keys on every use.
            held_payments = scratch.materialize(narrow_to(held_payments, batch_ids))
            released_payments = scratch.materialize(
                _join_on_rental_id(
                    held_payments, _distinct_rental_ids(rentals), "left_semi"
                )
            )

        existing_facts = _empty_with_file_column(
            rentals.withColumn("payment_id", lit(None).cast("long"))
        )
        if table.exists():
            scoped_facts = table.read_with_file().where(
                scope & _build_bucket_filter(table, batch_ids, bucket)
            )
            # Hot-key handling makes the join read its input twice; materialize to scan the table once.
            candidate_facts = scratch.materialize(
                narrow_to(scoped_facts, batch_ids).select(existing_facts.columns)
            )
            existing_facts = scratch.materialize(
                _join_on_rental_id(candidate_facts, batch_ids, "left_semi")
            )
        rental_states = _get_rental_states(rentals, existing_facts)

        candidate_payments = payments.unionByName(
            released_payments.select(_PAYMENT_FIELDS)
        ).dropDuplicates(["payment_id"])
        new_payments = _anti_join(candidate_payments, existing_facts, "payment_id")
        joined_payments = scratch.materialize(
            _join_on_rental_id(
                new_payments, rental_states.drop(FILE), "left", key_stats
            )
        )
        has_rental = col("is_new").isNotNull()
        matched_payments = joined_payments.where(
            has_rental if matches is None else has_rental & matches
        )

        payments_to_hold = _anti_join(
            joined_payments.where(~has_rental).select(_PAYMENT_FIELDS),
            held_payments,
            "payment_id",
        )
        if table.exists() and held_table.exists() and matched_payments.isEmpty():
            new_rentals = _anti_join(rentals, existing_facts, "rental_id")
            if _distinct_rental_ids(
                new_rentals, payments_to_hold, released_payments
            ).isEmpty():
                table.tidy()
                held_table.tidy()
                return 0

        new_placeholders = unpaid(rental_states.where("is_new"), matched_payments)
        stale_placeholders = _empty_with_file_column(rentals)
        if table.exists():
            # Only existing rentals have placeholders, so skip aggregating the incoming ones.
            existing_placeholders = _get_rental_states(
                rentals.limit(0), existing_facts
            ).where(col(FILE).isNotNull())
            stale_placeholders = existing_placeholders.join(
                avoid_broadcast_if_large(_distinct_rental_ids(matched_payments)),
                "rental_id",
                "left_semi",
            )
            stale_placeholders = scratch.materialize(
                stale_placeholders.select("rental_id", FILE)
            )
        row_count = delete_and_insert(
            table,
            stale_placeholders.withColumn("payment_id", lit(None).cast("long")),
            ["rental_id", "payment_id"],
            transform_output(
                union_by_name([new_placeholders, matched_payments]).select(
                    *rentals.columns, *_PAYMENT_FIELDS[1:]
                )
            ),
        )

        # Delete released payments last so that a failure in an earlier step cannot lose them.
        if held_table.partition_by:
            payments_to_hold = payments_to_hold.withColumn(
                held_table.partition_by, month_label("payment_date")
            )
        delete_and_insert(
            held_table, released_payments, ["payment_id"], payments_to_hold
        )
        return row_count


def _count_payments_per_rental(rentals: DataFrame, payments: DataFrame) -> DataFrame:
    """Count the payments for each `rental_id` present in either DataFrame."""
    flagged_payments = payments.select("rental_id", lit(True).alias("is_payment"))
    combined_df = union_by_name([rentals.select("rental_id"), flagged_payments])
    return combined_df.groupBy("rental_id").agg(count("is_payment").alias("payments"))


def _build_bucket_filter(table: Table, ids: DataFrame, bucket: Column | None) -> Column:
    """Return a partition filter for `ids`, matching all partitions if `bucket` is None."""
    if bucket is None:
        return lit(True)
    buckets = ids.dropna().select(bucket).distinct().collect()
    return col(table.partition_by).isin([value for (value,) in buckets])


def _get_rental_states(delivered: DataFrame, existing_facts: DataFrame) -> DataFrame:
    """Return one row per rental with an `is_new` flag and its placeholder's file, if any."""
    attribute_columns = [name for name in delivered.columns if name != "rental_id"]
    placeholder_file = when(col("payment_id").isNull(), col(FILE)).alias(FILE)
    existing_rentals = existing_facts.select(
        *delivered.columns, placeholder_file, lit(False).alias("is_new")
    )
    combined_df = union_by_name(
        [existing_rentals, delivered.withColumn("is_new", lit(True))]
    )
    # Existing rows take precedence over redelivered rentals.
    preferred_record = F.min(struct("is_new", *attribute_columns, FILE)).alias("first")
    return (
        combined_df.groupBy("rental_id")
        .agg(preferred_record)
        .select("rental_id", "first.*")
    )


def _join_on_rental_id(
    payments: DataFrame,
    rentals: DataFrame,
    how: str,
    keys_from: KeySample | None = None,
) -> DataFrame:
    return join_lookup(
        payments, rentals, "rental_id", how, spread_by="payment_id", keys_from=keys_from
    )


def _anti_join(left_df: DataFrame, right_df: DataFrame, key: str) -> DataFrame:
    return left_df.join(
        avoid_broadcast_if_large(right_df.select(key).dropna()), key, "left_anti"
    )


def _distinct_rental_ids(*dfs: DataFrame) -> DataFrame:
    return union_by_name(df.select("rental_id") for df in dfs).distinct()


def _empty_with_file_column(template_df: DataFrame) -> DataFrame:
    """Return an empty DataFrame with these columns plus the `Table.read_with_file` file column."""
    return template_df.limit(0).withColumn(FILE, lit(None).cast("string"))
