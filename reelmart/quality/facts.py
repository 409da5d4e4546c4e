"""Reconcile the fact tables with their sources and check their dimension keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from reelmart.functions.dates import month_key
from reelmart.functions.money import money_sum
from reelmart.operators.columns import union_by_name
from reelmart.operators.joins import flag_known_keys, join_lookup
from reelmart.plans.rentals import with_payment_totals
from reelmart.sources import Source

# Lookups a rental must match for each fact table. The first to fail is the rejection reason.
PAID_FACT_REQUIRED_LOOKUPS = ("inventory", "staff", "store", "payment")
ALL_FACT_REQUIRED_LOOKUPS = ("inventory", "film", "customer", "staff", "store")


def rejected_rentals(source: Source) -> DataFrame:
    """Return rentals rejected by either fact job, with the first failed lookup for each job."""
    rentals = with_payment_totals(_with_lookup_flags(source), source.table("payment"))
    reasons = rentals.withColumn("has_payment", col("payments") > 0).select(
        "rental_id",
        "rental_date",
        _first_missing_lookup(PAID_FACT_REQUIRED_LOOKUPS).alias("paid_fact_reason"),
        _first_missing_lookup(ALL_FACT_REQUIRED_LOOKUPS).alias("all_fact_reason"),
        col("revenue").alias("paid_amount"),
    )
    return reasons.dropna(how="all", subset=["paid_fact_reason", "all_fact_reason"])


def compare_fact_variants(source: Source) -> DataFrame:
    """Summarize the rows shared by both fact tables and those unique to each, by rental month."""
    rentals = _with_lookup_flags(source).where(_has_inventory_and_store())
    is_complete = _has_match("film") & _has_match("customer")
    is_paid = col("payments") > 0
    loaded = with_payment_totals(rentals, source.table("payment")).where(
        is_complete | is_paid
    )
    return loaded.groupBy(_month_key_or_zero("rental_date")).agg(
        F.sum(when(is_complete, col("payments")).otherwise(0)).alias("both_rows"),
        F.sum(when(~is_complete, col("payments")).otherwise(0)).alias("paid_only_rows"),
        count_if(~is_paid).alias("unpaid_only_rows"),
        money_sum(when(is_complete, col("revenue"))).alias("both_amount"),
        money_sum(when(~is_complete, col("revenue"))).alias("paid_only_amount"),
    )


def reconcile_payments(source: Source) -> DataFrame:
    """Reconcile all payments with the paid-rental fact, by month and load outcome."""
    rentals = _with_lookup_flags(source, with_film_and_customer=False)
    load_status = rentals.select(
        "rental_id", _has_inventory_and_store().alias("is_loaded")
    )
    payment = source.table("payment")
    payments = join_lookup(
        payment, load_status, "rental_id", "left", spread_by="payment_id"
    )
    outcome = (
        when(col("rental_id").isNull(), "no_rental_id")
        .when(col("is_loaded").isNull(), "unknown_rental")
        .when(col("is_loaded"), "loaded")
        .otherwise("dropped_rental")
    )
    return payments.groupBy(
        _month_key_or_zero("payment_date"), outcome.alias("outcome")
    ).agg(count("*").alias("payments"), money_sum("amount").alias("amount"))


def find_missing_dimension_members(
    paid_rentals: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Return null and orphaned dimension keys, with the fact row count and revenue for each.

    `dimensions` maps a dimension name, such as 'film', to a table keyed by `<name>_id`.
    """
    dimension_keys = array(
        *(
            struct(lit(name).alias("dimension"), col(f"{name}_id").alias("missing_key"))
            for name in dimensions
        )
    )
    referenced_keys = (
        paid_rentals.select(inline(dimension_keys), "payments", "revenue")
        .groupBy("dimension", "missing_key")
        .agg(
            F.sum("payments").alias("fact_rows"), money_sum("revenue").alias("revenue")
        )
    )
    existing_keys = union_by_name(
        table.select(
            lit(name).alias("dimension"), col(f"{name}_id").alias("missing_key")
        )
        for name, table in dimensions.items()
    )
    return referenced_keys.join(
        existing_keys, ["dimension", "missing_key"], "left_anti"
    )


def _with_lookup_flags(
    source: Source, with_film_and_customer: bool = True
) -> DataFrame:
    """Return all rentals with a `has_*` flag per lookup that is true when the join key matches."""
    rental, staff, store, inventory = source.tables(
        "rental", "staff", "store", "inventory"
    )
    staff = flag_known_keys(
        staff.select("staff_id", "store_id"), store, "store_id", "has_store"
    )
    lookups = {
        "staff": staff.drop("store_id"),
        "inventory": inventory.select("inventory_id"),
    }
    if with_film_and_customer:
        film = source.table("film")
        copies = flag_known_keys(
            inventory, film, "film_id", "has_film", spread_by="inventory_id"
        )
        lookups["inventory"] = copies.select("inventory_id", "has_film")
        lookups["customer"] = source.table("rental_customer").select("customer_id")

    flagged_rentals = rental
    for name, lookup in lookups.items():
        flagged_lookup = lookup.withColumn(f"has_{name}", lit(True))
        flagged_rentals = join_lookup(
            flagged_rentals,
            flagged_lookup,
            f"{name}_id",
            "left",
            spread_by="rental_id",
            keys_from=rental,
        )
    return flagged_rentals


def _has_match(lookup_name: str) -> Column:
    return col(f"has_{lookup_name}").eqNullSafe(True)


def _has_inventory_and_store() -> Column:
    return _has_match("inventory") & _has_match("store")


def _first_missing_lookup(required_lookups: Sequence[str]) -> Column:
    return coalesce(*(when(~_has_match(name), name) for name in required_lookups))


def _month_key_or_zero(column: str) -> Column:
    return coalesce(month_key(column), lit(0)).alias("month_id")
