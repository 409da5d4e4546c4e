"""Rentals enriched with film, store and payment data, at one row per rental.

The two fact tables have different inclusion criteria:

* the paid-rental fact requires matching inventory, staff and store records;
* the all-rental fact requires a *complete* rental, which also has a matching film and customer.

Reports build on these rentals rather than on fact rows. Payments are aggregated per rental before
the join, so multiple payments cause no fan-out and rental counts need no DISTINCT.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, count, lit

from reelmart.functions.money import to_money, money_sum
from reelmart.operators.skew import KeySample
from reelmart.plans.lookups import (
    join_customer,
    join_film,
    join_inventory,
    join_staff,
    join_store,
)
from reelmart.sources import Source

STORE_INVENTORY_JOIN_TABLES = ("rental", "inventory", "staff", "store")
DIMENSION_JOIN_TABLES = (
    "rental",
    "inventory",
    "film",
    "rental_customer",
    "staff",
    "store",
)


def join_staff_store(
    df: DataFrame,
    staff: DataFrame,
    store: DataFrame,
    keys_from: KeySample | None = None,
) -> DataFrame:
    """Add the `store_id` of each row's staff member; drop rows with unmatched staff or store."""
    return join_staff(df, join_store(staff, store), keys_from)


def join_film_attributes(
    rental: DataFrame,
    inventory: DataFrame,
    film: DataFrame,
    columns: Sequence[str] = (),
    keys_from: DataFrame | KeySample | None = None,
) -> DataFrame:
    """Add `film_id` and the given film columns; drop rentals with unmatched inventory or film."""
    return join_inventory(
        rental, join_film(inventory, film, columns), columns, keys_from
    )


def join_rental_store_and_inventory(
    rental: DataFrame,
    inventory: DataFrame,
    staff: DataFrame,
    store: DataFrame,
    keys_from: KeySample | None = None,
) -> DataFrame:
    sample = keys_from or KeySample(rental, "staff_id", "inventory_id")
    return join_inventory(
        join_staff_store(rental, staff, store, sample), inventory, keys_from=sample
    )


def join_rental_dimensions(
    rental: DataFrame,
    inventory: DataFrame,
    film: DataFrame,
    customer: DataFrame,
    staff: DataFrame,
    store: DataFrame,
    film_cols: Sequence[str] = (),
    keys_from: KeySample | None = None,
) -> DataFrame:
    sample = keys_from or KeySample(rental, "staff_id", "inventory_id", "customer_id")
    with_store = join_staff_store(rental, staff, store, sample)
    with_film = join_film_attributes(with_store, inventory, film, film_cols, sample)
    return join_customer(with_film, customer, sample)


def aggregate_payments_by_rental(payment: DataFrame) -> DataFrame:
    """Return the payment count (`payments`) and total amount (`revenue`) per `rental_id`."""
    return payment.groupBy("rental_id").agg(
        count("*").alias("payments"), money_sum("amount").alias("revenue")
    )


def with_payment_totals(rental: DataFrame, payment: DataFrame) -> DataFrame:
    """Add `payments` and `revenue` to every rental; both are 0 if it is unpaid."""
    joined = rental.join(aggregate_payments_by_rental(payment), "rental_id", "left")
    return joined.withColumns(
        {"payments": coalesce("payments", lit(0)), "revenue": to_money("revenue")}
    )


def get_paid_rentals(source: Source) -> DataFrame:
    """Return one row per rental in the paid-rental fact; `payments` is its fact row count."""
    enriched = join_rental_store_and_inventory(
        *source.tables(*STORE_INVENTORY_JOIN_TABLES)
    )
    return enriched.join(
        aggregate_payments_by_rental(source.table("payment")), "rental_id"
    )
