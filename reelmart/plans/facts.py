"""The two rental fact tables. Neither is a subset of the other; see `reelmart.plans.rentals`."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from reelmart.functions.dates import date_key, month_label
from reelmart.operators.columns import STATIC_PARTITION, tag_partition
from reelmart.operators.skew import KeySample, SharedKeySample
from reelmart.plans.lookups import join_payment_inner, join_payment_left
from reelmart.plans.rentals import (
    join_rental_dimensions,
    join_rental_store_and_inventory,
)

PAID_FACT_TABLES = ("rental", "payment", "inventory", "staff", "store")
ALL_FACT_TABLES = (
    "rental",
    "payment",
    "inventory",
    "film",
    "rental_customer",
    "staff",
    "store",
)

# The source columns required to build the two fact tables.
SOURCE_COLUMNS = {
    "rental": ("rental_id", "rental_date", "inventory_id", "customer_id", "staff_id"),
    "payment": ("payment_id", "rental_id", "amount", "payment_date"),
    "inventory": ("inventory_id", "film_id"),
    "film": ("film_id",),
    "rental_customer": ("customer_id",),
    "staff": ("staff_id", "store_id"),
    "store": ("store_id",),
}

UNDATED_PARTITION = "unknown"

EXTRACT_SCHEMA = """
    rental_id bigint, rental_date timestamp_ntz, customer_id bigint, staff_id bigint,
    amount decimal(9,2), payment_date timestamp_ntz, film_id bigint, store_id bigint
"""


@dataclass(frozen=True)
class Samples:
    """Key samples for detecting skew in fact joins. Without one, a join samples its own input."""

    rental: KeySample | None = None
    payment: KeySample | None = None

    @classmethod
    def of(cls, rental: DataFrame, payment: DataFrame) -> "Samples":
        """Create samples shared by both fact tables, each computed only if a join needs it."""
        return cls(
            SharedKeySample(rental, "staff_id", "inventory_id", "customer_id"),
            SharedKeySample(payment.where(col("rental_id").isNotNull()), "rental_id"),
        )


NO_SAMPLES = Samples()


def build_paid_rentals_sql(
    resolve_table: Callable[[str], str] = str, where: str = "1 = 1"
) -> str:
    """Return the paid-rental fact join as standard SQL for pushdown to a source database.

    `resolve_table` maps a logical table name to its name in the database. In `where`, the rental
    table is aliased as `r`.
    """
    rental, payment, inventory, staff, store = map(resolve_table, PAID_FACT_TABLES)
    return f"""
        SELECT r.rental_id, r.rental_date, r.customer_id, r.staff_id,
               pay.amount, pay.payment_date, item.film_id, clerk.store_id
        FROM {rental} r
        JOIN {staff} clerk ON clerk.staff_id = r.staff_id
        JOIN {store} shop ON shop.store_id = clerk.store_id
        JOIN {inventory} item ON item.inventory_id = r.inventory_id
        JOIN {payment} pay ON pay.rental_id = r.rental_id
        WHERE {where}
    """


def month_partition() -> Column:
    """Return a `partition` expression that partitions facts by the month of `rental_date`."""
    return coalesce(month_label("rental_date"), lit(UNDATED_PARTITION))


def fact_rental(
    rental: DataFrame,
    payment: DataFrame,
    inventory: DataFrame,
    staff: DataFrame,
    store: DataFrame,
    partition: str | Column = STATIC_PARTITION,
    samples: Samples = NO_SAMPLES,
) -> DataFrame:
    """Build the paid-rental fact table, with one row per rental and payment.

    Rentals without matching inventory, staff and store records are dropped.
    """
    enriched = join_rental_store_and_inventory(
        rental, inventory, staff, store, samples.rental
    )
    # Join payments last because the one-to-many join fans out rows.
    joined = join_payment_inner(enriched, payment, keys_from=samples.payment)
    return build_paid_fact_rows(joined, partition)


def build_paid_fact_rows(
    paid_rentals: DataFrame,
    partition: str | Column = STATIC_PARTITION,
    also: Sequence[str] = (),
) -> DataFrame:
    """Project joined rentals to the paid-rental fact schema, plus any columns in `also`."""
    facts = paid_rentals.select(
        "amount",
        "rental_date",
        date_key("rental_date").alias("date_id"),
        "customer_id",
        "film_id",
        "store_id",
        *also,
    )
    return tag_partition(facts, partition)


def fact_rental_sql(
    rental: DataFrame,
    payment: DataFrame,
    inventory: DataFrame,
    film: DataFrame,
    customer: DataFrame,
    staff: DataFrame,
    store: DataFrame,
    partition: str | Column = STATIC_PARTITION,
    samples: Samples = NO_SAMPLES,
) -> DataFrame:
    """Build the all-rental fact table, with one row per rental and payment, or one if unpaid.

    Rentals without matching inventory, film, customer, staff and store records are dropped.
    """
    complete_rentals = join_rental_dimensions(
        rental, inventory, film, customer, staff, store, keys_from=samples.rental
    )
    return build_all_fact_rows(complete_rentals, payment, partition, samples)


def build_all_fact_rows(
    complete_rentals: DataFrame,
    payment: DataFrame,
    partition: str | Column = STATIC_PARTITION,
    samples: Samples = NO_SAMPLES,
) -> DataFrame:
    """Build all-rental fact rows from rentals already joined to all their dimensions."""
    joined = join_payment_left(
        select_rental_keys(complete_rentals), payment, keys_from=samples.payment
    )
    return tag_partition(joined, partition)


def select_rental_keys(
    complete_rentals: DataFrame, also: Sequence[str] = ()
) -> DataFrame:
    """Select the rental-level columns of the all-rental fact, plus any columns in `also`."""
    return complete_rentals.select(
        "rental_id",
        "rental_date",
        date_key("rental_date").alias("date_id"),
        "customer_id",
        "film_id",
        "store_id",
        *also,
    )
