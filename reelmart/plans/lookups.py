"""Lookup joins from a rental to its payments, film, customer and store.

    payment >-- rental --> inventory --> film
                  |------> customer
                  '------> staff ------> store

Each lookup is projected to the columns it contributes, since `store_id`, `customer_id` and
`staff_id` mean different things in different tables. Rows with null or unmatched join keys are
dropped. Hot keys, such as the walk-in account or a popular film, are salted when a lookup is too
large to broadcast. `keys_from` supplies a base table or sample for hot key detection, which avoids
recomputing expensive upstream joins.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from reelmart.operators.joins import join_lookup, avoid_broadcast_if_large
from reelmart.operators.skew import KeySample

PAYMENT_COLUMNS = ("amount", "payment_date")


def join_inventory(
    rental: DataFrame,
    inventory: DataFrame,
    extra_cols: Sequence[str] = (),
    keys_from: DataFrame | KeySample | None = None,
) -> DataFrame:
    """Join rentals to inventory, adding `film_id` and any `extra_cols`."""
    lookup = inventory.select("inventory_id", "film_id", *extra_cols)
    return join_lookup(
        rental, lookup, "inventory_id", spread_by="rental_id", keys_from=keys_from
    )


def join_film(
    inventory: DataFrame, film: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Keep inventory rows with a matching film, adding only the film columns in `extra_cols`."""
    lookup = film.select("film_id", *extra_cols)
    return join_lookup(inventory, lookup, "film_id", spread_by="inventory_id")


def join_customer(
    rental: DataFrame,
    customer: DataFrame,
    keys_from: DataFrame | KeySample | None = None,
) -> DataFrame:
    """Keep rentals with a matching customer."""
    lookup = customer.select("customer_id")
    return join_lookup(
        rental, lookup, "customer_id", spread_by="rental_id", keys_from=keys_from
    )


def join_staff(
    rental: DataFrame, staff: DataFrame, keys_from: KeySample | None = None
) -> DataFrame:
    """Add the `store_id` of the staff member who processed each rental."""
    lookup = staff.select("staff_id", "store_id")
    return join_lookup(
        rental, lookup, "staff_id", spread_by="rental_id", keys_from=keys_from
    )


def join_store(staff: DataFrame, store: DataFrame) -> DataFrame:
    """Keep staff with a matching store."""
    return staff.join(store.select("store_id"), "store_id")


def join_payment_inner(
    rental: DataFrame,
    payment: DataFrame,
    columns: Sequence[str] = PAYMENT_COLUMNS,
    keys_from: KeySample | None = None,
) -> DataFrame:
    """Return one row per rental and payment, dropping unpaid rentals."""
    # Payments are the many side of this many-to-one join, so rentals act as the lookup table.
    required_cols = [
        name
        for name in payment.columns
        if name in ("rental_id", "payment_id", *columns)
    ]
    salt_col = "payment_id" if "payment_id" in required_cols else None
    payments = payment.select(required_cols)
    joined = join_lookup(
        payments, rental, "rental_id", spread_by=salt_col, keys_from=keys_from
    )
    return joined.select(*rental.columns, *columns)


def join_payment_left(
    rental: DataFrame,
    payment: DataFrame,
    columns: Sequence[str] = PAYMENT_COLUMNS,
    keys_from: KeySample | None = None,
) -> DataFrame:
    """Return one row per rental and payment, keeping unpaid rentals with null payment columns.

    If payments are skewed on `rental_id`, the join is rewritten as a union of paid and unpaid
    rentals, because Spark cannot split skewed partitions on the right side of a left join.
    Otherwise a plain left join scans payments once.
    """
    # Applying the same filter to both branches lets them reuse the upstream rental shuffles.
    rental = rental.where(col("rental_id").isNotNull())
    sample = keys_from or KeySample(
        payment.where(col("rental_id").isNotNull()), "rental_id"
    )
    if not sample.hot(["rental_id"]):
        joined = rental.join(payment.select("rental_id", *columns), "rental_id", "left")
        return joined.select(*rental.columns, *columns)
    paid_rentals = join_payment_inner(rental, payment, columns, sample)
    return paid_rentals.unionByName(unpaid(rental, payment), allowMissingColumns=True)


def unpaid(rental: DataFrame, payment: DataFrame) -> DataFrame:
    """Return rentals with no matching payment."""
    paid_ids = avoid_broadcast_if_large(payment.select("rental_id").distinct())
    paid_ids = paid_ids.withColumn("_paid", lit(True))
    return (
        rental.join(paid_ids, "rental_id", "left")
        .where(col("_paid").isNull())
        .drop("_paid")
    )
