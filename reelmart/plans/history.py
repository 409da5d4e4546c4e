"""Customer history, built from the customer table and its change feed.

A customer's versions are its base table row, if any, and its change feed rows. They are ordered
by `last_update` and then `change_id`, nulls first. The base row has no `change_id`, so any change
with the same timestamp takes precedence.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from reelmart.operators.as_of import as_of_join
from reelmart.operators.joins import latest_per_key
from reelmart.operators.running import (
    count_before,
    next_row,
    previous_row,
    with_running_columns,
)
from reelmart.scratch import materialize

VERSION_ORDER = ("last_update", "change_id")
TRACKED = ("store_id", "email", "active")


def customer_versions(customer: DataFrame, updates: DataFrame) -> DataFrame:
    return customer.unionByName(updates, allowMissingColumns=True)


def current_customers(customer: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the latest version of each customer."""
    latest = latest_per_key(
        customer_versions(customer, updates), ["customer_id"], VERSION_ORDER
    )
    return latest.select(customer.columns)


def customer_history(
    customer: DataFrame, updates: DataFrame, tracked_cols: Sequence[str] = TRACKED
) -> DataFrame:
    """Build an SCD Type 2 dimension with one row per period of unchanged `tracked_cols`.

    Versions with the same timestamp are deduplicated, keeping the highest `change_id`. A
    customer's validity periods have no overlaps or gaps, and the latest is open-ended.
    """
    key_cols = ["customer_id"]
    order_cols = ["last_update"]
    versions = customer_versions(customer, updates).select(
        *key_cols, *VERSION_ORDER, *tracked_cols
    )
    deduplicated = materialize(
        latest_per_key(versions, key_cols + order_cols, ["change_id"])
    )

    with_previous = with_running_columns(
        deduplicated, key_cols, order_cols, {"before": previous_row(*tracked_cols)}
    )
    changes = materialize(
        with_previous.where(~col("before").eqNullSafe(struct(*tracked_cols))).drop(
            "before"
        )
    )

    periods = with_running_columns(
        changes,
        key_cols,
        order_cols,
        {"earlier": count_before(), "after": next_row(*order_cols)},
    )
    return periods.select(
        col("customer_id").alias("customer_key"),
        (col("earlier") + 1).cast("int").alias("version_no"),
        *tracked_cols,
        col("last_update").alias("valid_from"),
        col("after.last_update").alias("valid_to"),
        col("after").isNull().alias("is_current"),
    )


def rentals_with_customer_state(
    rental: DataFrame, customer: DataFrame, updates: DataFrame
) -> DataFrame:
    """Return every rental with its customer's home store and active flag as of `rental_date`."""
    versions = customer_versions(customer, updates)
    joined = as_of_join(
        rental.select("rental_id", "customer_id", "rental_date"),
        versions.select("customer_id", *VERSION_ORDER, "store_id", "active"),
        key="customer_id",
        event_order=("rental_date", "rental_id"),
        version_order=VERSION_ORDER,
        into="version",
    )
    return joined.select(
        "rental_id",
        "customer_id",
        "rental_date",
        col("version.store_id").alias("home_store_id"),
        col("version.active").alias("active"),
        col("version.last_update").alias("version_time"),
    )
