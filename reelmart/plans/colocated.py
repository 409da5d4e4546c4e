"""Build both fact tables from rentals and payments that are co-bucketed by `rental_id`.

The output matches the `facts` module, but payments are joined first: a lookup that is too large to
broadcast would shuffle the rentals and lose their bucketing.
"""

from pyspark.sql import Column, DataFrame

from reelmart.operators.columns import STATIC_PARTITION, tag_partition
from reelmart.plans.facts import build_paid_fact_rows, select_rental_keys
from reelmart.plans.lookups import PAYMENT_COLUMNS
from reelmart.plans.rentals import (
    join_rental_dimensions,
    join_rental_store_and_inventory,
)


def join_payment(rental: DataFrame, payment: DataFrame, how: str) -> DataFrame:
    """Join payments with a bucketed sort-merge join.

    `how` is 'inner', or 'left' to keep unpaid rentals.
    """
    payments = payment.select("rental_id", *PAYMENT_COLUMNS)
    return rental.join(payments.hint("merge"), "rental_id", how)


def fact_rental(
    rental: DataFrame,
    payment: DataFrame,
    *lookups: DataFrame,
    partition: str | Column = STATIC_PARTITION,
) -> DataFrame:
    enriched_df = join_rental_store_and_inventory(
        join_payment(rental, payment, "inner"), *lookups
    )
    return build_paid_fact_rows(enriched_df, partition)


def fact_rental_sql(
    rental: DataFrame,
    payment: DataFrame,
    *lookups: DataFrame,
    partition: str | Column = STATIC_PARTITION,
) -> DataFrame:
    enriched_df = join_rental_dimensions(
        join_payment(rental, payment, "left"), *lookups
    )
    return tag_partition(select_rental_keys(enriched_df, PAYMENT_COLUMNS), partition)
