"""Approximate aggregations that shuffle fixed-size sketches instead of rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    call_function,
    col,
    count,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
)

from reelmart.functions.dates import month_key, seconds_between

# 2^14 HyperLogLog buckets give a standard error of 0.8%.
SKETCH_PRECISION = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

# Aggregation level names, indexed by the grouping ID of a cube over store and month.
SKETCH_LEVELS = ["store_month", "store", "month", "total"]


def build_customer_sketches(paid_rentals: DataFrame) -> DataFrame:
    """Return a fact row count and a persistable HLL sketch of customers per store and month."""
    return (
        paid_rentals.dropna(subset=["customer_id", "rental_date"])
        .groupBy("store_id", month_key("rental_date").alias("month_id"))
        .agg(
            F.sum("payments").alias("fact_rows"),
            hll_sketch_agg("customer_id", SKETCH_PRECISION).alias("sketch"),
        )
    )


def distinct_customers(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct customers at each level of a store and month cube."""
    totals = sketches.cube("store_id", "month_id").agg(
        get(lit(SKETCH_LEVELS), grouping_id().cast("int")).alias("level"),
        F.sum("fact_rows").alias("fact_rows"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("customers"),
    )
    return totals.select("level", "store_id", "month_id", "fact_rows", "customers")


def estimate_rental_duration_quantiles(
    rentals: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate rental duration percentiles in seconds per `category`, without interpolation."""
    returned_rentals = rentals.where(col("return_date") >= col("rental_date"))
    quantiles = percentile_approx(
        seconds_between("rental_date", "return_date"),
        [percentile / 100 for percentile in percentiles],
        QUANTILE_ACCURACY,
    )
    summary = returned_rentals.groupBy("category").agg(
        count("*").alias("rentals"), quantiles.alias("seconds")
    )
    percentile_values = arrays_zip(
        lit(list(percentiles)).alias("percentile"), "seconds"
    )
    return summary.select("category", "rentals", inline(percentile_values)).select(
        "category", "percentile", "rentals", "seconds"
    )


def find_heavy_hitters(
    facts: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Find each column's values that occur in at least `min_share` of the rows, in a single pass.

    The frequent-items sketch is sized to keep its error below `min_share / 4`, so every
    qualifying value is reported and none with a share below `min_share / 2`.
    """
    top_k = int(2 / min_share) + 1
    max_items_tracked = int(20 / min_share)
    top_items = facts.agg(
        count("*").alias("total_rows"),
        *(
            call_function(
                "approx_top_k", col(name), lit(top_k), lit(max_items_tracked)
            ).alias(name)
            for name in columns
        ),
    )
    candidates = top_items.unpivot(
        "total_rows", list(columns), "column_name", "top"
    ).select("column_name", inline("top"), "total_rows")
    is_heavy_hitter = col("item").isNotNull() & (
        col("count") >= col("total_rows") * min_share * 0.75
    )
    return candidates.where(is_heavy_hitter).toDF(
        "column_name", "key_value", "estimated_rows", "total_rows"
    )
