"""Film revenue reports and market basket analysis."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    grouping,
    lit,
    row_number,
    struct,
    when,
    year,
)

from reelmart.functions.dates import day_of
from reelmart.functions.money import money_sum
from reelmart.operators.co_occurrence import find_frequent_pairs
from reelmart.operators.joins import join_lookup, join_null_safe
from reelmart.operators.running import count_before, sum_before, with_running_columns
from reelmart.plans.lookups import join_inventory
from reelmart.scratch import materialize

# A film gets the first class for which higher-ranked films earn less than this percentage
# of total revenue.
ABC_CLASS_THRESHOLDS = {"A": 80, "B": 95}


def get_top_films_by_category(
    paid_rentals: DataFrame, film: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top films by revenue per category and year, breaking ties by lowest `film_id`."""
    yearly_totals = (
        paid_rentals.where(col("rental_date").isNotNull())
        .groupBy(year(day_of("rental_date")).alias("year"), "film_id")
        .agg(count("*").alias("rentals"), money_sum("revenue").alias("revenue"))
    )
    # Spark applies the rank limit in each task before the shuffle, so even large categories
    # shuffle few rows.
    rank_window = Window.partitionBy("year", "category").orderBy(
        desc("revenue"), "film_id"
    )
    return (
        yearly_totals.join(film.select("film_id", "title", "category"), "film_id")
        .withColumn("position", row_number().over(rank_window))
        .where(col("position") <= top_n)
        .select(
            "year", "category", "position", "film_id", "title", "rentals", "revenue"
        )
    )


def classify_films_by_revenue(paid_rentals: DataFrame) -> DataFrame:
    """Rank films with positive revenue, highest first, and assign ABC classes by cumulative share."""
    film_revenue = materialize(
        paid_rentals.where(col("film_id").isNotNull())
        .groupBy("film_id")
        .agg(money_sum("revenue").alias("revenue"))
        .where(col("revenue") > 0)
    )
    revenue = col("revenue")
    ranked = with_running_columns(
        film_revenue,
        [],
        [-revenue, "film_id"],
        {"ahead": count_before(), "before": sum_before(revenue)},
    ).withColumn("total", film_revenue.agg(money_sum(revenue)).scalar())

    preceding_revenue = col("before")
    total = col("total")
    class_cases = (
        when(preceding_revenue * 100 < total * threshold, name)
        for name, threshold in ABC_CLASS_THRESHOLDS.items()
    )
    return ranked.select(
        "film_id",
        (col("ahead") + 1).alias("position"),
        revenue,
        ((preceding_revenue + revenue).cast("double") / total.cast("double")).alias(
            "cumulative_share"
        ),
        coalesce(*class_cases, lit("C")).alias("abc_class"),
    )


def build_category_rating_cube(rentals: DataFrame) -> DataFrame:
    """Cube rentals, unpaid rentals, exact distinct customers and revenue by category and rating.

    `rentals` must contain complete rentals with film attributes and payment totals.
    """
    per_customer = rentals.groupBy("category", "rating", "customer_id").agg(
        count("*").alias("rentals"),
        count_if(col("payments") == 0).alias("unpaid_rentals"),
        money_sum("revenue").alias("revenue"),
    )
    cube = per_customer.cube("category", "rating").agg(
        (grouping("category") == 1).alias("all_categories"),
        (grouping("rating") == 1).alias("all_ratings"),
        F.sum("rentals").alias("rentals"),
        F.sum("unpaid_rentals").alias("unpaid_rentals"),
        count_distinct("customer_id").alias("customers"),
        money_sum("revenue").alias("revenue"),
    )
    flags = ["all_categories", "all_ratings"]
    return cube.select(*flags, *(name for name in cube.columns if name not in flags))


def find_co_rented_films(rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return film pairs that co-occur in at least two checkouts, with their lift.

    A checkout is a group of rentals with the same customer, staff member and timestamp.
    """
    checkout_keys = ["customer_id", "staff_id", "rental_date"]
    line_items = (
        join_inventory(rental, inventory)
        .select(*checkout_keys, "film_id")
        .dropna()
        .distinct()
    )
    basket_sizes = line_items.groupBy(*checkout_keys).agg(count("*").alias("size"))
    basket_items = materialize(
        join_null_safe(line_items, basket_sizes, checkout_keys).select(
            struct(*checkout_keys).alias("basket"), col("film_id").alias("item"), "size"
        )
    )

    pairs = find_frequent_pairs(basket_items)
    for item_col, other_col in (("item_a", "item_b"), ("item_b", "item_a")):
        films = basket_items.select(col("item").alias(item_col))
        item_counts = films.groupBy(item_col).agg(
            count("*").alias(f"{item_col}_checkouts")
        )
        pairs = join_lookup(
            pairs,
            item_counts,
            item_col,
            null_safe=True,
            spread_by=other_col,
            keys_from=films,
        )
    # A checkout of n films has n rows, so dividing row counts by size gives the checkout count.
    counts_by_size = basket_items.groupBy("size").count()
    total_checkouts = counts_by_size.agg(F.sum(col("count") / col("size"))).scalar()
    item_count_product = col("item_a_checkouts").cast("double") * col(
        "item_b_checkouts"
    )
    return pairs.select(
        col("item_a").alias("film_a"),
        col("item_b").alias("film_b"),
        col("baskets").alias("checkouts"),
        (col("baskets") * total_checkouts / item_count_product).alias("lift"),
    )
