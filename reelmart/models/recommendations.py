"""Recommend films based on customer category affinity and film popularity.

The model assumes a customer picks a category by affinity, then a film within it by popularity.
The ranking within a category is therefore the same for all customers, and a customer who has seen
n of its films has their best ten within its top n + 10. Limiting candidates to those ranks gives
the model's exact top ten without a cross join of customers and films.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    lower,
    row_number,
    trim,
    when,
)

from reelmart.operators.joins import join_lookup
from reelmart.operators.running import count_before, with_running_columns
from reelmart.operators.skew import replicate_rows
from reelmart.scratch import materialize

# Pseudo-count of films that smooths a customer's category affinity toward the global average.
PRIOR_FILMS = 4.0


def recommend(rentals: DataFrame, cutoff: date, top_k: int = 10) -> DataFrame:
    """Return the `top_k` unseen films for each customer with rentals before `cutoff`.

    `rentals` must include `film_id` and the film's `category`.
    """
    # A null `shelf` is reserved for the global ranking, so uncategorized films use ''.
    category = coalesce(lower(trim("category")), lit("")).alias("shelf")
    interactions = materialize(
        rentals.where(col("customer_id").isNotNull() & (col("rental_date") < cutoff))
        .select("customer_id", "film_id", category)
        .distinct()
    )
    exploded = interactions.withColumn("shelf", explode(array("shelf", lit(None))))

    candidate_ranks = _get_candidate_ranks(exploded, top_k)
    ranked_films = _rank_films_by_popularity(exploded)
    candidates = join_lookup(
        candidate_ranks,
        ranked_films,
        ["shelf", "place"],
        null_safe=True,
        spread_by="customer_id",
    )
    # Global candidates are scored on the prior alone; category candidates add customer affinity.
    affinity = when(col("shelf").isNotNull(), col("films_seen") / col("shelf_audience"))
    smoothed_affinity = coalesce(affinity, lit(0.0)) + PRIOR_FILMS / max(
        interactions.count(), 1
    )
    scored = candidates.select(
        "customer_id", "film_id", (smoothed_affinity * col("audience")).alias("score")
    )

    # Union in seen films with a null score, so they are excluded without an extra shuffle.
    unseen = (
        scored.unionByName(interactions.drop("shelf"), allowMissingColumns=True)
        .groupBy("customer_id", "film_id")
        .agg(
            F.max("score").alias("score"),
            bool_or(col("score").isNull()).alias("was_seen"),
        )
        .where(~col("was_seen"))
    )
    rank_window = Window.partitionBy("customer_id").orderBy(desc("score"), "film_id")
    ranked = unseen.select(
        "customer_id", row_number().over(rank_window).alias("position"), "film_id"
    )
    return ranked.where(col("position") <= top_k)


def _rank_films_by_popularity(interactions: DataFrame) -> DataFrame:
    """Compute each film's zero-based rank (`place`) per `shelf`, by distinct customer count."""
    film_counts = materialize(
        interactions.groupBy("shelf", "film_id").agg(count("*").alias("audience"))
    )
    popularity_order = [-col("audience"), "film_id"]
    ranked = with_running_columns(
        film_counts, ["shelf"], popularity_order, {"place": count_before()}
    )
    category_totals = film_counts.groupBy("shelf").agg(
        F.sum("audience").alias("shelf_audience")
    )
    return join_lookup(
        ranked,
        category_totals,
        "shelf",
        null_safe=True,
        spread_by="film_id",
        keys_from=film_counts,
    )


def _get_candidate_ranks(interactions: DataFrame, top_k: int) -> DataFrame:
    """Generate enough ranks to cover `top_k` unseen films per observed customer and `shelf`."""
    seen_counts = interactions.groupBy("customer_id", "shelf").agg(
        count("*").alias("films_seen")
    )
    return replicate_rows(seen_counts, col("films_seen") + top_k, "place")
