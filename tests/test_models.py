"""Evaluate models on a holdout period and check for data leakage.

Predictions must not change when the holdout data is removed.
"""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, date_sub, datediff, lit, when

from reelmart.models import demand, queries, recommendations, risk, segments
from reelmart.plans.expected_sql import CREDITED_RENTALS, total
from reelmart.plans.rentals import join_staff_store
from reelmart.sources import FolderSource
from tests.compare import assert_matches_sql, connect_duckdb, collect_sorted

CUTOFF = queries.CUTOFF

RENTED_FILMS = """
    SELECT DISTINCT customer_id, film_id, coalesce(lower(trim(category)), '') AS shelf,
           rental_date < DATE '2024-07-01' AS past
    FROM rental JOIN inventory USING (inventory_id) JOIN film USING (film_id)
    WHERE customer_id IS NOT NULL AND rental_date IS NOT NULL
"""

CUSTOMER_MEASURES = f"""
    SELECT r.customer_id, (DATE '2025-02-01' - max(rental_date)::DATE)::INTEGER AS recency_days,
           count(DISTINCT rental_id) AS frequency, {total("amount")} AS spend
    FROM rental r LEFT JOIN payment USING (rental_id)
    WHERE r.customer_id IS NOT NULL AND rental_date < DATE '2025-02-01' GROUP BY 1
"""

UNPAID_OUTCOMES = """
    SELECT rental_id, NOT EXISTS (FROM payment p WHERE p.rental_id = r.rental_id) AS unpaid
    FROM rental r WHERE rental_date >= DATE '2024-07-01'
"""

CHURN_OUTCOMES = """
    SELECT customer_id, NOT bool_or(days BETWEEN 0 AND 179) AS churned
    FROM (SELECT customer_id, rental_date::DATE - DATE '2024-07-01' AS days FROM rental)
    WHERE customer_id IS NOT NULL GROUP BY 1 HAVING bool_or(days BETWEEN -365 AND -1)
"""

ACTUAL_DEMAND = f"""
    SELECT d.store_id, forecast_day, count(rental_id) AS actual_rentals
    FROM (SELECT store_id, unnest(generate_series(
              DATE '2024-11-01', DATE '2025-01-31', INTERVAL 1 DAY))::DATE AS forecast_day
          FROM store) d
    LEFT JOIN {CREDITED_RENTALS} r ON r.store_id = d.store_id AND rental_date::DATE = forecast_day
    GROUP BY 1, 2
"""


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
@pytest.mark.parametrize(
    ("query", "learned", "highest", "sql"),
    [
        (queries.customer_segments, "segment", 4, CUSTOMER_MEASURES),
        (queries.unpaid_rental_risk, "risk", 1, UNPAID_OUTCOMES),
        (queries.customer_churn_risk, "risk", 1, CHURN_OUTCOMES),
        (queries.store_demand_forecast, "predicted_rentals", 1000, ACTUAL_DEMAND),
    ],
    ids=["segments", "unpaid", "churn", "demand"],
)
def test_every_row_is_scored(spark, request, tables, query, learned, highest, sql):
    data_dir = request.getfixturevalue(tables)
    result_df = query(spark, data_dir)
    assert_matches_sql(result_df.drop(learned), sql, data_dir)
    assert all(0 <= row[0] <= highest for row in result_df.select(learned).collect())


@pytest.mark.parametrize("tables", ["sample_dir", "large_sample_dir"])
def test_segments_are_compact_and_match_nearest_centroid(spark, request, tables):
    segments_pdf = queries.customer_segments(
        spark, request.getfixturevalue(tables)
    ).toPandas()
    features = np.log1p(
        segments_pdf[list(segments.RFM_MEASURES)].astype(float).clip(lower=0)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(segments_pdf.segment).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == segments_pdf.segment).mean() >= 0.97
    assert (
        squared_distances[segments_pdf.index, segments_pdf.segment].sum()
        <= 0.3 * (features**2).sum().sum()
    )


def test_identical_customers_share_one_segment(spark):
    identical_df = spark.range(20).withColumns(
        {name: lit(3) for name in segments.RFM_MEASURES}
    )
    assert collect_sorted(
        segments.segment_customers(identical_df).select("segment").distinct()
    ) == [(0,)]


def test_unpaid_risk_meets_auc_threshold_without_leakage(spark, large_sample_dir):
    rental, payment = FolderSource(spark, large_sample_dir).tables("rental", "payment")
    scores = risk.score_unpaid_risk(rental, payment, CUTOFF).toPandas()
    assert area_under_curve(scores.unpaid, scores.risk) >= 0.65

    train_rentals = rental.where(rental.rental_date < CUTOFF)
    train_payments = payment.join(train_rentals, "rental_id", "left_semi")
    no_holdout_scores = risk.score_unpaid_risk(
        rental.drop("return_date"), train_payments, CUTOFF
    ).toPandas()
    assert dict(zip(no_holdout_scores.rental_id, no_holdout_scores.risk)) == dict(
        zip(scores.rental_id, scores.risk)
    )


def test_churn_risk_meets_auc_threshold_without_leakage(spark, large_sample_dir):
    rental = FolderSource(spark, large_sample_dir).table("rental")
    scores = risk.score_churn_risk(rental, CUTOFF).toPandas()
    assert area_under_curve(scores.churned, scores.risk) >= 0.7

    no_holdout_scores = risk.score_churn_risk(
        rental.where(rental.rental_date < CUTOFF), CUTOFF
    ).toPandas()
    assert dict(zip(no_holdout_scores.customer_id, no_holdout_scores.risk)) == dict(
        zip(scores.customer_id, scores.risk)
    )


def test_forecast_beats_prior_year_average_without_leakage(spark, large_sample_dir):
    rental, staff, store = FolderSource(spark, large_sample_dir).tables(
        "rental", "staff", "store"
    )
    store_rentals = join_staff_store(rental, staff, store)
    start = date(2024, 11, 1)
    end = date(2025, 1, 31)
    forecast = demand.forecast_demand(store_rentals, store, start, end)
    forecast_pdf = forecast.toPandas()

    prior_year_averages = connect_duckdb(large_sample_dir).sql(f"""
        SELECT store_id, count(*) / 365 FROM {CREDITED_RENTALS}
        WHERE DATE '2024-11-01' - rental_date::DATE BETWEEN 1 AND 365 GROUP BY 1
    """)
    baseline = forecast_pdf.store_id.map(dict(prior_year_averages.fetchall())).fillna(0)
    squared_error = (
        (forecast_pdf.actual_rentals - forecast_pdf.predicted_rentals) ** 2
    ).sum()
    assert squared_error <= 0.8 * ((forecast_pdf.actual_rentals - baseline) ** 2).sum()

    no_holdout_forecast = demand.forecast_demand(
        store_rentals.where(rental.rental_date < start), store, start, end
    )
    assert collect_sorted(no_holdout_forecast.drop("actual_rentals")) == collect_sorted(
        forecast.drop("actual_rentals")
    )


def test_recommendation_hit_rate_beats_popularity_baseline(spark, large_sample_dir):
    rentals_pdf = connect_duckdb(large_sample_dir).sql(RENTED_FILMS).df()
    train_films = rentals_pdf[rentals_pdf.past].groupby("customer_id").film_id.agg(set)
    holdout_films = (
        rentals_pdf[~rentals_pdf.past].groupby("customer_id").film_id.agg(set)
    )
    customers_per_film = rentals_pdf[rentals_pdf.past].groupby("film_id").size()
    popular_films = list(
        customers_per_film.sort_values(ascending=False, kind="stable").index
    )

    recommendations_pdf = queries.film_recommendations(
        spark, large_sample_dir
    ).toPandas()
    recommended_films = recommendations_pdf.groupby("customer_id").film_id.agg(set)
    hits = baseline_hits = 0
    for customer in holdout_films.index.intersection(train_films.index):
        candidates = popular_films[: len(train_films[customer]) + 10]
        baseline_films = [
            film for film in candidates if film not in train_films[customer]
        ][:10]
        hits += bool(recommended_films[customer] & holdout_films[customer])
        baseline_hits += bool(holdout_films[customer].intersection(baseline_films))
    assert hits > 1.2 * baseline_hits


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_recommendations_match_brute_force_scoring(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    brute_force_sql = f"""
        WITH seen AS (FROM ({RENTED_FILMS}) WHERE past),
        films AS (SELECT film_id, shelf, count(*) AS audience FROM seen GROUP BY ALL),
        shelves AS (SELECT shelf, count(*) AS shelf_audience FROM seen GROUP BY ALL),
        habits AS (SELECT customer_id, shelf, count(*) AS films_seen FROM seen GROUP BY ALL)
        SELECT customer_id, (row_number() OVER (PARTITION BY customer_id ORDER BY audience * (
                   coalesce(films_seen / shelf_audience, 0)
                   + {recommendations.PRIOR_FILMS}::DOUBLE / (SELECT count(*) FROM seen)
               ) DESC, film_id))::INTEGER AS position, film_id
        FROM (SELECT DISTINCT customer_id FROM seen) JOIN films ON true JOIN shelves USING (shelf)
        LEFT JOIN habits USING (customer_id, shelf) ANTI JOIN seen USING (customer_id, film_id)
        QUALIFY position <= 10
    """
    assert_matches_sql(
        queries.film_recommendations(spark, data_dir), brute_force_sql, data_dir
    )


def test_forecast_is_robust_to_single_day_spike(spark):
    start = date(2024, 11, 1)
    store = spark.range(1).toDF("store_id")
    # Two rentals per day for 400 days, plus a spike of 5000 rentals on one day.
    days_back = when(col("id") < 800, col("id") % 400 + 1).otherwise(30).cast("int")
    rentals = spark.range(5800).select(
        lit(0).alias("store_id"), date_sub(lit(start), days_back).alias("rental_date")
    )
    forecast = demand.forecast_demand(
        rentals, store, start, date(2024, 11, 14)
    ).collect()
    assert [row.predicted_rentals for row in forecast] == pytest.approx(
        [2] * 14, abs=0.01
    )


@pytest.mark.parametrize("stray", ["1970-01-01", "2020-12-05"])
def test_forecast_with_short_history_is_robust_to_outlier_date(
    spark, large_sample_dir, stray
):
    rental, staff, store = FolderSource(spark, large_sample_dir).tables(
        "rental", "staff", "store"
    )
    recent_rentals = join_staff_store(rental, staff, store).where(
        "rental_date >= '2023-10-01'"
    )
    outlier_rental = recent_rentals.limit(1).withColumn(
        "rental_date", lit(stray).cast("timestamp_ntz")
    )
    start, end = date(2024, 11, 1), date(2025, 1, 31)
    forecast_pdf = demand.forecast_demand(
        recent_rentals.unionByName(outlier_rental), store, start, end
    ).toPandas()

    prior_year_rentals = recent_rentals.where(
        datediff(lit(start), "rental_date").between(1, 365)
    )
    baseline = (
        forecast_pdf.store_id.map(
            dict(prior_year_rentals.groupBy("store_id").count().collect())
        ).fillna(0)
        / 365
    )
    squared_error = (
        (forecast_pdf.actual_rentals - forecast_pdf.predicted_rentals) ** 2
    ).sum()
    assert squared_error <= 0.8 * ((forecast_pdf.actual_rentals - baseline) ** 2).sum()
