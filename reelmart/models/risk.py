"""Risk models for rental non-payment and customer churn."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    explode,
    hour,
    lit,
    log,
    log1p,
    pmod,
    unix_date,
    when,
)

from reelmart.functions.dates import day_of
from reelmart.models.linear import fit_logistic_regression
from reelmart.operators.joins import join_lookup
from reelmart.scratch import materialize

# Categorical features known at checkout whose historical unpaid rate predicts non-payment.
RISK_FACTORS = ("hour", "staff_id", "customer_id")
NUM_FOLDS = 5
# Pseudo-count of rentals that smooths each target encoding toward the base rate.
PRIOR_RENTALS = 25

ACTIVE_PERIOD = timedelta(days=365)
CHURN_PERIOD = timedelta(days=180)
RECENT_DAYS = (30, 90, 365)


def score_unpaid_risk(rental: DataFrame, payment: DataFrame, cutoff: date) -> DataFrame:
    """Score the non-payment `risk` of each rental on or after `cutoff`.

    Each factor is target-encoded on pre-cutoff data and passed to a logistic regression. Training
    rows use out-of-fold encodings, with folds assigned by day, to prevent target leakage.
    `unpaid` is the ground-truth label, returned for evaluation.
    """
    paid_ids = payment.select("rental_id").distinct().withColumn("paid", lit(True))
    dated_rentals = rental.where(col("rental_date").isNotNull()).join(
        paid_ids, "rental_id", "left"
    )
    is_before_cutoff = col("rental_date") < cutoff
    rentals = materialize(
        dated_rentals.select(
            "rental_id",
            "customer_id",
            "staff_id",
            hour("rental_date").alias("hour"),
            col("paid").isNull().alias("unpaid"),
            when(
                is_before_cutoff, pmod(unix_date(day_of("rental_date")), NUM_FOLDS)
            ).alias("fold"),
        )
    )
    is_training = col("fold").isNotNull()
    num_rentals, num_unpaid = (
        rentals.where(is_training).agg(count("*"), count_if("unpaid")).first()
    )
    base_rate = (num_unpaid + 1) / (num_rentals + 2)

    encoded = rentals
    for factor in RISK_FACTORS:
        encoding = _target_encode(rentals, factor, base_rate)
        join_keys = [factor, "fold"]
        encoded = join_lookup(
            encoded,
            encoding,
            join_keys,
            null_safe=True,
            spread_by="rental_id",
            keys_from=rentals,
        )
    features = [col(f"{factor}_odds") for factor in RISK_FACTORS]
    encoded = materialize(encoded.select("rental_id", "unpaid", "fold", *features))

    risk = fit_logistic_regression(encoded.where(is_training), features, col("unpaid"))
    return encoded.where(~is_training).select("rental_id", "unpaid", risk.alias("risk"))


def _target_encode(rentals: DataFrame, factor: str, base_rate: float) -> DataFrame:
    """Compute the smoothed out-of-fold log odds of non-payment per `factor` value and fold."""
    is_training = col("fold").isNotNull()
    fold_counts = rentals.groupBy(factor, "fold").agg(
        count_if(is_training).alias("seen"),
        count_if(is_training & col("unpaid")).alias("lost"),
    )
    oof_total, oof_unpaid = (
        F.sum(name).over(Window.partitionBy(factor)) - col(name)
        for name in ("seen", "lost")
    )
    rate = (oof_unpaid + PRIOR_RENTALS * base_rate) / (oof_total + PRIOR_RENTALS)
    return fold_counts.select(
        factor, "fold", log(rate / (1 - rate)).alias(f"{factor}_odds")
    )


def score_churn_risk(rental: DataFrame, cutoff: date) -> DataFrame:
    """Score the churn `risk` of each customer active in the year before `cutoff`.

    Churn means no rentals for 180 days. The model trains on a snapshot from 180 days earlier, whose
    labels are known by the cutoff. `churned` is the ground-truth label, returned for evaluation.
    """
    train_cutoff = cutoff - CHURN_PERIOD
    visits = (
        rental.select("customer_id", day_of("rental_date").alias("day"))
        .dropna()
        .distinct()
    )
    days_ago = datediff("as_of", "day")
    past_visit_age = when(days_ago > 0, days_ago)
    snapshots = materialize(
        visits.withColumn("as_of", explode(lit([train_cutoff, cutoff])))
        .groupBy("customer_id", "as_of")
        .agg(
            F.min(past_visit_age).alias("recency"),
            F.max(past_visit_age).alias("tenure"),
            count(past_visit_age).alias("visits"),
            *(
                count_if(past_visit_age <= days).alias(f"visits_{days}")
                for days in RECENT_DAYS
            ),
            (count_if((-days_ago).between(0, CHURN_PERIOD.days - 1)) == 0).alias(
                "churned"
            ),
        )
        .where(col("recency") <= ACTIVE_PERIOD.days)
    )
    features = _churn_features()
    risk = fit_logistic_regression(
        snapshots.where(col("as_of") == train_cutoff), features, col("churned")
    )
    return snapshots.where(col("as_of") == cutoff).select(
        "customer_id", "churned", risk.alias("risk")
    )


def _churn_features() -> list[Column]:
    count_columns = [
        "recency",
        "tenure",
        "visits",
        *(f"visits_{days}" for days in RECENT_DAYS),
    ]
    # Expected number of visits since the last one, at the customer's average visit rate.
    missed_visits = col("recency") * col("visits").cast("double") / col("tenure")
    return [*(log1p(name) for name in count_columns), log1p(missed_visits)]
