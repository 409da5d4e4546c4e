"""Fit linear models with MLlib and return them as column expressions."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, exp, lit

REG_PARAM = 1e-3

# Round coefficients so results do not depend on the order in which partitions are summed.
DECIMALS = 4


def fit_logistic_regression(
    df: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a logistic regression and return an expression for the probability that `label` is true.

    With few features, iteratively reweighted least squares needs about five passes, while gradient
    methods need dozens. Each pass rescans `df`, so materialize it first.
    """
    train_df = _build_training_data(df, features, label)
    num_rows, num_positives = train_df.agg(count("*"), F.sum("label")).first()
    if not num_positives or num_positives == num_rows:
        # With fewer than two classes, fall back to the smoothed base rate.
        return lit(((num_positives or 0) + 1) / (num_rows + 2))
    regression = GeneralizedLinearRegression(
        family="binomial", regParam=REG_PARAM, tol=1e-3
    )
    return 1 / (1 + exp(-_linear_predictor(regression.fit(train_df), features)))


def fit_poisson_regression(
    df: DataFrame,
    features: Sequence[Column],
    label: Column,
    weight: Column,
    prior_weight: float,
) -> Column:
    """Fit a Poisson regression and return an expression for the expected count.

    At least one `label` must be positive. L2 regularization shrinks coefficients toward zero, as
    if by pseudo-observations with a total weight of `prior_weight`.
    """
    train_df = _build_training_data(df, features, label, weight.alias("weight"))
    reg_param = prior_weight / train_df.agg(F.sum("weight")).first()[0]
    regression = GeneralizedLinearRegression(
        family="poisson", weightCol="weight", regParam=reg_param, tol=1e-4
    )
    return exp(_linear_predictor(regression.fit(train_df), features))


def as_vector(features: Sequence[Column]) -> Column:
    return array_to_vector(array(*(feature.cast("double") for feature in features)))


def _build_training_data(
    df: DataFrame, features: Sequence[Column], label: Column, *extra_columns: Column
) -> DataFrame:
    # Declare the vector size so MLlib does not run a job to infer it.
    metadata = {"ml_attr": {"num_attrs": len(features)}}
    vector = as_vector(features).alias("features", metadata=metadata)
    return df.select(vector, label.cast("double").alias("label"), *extra_columns)


def _linear_predictor(model, features: Sequence[Column]) -> Column:
    coefficients = (round(float(coef), DECIMALS) for coef in model.coefficients)
    terms = (
        feature.cast("double") * coef for feature, coef in zip(features, coefficients)
    )
    return sum(terms, lit(round(model.intercept, DECIMALS)))
