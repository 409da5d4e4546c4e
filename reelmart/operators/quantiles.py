"""Exact percentiles and rank bands, computed from value counts instead of sorted rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, greatest, lit, when

from reelmart.operators.columns import union_by_name
from reelmart.operators.joins import join_lookup
from reelmart.operators.running import sum_before, with_running_columns
from reelmart.scratch import Scratch


def exact_percentiles(
    counts: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Return, per group, the smallest value whose cumulative frequency reaches each percentile.

    `counts` has one row per group and value, with the frequency in its `rows` column, and should
    be materialized. Spark's built-in exact percentile would hold a group's values in one task.
    """
    ranked = with_running_columns(
        counts, group_by, [value_col], {"below": sum_before(col("rows"))}
    )
    totals = counts.groupBy(*group_by).agg(F.sum("rows").alias("total"))
    scaled_cumulative = (col("below") + col("rows")) * 100
    return (
        join_lookup(
            ranked,
            totals,
            group_by,
            null_safe=True,
            spread_by=value_col,
            keys_from=counts,
        )
        .groupBy(*group_by)
        .agg(
            *(
                F.min(
                    when(scaled_cumulative >= col("total") * percent, col(value_col))
                ).alias(name)
                for name, percent in percentiles.items()
            )
        )
    )


def with_rank_bands(
    df: DataFrame, measures: Mapping[str, Column], num_bands: int
) -> DataFrame:
    """Add a score from 1 to `num_bands` for each measure.

    The score is 1 + floor(num_bands * rows with a lower value / total rows), so ties get the same
    score, unlike with ntile. Measures must be non-null integers or monetary amounts, and `df`
    should be materialized. Only each band's lower bound is collected to the driver, so scoring
    itself needs no sort or join.
    """
    values = {name: measure.cast("decimal(38,2)") for name, measure in measures.items()}
    counts = union_by_name(
        df.groupBy(lit(name).alias("measure"), value.alias("value")).count()
        for name, value in values.items()
    )
    row_count = df.count()
    with Scratch(df.sparkSession) as scratch:
        ranked = with_running_columns(
            scratch.materialize(counts),
            ["measure"],
            ["value"],
            {"below": sum_before(col("count"))},
        )
        band = (
            call_function("div", col("below") * num_bands, lit(max(row_count, 1))) + 1
        )
        lower_bounds = (
            ranked.groupBy("measure", band.cast("int").alias("band"))
            .min("value")
            .collect()
        )

    def build_score(name: str) -> Column:
        candidates = (
            when(values[name] >= bound, band)
            for measure, band, bound in lower_bounds
            if measure == name
        )
        return greatest(lit(1), lit(1), *candidates)

    return df.withColumns({name: build_score(name) for name in measures})
