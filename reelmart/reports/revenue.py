"""Revenue reports by store and calendar period."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    count,
    count_if,
    get,
    grouping_id,
    lag,
    lit,
    month,
    quarter,
    struct,
    unix_date,
    when,
)

from reelmart.functions.dates import day_of, is_weekend, iso_week, iso_year, week_start
from reelmart.functions.holidays import is_holiday
from reelmart.functions.money import MONEY_TYPE, money_sum

ROLLUP_LEVELS = ["total", "store", "year", "quarter", "month"]

# Example query for the SQL step: revenue by store city and film rating.
# Rows are pre-aggregated before each join to avoid skew from hot rental, inventory, film or staff
# keys. An item or film then has at most one row per staff member, and a staff member one per rating.
CITY_RATING_REVENUE = """
    WITH paid AS (
        SELECT rental_id, count(*) AS payments, sum(amount) AS revenue
        FROM payment
        GROUP BY rental_id
    ),
    by_copy AS (
        SELECT staff_id, inventory_id,
               sum(payments) AS payments, count(*) AS rentals, sum(revenue) AS revenue
        FROM rental JOIN paid USING (rental_id)
        GROUP BY staff_id, inventory_id
    ),
    by_film AS (
        SELECT staff_id, film_id,
               sum(payments) AS payments, sum(rentals) AS rentals, sum(revenue) AS revenue
        FROM by_copy JOIN inventory USING (inventory_id)
        GROUP BY staff_id, film_id
    ),
    by_rating AS (
        SELECT staff_id, rating,
               sum(payments) AS payments, sum(rentals) AS rentals, sum(revenue) AS revenue
        FROM by_film JOIN film USING (film_id)
        GROUP BY staff_id, rating
    )
    SELECT city, rating,
           CAST(sum(payments) AS BIGINT) AS payments,
           CAST(sum(rentals) AS BIGINT) AS rentals,
           CAST(coalesce(sum(revenue), 0) AS DECIMAL(18, 2)) AS revenue
    FROM by_rating JOIN staff USING (staff_id) JOIN store USING (store_id)
    GROUP BY city, rating
"""


def compute_store_revenue_trend(paid_rentals: DataFrame) -> DataFrame:
    """Compute daily revenue per store with rolling 7-day, 28-day and year-to-date totals."""
    daily = _aggregate_daily(paid_rentals, "store_id")
    # Window frames span calendar days rather than rows, so days without revenue still count.
    rolling_window = Window.partitionBy("store_id").orderBy(unix_date("rental_day"))
    ytd_window = Window.partitionBy("store_id", F.year("rental_day")).orderBy(
        "rental_day"
    )
    return daily.withColumns(
        {
            "revenue_7d": _sum_revenue_over(rolling_window.rangeBetween(-6, 0)),
            "revenue_28d": _sum_revenue_over(rolling_window.rangeBetween(-27, 0)),
            "revenue_ytd": _sum_revenue_over(ytd_window),
        }
    )


def rollup(paid_rentals: DataFrame) -> DataFrame:
    """Roll up fact rows, revenue and exact distinct customers by store, year, quarter and month.

    A distinct count in a rollup shuffles its rows once per level. To avoid that, each customer's
    monthly rows are sorted once, and the customer is counted at their first row in each group.
    """
    day = day_of("rental_date")
    hierarchy = ["store_id", "year", "quarter", "month"]
    customer_monthly = (
        paid_rentals.where(day.isNotNull())
        .groupBy(
            "customer_id",
            "store_id",
            F.year(day).alias("year"),
            quarter(day).alias("quarter"),
            month(day).alias("month"),
        )
        .agg(F.sum("payments").alias("payments"), money_sum("revenue").alias("revenue"))
    )

    # After aggregation, even the walk-in account (a hot key) has only one row per store and month.
    previous_keys = lag(struct(*hierarchy)).over(
        Window.partitionBy("customer_id").orderBy(*hierarchy)
    )
    changed_depths = (
        when(col(f"before.{name}") != col(name), depth)
        for depth, name in enumerate(hierarchy, 1)
    )
    # The coarsest rollup level at which this is the customer's first row; 0 is the grand total.
    first_seen_depth = when(
        col("customer_id").isNotNull(), coalesce(*changed_depths, lit(0))
    )
    depths = range(len(ROLLUP_LEVELS))
    monthly = (
        customer_monthly.withColumn("before", previous_keys)
        .groupBy(*hierarchy)
        .agg(
            F.sum("payments").alias("payments"),
            money_sum("revenue").alias("revenue"),
            *(
                count_if(first_seen_depth <= depth).alias(f"new_{depth}")
                for depth in depths
            ),
        )
    )

    depth = len(hierarchy) - bit_count(grouping_id())
    totals = monthly.rollup(*hierarchy).agg(
        get(lit(ROLLUP_LEVELS), depth).alias("level"),
        F.sum("payments").alias("fact_rows"),
        money_sum("revenue").alias("revenue"),
        get(array(*(F.sum(f"new_{i}") for i in depths)), depth).alias("customers"),
    )
    return totals.select("level", *hierarchy, "fact_rows", "revenue", "customers")


def compute_iso_week_revenue(paid_rentals: DataFrame) -> DataFrame:
    """Compare weekly store revenue with the previous week and the same ISO week a year earlier."""
    weekly = (
        paid_rentals.where(col("rental_date").isNotNull())
        .groupBy("store_id", week_start("rental_date").alias("week_start"))
        .agg(money_sum("revenue").alias("revenue"))
    )
    year = iso_year("week_start")
    week = iso_week("week_start")
    store_window = Window.partitionBy("store_id")
    previous_week_window = store_window.orderBy(unix_date("week_start")).rangeBetween(
        -7, -7
    )
    previous_year_window = store_window.orderBy(year * 100 + week).rangeBetween(
        -100, -100
    )
    return weekly.select(
        "store_id",
        year.alias("iso_year"),
        week.alias("week_of_year"),
        "week_start",
        "revenue",
        _sum_revenue_over(previous_week_window).alias("previous_week_revenue"),
        _sum_revenue_over(previous_year_window).alias("last_year_revenue"),
    )


def compute_demand_by_day_type(paid_rentals: DataFrame) -> DataFrame:
    """Compute yearly demand for holidays, non-holiday weekends and non-holiday weekdays.

    Dates that precede the start of the holiday rules are excluded.
    """
    daily = (
        _aggregate_daily(paid_rentals)
        .withColumn("is_holiday", is_holiday("rental_day"))
        .dropna()
    )
    day_type = (
        when(col("is_holiday"), "holiday")
        .when(is_weekend("rental_day"), "weekend")
        .otherwise("weekday")
    )
    totals = daily.groupBy(
        F.year("rental_day").alias("year"), day_type.alias("day_type")
    ).agg(
        count("*").alias("days"),
        F.sum("rentals").alias("rentals"),
        money_sum("revenue").alias("revenue"),
    )
    return totals.withColumn(
        "revenue_per_day", col("revenue").cast("double") / col("days")
    )


def build_attribution_matrix(paid_rentals: DataFrame) -> DataFrame:
    """Break down each store's credited revenue by `owner_store_id`, the inventory item's owner."""
    store_pairs = paid_rentals.groupBy(
        col("store_id").alias("credited_store_id"), "owner_store_id"
    ).agg(F.sum("payments").alias("fact_rows"), money_sum("revenue").alias("revenue"))
    store_row_count = F.sum("fact_rows").over(Window.partitionBy("credited_store_id"))
    return store_pairs.withColumn("row_share", col("fact_rows") / store_row_count)


def _aggregate_daily(paid_rentals: DataFrame, *group_columns: str) -> DataFrame:
    return (
        paid_rentals.where(col("rental_date").isNotNull())
        .groupBy(*group_columns, day_of("rental_date").alias("rental_day"))
        .agg(count("*").alias("rentals"), money_sum("revenue").alias("revenue"))
    )


def _sum_revenue_over(window: WindowSpec) -> Column:
    return F.sum("revenue").over(window).cast(MONEY_TYPE)
