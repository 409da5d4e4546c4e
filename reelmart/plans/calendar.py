"""Calendar dimensions. Their size is bounded by the number of days, not by data volume."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    date_add,
    dayofmonth,
    explode,
    lit,
    month,
    quarter,
    sequence,
    weekday,
    year,
)

from reelmart.functions.dates import (
    date_key,
    day_name,
    is_weekend,
    iso_week,
    to_calendar_date,
)
from reelmart.functions.holidays import is_holiday


def distinct_dates(df: DataFrame, column: str = "rental_date") -> DataFrame:
    """Return the distinct dates of the non-null values in `column`. Gaps are not filled."""
    dates = df.where(col(column).isNotNull()).select(
        to_calendar_date(column).alias(column)
    )
    return dates.distinct()


def dim_date(fact: DataFrame) -> DataFrame:
    """Build a date dimension with calendar attributes for each distinct date in `rental_date`.

    `year` and `week_of_year` do not uniquely identify a week: 2024-12-30 has week 1 and year 2024.
    """
    date_col = col("rental_date")
    return distinct_dates(fact).select(
        date_col,
        date_key(date_col).alias("date_id"),
        dayofmonth(date_col).alias("day"),
        month(date_col).alias("month"),
        year(date_col).alias("year"),
        day_name(date_col).alias("day_of_week"),
        iso_week(date_col).alias("week_of_year"),
        quarter(date_col).alias("quarter"),
        is_weekend(date_col).alias("is_weekend"),
        is_holiday(date_col).alias("is_holiday"),
    )


def date_range(spark: SparkSession, start: date | str, end: date | str) -> DataFrame:
    """Return one row per `date` from `start` to `end`, inclusive."""
    start, end = _as_date(start), _as_date(end)
    if start > end:
        raise ValueError(f"The start {start} lies after the end {end}")
    offsets = spark.range((end - start).days + 1)
    # Pass a string, because date objects before 1582 are altered when converted to the JVM.
    start_date = lit(start.isoformat()).cast("date")
    return offsets.select(date_add(start_date, col("id").cast("int")).alias("date"))


def dim_date_range(
    spark: SparkSession, start: date | str, end: date | str
) -> DataFrame:
    """Build a contiguous date dimension. `weekday` ranges from 0 (Monday) to 6 (Sunday)."""
    date_col = col("date")
    return date_range(spark, start, end).select(
        date_key(date_col).alias("date_key"),
        date_col,
        year(date_col).alias("year"),
        month(date_col).alias("month"),
        dayofmonth(date_col).alias("day"),
        weekday(date_col).alias("weekday"),
    )


def spanning_calendar(df: DataFrame, column: str = "rental_date") -> DataFrame:
    """Build `dim_date_range` from the min to the max date in `column`; empty if it has no dates."""
    date_col = to_calendar_date(column)
    start, end = df.agg(F.min(date_col), F.max(date_col)).first()
    if start is None:
        return dim_date_range(df.sparkSession, date.min, date.min).limit(0)
    return dim_date_range(df.sparkSession, start, end)


def cross_join_dates(df: DataFrame, start: date, end: date, column: str) -> DataFrame:
    """Replicate each row for every date from `start` to `end`, inclusive."""
    if start > end:
        raise ValueError(f"The start {start} lies after the end {end}")
    return df.withColumn(column, explode(sequence(lit(start), lit(end))))


def district_calendar(
    rental: DataFrame, store: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Build a calendar with one row per store district and rental date, flagging local holidays.

    Holidays are deduplicated per district and date, keeping the minimum name, to avoid join fan-out.
    """
    dates = distinct_dates(rental).agg(collect_list("rental_date")).scalar()
    districts = store.select("district").dropna().distinct().withColumn("days", dates)
    unique_holidays = holidays.groupBy(
        "district", col("holiday_date").alias("rental_date")
    ).agg(F.min("holiday_name").alias("holiday_name"), lit(True).alias("listed"))
    return (
        districts.select("district", explode("days").alias("rental_date"))
        .join(unique_holidays, ["district", "rental_date"], "left")
        .select(
            "district",
            date_key("rental_date").alias("date_id"),
            "rental_date",
            is_weekend("rental_date").alias("is_weekend"),
            col("listed").isNotNull().alias("is_holiday"),
            "holiday_name",
        )
    )


def _as_date(value: date | str) -> date:
    return date.fromisoformat(value) if isinstance(value, str) else value
