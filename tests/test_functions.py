from datetime import date, timedelta
from decimal import Decimal
from functools import partial

import pytest
from pandas.tseries.holiday import USFederalHolidayCalendar
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from reelmart.functions import dates, money, names, text
from reelmart.functions.holidays import is_holiday
from reelmart.plans.calendar import date_range
from tests.tables import parse_timestamp, make_df


def evaluate(spark, expression, values, data_type="string"):
    df = make_df(spark, list(enumerate(values)), f"position int, value {data_type}")
    rows = df.select("position", expression("value")).collect()
    return [result for _, result in sorted(rows)]


def test_calendar_expressions_match_python_datetime(spark):
    calendar_df = date_range(spark, "1986-01-01", "2040-12-31").select(
        "date",
        dates.date_key("date"),
        dates.month_label("date"),
        dates.day_name("date"),
        dates.is_weekend("date"),
        dates.iso_year("date"),
        dates.iso_week("date"),
        dates.week_start("date"),
    )
    for day, *actual in calendar_df.collect():
        year, week, weekday = day.isocalendar()
        monday = day - timedelta(days=weekday - 1)
        key = int(f"{day:%Y%m%d}")
        assert actual == [
            key,
            f"{day:%Y-%m}",
            f"{day:%A}",
            weekday > 5,
            year,
            week,
            monday,
        ]


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Apia", "America/New_York"])
def test_date_keys_and_durations_ignore_session_time_zone(spark, settings, zone):
    settings({"spark.sql.session.timeZone": zone})
    # Apia skipped 2011-12-30, and 2024-03-10 02:30 falls in New York's DST gap.
    timestamps = [
        parse_timestamp("2011-12-30 12:00"),
        parse_timestamp("2025-01-10 23:59:59"),
        parse_timestamp("2024-03-10 02:30"),
        None,
    ]
    actual = evaluate(spark, dates.date_key, timestamps, "timestamp_ntz")
    assert actual == [20111230, 20250110, 20240310, None]

    midnight = lit("2024-03-10 00:00:00.5").cast("timestamp_ntz")
    end_times = [
        parse_timestamp("2024-03-10 04:00"),
        parse_timestamp("2024-03-10 00:00"),
        parse_timestamp("2024-03-09 23:59:59"),
    ]
    elapsed = evaluate(
        spark, partial(dates.seconds_between, midnight), end_times, "timestamp_ntz"
    )
    assert elapsed == [4 * 3600 - 1, 0, -1]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_malformed_date_raises_regardless_of_ansi_mode(spark, settings, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    parsed = evaluate(spark, dates.to_calendar_date, ["2025-01-10 23:59:59", None])
    assert parsed == [date(2025, 1, 10), None]
    with pytest.raises(PySparkException, match="Not a date: nope"):
        evaluate(spark, dates.to_calendar_date, ["nope"])


def test_date_strings_are_parsed_strictly(spark):
    valid = [
        "2024-02-29",
        "  2024-02-29 ",
        "2024-02-29T23:59:59",
        "2024-02-29 00:00:00",
    ]
    invalid = [
        "2023-02-29",
        "2024-02",
        "2024-2-29",
        "0000-01-01",
        "2024-02-29 24:00:00",
    ]
    invalid += [
        "2024-02-29\n",
        "2024-02-29  00:00:00",
        "2024-02-29T10:00",
        "29/02/2024",
        "",
        None,
    ]
    assert evaluate(spark, dates.parse_date_text, valid) == [date(2024, 2, 29)] * len(
        valid
    )
    assert evaluate(spark, dates.parse_date_text, invalid) == [None] * len(invalid)


def test_holidays_include_observed_dates(spark):
    holidays_df = date_range(spark, "2021-01-01", "2021-12-31").where(
        is_holiday("date")
    )
    assert (
        sorted(f"{row.date:%m-%d}" for row in holidays_df.collect())
        == (
            "01-01 01-18 02-15 05-31 06-18 06-19 07-04 07-05 09-06 10-11 11-11 11-25 12-24 12-25 12-31"
        ).split()
    )


def test_weekday_holidays_match_pandas_federal_calendar(spark):
    calendar_df = date_range(spark, "1986-01-01", "2040-12-31")
    actual = calendar_df.where(is_holiday("date") & ~dates.is_weekend("date")).collect()
    expected = USFederalHolidayCalendar().holidays("1986-01-01", "2040-12-31")
    assert sorted(row.date for row in actual) == [day.date() for day in expected]


def test_is_holiday_handles_dates_before_rules_take_effect(spark):
    assert evaluate(spark, is_holiday, ["1985-07-04", "2020-06-19", None]) == [
        None,
        False,
        None,
    ]


def test_full_name_skips_only_nulls(spark):
    people = [("a", None), (None, None), ("a", ""), (" a", "B")]
    result_df = make_df(spark, people, "f string, l string").select(
        text.full_name("f", "l")
    )
    assert [row[0] for row in result_df.collect()] == ["a", "", "a ", " a B"]


def test_email_and_phone_keys_are_normalized(spark):
    # The email addresses and phone numbers are synthetic.
    emails = [" Ann@Test.Example ", "É@x", "none", None]
    assert evaluate(spark, text.email_key, emails) == [
        "ann@test.example",
        "É@x",
        None,
        None,
    ]
    phones = ["+1 (555) 01-00", "123456", "none", None]
    assert evaluate(spark, text.phone_key, phones) == ["15550100", None, None, None]


def test_money_rounds_half_up_and_treats_invalid_amounts_as_zero(spark):
    amounts = [1.005, 2.675, -0.125, 0.1 + 0.2, float("nan"), float("inf"), 1e9, None]
    rounded = evaluate(
        spark,
        lambda column: money.to_money(money.valid_amount_or_null(column)),
        amounts,
        "double",
    )
    assert rounded == [
        Decimal(value) for value in ("1.01", "2.68", "-0.13", "0.30", 0, 0, 0, 0)
    ]


def test_fold_name_normalizes_case_accents_and_scripts(spark):
    expected_by_name = {
        " O'Neil-ŁUKASZ ": "oneillukasz",
        "Zoë Straße": "zoestrasse",
        "Zoë": "zoe",
        "Шишкин": "shishkin",
        "Ёлкин": "elkin",
        "Νίκος": "nikos",
        "ヴェロニカ": "veronika",
        "さとし": "satoshi",
        "王芳": "王芳",
        "😀": "",
        None: None,
    }
    assert evaluate(spark, names.fold_name, expected_by_name) == list(
        expected_by_name.values()
    )
