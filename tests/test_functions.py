"""Edge case tests for column expressions. The malformed strings are synthetic."""

from datetime import date, datetime
from itertools import product

import pytest
from pyspark.sql.functions import lit, struct, substring_index

from bankmart.functions import age, bands, clock, dates, measures, text
from bankmart.session import session_settings
from tests.builders import evaluate


def assert_maps(spark, expression, expected, **columns):
    assert (
        dict(zip(expected, evaluate(spark, expression, expected, **columns)))
        == expected
    )


def test_is_missing_matches_only_exact_tokens(spark):
    expected = dict.fromkeys([None, *text.MISSING_TOKENS], True)
    expected |= dict.fromkeys([" ", "NAN", "na", "none", "nan ", "0"], False)
    assert_maps(spark, text.is_missing("odd name"), expected, **{"odd name": "string"})


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_numbers_must_be_plain_decimals(spark, ansi):
    valid = {
        "250": 250.0,
        "250.00": 250.0,
        "-0.5": -0.5,
        "007": 7.0,
        "9" * 15: 1e15 - 1,
    }
    invalid = [
        "",
        "1e3",
        "+1",
        " 1",
        "1\n",
        "1.",
        ".5",
        "1,250",
        "NaN",
        "1d",
        "9" * 16,
        "५",
    ]
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_maps(
            spark, text.parse_number("x"), valid | dict.fromkeys(invalid), x="string"
        )
        assert_maps(
            spark, text.parse_integer("x"), {"-12": -12, "1.0": None}, x="string"
        )


def reference_parse_date(first_field, second_field, year_text, rule):
    day, month = (
        (first_field, second_field) if rule.day_first else (second_field, first_field)
    )
    if rule.flexible and month > 12:
        day, month = month, day
    if len(year_text) == 2:
        years = range(rule.century_start, rule.century_start + 100)
        year = next(year for year in years if str(year).endswith(year_text))
    elif rule.flexible and 1678 <= int(year_text) <= 2261:
        year = int(year_text)
    else:
        return None
    try:
        return date(year, month, day)
    except ValueError:
        return None


@pytest.mark.parametrize(
    "rule", [dates.MONTH_FIRST, dates.DAY_FIRST, dates.FIXED_FORMAT]
)
def test_parse_date_matches_reference_for_every_day_and_month(spark, rule):
    years = [
        "00",
        "23",
        "68",
        "69",
        "74",
        "75",
        "199",
        "0023",
        "1677",
        "1678",
        "1900",
        "2262",
    ]
    expected = {
        f"{first_field:0{width}}/{second_field}/{year}": reference_parse_date(
            first_field, second_field, year, rule
        )
        for first_field, second_field, year, width in product(
            range(33), range(33), years, (1, 2)
        )
    }
    assert_maps(spark, dates.parse_date("x", rule), expected, x="string")


def test_parse_date_returns_null_for_malformed_input(spark):
    malformed = [
        None,
        "",
        "7/9",
        "1/2/3/4",
        "1-2-90",
        " 1/2/90",
        "1/2/90\n",
        "-1/2/90",
        "001/2/90",
    ]
    assert_maps(
        spark,
        dates.parse_date("x", dates.DAY_FIRST),
        dict.fromkeys(malformed),
        x="string",
    )


def test_calendar_attributes(spark):
    attributes = struct(*dates.calendar_attributes("day").values())
    expected = {
        date(2016, 8, 2): (2016, 8, "August", 3, 20160802),
        date(1800, 12, 31): (1800, 12, "December", 4, 18001231),
    }
    assert_maps(spark, attributes, expected, day="date")


def test_future_birth_dates_shift_back_one_century(spark):
    day = date(2016, 10, 21)
    expected = {
        (date(2057, 11, 26), day): date(1957, 11, 26),
        (date(1957, 11, 26), day): date(1957, 11, 26),
        (day, day): date(1916, 10, 21),
        (date(2000, 2, 29), date(1999, 10, 21)): date(1900, 2, 28),
        (date(2057, 11, 26), None): date(2057, 11, 26),
    }
    assert_maps(
        spark, age.repair_birth_date("born", "day"), expected, born="date", day="date"
    )
    future_only_repair = age.repair_birth_date("born", "day", repair_same_day=False)
    assert_maps(spark, future_only_repair, {(day, day): day}, born="date", day="date")


def test_completed_years_increments_on_birthday(spark):
    years = age.completed_years("born", lit(date(2024, 6, 30)))
    birth_dates = [
        date(2000, 6, 30),
        date(2000, 7, 1),
        date(2024, 7, 1),
        date(2057, 1, 1),
    ]
    assert evaluate(spark, years, birth_dates, born="date") == [24, 23, -1, -33]
    assert evaluate(spark, age.wrap_negative_age(years), birth_dates, born="date") == [
        24,
        23,
        99,
        67,
    ]


def test_hour_of_day_is_null_for_invalid_times(spark):
    expected = {0: 0, 5959: 0, 60000: 6, 235959: 23}
    expected |= dict.fromkeys([None, -1, 126100, 120060, 240000])
    assert_maps(spark, clock.hour_of_day("time"), expected, time="bigint")


def test_delays_ignore_daylight_saving_and_are_floored(spark):
    expected = {
        (datetime(2024, 3, 11, 1, 0, 0), date(2024, 3, 10), 10000): 86400,
        (datetime(2024, 3, 10, 0, 59, 59, 500_000), date(2024, 3, 10), 10000): -1,
        (datetime(2024, 3, 10), date(2024, 3, 10), 6100): None,
    }
    delay = clock.seconds_until("at", "day", "time")
    assert_maps(spark, delay, expected, at="timestamp_ntz", day="date", time="bigint")


@pytest.mark.parametrize(
    ("classes", "expected"),
    [
        (
            bands.AGE_GROUPS,
            {24: "Young", 25: "Adult", 40: "Middle", 60: "Senior", None: "Senior"},
        ),
        (
            bands.BALANCE_CATEGORIES,
            {-1: "Low", 1000: "Medium", 5000: "High", 10000: "Very"},
        ),
        (
            bands.FREQUENCY_CATEGORIES,
            {0: "No", 2: "Low", 3: "Medium", 5: "Medium", 6: "High"},
        ),
    ],
)
def test_band_boundaries(spark, classes, expected):
    first_word = substring_index(classes.label("value"), " ", 1)
    assert_maps(spark, first_word, expected, value="bigint")


def test_time_of_day_labels(spark):
    hours = [None, 5, 6, 11, 12, 16, 17, 21, 22]
    expected = (
        ["Night"] * 2
        + ["Morning"] * 2
        + ["Afternoon"] * 2
        + ["Evening"] * 2
        + ["Night"]
    )
    assert evaluate(spark, bands.time_of_day("hour"), hours, hour="bigint") == expected
    legacy = bands.time_of_day("hour", bands.LEGACY_DAY_PARTS)
    assert set(evaluate(spark, legacy, hours, hour="bigint")) == {"Night"}


def test_round_to_cents_tolerates_floating_point_error(spark):
    sums = [52714.755, 52714.75499999998, 52714.75500000002]
    assert set(evaluate(spark, measures.round_to_cents("x"), sums, x="double")) == {
        52714.76
    }


def test_round_to_cents_avoids_double_rounding(spark):
    sums = [1.0049996, -1.0049996, -1.005, 12345678.004999999, None]
    expected = [1.0, -1.0, -1.01, 12345678.01, None]
    assert evaluate(spark, measures.round_to_cents("x"), sums, x="double") == expected
