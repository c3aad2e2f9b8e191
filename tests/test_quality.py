"""Tests for town extraction and date profiling against hand-computed results."""

from datetime import date

from bankmart.quality.profiling import date_profile
from bankmart.quality.towns import location_towns
from tests.builders import customers, table
from tests.comparison import assert_rows


def test_location_maps_to_most_frequent_town_name_it_contains(spark, as_on_a_cluster):
    estate = "OLD MILL ROAD ESTATE EAST"
    expected = [
        ("PUNE", "PUNE", 2),
        (" pune", "PUNE", 1),
        ("Sector 4, Pune", "PUNE", 1),
        ("PUNEA", "PUNEA", 1),
        ("Púne", "PúNE", 1),
        ("NEW PUNE", "PUNE", 3),
        (estate, estate, 4),
        (f"Pune, {estate}, " + "far " * 700, estate, 1),
        ("OLD MILL ROAD ESTATE WEST", "OLD MILL ROAD ESTATE WEST", 1),
        ("--", None, 1),
    ]
    rows = [
        {"location": location} for location, _, count in expected for _ in range(count)
    ]
    assert_rows(location_towns(customers(spark, {"location": None}, *rows)), expected)


def test_date_profile_returns_summary_statistics_as_dates(spark):
    dates_df = table(
        spark, [(None,), *((date(2024, 1, day),) for day in (1, 2, 4, 11))], day="date"
    )
    mean_and_quantiles = [date(2024, 1, day) for day in (4, 1, 1, 3, 5, 11)]
    assert_rows(date_profile(dates_df, ["day"]), [("day", 4, *mean_and_quantiles)])
