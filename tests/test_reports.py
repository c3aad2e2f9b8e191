"""Tests for reports and analytics, using star schemas small enough to verify by hand."""

from dataclasses import replace
from datetime import date, timedelta
from itertools import combinations_with_replacement, product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, grouping_id, lit

from bankmart.analytics import cube, retention, rfm, running
from bankmart.plans.loads import conformed_load
from bankmart.quality.star_audits import measure_join_fanout
from bankmart.reports import customers, pack, spending, timeline
from bankmart.reports.rollup import with_customer_bands
from bankmart.schema import SchemaValidationError
from bankmart.sources.tables import (
    RAW_TRANSACTIONS,
    STAGED_TRANSACTIONS,
    read_star,
    read_table,
)
from bankmart.sources.targets import ParquetFolder
from bankmart.sqltext import load_sql
from bankmart.star import Star
from tests import builders
from tests.comparison import assert_matches_sql, assert_rows, collect_rows

STANDARD_REPORTS = (
    "report_age_groups",
    "report_gender_quarter",
    "report_location_hour",
    "report_balance_bands",
    "report_top_locations",
    "report_time_of_day",
    "report_customer_frequency",
    "report_quarterly_growth",
)


def make_transactions(customer_id, *amounts, **overrides):
    return [
        {"customer_id": customer_id, "amount": float(amount), **overrides}
        for amount in amounts
    ]


def test_balance_bands_average_per_customer_means(spark):
    customer_rows = [{"customer_id": customer_id} for customer_id in ("A", "B", "IDLE")]
    star = builders.star(
        spark,
        customer_rows,
        make_transactions("A", 10, 30) + make_transactions("B", 100),
    )
    assert_rows(customers.balance_bands(star), [("Low Balance", 3, 1.0, 60.0, 140.0)])


def test_top_locations_aggregate_across_years_and_break_ties_by_name(spark):
    locations = [f"TOWN {i:02}" for i in range(12)]
    customer_rows = [
        {"customer_id": location, "location": location} for location in locations
    ]
    txn_rows = [row for location in locations for row in make_transactions(location, 5)]
    txn_rows += make_transactions("TOWN 11", 1, transaction_date=date(2020, 8, 9))
    top_df = spending.top_locations(builders.star(spark, customer_rows, txn_rows))
    expected = [("TOWN 11", 6.0), *((location, 5.0) for location in locations[:9])]
    assert_rows(top_df.select("location", "total_amount"), expected, ordered=True)


def test_location_grouping_ignores_only_case_and_accents(spark):
    equivalent = [
        "L'EVEQUE 2",
        "l'eveque 2",
        "L'\N{LATIN CAPITAL LETTER E WITH ACUTE}VEQUE 2",
    ]
    equivalent.append("L'E\N{COMBINING ACUTE ACCENT}VEQUE 2")
    distinct = [
        "L'EVEQUE 2 ",
        "L'EVEQUE\N{NO-BREAK SPACE}2",
        "L\N{RIGHT SINGLE QUOTATION MARK}EVEQUE 2",
        "L'EVEQUE \N{DEVANAGARI DIGIT TWO}",
    ]
    customer_rows = [{"location": spelling} for spelling in equivalent + distinct]
    totals_df = spending.location_totals(builders.star(spark, customer_rows, [{}]))
    expected = [
        (equivalent[0], len(equivalent)),
        *((spelling, 1) for spelling in distinct),
    ]
    assert_rows(totals_df.select("location", "spellings"), expected)


def test_growth_skips_empty_quarters_and_never_divides_by_zero(spark):
    days = [date(2022, 1, 1), date(2022, 7, 1), date(2022, 10, 1), date(2023, 1, 1)]
    totals = [100.0, 150.0, 0.0, 50.0]
    txn_rows = [
        {"transaction_date": day, "amount": total} for day, total in zip(days, totals)
    ]
    growth_df = timeline.quarterly_growth(builders.star(spark, [], txn_rows))
    expected = [(None,), (50.0,), (-100.0,), (None,)]
    assert_rows(growth_df.select("quarter_over_quarter_growth"), expected, ordered=True)


def test_cube_counts_multi_profile_customer_once_per_cell(spark):
    profiles = [
        {"gender": gender, "age": age, "account_balance": balance}
        for gender, age, balance in product(("F", None), (20, None), (5.0, 2000.0))
    ]
    customer_rows, txn_rows = [], []
    for i, customer_profiles in enumerate(combinations_with_replacement(profiles, 3)):
        customer_rows += [
            {"customer_id": f"C{i}", **profile} for profile in customer_profiles
        ]
        for year in range(2021 + i % 3, 2024):
            txn_rows += make_transactions(
                f"C{i}", i, 1, transaction_date=date(year, 1, 1)
            )
    star = builders.star(spark, customer_rows, txn_rows)

    banded_df = with_customer_bands(star.customers)
    joined_df = star.dated_transactions("year").join(banded_df, "customer_id")
    expected_df = joined_df.cube(*cube.DIMENSIONS).agg(
        count("*"), count_distinct("customer_id"), F.sum("amount"), grouping_id()
    )
    assert_rows(
        cube.build_spending_cube(star),
        [(level, *rest) for *rest, level in collect_rows(expected_df)],
    )


def test_reports_avoid_forty_billion_row_join_fanout(spark):
    size = 200_000
    star = builders.star(spark, [{}], [{"amount": 2.0}])

    def repeat_first_row(df):
        return spark.range(size).select(*map(lit, df.first())).toDF(*df.columns)

    star = Star(
        repeat_first_row(star.customers),
        repeat_first_row(star.transactions),
        star.dates,
    )
    assert_rows(spending.age_groups(star), [("Adult", 1, 2.0, 2.0 * size**2, 1)])
    assert_rows(
        spending.location_by_hour(star), [("PUNE", 9, size**2, 2.0, 2.0 * size**2)]
    )
    assert_rows(
        customers.balance_bands(star), [("Low Balance", 1, size**2, 2.0, 2.0 * size**2)]
    )


def test_report_totals_reconcile_with_conformed_fact_table(spark, odd_dir, tmp_path):
    target = ParquetFolder(spark, str(tmp_path))
    conformed_load(read_table(spark, odd_dir, RAW_TRANSACTIONS), target)
    star = Star.read(target)
    report_dfs = [
        spending.age_groups(star).select("total_amount"),
        spending.gender_by_quarter(star).select("total_amount"),
        spending.location_by_hour(star).select("total_amount"),
        customers.balance_bands(star).select("total_amount_spent"),
        timeline.quarterly_growth(star).select("total_amount"),
    ]
    expected = collect_rows(star.transactions.agg(F.sum("amount")))
    for report_df in report_dfs:
        assert_rows(report_df.groupBy().sum(), expected)


def test_join_fanout_matches_self_join(spark, odd_dir):
    staged_df = read_table(spark, odd_dir, STAGED_TRANSACTIONS)
    joined_df = staged_df.select("customer_id", "gender").join(
        staged_df.select("customer_id", "amount"), "customer_id"
    )
    expected = collect_rows(
        joined_df.groupBy("gender").agg(count("*"), F.sum("amount"))
    )
    assert_rows(
        measure_join_fanout(staged_df).select("gender", "joined_rows", "joined_amount"),
        expected,
    )


def test_running_spend_accumulates_across_partitions_with_tied_timestamps(
    spark, as_on_a_cluster
):
    later_rows = [
        {"transaction_date": builders.DAY + timedelta(days)} for days in (29, 30)
    ]
    actual = running.compute_running_spend(
        builders.staged(spark, *[{}] * 400, *later_rows)
    )
    expected_tied = [
        (i, "C1", i + 1, 25.0 * (i + 1), 0 if i else None, 400) for i in range(400)
    ]
    expected_later = [
        (400, "C1", 401, 10025.0, 29, 401),
        (401, "C1", 402, 10050.0, 1, 2),
    ]
    assert_rows(actual, expected_tied + expected_later)


def test_tied_values_get_equal_rfm_scores(spark):
    totals = {"A": 1, "B": 1, "C": 1, "D": 2, "E": 3}
    txn_rows = [
        row
        for customer_id, total in totals.items()
        for row in make_transactions(customer_id, total)
    ]
    scores_df = rfm.compute_rfm_scores(builders.transactions(spark, *txn_rows))
    expected = [("A", 1, 1), ("B", 1, 1), ("C", 1, 1), ("D", 1, 4), ("E", 1, 5)]
    assert_rows(
        scores_df.select("customer_id", "frequency_score", "monetary_score"), expected
    )


def test_frequency_transitions_include_years_without_transactions(spark):
    txn_rows = [{"transaction_date": date(year, 1, 1)} for year in (2020, 2023)]
    star = builders.star(spark, [{}, {}, {"customer_id": "IDLE"}], txn_rows)
    inactive, low = "No Transactions", "Low Frequency"
    assert_rows(
        retention.count_frequency_transitions(star),
        [
            *[(2021, low, inactive, 1), (2021, inactive, inactive, 1)],
            (2022, inactive, inactive, 2),
            *[(2023, inactive, low, 1), (2023, inactive, inactive, 1)],
        ],
    )


def test_report_pack_rerun_replaces_previous_output(spark, tmp_path):
    star = builders.star(spark, [{}], [{}, {}])
    target = ParquetFolder(spark, str(tmp_path))
    first_run = collect_rows(pack.run_report_pack(star, target))
    assert {folder.name for folder in tmp_path.iterdir()} == {
        *STANDARD_REPORTS,
        "time_table",
    }
    assert_rows(pack.run_report_pack(star, target), first_run)
    folders = {folder.name for folder in tmp_path.iterdir()}
    assert folders == {*STANDARD_REPORTS, "time_table", "_replaced"}


def test_report_pack_matches_standalone_sql_reports(spark, odd_dir, tmp_path):
    star = read_star(spark, odd_dir)
    target = ParquetFolder(spark, str(tmp_path))
    pack.run_report_pack(star, target)
    for name in STANDARD_REPORTS:
        assert_matches_sql(target.read(name), load_sql(f"reports/{name}"), odd_dir)
    assert_rows(target.read("time_table"), collect_rows(star.dates))


def test_report_pack_validates_schemas_before_writing(spark, tmp_path):
    star = builders.star(spark, [{}], [{}])
    target = ParquetFolder(spark, str(tmp_path))
    invalid_df = star.transactions.drop("transaction_time").withColumn(
        "amount", lit("25")
    )
    with pytest.raises(
        SchemaValidationError, match="transaction_time .* absent; amount .* string"
    ):
        pack.run_report_pack(replace(star, transactions=invalid_df), target)
    assert not list(tmp_path.iterdir())
