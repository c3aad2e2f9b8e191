"""Tests for cleaning profiles and the output of each load. Invalid values are synthetic."""

from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException

from bankmart import schema
from bankmart.plans import cleaning, diagnostics, loads
from bankmart.plans.profiles import BASIC, CONFORMED, PROFILES, STRICT
from bankmart.plans.queries import DEFAULT_CLEANING_STEPS
from bankmart.plans.steps import PipelineStep
from bankmart.quality import profiling
from bankmart.quality.star_audits import StarIntegrityError, require_key_integrity
from bankmart.reports.spending import age_groups
from bankmart.sources.deliveries import HEADER_LINE, write_delivery_files
from bankmart.sources.feed import nullify_missing_tokens, read_feed, write_feed
from bankmart.sources.tables import RAW_TRANSACTIONS, read_table
from bankmart.sources.targets import CatalogDatabase, CsvFolder, ParquetFolder
from bankmart.star import HISTORY_TABLE, Star, time_table
from bankmart.workspace import written
from tests import builders
from tests.builders import feed
from tests.comparison import assert_rows, collect_rows

OCTOBER_21 = date(2016, 10, 21)
REPAIRED_DOB_ROW = (date(1957, 11, 26), OCTOBER_21, 59)
AGE_100_ROW = (date(1916, 10, 21), OCTOBER_21, 100)

# Raw birth and transaction dates, mapped to the expected strict, basic and lenient results.
DATE_CASES = {
    ("10/1/94", "2/8/16"): [
        (date(1994, 10, 1), date(2016, 8, 2), 22),
        (date(1994, 10, 1), date(2016, 2, 8), 22),
        (date(1994, 1, 10), date(2016, 8, 2), 22),
    ],
    ("26/11/57", "21/10/16"): [REPAIRED_DOB_ROW] * 3,
    ("26/11/57", "10/21/16"): [None, REPAIRED_DOB_ROW, REPAIRED_DOB_ROW],
    ("26/11/57", "21/10/2016"): [None, REPAIRED_DOB_ROW, REPAIRED_DOB_ROW],
    ("21/10/16", "21/10/16"): [AGE_100_ROW, AGE_100_ROW, None],
    ("31/12/98", "21/10/16"): [(date(1998, 12, 31), OCTOBER_21, 18)] * 3,
    ("29/2/00", "21/10/99"): [(date(1900, 2, 28), date(1999, 10, 21), 99)] * 3,
    ("13/1/99", "21/10/16"): [None] * 3,
    ("13/1/1915", "21/10/16"): [None] * 3,
    ("1/1/1800", "21/10/16"): [None] * 3,
    ("26/11/57", "31/2/16"): [None] * 3,
    ("abc", "21/10/16"): [None] * 3,
    ("nan", "21/10/16"): [None] * 3,
}

# Three transactions for one customer, one of them duplicated, plus a row that every load rejects.
TRANSACTION_ROWS = (
    {"transaction_id": "T1", "amount": "10"},
    {"transaction_id": "T1", "amount": "10"},
    {"transaction_id": "T2", "amount": "20", "transaction_date": "14/8/23"},
    {"transaction_id": "T3", "amount": "30", "transaction_date": "14/8/23"},
    {"transaction_id": "T4", "location": None},
)

# Distinct, valid transactions for ten customers.
BULK_TRANSACTION_ROWS = [
    {"transaction_id": f"T{i}", "customer_id": f"C{i % 10}"} for i in range(100)
]

# Synthetic edge cases: differently formatted duplicates, a reused ID and duplicate invalid rows.
EDGE_CASE_TRANSACTION_ROWS = (
    *[{}, {"amount": "25.0"}, {"amount": "26"}, {"transaction_time": "090000"}] * 2,
    *({"transaction_date": "13/08/23", "amount": amount} for amount in ("25", "025")),
    *(
        {"transaction_id": "T2", "customer_dob": dob}
        for dob in ("26/11/57", "26/11/1957")
    ),
    *({"transaction_id": "T3", "amount": zero} for zero in ("0", "-0")),
    {"transaction_id": "T4", "account_balance": "-0.00", "gender": "U"},
    *(
        {"transaction_id": "T5", "amount": amount}
        for amount in ("abc", "abd", "abd", "nan", None)
    ),
    {"transaction_id": "T6", "customer_dob": "1/1/2200", "transaction_date": "20/9/23"},
    *[{"customer_id": None}, {"location": ""}, dict.fromkeys(schema.FEED_COLUMNS)] * 3,
)


@pytest.fixture
def target(spark, tmp_path):
    return ParquetFolder(spark, str(tmp_path / "star"))


@pytest.fixture
def csv_of(spark, tmp_path):
    def write_csv(*rows):
        write_feed(feed(spark, *rows), str(tmp_path / "feed"))
        return str(tmp_path / "feed")

    return write_csv


@pytest.mark.parametrize(
    ("place", "name"), list(enumerate(["strict", "basic", "lenient"]))
)
def test_parses_dates_according_to_profile(spark, place, name):
    rows = [
        {"transaction_id": f"T{i}", "customer_dob": dob, "transaction_date": day}
        for i, (dob, day) in enumerate(DATE_CASES)
    ]
    validated_df = cleaning.validate_rows(feed(spark, *rows), PROFILES[name])
    valid_df = validated_df.filter("reason IS NULL").select(
        cleaning.cleaned_columns(PROFILES[name])
    )
    outcomes = [outcome[place] for outcome in DATE_CASES.values()]
    expected = [(f"T{i}", *outcome) for i, outcome in enumerate(outcomes) if outcome]
    assert_rows(
        valid_df.select("transaction_id", *schema.DATE_COLUMNS, "age"), expected
    )


@pytest.mark.parametrize(
    ("name", "kept"), [("basic", 2), ("lenient", 3), ("conformed", 1)]
)
def test_deduplicates_according_to_profile(spark, name, kept):
    format_variants = (
        {},
        {"amount": "25.0"},
        {"amount": "025"},
        {"transaction_date": "13/08/23"},
    )
    assert cleaning.clean(feed(spark, *format_variants), PROFILES[name]).count() == kept


def test_latest_record_is_selected_by_numeric_time(spark):
    raw_df = feed(spark, {"transaction_time": "90000"}, {"transaction_time": "143207"})
    assert_rows(cleaning.clean(raw_df, STRICT).select("transaction_time"), [(143207,)])


def test_only_conformed_profile_reports_correct_totals(spark):
    reports_df = diagnostics.compare_reports(
        feed(spark, *TRANSACTION_ROWS), PROFILES, age_groups
    )
    totals = {"strict": 30.0, "basic": 180.0, "lenient": 180.0, "conformed": 60.0}
    assert_rows(reports_df.select("profile", "total_amount"), totals.items())


def test_multi_profile_validation_matches_individual_runs(spark, as_on_a_cluster):
    groups = [
        ({}, {}),
        ({"amount": "25.0"}, {"amount": "025"}, {"amount": "26"}),
        ({"amount": "0"}, {"amount": "-0"}),
        ({"amount": "abc"}, {"amount": "abd"}, {"amount": "nan"}, {"amount": None}),
        ({}, {"transaction_time": "090000"}, {"account_balance": "500.00"}),
        ({}, {"transaction_date": "13/08/23"}, {"transaction_date": "8/13/2023"}),
        (
            {"customer_dob": "26/11/57"},
            {"customer_dob": "26/11/1957"},
            {"customer_dob": "abc"},
        ),
        ({}, {"gender": "T"}, {"location": "pune"}, {"customer_id": None}),
    ]
    keys = (
        {"transaction_id": f"T{i}", "customer_id": f"C{i}"} for i in range(len(groups))
    )
    raw_df = feed(
        spark,
        *(key | overrides for key, group in zip(keys, groups) for overrides in group),
    )
    for name, validated_df in cleaning.validate_per_profile(raw_df, PROFILES).items():
        expected = collect_rows(cleaning.clean(raw_df, PROFILES[name]))
        assert_rows(cleaning.get_cleaned_rows(validated_df, PROFILES[name]), expected)


@pytest.mark.parametrize(
    "records",
    [EDGE_CASE_TRANSACTION_ROWS, EDGE_CASE_TRANSACTION_ROWS[-9:], ()],
    ids=["odd", "none valid", "empty"],
)
def test_splitting_validated_feed_preserves_rows(spark, records):
    raw_df = feed(spark, *records)
    for name, validated_df in cleaning.validate_per_profile(
        raw_df, PROFILES, split=True
    ).items():
        assert_rows(validated_df.select(*raw_df.columns), set(collect_rows(raw_df)))
        expected = collect_rows(cleaning.clean(raw_df, PROFILES[name]))
        assert_rows(cleaning.get_cleaned_rows(validated_df, PROFILES[name]), expected)


def test_compare_profiles_scans_only_valid_rows_once_per_profile(spark, rows_read_by):
    invalid_rows = [row | {"location": None} for row in BULK_TRANSACTION_ROWS[:7]]
    raw_df = written(feed(spark, *BULK_TRANSACTION_ROWS, *invalid_rows))
    profiles = {name: PROFILES[name] for name in ("basic", "lenient")}
    rows_read = rows_read_by(
        lambda: diagnostics.compare_profiles(raw_df, profiles).collect()
    )
    assert rows_read == raw_df.count() + len(profiles) * len(BULK_TRANSACTION_ROWS)


def test_compare_reports_materializes_feed_once_for_all_profiles(spark, monkeypatch):
    materialized_dfs = []

    def written_spy(df):
        materialized_dfs.append(table := written(df))
        return table

    for module in (cleaning, diagnostics):
        monkeypatch.setattr(module, "written", written_spy)
    transactions = [{"transaction_id": f"T{i}"} for i in range(20)]
    reports_df = diagnostics.compare_reports(
        feed(spark, *transactions * 2), PROFILES, age_groups
    )

    expected_counts = {"strict": 1, "basic": 20, "lenient": 20, "conformed": 20}
    assert_rows(
        reports_df.select("profile", "total_transactions"), expected_counts.items()
    )
    assert (
        sum(table.count() for table in materialized_dfs)
        == len(transactions) + expected_counts["strict"]
    )


def test_custom_profile_overrides_age_and_outlier_limits(spark, target):
    limits = {
        "min_age": 16,
        "max_age": 40,
        "outlier_columns": ("amount",),
        "outlier_reach": 3,
    }
    young_row = {"customer_dob": "1/1/07"}
    too_old_row = {"customer_dob": "1/1/82"}
    inliers = [1, 2, 3, 4, 5, 6, 7, 19]
    raw_df = feed(
        spark, too_old_row, *(young_row | {"amount": str(n)} for n in [*inliers, 20])
    )
    result = loads.load_star(raw_df, replace(CONFORMED, **limits), target)
    assert result.tally == cleaning.CleaningCounts({"too_old": 1}, copies=0, valid=9)
    assert_rows(Star.read(target).transactions.select("amount"), zip(inliers))


@pytest.mark.parametrize(
    ("load", "column"),
    [
        (loads.strict_load, "amount"),
        (loads.strict_load, "customer_dob"),
        (loads.basic_load, "transaction_date"),
    ],
)
def test_stop_on_unreadable_raises_before_writing(
    spark, csv_of, target, tmp_path, load, column
):
    path = csv_of({}, {column: "nan"}, {column: "junk"})
    with pytest.raises(PySparkException, match=f"unreadable {column}: 'junk'"):
        load(spark, path, target, stop_on_unreadable=True)
    assert not (tmp_path / "star").exists()


def test_basic_load_writes_star_schema_and_profiling_tables(spark, csv_of, target):
    loads.basic_load(spark, csv_of(*TRANSACTION_ROWS), target)
    assert [df.count() for df in Star.read(target).tables().values()] == [3, 3, 2]
    assert_rows(
        target.read("duplicate_profile"),
        [("raw", 5, 4, 1, 2, 1), ("cleaned", 3, 3, 0, 1, 0)],
    )
    assert_rows(
        target.read("column_profile").filter("nulls > 0 OR column_name = 'age'"),
        [
            ("raw", "location", 5, "string", 4, 1),
            ("cleaned", "age", 10, "bigint", 3, 0),
        ],
    )
    assert_rows(
        target.read("text_profile")
        .filter("column_name = 'transaction_date'")
        .drop("column_name"),
        [("raw", 5, 2, "13/8/23", 3), ("cleaned", 3, 2, "2023-08-14", 2)],
    )
    assert_rows(target.read("negative_ages"), [])
    assert_rows(target.read("amount_by_age"), [(36, 3, 20.0)])


@pytest.mark.parametrize(
    ("records", "raw", "cleaned"),
    [
        ([], (0, 0, 0, 0, 0), (0, 0, 0, 0, 0)),
        (
            [
                {"transaction_date": day}
                for day in ("13/8/23", "13/08/23", "nan", "nan", "")
            ],
            (5, 3, 2, 3, 1),
            (2, 1, 1, 2, 0),
        ),
    ],
)
def test_basic_load_counts_duplicates_at_each_stage(
    spark, csv_of, target, records, raw, cleaned
):
    loads.basic_load(spark, csv_of(*records), target)
    assert_rows(
        target.read("duplicate_profile"), [("raw", *raw), ("cleaned", *cleaned)]
    )
    date_stats_df = target.read("column_profile").filter(
        "column_name = 'transaction_date'"
    )
    expected = [("raw", cleaned[0], raw[0] - cleaned[0]), ("cleaned", cleaned[0], 0)]
    assert_rows(date_stats_df.select("stage", "non_null", "nulls"), expected)


def test_basic_load_profiles_data_without_redundant_scans(
    spark, csv_of, target, rows_read_by
):
    path = csv_of(*BULK_TRANSACTION_ROWS)
    scans = ("feed", "text_profile", "amount_by_age", "customers", "transactions")
    rows_read = rows_read_by(lambda: loads.basic_load(spark, path, target))
    assert rows_read == len(scans) * len(BULK_TRANSACTION_ROWS)


@pytest.mark.parametrize(
    "records",
    [EDGE_CASE_TRANSACTION_ROWS, EDGE_CASE_TRANSACTION_ROWS[-9:]],
    ids=["odd", "none valid"],
)
def test_basic_load_matches_steps_run_separately(
    spark, csv_of, target, records, as_on_a_cluster
):
    path = csv_of(*records)
    result = loads.basic_load(spark, path, target)

    raw_df = nullify_missing_tokens(read_feed(spark, path))
    reference = cleaning.materialize_valid_rows(
        cleaning.validate_rows(raw_df, BASIC), BASIC
    )
    assert result.tally == reference.tally
    # Compare as strings, since -0.0 equals 0.0 numerically.
    assert sorted(map(repr, collect_rows(result.rows))) == sorted(
        map(repr, collect_rows(reference.rows))
    )
    for name, df in BASIC.star(reference.rows).tables().items():
        assert_rows(target.read(name), collect_rows(df))
    for stage, df in {"raw": raw_df, "cleaned": reference.rows}.items():
        profiles = {
            "column_profile": profiling.column_profile(df),
            "duplicate_profile": profiling.duplicate_profile(df),
            "text_profile": profiling.text_profile(df, schema.TEXT_COLUMNS),
        }
        for name, expected_df in profiles.items():
            stored_df = target.read(name).filter(f"stage = '{stage}'").drop("stage")
            assert_rows(stored_df, collect_rows(expected_df))


@pytest.mark.parametrize(
    ("rows", "sizes"),
    [
        ((*TRANSACTION_ROWS, {"amount": "junk"}), [4, 4, 2]),
        (({"customer_dob": "1/1/20"},), [0, 0, 0]),
    ],
    ids=["junk money stays", "no survivors"],
)
def test_lenient_load_writes_same_typed_tables_to_catalog_and_csv(
    spark, csv_of, tmp_path, rows, sizes
):
    database = CatalogDatabase.fresh(spark, "test")
    export = CsvFolder(spark, str(tmp_path / "out"))
    loads.lenient_load(spark, csv_of(*rows), export.folder, database)
    star = Star.read(database)
    assert [table.count() for table in star.tables().values()] == sizes
    assert {("amount", "string"), ("age", "bigint")} < set(star.transactions.dtypes)
    for name, table in star.tables().items():
        assert export.read(name).columns == table.columns
        assert_rows(export.read(name, table.schema), collect_rows(table))
    star.with_report_types().require_report_columns()


def test_conformed_load_is_idempotent(spark, target):
    loads.conformed_load(feed(spark, *TRANSACTION_ROWS), target)
    first_run = {
        name: collect_rows(df) for name, df in Star.read(target).tables().items()
    }
    loads.conformed_load(feed(spark, *TRANSACTION_ROWS), target)
    for name, rows in first_run.items():
        assert_rows(target.read(name), rows)


def test_counts_malformed_lines_when_no_rows_are_valid(spark, tmp_path, target):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "cut.csv").write_text(f"{HEADER_LINE}\nT1,C1\n\nT2;C2\n")
    result = loads.load_deliveries(spark, str(tmp_path / "in"), target)
    assert result.tally == cleaning.CleaningCounts({"malformed": 2}, copies=0, valid=0)


def test_whitespace_only_lines_count_as_malformed(spark, tmp_path, target):
    lines = [
        HEADER_LINE,
        "   ",
        "",
        "\t",
        "T1,C1",
        "T1,C1,1/2/90,F,PUNE,500,2/8/23,90000,25",
    ]
    rows = [
        ("a.csv", line_no, text, datetime(2024, 1, 1))
        for line_no, text in enumerate(lines, start=1)
    ]
    lines_df = builders.table(spark, rows, **schema.DELIVERED_LINES)
    write_delivery_files(lines_df, str(tmp_path / "in"))
    result = loads.load_deliveries(spark, str(tmp_path / "in"), target)
    assert result.tally == cleaning.CleaningCounts({"malformed": 3}, copies=0, valid=1)


def test_truncates_timestamps_to_dates_only_when_enabled(spark, target):
    raw_dates = [
        "2/8/23 14:32",
        "2023-08-02T14:32:07",
        "2023-08-02",
        "2/8/23 24:00",
        "2023-13-02",
    ]
    raw_df = feed(
        spark,
        *({"transaction_id": text, "transaction_date": text} for text in raw_dates),
    )
    assert loads.load_as_text(raw_df, [target]).rows_loaded == 0
    loaded_df = loads.load_as_text(raw_df, [target], stamped_dates=True).rows
    expected = [(text, datetime(2023, 8, 2)) for text in raw_dates[:3]]
    assert_rows(loaded_df.select("transaction_id", "transaction_date"), expected)


def test_custom_steps_run_first_and_side_outputs_are_written(spark, target):
    rows = [
        {"transaction_id": f"T{i}", "location": town} for i, town in enumerate("BAB")
    ]
    raw_df = feed(spark, *rows, *[rows[1]] * 3, {"gender": "U"}, {"amount": "nan"})
    result = loads.load_as_text(raw_df, [target], DEFAULT_CLEANING_STEPS)
    assert_rows(result.rows.select("location"), "BBB")
    assert_rows(
        target.read("set_aside").select("gender", "amount"), [("U", "25"), ("F", "nan")]
    )


def test_hot_key_detection_and_date_dimension_need_no_extra_scans(
    spark, target, rows_read_by, as_on_a_cluster
):
    raw_df = written(feed(spark, *BULK_TRANSACTION_ROWS))
    scans = ("kept", "set_aside", "modes", "join", "customers", "transactions")
    customer_count = 10
    rows_read = rows_read_by(
        lambda: loads.load_as_text(raw_df, [target], DEFAULT_CLEANING_STEPS)
    )
    assert rows_read == len(scans) * len(BULK_TRANSACTION_ROWS) + 2 * customer_count


def test_custom_time_step_receives_full_rows_with_same_dates(spark, target):
    raw_df = feed(spark, *EDGE_CASE_TRANSACTION_ROWS, *TRANSACTION_ROWS)
    loaded_df = loads.load_as_text(raw_df, [target]).rows
    assert_rows(Star.read(target).dates, collect_rows(time_table(loaded_df)))
    loads.load_as_text(raw_df, [target], time_step=lambda tables: tables)
    assert_rows(Star.read(target).dates, collect_rows(loaded_df))


def test_step_dropping_required_column_raises_before_writing(spark, target, tmp_path):
    drop_amount_step = PipelineStep(
        lambda tables: {"short": tables["kept"].drop("amount")}
    )
    with pytest.raises(schema.SchemaValidationError, match="short: amount"):
        loads.load_as_text(
            feed(spark, {}), [target], [DEFAULT_CLEANING_STEPS[0], drop_amount_step]
        )
    assert not (tmp_path / "star").exists()


def test_line_exceeding_csv_parser_limit_does_not_affect_other_lines(spark):
    valid_line = "T1,C1,1/2/90,F,PUNE,500,2/8/23,90000,25"
    lines_df = builders.table(
        spark, zip(["x," * 50_000, valid_line, valid_line]), line_text="string"
    )
    validated_df = cleaning.validate_lines(lines_df.coalesce(1), CONFORMED)
    expected = [("malformed", None), (None, 25.0), (None, 25.0)]
    assert_rows(validated_df.select("reason", "parsed_amount"), expected)


@pytest.mark.parametrize(
    ("customers", "complaint"),
    [
        ([{}, {}], "repeated_customer_id: 1"),
        ([{"customer_id": "C2"}], "unknown_customer: 1"),
    ],
)
def test_integrity_check_rejects_duplicate_and_orphan_keys(spark, customers, complaint):
    with pytest.raises(StarIntegrityError, match=complaint):
        require_key_integrity(builders.star(spark, customers, [{}]))


def test_reconciliation_report_matches_feed_and_star_schema(spark, odd_dir, target):
    raw_df = read_table(spark, odd_dir, RAW_TRANSACTIONS)
    load_counts = loads.conformed_load(raw_df, target).tally
    report_df = diagnostics.build_reconciliation_report(raw_df)
    counts = dict(collect_rows(report_df.select("outcome", "row_count")))
    assert counts == {
        "loaded": load_counts.valid,
        "copy": load_counts.copies,
        **load_counts.rejected,
    }
    assert sum(counts.values()) == raw_df.count()
    total_df = Star.read(target).transactions.selectExpr("sum(amount)")
    assert_rows(
        report_df.filter("outcome = 'loaded'").select("total_amount"),
        collect_rows(total_df),
    )


def test_union_of_rejected_and_accepted_rows_equals_feed(spark, odd_dir, target):
    raw_df = read_table(spark, odd_dir, RAW_TRANSACTIONS)
    diagnostics.quarantine_rejected_rows(raw_df, STRICT, target)
    rejected_df = target.read(diagnostics.REJECTED_TABLE).drop("reason")
    assert_rows(
        rejected_df.unionByName(target.read(diagnostics.ACCEPTED_TABLE)),
        collect_rows(raw_df),
    )
