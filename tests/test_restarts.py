"""Tests for idempotency and failure recovery of incremental jobs."""

import re
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from bankmart import schema
from bankmart.maintenance import erasure, totals, transactions
from bankmart.maintenance.refresh import init_star, refresh_star
from bankmart.maintenance.upsert import with_delivery_action
from bankmart.plans import resumable
from bankmart.quality.star_audits import require_key_integrity
from bankmart.sources.tables import CSV_LINES, read_table
from bankmart.sources.versioned import VersionedTables
from bankmart.sqltext import load_sql
from bankmart.star import (
    CUSTOMER_TABLE,
    HISTORY_TABLE,
    TIME_TABLE,
    TRANSACTION_TABLE,
    Star,
)
from tests import builders
from tests.builders import staged
from tests.comparison import (
    assert_matches_sql,
    assert_rows,
    get_input_files,
    get_plan,
    collect_rows,
)
from tests.faults import fail_before_commit

WINTER = date(2023, 1, 5)
SPRING = date(2023, 4, 5)
AUTUMN = date(2023, 10, 5)


def collect_tables(store, *tables):
    return {
        table: sorted(collect_rows(store.read(table)), key=repr) for table in tables
    }


@pytest.mark.parametrize("commits", range(5))
def test_interrupted_load_preserves_previous_star_and_resumes(spark, store, commits):
    tables = (HISTORY_TABLE, CUSTOMER_TABLE, TRANSACTION_TABLE, TIME_TABLE)
    resumable.resumable_star_load(
        staged(spark, {"customer_id": "OLD"}), store, "monday"
    )
    before = collect_tables(store, *tables)

    staged_df = staged(spark, {"amount": 1.0}, {"amount": 2.0}, {"customer_id": None})
    with fail_before_commit(after=commits):
        resumable.resumable_star_load(staged_df, store, "tuesday")
    assert collect_tables(store, *tables) == before

    for _ in range(2):
        reopened = VersionedTables(spark, store.folder)
        assert resumable.resumable_star_load(staged_df, reopened, "tuesday")
    star_totals = [
        ("customers", 1, 500.0),
        ("transactions", 1, 2.0),
        ("dates", 1, None),
    ]
    assert_rows(resumable.control_totals(store), [("history", 3, 28.0), *star_totals])


def test_restart_skips_committed_tables(spark, store, tmp_path):
    assert not resumable.resumable_star_load(
        staged(spark, {}), store, "load", max_tables=2
    )
    assert resumable.resumable_star_load(staged(spark, {}), store, "load", max_tables=2)
    assert len(list((tmp_path / "store" / "data").iterdir())) == 4


def test_files_load_exactly_once_despite_failure_before_commit(spark, store, odd_dir):
    lines_df = read_table(spark, odd_dir, CSV_LINES)
    initial_count = resumable.load_new_files(lines_df, store, datetime(2024, 1, 1))
    with fail_before_commit():
        resumable.load_new_files(lines_df, store)
    retry_count = resumable.load_new_files(lines_df, store)
    assert (
        initial_count and retry_count and resumable.load_new_files(lines_df, store) == 0
    )
    loaded_df = resumable.loaded_files(store)
    assert_matches_sql(loaded_df, load_sql("plans/load_new_files_once"), odd_dir)


def test_merge_rewrites_only_affected_partitions(spark, store):
    existing_rows = [
        {"transaction_id": "T1", "transaction_date": WINTER},
        *[{"transaction_id": "T2", "transaction_date": WINTER + timedelta(1)}] * 2,
    ]
    transactions.init_transactions(store, builders.transactions(spark, *existing_rows))
    unaffected_files = get_input_files(
        store.read(TRANSACTION_TABLE).filter("transaction_id = 'T1'")
    )

    correction = {"transaction_id": "T2", "transaction_date": AUTUMN}
    transactions.merge_delivery(
        store, staged(spark, correction, {"transaction_id": None}), "first"
    )
    merged_df = with_delivery_action("first", store.read(TRANSACTION_TABLE))
    assert_rows(
        merged_df.select("transaction_id", "transaction_date", "action"),
        [("T1", WINTER, "kept"), ("T2", AUTUMN, "updated")],
    )
    assert unaffected_files and unaffected_files < get_input_files(merged_df)
    assert_rows(
        store.read(transactions.UNIDENTIFIED_TABLE).select("arrival_id"), [(1,)]
    )


def test_merge_scans_all_existing_ids_once(spark, store, monkeypatch):
    existing_rows = [
        {"transaction_id": "T1", "transaction_date": WINTER},
        {"transaction_id": "T2"},
    ]
    transactions.init_transactions(store, builders.transactions(spark, *existing_rows))
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(get_plan(writer._df, "formatted"))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    transactions.merge_delivery(store, staged(spark, {"amount": 7.0}), "correction")
    scan_pattern = rf"(?s){TRANSACTION_TABLE}_\w+\](.*?ReadSchema: \S+)"
    full_scan, pruned_scan = re.findall(scan_pattern, "".join(plans))
    assert full_scan.endswith("struct<transaction_id:string>")
    assert re.search(f"PartitionFilters: .*{WINTER}", pruned_scan)


def test_new_transactions_are_appended_and_can_be_updated_later(spark, store):
    transactions.init_transactions(store, builders.transactions(spark, {}))
    initial_files = store.read(TRANSACTION_TABLE).inputFiles()
    transactions.merge_delivery(store, staged(spark, {"transaction_id": "T2"}), "new")
    assert set(initial_files) < set(store.read(TRANSACTION_TABLE).inputFiles())

    correction_df = staged(spark, {"transaction_id": "T2", "amount": 7.0})
    transactions.merge_delivery(store, correction_df, "correction")
    merged_df = with_delivery_action("correction", store.read(TRANSACTION_TABLE))
    expected = [("T1", 25.0, "kept"), ("T2", 7.0, "updated")]
    assert_rows(merged_df.select("transaction_id", "amount", "action"), expected)


@pytest.mark.parametrize("commits", range(3))
def test_refresh_preserves_key_integrity_on_failure_and_is_idempotent(
    spark, store, commits
):
    init_star(store, builders.star(spark, [{}], [{}]))
    new_customer_row = {
        "transaction_id": "T2",
        "customer_id": "C2",
        "transaction_date": AUTUMN,
    }
    delivery_df = staged(spark, {"location": "AGRA", "amount": 30.0}, new_customer_row)
    with fail_before_commit(after=commits):
        refresh_star(store, delivery_df, "first")
    require_key_integrity(Star.read(store))

    for name in ("first", "the same records again"):
        refresh_star(store, delivery_df, name)
        star = Star.read(store)
        locations_df = star.customers.select("customer_id", "location")
        assert_rows(locations_df, [("C1", "AGRA"), ("C2", "PUNE")])
        assert_rows(
            star.transactions.select("transaction_id", "amount"),
            [("T1", 30), ("T2", 25)],
        )
        assert_rows(
            star.dates.select("date", "added"), [(builders.DAY, False), (AUTUMN, True)]
        )


def test_refresh_creates_customers_for_incomplete_records(spark, store):
    def read_customers():
        return store.read(CUSTOMER_TABLE).select("customer_id", "age", "location")

    init_star(store, builders.star(spark, [{}], [{}]))
    invalid_dob_row = {
        "transaction_id": "T2",
        "customer_id": "C2",
        "customer_dob": date(1800, 1, 1),
    }
    refresh_star(
        store,
        staged(spark, invalid_dob_row, {"transaction_id": "T3", "location": None}),
        "first",
    )
    require_key_integrity(Star.read(store))
    assert_rows(read_customers(), [("C1", 36, "PUNE"), ("C2", None, "PUNE")])

    complete_row = {
        "transaction_id": "T0",
        "customer_id": "C2",
        "transaction_date": WINTER,
    }
    refresh_star(store, staged(spark, complete_row), "second")
    assert_rows(read_customers(), [("C1", 36, "PUNE"), ("C2", 36, "PUNE")])


def test_late_arriving_record_does_not_overwrite_newer_data(spark, store):
    init_star(store, builders.star(spark, [{}], [{}]))
    updates = [
        (WINTER, "OLD", "PUNE"),
        (AUTUMN, "AGRA", "AGRA"),
        (date(2023, 9, 1), "LATE", "AGRA"),
    ]
    for day, location, expected_location in updates:
        record = {
            "transaction_id": location,
            "transaction_date": day,
            "location": location,
        }
        refresh_star(store, staged(spark, record), location)
        assert_rows(
            store.read(CUSTOMER_TABLE).select("location"), [(expected_location,)]
        )


@pytest.fixture
def store_with_dormant_customers(spark, store):
    txns = [*[("GONE", WINTER)] * 2, ("STRAY", SPRING), ("C1", WINTER), ("C1", AUTUMN)]
    star = builders.star(
        spark,
        [
            {"customer_id": customer_id}
            for customer_id in ("GONE", "GONE", "C1", "C1", "NEVER")
        ],
        [
            {"customer_id": customer_id, "transaction_date": day}
            for customer_id, day in txns
        ],
    )
    init_star(store, star)
    return store


def read_stored_customer_ids(folder):
    files = map(pq.ParquetFile, Path(folder).rglob("*.parquet"))
    return {
        row.get("customer_id") for file in files for row in file.read().to_pylist()
    } - {None}


def test_erasure_is_atomic_and_physically_deletes_data(store_with_dormant_customers):
    store = store_with_dormant_customers
    before = collect_rows(erasure.summarize_customer_data(store))
    with fail_before_commit():
        erasure.erase_dormant(store, AUTUMN)
    assert_rows(erasure.summarize_customer_data(store), before)

    for customer_count, txn_count in ((2, 3), (0, 0)):
        removed_counts = {CUSTOMER_TABLE: customer_count, TRANSACTION_TABLE: txn_count}
        assert erasure.erase_dormant(store, AUTUMN) == erasure.ErasureResult(
            removed_counts, []
        )
        assert_rows(
            erasure.summarize_customer_data(store),
            [("C1", 2, 2, 50.0), ("NEVER", 1, 0, None)],
        )
        assert read_stored_customer_ids(store.folder) == {"C1", "NEVER"}


def test_erasure_reports_files_from_other_runs_without_deleting_them(
    spark, store_with_dormant_customers
):
    reopened = VersionedTables(spark, store_with_dormant_customers.folder)
    folders = erasure.erase_dormant(reopened, AUTUMN).folders_to_remove
    remaining_ids = sorted(
        sorted(read_stored_customer_ids(folder)) for folder in folders
    )
    assert remaining_ids == [["C1", "GONE"], ["C1", "GONE", "NEVER"], ["STRAY"]]


def test_quarter_totals_keep_precision_after_correcting_extreme_amount(spark, store):
    history_df = builders.transactions(
        spark, {"amount": 1e28}, {"transaction_id": "T2"}
    )
    totals.init_quarter_totals(store, history_df)
    assert_rows(totals.quarter_totals(store).select("total_amount"), [(1e28,)])
    totals.apply_delivery(
        store, history_df, staged(spark, {"amount": 0.01}), "correction"
    )
    assert_rows(totals.quarter_totals(store).select("total_amount"), [(25.01,)])


def test_init_star_does_not_overwrite_applied_deliveries(spark, store):
    init_star(store, builders.star(spark, [{}], [{}]))
    refresh_star(store, staged(spark, {"amount": 30.0}), "first")
    init_star(store, builders.star(spark, [{}], [{}]))
    assert_rows(store.read(TRANSACTION_TABLE).select("amount"), [(30.0,)])


@pytest.mark.parametrize("order", [("early", "late"), ("late", "early", "late")])
def test_quarter_totals_are_independent_of_delivery_order(spark, store, order):
    history_df = builders.transactions(
        spark,
        *[{"transaction_id": "T1", "transaction_date": WINTER}] * 2,
        {"transaction_id": "T2", "transaction_date": SPRING, "amount": 0.01},
    )
    early_update = {"transaction_date": SPRING, "amount": 1e15}
    late_update = {
        "transaction_date": AUTUMN,
        "amount": None,
        "arrived_at": datetime(2024, 1, 1),
    }
    deliveries = {
        "early": staged(spark, early_update),
        "late": staged(spark, late_update),
    }

    totals.init_quarter_totals(store, history_df.select(*schema.TRANSACTIONS))
    for i, name in enumerate(order):
        totals.apply_delivery(store, history_df, deliveries[name], f"delivery {i}")
    assert_rows(
        totals.quarter_totals(store),
        [(2023, 2, 1, 0.01, 0.01), (2023, 4, 1, None, None)],
    )
