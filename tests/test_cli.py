"""End-to-end CLI tests, from CSV ingestion to refreshed reports. All records are synthetic."""

import pytest

from bankmart.catalogue import discover_queries
from bankmart.cli import main
from bankmart.sources.deliveries import HEADER_LINE
from bankmart.sources.feed import write_feed
from bankmart.sources.targets import CsvFolder, ParquetFolder, replace_tables
from bankmart.sources.versioned import VersionedTables
from bankmart.star import TRANSACTION_TABLE
from bankmart.streaming.records import ALERT_TABLE
from tests import builders
from tests.builders import feed, staged
from tests.comparison import assert_rows


def run(*args):
    main([str(arg) for arg in args])


def test_load_refresh_audit_stream_and_report(spark, tmp_path, capsys):
    csv_dir, star_dir, inbox_dir, store_dir, alerts_dir, reports_dir = (
        tmp_path / name
        for name in ("csv", "star", "inbox", "store", "alerts", "reports")
    )
    write_feed(feed(spark, {}, {"transaction_id": "T2"}), str(csv_dir))
    staged(spark, {"transaction_id": "T2", "amount": 75.0}).write.parquet(
        str(inbox_dir)
    )

    run("load", "conformed", csv_dir, star_dir)
    run("open-store", star_dir, store_dir)
    run("refresh", store_dir, inbox_dir, "monday")
    run("audit", f"store:{store_dir}")
    assert "unknown_customer" in capsys.readouterr().out

    run("stream", "alerts", inbox_dir, alerts_dir, "--star", star_dir)
    assert_rows(
        spark.read.parquet(f"{alerts_dir}/{ALERT_TABLE}").select("amount"), [(75.0,)]
    )
    run("compact", store_dir, TRANSACTION_TABLE)

    run("report", f"store:{store_dir}", reports_dir)
    assert_rows(
        spark.read.parquet(f"{reports_dir}/report_age_groups"),
        [("Adult", 2, 50.0, 100.0, 1)],
    )

    run("erase", store_dir, "2024-01-01")
    assert f"{store_dir}/data/" in capsys.readouterr().out
    assert VersionedTables(spark, str(store_dir)).read(TRANSACTION_TABLE).isEmpty()


def test_imports_csv_files_into_queryable_data_folder(spark, tmp_path):
    csv_dir = tmp_path / "csv"
    data_dir = tmp_path / "data"
    write_feed(feed(spark, {}, {}).coalesce(1), str(csv_dir))
    run("import", "records", csv_dir, data_dir)
    run("import", "lines", csv_dir, data_dir)
    run("load", "deliveries", csv_dir, f"data:{data_dir}")

    expected_metrics = {
        "profile_duplicates": ("duplicate_rows", 1),
        "validate_csv_files": ("good_lines", 2),
        "customer_activity": ("total_amount", 25.0),
    }
    for name, (column, expected) in expected_metrics.items():
        assert_rows(
            discover_queries()[name](spark, str(data_dir)).select(column), [(expected,)]
        )

    run("publish", f"data:{data_dir}", f"csv:{tmp_path}/export")
    exported_df = CsvFolder(spark, f"{tmp_path}/export").read(TRANSACTION_TABLE)
    assert_rows(exported_df, [("T1", "2023-08-13", "90000", "25.0", "C1")])


def test_missing_star_schema_column_exits_with_clear_error(spark, tmp_path):
    tables = builders.star(spark, [{}], [{}]).tables()
    tables[TRANSACTION_TABLE] = tables[TRANSACTION_TABLE].drop("amount")
    replace_tables([ParquetFolder(spark, str(tmp_path))], tables)
    with pytest.raises(
        SystemExit, match="fact_transaction: amount should be double but is absent"
    ):
        run("audit", tmp_path)


def test_query_writes_full_result(spark, odd_dir, tmp_path):
    run("query", "derive_customer_age", odd_dir, "--output", tmp_path / "ages")
    expected = discover_queries()["derive_customer_age"](spark, odd_dir).collect()
    assert_rows(spark.read.parquet(str(tmp_path / "ages")), expected)


def test_lists_every_query_with_description(capsys):
    run("list")
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == discover_queries().keys()


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        ("load lenient in out", "--export"),
        ("load deliveries in out --stop-on-unreadable", "never stops"),
        ("load deliveries in out --separator ;", "commas"),
        ("audit csv:out", "no types"),
        ("stream alerts in out", "needs --star"),
        ("query nonsense in", "invalid choice"),
    ],
)
def test_invalid_arguments_exit_with_error_message(capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        run(*arguments.split())
    assert complaint in capsys.readouterr().err
