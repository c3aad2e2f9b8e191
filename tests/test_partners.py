"""Tests for ingesting partner files with per-file headers and date formats. All data is synthetic."""

from datetime import date

import pytest

from bankmart import schema
from bankmart.cli import main
from bankmart.plans.cleaning import CleaningCounts
from bankmart.plans.partners import QUARANTINE_TABLE, load_partner_folder
from bankmart.sources.partners import FILE_REPORT_TABLE, read_partner_folder
from bankmart.sources.targets import ParquetFolder
from bankmart.star import Star
from tests.comparison import assert_rows

HEADER = ",".join(schema.FEED_HEADER)
REVERSED_HEADER = (
    '\ufeff"Remark, if any",' + ",".join(reversed(schema.FEED_HEADER)).upper()
)
FILES = {
    "a/day_first.csv": [
        HEADER + ",CustGender",
        "T1,C1,26/11/87,F,PUNE,500,2/8/23 14:32,90000,25,ignored",
        "T2,C1,26/11/87,F,PUNE,500,2/8/23 24:00,90000,25,",
        "",
        "T3,C1,cut short",
    ],
    "b/month_first.csv": [
        REVERSED_HEADER,
        ',25.0,90000,08/02/2023,500,"PUNE",F,11/26/87,C1,T1',
        '"x",30,90000,2023-08-03T09:00:00,500,"A ""B"", C",F,1/2/90,C2,T4',
    ],
    "b/renamed.csv": [
        HEADER.replace("CustGender", "Sex"),
        "T5,C3,1/2/90,F,PUNE,500,2/8/23,0,25",
    ],
}


@pytest.fixture
def inbox(tmp_path):
    for name, lines in FILES.items():
        (tmp_path / "inbox" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "inbox" / name).write_text("\n".join(lines))
    return str(tmp_path / "inbox")


@pytest.fixture
def target(spark, tmp_path):
    return ParquetFolder(spark, str(tmp_path / "star"))


def select_with_file_name(df, *columns):
    return df.selectExpr("substring_index(file_path, '/', -1)", *columns)


def test_reads_each_file_using_its_own_header(spark, inbox, target):
    records_df = read_partner_folder(spark, inbox, target)
    assert_rows(
        records_df.select("line_no", "transaction_id", "gender", "location", "amount"),
        [
            (2, "T1", "F", "PUNE", "25"),
            (3, "T2", "F", "PUNE", "25"),
            (2, "T1", "F", "PUNE", "25.0"),
            (3, "T4", "F", 'A "B", C', "30"),
        ],
    )
    assert_rows(
        select_with_file_name(
            target.read(FILE_REPORT_TABLE), "lacking", "malformed_lines"
        ),
        [
            ("day_first.csv", None, 1),
            ("month_first.csv", None, 0),
            ("renamed.csv", "CustGender", None),
        ],
    )


def test_stop_on_refusal_raises_on_missing_column(spark, inbox, target):
    with pytest.raises(
        schema.SchemaValidationError, match="renamed.csv lacks CustGender"
    ):
        read_partner_folder(spark, inbox, target, stop_on_refusal=True)


def test_deduplicates_differently_formatted_transactions(spark, inbox, target):
    result = load_partner_folder(spark, inbox, target)
    assert result.tally == CleaningCounts(
        {"malformed": 1, "bad_transaction_date": 1}, copies=1, valid=2
    )
    assert_rows(
        result.rows.select("transaction_id", *schema.DATE_COLUMNS),
        [
            ("T1", date(1987, 11, 26), date(2023, 8, 2)),
            ("T4", date(1990, 1, 2), date(2023, 8, 3)),
        ],
    )
    assert_rows(
        select_with_file_name(target.read(QUARANTINE_TABLE), "line_no", "reason"),
        [
            ("day_first.csv", 3, "bad_transaction_date"),
            ("day_first.csv", 5, "malformed"),
        ],
    )
    assert_rows(
        select_with_file_name(
            target.read(FILE_REPORT_TABLE), "coalesce(date_order, lacking)"
        ),
        [
            ("day_first.csv", "day_first"),
            ("month_first.csv", "month_first"),
            ("renamed.csv", "CustGender"),
        ],
    )


def test_cli_loads_star_schema_from_partner_files(spark, inbox, target):
    main(["load", "partners", inbox, target.folder])
    assert [table.count() for table in Star.read(target).tables().values()] == [2, 2, 2]
