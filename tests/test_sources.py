"""Tests for CSV readers and output targets. The malformed files and password are synthetic."""

import random
from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error

from bankmart import schema
from bankmart.session import session_settings
from bankmart.sources import deliveries
from bankmart.sources.csv_format import CsvDialect
from bankmart.sources.feed import read_feed, parse_feed, write_feed
from bankmart.sources.queries import (
    MALFORMED_LINES_TABLE,
    export_star_csv,
    validate_csv_files,
)
from bankmart.sources.targets import CatalogDatabase, CsvFolder, ParquetFolder
from tests.builders import feed, staged, table
from tests.comparison import assert_rows, collect_rows
from tests.odd_tables import EDGE_CASE_STRINGS

HEADER = deliveries.HEADER_LINE


def line(location="PUNE"):
    return f"T1,C1,1/2/90,F,{location},500,2/8/23,90000,25"


def write_file(path, *lines, ending="\n"):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(ending.join(lines).encode())


def random_texts(count):
    tokens = [
        '"',
        '"',
        ",",
        "\\",
        " ",
        "a",
        "#",
        "\t",
        "\n",
        "\r",
        "\r\n",
        "\x00",
        "\ufeff",
        "é",
    ]
    tokens += ["\uffff", "\ufffe", "0", "1"]
    rng = random.Random(11)
    return ["".join(rng.choices(tokens, k=rng.randint(1, 5))) for _ in range(count)]


def test_feed_round_trips_arbitrary_text(spark, tmp_path):
    texts = [*EDGE_CASE_STRINGS, *random_texts(3000), None]
    feed_df = feed(
        spark, *({"transaction_id": t, "location": t, "amount": t} for t in texts)
    )
    write_feed(feed_df, str(tmp_path / "feed"))
    assert_rows(read_feed(spark, str(tmp_path)), collect_rows(feed_df))


def test_read_feed_is_recursive_and_accepts_header_and_line_ending_variants(
    spark, tmp_path
):
    write_file(tmp_path / "top.csv", "\ufeff" + HEADER, line('"x ""y"", z"'))
    write_file(
        tmp_path / "a/b/deep.csv", HEADER.lower(), line(""), line("nan"), ending="\r\n"
    )
    actual = read_feed(spark, str(tmp_path)).select("location", "amount")
    assert_rows(actual, [('x "y", z', "25"), (None, "25"), ("nan", "25")])


def test_read_feed_fails_on_unclosed_quote_instead_of_dropping_rows(spark, tmp_path):
    write_file(tmp_path / "cut.csv", HEADER, line('"PUNE'), line(), line())
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED"):
        read_feed(spark, str(tmp_path)).collect()


@pytest.fixture
def small_blocks(spark):
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        yield


@pytest.mark.parametrize(
    "repeats", [1, 200], ids=["within a block", "many blocks long"]
)
@pytest.mark.parametrize(
    ("lead", "ending", "sent", "read"),
    [
        ("", "\r", ['12" ROAD'], ['12" ROAD']),
        ("", "\n", ['12" ROAD'], ['12" ROAD']),
        ("", "\n", ['12" ROAD', '9" LANE'], ['12" ROAD', '9" LANE']),
        ("", "\n", ['"A\rB"'], ["A\rB"]),
        ("", "\r", ['"A\nB"'], ["A\nB"]),
        ("\n", "\n", ['"A\nB"'], ["A\nB"]),
        ("", "\r\n", ['"A\r\nB"'], ["A\nB"]),
    ],
)
def test_parsing_is_independent_of_file_size(
    spark, tmp_path, small_blocks, repeats, lead, ending, sent, read
):
    records = map(line, ["PUNE", *sent, "AGRA"] * repeats)
    write_file(tmp_path / "feed.csv", lead + HEADER, *records, ending=ending)
    actual = read_feed(spark, str(tmp_path)).collect()
    assert sorted(row.location for row in actual) == sorted(
        ["PUNE", *read, "AGRA"] * repeats
    )


@pytest.mark.parametrize("ending", ["\n", "\r", "\r\n"])
def test_single_line_mode_splits_file_into_partitions(
    spark, tmp_path, small_blocks, ending
):
    records = [
        line("{}").replace(",", ";").format(location)
        for location in ("'A;''B'", "12' ROAD")
    ]
    write_file(tmp_path / "large.csv", HEADER, *records * 400, ending=ending)
    actual = read_feed(
        spark, str(tmp_path), CsvDialect(";", "'", one_line_records=True)
    )
    assert actual.rdd.getNumPartitions() > 4
    assert_rows(
        actual.select("location", "amount"), [("A;'B", "25"), ("12' ROAD", "25")] * 400
    )


def test_single_line_mode_fails_on_multiline_record(spark, tmp_path):
    write_file(tmp_path / "feed.csv", HEADER, line('"PU\nNE"'), line())
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED"):
        read_feed(spark, str(tmp_path), CsvDialect(one_line_records=True)).collect()


@pytest.mark.parametrize("one_line_records", [False, True])
def test_header_validation_ignores_case_and_enforces_order(
    spark, tmp_path, one_line_records
):
    dialect = CsvDialect(one_line_records=one_line_records, check_header=True)
    write_file(tmp_path / "good.csv", "\ufeff" + HEADER.lower(), line())
    assert len(read_feed(spark, str(tmp_path), dialect).collect()) == 1
    columns = HEADER.split(",")
    columns[5], columns[8] = columns[8], columns[5]
    write_file(tmp_path / "swapped.csv", ",".join(columns), line())
    with pytest.raises(Exception, match="swapped.csv"):
        read_feed(spark, str(tmp_path), dialect).collect()


def test_line_parser_round_trips_arbitrary_single_line_text(spark):
    texts = [text for text in random_texts(5000) if not {"\n", "\r"} & set(text)]
    unquoted = ["\ufefffirst", *(text for text in texts if not {",", '"'} & set(text))]
    fields = [*unquoted, *('"' + text.replace('"', '""') + '"' for text in texts)]
    lines_df = table(
        spark, [(",".join([field] * 9),) for field in fields], line_text="string"
    )
    assert_rows(deliveries.records(lines_df), [[text] * 9 for text in unquoted + texts])


def test_malformed_lines_do_not_affect_valid_lines(spark, tmp_path):
    malformed = [
        line('"PUNE'),
        line('PU"NE'),
        line('"PU"NE'),
        line("A,B"),
        line()[:9],
        line() + '"',
    ]
    write_file(tmp_path / "a" / "one.csv", HEADER, *malformed, "", line("AGRA"))
    write_file(
        tmp_path / "a" / "b" / "two.csv", line("HEADER"), line('"K,""A"'), ending="\r\n"
    )
    write_file(tmp_path / "header_only.csv", HEADER)
    lines_df = deliveries.read_data_lines(spark, str(tmp_path))
    assert lines_df.count() == len(malformed) + 2
    assert_rows(deliveries.records(lines_df).select("location"), [("AGRA",), ('K,"A',)])


def test_lines_are_numbered_across_file_splits(spark, tmp_path):
    files = {
        "long.csv": [HEADER, *map(line, range(500)), "", "cut"],
        "a/short.csv": ["", line()],
    }
    for name, texts in files.items():
        write_file(tmp_path / name, *texts, ending="\r\n")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines_df = deliveries.read_lines(spark, str(tmp_path))
    assert dict(lines_df.dtypes) == schema.DELIVERED_LINES
    expected = [
        (f"file:{tmp_path / name}", line_no, text)
        for name, texts in files.items()
        for line_no, text in enumerate(texts, start=1)
    ]
    assert_rows(lines_df.drop("delivered_at"), expected)


def test_long_line_is_parsed_without_truncation(spark):
    location = 'a,"' * 200_000
    lines_df = table(
        spark, [(line('"' + location.replace('"', '""') + '"'),)], line_text="string"
    )
    assert_rows(deliveries.records(lines_df).select("location"), [(location,)])


def test_unparseable_numbers_are_flagged_or_raise(spark):
    feed_df = feed(spark, {}, {"amount": "nan"}, {"amount": "1,250.00"})
    parsed_df = parse_feed(feed_df).select("amount", "unreadable")
    assert_rows(parsed_df, [(25.0, False), (None, False), (None, True)])
    with pytest.raises(PySparkException, match="unreadable amount: '1,250.00'"):
        parse_feed(feed_df, stop_on_unreadable=True).collect()


def make_delivered_lines(spark, **files):
    rows = [
        (name, line_no, text, datetime(2024, 1, day))
        for day, (name, texts) in enumerate(files.items(), start=1)
        for line_no, text in enumerate([HEADER, *texts], start=1)
    ]
    return table(spark, rows, **schema.DELIVERED_LINES)


def test_duplicate_file_is_detected_despite_shifted_line_numbers(spark):
    a, b = line("A"), line("B")
    lines_df = make_delivered_lines(
        spark, first=[a, b], shifted=["", a, b], more=[a, b, b], other=[a, a], no=[]
    )
    actual = deliveries.find_duplicate_files(lines_df)
    assert_rows(actual, [("shifted", datetime(2024, 1, 2), 2, "first")])


def test_date_order_inference_tolerates_single_outlier(spark):
    day_first, month_first, ambiguous = (
        line().replace("2/8", prefix) for prefix in ("13/8", "8/13", "2/8")
    )
    lines_df = make_delivered_lines(
        spark,
        stray=[day_first] * 19 + [month_first],
        torn=[day_first, *[month_first] * 3],
        mute=[ambiguous],
    )
    actual = deliveries.infer_date_orders(lines_df).filter(
        "column_name = 'transaction_date'"
    )
    assert_rows(
        actual.drop("column_name"),
        [
            ("stray", 19, 1, 0, "day_first", "day_first", 0.95),
            ("torn", 1, 3, 0, "mixed", "month_first", 0.75),
            ("mute", 0, 0, 1, "unknown", None, None),
        ],
    )


def test_each_bad_line_is_quarantined(spark, odd_dir, tmp_path):
    target = ParquetFolder(spark, str(tmp_path))
    files_df = validate_csv_files(spark, odd_dir, target).filter("bad_lines > 0")
    quarantined = target.read(MALFORMED_LINES_TABLE).groupBy("file_path")
    expected = collect_rows(files_df.select("file_path", "bad_lines", "first_bad_line"))
    assert expected
    assert_rows(quarantined.agg(F.count("line_text"), F.min("line_no")), expected)


def make_edge_case_records(spark):
    dst_gap_time = datetime(2024, 3, 10, 2, 30, 0, 1)
    return staged(
        spark,
        *({"location": text} for text in [*EDGE_CASE_STRINGS, None]),
        {
            "customer_dob": date(1800, 1, 1),
            "arrived_at": dst_gap_time,
            "amount": 0.1 + 0.2,
        },
    )


def assert_only_table(database, name):
    tables_df = database.read("sys.systables").filter("tabletype = 'T'")
    assert_rows(tables_df.select("tablename"), [(name,)])


def test_catalog_names_ignore_case(spark):
    database = CatalogDatabase.fresh(spark, "test")
    database.replace("DimThing", spark.range(2))
    CatalogDatabase.create(spark, database.name).replace("dimthing", spark.range(3))
    assert database.read("DIMTHING").count() == 3


def test_compressed_csv_round_trips_typed_values(spark, tmp_path):
    target = CsvFolder(spark, str(tmp_path))
    records_df = make_edge_case_records(spark)
    target.replace("records", records_df)
    assert_rows(target.read("records", records_df.schema), collect_rows(records_df))


@pytest.mark.parametrize("kind", [ParquetFolder, CsvFolder])
def test_replace_keeps_table_on_failure_and_archives_it_on_success(
    spark, tmp_path, kind
):
    target = kind(spark, str(tmp_path))
    target.replace("letters", table(spark, ["a", "b"], letter="string"))
    with pytest.raises(Exception, match="broken"):
        target.replace(
            "letters", spark.range(1).select(raise_error("broken").cast("string"))
        )
    assert_rows(target.read("letters"), ["a", "b"])

    target.replace("letters", target.read("letters").filter("letter = 'b'"))
    assert_rows(target.read("letters"), ["b"])
    (archive_dir,) = (tmp_path / "_replaced").iterdir()
    assert_rows(target.read(f"_replaced/{archive_dir.name}"), ["a", "b"])


def test_export_rerun_replaces_output_and_preserves_unrelated_files(
    spark, odd_dir, tmp_path
):
    write_file(tmp_path / "notes.txt", "not ours")
    first_run = collect_rows(export_star_csv(spark, odd_dir, str(tmp_path)))
    assert_rows(export_star_csv(spark, odd_dir, str(tmp_path)), first_run)
    assert len({file.parent for file in tmp_path.glob("*/part-*.csv.snappy")}) == 3
    assert (tmp_path / "notes.txt").exists()
