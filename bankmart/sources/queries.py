"""Ingestion and export jobs that run on the tables in a data folder."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from bankmart import schema
from bankmart.operators.dedup import deduplicate_with_counts
from bankmart.operators.mapping import ColumnMapping, apply_mapping, stack_tables
from bankmart.quality.profiling import content_profile
from bankmart.reports.timeline import daily_activity
from bankmart.sources import deliveries, partners
from bankmart.sources.feed import parse_feed
from bankmart.sources.tables import (
    CSV_LINES,
    MART_TABLES,
    PARTNER_LINES,
    STAGED_TRANSACTIONS,
    read_star,
    read_table,
)
from bankmart.sources.targets import (
    CatalogDatabase,
    CsvFolder,
    ParquetFolder,
    Target,
    replace_tables,
)
from bankmart.star import HISTORY_TABLE, Star
from bankmart.workspace import new_scratch_path

MALFORMED_LINES_TABLE = "malformed_lines"

# An extract of the staged records for consumers that do not need personal details.
ARRIVAL_EXTRACT_MAPPING = (
    ColumnMapping("arrival_id", "bigint", "arrival_id", "bigint"),
    ColumnMapping("transaction_id", "string", "transaction_id", "string"),
    ColumnMapping("customer_id", "string", "customer_id", "string"),
    ColumnMapping("arrived_at", "timestamp_ntz", "arrival_day", "date"),
    ColumnMapping("transaction_date", "date", "transaction_ts", "timestamp_ntz"),
    ColumnMapping("transaction_time", "bigint", "time_text", "string"),
    ColumnMapping("amount", "double", "transaction_amount", "double"),
    ColumnMapping("customer_dob", "date", "customer_dob", "date", dropped=True),
    ColumnMapping("gender", "string", "gender", "string", dropped=True),
    ColumnMapping("location", "string", "location", "string", dropped=True),
    ColumnMapping(
        "account_balance", "double", "account_balance", "double", dropped=True
    ),
)


def read_csv_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the delivered lines as partitioned CSV and read them back as nine string columns."""
    folder = new_scratch_path(spark, "deliveries")
    deliveries.write_delivery_files(read_table(spark, data_dir, CSV_LINES), folder)
    return deliveries.records(deliveries.read_data_lines(spark, folder))


def read_csv_typed(
    spark: SparkSession, data_dir: str, stop_on_unreadable: bool = False
) -> DataFrame:
    """Read the delivered records and parse numeric columns, flagging rows that fail to parse."""
    lines_df = deliveries.data_lines(read_table(spark, data_dir, CSV_LINES))
    return parse_feed(
        deliveries.records(lines_df).select(*schema.FEED_COLUMNS), stop_on_unreadable
    )


def read_csv_by_header(
    spark: SparkSession,
    data_dir: str,
    target: Target | None = None,
    stop_on_refusal: bool = False,
) -> DataFrame:
    """Read partner records using each file's own header, and report rejected files."""
    target = target or ParquetFolder.fresh(spark, "partner_files")
    lines_df = read_table(spark, data_dir, PARTNER_LINES)
    return partners.read_by_header(lines_df, target, stop_on_refusal)


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each delivered file from all of its values."""
    return deliveries.infer_column_types(read_table(spark, data_dir, CSV_LINES))


def infer_date_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each delivered file's date order (day-first or month-first), with supporting counts."""
    return deliveries.infer_date_orders(read_table(spark, data_dir, CSV_LINES))


def validate_csv_files(
    spark: SparkSession, data_dir: str, target: Target | None = None
) -> DataFrame:
    """Quarantine malformed lines and return a validation summary for each delivered file."""
    lines_df = read_table(spark, data_dir, CSV_LINES)
    target = target or ParquetFolder.fresh(spark, "file_checks")
    target.replace(MALFORMED_LINES_TABLE, deliveries.malformed_lines(lines_df))
    return deliveries.check_files(lines_df)


def audit_resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find delivered files that duplicate an earlier file under a different path."""
    return deliveries.find_duplicate_files(read_table(spark, data_dir, CSV_LINES))


def apply_column_mapping(
    spark: SparkSession,
    data_dir: str,
    mapping: Iterable[ColumnMapping] = ARRIVAL_EXTRACT_MAPPING,
) -> DataFrame:
    """Apply a declarative column mapping to the staged records."""
    return apply_mapping(read_table(spark, data_dir, STAGED_TRANSACTIONS), mapping)


def export_star_csv(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export the star schema as compressed CSV, then read it back and profile each column."""
    target = CsvFolder(spark, folder or new_scratch_path(spark, "star_export"))
    tables = {name: read_table(spark, data_dir, name) for name in MART_TABLES}
    replace_tables([target], tables)
    profiles = {
        name: content_profile(target.read(name, df.schema))
        for name, df in tables.items()
    }
    return stack_tables(profiles, "table_name")


def publish_star_catalog(
    spark: SparkSession,
    data_dir: str,
    database: CatalogDatabase | None = None,
    num_loads: int = 2,
) -> DataFrame:
    """Publish the star schema to the catalog ``num_loads`` times, then query its daily activity.

    The counts show that publishing is idempotent: each load overwrites the previous one.
    """
    database = database or CatalogDatabase.fresh(spark, "published_star")
    tables = read_star(spark, data_dir).tables()
    for _ in range(num_loads):
        replace_tables([database], tables)
    return daily_activity(Star.read(database))
