"""Report queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from bankmart import schema
from bankmart.functions.bands import LEGACY_DAY_PARTS
from bankmart.maintenance.staged import with_plausible_age
from bankmart.reports import customers, flat, pack, spending, timeline
from bankmart.sources.tables import (
    MART_TABLES,
    STAGED_TRANSACTIONS,
    read_star,
    read_table,
    read_table_with_inferred_schema,
)
from bankmart.sources.targets import ParquetFolder, Target, replace_and_read
from bankmart.star import Star
from bankmart.workspace import new_scratch_path

WIDE_TABLE = "wide_transactions"


def report_age_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report transaction counts, spend and customer counts per age group."""
    return spending.age_groups(read_star(spark, data_dir))


def report_gender_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report transaction count and mean, total, min and max amount per quarter and gender."""
    return spending.gender_by_quarter(read_star(spark, data_dir))


def report_location_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report transaction counts and spend per location and hour of day."""
    return spending.location_by_hour(read_star(spark, data_dir))


def report_balance_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customer counts and spend measures per balance band."""
    return customers.balance_bands(read_star(spark, data_dir))


def report_top_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top ten locations by spend for each calendar month, aggregated across years."""
    return spending.top_locations(read_star(spark, data_dir))


def report_time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report transaction count and mean amount by time of day and age group."""
    return spending.time_of_day_by_age(read_star(spark, data_dir))


def report_time_of_day_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the time-of-day report with the legacy bounds, which classify every hour as night."""
    return spending.time_of_day_by_age(read_star(spark, data_dir), LEGACY_DAY_PARTS)


def report_customer_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customer counts and mean spend by gender, location and frequency category."""
    return customers.customer_frequency(read_star(spark, data_dir))


def report_quarterly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report quarterly totals and quarter-over-quarter growth."""
    return timeline.quarterly_growth(read_star(spark, data_dir))


def report_pack_run(
    spark: SparkSession, data_dir: str, output_folder: str | None = None
) -> DataFrame:
    """Write the eight reports and the date dimension to separate folders and return a summary."""
    star = Star(
        *(
            read_table_with_inferred_schema(spark, data_dir, name)
            for name in MART_TABLES
        )
    )
    target = ParquetFolder(
        spark, output_folder or new_scratch_path(spark, "report_pack")
    )
    return pack.run_report_pack(star, target)


def star_wide_table(
    spark: SparkSession, data_dir: str, target: Target | None = None
) -> DataFrame:
    """Write the star schema as a denormalized table with band labels for dashboards."""
    target = target or ParquetFolder.fresh(spark, "wide_table")
    wide_table = flat.labelled_transactions(read_star(spark, data_dir))
    return replace_and_read(target, WIDE_TABLE, wide_table)


def customer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report first and last transaction dates, spend and frequency category per customer."""
    return customers.activity_per_customer(read_star(spark, data_dir))


def location_totals_ignoring_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report spend per location using case- and accent-insensitive grouping."""
    return spending.location_totals(read_star(spark, data_dir))


def avg_amount_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mean amount per plausible age over deduplicated staged records with no nulls."""
    staged = read_table(spark, data_dir, STAGED_TRANSACTIONS)
    records = staged.select(*schema.FEED_COLUMNS).dropna().distinct()
    return spending.amount_by_age(with_plausible_age(records))
