"""Build and write the report pack: eight standard reports and an export of the date dimension.

Reports that roll up from the same aggregate are grouped so that they share a single scan and
shuffle of the transactions.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from bankmart.functions.bands import time_of_day
from bankmart.operators.mapping import Tables, stack_tables, union_all
from bankmart.reports import customers, spending, timeline
from bankmart.reports.rollup import (
    calendar_spend,
    hourly_spend,
    roll_up_totals,
    spend_per_customer,
)
from bankmart.session import run_in_parallel
from bankmart.sources.targets import Target, replace_tables
from bankmart.star import Star
from bankmart.workspace import checkpoint

_COUNT_COLUMNS = ("total_transactions", "transaction_count", "customer_count")


def run_report_pack(star: Star, target: Target) -> DataFrame:
    """Overwrite each report in the target and return its row count and control total.

    Raises:
        SchemaValidationError: before any write, if a column is missing or has the wrong type.
    """
    star.require_report_columns()
    snapshot = Star(*map(_snapshot, star.tables().values()))

    def save(build_reports: Callable[[Star], Tables]) -> DataFrame:
        reports = build_reports(snapshot)
        replace_tables([target], reports)
        control_totals = {name: _control_totals(target.read(name)) for name in reports}
        return stack_tables(control_totals, "report")

    builders = (
        _build_calendar_reports,
        _build_hourly_reports,
        _build_customer_reports,
        _build_standalone_reports,
    )
    return union_all(
        run_in_parallel(star.dates.sparkSession, [partial(save, f) for f in builders])
    )


def _build_calendar_reports(star: Star) -> Tables:
    spend = checkpoint(
        calendar_spend(star, ["year", "quarter", "month"], ["gender", "location"])
    )
    quarterly_totals = roll_up_totals(spend, ["year", "quarter", "gender"])
    monthly_totals = roll_up_totals(spend, ["month", "location"])
    return {
        "report_gender_quarter": spending.format_gender_by_quarter(quarterly_totals),
        "report_top_locations": spending.format_top_locations(monthly_totals),
    }


def _build_hourly_reports(star: Star) -> Tables:
    spend = checkpoint(hourly_spend(star, ["location", "age_group"]))
    spend = spend.withColumn("time_of_day", time_of_day("hour_of_day"))
    hourly_totals = roll_up_totals(spend, ["location", "hour_of_day"])
    day_part_totals = roll_up_totals(spend, ["time_of_day", "age_group"])
    return {
        "report_location_hour": spending.format_location_by_hour(hourly_totals),
        "report_time_of_day": spending.format_time_of_day_by_age(day_part_totals),
    }


def _build_customer_reports(star: Star) -> Tables:
    spend = checkpoint(spend_per_customer(star.transactions))
    return {
        "report_balance_bands": customers.format_balance_bands(star.customers, spend),
        "report_customer_frequency": customers.format_customer_frequency(
            star.customers, spend
        ),
    }


def _build_standalone_reports(star: Star) -> Tables:
    return {
        "report_age_groups": spending.age_groups(star),
        "report_quarterly_growth": timeline.quarterly_growth(star),
        "time_table": star.dates,
    }


def _snapshot(table: DataFrame) -> DataFrame:
    """Checkpoint database sources, which can change. File listings are already fixed on read."""
    return table if table.inputFiles() else checkpoint(table)


def _control_totals(report: DataFrame) -> DataFrame:
    count_columns = [name for name in _COUNT_COLUMNS if name in report.columns]
    control_total = (
        F.sum(count_columns[0]) if count_columns else lit(None).cast("bigint")
    )
    return report.agg(count("*").alias("row_count"), control_total.alias("counted"))
