"""Entry points that run the loads and their diagnostics on the tables in a data directory.

For loads that read CSV files, the stored feed is first exported to CSV. If no target is given,
a new one is created in the cluster's shared directory.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from bankmart.operators.partitioning import spread
from bankmart.plans import diagnostics, loads, partners, resumable
from bankmart.plans.profiles import PROFILES, STRICT
from bankmart.plans.steps import PipelineStep, make_customers_agree, screen_rows
from bankmart.reports.flat import denormalize_star
from bankmart.reports.spending import age_groups
from bankmart.sources.deliveries import write_delivery_files
from bankmart.sources.feed import write_feed
from bankmart.sources.tables import (
    CSV_LINES,
    PARTNER_LINES,
    STAGED_TRANSACTIONS,
    read_raw_feed,
    read_table,
)
from bankmart.sources.targets import CatalogDatabase, ParquetFolder, Target
from bankmart.sources.versioned import VersionedTables
from bankmart.star import Star
from bankmart.workspace import new_scratch_path

DEFAULT_CLEANING_STEPS = (
    PipelineStep(screen_rows, "kept"),
    PipelineStep(make_customers_agree),
)


def _write_feed_files(spark: SparkSession, data_dir: str) -> str:
    folder = new_scratch_path(spark, "feed")
    write_feed(read_raw_feed(spark, data_dir), f"{folder}/inbox/transactions")
    return folder


def etl_strict_load(
    spark: SparkSession, data_dir: str, target: Target | None = None
) -> DataFrame:
    """Run the production load and return the loaded rows, one per customer."""
    target = target or CatalogDatabase.fresh(spark, "strict_load")
    return loads.strict_load(spark, _write_feed_files(spark, data_dir), target).rows


def etl_basic_load(
    spark: SparkSession, data_dir: str, target: Target | None = None
) -> DataFrame:
    """Run the exploratory load and return the loaded rows."""
    target = target or CatalogDatabase.fresh(spark, "basic_load")
    return loads.basic_load(spark, _write_feed_files(spark, data_dir), target).rows


def etl_lenient_load(
    spark: SparkSession, data_dir: str, target: Target | None = None
) -> DataFrame:
    """Run the cloud load and return the loaded rows."""
    target = target or CatalogDatabase.fresh(spark, "lenient_load")
    export_path = new_scratch_path(spark, "lenient_export")
    return loads.lenient_load(
        spark, _write_feed_files(spark, data_dir), export_path, target
    ).rows


def etl_conformed_load(
    spark: SparkSession, data_dir: str, target: Target | None = None
) -> DataFrame:
    """Load the raw feed into a conformed star schema and return it denormalized."""
    target = target or ParquetFolder.fresh(spark, "conformed_load")
    loads.conformed_load(read_raw_feed(spark, data_dir), target)
    return denormalize_star(Star.read(target), "date_id")


def etl_custom_steps_load(
    spark: SparkSession,
    data_dir: str,
    target: Target | None = None,
    steps: Sequence[PipelineStep] = DEFAULT_CLEANING_STEPS,
) -> DataFrame:
    """Run custom cleaning steps before the cloud load's rules and return the loaded rows."""
    target = target or ParquetFolder.fresh(spark, "custom_load")
    return loads.load_as_text(read_raw_feed(spark, data_dir), [target], steps).rows


def etl_partner_load(
    spark: SparkSession, data_dir: str, target: Target | None = None
) -> DataFrame:
    """Load partner files into one conformed star schema and return the loaded rows."""
    target = target or ParquetFolder.fresh(spark, "partner_load")
    return partners.partner_load(
        spread(read_table(spark, data_dir, PARTNER_LINES)), target
    ).rows


def feed_to_age_report(
    spark: SparkSession, data_dir: str, target: Target | None = None
) -> DataFrame:
    """Load delivered CSV files into a conformed star schema and return the age-group report."""
    folder = new_scratch_path(spark, "deliveries")
    write_delivery_files(read_table(spark, data_dir, CSV_LINES), folder)
    target = target or ParquetFolder.fresh(spark, "delivery_load")
    loads.load_deliveries(spark, folder, target)
    return age_groups(Star.read(target))


def etl_restart_after_stop(
    spark: SparkSession, data_dir: str, stop_after: int = 2
) -> DataFrame:
    """Test recovery by interrupting, resuming and rerunning a load; return its control totals."""
    staged_df = read_table(spark, data_dir, STAGED_TRANSACTIONS)
    folder = new_scratch_path(spark, "resumable_load")
    for max_tables in (stop_after, None, None):
        resumable.resumable_star_load(
            staged_df, VersionedTables(spark, folder), "drill", max_tables
        )
    return resumable.control_totals(VersionedTables(spark, folder))


def load_new_files_once(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[datetime | None] = (datetime(2024, 1, 1), None, None),
) -> DataFrame:
    """Run an incremental load per delivery cutoff (``None`` for all) and list the loaded files."""
    lines = read_table(spark, data_dir, CSV_LINES)
    store = VersionedTables.fresh(spark, "incremental_load")
    for delivered_before in cutoffs:
        resumable.load_new_files(lines, store, delivered_before)
    return resumable.loaded_files(store)


def strict_rejected_rows(
    spark: SparkSession, data_dir: str, target: Target | None = None
) -> DataFrame:
    """Quarantine and return the raw rows that fail the production load's row-level validation."""
    target = target or ParquetFolder.fresh(spark, "quarantine")
    feed = read_raw_feed(spark, data_dir)
    diagnostics.quarantine_rejected_rows(feed, STRICT, target)
    return target.read(diagnostics.REJECTED_TABLE)


def reconcile_feed_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the raw feed's row counts and amounts: loaded, duplicate, or rejected by reason."""
    return diagnostics.build_reconciliation_report(read_raw_feed(spark, data_dir))


def strict_cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and customers remaining after each stage of the production load."""
    return diagnostics.strict_funnel(read_raw_feed(spark, data_dir))


def compare_cleaning_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the results of the strict, basic and lenient profiles by month."""
    profiles = {name: PROFILES[name] for name in ("strict", "basic", "lenient")}
    return diagnostics.compare_profiles(read_raw_feed(spark, data_dir), profiles)


def compare_age_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the age-group report across the star schemas of the four loads."""
    feed = read_raw_feed(spark, data_dir)
    return diagnostics.compare_reports(feed, PROFILES, age_groups)
