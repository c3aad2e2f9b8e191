"""Entry points that run the maintenance jobs on the tables in a data directory.

The directory is read-only: each job works on a copy of its table in the cluster's shared directory.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from bankmart.functions.dates import local_timestamp
from bankmart.maintenance import customers, dates, erasure, totals, transactions
from bankmart.maintenance.refresh import init_star, refresh_star
from bankmart.maintenance.upsert import with_delivery_action
from bankmart.operators.mapping import Step, run_step
from bankmart.reports.spending import gender_by_quarter
from bankmart.sources.tables import (
    MART_CUSTOMERS,
    MART_DATES,
    MART_TRANSACTIONS,
    STAGED_TRANSACTIONS,
    read_star,
    read_table,
)
from bankmart.sources.targets import ParquetFolder, Target, replace_and_read
from bankmart.sources.versioned import VersionedTables
from bankmart.star import (
    CUSTOMER_TABLE,
    TIME_TABLE,
    TRANSACTION_TABLE,
    Star,
    time_table_step,
)

CUSTOMER_VERSIONS_TABLE = "customer_versions"

_DELIVERY_NAME = "staged"


def build_customer_table(
    spark: SparkSession, data_dir: str, target: Target | None = None
) -> DataFrame:
    """Rebuild the customer table from the latest staged record for each customer."""
    customers_df = customers.customers_from_staged(
        read_table(spark, data_dir, STAGED_TRANSACTIONS)
    )
    target = target or ParquetFolder.fresh(spark, "customers")
    return replace_and_read(target, CUSTOMER_TABLE, customers_df)


def build_time_table(
    spark: SparkSession,
    data_dir: str,
    target: Target | None = None,
    step: Step = time_table_step,
    output_key: str | int = TIME_TABLE,
) -> DataFrame:
    """Overwrite the time table with one output of a pluggable step run on the staged records."""
    inputs = {STAGED_TRANSACTIONS: read_table(spark, data_dir, STAGED_TRANSACTIONS)}
    target = target or ParquetFolder.fresh(spark, "dates")
    return replace_and_read(target, TIME_TABLE, run_step(step, inputs, output_key))


def upsert_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert staged customer details and return the table with the action taken on each row."""
    store = VersionedTables.fresh(spark, "customer_upsert")
    customers.init_customers(store, read_table(spark, data_dir, MART_CUSTOMERS))
    staged_df = read_table(spark, data_dir, STAGED_TRANSACTIONS)
    customers.upsert_customer_details(store, staged_df, _DELIVERY_NAME)
    return with_delivery_action(_DELIVERY_NAME, store.read(CUSTOMER_TABLE))


def merge_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge staged transactions and return the fact table with the action taken on each row."""
    store = VersionedTables.fresh(spark, "transaction_merge")
    transactions.init_transactions(
        store, read_table(spark, data_dir, MART_TRANSACTIONS)
    )
    transactions.merge_delivery(
        store, read_table(spark, data_dir, STAGED_TRANSACTIONS), _DELIVERY_NAME
    )
    return with_delivery_action(_DELIVERY_NAME, store.read(TRANSACTION_TABLE))


def extend_time_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time table extended to cover the dates of stored and staged transactions."""
    store = VersionedTables.fresh(spark, "time_extension")
    dates.init_time_table(store, read_table(spark, data_dir, MART_DATES))
    source_dfs = [
        read_table(spark, data_dir, name)
        for name in (MART_TRANSACTIONS, STAGED_TRANSACTIONS)
    ]
    dates.add_missing_dates(store, source_dfs)
    return store.read(TIME_TABLE)


def refresh_star_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the staged records to all three star schema tables, then report gender by quarter."""
    store = VersionedTables.fresh(spark, "star_refresh")
    init_star(store, read_star(spark, data_dir))
    refresh_star(
        store, read_table(spark, data_dir, STAGED_TRANSACTIONS), _DELIVERY_NAME
    )
    return gender_by_quarter(Star.read(store.snapshot()))


def refresh_quarter_totals(
    spark: SparkSession,
    data_dir: str,
    second_delivery_from: datetime = datetime(2024, 1, 1),
) -> DataFrame:
    """Compute quarterly totals of the stored transactions, then apply two staged deliveries."""
    history_df = read_table(spark, data_dir, MART_TRANSACTIONS)
    staged_df = read_table(spark, data_dir, STAGED_TRANSACTIONS)
    is_first_delivery = col("arrived_at") < local_timestamp(second_delivery_from)

    store = VersionedTables.fresh(spark, "quarter_totals")
    totals.init_quarter_totals(store, history_df)
    totals.apply_delivery(
        store, history_df, staged_df.filter(is_first_delivery), "first"
    )
    totals.apply_delivery(
        store, history_df, staged_df.filter(~is_first_delivery), "second"
    )
    return totals.quarter_totals(store)


def erase_dormant_customers(
    spark: SparkSession, data_dir: str, cutoff: date = date(2022, 1, 1)
) -> DataFrame:
    """Erase customers with no transactions since the cutoff and summarize the remaining data."""
    store = VersionedTables.fresh(spark, "erasure")
    customers.init_customers(store, read_table(spark, data_dir, MART_CUSTOMERS))
    transactions.init_transactions(
        store, read_table(spark, data_dir, MART_TRANSACTIONS)
    )
    erasure.erase_dormant(store, cutoff)
    return erasure.summarize_customer_data(store.snapshot())


def customer_history(
    spark: SparkSession, data_dir: str, target: Target | None = None
) -> DataFrame:
    """Write each customer's gender and location changes as dated versions (SCD Type 2)."""
    versions_df = customers.customer_versions(
        read_table(spark, data_dir, STAGED_TRANSACTIONS)
    )
    target = target or ParquetFolder.fresh(spark, "customer_history")
    return replace_and_read(target, CUSTOMER_VERSIONS_TABLE, versions_df)
