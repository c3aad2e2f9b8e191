"""Incremental refresh of all three star schema tables."""

from pyspark.sql import DataFrame

from bankmart.maintenance import customers, dates, transactions
from bankmart.sources.versioned import VersionedTables
from bankmart.star import Star


def init_star(store: VersionedTables, star: Star) -> None:
    """Copy a loaded star schema into the store so that deliveries can be applied to it."""
    dates.init_time_table(store, star.dates)
    customers.init_dated_customers(store, star.customers, star.transactions)
    transactions.init_transactions(store, star.transactions)


def refresh_star(store: VersionedTables, staged_df: DataFrame, delivery: str) -> None:
    """Apply a delivery of staged records to the stored star schema. Safe to rerun if interrupted.

    Facts are merged last so that no transaction is visible before its date and customer rows.
    """
    dates.add_missing_dates(store, [staged_df])
    customers.refresh_customers(store, staged_df, delivery)
    transactions.merge_delivery(store, staged_df, delivery)
