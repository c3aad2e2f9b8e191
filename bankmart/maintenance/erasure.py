"""Erase long-inactive customers to comply with personal data retention policies."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from bankmart.operators.joins import semi_join, anti_join
from bankmart.sources.targets import TableSource
from bankmart.sources.versioned import Change, VersionedTables, is_in_dates
from bankmart.star import CUSTOMER_TABLE, TRANSACTION_TABLE
from bankmart.workspace import written

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ErasureResult:
    """Deleted row counts per table, and stale directories that may still contain erased rows.

    Those directories were written by other runs. Erasure is complete once their owner deletes them.
    """

    rows_removed: dict[str, int]
    folders_to_remove: list[str]


def erase_dormant(store: VersionedTables, cutoff: date) -> ErasureResult:
    """Delete all rows for customers who have transactions, but none on or after ``cutoff``.

    All tables with a ``customer_id`` column are updated in a single commit, and only the affected
    date partitions of the fact table are rewritten. Safe to rerun after an interruption.
    """
    with store.change(f"erasure/{cutoff}") as change:
        tables = {
            name: change.read(name)
            for name, metadata in change.tables.items()
            if "customer_id" in metadata["columns"]
        }
        last_transaction_date = F.max("transaction_date").alias("last_day")
        activity = (
            tables[TRANSACTION_TABLE].groupBy("customer_id").agg(last_transaction_date)
        )
        dormant_ids = written(
            activity.filter(col("last_day") < cutoff).select("customer_id")
        )
        rows_removed = {
            name: _erase_customer_rows(change, name, df, dormant_ids)
            for name, df in tables.items()
        }
    log.info(
        "erased the customers dormant since %s; rows removed: %s", cutoff, rows_removed
    )
    if stale_dirs := store.discard_old_versions():
        log.warning(
            "%d folders of earlier runs still hold old rows; remove them",
            len(stale_dirs),
        )
    return ErasureResult(rows_removed, stale_dirs)


def _erase_customer_rows(
    change: Change, table: str, df: DataFrame, customer_ids: DataFrame
) -> int:
    partition_col = change.tables[table]["by_day"]
    counts = dict(
        semi_join(df, customer_ids)
        .groupBy(partition_col or lit("all"))
        .count()
        .collect()
    )
    if counts and partition_col:
        affected_df = df.filter(is_in_dates(partition_col, counts))
        change.replace_days(table, anti_join(affected_df, customer_ids), days=counts)
    elif counts:
        change.replace(table, anti_join(df, customer_ids))
    return sum(counts.values())


def summarize_customer_data(source: TableSource) -> DataFrame:
    """Return per-table row counts and the total amount for each id in the customer or fact table."""
    customers = source.read(CUSTOMER_TABLE).selectExpr("customer_id", "1 AS customer")
    transactions = source.read(TRANSACTION_TABLE).selectExpr(
        "customer_id", "1 AS paid", "amount"
    )
    return (
        customers.unionByName(transactions, allowMissingColumns=True)
        .groupBy("customer_id")
        .agg(
            count("customer").alias("customer_rows"),
            count("paid").alias("transaction_rows"),
            F.sum("amount").alias("total_amount"),
        )
    )
