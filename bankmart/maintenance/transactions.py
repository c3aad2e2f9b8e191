"""Merge new, redelivered and corrected transactions into the fact table."""

from pyspark.sql import DataFrame

from bankmart import schema
from bankmart.maintenance.staged import (
    filter_identified,
    get_latest_arrivals,
    filter_unidentified,
)
from bankmart.maintenance.upsert import with_initial_audit_columns, upsert
from bankmart.operators.joins import semi_join
from bankmart.sources.versioned import (
    VersionedTables,
    collect_distinct_dates,
    is_in_dates,
)
from bankmart.star import TRANSACTION_TABLE, build_transaction_table
from bankmart.workspace import written

UNIDENTIFIED_TABLE = "unidentified_records"

_ID, _DAY = "transaction_id", "transaction_date"


def init_transactions(store: VersionedTables, transactions_df: DataFrame) -> None:
    """Initialize the store's fact table as a copy of an existing one, partitioned by date."""
    store.open_table(
        TRANSACTION_TABLE,
        with_initial_audit_columns(build_transaction_table(transactions_df)),
        _DAY,
    )


def merge_delivery(store: VersionedTables, staged_df: DataFrame, delivery: str) -> None:
    """Upsert the delivery's latest record for each transaction ID into the fact table.

    A correction may change the date, so all stored IDs are scanned once to find the rows to
    replace. Only partitions containing those rows are rewritten; others are only appended to.
    Records missing an ID, customer or date are quarantined in the same commit. Deliveries must be
    merged in order, and a delivery whose name has already been processed is skipped.
    """
    progress_key = f"{TRANSACTION_TABLE}/{delivery}"
    if store.progress(progress_key):
        return
    latest_df = get_latest_arrivals(
        filter_identified(staged_df), _ID, schema.TRANSACTIONS
    )
    changes_df = written(build_transaction_table(latest_df))
    target_df = store.read(TRANSACTION_TABLE)
    matched_df = written(semi_join(target_df.select(_ID, _DAY), changes_df.select(_ID)))
    rewrite_dates = collect_distinct_dates(matched_df, _DAY)
    merged_df = upsert(
        target_df.filter(is_in_dates(_DAY, rewrite_dates)),
        changes_df,
        matched_df.select(_ID),
        delivery,
    )
    with store.change(progress_key) as change:
        change.replace_days(TRANSACTION_TABLE, merged_df, rewrite_dates)
        change.append(UNIDENTIFIED_TABLE, filter_unidentified(staged_df))
