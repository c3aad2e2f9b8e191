"""Quarterly totals, updated incrementally with signed deltas for new and corrected transactions.

The history used to initialize the totals is never rewritten. Changes from deliveries are appended
to a log, which provides the values that a later correction must retract.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, try_divide, when

from bankmart import schema
from bankmart.functions.columns import coalesce_zero
from bankmart.functions.dates import year_and_quarter
from bankmart.maintenance.staged import filter_identified, get_latest_arrivals
from bankmart.operators.joins import semi_join
from bankmart.operators.mapping import union_all
from bankmart.sources.versioned import VersionedTables
from bankmart.workspace import written

TOTALS_TABLE = "quarter_totals"
APPLIED_LOG_TABLE = "quarter_totals_log"

# With decimals, a retraction cancels its addition exactly, so the totals do not drift over time.
# Amounts large enough to risk overflowing the decimal sum are summed separately as doubles.
_MONEY_DECIMAL_TYPE = "decimal(38, 10)"
_MAX_EXACT_AMOUNT = 1e15
_MEASURES = ("transaction_count", "amount_count", "total_amount", "oversized_amount")
_COUNTED_COLUMNS = ("transaction_id", "transaction_date", "amount")


def init_quarter_totals(store: VersionedTables, history_df: DataFrame) -> None:
    """Initialize the totals table from the full transaction history."""
    store.open_table(TOTALS_TABLE, _sum_deltas(_compute_deltas(history_df, +1)))


def apply_delivery(
    store: VersionedTables, history_df: DataFrame, staged_df: DataFrame, delivery: str
) -> None:
    """Update the totals to reflect the latest record for each transaction.

    Deliveries may overlap or arrive out of order: a record that is no newer than the one already
    applied is ignored. The log and the history are each scanned once for the delivery's
    transaction IDs, and only the matching rows are aggregated.

    Args:
        history_df: the transactions used to initialize the totals.
    """
    progress_key = f"{TOTALS_TABLE}/{delivery}"
    if store.progress(progress_key):
        return
    incoming_df = written(
        get_latest_arrivals(
            filter_identified(staged_df), "transaction_id", _COUNTED_COLUMNS
        )
    )
    applied_df = (
        store.read(APPLIED_LOG_TABLE)
        if store.has(APPLIED_LOG_TABLE)
        else incoming_df.limit(0)
    )
    changes_df = written(_filter_newer_than_applied(incoming_df, applied_df))

    unlogged_ids_df = changes_df.filter(isnull("counted")).select("transaction_id")
    from_history_df = semi_join(history_df.select(*_COUNTED_COLUMNS), unlogged_ids_df)
    from_log_df = changes_df.filter(isnotnull("counted")).select("counted.*")
    deltas = [
        _compute_deltas(changes_df, +1),
        _compute_deltas(from_history_df, -1),
        _compute_deltas(from_log_df, -1),
    ]
    with store.change(progress_key) as change:
        change.replace(
            TOTALS_TABLE, _sum_deltas(union_all([store.read(TOTALS_TABLE), *deltas]))
        )
        change.append(APPLIED_LOG_TABLE, changes_df.drop("counted"))


def _filter_newer_than_applied(
    incoming_df: DataFrame, applied_df: DataFrame
) -> DataFrame:
    """Return new or newer records, with the superseded log record (if any) in ``counted``."""
    log_record = struct(*schema.ARRIVAL_ORDER, "transaction_date", "amount")
    matched_df = semi_join(applied_df, incoming_df.select("transaction_id"))
    latest_applied_df = matched_df.groupBy("transaction_id").agg(
        F.max(log_record).alias("counted")
    )
    applied_arrival = struct(
        *(col("counted")[c].alias(c) for c in schema.ARRIVAL_ORDER)
    )
    return incoming_df.join(latest_applied_df, "transaction_id", "left").filter(
        isnull("counted") | (struct(*schema.ARRIVAL_ORDER) > applied_arrival)
    )


def _compute_deltas(transactions_df: DataFrame, sign: int) -> DataFrame:
    """Return each transaction's delta to its quarter's totals; a negative sign retracts it."""
    signed_amount = col("amount") * sign
    fits_decimal = F.abs("amount") <= _MAX_EXACT_AMOUNT
    return transactions_df.withColumns(year_and_quarter("transaction_date")).select(
        "year",
        "quarter",
        lit(sign).alias("transaction_count"),
        when(isnotnull("amount"), sign).otherwise(0).alias("amount_count"),
        when(fits_decimal, signed_amount)
        .cast(_MONEY_DECIMAL_TYPE)
        .alias("total_amount"),
        when(~fits_decimal, signed_amount).alias("oversized_amount"),
    )


def _sum_deltas(deltas_df: DataFrame) -> DataFrame:
    totals_df = deltas_df.groupBy("year", "quarter").agg(
        *(F.sum(c).alias(c) for c in _MEASURES)
    )
    return totals_df.filter(col("transaction_count") > 0)


def quarter_totals(store: VersionedTables) -> DataFrame:
    """Return the current count, total and mean amount for each quarter with transactions."""
    amount_sum = coalesce_zero(col("total_amount").cast("double")) + coalesce_zero(
        col("oversized_amount")
    )
    total = when(col("amount_count") > 0, amount_sum)
    return store.read(TOTALS_TABLE).select(
        "year",
        "quarter",
        "transaction_count",
        total.alias("total_amount"),
        try_divide(total, "amount_count").alias("avg_amount"),
    )
