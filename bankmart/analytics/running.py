"""Running totals and rolling counts over each customer's transaction history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, unix_date, when

from bankmart.functions.columns import coalesce_zero
from bankmart.operators.partitioning import SLICE_COLUMN, with_ordered_slices

_BLOCK_KEYS = ["customer_id", "transaction_date", SLICE_COLUMN]
_INTRADAY_SORT_KEYS = ["transaction_time", "arrival_id"]


def compute_running_spend(staged: DataFrame, lookback_days: int = 30) -> DataFrame:
    """Compute each record's sequence number, running total and recent activity by customer.

    ``rows_<lookback_days>_days`` counts the customer's records over that many days, up to the end
    of the record's own day.

    A window partitioned by customer would sort a skewed customer's whole history in one task.
    Instead, records are split into blocks spanning at most one day and one partition. A window
    over the block totals gives each block's offsets, which are added to its own running values.
    """
    valid_df = staged.dropna(subset=["customer_id", "transaction_date", "amount"])
    sort_keys = ["customer_id", "transaction_date", *_INTRADAY_SORT_KEYS]
    records = with_ordered_slices(valid_df.select(*sort_keys, "amount"), sort_keys)

    block_window = Window.partitionBy(*_BLOCK_KEYS).orderBy(*_INTRADAY_SORT_KEYS)
    row_number = F.row_number().over(block_window)
    block_running_sum = F.sum("amount").over(
        block_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return records.join(
        _compute_block_context(records, lookback_days), _BLOCK_KEYS
    ).select(
        "arrival_id",
        "customer_id",
        (col("rows_before") + row_number).alias("sequence_no"),
        (col("amount_before") + block_running_sum).alias("running_amount"),
        when(row_number == 1, col("days_since_block"))
        .otherwise(0)
        .alias("days_since_previous"),
        col("recent_rows").alias(f"rows_{lookback_days}_days"),
    )


def _compute_block_context(records: DataFrame, lookback_days: int) -> DataFrame:
    """Compute each block's row and amount offsets, days since the prior block and rolling count."""
    blocks = (
        records.groupBy(*_BLOCK_KEYS)
        .agg(count("*").alias("rows"), F.sum("amount").alias("amount"))
        .withColumn("day_no", unix_date("transaction_date").cast("bigint"))
    )
    customer_window = Window.partitionBy("customer_id").orderBy("day_no", SLICE_COLUMN)
    preceding = customer_window.rowsBetween(Window.unboundedPreceding, -1)
    lookback = (
        Window.partitionBy("customer_id")
        .orderBy("day_no")
        .rangeBetween(1 - lookback_days, 0)
    )
    return blocks.select(
        *_BLOCK_KEYS,
        coalesce_zero(F.sum("rows").over(preceding)).alias("rows_before"),
        coalesce_zero(F.sum("amount").over(preceding)).alias("amount_before"),
        (col("day_no") - lag("day_no").over(customer_window)).alias("days_since_block"),
        F.sum("rows").over(lookback).alias("recent_rows"),
    )
