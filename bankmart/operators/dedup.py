"""Deduplication and per-key row selection.

Each operator reduces its input map-side before the shuffle, so a hot key or a heavily duplicated
row shuffles only a few rows per task.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, row_number, struct


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Return the distinct rows with their occurrence count in ``copies``. Nulls compare equal."""
    return df.groupBy(*df.columns).agg(count("*").alias("copies"))


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key. Nulls sort lowest.

    The remaining columns break ties, so the result is deterministic regardless of partitioning.
    """
    return _pick_per_key(df, keys, order_by, F.max)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the smallest ``order_by`` values for each key. See ``last_per_key``."""
    return _pick_per_key(df, keys, order_by, F.min)


def _pick_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    value_cols = [
        name for name in dict.fromkeys([*order_by, *df.columns]) if name not in keys
    ]
    aggregated_df = df.groupBy(*keys).agg(
        agg_func(struct(*value_cols)).alias("_picked")
    )
    return aggregated_df.select(*keys, "_picked.*").select(*df.columns)


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows per group in the given order, numbered from 1 in ``ranking``."""
    ranking = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    # Filter on the uncast row number so that Spark can apply the limit before the shuffle.
    top_df = df.withColumn("ranking", ranking).filter(col("ranking") <= n)
    return top_df.withColumn("ranking", col("ranking").cast("bigint"))
