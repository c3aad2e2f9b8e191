"""Compute the mode (most frequent value) per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, grouping, isnotnull, when

from bankmart.functions.columns import coalesce_zero
from bankmart.functions.measures import mode_with_count
from bankmart.operators.joins import KeyCounts, salted_join
from bankmart.workspace import materialize_with_metrics


def mode_per_key(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Return each column's non-null mode per non-null key, breaking ties by the smallest value.

    ``<column>_rows`` is the frequency of the mode and ``row_count`` is the key's total row count.
    Values are counted with a regular aggregation, which can spill and be split across tasks,
    whereas Spark's ``mode`` buffers all of a key's values in one object.
    """
    value_counts = (
        df.filter(isnotnull(key))
        .groupingSets([(key, name) for name in columns], key, *columns)
        .agg(F.count("*").alias("_rows"), grouping(columns[0]).alias("_other_column"))
    )
    mode_exprs = []
    for name in columns:
        value, count = mode_with_count(name, "_rows")
        mode_exprs += [value.alias(name), count.alias(f"{name}_rows")]
    # Each grouping set covers all of the key's rows, so summing the first one gives the total.
    row_count = F.sum(when(col("_other_column") == 0, col("_rows")))
    return value_counts.groupBy(key).agg(*mode_exprs, row_count.alias("row_count"))


def overwrite_with_mode(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Replace each column's values with the per-key mode. Rows with a null key are dropped.

    The modes are materialized with per-key row counts, which the join uses to detect hot keys.
    """
    per_key_df = mode_per_key(df, key, columns).select(key, *columns, "row_count")
    modes_df, metrics = materialize_with_metrics(
        per_key_df, total=coalesce_zero(F.sum("row_count"))
    )
    key_counts = KeyCounts(modes_df, metrics["total"])
    joined_df = salted_join(
        df.drop(*columns), modes_df.drop("row_count"), [key], key_counts=key_counts
    )
    return joined_df.select(*df.columns)
