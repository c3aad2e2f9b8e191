"""Approximate aggregations using sketches: bounded-size summaries built per task and merged."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    percentile_approx,
    xxhash64,
)

from bankmart.functions.dates import year_and_month, year_and_quarter
from bankmart.operators.outliers import fence_bounds

# A quantile's rank error is at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%, in at most 16 KB.
DISTINCT_SKETCH_BITS = 14

# A frequent value's count error is at most 3.5 * n / TRACKED_VALUES.
TRACKED_VALUES = 8192

_DISTINCT_COUNTS = {
    "unique_customers": "customer_id",
    "unique_transactions": "transaction_id",
}


def estimate_quarterly_quartiles(transactions: DataFrame) -> DataFrame:
    """Estimate each quarter's amount quartiles and derive the outlier fences from them."""
    quartiles = percentile_approx("amount", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    lower, upper = fence_bounds(col("q1"), col("q3"))
    return (
        transactions.filter(isnotnull("amount"))
        .withColumns(year_and_quarter("transaction_date"))
        .groupBy("year", "quarter")
        .agg(
            count("*").alias("n"),
            *(
                quartiles[index].alias(name)
                for index, name in enumerate(("q1", "median", "q3"))
            ),
        )
        .withColumns({"lower_fence": lower, "upper_fence": upper})
    )


def monthly_sketches(transactions: DataFrame) -> DataFrame:
    """Return each month's exact row count and HLL sketches of its customer and transaction IDs."""
    # Hash the IDs first because the sketch ignores empty strings.
    sketches = [
        hll_sketch_agg(xxhash64(column), DISTINCT_SKETCH_BITS).alias(f"{column}_sketch")
        for column in _DISTINCT_COUNTS.values()
    ]
    by_month = transactions.withColumns(year_and_month("transaction_date")).groupBy(
        "year", "month"
    )
    return by_month.agg(count("*").alias("row_count"), *sketches)


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per month, per year and overall by merging the monthly sketches."""
    estimates = [
        hll_sketch_estimate(hll_union_agg(f"{column}_sketch")).alias(name)
        for name, column in _DISTINCT_COUNTS.items()
    ]
    return sketches.rollup("year", "month").agg(
        F.sum("row_count").alias("row_count"), *estimates
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Find values that make up at least ``min_share`` of a string column's ``n`` non-null values.

    There are no false negatives, but values down to 80% of ``min_share`` may also be returned.
    """
    error_margin = min_share / 10
    if error_margin < 3.5 / TRACKED_VALUES:
        raise ValueError(
            f"a share of {min_share} is too small for the sketch to tell apart"
        )
    values = df.unpivot([], list(columns), "column_name", "value").dropna()
    candidates = expr(f"approx_top_k(value, {round(2 / min_share)}, {TRACKED_VALUES})")
    return (
        values.groupBy("column_name")
        .agg(
            inline(candidates).alias("value_text", "estimated_count"),
            count("*").alias("n"),
        )
        .filter(col("estimated_count") >= (min_share - error_margin) * col("n"))
    )
