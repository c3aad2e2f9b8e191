"""Outlier detection with Tukey's fences: values more than ``multiplier`` IQRs beyond Q1 or Q3."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from bankmart.functions.columns import all_of, explode_rows, double, is_true
from bankmart.operators.dedup import deduplicate_with_counts
from bankmart.operators.joins import salted_join
from bankmart.operators.quantiles import exact_quantiles, grouped_quantiles
from bankmart.session import create_summary_df
from bankmart.workspace import checkpoint

Number = TypeVar("Number", float, Column)

IQR_MULTIPLIER = 1.5

# Round fences to this precision so that floating-point error cannot exclude boundary values.
FENCE_DECIMALS = 6

_TRIM_LOG_SCHEMA = {
    "round_no": "bigint",
    "rows_in": "bigint",
    "q1": "double",
    "q3": "double",
    "lower_fence": "double",
    "upper_fence": "double",
    "rows_removed": "bigint",
}


@dataclass(frozen=True)
class Fences:
    """A column's quartiles and Tukey fences, all None if the column has no values."""

    column: str
    count: int
    q1: float | None = None
    median: float | None = None
    q3: float | None = None
    lower: float | None = None
    upper: float | None = None

    def keeps(self) -> Column:
        """Return whether the value is within the fences (inclusive), or null if either is null."""
        return col(self.column).between(self.lower, self.upper)


def fence_bounds(
    q1: Number, q3: Number, multiplier: float = IQR_MULTIPLIER
) -> tuple[Number, Number]:
    """Return the lower and upper fences."""
    return q1 - multiplier * (q3 - q1), q3 + multiplier * (q3 - q1)


def column_fences(
    df: DataFrame,
    columns: Sequence[str],
    multiplier: float = IQR_MULTIPLIER,
    weight: str | None = None,
) -> list[Fences]:
    """Compute exact fences for each column over all rows."""
    quartiles = (0.25, 0.5, 0.75)
    fences = []
    for name, stats in exact_quantiles(df, columns, quartiles, weight).items():
        q1, median, q3 = map(stats.quantile, quartiles)
        bounds = fence_bounds(q1, q3, multiplier) if stats.count else ()
        fences.append(Fences(name, stats.count, q1, median, q3, *bounds))
    return fences


def remove_outliers(
    df: DataFrame, columns: Sequence[str], multiplier: float = IQR_MULTIPLIER
) -> tuple[DataFrame, list[Fences]]:
    """Remove outliers one column at a time, computing fences from the remaining rows.

    Returns the filtered DataFrame and each step's fences. Computing the fences takes a few passes
    per column, so the input should be stored as Parquet to benefit from column pruning.
    """
    steps = []
    for name in columns:
        (fences,) = column_fences(df, [name], multiplier)
        df = df.filter(fences.keeps())
        steps.append(fences)
    return df, steps


def removal_report(df: DataFrame, steps: Sequence[Fences]) -> DataFrame:
    """Return one row per ``remove_outliers`` step with its fences and removed row count."""

    def count_removed(index: int) -> Column:
        passed_previous = all_of(previous.keeps() for previous in steps[:index])
        return count_if(passed_previous & ~is_true(steps[index].keeps()))

    return df.agg(
        explode_rows(
            {
                "step_no": lit(index + 1).cast("bigint"),
                "column_name": step.column,
                "lower_fence": double(step.lower),
                "upper_fence": double(step.upper),
                "rows_removed": count_removed(index),
            }
            for index, step in enumerate(steps)
        )
    )


def quartile_report(
    df: DataFrame, columns: Sequence[str], multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Return one row per column with its exact quartiles, fences and outlier count."""
    return df.agg(
        explode_rows(
            {
                "column_name": fences.column,
                "n": lit(fences.count).cast("bigint"),
                "q1": double(fences.q1),
                "median": double(fences.median),
                "q3": double(fences.q3),
                "iqr": double(fences.q3) - double(fences.q1),
                "lower_fence": double(fences.lower),
                "upper_fence": double(fences.upper),
                "outliers": count_if(~fences.keeps()),
            }
            for fences in column_fences(df, columns, multiplier)
        )
    )


def trim_until_stable(
    df: DataFrame, column: str, multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Repeat the outlier filter until it removes nothing, and return one row per iteration.

    The input is scanned once; the iterations run on its distinct values and their counts.
    """
    value_counts = checkpoint(deduplicate_with_counts(df.select(column)))
    (fences,) = column_fences(value_counts, [column], multiplier, weight="copies")
    log = []
    while fences.count:
        lower = round(fences.lower, FENCE_DECIMALS)
        upper = round(fences.upper, FENCE_DECIMALS)
        value_counts = value_counts.filter(col(column).between(lower, upper))
        (next_fences,) = column_fences(
            value_counts, [column], multiplier, weight="copies"
        )
        removed_count = fences.count - next_fences.count
        log.append(
            (
                len(log) + 1,
                fences.count,
                fences.q1,
                fences.q3,
                lower,
                upper,
                removed_count,
            )
        )
        if not removed_count:
            break
        fences = next_fences
    return create_summary_df(df.sparkSession, log, _TRIM_LOG_SCHEMA)


def outliers_per_group(
    df: DataFrame, keys: Sequence[str], column: str, multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Return the rows outside their group's exact fences, with the fences added as columns."""
    quartiles_df = grouped_quantiles(df, keys, column, {"q1": 0.25, "q3": 0.75})
    lower, upper = fence_bounds(col("q1"), col("q3"), multiplier)
    fences_df = quartiles_df.select(
        *keys,
        F.round(lower, FENCE_DECIMALS).alias("lower_fence"),
        F.round(upper, FENCE_DECIMALS).alias("upper_fence"),
    )
    joined_df = salted_join(df, fences_df, keys, nulls_match=True)
    return joined_df.filter(
        ~col(column).between(col("lower_fence"), col("upper_fence"))
    )
