"""Data profiling for any table. Only null counts as missing, so nullify a raw feed's tokens first.

The ``has_counts`` parameter indicates that the input comes from ``deduplicate_with_counts``.
"""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    date_from_unix_date,
    desc,
    floor,
    isnotnull,
    isnull,
    length,
    lit,
    stddev_samp,
    unix_date,
    when,
)

from bankmart.functions.columns import any_of, explode_rows, coalesce_zero
from bankmart.functions.measures import mode_with_count
from bankmart.operators.dedup import deduplicate_with_counts
from bankmart.operators.quantiles import exact_quantiles
from bankmart.session import create_summary_df

_QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
_COLUMN_PROFILE_SCHEMA = {
    "column_name": "string",
    "column_no": "bigint",
    "data_type": "string",
    "non_null": "bigint",
    "nulls": "bigint",
}


def column_profile(df: DataFrame) -> DataFrame:
    """Return each column's position, data type, and non-null and null counts."""
    return df.agg(
        explode_rows(
            {
                "column_name": name,
                "column_no": lit(position).cast("bigint"),
                "data_type": data_type.removesuffix("_ntz"),
                "non_null": count(name),
                "nulls": count("*") - count(name),
            }
            for position, (name, data_type) in enumerate(df.dtypes, start=1)
        )
    )


def duplicate_profile(df: DataFrame) -> DataFrame:
    """Return a single row with counts of duplicate rows and of distinct rows containing nulls."""
    metrics = _duplicate_metrics(df.columns)
    return deduplicate_with_counts(df).agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )


def count_metrics(
    columns: Sequence[str], count_col: str = "copies"
) -> dict[str, Column]:
    """Return the aggregates that ``build_count_profiles`` needs, to be computed in one pass.

    Apply them to ``deduplicate_with_counts`` output. Rows with a null ``count_col`` are ignored.
    """
    null_counts = (
        coalesce_zero(F.sum(when(isnull(name), col(count_col)))) for name in columns
    )
    return _duplicate_metrics(columns, count_col) | {"nulls": array(*null_counts)}


def build_count_profiles(
    df: DataFrame, metrics: Mapping[str, Any]
) -> dict[str, DataFrame]:
    """Build ``column_profile`` and ``duplicate_profile`` from precomputed ``count_metrics``."""
    totals = {name: value for name, value in metrics.items() if name != "nulls"}
    column_stats = [
        (
            name,
            position,
            data_type.removesuffix("_ntz"),
            totals["total_rows"] - nulls,
            nulls,
        )
        for position, ((name, data_type), nulls) in enumerate(
            zip(df.dtypes, metrics["nulls"]), 1
        )
    ]
    spark = df.sparkSession
    totals_schema = dict.fromkeys(totals, "bigint")
    return {
        "column_profile": create_summary_df(
            spark, column_stats, _COLUMN_PROFILE_SCHEMA
        ),
        "duplicate_profile": create_summary_df(
            spark, [list(totals.values())], totals_schema
        ),
    }


def _duplicate_metrics(
    columns: Sequence[str], count_col: str = "copies"
) -> dict[str, Column]:
    return {
        "total_rows": coalesce_zero(F.sum(count_col)),
        "distinct_rows": count(count_col),
        "duplicate_rows": coalesce_zero(F.sum(col(count_col) - 1)),
        "most_copies": coalesce_zero(F.max(count_col)),
        "incomplete_rows": count_if(
            isnotnull(count_col) & any_of(map(isnull, columns))
        ),
    }


def _count_values(
    df: DataFrame,
    columns: Sequence[str],
    weights: Mapping[str, Column] | None = None,
    name_type: str = "string",
) -> DataFrame:
    """Count occurrences of each value per column, including null, in one scan and one shuffle.

    Counts are returned in ``row_count``, or in one column per named row weight in ``weights``.
    """
    weights = weights or {"row_count": lit(1)}
    string_cols = (col(name).cast("string") for name in columns)
    weight_cols = {f"_{name}": weight for name, weight in weights.items()}
    strings_df = df.select(
        *(weight.alias(name) for name, weight in weight_cols.items()), *string_cols
    )
    unpivoted_df = strings_df.unpivot(
        list(weight_cols), list(columns), "column_name", "value_text"
    )
    totals = (F.sum(f"_{name}").alias(name) for name in weights)
    return unpivoted_df.groupBy(col("column_name").cast(name_type), "value_text").agg(
        *totals
    )


def _with_every_column(counts: DataFrame, columns: Sequence[str | int]) -> DataFrame:
    """Add a zero-count row per column so that columns with no values are still reported."""
    zero_counts = [0 for _ in counts.drop("column_name", "value_text").columns]
    zero_rows = [(name, None, *zero_counts) for name in columns]
    return counts.unionByName(
        create_summary_df(counts.sparkSession, zero_rows, dict(counts.dtypes))
    )


def value_frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the frequency of each non-null value per column, most frequent first."""
    counts = _count_values(df, columns).filter(isnotnull("value_text"))
    return counts.orderBy("column_name", desc("row_count"), "value_text")


def text_profile(
    df: DataFrame,
    columns: Sequence[str],
    has_counts: bool = False,
    stages: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return each column's non-null count, exact distinct count and most frequent value.

    Args:
        stages: row weight for each named stage. All stages share one scan and one shuffle,
            and the result has one row per column and ``stage``.
    """
    weights = stages or {"row_count": col("copies") if has_counts else lit(1)}

    def build_stage_metrics(stage: str) -> dict[str, object]:
        value = when(col(stage) > 0, col("value_text"))
        top_value, top_count = mode_with_count(value, stage)
        return {
            "stage": stage,
            "value_count": F.sum(stage),
            "unique_count": count(value),
            "top_value": top_value,
            "top_count": top_count,
        }

    # The column label is stored with every distinct value, so use an integer index until the end.
    indexed_cols = {str(index): col(name) for index, name in enumerate(columns)}
    counts = _count_values(
        df.withColumns(indexed_cols), list(indexed_cols), weights, name_type="int"
    )
    profile_df = (
        _with_every_column(counts.filter(isnotnull("value_text")), range(len(columns)))
        .groupBy("column_name")
        .agg(explode_rows(map(build_stage_metrics, weights)))
        .withColumn("column_name", lit(list(columns))[col("column_name")])
    )
    return profile_df if stages else profile_df.drop("stage")


def content_profile(df: DataFrame) -> DataFrame:
    """Return per-column metrics for detecting data loss or corruption in a copy of the table."""
    text_columns = [name for name, data_type in df.dtypes if data_type == "string"]
    total_length = coalesce_zero(F.sum(length("value_text") * col("row_count")))
    return (
        _with_every_column(_count_values(df, df.columns), df.columns)
        .groupBy("column_name")
        .agg(
            F.sum("row_count").alias("row_count"),
            coalesce_zero(F.sum(when(isnotnull("value_text"), col("row_count")))).alias(
                "non_null"
            ),
            count("value_text").alias("distinct_values"),
            when(col("column_name").isin(text_columns), total_length).alias(
                "text_length"
            ),
        )
    )


def numeric_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's count, mean, sample standard deviation, min, max and exact quartiles."""
    return df.agg(
        explode_rows(
            {
                "column_name": name,
                "value_count": count(name),
                "mean": avg(name),
                "std": stddev_samp(name),
                "min_value": F.min(name).cast("double"),
                **{
                    q: lit(values.quantile(p)).cast("double")
                    for q, p in _QUARTILES.items()
                },
                "max_value": F.max(name).cast("double"),
            }
            for name, values in exact_quantiles(
                df, columns, list(_QUARTILES.values())
            ).items()
        )
    )


def date_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each date column's count, and its mean, min, max and quartiles as dates."""
    epoch_days_df = df.select(*(unix_date(name).alias(name) for name in columns))
    metric_names = ("mean", "min_value", *_QUARTILES, "max_value")
    return numeric_profile(epoch_days_df, columns).select(
        "column_name",
        "value_count",
        *(
            date_from_unix_date(floor(name).cast("int")).alias(name)
            for name in metric_names
        ),
    )
