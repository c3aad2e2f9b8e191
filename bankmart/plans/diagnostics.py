"""Cleaning diagnostics: rejected rows, row counts per stage and profile comparisons."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)

from bankmart.functions.columns import explode_rows, first_match
from bankmart.functions.dates import year_and_month
from bankmart.functions.text import null_if_missing, parse_number
from bankmart.operators.dedup import deduplicate_with_counts
from bankmart.operators.mapping import stack_tables
from bankmart.operators.outliers import Fences, remove_outliers
from bankmart.plans.cleaning import (
    RejectionReason,
    normalize_for_dedup,
    validate_rows,
    validate_per_profile,
    get_cleaned_rows,
)
from bankmart.plans.profiles import CONFORMED, STRICT, CleaningProfile
from bankmart.session import run_in_parallel
from bankmart.sources.targets import Target, replace_tables
from bankmart.star import Star
from bankmart.workspace import written

REJECTED_TABLE = "rejected_rows"
ACCEPTED_TABLE = "accepted_rows"

_STAGES = (
    "raw",
    "complete",
    "distinct",
    "gender",
    "dates",
    "age",
    "balance_outliers",
    "amount_outliers",
    "age_outliers",
    "newest",
)
_STAGE_NO = {stage: number for number, stage in enumerate(_STAGES, start=1)}
_REJECTING_STAGE = {
    RejectionReason.MISSING: "complete",
    RejectionReason.BAD_NUMBER: "complete",
    RejectionReason.BAD_GENDER: "gender",
    RejectionReason.BAD_BIRTH_DATE: "dates",
    RejectionReason.BAD_TRANSACTION_DATE: "dates",
    RejectionReason.TOO_YOUNG: "age",
    RejectionReason.TOO_OLD: "age",
}
_OUTLIER_STAGE = {
    "account_balance": "balance_outliers",
    "amount": "amount_outliers",
    "age": "age_outliers",
}


def quarantine_rejected_rows(
    feed: DataFrame, profile: CleaningProfile, target: Target
) -> None:
    """Write every feed row to the accepted or rejected table, using the profile's row-level rules.

    Rejected rows include a ``reason`` so that the sender can correct them.
    """
    validated_df = written(validate_rows(feed, profile).select(*feed.columns, "reason"))
    rejected_df = validated_df.filter(isnotnull("reason"))
    accepted_df = validated_df.filter(isnull("reason")).drop("reason")
    replace_tables([target], {REJECTED_TABLE: rejected_df, ACCEPTED_TABLE: accepted_df})


def build_reconciliation_report(feed: DataFrame) -> DataFrame:
    """Summarize the feed's row counts and amounts by outcome of the conformed load.

    An ``outcome`` is ``loaded``, ``copy`` or a rejection reason. The outcomes sum to the feed
    totals and ``loaded`` matches the fact table, so every difference between the two is explained.
    """
    distinct_df = deduplicate_with_counts(
        normalize_for_dedup(validate_rows(feed, CONFORMED), CONFORMED)
    )
    loaded_count = isnull("reason").cast("bigint")
    outcomes = explode_rows(
        [
            {"outcome": "loaded", "rows": loaded_count},
            {
                "outcome": coalesce("reason", lit("copy")),
                "rows": col("copies") - loaded_count,
            },
        ]
    )
    row_count = col("rows")
    return (
        distinct_df.select(outcomes, "amount")
        .filter(row_count > 0)
        .groupBy("outcome")
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(when(isnull("amount"), row_count).otherwise(0)).alias(
                "rows_without_amount"
            ),
            F.sum(row_count * col("amount")).alias("total_amount"),
        )
    )


def strict_funnel(feed: DataFrame) -> DataFrame:
    """Report remaining rows, removed rows and remaining customers per stage of the strict load.

    Rather than counting after each stage, this tags every row with the stage that drops it and
    aggregates the tags once.
    """
    distinct_df = deduplicate_with_counts(
        normalize_for_dedup(validate_rows(feed, STRICT), STRICT)
    )
    customer_id = null_if_missing("customer_id").alias("customer_id")
    df = written(
        distinct_df.select(customer_id, *STRICT.outlier_columns, "reason", "copies")
    )
    valid_df = df.filter(isnull("reason"))
    _, fences = remove_outliers(valid_df, STRICT.outlier_columns, STRICT.outlier_reach)

    tagged_df = df.withColumn("dropped_at", _first_failed_stage(fences))
    customer_counts = tagged_df.groupBy("customer_id").agg(
        *(_rows_remaining_after(s).alias(s) for s in _STAGES)
    )

    def count_remaining(stage: str) -> Column:
        return coalesce(F.sum(stage), lit(0))

    return customer_counts.agg(
        explode_rows(
            {
                "stage_no": lit(_STAGE_NO[stage]).cast("bigint"),
                "stage": stage,
                "rows_left": count_remaining(stage),
                "rows_removed": count_remaining(previous) - count_remaining(stage),
                "customers_left": count(when(col(stage) > 0, col("customer_id"))),
            }
            for previous, stage in zip(("raw", *_STAGES), _STAGES)
        )
    )


def _first_failed_stage(fences: Sequence[Fences]) -> Column:
    """Return the number of the first stage a row fails, ignoring deduplication, or the last stage."""
    rejections = [
        (col("reason") == reason.value, stage)
        for reason, stage in _REJECTING_STAGE.items()
    ]
    outliers = [(~step.keeps(), _OUTLIER_STAGE[step.column]) for step in fences]
    cases = [
        (condition, _STAGE_NO[stage]) for condition, stage in rejections + outliers
    ]
    return first_match(cases, otherwise=_STAGE_NO["newest"])


def _rows_remaining_after(stage: str) -> Column:
    """Count a customer's rows remaining after the stage."""
    stage_no = _STAGE_NO[stage]
    if stage == "newest":
        return F.max((col("dropped_at") == stage_no).cast("bigint"))
    row_count = col("copies") if stage_no < _STAGE_NO["distinct"] else lit(1)
    return F.sum(when(col("dropped_at") > stage_no, row_count).otherwise(0))


def compare_profiles(
    feed: DataFrame, profiles: Mapping[str, CleaningProfile]
) -> DataFrame:
    """Summarize each profile's cleaned rows by month, using that profile's date parsing rules."""
    validated_by_profile = validate_per_profile(feed, profiles, split=True)

    def apply_profile(name: str, profile: CleaningProfile) -> DataFrame:
        amount = (
            col("amount") if profile.typed else parse_number("amount").alias("amount")
        )
        cleaned_df = get_cleaned_rows(validated_by_profile[name], profile)
        return cleaned_df.select("customer_id", "transaction_date", "age", amount)

    combined_df = stack_tables(
        {name: apply_profile(name, profile) for name, profile in profiles.items()},
        "profile",
    )
    # A day-of-month bitmask counts distinct days without a second distinct aggregation.
    day_bit = expr("shiftleft(1L, day(transaction_date))")
    return (
        combined_df.withColumns(year_and_month("transaction_date"))
        .groupBy("profile", "year", "month")
        .agg(
            count("*").alias("row_count"),
            count_distinct("customer_id").alias("customers"),
            bit_count(bit_or(day_bit)).cast("bigint").alias("days"),
            avg("age").alias("avg_age"),
            F.sum("amount").alias("total_amount"),
        )
    )


def compare_reports(
    feed: DataFrame,
    profiles: Mapping[str, CleaningProfile],
    report_fn: Callable[[Star], DataFrame],
) -> DataFrame:
    """Run the same report on each profile's star schema, without persisting the star tables."""
    validated_by_profile = validate_per_profile(feed, profiles)

    def run_report(name: str) -> DataFrame:
        profile = profiles[name]
        cleaned_df = get_cleaned_rows(validated_by_profile[name], profile)
        # Selecting the latest rows needs a shuffle. Other profiles only filter materialized rows.
        star = profile.star(written(cleaned_df) if profile.newest_only else cleaned_df)
        return report_fn(star.with_report_types())

    reports = run_in_parallel(
        feed.sparkSession, [partial(run_report, name) for name in profiles]
    )
    return stack_tables(dict(zip(profiles, reports)), "profile")
