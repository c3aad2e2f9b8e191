"""Clean the raw text feed according to a cleaning profile.

All row-level rules are applied in one pass before any shuffle. Cross-row rules follow:
deduplication, outlier removal and selecting each customer's latest row.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from enum import Enum
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    dense_rank,
    isnotnull,
    isnull,
    lead,
    lit,
    rank,
    row_number,
    struct,
    when,
)

from bankmart import schema
from bankmart.functions import age, text
from bankmart.functions.columns import any_of, first_match, coalesce_zero
from bankmart.functions.dates import parse_date
from bankmart.operators.dedup import last_per_key
from bankmart.operators.mapping import Tables, with_pushdown_barrier
from bankmart.operators.outliers import remove_outliers
from bankmart.plans.profiles import CleaningProfile
from bankmart.sources.csv_format import with_csv_fields
from bankmart.sources.deliveries import is_well_formed
from bankmart.sources.feed import parse_numeric_columns
from bankmart.workspace import written, materialize_with_metrics

CLEANED_COLUMNS = (*schema.FEED_COLUMNS, "age")

# Columns that every profile compares by their raw values.
_VERBATIM_COLUMNS = ("customer_id", "transaction_id", "gender", "location")

# Maps feed columns to raw columns in an itemised table. Numbers keep only a true/null presence flag.
RAW_TEXT_COLUMNS = (
    {name: name for name in schema.FEED_COLUMNS}
    | {name: f"{name}_text" for name in schema.DATE_COLUMNS}
    | {name: f"has_{name}" for name in schema.NUMBER_COLUMNS}
)

# Flags a validated row that has no duplicates under any profile. It may be null for a row
# that every profile rejects.
_UNIQUE_FLAG_COLUMN = "_unique"


class RejectionReason(str, Enum):
    """Why a row is rejected. A row that fails several rules gets the first reason listed."""

    MALFORMED = "malformed"
    MISSING = "missing"
    BAD_NUMBER = "bad_number"
    BAD_GENDER = "bad_gender"
    BAD_BIRTH_DATE = "bad_birth_date"
    BAD_TRANSACTION_DATE = "bad_transaction_date"
    TOO_YOUNG = "too_young"
    TOO_OLD = "too_old"


@dataclass(frozen=True)
class CleaningCounts:
    """Counts of rejected rows by reason, dropped duplicates and distinct valid rows."""

    rejected: dict[str, int]
    copies: int
    valid: int


@dataclass(frozen=True)
class CleaningResult:
    """The distinct valid rows, the row counts, the materialized table and its metrics."""

    rows: DataFrame
    tally: CleaningCounts
    table: DataFrame
    figures: dict[str, Any]


def parsed(name: str) -> str:
    """Return the name of the column that holds a raw text column's parsed value."""
    return f"parsed_{name}"


def validate_rows(
    feed: DataFrame, profile: CleaningProfile, stop_on_unreadable: bool = False
) -> DataFrame:
    """Apply the row-level validation rules. Also supports streaming DataFrames.

    Keeps all rows and columns, and adds ``parsed_<column>`` for each column that the profile
    parses, ``age``, and ``reason``, which is null for valid rows.
    """
    return judge(feed.withColumns(parsed_columns(profile, stop_on_unreadable)), profile)


def validate_per_profile(
    feed: DataFrame, profiles: Mapping[str, CleaningProfile], split: bool = False
) -> Tables:
    """Validate the feed's distinct rows per profile, returning views of one materialized table.

    Each column is parsed once per parsing rule. The profiles also share duplicate detection, so
    ``get_cleaned_rows`` does not shuffle or materialize the whole feed again for each of them.

    Args:
        split: partition the table into unique rows, potential duplicates and rows that every
            profile rejects. This writes more files, but lets ``get_cleaned_rows`` prune partitions.
    """
    shared_names = {}
    parse_exprs = {}
    views = {name: {} for name in profiles}
    for name, profile in profiles.items():
        date_rules = dict(zip(map(parsed, schema.DATE_COLUMNS), profile.date_rules()))
        for column, expr in parsed_columns(profile).items():
            shared_name = shared_names.setdefault(
                (column, date_rules.get(column)), f"reading_{len(shared_names)}"
            )
            parse_exprs[shared_name] = expr
            views[name][column] = col(shared_name)

    df = _read_distinct_rows(feed, parse_exprs)
    for index, (name, profile) in enumerate(profiles.items()):
        aliases = {column: f"{column}_{index}" for column in ("age", "reason")}
        validated_df = _with_age_and_reason(df.withColumns(views[name]), profile)
        df = validated_df.drop(*views[name]).withColumnsRenamed(aliases)
        views[name] |= {column: col(alias) for column, alias in aliases.items()}
    if split:
        passes_any = any_of(isnull(view["reason"]) for view in views.values())
        flagged_df = df.withColumn(
            _UNIQUE_FLAG_COLUMN, when(passes_any, col(_UNIQUE_FLAG_COLUMN))
        )
        materialized_df = written(flagged_df, split_by=_UNIQUE_FLAG_COLUMN)
    else:
        materialized_df = written(df)
    return {
        name: materialized_df.withColumns(view).select(
            *feed.columns, *view, _UNIQUE_FLAG_COLUMN
        )
        for name, view in views.items()
    }


def _read_distinct_rows(feed: DataFrame, parse_exprs: dict[str, Column]) -> DataFrame:
    """Parse the distinct rows and flag those that are unique on the verbatim and numeric columns.

    Dates are excluded from the comparison because date equality depends on the profile. Rows are
    range-partitioned by customer first, so later per-customer aggregations benefit from partial
    aggregation before their shuffles. A heavily skewed customer is split across partitions.
    """
    dedup_keys = (*_VERBATIM_COLUMNS, "_numbers")
    # The window separates parsing from validation, whose combined generated code is too large for
    # the JVM to compile as one method.
    return (
        feed.distinct()
        .withColumn("_numbers", F.hash(*parse_numeric_columns().values()))
        .repartitionByRange(*dedup_keys)
        .withColumns(parse_exprs)
        .withColumn(
            _UNIQUE_FLAG_COLUMN, count("*").over(Window.partitionBy(*dedup_keys)) == 1
        )
        .drop("_numbers")
    )


def validate_lines(data_lines: DataFrame, profile: CleaningProfile) -> DataFrame:
    """Apply ``validate_rows`` to the raw lines of delivered files, flagging malformed lines."""
    # A malformed line must not reach the parser, where it could corrupt subsequent lines.
    records_df = data_lines.withColumn(
        "record", when(is_well_formed(), col("line_text"))
    )
    validated_df = validate_rows(
        with_csv_fields(records_df, "record", schema.FEED_COLUMNS), profile
    )
    return flag_malformed(validated_df, isnull("record")).drop("record")


def flag_malformed(validated_df: DataFrame, malformed: Column) -> DataFrame:
    reason = when(malformed, RejectionReason.MALFORMED.value).otherwise(col("reason"))
    return validated_df.withColumn("reason", reason)


def parsed_columns(
    profile: CleaningProfile, stop_on_unreadable: bool = False
) -> dict[str, Column]:
    """Build the ``parsed_<column>`` expressions. This is the first step of ``validate_rows``."""
    exprs = {
        "customer_dob": parse_date("customer_dob", profile.birth_date),
        "transaction_date": parse_date("transaction_date", profile.transaction_date),
        **(parse_numeric_columns() if profile.typed else {}),
    }
    if stop_on_unreadable:
        for name in profile.guarded_columns:
            exprs[name] = text.fail_if_unparseable(name, exprs[name])
    return {parsed(name): expr for name, expr in exprs.items()}


def judge(rows: DataFrame, profile: CleaningProfile) -> DataFrame:
    """Add ``age`` and ``reason`` to parsed rows. This is the second step of ``validate_rows``."""
    parsed_names = [
        name for name in map(parsed, schema.FEED_COLUMNS) if name in rows.columns
    ]
    return with_pushdown_barrier(
        _with_age_and_reason(rows, profile), [*parsed_names, "age", "reason"]
    )


def _with_age_and_reason(rows: DataFrame, profile: CleaningProfile) -> DataFrame:
    age_years = age.age_at_transaction(
        *map(parsed, schema.DATE_COLUMNS), profile.repair_same_day
    )
    return rows.withColumn("age", age_years).withColumn(
        "reason", _first_failed_rule(profile)
    )


def _first_failed_rule(profile: CleaningProfile) -> Column:
    is_missing = text.is_missing if profile.typed else text.is_empty
    violations = {
        RejectionReason.MISSING: any_of(map(is_missing, schema.FEED_COLUMNS)),
        RejectionReason.BAD_BIRTH_DATE: isnull(parsed("customer_dob")),
        RejectionReason.BAD_TRANSACTION_DATE: isnull(parsed("transaction_date")),
        RejectionReason.TOO_YOUNG: col("age") < profile.min_age,
        RejectionReason.TOO_OLD: col("age") > profile.max_age,
    }
    if profile.typed:
        violations[RejectionReason.BAD_NUMBER] = any_of(
            isnull(parsed(c)) for c in schema.NUMBER_COLUMNS
        )
    if profile.genders:
        violations[RejectionReason.BAD_GENDER] = ~col("gender").isin(*profile.genders)
    return first_match(
        (violations[reason], reason.value)
        for reason in RejectionReason
        if reason in violations
    )


def cleaned_columns(profile: CleaningProfile) -> list[Column]:
    """Build the ``CLEANED_COLUMNS`` expressions: parsed values, repaired birth date and age."""
    typed_columns = (
        *schema.DATE_COLUMNS,
        *(schema.NUMBER_COLUMNS if profile.typed else ()),
    )
    exprs = {
        name: col(parsed(name) if name in typed_columns else name)
        for name in CLEANED_COLUMNS
    }
    exprs["customer_dob"] = age.repair_birth_date(
        exprs["customer_dob"], exprs["transaction_date"], profile.repair_same_day
    )
    return [expr.alias(name) for name, expr in exprs.items()]


def normalize_for_dedup(
    validated_df: DataFrame, profile: CleaningProfile, *extra_columns: Column
) -> DataFrame:
    """Select the cleaned columns and ``reason`` so that rows are equal exactly when duplicates."""
    text_date_columns = schema.DATE_COLUMNS if profile.dates_compare_as_text else ()
    raw_dates = [col(name).alias(f"{name}_text") for name in text_date_columns]
    return validated_df.select(
        *cleaned_columns(profile), *raw_dates, "reason", *extra_columns
    )


def materialize_valid_rows(
    validated_df: DataFrame,
    profile: CleaningProfile,
    itemised: bool = False,
    **aggregates: Column,
) -> CleaningResult:
    """Materialize the distinct valid rows and count duplicates and rejects in one scan of the feed.

    If the input has a ``copies`` column, it is used as each row's frequency weight.

    Args:
        itemised: also store duplicate and rejected rows, so that one table shows the feed before
            and after cleaning. The rows must come from ``deduplicate_with_counts``.
        aggregates: additional metrics to collect while the table is written.
    """
    is_valid = isnull("reason")
    occurrences = col("copies")
    if itemised:
        output_df = _flag_distinct_rows(validated_df, profile)
        is_retained = col("kept")
        partition_column = "kept"
        totals = {
            reason.value: F.sum(when(col("reason") == reason.value, occurrences))
            for reason in RejectionReason
        }
        rejected = array(
            *(struct(lit(reason), total) for reason, total in totals.items())
        )
    else:
        output_df = _aggregate_duplicates_and_rejects(validated_df, profile)
        is_retained = is_valid
        partition_column = None
        rejected = collect_list(when(~is_valid, struct("reason", occurrences)))
    materialized_df, metrics = materialize_with_metrics(
        output_df,
        partition_column,
        valid=count_if(is_retained),
        passing=coalesce_zero(F.sum(when(is_valid, occurrences))),
        rejected=rejected,
        **aggregates,
    )
    rejected_by_reason = {
        reason: total
        for reason, total in sorted(metrics["rejected"])
        if total is not None
    }
    counts = CleaningCounts(
        rejected_by_reason, metrics["passing"] - metrics["valid"], metrics["valid"]
    )
    return CleaningResult(
        materialized_df.filter(is_retained).select(*CLEANED_COLUMNS),
        counts,
        materialized_df,
        metrics,
    )


def _aggregate_duplicates_and_rejects(
    validated_df: DataFrame, profile: CleaningProfile
) -> DataFrame:
    """Return one row per distinct valid record and per ``reason``, with its count in ``copies``.

    Rejected rows have their values nulled, so they reduce to one row per reason before the shuffle.
    """
    occurrences = col("copies") if "copies" in validated_df.columns else lit(1)
    df = normalize_for_dedup(validated_df, profile, occurrences.alias("copies"))
    value_columns = df.drop("reason", "copies").columns
    is_valid = isnull("reason")
    masked_df = df.withColumns(
        {name: when(is_valid, col(name)) for name in value_columns}
    )
    distinct_df = masked_df.groupBy(*value_columns, "reason").agg(
        F.sum("copies").alias("copies")
    )
    return distinct_df.select(*CLEANED_COLUMNS, "reason", "copies")


def _flag_distinct_rows(validated_df: DataFrame, profile: CleaningProfile) -> DataFrame:
    """Apply ``normalize_for_dedup`` to the feed's distinct rows and flag each cleaning outcome.

    ``kept`` is true for one row per group of valid duplicates. Kept rows that differ only in date
    format are equal after cleaning; one row per such group has their count in ``cleaned_copies``.
    Exact duplicates are already merged, so a window holds only the format variants of one record.
    """
    is_valid = isnull("reason")
    presence_flags = (
        when(isnotnull(c), True).alias(RAW_TEXT_COLUMNS[c])
        for c in schema.NUMBER_COLUMNS
    )
    # Unparseable values all become null, so distinguish rejected rows by a hash of their raw text.
    reject_hash = when(~is_valid, F.hash(*schema.FEED_COLUMNS)).alias("_apart")
    df = normalize_for_dedup(
        validated_df, profile, col("copies"), *presence_flags, reject_hash
    )
    # Adding zero normalizes -0.0 to 0.0, as grouping does.
    df = df.withColumns(
        {c: col(c) + 0.0 for c, dtype in df.dtypes if dtype == "double"}
    )

    raw_date_columns = [
        RAW_TEXT_COLUMNS[c]
        for c in schema.DATE_COLUMNS
        if profile.dates_compare_as_text
    ]
    dedup_window = Window.partitionBy(*schema.FEED_COLUMNS, "_apart").orderBy(
        "reason", *raw_date_columns
    )
    is_first_of_variant = row_number().over(dedup_window) == rank().over(dedup_window)
    is_last = isnull(lead("copies").over(dedup_window))
    outcome_columns = {
        "cleaned_copies": when(is_valid & is_last, dense_rank().over(dedup_window)),
        "kept": is_valid & is_first_of_variant,
    }
    return df.withColumns(outcome_columns).drop("_apart")


def drop_outliers_and_superseded(
    rows: DataFrame, profile: CleaningProfile
) -> DataFrame:
    """Drop outliers and superseded rows from materialized valid rows, if the profile enables it."""
    if profile.outlier_columns:
        rows, _ = remove_outliers(rows, profile.outlier_columns, profile.outlier_reach)
    return (
        last_per_key(rows, ["customer_id"], schema.EVENT_ORDER)
        if profile.newest_only
        else rows
    )


def get_cleaned_rows(validated_df: DataFrame, profile: CleaningProfile) -> DataFrame:
    """Return the validated rows that the profile retains, as ``CLEANED_COLUMNS``."""
    valid_df = validated_df.filter(isnull("reason"))
    if _UNIQUE_FLAG_COLUMN in validated_df.columns:
        # These rows are already materialized, and only potential duplicates need comparing.
        unique_df = valid_df.filter(col(_UNIQUE_FLAG_COLUMN)).select(
            cleaned_columns(profile)
        )
        deduplicated_df = written(
            _deduplicate(valid_df.filter(~col(_UNIQUE_FLAG_COLUMN)), profile)
        )
        return drop_outliers_and_superseded(
            unique_df.unionByName(deduplicated_df), profile
        )
    distinct_df = _deduplicate(valid_df, profile)
    return drop_outliers_and_superseded(
        written(distinct_df) if profile.outlier_columns else distinct_df, profile
    )


def _deduplicate(passing: DataFrame, profile: CleaningProfile) -> DataFrame:
    return normalize_for_dedup(passing, profile).distinct().select(*CLEANED_COLUMNS)


def clean(
    feed: DataFrame, profile: CleaningProfile, stop_on_unreadable: bool = False
) -> DataFrame:
    """Clean the raw text feed with the profile and return the result as ``CLEANED_COLUMNS``."""
    return get_cleaned_rows(validate_rows(feed, profile, stop_on_unreadable), profile)
