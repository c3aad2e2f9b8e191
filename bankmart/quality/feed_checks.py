"""Data quality checks to run on the raw feed before loading it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count, count_if, lit, when

from bankmart import schema
from bankmart.functions import text
from bankmart.functions.clock import is_valid_hhmmss
from bankmart.functions.columns import explode_rows, is_true
from bankmart.functions.dates import DAY_FIRST, FIXED_FORMAT, MONTH_FIRST, parse_date
from bankmart.operators.dedup import deduplicate_with_counts
from bankmart.operators.joins import salted_join


def _format_checks() -> dict[str, Column]:
    return {
        "transaction_id": text.is_full_match("transaction_id", "T[0-9]+"),
        "customer_id": text.is_full_match("customer_id", "C[0-9]+"),
        # A flexible rule parses any date that is valid in either field order.
        "customer_dob": parse_date("customer_dob", DAY_FIRST).isNotNull(),
        "gender": col("gender").isin(*schema.GENDERS),
        "location": lit(True),
        "account_balance": text.is_full_match("account_balance", text.NUMBER_PATTERN),
        "transaction_date": parse_date("transaction_date", FIXED_FORMAT).isNotNull(),
        "transaction_time": is_valid_hhmmss(text.parse_integer("transaction_time")),
        "amount": text.is_full_match("amount", text.NUMBER_PATTERN),
    }


def check_values(feed: DataFrame) -> DataFrame:
    """Count ``ok``, ``missing`` and ``invalid`` values per column, with the minimum of each."""
    # Put each check in its own column: inside a CASE, Spark would recompute common subexpressions.
    flagged_df = feed.withColumns(
        {f"{name}_missing": text.is_missing(name) for name in schema.FEED_COLUMNS}
        | {f"{name}_has_form": is_valid for name, is_valid in _format_checks().items()}
    )
    # Use a global aggregate: a grouped min over strings would make Spark sort the whole input.
    status_counts = flagged_df.agg(
        explode_rows(
            row for name in schema.FEED_COLUMNS for row in _status_aggregates(name)
        )
    )
    return status_counts.filter(col("row_count") > 0)


def _status_aggregates(name: str) -> list[dict[str, object]]:
    is_missing = col(f"{name}_missing")
    is_valid = is_true(col(f"{name}_has_form"))
    statuses = {
        "missing": is_missing,
        "ok": ~is_missing & is_valid,
        "invalid": ~is_missing & ~is_valid,
    }
    return [
        {
            "column_name": name,
            "status": status,
            "row_count": count_if(condition),
            "example": F.min(when(condition, col(name))),
        }
        for status, condition in statuses.items()
    ]


def compare_date_parsers(feed: DataFrame) -> DataFrame:
    """Parse each distinct date string with all three rules and flag ambiguous day/month order.

    The strings are deduplicated and counted first, so each is parsed only once.
    """
    date_strings = feed.unpivot(
        [], list(schema.DATE_COLUMNS), "column_name", "date_text"
    )
    date_counts = deduplicate_with_counts(date_strings).withColumnRenamed(
        "copies", "row_count"
    )
    rules = {
        "month_first": MONTH_FIRST,
        "day_first": DAY_FIRST,
        "fixed_format": FIXED_FORMAT,
    }
    return (
        date_counts.filter(~text.is_missing("date_text"))
        .withColumns(
            {name: parse_date("date_text", rule) for name, rule in rules.items()}
        )
        .withColumn("ambiguous", is_true(col("month_first") != col("day_first")))
    )


def find_conflicting_transactions(feed: DataFrame) -> DataFrame:
    """Return transaction IDs with multiple distinct versions, and the columns that differ.

    All missing-value tokens are treated as equal. Most IDs occur once, so the IDs are counted
    first and only rows with a duplicate ID are compared.
    """
    keyed_df = feed.filter(~text.is_missing("transaction_id"))
    duplicate_ids = deduplicate_with_counts(keyed_df.select("transaction_id")).filter(
        col("copies") > 1
    )
    value_columns = [name for name in schema.FEED_COLUMNS if name != "transaction_id"]
    # Replace nulls with empty strings, because min and max ignore nulls.
    records = salted_join(
        keyed_df, duplicate_ids, ["transaction_id"], "left_semi"
    ).select(
        "transaction_id",
        *(
            coalesce(text.null_if_missing(name), lit("")).alias(name)
            for name in value_columns
        ),
    )
    differing_columns = [
        when(F.min(name) != F.max(name), name) for name in value_columns
    ]
    return (
        deduplicate_with_counts(records)
        .groupBy("transaction_id")
        .agg(
            count("*").alias("versions"),
            F.sum("copies").alias("row_count"),
            concat_ws(",", *differing_columns).alias("differing_columns"),
        )
        .filter(col("versions") > 1)
    )
