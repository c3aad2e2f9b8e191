"""Streaming aggregation jobs and readers for the summary tables they maintain."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, struct
from pyspark.sql.streaming import StreamingQuery

from bankmart import schema
from bankmart.functions import clock, measures
from bankmart.functions.age import age_at_transaction, is_plausible_age
from bankmart.functions.bands import FREQUENCY_CATEGORIES
from bankmart.functions.columns import any_of
from bankmart.functions.dates import to_local_date, year_and_quarter
from bankmart.operators.joins import prefilter_by_keys
from bankmart.reports.rollup import joined_spend, roll_up_totals
from bankmart.reports.spending import format_gender_by_quarter
from bankmart.sources.versioned import VersionedTables
from bankmart.streaming.runner import StreamSink, read_summary

CUSTOMER_TABLE = "current_customers"
HOURLY_TABLE = "location_hours"
QUARTERLY_TABLE = "gender_quarters"
QUALITY_TABLE = "feed_quality"


def track_customers(staged: DataFrame, sink: StreamSink) -> StreamingQuery:
    """Maintain each customer's latest attributes and record count.

    Attributes are stored with their event time, so a late record is counted but never overwrites
    a newer one. ``current_customers`` is up to date after each micro-batch.
    """
    attributes = struct(
        *schema.STAGED_EVENT_ORDER, "gender", "location", "account_balance"
    )
    records_df = staged.dropna(subset=["customer_id", "transaction_date"]).select(
        "customer_id", attributes.alias("newest"), lit(1).alias("record_count")
    )
    return sink.keep_summary(
        records_df,
        CUSTOMER_TABLE,
        summarise=_aggregate_by_customer,
        combine=_aggregate_by_customer,
    )


def _aggregate_by_customer(rows: DataFrame) -> DataFrame:
    return rows.groupBy("customer_id").agg(
        F.max("newest").alias("newest"), F.sum("record_count").alias("record_count")
    )


def current_customers(store: VersionedTables) -> DataFrame:
    return read_summary(store, CUSTOMER_TABLE, _aggregate_by_customer).select(
        "customer_id",
        "newest.gender",
        "newest.location",
        "newest.account_balance",
        col("newest.transaction_date").alias("last_transaction_date"),
        "record_count",
        FREQUENCY_CATEGORIES.label("record_count").alias("frequency_category"),
    )


def track_location_hours(staged: DataFrame, sink: StreamSink) -> StreamingQuery:
    """Maintain spending totals by location and event-time hour, including all late records."""
    hour_start = clock.hour_start("transaction_date", "transaction_time").alias(
        "hour_start"
    )
    return sink.keep_summary(
        staged.select("location", hour_start, "amount").dropna(subset="hour_start"),
        HOURLY_TABLE,
        summarise=lambda batch_df: batch_df.groupBy("location", "hour_start").agg(
            *measures.spend_aggregates()
        ),
        combine=_aggregate_by_location_hour,
    )


def _aggregate_by_location_hour(totals: DataFrame) -> DataFrame:
    return roll_up_totals(totals, ["location", "hour_start"])


def location_hours(store: VersionedTables) -> DataFrame:
    return read_summary(store, HOURLY_TABLE, _aggregate_by_location_hour).select(
        "location",
        "hour_start",
        "transaction_count",
        "total_amount",
        measures.mean_amount().alias("avg_amount"),
    )


def track_gender_quarters(
    staged: DataFrame, customers_df: DataFrame, sink: StreamSink
) -> StreamingQuery:
    """Maintain spending totals by quarter and gender, looking up gender in the customer table."""
    quarter_cols = ["year", "quarter"]
    transactions_df = (
        staged.dropna(subset=["transaction_id", "transaction_date"])
        .withColumns(year_and_quarter("transaction_date"))
        .select("customer_id", *quarter_cols, "amount")
    )

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        batch_customers_df = prefilter_by_keys(
            customers_df, batch_df.select("customer_id").distinct()
        )
        return joined_spend(batch_df, batch_customers_df, quarter_cols, ["gender"])

    return sink.keep_summary(
        transactions_df, QUARTERLY_TABLE, aggregate_batch, _aggregate_by_gender_quarter
    )


def _aggregate_by_gender_quarter(totals: DataFrame) -> DataFrame:
    return roll_up_totals(totals, ["year", "quarter", "gender"])


def gender_quarters(store: VersionedTables) -> DataFrame:
    return format_gender_by_quarter(
        read_summary(store, QUARTERLY_TABLE, _aggregate_by_gender_quarter)
    )


def track_feed_quality(
    staged: DataFrame, sink: StreamSink, late_after_seconds: int = clock.SECONDS_PER_DAY
) -> StreamingQuery:
    """Maintain counts of incomplete, implausible and late records by arrival date.

    The state holds only one row per day, so the table is fully overwritten after each micro-batch.
    """
    delay_seconds = clock.seconds_until(
        "arrived_at", "transaction_date", "transaction_time"
    )
    daily_metrics_df = staged.groupBy(
        to_local_date("arrived_at").alias("arrival_day")
    ).agg(
        count("*").alias("row_count"),
        count_if(any_of(map(isnull, staged.columns))).alias("incomplete_rows"),
        count_if(~is_plausible_age(age_at_transaction())).alias("bad_age_rows"),
        count_if(delay_seconds > late_after_seconds).alias("late_rows"),
        F.max(delay_seconds).alias("max_delay_seconds"),
    )
    return sink.start(
        daily_metrics_df,
        lambda batch_df, txn: txn.replace(QUALITY_TABLE, batch_df),
        output_mode="complete",
    )
