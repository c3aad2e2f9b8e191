"""Entry points that backfill the streaming jobs from tables in a data directory.

Each streams its source table in several micro-batches using the given ``mode``, and returns the
output table that the job writes under the cluster's checkpoint directory.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from bankmart.operators.outliers import column_fences
from bankmart.sources.tables import (
    CSV_LINES,
    MART_CUSTOMERS,
    MART_TRANSACTIONS,
    STAGED_TRANSACTIONS,
    TABLE_COLUMNS,
    read_table,
    table_path,
)
from bankmart.sources.versioned import VersionedTables
from bankmart.streaming import records, summaries
from bankmart.streaming.inbox import BackfillMode, backfill
from bankmart.streaming.runner import StreamSink

_ARRIVAL_COLUMN = {CSV_LINES: "delivered_at", STAGED_TRANSACTIONS: "arrived_at"}


def _backfill(
    spark: SparkSession,
    data_dir: str,
    mode: BackfillMode,
    job: Callable[[DataFrame, StreamSink], StreamingQuery],
    source: str = STAGED_TRANSACTIONS,
) -> StreamSink:
    sink = StreamSink(VersionedTables.fresh(spark, "stream"))
    path = table_path(data_dir, source)
    columns = TABLE_COLUMNS[source]
    backfill(
        spark, path, columns, _ARRIVAL_COLUMN[source], lambda df: job(df, sink), mode
    )
    return sink


def stream_clean_feed(
    spark: SparkSession, data_dir: str, mode: BackfillMode = BackfillMode.REPLAY
) -> DataFrame:
    """Return the CSV lines that pass validation as typed records, and quarantine the rest."""
    sink = _backfill(spark, data_dir, mode, records.clean_lines, CSV_LINES)
    return sink.read(records.CLEAN_TABLE)


def stream_dedup_transactions(
    spark: SparkSession, data_dir: str, mode: BackfillMode = BackfillMode.REPLAY
) -> DataFrame:
    """Return the staged transactions with redelivered duplicates removed."""
    sink = _backfill(spark, data_dir, mode, records.deduplicate_transactions)
    return sink.read(records.DISTINCT_TABLE)


def stream_outlier_alerts(
    spark: SparkSession, data_dir: str, mode: BackfillMode = BackfillMode.REPLAY
) -> DataFrame:
    """Return alerts for staged amounts outside the outlier bounds of the stored transactions."""
    (bounds,) = column_fences(
        read_table(spark, data_dir, MART_TRANSACTIONS), ["amount"]
    )

    def start_job(staged: DataFrame, sink: StreamSink) -> StreamingQuery:
        return records.alert_on_outliers(staged, bounds, sink)

    return _backfill(spark, data_dir, mode, start_job).read(records.ALERT_TABLE)


def stream_upsert_customers(
    spark: SparkSession, data_dir: str, mode: BackfillMode = BackfillMode.REPLAY
) -> DataFrame:
    """Return each customer's latest attributes and frequency category."""
    sink = _backfill(spark, data_dir, mode, summaries.track_customers)
    return summaries.current_customers(sink.store)


def stream_location_hour_totals(
    spark: SparkSession, data_dir: str, mode: BackfillMode = BackfillMode.REPLAY
) -> DataFrame:
    """Return transaction counts and totals by location and event-time hour."""
    sink = _backfill(spark, data_dir, mode, summaries.track_location_hours)
    return summaries.location_hours(sink.store)


def stream_gender_quarter(
    spark: SparkSession, data_dir: str, mode: BackfillMode = BackfillMode.REPLAY
) -> DataFrame:
    """Return the gender-by-quarter report for staged transactions that match a stored customer."""
    customers_df = read_table(spark, data_dir, MART_CUSTOMERS)

    def start_job(staged: DataFrame, sink: StreamSink) -> StreamingQuery:
        return summaries.track_gender_quarters(staged, customers_df, sink)

    return summaries.gender_quarters(_backfill(spark, data_dir, mode, start_job).store)


def stream_feed_quality(
    spark: SparkSession, data_dir: str, mode: BackfillMode = BackfillMode.REPLAY
) -> DataFrame:
    """Return counts of incomplete, implausible and late records by arrival date."""
    sink = _backfill(spark, data_dir, mode, summaries.track_feed_quality)
    return sink.read(summaries.QUALITY_TABLE)
