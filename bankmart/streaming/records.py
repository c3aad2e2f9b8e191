"""Append-only, record-level streaming jobs: ingestion, cleaning, deduplication and alerting."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, when
from pyspark.sql.streaming import StreamingQuery

from bankmart import schema
from bankmart.functions.columns import double
from bankmart.operators.outliers import Fences
from bankmart.plans.cleaning import cleaned_columns, validate_lines
from bankmart.plans.profiles import CONFORMED
from bankmart.plans.resumable import RECORD_TABLE
from bankmart.sources import deliveries
from bankmart.sources.versioned import Change
from bankmart.streaming.inbox import read_csv_stream
from bankmart.streaming.runner import ROCKSDB_STATE_CONF, StreamSink

CLEAN_TABLE = "clean_records"
QUARANTINE_TABLE = "quarantined_lines"
DISTINCT_TABLE = "distinct_transactions"
ALERT_TABLE = "outlier_alerts"


def load_arriving_files(input_dir: str, sink: StreamSink) -> StreamingQuery:
    """Ingest well-formed records from new CSV files under a directory, with their source paths.

    Spark tracks the paths it has processed and never rereads those files.
    """
    lines = read_csv_stream(sink.store.spark, input_dir)
    return sink.append(deliveries.records(lines), RECORD_TABLE)


def clean_lines(lines: DataFrame, sink: StreamSink) -> StreamingQuery:
    """Append valid data lines to the clean table and quarantine the rest with a rejection reason.

    Uses the conformed load's row validation rules. Both tables are committed atomically.
    """
    lineage_cols = ("file_path", "line_no")
    validated_df = validate_lines(deliveries.data_lines(lines), CONFORMED)
    output_df = validated_df.select(
        *lineage_cols, "line_text", *cleaned_columns(CONFORMED), "reason"
    )

    def write_batch(batch_df: DataFrame, txn: Change) -> None:
        valid_df = batch_df.filter(isnull("reason")).drop("line_text", "reason")
        rejected_df = batch_df.filter(isnotnull("reason")).select(
            *lineage_cols, "line_text", "reason"
        )
        batch_df.persist()
        try:
            txn.append(CLEAN_TABLE, valid_df)
            txn.append(QUARANTINE_TABLE, rejected_df)
        finally:
            batch_df.unpersist()

    return sink.start(output_df, write_batch)


def deduplicate_transactions(staged: DataFrame, sink: StreamSink) -> StreamingQuery:
    """Append each distinct transaction once, no matter how late its duplicates arrive.

    This rules out a watermark, so state grows with the number of distinct transactions and is kept
    on disk. Streaming ``dropDuplicates`` would shuffle every copy of a heavily duplicated record to
    one task, so each Arrow batch is deduplicated first to limit skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    transactions_df = (
        staged.dropna(subset=["transaction_id", "transaction_date"])
        .select(*schema.TRANSACTIONS)
        .withColumn(
            "amount", col("amount") + 0.0
        )  # The state store distinguishes -0.0 from 0.0
    )
    deduped_df = transactions_df.mapInArrow(
        deduplicate_batches, transactions_df.schema
    ).dropDuplicates()
    return sink.append(deduped_df, DISTINCT_TABLE, ROCKSDB_STATE_CONF)


def alert_on_outliers(
    staged: DataFrame, bounds: Fences, sink: StreamSink
) -> StreamingQuery:
    """Append an alert with ``side`` and ``fence`` for each record outside fixed outlier bounds."""
    is_low = col(bounds.column) < bounds.lower
    alerts_df = staged.filter(~bounds.keeps()).select(
        "arrival_id",
        "transaction_id",
        "customer_id",
        bounds.column,
        when(is_low, "low").otherwise("high").alias("side"),
        when(is_low, double(bounds.lower))
        .otherwise(double(bounds.upper))
        .alias("fence"),
    )
    return sink.append(alerts_df, ALERT_TABLE)
