"""Test that streaming results are independent of batch order and of where a query is interrupted."""

import os
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, pmod

from bankmart import schema
from bankmart.operators.outliers import column_fences
from bankmart.plans.resumable import RECORD_TABLE
from bankmart.sources import deliveries
from bankmart.sources.tables import (
    CSV_LINES,
    STAGED_TRANSACTIONS,
    read_star,
    read_table,
)
from bankmart.sources.versioned import VersionedTables
from bankmart.sqltext import load_sql
from bankmart.streaming import queries, records, summaries
from bankmart.streaming.inbox import BackfillMode, backfill, read_parquet_stream, replay
from bankmart.streaming.runner import StreamSink
from tests.builders import staged
from tests.comparison import (
    assert_matches_sql,
    assert_rows,
    get_input_files,
    collect_rows,
)
from tests.faults import fail_after_commit, fail_before_commit


def make_table_reader(table_name):
    return lambda store: StreamSink(store).read(table_name)


def remove_last_log_entry(*log_dirs):
    """Delete the latest entry of each Spark metadata log to simulate a crash before it was written."""
    for log_dir in log_dirs:
        last_batch_id = max(
            int(entry.name) for entry in log_dir.iterdir() if entry.name.isdigit()
        )
        for entry in (log_dir / str(last_batch_id), log_dir / f".{last_batch_id}.crc"):
            entry.unlink(missing_ok=True)


def alerts(star, stream, sink):
    return records.alert_on_outliers(
        stream, column_fences(star.transactions, ["amount"])[0], sink
    )


def gender_quarters(star, stream, sink):
    return summaries.track_gender_quarters(stream, star.customers, sink)


def without_star(job):
    return lambda star, stream, sink: job(stream, sink)


# Job name -> (function that starts the query, function that reads its result).
JOBS = {
    "clean_feed": (
        without_star(records.clean_lines),
        make_table_reader(records.CLEAN_TABLE),
    ),
    "dedup_transactions": (
        without_star(records.deduplicate_transactions),
        make_table_reader(records.DISTINCT_TABLE),
    ),
    "outlier_alerts": (alerts, make_table_reader(records.ALERT_TABLE)),
    "upsert_customers": (
        without_star(summaries.track_customers),
        summaries.current_customers,
    ),
    "location_hour_totals": (
        without_star(summaries.track_location_hours),
        summaries.location_hours,
    ),
    "gender_quarter": (gender_quarters, summaries.gender_quarters),
    "feed_quality": (
        without_star(summaries.track_feed_quality),
        make_table_reader(summaries.QUALITY_TABLE),
    ),
}


@pytest.mark.parametrize("name", JOBS)
def test_handles_out_of_order_batches_and_failures_before_and_after_commit(
    spark, odd_dir, tmp_path, name
):
    start_query, read_result = JOBS[name]
    start_query = partial(start_query, read_star(spark, odd_dir))
    source_df = read_table(
        spark, odd_dir, CSV_LINES if name == "clean_feed" else STAGED_TRANSACTIONS
    )
    inbox = str(tmp_path / "inbox")
    store_dir = str(tmp_path / "store")

    def write_buckets(*bucket_ids):
        bucket = pmod(F.hash(*source_df.columns[:2]), 5)
        source_df.filter(bucket.isin(*bucket_ids)).write.parquet(inbox, mode="append")

    def run_query():
        stream = read_parquet_stream(spark, inbox, dict(source_df.dtypes))
        start_query(
            stream, StreamSink(VersionedTables(spark, store_dir))
        ).awaitTermination()

    def run_with_failure(after_commit):
        if name in ("dedup_transactions", "outlier_alerts"):
            run_query()
            sink_log_dirs = (
                [] if after_commit else Path(store_dir).glob("*/_spark_metadata")
            )
            remove_last_log_entry(Path(store_dir, "stream", "commits"), *sink_log_dirs)
        else:
            with fail_after_commit() if after_commit else fail_before_commit():
                run_query()

    write_buckets(0)
    run_with_failure(after_commit=True)
    write_buckets(1, 2, 3)
    run_with_failure(after_commit=False)
    write_buckets(4)
    run_query()
    result_df = read_result(VersionedTables(spark, store_dir))
    assert_matches_sql(result_df, load_sql(f"streaming/stream_{name}"), odd_dir)


def test_every_data_line_is_either_accepted_or_quarantined(spark, odd_dir, store):
    lines_df = read_table(spark, odd_dir, CSV_LINES)
    replay(
        lines_df,
        "delivered_at",
        lambda stream: records.clean_lines(stream, StreamSink(store)),
    )
    accepted_df = store.read(records.CLEAN_TABLE)
    quarantined_df = store.read(records.QUARANTINE_TABLE)
    key_cols = ["file_path", "line_no"]
    expected = collect_rows(deliveries.data_lines(lines_df).select(key_cols))
    assert_rows(
        accepted_df.select(key_cols).union(quarantined_df.select(key_cols)), expected
    )
    reasons = {reason for (reason,) in quarantined_df.select("reason").collect()}
    assert {
        "malformed",
        "missing",
        "bad_number",
        "bad_birth_date",
        "too_young",
    } <= reasons


def test_each_arriving_file_is_loaded_once_regardless_of_modification_time(
    store, tmp_path
):
    inbox = tmp_path / "inbox"

    def write_feed_file(location):
        """Write a synthetic CSV file with one valid record and one truncated line."""
        file = inbox / location / "feed.csv"
        file.parent.mkdir(parents=True)
        file.write_text(
            f"{deliveries.HEADER_LINE}\nT1,C1,1/2/90,F,{location},5,2/8/23,0,25\nT2,cut\n"
        )
        return file

    def run_query():
        records.load_arriving_files(str(inbox), StreamSink(store)).awaitTermination()

    write_feed_file("PUNE")
    run_query()
    remove_last_log_entry(Path(store.folder, "stream", "commits"))
    os.utime(write_feed_file("AGRA"), (1_000_000_000, 1_000_000_000))
    run_query()
    run_query()
    expected = [
        (f"file:{inbox}/{location}/feed.csv", location) for location in ("PUNE", "AGRA")
    ]
    assert_rows(
        StreamSink(store).read(RECORD_TABLE).select("file_path", "location"), expected
    )


@pytest.mark.parametrize(
    ("mode", "starts"), [(BackfillMode.REPLAY, 3), (BackfillMode.IN_PLACE, 1)]
)
def test_backfill_runs_as_multiple_batches_of_one_query(
    spark, store, tmp_path, mode, starts
):
    runs = []

    def start_query(stream):
        runs.append(StreamSink(store).append(stream, "copy"))
        return runs[-1]

    source_df = staged(spark, *[{}] * 6)
    path = str(tmp_path / "table")
    source_df.coalesce(1).write.option("maxRecordsPerFile", 2).parquet(path)
    backfill(spark, path, schema.STAGED_FEED, "arrived_at", start_query, mode)
    assert len(runs) == starts
    batches = [progress for run in runs for progress in run.recentProgress]
    assert [(batch.batchId, batch.numInputRows) for batch in batches] == [
        (0, 2),
        (1, 2),
        (2, 2),
    ]
    assert_rows(StreamSink(store).read("copy"), collect_rows(source_df))


@pytest.mark.parametrize("name", JOBS)
def test_each_job_can_be_backfilled_in_place(spark, odd_dir, tmp_path, name):
    for table_name in (
        CSV_LINES,
        STAGED_TRANSACTIONS,
        "mart_customers",
        "mart_transactions",
    ):
        repartitioned_df = read_table(spark, odd_dir, table_name).repartition(3)
        repartitioned_df.write.parquet(f"{tmp_path}/{table_name}.parquet")
    result_df = getattr(queries, f"stream_{name}")(
        spark, str(tmp_path), BackfillMode.IN_PLACE
    )
    assert_matches_sql(result_df, load_sql(f"streaming/stream_{name}"), odd_dir)


def test_small_batches_do_not_rewrite_the_customer_table(spark, store, tmp_path):
    inbox = str(tmp_path / "inbox")
    template_df = staged(spark, {})

    def run_query():
        stream = read_parquet_stream(
            spark, inbox, schema.STAGED_FEED, files_per_batch=1
        )
        summaries.track_customers(stream, StreamSink(store)).awaitTermination()
        return get_input_files(store.read(summaries.CUSTOMER_TABLE))

    customer_ids = explode(expr("transform(sequence(1, 50000), n -> concat('C', n))"))
    template_df.withColumn("customer_id", customer_ids).write.parquet(inbox)
    initial_files = run_query()
    staged(spark, *[{}] * 9).write.option("maxRecordsPerFile", 1).parquet(
        inbox, mode="append"
    )
    assert initial_files < run_query()
    assert store.snapshot().pieces(summaries.CUSTOMER_TABLE) == 3
    counts_df = summaries.current_customers(store).groupBy("record_count").count()
    assert_rows(counts_df, [(1, 49_999), (10, 1)])


def test_running_query_updates_customers_after_each_batch(spark, store, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    stream = read_parquet_stream(spark, str(inbox), schema.STAGED_FEED)
    query = summaries.track_customers(stream, StreamSink(store, "100 milliseconds"))
    updates = [
        ({"location": "AGRA", "transaction_time": 120000}, ("AGRA", 1)),
        ({"location": "TOO LATE", "transaction_time": 110000}, ("AGRA", 2)),
        ({"location": None, "transaction_time": 130000}, (None, 3)),
    ]
    try:
        for record, expected_state in updates:
            staged(spark, record).write.parquet(str(inbox), mode="append")
            query.processAllAvailable()
            customers_df = summaries.current_customers(store)
            assert_rows(
                customers_df.select("location", "record_count"), [expected_state]
            )
    finally:
        query.stop()
