"""Idempotent loads that can be interrupted at any point and resumed without repeating work."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from bankmart import schema, star
from bankmart.functions.age import age_at_transaction
from bankmart.functions.dates import local_timestamp
from bankmart.maintenance.staged import filter_identified, get_latest_arrivals
from bankmart.operators.joins import salted_join
from bankmart.operators.mapping import stack_tables
from bankmart.sources import deliveries
from bankmart.sources.versioned import VersionedTables
from bankmart.workspace import written

log = logging.getLogger(__name__)

RECORD_TABLE = "delivered_records"
LOADED_FILES_TABLE = "loaded_files"


def resumable_star_load(
    staged_df: DataFrame,
    store: VersionedTables,
    load_id: str,
    max_tables: int | None = None,
) -> bool:
    """Append staged records to the history and overwrite the star schema; return True if complete.

    The four tables are first written to staging tables, with progress committed after each. A
    restart with the same ``load_id`` resumes after the last committed table. A final atomic commit
    publishes all four, so readers never see a partial update; later reruns are no-ops.

    Args:
        load_id: permanent identifier for this load; letters, digits, hyphens and underscores.
        max_tables: stop after writing this many tables, for instance to fit a maintenance window.
    """
    progress_key = f"load_{load_id}"
    tables = _build_star_and_history(filter_identified(staged_df))
    completed_steps = store.progress(progress_key)
    if completed_steps > len(tables):
        return True

    for name in list(tables)[completed_steps:][:max_tables]:
        completed_steps += 1
        with store.change(progress_key, step=completed_steps) as txn:
            txn.replace(f"{progress_key}_{name}", tables[name])
    if completed_steps < len(tables):
        log.info(
            "%s stopped after %d of %d tables",
            progress_key,
            completed_steps,
            len(tables),
        )
        return False

    with store.change(progress_key, step=completed_steps + 1) as txn:
        for name in tables:
            txn.move(f"{progress_key}_{name}", name, append=name == star.HISTORY_TABLE)
    return True


def _build_star_and_history(records: DataFrame) -> dict[str, DataFrame]:
    with_age = records.withColumn("age", age_at_transaction())
    customers = get_latest_arrivals(with_age, "customer_id", schema.CUSTOMERS)
    transactions = get_latest_arrivals(records, "transaction_id", schema.TRANSACTIONS)
    return {
        star.HISTORY_TABLE: records,
        star.CUSTOMER_TABLE: customers.select(*schema.CUSTOMERS),
        star.TRANSACTION_TABLE: star.build_transaction_table(transactions),
        star.TIME_TABLE: star.time_table(records),
    }


def control_totals(store: VersionedTables) -> DataFrame:
    """Return row counts and monetary totals for the four tables, to reconcile with the source."""
    measures = {
        "history": (star.HISTORY_TABLE, col("amount")),
        "customers": (star.CUSTOMER_TABLE, col("account_balance")),
        "transactions": (star.TRANSACTION_TABLE, col("amount")),
        "dates": (star.TIME_TABLE, lit(None).cast("double")),
    }
    totals = {
        label: store.read(table).agg(
            count("*").alias("row_count"), F.sum(value).alias("total")
        )
        for label, (table, value) in measures.items()
    }
    return stack_tables(totals, "table_name")


def load_new_files(
    lines: DataFrame, store: VersionedTables, delivered_before: datetime | None = None
) -> int:
    """Append records from files that have not been loaded yet and return the number of new files.

    A file is identified by its path and counts as delivered once its first line arrives. Its
    records and its loaded-files entry are committed atomically, so a failed run loads nothing.
    """
    run_no = store.progress(LOADED_FILES_TABLE) + 1
    delivered_df = lines
    if delivered_before is not None:
        delivered_df = lines.filter(
            col("delivered_at") < local_timestamp(delivered_before)
        )
    new_files = delivered_df.select("file_path").distinct()
    if run_no > 1:
        new_files = new_files.join(
            store.read(LOADED_FILES_TABLE), "file_path", "left_anti"
        )
    new_files = written(new_files)
    file_count = new_files.count()

    with store.change(LOADED_FILES_TABLE, step=run_no) as txn:
        if file_count or run_no == 1:
            data_lines = deliveries.data_lines(lines).select("file_path", "line_text")
            new_lines = salted_join(data_lines, new_files, ["file_path"], "left_semi")
            txn.append(RECORD_TABLE, deliveries.records(new_lines))
            run_col = lit(run_no).cast("bigint")
            txn.append(
                LOADED_FILES_TABLE, new_files.withColumn("loaded_in_run", run_col)
            )
    log.info("run %d loaded %d files", run_no, file_count)
    return file_count


def loaded_files(store: VersionedTables) -> DataFrame:
    """Return each loaded file with the run that loaded it and its stored record count."""
    row_counts = (
        store.read(RECORD_TABLE)
        .groupBy("file_path")
        .agg(count("*").alias("loaded_rows"))
    )
    return (
        store.read(LOADED_FILES_TABLE)
        .join(row_counts, "file_path", "left")
        .fillna(0, "loaded_rows")
    )
