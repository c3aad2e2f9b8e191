"""File stream sources and helpers for backfilling a streaming job from a stored table."""

from collections.abc import Callable
from enum import Enum
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from bankmart.functions.dates import local_timestamp
from bankmart.schema import Columns, to_ddl
from bankmart.sources.deliveries import WHOLE_LINE_OPTIONS
from bankmart.workspace import new_scratch_path

Job = Callable[[DataFrame], StreamingQuery]

FILES_PER_BATCH = 10_000


class BackfillMode(Enum):
    """How a stored table is fed to a stream. Both modes produce the same result."""

    # Copy the rows to a landing directory in arrival order. Works for any table.
    REPLAY = "replay"
    # Stream the files in place. Avoids the copy, but requires a directory with multiple files.
    IN_PLACE = "in place"


def _file_stream_reader(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    # By default, Spark ignores files more than a week older than the latest file it has seen.
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    columns: Columns,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files as they arrive in a directory, using the given schema."""
    return (
        _file_stream_reader(spark, files_per_batch)
        .schema(to_ddl(columns))
        .parquet(input_dir)
    )


def read_csv_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the data lines of CSV files under a directory as ``file_path`` and ``line_text``."""
    reader = _file_stream_reader(spark, files_per_batch).options(
        **WHOLE_LINE_OPTIONS, recursiveFileLookup=True
    )
    return reader.csv(input_dir, schema="line_text string").select(
        "_metadata.file_path", "line_text"
    )


def backfill(
    spark: SparkSession,
    path: str,
    columns: Columns,
    arrival_col: str,
    start_job: Job,
    mode: BackfillMode,
    num_batches: int = 3,
) -> None:
    """Run a streaming job over a Parquet table in micro-batches. The job must stop when idle."""
    df = spark.read.schema(to_ddl(columns)).parquet(path)
    if mode is BackfillMode.REPLAY:
        replay(df, arrival_col, start_job, num_batches)
    else:
        files_per_batch = min(
            max(len(df.inputFiles()) // num_batches, 1), FILES_PER_BATCH
        )
        start_job(
            read_parquet_stream(spark, path, columns, files_per_batch)
        ).awaitTermination()


def replay(
    df: DataFrame, arrival_col: str, start_job: Job, num_periods: int = 3
) -> None:
    """Replay a table through a streaming job in its original arrival order.

    The timestamp range of ``arrival_col`` is split into equal periods. Each period's rows are
    appended to a landing directory, and the job resumes from its checkpoint. The job must stop
    when idle.
    """
    spark = df.sparkSession
    landing_dir = new_scratch_path(spark, "inbox")
    for period_filter in _build_period_filters(df, arrival_col, num_periods):
        df.filter(period_filter).write.parquet(landing_dir, mode="append")
        start_job(
            read_parquet_stream(spark, landing_dir, dict(df.dtypes))
        ).awaitTermination()


def _build_period_filters(
    df: DataFrame, arrival_col: str, num_periods: int
) -> list[Column]:
    """Build disjoint filters that cover all rows. Null arrival times fall in the first period."""
    min_ts, max_ts = df.agg(F.min(arrival_col), F.max(arrival_col)).first()
    if min_ts == max_ts or num_periods == 1:
        return [lit(True)]
    arrival_ts = col(arrival_col)
    bounds = [
        local_timestamp(min_ts + (max_ts - min_ts) * i / num_periods)
        for i in range(1, num_periods)
    ]
    middle_filters = [
        (arrival_ts >= start) & (arrival_ts < end) for start, end in pairwise(bounds)
    ]
    return [
        arrival_ts.isNull() | (arrival_ts < bounds[0]),
        *middle_filters,
        arrival_ts >= bounds[-1],
    ]
