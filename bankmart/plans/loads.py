"""Full load pipelines. Each cleans the feed once, materializes it, and writes all its tables.

Nothing is written until cleaning has finished, so a feed that fails validation leaves the target
unchanged.
"""

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    date_from_unix_date,
    isnull,
    struct,
    unix_date,
    when,
)

from bankmart import schema, star
from bankmart.functions.dates import start_of_day
from bankmart.operators.dedup import deduplicate_with_counts
from bankmart.operators.mapping import (
    Step,
    with_pushdown_barrier,
    run_step,
    stack_tables,
)
from bankmart.plans import cleaning
from bankmart.plans.profiles import BASIC, CONFORMED, LENIENT, STRICT, CleaningProfile
from bankmart.plans.steps import PipelineStep, run_steps
from bankmart.quality import profiling
from bankmart.quality.star_audits import require_key_integrity
from bankmart.reports.spending import amount_by_age
from bankmart.session import run_in_parallel, create_summary_df
from bankmart.sources import deliveries
from bankmart.sources.csv_format import STANDARD_CSV, CsvDialect
from bankmart.sources.feed import nullify_missing_tokens, read_feed
from bankmart.sources.targets import CsvFolder, Target, replace_tables
from bankmart.star import Star
from bankmart.workspace import checkpoint, materialize_with_metrics

log = logging.getLogger(__name__)

_LENIENT_TRANSACTION_COLUMNS = (
    "transaction_id",
    "customer_id",
    "transaction_date",
    "transaction_time",
    "amount",
    "age",
)


@dataclass(frozen=True)
class LoadResult:
    """The loaded rows, their count, and the cleaning statistics for the feed."""

    rows: DataFrame
    rows_loaded: int
    tally: cleaning.CleaningCounts


def _build_load_result(
    validated: cleaning.CleaningResult, profile: CleaningProfile
) -> LoadResult:
    df, counts = validated.rows, validated.tally
    row_count = counts.valid
    if profile.outlier_columns or profile.newest_only:
        df, metrics = materialize_with_metrics(
            cleaning.drop_outliers_and_superseded(df, profile), count=count("*")
        )
        row_count = metrics["count"]
    log.info(
        "loading %d rows; found %d copies; rejected %s",
        row_count,
        counts.copies,
        counts.rejected,
    )
    return LoadResult(df, row_count, counts)


def load_star(
    feed: DataFrame,
    profile: CleaningProfile,
    target: Target,
    stop_on_unreadable: bool = False,
) -> LoadResult:
    """Clean the raw feed with a built-in or custom profile and overwrite the star schema."""
    validated = cleaning.materialize_valid_rows(
        cleaning.validate_rows(feed, profile, stop_on_unreadable), profile
    )
    result = _build_load_result(validated, profile)
    replace_tables([target], profile.star(result.rows).tables())
    return result


def strict_load(
    spark: SparkSession,
    csv_path: str,
    target: Target,
    stop_on_unreadable: bool = False,
    dialect: CsvDialect = STANDARD_CSV,
) -> LoadResult:
    """Run the production load, keeping the latest valid, non-outlier row for each customer.

    These rows overwrite the star schema, which therefore has one transaction per customer, and are
    appended to the history table. The append runs last so that a failed load is safe to retry.
    """
    result = load_star(
        read_feed(spark, csv_path, dialect), STRICT, target, stop_on_unreadable
    )
    target.append(star.HISTORY_TABLE, result.rows)
    return result


def basic_load(
    spark: SparkSession,
    csv_path: str,
    target: Target,
    stop_on_unreadable: bool = False,
    dialect: CsvDialect = STANDARD_CSV,
) -> LoadResult:
    """Run the exploratory load: clean lightly, keep every transaction, and profile the feed.

    In addition to the star schema, whose customer table has one row per transaction, this writes
    ``column_profile``, ``duplicate_profile`` and ``text_profile`` for the ``raw`` and ``cleaned``
    stages; ``negative_ages``, which should be empty; and ``amount_by_age``.
    """
    raw = nullify_missing_tokens(read_feed(spark, csv_path, dialect))
    # Keep Spark from collapsing parsing into the aggregate, which would split each date repeatedly.
    feed = with_pushdown_barrier(deduplicate_with_counts(raw), ["copies"])
    validated = cleaning.materialize_valid_rows(
        cleaning.validate_rows(feed, BASIC, stop_on_unreadable),
        BASIC,
        itemised=True,
        raw=_count_metrics_struct(list(cleaning.RAW_TEXT_COLUMNS.values()), "copies"),
        cleaned=_count_metrics_struct(cleaning.CLEANED_COLUMNS, "cleaned_copies"),
        days=_valid_days(),
    )
    result = _build_load_result(validated, BASIC)
    tables = replace(
        BASIC.star(result.rows), dates=star.time_table(_get_days_df(validated))
    ).tables()
    report_tables = {
        "text_profile": _text_profile_by_stage(validated.table),
        "negative_ages": result.rows.filter(col("age") < 0),
        "amount_by_age": amount_by_age(result.rows),
    }
    write_tasks = [
        partial(replace_tables, [target], report_tables | tables),
        partial(_write_count_profiles, raw, validated, target),
    ]
    run_in_parallel(spark, write_tasks)
    return result


def _valid_days() -> Column:
    """Aggregate the distinct dates of valid rows. Bounded by the calendar, not by feed size."""
    return collect_set(when(isnull("reason"), unix_date("transaction_date")))


def _get_days_df(validated: cleaning.CleaningResult) -> DataFrame:
    """Convert the ``days`` metric to a DataFrame, so the time table can be built without a scan."""
    epoch_days = [(epoch_day,) for epoch_day in validated.figures["days"]]
    days_df = create_summary_df(
        validated.rows.sparkSession, epoch_days, {"number": "int"}
    ).coalesce(1)
    return days_df.select(date_from_unix_date("number").alias("transaction_date"))


def _count_metrics_struct(columns: Sequence[str], count_col: str) -> Column:
    metrics = profiling.count_metrics(columns, count_col)
    return struct(*(metric.alias(name) for name, metric in metrics.items()))


def _write_count_profiles(
    raw: DataFrame, validated: cleaning.CleaningResult, target: Target
) -> None:
    """Write column and duplicate profiles for both stages from metrics collected in cleaning."""
    before = profiling.build_count_profiles(raw, validated.figures["raw"].asDict())
    after = profiling.build_count_profiles(
        validated.rows, validated.figures["cleaned"].asDict()
    )
    replace_tables(
        [target], {name: _union_stages(before[name], after[name]) for name in after}
    )


def _text_profile_by_stage(detail_df: DataFrame) -> DataFrame:
    """Build the text profile for both stages in one pass. Only date values differ between them."""
    raw_to_feed_name = {
        cleaning.RAW_TEXT_COLUMNS[name]: name for name in schema.TEXT_COLUMNS
    }
    columns = list(dict.fromkeys([*raw_to_feed_name, *schema.TEXT_COLUMNS]))
    stages = {"raw": col("copies"), "cleaned": col("kept").cast("int")}
    profile_df = profiling.text_profile(detail_df, columns, stages=stages)
    column = col("column_name")
    is_raw = col("stage") == "raw"
    return (
        profile_df.filter(
            when(is_raw, column.isin(*raw_to_feed_name)).otherwise(
                column.isin(*schema.TEXT_COLUMNS)
            )
        )
        .replace(raw_to_feed_name, subset="column_name")
        .select("stage", *profile_df.drop("stage").columns)
        .coalesce(1)
    )


def _union_stages(raw: DataFrame, cleaned: DataFrame) -> DataFrame:
    return stack_tables({"raw": raw, "cleaned": cleaned}, "stage").coalesce(1)


def lenient_load(
    spark: SparkSession,
    source_folder: str,
    target_folder: str,
    database: Target,
    time_step: Step = star.time_table_step,
    dialect: CsvDialect = STANDARD_CSV,
    steps: Iterable[PipelineStep] = (),
    stamped_dates: bool = False,
) -> LoadResult:
    """Run the cloud load: ``load_as_text`` from CSV files to compressed CSV and the database."""
    feed = read_feed(spark, source_folder, dialect)
    csv_target = CsvFolder(spark, target_folder)
    return load_as_text(feed, [csv_target, database], steps, time_step, stamped_dates)


def load_as_text(
    feed: DataFrame,
    targets: Sequence[Target],
    steps: Iterable[PipelineStep] = (),
    time_step: Step = star.time_table_step,
    stamped_dates: bool = False,
) -> LoadResult:
    """Repair dates and validate ages, but load the monetary and time columns as strings.

    Dates are written as midnight timestamps, and the customer table has one row per transaction.

    Args:
        steps: custom cleaning steps to run first. Their side outputs are also written.
        time_step: builds the time table, as its first output, from the ``cleaned`` table.
        stamped_dates: also parse ISO dates and dates with a time component.
    """
    feed, side_outputs = run_steps(feed, steps)
    profile = LENIENT.with_stamped_dates() if stamped_dates else LENIENT
    validated = cleaning.materialize_valid_rows(
        cleaning.validate_rows(feed, profile), profile, days=_valid_days()
    )
    result = _build_load_result(validated, profile)
    df = result.rows.withColumns(
        {name: start_of_day(name) for name in schema.DATE_COLUMNS}
    )
    # The default step needs only the dates, whereas a custom step may read any column.
    days_df = _get_days_df(validated).withColumn(
        "transaction_date", start_of_day("transaction_date")
    )
    step_input_df = days_df if time_step is star.time_table_step else df
    time_df = checkpoint(run_step(time_step, {"cleaned": step_input_df}))
    tables = Star(
        LENIENT.star(df).customers, df.select(*_LENIENT_TRANSACTION_COLUMNS), time_df
    ).tables()
    if conflicting_names := sorted(side_outputs.keys() & tables.keys()):
        raise schema.SchemaValidationError(
            f"a side table cannot be called {', '.join(conflicting_names)}"
        )
    replace_tables(targets, {**side_outputs, **tables})
    return replace(result, rows=df)


def conformed_load(
    feed: DataFrame,
    target: Target,
    stop_on_unreadable: bool = False,
    stamped_dates: bool = False,
) -> LoadResult:
    """Load the raw feed into a star schema whose joins neither duplicate nor drop transactions.

    Use this load for reporting. It validates key integrity after writing the tables.
    """
    profile = CONFORMED.with_stamped_dates() if stamped_dates else CONFORMED
    return write_conformed(
        cleaning.validate_rows(feed, profile, stop_on_unreadable), target
    )


def load_deliveries(spark: SparkSession, folder: str, target: Target) -> LoadResult:
    """Run a conformed load of the CSV files under a folder; count and skip malformed lines."""
    lines = deliveries.read_data_lines(spark, folder).union(
        deliveries.read_whitespace_lines(spark, folder)
    )
    return write_conformed(cleaning.validate_lines(lines, CONFORMED), target)


def write_conformed(validated_df: DataFrame, target: Target) -> LoadResult:
    """Write the conformed star schema from the output of any validation and check its keys."""
    result = _build_load_result(
        cleaning.materialize_valid_rows(validated_df, CONFORMED), CONFORMED
    )
    replace_tables([target], CONFORMED.star(result.rows).tables())
    require_key_integrity(Star.read(target))
    return result
