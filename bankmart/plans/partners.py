"""Load partner files, which vary in column order, date field order and time components."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count_if,
    dayofmonth,
    isnotnull,
    make_date,
    month,
    substring_index,
    when,
    year,
)

from bankmart import schema
from bankmart.operators.joins import salted_join
from bankmart.operators.mapping import with_pushdown_barrier
from bankmart.plans import cleaning
from bankmart.plans.loads import LoadResult, write_conformed
from bankmart.plans.profiles import CONFORMED
from bankmart.sources.deliveries import read_lines
from bankmart.sources.partners import (
    FILE_REPORT_TABLE,
    infer_file_layouts,
    with_named_fields,
)
from bankmart.sources.targets import Target, replace_tables
from bankmart.workspace import written

QUARANTINE_TABLE = "quarantined_lines"

_PROFILE = CONFORMED.with_stamped_dates()


def load_partner_folder(spark: SparkSession, folder: str, target: Target) -> LoadResult:
    """Run ``partner_load`` on all CSV files under a folder."""
    return partner_load(read_lines(spark, folder), target)


def partner_load(lines: DataFrame, target: Target) -> LoadResult:
    """Run a conformed load, mapping each file's columns by header and inferring its date order.

    A slash-separated date that is valid in only one field order is parsed in that order. Ambiguous
    dates follow the majority of their file's unambiguous dates, defaulting to day-first on a tie.
    In addition to the star schema, this writes a report of each file's ``date_order`` or missing
    columns (``lacking``), and a quarantine table of rejected lines with their reasons.
    """
    layouts = infer_file_layouts(lines)
    records = written(_parse_day_first(with_named_fields(lines, layouts)))
    date_orders = written(_infer_date_orders(records))
    validated_df = cleaning.flag_malformed(
        cleaning.judge(_apply_date_orders(records, date_orders), _PROFILE),
        col("malformed"),
    )
    result = write_conformed(validated_df, target)
    rejected_df = validated_df.filter(isnotnull("reason"))
    report_tables = {
        QUARANTINE_TABLE: rejected_df.select(
            "file_path", "line_no", "reason", "line_text", *schema.FEED_COLUMNS
        ),
        FILE_REPORT_TABLE: layouts.select("file_path", "lacking").join(
            date_orders, "file_path", "left"
        ),
    }
    replace_tables([target], report_tables)
    return result


def _parse_day_first(records: DataFrame) -> DataFrame:
    """Parse all fields. Raw line text is kept only for malformed lines, which have no fields."""
    malformed_text = when(col("malformed"), col("line_text")).alias("line_text")
    fields_df = records.select(
        "file_path", "line_no", "malformed", malformed_text, *schema.FEED_COLUMNS
    )
    return with_pushdown_barrier(fields_df, schema.FEED_COLUMNS).withColumns(
        cleaning.parsed_columns(_PROFILE)
    )


def _day_and_first_field(name: str) -> tuple[Column, Column]:
    """Return a slash-separated date's day (parsed day-first) and first field; null for ISO."""
    first_field = substring_index(name, "/", 1).try_cast("int")
    return when(isnotnull(first_field), dayofmonth(cleaning.parsed(name))), first_field


def _infer_date_orders(records: DataFrame) -> DataFrame:
    date_parts = list(map(_day_and_first_field, schema.DATE_COLUMNS))
    order_counts = records.groupBy("file_path").agg(
        sum(count_if((day > 12) & (first == day)) for day, first in date_parts).alias(
            "day_first"
        ),
        sum(count_if((day > 12) & (first != day)) for day, first in date_parts).alias(
            "month_first"
        ),
    )
    date_order = when(col("month_first") > col("day_first"), "month_first").otherwise(
        "day_first"
    )
    return order_counts.withColumn("date_order", date_order)


def _apply_date_orders(records: DataFrame, date_orders: DataFrame) -> DataFrame:
    def resolve_date(name: str) -> Column:
        date, (day, _) = col(cleaning.parsed(name)), _day_and_first_field(name)
        needs_swap = (col("date_order") == "month_first") & (day <= 12)
        return when(needs_swap, make_date(year(date), day, month(date))).otherwise(date)

    joined_df = salted_join(
        records, date_orders.select("file_path", "date_order"), ["file_path"]
    )
    resolved_dates = {
        cleaning.parsed(name): resolve_date(name) for name in schema.DATE_COLUMNS
    }
    return joined_df.withColumns(resolved_dates)
