"""Parse delivered CSV files line by line, so that a malformed line cannot corrupt other records.

These jobs read either a table with one row per line (``schema.DELIVERED_LINES``) or the files
themselves. In both cases a large file is split across many tasks.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    conv,
    count,
    count_if,
    dayofmonth,
    greatest,
    md5,
    substring,
    substring_index,
    try_divide,
    when,
    year,
)

from bankmart import schema
from bankmart.functions import text
from bankmart.functions.columns import explode_rows, first_match
from bankmart.functions.dates import DAY_FIRST, parse_date
from bankmart.operators.dedup import first_per_key
from bankmart.operators.joins import salted_join
from bankmart.sources.csv_format import NO_TRIM_OPTIONS, with_csv_fields
from bankmart.sources.lines import number_lines
from bankmart.workspace import checkpoint

HEADER_LINE = ",".join(schema.FEED_HEADER)
_HEADER_PATTERN = rf"\x{{FEFF}}?(?i:{re.escape(HEADER_LINE)})"

# A field is either fully quoted with inner quotes doubled, or has no quotes or commas. This is
# stricter than Spark's CSV parser. Possessive quantifiers prevent a stack overflow on long lines.
FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_RECORD_PATTERN = (
    rf"{FIELD_PATTERN}(?:,{FIELD_PATTERN}){{{len(schema.FEED_COLUMNS) - 1}}}"
)

# Once one date order reaches this share of the unambiguous dates, the rest count as outliers.
MAJORITY_THRESHOLD = 0.9

# With a separator and quote that no line can contain, the CSV source passes lines through
# unchanged while still handling each file's header, which the text source cannot do.
WHOLE_LINE_OPTIONS = {
    **NO_TRIM_OPTIONS,
    "header": "true",
    "sep": "\n",
    "quote": "\r",
    "escape": "\r",
}


def _is_data_line() -> Column:
    return (col("line_no") > 1) & (col("line_text") != "")


def is_well_formed() -> Column:
    """Check whether ``line_text`` consists of exactly nine properly quoted fields."""
    return text.is_full_match("line_text", _RECORD_PATTERN)


def data_lines(lines_df: DataFrame) -> DataFrame:
    """Filter out headers and empty lines."""
    return lines_df.where(_is_data_line())


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files under a folder as lines, using the modification time as ``delivered_at``."""
    lines_df = number_lines(spark.read.text(folder, recursiveFileLookup=True))
    delivered_at = col("file_modification_time").cast("timestamp_ntz")
    return lines_df.withColumn("delivered_at", delivered_at).select(
        *schema.DELIVERED_LINES
    )


def read_data_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read only the ``line_text`` of each data line, avoiding the cost of line numbering.

    The CSV source skips whitespace-only lines; use ``read_whitespace_lines`` for those.
    """
    reader = spark.read.options(**WHOLE_LINE_OPTIONS, recursiveFileLookup=True)
    return reader.csv(folder, schema="line_text string")


def read_whitespace_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``line_text`` of lines that contain only spaces and control characters."""
    lines_df = spark.read.text(folder, recursiveFileLookup=True).toDF("line_text")
    return lines_df.where(text.is_full_match("line_text", r"[\x00-\x20]+"))


def write_delivery_files(lines_df: DataFrame, folder: str) -> None:
    """Write a table of lines to a new folder as CSV, partitioned by delivery year and month.

    Data lines are written unchanged, including malformed ones. They are not regrouped by source
    file, because that would send the largest file to a single task.
    """
    output_df = data_lines(lines_df).select(
        col("line_text").alias(HEADER_LINE),
        year("delivered_at").alias("year"),
        F.month("delivered_at").alias("month"),
    )
    output_df.write.partitionBy("year", "month").options(**WHOLE_LINE_OPTIONS).csv(
        folder
    )


def records(lines_df: DataFrame) -> DataFrame:
    """Parse the well-formed data lines, replacing ``line_text`` with nine string columns."""
    well_formed_df = lines_df.where(is_well_formed())
    return with_csv_fields(well_formed_df, "line_text", schema.FEED_COLUMNS).drop(
        "line_text"
    )


def malformed_lines(lines_df: DataFrame) -> DataFrame:
    """Return the malformed data lines with their file path and line number."""
    return (
        data_lines(lines_df)
        .where(~is_well_formed())
        .select("file_path", "line_no", "line_text")
    )


def check_files(lines_df: DataFrame) -> DataFrame:
    """Validate each file's header against the feed's and count its good, bad and blank lines.

    The header check ignores ASCII case and allows a leading byte-order mark.
    """
    line_kind = (
        when(
            col("line_no") == 1,
            when(text.is_full_match("line_text", _HEADER_PATTERN), "header"),
        )
        .when(~_is_data_line(), "blank")
        .when(is_well_formed(), "good")
        .otherwise("bad")
    )
    counts_df = lines_df.groupBy("file_path", line_kind.alias("kind")).agg(
        count("*").alias("lines"), F.min("line_no").alias("first_line")
    )

    def count_lines(kind: str) -> Column:
        return F.sum(when(col("kind") == kind, col("lines")).otherwise(0))

    return counts_df.groupBy("file_path").agg(
        (count_lines("header") > 0).alias("header_ok"),
        *(
            count_lines(kind).alias(f"{kind}_lines")
            for kind in ("good", "bad", "blank")
        ),
        F.min(when(col("kind") == "bad", col("first_line"))).alias("first_bad_line"),
    )


def find_duplicate_files(lines_df: DataFrame) -> DataFrame:
    """Find files with the same data lines as an earlier delivery, regardless of line order.

    A load that tracks files by path would ingest this data twice. Files are compared by line count
    and by sums of line digests. Both support partial aggregation, so no file is ever shuffled to a
    single task.
    """
    digest = md5("line_text")
    digest_halves = [conv(substring("digest", start, 16), 16, 10) for start in (1, 17)]
    is_data = _is_data_line()
    fingerprints_df = checkpoint(
        lines_df.withColumn("digest", when(is_data, digest))
        .groupBy("file_path")
        .agg(
            F.min("delivered_at").alias("delivered_at"),
            count_if(is_data).alias("data_lines"),
            array(
                *(F.sum(half.cast("decimal(28, 0)")) for half in digest_halves)
            ).alias("content"),
        )
        .where(col("data_lines") > 0)
    )
    fingerprint_keys = ["content", "data_lines"]
    originals_df = first_per_key(
        fingerprints_df, fingerprint_keys, ["delivered_at", "file_path"]
    ).select(*fingerprint_keys, col("file_path").alias("first_path"))
    return (
        salted_join(fingerprints_df, originals_df, fingerprint_keys)
        .where(col("file_path") != col("first_path"))
        .select("file_path", "delivered_at", "data_lines", "first_path")
    )


def infer_column_types(lines_df: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values, per file and column.

    As in pandas, a missing value widens integers to doubles, and a single non-numeric value makes
    the whole column a string. Dates are never inferred.
    """

    def profile_column(name: str) -> dict[str, object]:
        is_missing = text.is_missing(name)
        inferred_type = (
            when(
                bool_and(~is_missing & text.is_full_match(name, text.INTEGER_PATTERN)),
                "bigint",
            )
            .when(
                bool_and(is_missing | text.is_full_match(name, text.NUMBER_PATTERN)),
                "double",
            )
            .otherwise("string")
        )
        return {
            "column_name": name,
            "inferred_type": inferred_type,
            "non_missing": count("*") - count_if(is_missing),
            "missing": count_if(is_missing),
        }

    by_file = records(data_lines(lines_df)).groupBy("file_path")
    return by_file.agg(explode_rows(map(profile_column, schema.FEED_COLUMNS)))


def infer_date_orders(lines_df: DataFrame) -> DataFrame:
    """Infer whether dates are day-first or month-first, per file and date column.

    Only a day above 12 identifies the order. ``ambiguous`` counts the dates that parse differently
    in the two orders, which a load would silently misread if it assumed the wrong one.
    ``dominant_order`` is the majority order among dates with a day above 12, and ``dominant_share``
    is its share of them. ``date_order`` is that order, or ``mixed`` if the share is below 90%.
    """
    date_strings_df = records(data_lines(lines_df)).unpivot(
        "file_path", list(schema.DATE_COLUMNS), "column_name", "date_text"
    )
    day, month = dayofmonth("date"), F.month("date")
    starts_with_day = substring_index("date_text", "/", 1).try_cast("int") == day
    counts_df = (
        date_strings_df.withColumn("date", parse_date("date_text", DAY_FIRST))
        .groupBy("file_path", "column_name")
        .agg(
            count_if((day > 12) & starts_with_day).alias("day_first_only"),
            count_if((day > 12) & ~starts_with_day).alias("month_first_only"),
            count_if((day <= 12) & (day != month)).alias("ambiguous"),
        )
    )
    day_first = col("day_first_only")
    month_first = col("month_first_only")
    dominant_order = when(month_first > day_first, "month_first").when(
        day_first > 0, "day_first"
    )
    share = try_divide(greatest(day_first, month_first), day_first + month_first)
    date_order = first_match(
        [(share >= MAJORITY_THRESHOLD, dominant_order), (share > 0, "mixed")], "unknown"
    )
    return counts_df.withColumns(
        {
            "date_order": date_order,
            "dominant_order": dominant_order,
            "dominant_share": share,
        }
    )
