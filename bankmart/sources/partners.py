"""Read CSV files from partner banks, each of which uses its own order for the feed columns.

These jobs read a table with one row per line (``schema.DELIVERED_LINES``). Each file's header is
parsed into the positions of the nine columns and joined back to its lines, so a large file is
split across many tasks and no file's layout affects another file's rows.
"""

import logging
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    get,
    isnull,
    length,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    substring,
    transform,
    translate,
    when,
)

from bankmart import schema
from bankmart.functions import text
from bankmart.functions.columns import is_true, coalesce_zero
from bankmart.operators.joins import salted_join
from bankmart.operators.mapping import with_pushdown_barrier
from bankmart.sources.deliveries import FIELD_PATTERN, data_lines, read_lines
from bankmart.sources.targets import Target
from bankmart.workspace import written, materialize_with_metrics

log = logging.getLogger(__name__)

FILE_REPORT_TABLE = "partner_files"


def read_partner_folder(
    spark: SparkSession, folder: str, target: Target, stop_on_refusal: bool = False
) -> DataFrame:
    """Apply ``read_by_header`` to all CSV files under a folder."""
    return read_by_header(read_lines(spark, folder), target, stop_on_refusal)


def read_by_header(
    lines_df: DataFrame, target: Target, stop_on_refusal: bool = False
) -> DataFrame:
    """Parse the well-formed lines of each accepted file, matching columns by header name.

    Returns ``file_path``, ``line_no`` and the nine string columns. Also writes a report to the
    target with each file's missing columns (``lacking``) and its ``malformed_lines`` count.
    """
    layouts_df = infer_file_layouts(lines_df, stop_on_refusal)
    columns = ("file_path", "line_no", *schema.FEED_COLUMNS)
    records_df = written(
        with_named_fields(lines_df, layouts_df).select(*columns, "malformed")
    )
    malformed_counts_df = records_df.groupBy("file_path").agg(
        count_if("malformed").alias("malformed_lines")
    )
    report_df, metrics = materialize_with_metrics(
        layouts_df.select("file_path", "lacking").join(
            malformed_counts_df, "file_path", "left"
        ),
        refused=count("lacking"),
        malformed=coalesce_zero(F.sum("malformed_lines")),
    )
    target.replace(FILE_REPORT_TABLE, report_df)
    log.info(
        "refused %(refused)d files and kept out %(malformed)d malformed lines", metrics
    )
    return records_df.filter(~col("malformed")).select(*columns)


def infer_file_layouts(lines_df: DataFrame, stop_on_refusal: bool = False) -> DataFrame:
    """Return each file's header field count (``width``) and feed column positions (``places``).

    Name matching ignores ASCII case and uses the first occurrence of a duplicate name. ``lacking``
    lists the file's missing columns, and the file is rejected unless it is null.

    Raises:
        SchemaValidationError: if a file is rejected and ``stop_on_refusal`` is set.
    """
    header = regexp_replace("line_text", r"\A\x{FEFF}", "")
    header_names = _split_fields(
        translate(header, string.ascii_uppercase, string.ascii_lowercase)
    )
    headers_df = lines_df.filter(col("line_no") == 1).select(
        "file_path", header_names.alias("names")
    )
    positions = {
        name: coalesce_zero(array_position("names", name.lower()))
        for name in schema.FEED_HEADER
    }
    missing_cols = concat_ws(
        ", ", *(when(position == 0, name) for name, position in positions.items())
    )
    files_df = lines_df.select("file_path").distinct()
    layouts_df = written(
        files_df.join(headers_df, "file_path", "left").select(
            "file_path",
            array_size("names").alias("width"),
            array(*positions.values()).cast("array<int>").alias("places"),
            nullif(missing_cols, lit("")).alias("lacking"),
        )
    )
    if stop_on_refusal and (
        rejected := layouts_df.dropna(subset="lacking").sort("file_path").first()
    ):
        raise schema.SchemaValidationError(
            f"{rejected.file_path} lacks {rejected.lacking}"
        )
    return layouts_df


def with_named_fields(lines_df: DataFrame, layouts_df: DataFrame) -> DataFrame:
    """Return the accepted files' data lines with their layout, feed columns and ``malformed`` flag.

    A line is malformed if its quoting is invalid or its field count differs from the header's.
    Empty fields become null.
    """
    data_df = data_lines(lines_df).select("file_path", "line_no", "line_text")
    joined_df = salted_join(
        data_df, layouts_df.filter(isnull("lacking")), ["file_path"]
    )
    split_df = with_pushdown_barrier(
        joined_df.withColumn("fields", _split_fields(col("line_text"))), ["fields"]
    )
    is_well_formed = is_true(array_size("fields") == col("width"))
    values = {
        name: when(
            is_well_formed, nullif(get("fields", col("places")[index] - 1), lit(""))
        )
        for index, name in enumerate(schema.FEED_COLUMNS)
    }
    return split_df.withColumns(values | {"malformed": ~is_well_formed}).drop("fields")


def _split_fields(line: Column) -> Column:
    """Split a line into any number of unquoted fields, or return null if it is not valid CSV."""

    def unquote(field: Column) -> Column:
        unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return when(field.startswith('"'), unescaped).otherwise(field)

    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(f"({FIELD_PATTERN}),"))
    return when(
        text.is_full_match(line, f"{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+"),
        transform(raw_fields, unquote),
    )
