"""Read and write the transaction feed as CSV, and parse its nine string columns."""

from pyspark.sql import Column, DataFrame, SparkSession

from bankmart import schema
from bankmart.functions import text
from bankmart.functions.columns import any_of
from bankmart.operators.partitioning import spread
from bankmart.sources.csv_format import STANDARD_CSV, CsvDialect


def read_feed(
    spark: SparkSession, path: str, dialect: CsvDialect = STANDARD_CSV
) -> DataFrame:
    """Read a CSV file or folder tree as the nine string columns. Empty fields become null.

    Spark's reader parses files the same way regardless of size. Fields are matched by position,
    and headers are validated only if the dialect requires it; use ``partners`` for files whose
    column order varies. Quoted values may contain line breaks, and those matching the file's line
    ending are normalized to a line feed. An unclosed quote would consume the following lines, so a
    record without nine fields fails the job. For files that may be malformed, use ``deliveries``,
    which validates each line separately.
    """
    reader = spark.read.options(**dialect.read_options(), recursiveFileLookup=True)
    raw_df = reader.csv(
        path, schema=schema.to_ddl(dict.fromkeys(schema.FEED_HEADER, "string"))
    )
    return spread(raw_df.toDF(*schema.FEED_COLUMNS))


def write_feed(feed_df: DataFrame, folder: str) -> None:
    """Write the nine string columns to a new folder in the feed's source format."""
    renamed_df = feed_df.select(*schema.FEED_COLUMNS).toDF(*schema.FEED_HEADER)
    renamed_df.write.options(**STANDARD_CSV.write_options()).csv(folder)


def nullify_missing_tokens(feed_df: DataFrame) -> DataFrame:
    """Replace missing-value tokens with null in a DataFrame of string columns."""
    return feed_df.select(
        *(text.null_if_missing(name).alias(name) for name in feed_df.columns)
    )


def parse_numeric_columns() -> dict[str, Column]:
    """Map each numeric feed column to an expression that parses it, yielding null on failure."""
    return {
        "account_balance": text.parse_number("account_balance"),
        "transaction_time": text.parse_integer("transaction_time"),
        "amount": text.parse_number("amount"),
    }


def parse_feed(feed_df: DataFrame, stop_on_unreadable: bool = False) -> DataFrame:
    """Nullify missing-value tokens and parse the monetary and time columns. Dates stay strings.

    An unparseable number becomes null and sets the ``unreadable`` flag. With
    ``stop_on_unreadable`` it fails the job instead, reporting the column and value.
    """
    numeric_cols = parse_numeric_columns()
    if stop_on_unreadable:
        numeric_cols = {
            name: text.fail_if_unparseable(name, value)
            for name, value in numeric_cols.items()
        }
    typed_cols = {
        name: text.null_if_missing(name) for name in schema.TEXT_COLUMNS
    } | numeric_cols
    has_parse_error = any_of(
        text.is_unparseable(name, value) for name, value in numeric_cols.items()
    )
    return feed_df.withColumns({**typed_cols, "unreadable": has_parse_error})
