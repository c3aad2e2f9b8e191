"""Missing-value detection and numeric parsing for the feed's string columns.

Strings are never trimmed or case-folded, and patterns must match the entire value.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    expr,
    format_string,
    isnull,
    lit,
    raise_error,
    rlike,
    when,
)

from bankmart.functions.columns import ColumnOrName, as_column, quoted

# Missing-value placeholders written by spreadsheets, databases and DataFrame libraries.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)
_MISSING_TOKENS_SQL = ", ".join(f"'{token}'" for token in MISSING_TOKENS)

# A double guarantees only 15 decimal digits of precision.
INTEGER_PATTERN = r"-?[0-9]{1,15}"
NUMBER_PATTERN = INTEGER_PATTERN + r"(?:\.[0-9]+)?"


def is_full_match(text: ColumnOrName, pattern: str) -> Column:
    """Check that the entire string matches. Unlike ``$``, this rejects a trailing newline."""
    return rlike(text, lit(rf"\A(?:{pattern})\z"))


def is_missing(column_name: str) -> Column:
    """Check whether the value is null or a missing-value token."""
    # Use a single SQL expression, because ``isin`` would make one JVM call per token.
    return expr(f"({quoted(column_name)} IN ({_MISSING_TOKENS_SQL})) IS NOT FALSE")


def is_empty(text: ColumnOrName) -> Column:
    """Check whether the value is null or an empty string."""
    return coalesce(text, lit("")) == ""


def null_if_missing(column_name: str) -> Column:
    """Replace missing-value tokens with null."""
    quoted_name = quoted(column_name)
    return expr(f"if({quoted_name} IN ({_MISSING_TOKENS_SQL}), NULL, {quoted_name})")


def parse_number(text: ColumnOrName) -> Column:
    """Parse a plain decimal as a double, or return null. A bare cast would also accept ``1e3``."""
    return when(is_full_match(text, NUMBER_PATTERN), as_column(text)).cast("double")


def parse_integer(text: ColumnOrName) -> Column:
    """Parse a plain integer as a bigint, or return null."""
    return when(is_full_match(text, INTEGER_PATTERN), as_column(text)).cast("bigint")


def is_unparseable(column_name: str, parsed: Column) -> Column:
    """Check whether a non-missing value failed to parse."""
    return isnull(parsed) & ~is_missing(column_name)


def fail_if_unparseable(column_name: str, parsed: Column) -> Column:
    """Return the parsed value, or fail the job with an error showing the unparseable input."""
    message = format_string(f"unreadable {column_name}: '%s'", column_name)
    return coalesce(parsed, when(~is_missing(column_name), raise_error(message)))
