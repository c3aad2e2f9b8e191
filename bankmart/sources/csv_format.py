"""RFC 4180 CSV options that let any string round-trip through a write and a read.

Spark's defaults are lossy: they escape quotes with a backslash, trim values and truncate
microseconds on write, and end a record at a line break inside a quoted field.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, from_csv, inline, lit, replace, when

from bankmart.schema import to_ddl

NO_TRIM_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Compressed files are not splittable (one task reads each file), so cap their size.
RECORDS_PER_FILE = 1_000_000

# Spark's from_csv ends a record at U+FFFF and strips a byte-order mark from the start of a task's
# first record. Escape these characters so that they survive parsing.
_ESCAPES = (("\ufffe", "\ufffe0"), ("\uffff", "\ufffe1"), ("\ufeff", "\ufffe2"))


@dataclass(frozen=True)
class CsvDialect:
    """CSV format settings. Quotes inside a field are escaped by doubling.

    Attributes:
        one_line_records: whether the sender guarantees that no value contains a line break. Files
            are splittable only then, since a task starting mid-file cannot tell if it is in quotes.
        check_header: fail if a file's header does not list the expected columns in order.
    """

    separator: str = ","
    quote: str = '"'
    one_line_records: bool = False
    check_header: bool = False

    def field_options(self) -> dict[str, str]:
        """Return the options for parsing a single record."""
        quote_options = dict.fromkeys(
            ("quote", "escape", "charToEscapeQuoteEscaping"), self.quote
        )
        return {"sep": self.separator, **quote_options, **NO_TRIM_OPTIONS}

    def read_options(self) -> dict[str, str]:
        """Return the options for reading files with headers, failing fast on malformed records."""
        return {
            **self.field_options(),
            "header": "true",
            "mode": "FAILFAST",
            "multiLine": str(not self.one_line_records),
            "enforceSchema": str(not self.check_header),
        }

    def write_options(self) -> dict[str, str]:
        return {
            **self.field_options(),
            "header": "true",
            "quoteAll": "true",
            "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
            "maxRecordsPerFile": str(RECORDS_PER_FILE),
        }


STANDARD_CSV = CsvDialect()


def with_csv_fields(
    df: DataFrame, record_col: str, field_names: Sequence[str]
) -> DataFrame:
    """Parse the CSV record in ``record_col`` and add a string column per field name."""
    escaped_df = df.withColumn("_escaped", _escaped(col(record_col)))
    options = STANDARD_CSV.field_options()
    fields = from_csv("_escaped", to_ddl(dict.fromkeys(field_names, "string")), options)
    # The generator makes Spark parse each record once, rather than again for each field filter.
    parsed_df = escaped_df.select("*", inline(array(fields)))
    is_unchanged = col("_escaped") == col(record_col)
    values = {
        name: when(is_unchanged, col(name)).otherwise(_unescape(col(name)))
        for name in field_names
    }
    return parsed_df.withColumns(values).drop("_escaped")


def _escaped(text: Column) -> Column:
    for character, escape in _ESCAPES:
        text = replace(text, lit(character), lit(escape))
    return text


def _unescape(text: Column) -> Column:
    for character, escape in reversed(_ESCAPES):
        text = replace(text, lit(escape), lit(character))
    return text
