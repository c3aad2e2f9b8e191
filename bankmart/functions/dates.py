"""Date parsing and calendar attributes. All results are independent of the session time zone."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_format,
    dayofmonth,
    get,
    lit,
    pmod,
    quarter,
    regexp_replace,
    split,
    trunc,
    try_make_timestamp_ntz,
    when,
)

from bankmart.functions.columns import ColumnOrName, as_column
from bankmart.functions.text import is_full_match

# Valid range of four-digit years in the feed: the years fully covered by a nanosecond timestamp.
FULL_YEARS = (1678, 2261)

_TIME_OF_DAY = r"[ T](?:[01]?[0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9])?\z"
_ISO_DATE = r"\A([0-9]{4})-(0[1-9]|1[0-2])-([0-9]{2})\z"


@dataclass(frozen=True)
class DateRule:
    """Parsing options for dates in ``a/b/year`` format.

    Attributes:
        day_first: If True, ``a`` is the day and ``b`` the month; otherwise the reverse.
        century_start: First year of the 100-year range used to resolve two-digit years.
        flexible: Also accept four-digit years, and swap day and month if the month exceeds 12.
        stamped: Also accept ISO dates, and strip a time suffix such as ``14:32`` or ``T14:32:07``.
    """

    day_first: bool
    century_start: int
    flexible: bool = True
    stamped: bool = False


MONTH_FIRST = DateRule(day_first=False, century_start=1975)
DAY_FIRST = DateRule(day_first=True, century_start=1975)
FIXED_FORMAT = DateRule(day_first=True, century_start=1969, flexible=False)


def parse_date(text: ColumnOrName, rule: DateRule) -> Column:
    """Parse a date string using ``rule``, returning null for malformed or invalid dates.

    Spark's ``d/M/yy`` pattern is unsuitable because it maps all two-digit years to 2000 or later.
    """
    if rule.stamped:
        iso_replacement = "$3/$2/$1" if rule.day_first else "$2/$3/$1"
        text = regexp_replace(
            regexp_replace(text, _TIME_OF_DAY, ""), _ISO_DATE, iso_replacement
        )
    year_pattern = "[0-9]{2}|[12][0-9]{3}" if rule.flexible else "[0-9]{2}"
    slash_date = when(
        is_full_match(text, "[0-9]{1,2}/" * 2 + f"(?:{year_pattern})"), as_column(text)
    )
    fields = split(slash_date, "/").cast("array<int>")
    first, second, year = (get(fields, index) for index in range(3))

    day, month = (first, second) if rule.day_first else (second, first)
    if rule.flexible:
        swap = month > 12
        day, month = when(swap, month).otherwise(day), when(swap, day).otherwise(month)
    expanded_year = rule.century_start + pmod(year - rule.century_start, 100)
    year = when(year < 100, expanded_year).when(year.between(*FULL_YEARS), year)

    zero = lit(0)
    return try_make_timestamp_ntz(year, month, day, zero, zero, zero).cast("date")


def to_local_date(timestamp: ColumnOrName) -> Column:
    """Return the date of a timestamp in the bank's local time."""
    return as_column(timestamp).cast("date")


def start_of_day(date: ColumnOrName) -> Column:
    """Return midnight on the given date as a timestamp in the bank's local time."""
    return as_column(date).cast("timestamp_ntz")


def local_timestamp(timestamp: datetime) -> Column:
    """Build a bank-local timestamp literal. Plain ``lit`` would apply the system time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def calendar_attributes(date: ColumnOrName) -> dict[str, Column]:
    """Return the time dimension columns for a date, keyed by column name."""
    year = F.year(date).cast("bigint")
    month = F.month(date).cast("bigint")
    return {
        "year": year,
        "month": month,
        "month_name": date_format(trunc(date, "month"), "MMMM"),
        "quarter": quarter(date).cast("bigint"),
        "date_id": year * 10000 + month * 100 + dayofmonth(date),
    }


def year_and_quarter(date: ColumnOrName) -> dict[str, Column]:
    return {
        "year": F.year(date).cast("bigint"),
        "quarter": quarter(date).cast("bigint"),
    }


def year_and_month(date: ColumnOrName) -> dict[str, Column]:
    return {"year": F.year(date).cast("bigint"), "month": F.month(date).cast("bigint")}
