"""Times of day, which the bank stores as the integer HHMMSS (5959 is 00:59:59)."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    datediff,
    floor,
    hour,
    make_dt_interval,
    minute,
    second,
    when,
)

from bankmart.functions.columns import ColumnOrName, as_column
from bankmart.functions.dates import to_local_date, start_of_day

SECONDS_PER_DAY = 86_400


def is_valid_hhmmss(hhmmss: ColumnOrName) -> Column:
    """Check whether the value is a valid HHMMSS time."""
    time = as_column(hhmmss)
    return time.between(0, 235959) & (time % 10000 < 6000) & (time % 100 < 60)


def hour_of_day(hhmmss: ColumnOrName) -> Column:
    """Return the hour (0 to 23), or null if the value is not a valid HHMMSS time."""
    return when(is_valid_hhmmss(hhmmss), floor(as_column(hhmmss) / 10000))


def hour_start(date_col: ColumnOrName, hhmmss: ColumnOrName) -> Column:
    """Return the bank-local timestamp for a date and HHMMSS time, truncated to the hour."""
    return start_of_day(date_col) + make_dt_interval(
        hours=hour_of_day(hhmmss).cast("int")
    )


def seconds_until(
    timestamp: ColumnOrName, date_col: ColumnOrName, hhmmss: ColumnOrName
) -> Column:
    """Return the whole seconds from a date and HHMMSS time to a bank-local timestamp.

    Negative if the timestamp is earlier. Fractional seconds are dropped, flooring the difference.
    """
    time = as_column(hhmmss)
    days = datediff(to_local_date(timestamp), date_col).cast("bigint")
    hours = hour(timestamp) - hour_of_day(time)
    minutes = minute(timestamp) - floor(time % 10000 / 100)
    return (
        days * SECONDS_PER_DAY
        + hours * 3600
        + minutes * 60
        + second(timestamp)
        - time % 100
    )
