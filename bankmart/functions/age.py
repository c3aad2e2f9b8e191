"""Customer age calculation and century correction for birth dates with two-digit years."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    dayofmonth,
    lit,
    make_date,
    month,
    when,
    year,
)

from bankmart.functions.columns import ColumnOrName, as_column

# Plausible age range for an account holder, inclusive.
MIN_AGE = 18
MAX_AGE = 100

CENTURY = 100


def _needs_century_correction(
    dob: ColumnOrName, as_of: ColumnOrName, repair_same_day: bool
) -> Column:
    dob, as_of = as_column(dob), as_column(as_of)
    return dob >= as_of if repair_same_day else dob > as_of


def repair_birth_date(
    dob: ColumnOrName = "customer_dob",
    as_of: ColumnOrName = "transaction_date",
    repair_same_day: bool = True,
) -> Column:
    """Move a birth date back a century if it is after ``as_of``, or on it with ``repair_same_day``.

    29 February becomes the 28th if the resulting year is not a leap year.
    """
    needs_correction = _needs_century_correction(dob, as_of, repair_same_day)
    return when(needs_correction, add_months(dob, -12 * CENTURY)).otherwise(
        as_column(dob)
    )


def calendar_year_diff(dob: ColumnOrName, as_of: ColumnOrName) -> Column:
    """Return the difference in calendar years, ignoring month and day."""
    return (year(as_of) - year(dob)).cast("bigint")


def age_at_transaction(
    dob: ColumnOrName = "customer_dob",
    as_of: ColumnOrName = "transaction_date",
    repair_same_day: bool = True,
) -> Column:
    """Return the calendar years since the corrected birth date, or null if either date is null."""
    years = calendar_year_diff(dob, as_of)
    return when(
        _needs_century_correction(dob, as_of, repair_same_day), years + CENTURY
    ).otherwise(years)


def is_plausible_age(age: ColumnOrName) -> Column:
    return as_column(age).between(MIN_AGE, MAX_AGE)


def earliest_birth_date(as_of: ColumnOrName, max_age: int = MAX_AGE) -> Column:
    """Return the earliest plausible birth date: 1 January, ``max_age`` years before ``as_of``."""
    return make_date(year(as_of) - max_age, lit(1), lit(1))


def completed_years(dob: ColumnOrName, as_of: ColumnOrName) -> Column:
    """Return the age in completed years, which is negative if ``as_of`` is before ``dob``."""
    before_birthday = _month_and_day(as_of) < _month_and_day(dob)
    return calendar_year_diff(dob, as_of) - before_birthday.cast("int")


def _month_and_day(date_col: ColumnOrName) -> Column:
    return month(date_col) * 100 + dayofmonth(date_col)


def wrap_negative_age(age: ColumnOrName) -> Column:
    """Add 100 years to a negative age caused by an uncorrected birth date."""
    age = as_column(age)
    return when(age < 0, age + CENTURY).otherwise(age)
