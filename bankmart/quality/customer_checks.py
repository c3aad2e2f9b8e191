"""Customer checks on staged records: age validation and conflicting attributes."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, greatest, isnotnull, lit

from bankmart.functions import age
from bankmart.functions.columns import is_true


def check_ages(staged_df: DataFrame) -> DataFrame:
    """Return each record's repaired birth date, age under both repair rules, and validity flag.

    The two ages differ only when the birth date equals the transaction date: 100 versus 0.
    """
    years = age.age_at_transaction()
    return staged_df.select(
        "arrival_id",
        age.repair_birth_date().alias("repaired_dob"),
        years.alias("age"),
        age.age_at_transaction(repair_same_day=False).alias("age_lenient"),
        age.earliest_birth_date("transaction_date").alias("cutoff_date"),
        is_true(age.is_plausible_age(years)).alias("age_ok"),
    )


def negative_ages(staged_df: DataFrame) -> DataFrame:
    """Return records whose unrepaired birth year is later than the transaction year."""
    years = age.calendar_year_diff("customer_dob", "transaction_date")
    output_columns = (
        "arrival_id",
        "transaction_id",
        "customer_id",
        "customer_dob",
        "transaction_date",
    )
    return staged_df.filter(years < 0).select(*output_columns, years.alias("age"))


def compute_ages_as_of(staged_df: DataFrame, as_of_date: date) -> DataFrame:
    """Compute age on a date per customer and birth date, before and after wrapping negatives."""
    birth_dates = staged_df.select("customer_id", "customer_dob").dropna().distinct()
    raw_age = age.completed_years("customer_dob", lit(as_of_date))
    return birth_dates.withColumns(
        {"raw_age": raw_age, "age": age.wrap_negative_age(raw_age)}
    )


def find_conflicting_customers(staged_df: DataFrame) -> DataFrame:
    """Return customers with more than one birth date, gender or location, ignoring nulls."""
    columns_by_alias = {
        "birth_dates": "customer_dob",
        "genders": "gender",
        "locations": "location",
    }
    # Three distinct counts expand the input fourfold, so pre-aggregate by the attributes first.
    attribute_counts = (
        staged_df.filter(isnotnull("customer_id"))
        .groupBy("customer_id", *columns_by_alias.values())
        .count()
    )
    return (
        attribute_counts.groupBy("customer_id")
        .agg(
            F.sum("count").alias("row_count"),
            *(
                count_distinct(column).alias(name)
                for name, column in columns_by_alias.items()
            ),
        )
        .filter(greatest(*columns_by_alias) > 1)
    )
