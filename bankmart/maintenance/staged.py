"""Filters for staged records, which are typed but contain duplicates, corrections and nulls."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnotnull

from bankmart import schema
from bankmart.functions.age import age_at_transaction, is_plausible_age
from bankmart.functions.columns import all_of
from bankmart.operators.dedup import last_per_key


def _has_required_keys() -> Column:
    return all_of(map(isnotnull, ("transaction_id", "customer_id", "transaction_date")))


def filter_identified(staged_df: DataFrame) -> DataFrame:
    """Return records with a non-null transaction ID, customer ID and transaction date."""
    return staged_df.filter(_has_required_keys())


def filter_unidentified(staged_df: DataFrame) -> DataFrame:
    """Return records that lack a required key and cannot be loaded into the star schema."""
    return staged_df.filter(~_has_required_keys())


def with_plausible_age(staged_df: DataFrame) -> DataFrame:
    """Add the customer's ``age`` and keep only the records where it is plausible."""
    return staged_df.withColumn("age", age_at_transaction()).filter(
        is_plausible_age("age")
    )


def get_latest_arrivals(
    staged_df: DataFrame, key: str, columns: Iterable[str]
) -> DataFrame:
    """Return the latest record for each key, with ``columns`` and the arrival order columns."""
    return last_per_key(
        staged_df.select(*columns, *schema.ARRIVAL_ORDER), [key], schema.ARRIVAL_ORDER
    )
