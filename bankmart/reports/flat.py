"""Denormalize the star schema to one row per transaction and matching customer row."""

from pyspark.sql import DataFrame

from bankmart import schema
from bankmart.functions.bands import time_of_day
from bankmart.functions.clock import hour_of_day
from bankmart.operators.joins import salted_join
from bankmart.reports.rollup import with_customer_bands
from bankmart.star import Star


def denormalize_star(star: Star, *date_attributes: str) -> DataFrame:
    """Inner join transactions to both dimensions, including the given date attributes."""
    transactions = star.dated_transactions(*date_attributes)
    joined = salted_join(
        transactions, star.customers, ["customer_id"], lookup_repeats=True
    )
    return joined.select(*{**schema.TRANSACTIONS, **schema.CUSTOMERS}, *date_attributes)


def labelled_transactions(star: Star) -> DataFrame:
    """Build a wide table for dashboards, replacing age and balance with their band labels."""
    date_attributes = ("year", "quarter", "month_name")
    hour = hour_of_day("transaction_time")
    return with_customer_bands(denormalize_star(star, *date_attributes)).select(
        *schema.TRANSACTIONS,
        "gender",
        "location",
        *date_attributes,
        hour.alias("hour_of_day"),
        time_of_day(hour).alias("time_of_day"),
        "age_group",
        "balance_category",
    )
