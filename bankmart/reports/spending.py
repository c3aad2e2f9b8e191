"""Spend reports by customer demographics, location and time.

These reports use inner join semantics: transactions with no matching customer are dropped, and
duplicate customer rows cause double counting. ``quality.star_audits`` detects both cases.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    collate,
    count,
    count_distinct,
    desc_nulls_last,
    regexp_replace,
)

from bankmart.functions import bands, measures
from bankmart.functions.clock import hour_of_day
from bankmart.operators.joins import salted_join
from bankmart.reports.rollup import (
    calendar_spend,
    customer_profiles,
    hourly_spend,
    joined_spend,
    spend_per_customer,
    top_spenders,
    with_customer_bands,
)
from bankmart.star import Star

TOP_LOCATIONS = 10


def age_groups(star: Star) -> DataFrame:
    """Report spend and distinct transactions and customers per age group, highest spend first."""
    transactions = star.dated_transactions()
    profiles = customer_profiles(with_customer_bands(star.customers), ["age_group"])
    # Spend and customer counts use per-customer aggregates. Only the IDs need a row-level join.
    spending = (
        spend_per_customer(transactions)
        .join(profiles, "customer_id")
        .groupBy("age_group")
        .agg(
            *measures.weighted_spend_aggregates(weight="copies"),
            count("*").alias("unique_customers"),
        )
    )
    transaction_keys = transactions.select("customer_id", "transaction_id")
    ids = salted_join(transaction_keys, profiles, ["customer_id"])
    counts = ids.groupBy("age_group").agg(
        count_distinct("transaction_id").alias("distinct_ids")
    )
    return (
        spending.join(counts, "age_group")
        .select(
            "age_group",
            col("distinct_ids").alias("total_transactions"),
            measures.mean_amount().alias("avg_transaction_amount"),
            "total_amount",
            "unique_customers",
        )
        .orderBy(desc_nulls_last("total_amount"))
    )


def gender_by_quarter(star: Star) -> DataFrame:
    """Report count and mean, total, min and max amount per quarter and gender, chronologically."""
    return format_gender_by_quarter(
        calendar_spend(star, ["year", "quarter"], ["gender"])
    )


def format_gender_by_quarter(totals: DataFrame) -> DataFrame:
    """Format the report from spend measures aggregated by year, quarter and gender."""
    return totals.select(
        "year",
        "quarter",
        "gender",
        "transaction_count",
        measures.mean_amount().alias("avg_transaction_value"),
        "total_amount",
        "highest_transaction",
        "lowest_transaction",
    ).orderBy("year", "quarter", "gender")


def location_by_hour(star: Star) -> DataFrame:
    """Report transaction counts and spend per location and hour. Invalid times get a null hour."""
    return format_location_by_hour(hourly_spend(star, ["location"]))


def format_location_by_hour(totals: DataFrame) -> DataFrame:
    """Format the report from spend measures aggregated by location and hour."""
    return totals.select(
        "location",
        "hour_of_day",
        "transaction_count",
        measures.mean_amount().alias("avg_amount"),
        "total_amount",
    ).orderBy("location", "hour_of_day")


def top_locations(star: Star, top_n: int = TOP_LOCATIONS) -> DataFrame:
    """Report the ``top_n`` locations by spend for each calendar month, aggregated across years."""
    return format_top_locations(calendar_spend(star, ["month"], ["location"]), top_n)


def format_top_locations(totals: DataFrame, top_n: int = TOP_LOCATIONS) -> DataFrame:
    """Rank locations by spend within each month and format the ``top_n`` as the report."""
    return (
        top_spenders(totals, ["month"], "location", top_n)
        .orderBy("month", "ranking")
        .select(
            "month",
            "location",
            "transaction_count",
            "total_amount",
            measures.mean_amount().alias("avg_transaction_value"),
        )
    )


def time_of_day_by_age(
    star: Star, day_parts: bands.HourRanges = bands.DAY_PARTS
) -> DataFrame:
    """Report transaction count and mean amount by time of day and age group."""
    day_part = bands.time_of_day(hour_of_day("transaction_time"), day_parts)
    transactions = star.transactions.withColumn("time_of_day", day_part)
    customers = with_customer_bands(star.customers)
    totals = joined_spend(transactions, customers, ["time_of_day"], ["age_group"])
    return format_time_of_day_by_age(totals)


def format_time_of_day_by_age(totals: DataFrame) -> DataFrame:
    """Format the report from spend measures aggregated by time of day and age group."""
    return totals.select(
        "time_of_day",
        "age_group",
        "transaction_count",
        measures.mean_amount().alias("avg_amount"),
    )


def location_totals(star: Star) -> DataFrame:
    """Report spend per location with a case- and accent-insensitive collation, like many databases.

    Each location is labelled with its most frequent spelling.
    """
    spelling_totals = joined_spend(star.transactions, star.customers, [], ["location"])
    canonical_spelling, _ = measures.mode_with_count("location", "transaction_count")
    collated_location = collate("location", "UNICODE_CI_AI").alias("place")
    # The collation alone would also merge variants of spaces, quotation marks and digits.
    non_letters = regexp_replace("location", r"[\p{LC}\p{M}]", "").alias("non_letters")
    return (
        spelling_totals.groupBy(collated_location, non_letters)
        .agg(
            canonical_spelling.alias("location"),
            count("location").alias("spellings"),
            *measures.weighted_spend_aggregates(),
        )
        .select("location", "spellings", "transaction_count", "total_amount")
    )


def amount_by_age(records: DataFrame) -> DataFrame:
    """Report transaction count and mean amount per age, in ascending age order."""
    return (
        records.groupBy("age")
        .agg(count("*").alias("transaction_count"), avg("amount").alias("avg_amount"))
        .orderBy("age")
    )
