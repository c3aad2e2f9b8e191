"""Customer-level reports that include customers with no transactions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, try_divide, when

from bankmart.functions import measures
from bankmart.functions.bands import FREQUENCY_CATEGORIES
from bankmart.functions.columns import coalesce_zero
from bankmart.reports.rollup import (
    customer_profiles,
    spend_per_customer,
    with_customer_bands,
)
from bankmart.star import Star


def _joined_transaction_count() -> Column:
    """Weight the transaction count by ``copies`` to match the result of a row-level join."""
    return col("copies") * coalesce_zero(col("transaction_count"))


def _joined_amount() -> Column:
    return col("copies") * col("total_amount")


def balance_bands(star: Star) -> DataFrame:
    """Report customer counts and spend measures per balance band.

    A customer is counted once per distinct stored balance. ``avg_transaction_value`` is the mean
    of per-customer means, so high-volume customers do not dominate it.
    """
    return format_balance_bands(star.customers, spend_per_customer(star.transactions))


def format_balance_bands(customers: DataFrame, spend: DataFrame) -> DataFrame:
    """Build the balance band report from the customer dimension and per-customer spend."""
    balances = customer_profiles(
        with_customer_bands(customers), ["account_balance", "balance_category"]
    )
    customer_bands = balances.groupBy("customer_id", "balance_category").agg(
        count("*").alias("balances"), F.sum("copies").alias("copies")
    )
    weight = col("balances")
    mean = measures.mean_amount()
    mean_of_means = try_divide(
        F.sum(weight * mean), F.sum(when(mean.isNotNull(), weight))
    )
    return (
        customer_bands.join(spend, "customer_id", "left")
        .groupBy("balance_category")
        .agg(
            F.sum(weight).alias("customer_count"),
            (F.sum(_joined_transaction_count()) / F.sum(weight)).alias(
                "avg_transactions_per_customer"
            ),
            mean_of_means.alias("avg_transaction_value"),
            F.sum(_joined_amount()).alias("total_amount_spent"),
        )
    )


def customer_frequency(star: Star) -> DataFrame:
    """Report customer counts and mean spend by gender, location and frequency category.

    A customer is counted once per distinct stored combination of gender and location.
    """
    return format_customer_frequency(
        star.customers, spend_per_customer(star.transactions)
    )


def format_customer_frequency(customers: DataFrame, spend: DataFrame) -> DataFrame:
    """Build the frequency report from the customer dimension and per-customer spend."""
    category = FREQUENCY_CATEGORIES.label(_joined_transaction_count()).alias(
        "frequency_category"
    )
    return (
        customer_profiles(customers, ["gender", "location"])
        .join(spend, "customer_id", "left")
        .groupBy("gender", "location", category)
        .agg(
            count("*").alias("customer_count"),
            avg(_joined_amount()).alias("avg_total_amount"),
        )
    )


def activity_per_customer(star: Star) -> DataFrame:
    """Report first and last transaction dates, spend and frequency category per known customer."""
    activity = (
        spend_per_customer(star.transactions, ["transaction_date"])
        .groupBy("customer_id")
        .agg(
            count("*").alias("active_days"),
            F.min("transaction_date").alias("first_transaction_date"),
            F.max("transaction_date").alias("last_transaction_date"),
            *measures.weighted_spend_aggregates(),
        )
    )
    return (
        star.customers.select("customer_id")
        .distinct()
        .join(activity, "customer_id", "left")
        .fillna(0, ["transaction_count", "active_days"])
        .select(
            "customer_id",
            "transaction_count",
            "active_days",
            "first_transaction_date",
            "last_transaction_date",
            "total_amount",
            measures.mean_amount().alias("avg_amount"),
            "lowest_transaction",
            "highest_transaction",
            FREQUENCY_CATEGORIES.label("transaction_count").alias("frequency_category"),
        )
    )
