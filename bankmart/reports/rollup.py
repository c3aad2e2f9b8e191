"""Aggregate across transactions and customers without a row-level join.

A row-level join is prone to skew: a customer with a third of all transactions is processed by a
single task. It also becomes quadratic if the customer table has one row per transaction. Both
sides are therefore pre-aggregated by customer and the report's grouping columns. Weighting each
customer's totals by their dimension row count gives exactly the results of the row-level join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_first

from bankmart.functions import measures
from bankmart.functions.bands import AGE_GROUPS, BALANCE_CATEGORIES
from bankmart.functions.clock import hour_of_day
from bankmart.operators.dedup import deduplicate_with_counts, top_per_group
from bankmart.star import Star


def with_customer_bands(customers: DataFrame) -> DataFrame:
    """Add ``age_group`` and ``balance_category``."""
    return customers.withColumns(
        {
            "age_group": AGE_GROUPS.label("age"),
            "balance_category": BALANCE_CATEGORIES.label("account_balance"),
        }
    )


def customer_profiles(customers: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Deduplicate on customer ID and the given attributes, with row counts in ``copies``."""
    return deduplicate_with_counts(customers.select("customer_id", *attributes))


def spend_per_customer(
    transactions: DataFrame, attributes: Sequence[str] = ()
) -> DataFrame:
    """Aggregate spend measures by customer and the given transaction attributes."""
    return transactions.groupBy("customer_id", *attributes).agg(
        *measures.spend_aggregates()
    )


def joined_spend(
    transactions: DataFrame,
    customers: DataFrame,
    transaction_cols: Sequence[str],
    customer_cols: Sequence[str],
) -> DataFrame:
    """Aggregate spend measures over the inner join, grouped by columns from either table."""
    profiles = customer_profiles(customers, customer_cols)
    return (
        spend_per_customer(transactions, transaction_cols)
        .join(profiles, "customer_id")
        .groupBy(*transaction_cols, *customer_cols)
        .agg(*measures.weighted_spend_aggregates(weight="copies"))
    )


def calendar_spend(
    star: Star, date_cols: Sequence[str], customer_cols: Sequence[str]
) -> DataFrame:
    """Aggregate spend across all three tables by date attributes and customer columns or bands."""
    customers = with_customer_bands(star.customers)
    return joined_spend(
        star.dated_transactions(*date_cols), customers, date_cols, customer_cols
    )


def hourly_spend(star: Star, customer_cols: Sequence[str]) -> DataFrame:
    """Aggregate spend by hour and customer columns or bands, without joining the date dimension."""
    facts = star.transactions.withColumn("hour_of_day", hour_of_day("transaction_time"))
    return joined_spend(
        facts, with_customer_bands(star.customers), ["hour_of_day"], customer_cols
    )


def roll_up_totals(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll up pre-aggregated spend measures to one row per key."""
    return totals.groupBy(*keys).agg(*measures.weighted_spend_aggregates())


def top_spenders(
    totals: DataFrame, keys: Sequence[str], tiebreaker: str, top_n: int
) -> DataFrame:
    """Return the ``top_n`` rows per key by ``total_amount``, then ascending ``tiebreaker``."""
    order = [
        measures.round_to_cents("total_amount").desc_nulls_last(),
        asc_nulls_first(tiebreaker),
    ]
    return top_per_group(totals, keys, order, top_n)
