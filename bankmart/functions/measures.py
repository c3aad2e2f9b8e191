"""Spending measures that support partial aggregation and roll-up, plus derived ratios.

Jobs request all five spending measures; the optimizer prunes any that are never selected.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expm1,
    greatest,
    isnotnull,
    least,
    lit,
    log1p,
    signum,
    struct,
    try_divide,
    when,
)

from bankmart.functions.columns import ColumnOrName, as_column


def spend_aggregates() -> list[Column]:
    """Return aggregate expressions for the spending measures of a group of transactions."""
    return [
        F.count("*").alias("transaction_count"),
        F.count("amount").alias("amount_count"),
        F.sum("amount").alias("total_amount"),
        F.min("amount").alias("lowest_transaction"),
        F.max("amount").alias("highest_transaction"),
    ]


def weighted_spend_aggregates(weight: ColumnOrName | None = None) -> list[Column]:
    """Roll up pre-aggregated spending measures, optionally weighting each row by ``weight``."""
    sums = [
        F.sum(name if weight is None else col(name) * as_column(weight)).alias(name)
        for name in ("transaction_count", "amount_count", "total_amount")
    ]
    return [
        *sums,
        F.min("lowest_transaction").alias("lowest_transaction"),
        F.max("highest_transaction").alias("highest_transaction"),
    ]


def mean_amount() -> Column:
    """Return the mean amount from the spending measures, or null if there are no amounts."""
    return try_divide("total_amount", "amount_count")


def round_to_cents(amount: ColumnOrName) -> Column:
    """Round to two decimals so that floating-point summation order cannot affect rankings.

    An epsilon on the scale of the summation error makes half-cent totals round consistently.
    """
    epsilon = least(greatest(F.abs(amount) * 1e-13, lit(1e-10)), lit(1e-6))
    return F.round(as_column(amount) + signum(amount) * epsilon, 2)


def growth_percent(current: ColumnOrName, previous: ColumnOrName) -> Column:
    """Return the percentage change, or null if ``previous`` is null or zero."""
    return try_divide(as_column(current) - as_column(previous), previous) * 100


def signed_log(value: ColumnOrName) -> Column:
    """Apply a sign-preserving log transform that supports zero and negative amounts."""
    return signum(value) * log1p(F.abs(value))


def signed_exp(value: ColumnOrName) -> Column:
    """Apply the inverse of ``signed_log``."""
    return signum(value) * expm1(F.abs(value))


def mode_with_count(value: ColumnOrName, count: ColumnOrName) -> tuple[Column, Column]:
    """Return the most frequent non-null value and its count from (value, count) rows.

    Ties are broken by the smallest value. Returns null and 0 if there are no non-null values.
    """
    candidate = struct(
        (-as_column(count)).alias("rarity"), as_column(value).alias("value")
    )
    mode = F.min(when(isnotnull(value), candidate))
    return mode["value"], coalesce(-mode["rarity"], lit(0))
