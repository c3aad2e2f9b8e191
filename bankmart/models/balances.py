"""Impute missing account balances so that incomplete records need not be dropped.

Balances span many orders of magnitude and can be negative, so fitting and error metrics use the
``signed_log`` scale. The ``level`` column holds a balance on that scale.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    count,
    greatest,
    least,
    lit,
    regr_slope,
    trunc,
)

from bankmart.functions.columns import double, coalesce_zero
from bankmart.functions.measures import signed_exp, signed_log
from bankmart.operators.joins import salted_join
from bankmart.operators.quantiles import exact_quantiles

FEATURES = ("customer_id", "amount")

# The amount is a weak predictor, so its effect is clipped to this magnitude on the log scale.
_MAX_AMOUNT_EFFECT = 2.0


@dataclass(frozen=True)
class BalanceModel:
    """Predicts a customer's typical balance, or the amount-adjusted median for unseen customers.

    Attributes:
        customer_levels: the median of each customer's monthly mean log balances.
        median: the median balance of all training records; None if there were none.
        amount_centre: the mean training amount on the ``signed_log`` scale.
        amount_slope: the regression slope of log balance on log amount.
    """

    customer_levels: DataFrame
    median: float | None
    amount_centre: float | None
    amount_slope: float | None

    def estimate(self, df: DataFrame) -> DataFrame:
        """Add ``estimated_balance``, using only the ``FEATURES`` columns."""
        effect = double(self.amount_slope) * (
            signed_log("amount") - double(self.amount_centre)
        )
        max_effect = lit(_MAX_AMOUNT_EFFECT)
        clipped_effect = greatest(-max_effect, least(max_effect, coalesce_zero(effect)))
        log_balance = coalesce(
            "level", signed_log(double(self.median)) + clipped_effect
        )
        joined_df = salted_join(df, self.customer_levels, ["customer_id"], "left")
        return joined_df.select(
            *df.columns, signed_exp(log_balance).alias("estimated_balance")
        )

    def errors(self, estimates_df: DataFrame) -> DataFrame:
        """Compute the log-scale MAE of the model and the median baseline on known balances."""
        actual = signed_log("account_balance")
        return estimates_df.agg(
            count("account_balance").alias("test_rows"),
            avg(F.abs(signed_log("estimated_balance") - actual)).alias("model_error"),
            avg(F.abs(signed_log(double(self.median)) - actual)).alias("median_error"),
        )


def fit_balance_model(df: DataFrame) -> BalanceModel:
    """Fit the model on records with a non-null balance.

    Balances change roughly monthly, so each month is weighted equally. This also limits the input
    to a customer's median to one value per month, regardless of how many records they have.
    """
    train_df = df.dropna(subset="account_balance")
    log_balance = signed_log("account_balance")
    log_amount = signed_log("amount")
    customer_levels_df = (
        train_df.groupBy("customer_id", trunc("transaction_date", "month"))
        .agg(avg(log_balance).alias("level"))
        .groupBy("customer_id")
        .agg(F.median("level").alias("level"))
    )
    median = exact_quantiles(train_df, ["account_balance"], [0.5])[
        "account_balance"
    ].quantile(0.5)
    mean_log_amount, slope = train_df.agg(
        avg(log_amount), regr_slope(log_balance, log_amount)
    ).first()
    return BalanceModel(customer_levels_df, median, mean_log_amount, slope)
