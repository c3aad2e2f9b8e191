"""Entry points that train and evaluate the models on the tables in a data directory.

If ``model_path`` is omitted, the model is saved to a new path in the cluster's shared directory.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from bankmart.analytics.rfm import compute_rfm_metrics
from bankmart.functions.columns import is_true
from bankmart.models import amounts, balances, inactivity, segments
from bankmart.sources.tables import MART_TRANSACTIONS, STAGED_TRANSACTIONS, read_table
from bankmart.workspace import checkpoint, new_scratch_path

log = logging.getLogger(__name__)


def fit_amount_by_age(
    spark: SparkSession,
    data_dir: str,
    test_from: date = date(2024, 2, 1),
    model_path: str | None = None,
) -> DataFrame:
    """Regress transaction amount on age, balance and gender, and evaluate on later records."""
    staged_df = read_table(spark, data_dir, STAGED_TRANSACTIONS)
    return amounts.fit_and_test(
        staged_df, test_from, model_path or new_scratch_path(spark, "amount_model")
    )


def segment_customers(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and spending (RFM)."""
    rfm_df = checkpoint(
        compute_rfm_metrics(read_table(spark, data_dir, MART_TRANSACTIONS))
    )
    segmentation = segments.fit_segments(rfm_df)
    segmentation.save(
        spark, model_path or f"{new_scratch_path(spark, 'segments')}/segmentation.json"
    )
    return segmentation.assign(rfm_df)


def predict_inactive_customers(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2023, 4, 1),
    model_path: str | None = None,
) -> DataFrame:
    """Predict each customer's probability of not transacting in the quarter after the cutoff."""
    transactions_df = read_table(spark, data_dir, MART_TRANSACTIONS)
    model_path = model_path or new_scratch_path(spark, "inactivity_model")
    return inactivity.predict_inactivity(transactions_df, cutoff, model_path)


def impute_missing_balance(
    spark: SparkSession, data_dir: str, test_from: date = date(2024, 2, 1)
) -> DataFrame:
    """Estimate the balance of all staged records not used for training and log the test error."""
    staged_df = read_table(spark, data_dir, STAGED_TRANSACTIONS)
    is_training = isnotnull("account_balance") & is_true(
        col("transaction_date") < test_from
    )
    model = balances.fit_balance_model(staged_df.filter(is_training))

    scoring_df = staged_df.filter(~is_training).select(
        "arrival_id", *balances.FEATURES, "account_balance"
    )
    estimates_df = checkpoint(model.estimate(scoring_df).drop(*balances.FEATURES))
    log.info(
        "on %d test rows the error is %s, the median's %s",
        *model.errors(estimates_df).first(),
    )
    return estimates_df
