"""Predict which customers will make no transactions in the next quarter.

The model is trained at an earlier cutoff whose labels are already known, then scores the same
features at the prediction cutoff. To avoid leakage, it sees no data from that cutoff onwards.
"""

import logging
import math
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    ceil,
    col,
    count,
    count_if,
    datediff,
    exp,
    greatest,
    lit,
    log1p,
    months_between,
    when,
)

from bankmart.sources import files
from bankmart.workspace import checkpoint

log = logging.getLogger(__name__)

HORIZON_MONTHS = 3
_HORIZON_DAYS = 91

_FEATURES = ("recency_days", "tenure_days", "count_quarter", "count_year", "count_ever")
_LOG_FEATURES = [f"log_{name}" for name in _FEATURES]


@dataclass(frozen=True)
class InactivityModel:
    """A logistic model over ``build_customer_features``. ``learned`` is False for the fallback."""

    intercept: float
    weights: dict[str, float]
    learned: bool = True

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "InactivityModel":
        return cls(**files.read_json(spark, f"{model_dir}/model.json"))

    def save(self, spark: SparkSession, model_dir: str) -> None:
        files.create_json(spark, f"{model_dir}/model.json", asdict(self))

    def probability(self) -> Column:
        """Return the inactivity probability as a column expression, without vectors or a UDF."""
        terms = (col(name) * weight for name, weight in self.weights.items())
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))


# Recency heuristic for when no model can be trained: 50% after one inactive quarter, then rising.
FALLBACK_MODEL = InactivityModel(
    -math.log1p(_HORIZON_DAYS), {"log_recency_days": 1.0}, False
)


def build_customer_features(transactions_df: DataFrame, cutoff: date) -> DataFrame:
    """Build features and the ``inactive`` label for customers who transacted before the cutoff."""
    date_col = col("transaction_date")
    cutoff_col = lit(cutoff)
    days_ago = when(
        date_col < cutoff_col, datediff(cutoff_col, date_col).cast("bigint")
    )
    features_df = (
        transactions_df.filter(date_col < add_months(cutoff_col, HORIZON_MONTHS))
        .groupBy("customer_id")
        .agg(
            F.min(days_ago).alias("recency_days"),
            F.max(days_ago).alias("tenure_days"),
            count_if(days_ago <= _HORIZON_DAYS).alias("count_quarter"),
            count_if(days_ago <= 365).alias("count_year"),
            count(days_ago).alias("count_ever"),
            (F.max(date_col) < cutoff_col).alias("inactive"),
        )
        .filter(col("count_ever") > 0)
    )
    return features_df.withColumns(dict(zip(_LOG_FEATURES, map(log1p, _FEATURES))))


def find_training_cutoff(transactions_df: DataFrame, cutoff: date) -> date | None:
    """Find the latest earlier cutoff with prior history and enough data in the following quarter.

    A quarter that was never loaded would label every customer inactive. A quarter qualifies if it
    has transactions on at least half as many days as the candidate with the best coverage.
    """
    dates_df = transactions_df.select("transaction_date").filter(
        col("transaction_date") < cutoff
    )
    months_back = months_between(lit(cutoff), "transaction_date")
    horizons_back = greatest(ceil(months_back / HORIZON_MONTHS), lit(1)).cast("int")
    quarter_start = add_months(lit(cutoff), -horizons_back * HORIZON_MONTHS)
    day_counts = dict(dates_df.distinct().groupBy(quarter_start).count().collect())
    candidates = sorted(day_counts)[1:]
    max_days = max((day_counts[quarter] for quarter in candidates), default=0)
    return max(
        (quarter for quarter in candidates if 2 * day_counts[quarter] >= max_days),
        default=None,
    )


def fit_inactivity_model(
    transactions_df: DataFrame, cutoff: date
) -> InactivityModel | None:
    """Fit a logistic regression on pre-cutoff data; return None unless both classes are present."""
    training_cutoff = find_training_cutoff(transactions_df, cutoff)
    if training_cutoff is None:
        return None
    history_df = transactions_df.filter(col("transaction_date") < cutoff)
    label = col("inactive").cast("double").alias("label")
    train_df = checkpoint(
        build_customer_features(history_df, training_cutoff).select(
            label, *_LOG_FEATURES
        )
    )
    if train_df.select("label").distinct().count() < 2:
        return None
    assembled_df = VectorAssembler(
        inputCols=_LOG_FEATURES, outputCol="features"
    ).transform(train_df)
    model = LogisticRegression(family="binomial", regParam=1e-3, tol=1e-5).fit(
        assembled_df
    )
    return InactivityModel(
        model.intercept, dict(zip(_LOG_FEATURES, map(float, model.coefficients)))
    )


def predict_inactivity(
    transactions_df: DataFrame, cutoff: date, model_path: str
) -> DataFrame:
    """Fit and save a model, then return each customer's ``probability`` and actual outcome.

    If there is too little history to train on, log a warning and save and use ``FALLBACK_MODEL``.
    """
    model = fit_inactivity_model(transactions_df, cutoff) or FALLBACK_MODEL
    if not model.learned:
        log.warning(
            "too little history before %s to learn from; judging by recency alone",
            cutoff,
        )
    model.save(transactions_df.sparkSession, model_path)
    return build_customer_features(transactions_df, cutoff).select(
        "customer_id",
        "recency_days",
        "inactive",
        model.probability().alias("probability"),
    )
