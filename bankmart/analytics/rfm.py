"""Recency, frequency and monetary value (RFM) metrics and scores per customer."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, lit

from bankmart.functions.columns import coalesce_zero
from bankmart.functions.measures import round_to_cents
from bankmart.operators.quantiles import order_statistics
from bankmart.workspace import checkpoint


def _get_last_transaction_date(transactions: DataFrame) -> date | None:
    return transactions.agg(F.max("transaction_date")).first()[0]


def compute_rfm_metrics(transactions: DataFrame) -> DataFrame:
    """Compute each customer's recency, transaction count and total as of the table's last date."""
    as_of_date = lit(_get_last_transaction_date(transactions)).cast("date")
    return transactions.groupBy("customer_id").agg(
        datediff(as_of_date, F.max("transaction_date"))
        .cast("bigint")
        .alias("recency_days"),
        count("*").alias("transaction_count"),
        coalesce_zero(F.sum("amount")).alias("total_amount"),
    )


def compute_rfm_scores(transactions: DataFrame, num_buckets: int = 5) -> DataFrame:
    """Score each RFM metric from 1 to ``num_buckets`` by the share of customers who rank lower.

    A score is ``1 + floor(num_buckets * lower_count / total_count)``, so ties get equal scores.
    No global ranking is needed: the score increases by one for each quantile threshold exceeded.
    """
    metrics = compute_rfm_metrics(transactions).withColumn(
        "total_amount", round_to_cents("total_amount")
    )
    metrics = checkpoint(metrics)
    score_inputs = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("transaction_count"),
        "monetary_score": col("total_amount"),
    }

    def get_boundary_ranks(customer_count: int) -> list[int]:
        return [
            (bucket * customer_count - 1) // num_buckets
            for bucket in range(1, num_buckets)
        ]

    stats = order_statistics(
        metrics.withColumns(score_inputs), list(score_inputs), get_boundary_ranks
    )

    def compute_score(name: str) -> Column:
        thresholds = [
            stats[name].value_at.get(r) for r in get_boundary_ranks(stats[name].count)
        ]
        return sum(
            (
                (score_inputs[name] > threshold).cast("bigint")
                for threshold in thresholds
            ),
            lit(1),
        )

    return metrics.withColumns({name: compute_score(name) for name in score_inputs})
