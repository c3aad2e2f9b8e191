"""Time series reports over the date dimension."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lit

from bankmart.functions import measures
from bankmart.reports.rollup import spend_per_customer
from bankmart.star import Star


def quarterly_growth(star: Star) -> DataFrame:
    """Report quarterly totals and percentage growth over the previous quarter with data."""
    keys = ["year", "quarter"]
    totals = (
        star.dated_transactions(*keys).groupBy(*keys).agg(*measures.spend_aggregates())
    )
    # An unpartitioned window is safe here: there are at most four rows per year.
    previous_total = lag("total_amount").over(Window.orderBy(*keys))
    return totals.select(
        *keys,
        "transaction_count",
        "total_amount",
        previous_total.alias("prev_quarter_amount"),
        measures.growth_percent("total_amount", previous_total).alias(
            "quarter_over_quarter_growth"
        ),
    ).orderBy(*keys)


def daily_activity(star: Star) -> DataFrame:
    """Add daily counts of transactions and distinct known customers to the date dimension."""
    known_ids = (
        star.customers.select("customer_id").distinct().withColumn("known", lit(True))
    )
    daily_counts = (
        spend_per_customer(star.transactions, ["transaction_date"])
        .join(known_ids, "customer_id", "left")
        .groupBy(col("transaction_date").alias("date"))
        .agg(
            F.sum("transaction_count").alias("transaction_count"),
            count("known").alias("known_customers"),
        )
    )
    return star.dates.join(daily_counts, "date", "left").fillna(
        0, ["transaction_count", "known_customers"]
    )
