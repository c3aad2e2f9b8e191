"""Rankings and trends by location."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, lag, try_divide

from bankmart.functions.measures import growth_percent, round_to_cents
from bankmart.operators.joins import broadcast_if_small
from bankmart.reports.rollup import calendar_spend, spend_per_customer, top_spenders
from bankmart.star import Star
from bankmart.workspace import checkpoint

_MONTH_KEYS = ["year", "month"]


def get_top_locations_per_segment(star: Star, top_n: int = 3) -> DataFrame:
    """Return the highest-spending locations per year, month, gender and age group."""
    segment_keys = ["gender", "age_group"]
    totals = calendar_spend(star, _MONTH_KEYS, [*segment_keys, "location"])
    return top_spenders(
        totals, [*_MONTH_KEYS, *segment_keys], "location", top_n
    ).select(
        *_MONTH_KEYS,
        *segment_keys,
        "ranking",
        "location",
        "transaction_count",
        "total_amount",
    )


def get_top_customers(star: Star, top_n: int = 10) -> DataFrame:
    """Return each location's top spenders. Customers with several locations are ranked in each."""
    totals = spend_per_customer(star.transactions).filter(isnotnull("total_amount"))
    customer_locations = star.customers.select("customer_id", "location").distinct()
    candidates = totals.join(customer_locations, "customer_id")
    ranked = top_spenders(candidates, ["location"], "customer_id", top_n)
    return ranked.select(
        "location", "ranking", "customer_id", "transaction_count", "total_amount"
    )


def compute_monthly_growth(star: Star) -> DataFrame:
    """Compute each location's monthly spending, share of the monthly total and percentage growth.

    Growth is relative to the location's previous month with transactions, regardless of any gap.
    """
    spend = calendar_spend(star, _MONTH_KEYS, ["location"])
    totals = checkpoint(spend.select("location", *_MONTH_KEYS, "total_amount"))
    # Aggregate and join: a window partitioned by month would send all its locations to one task.
    monthly_totals = totals.groupBy(*_MONTH_KEYS).agg(
        F.sum("total_amount").alias("month_total")
    )
    previous = lag("total_amount").over(
        Window.partitionBy("location").orderBy(*_MONTH_KEYS)
    )
    return totals.join(broadcast_if_small(monthly_totals), _MONTH_KEYS).select(
        "location",
        *_MONTH_KEYS,
        "total_amount",
        (try_divide("total_amount", "month_total") * 100).alias("share_percent"),
        previous.alias("prev_amount"),
        growth_percent(round_to_cents("total_amount"), round_to_cents(previous)).alias(
            "growth_percent"
        ),
    )
