"""Cohort retention and year-over-year transitions between frequency categories.

Transactions are aggregated to one row per customer and period before any window is applied.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lead,
    lit,
    months_between,
    sequence,
    trunc,
    when,
)

from bankmart.functions.bands import FREQUENCY_CATEGORIES, NO_TRANSACTIONS
from bankmart.functions.columns import explode_rows
from bankmart.reports.rollup import spend_per_customer
from bankmart.star import Star


def compute_cohort_retention(transactions: DataFrame) -> DataFrame:
    """Compute quarterly retention and spending, with cohorts defined by first active quarter."""
    with_quarter = transactions.withColumn(
        "quarter_start", trunc("transaction_date", "quarter")
    )
    quarterly_spend = spend_per_customer(with_quarter, ["quarter_start"])
    first_quarter = F.min("quarter_start").over(Window.partitionBy("customer_id"))
    quarters_since = (months_between("quarter_start", "cohort_start") / 3).cast(
        "bigint"
    )
    cohort_activity = (
        quarterly_spend.withColumn("cohort_start", first_quarter)
        .groupBy("cohort_start", "quarter_start")
        .agg(
            F.count("*").alias("active_customers"),
            F.sum("total_amount").alias("total_amount"),
        )
    )
    # The whole cohort is active in its first quarter, so the maximum is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_start"))
    return cohort_activity.select(
        "cohort_start",
        quarters_since.alias("quarters_since"),
        cohort_size.alias("cohort_size"),
        "active_customers",
        (col("active_customers") / cohort_size).alias("retention"),
        "total_amount",
    )


def count_frequency_transitions(star: Star) -> DataFrame:
    """Count known customers per frequency category transition for each year after the first.

    Rows are generated only for a customer's active years and the year after each. Customers
    inactive in both years are counted by subtraction, avoiding a customer-by-year cross join.
    """
    with_year = star.transactions.withColumn(
        "year", F.year("transaction_date").cast("bigint")
    )
    first_year, last_year = with_year.agg(F.min("year"), F.max("year")).first()
    customers = star.customers.select("customer_id").distinct()
    yearly_spend = spend_per_customer(with_year, ["year"]).join(
        customers, "customer_id", "left_semi"
    )

    transitions = (
        _build_yearly_transitions(yearly_spend)
        .groupBy("year", "from_category", "to_category")
        .count()
    )
    inactive = {"from_category": NO_TRANSACTIONS, "to_category": NO_TRANSACTIONS}
    observed = {name: col(name) for name in inactive}
    count_deltas = transitions.select(
        "year",
        explode_rows(
            [{**observed, "count": col("count")}, {**inactive, "count": -col("count")}]
        ),
    )
    years = sequence(lit(first_year).cast("bigint"), lit(last_year).cast("bigint"))
    inactive_baseline = customers.agg(
        explode_rows([{**inactive, "count": F.count("*")}])
    )
    return (
        count_deltas.unionByName(inactive_baseline.withColumn("year", explode(years)))
        .groupBy("year", *inactive)
        .agg(F.sum("count").alias("customer_count"))
        .filter((col("year") > first_year) & (col("year") <= last_year))
        .filter(col("customer_count") > 0)
    )


def _build_yearly_transitions(yearly_spend: DataFrame) -> DataFrame:
    """Emit a transition into each active customer-year, and out of it if the next is inactive."""
    customer_window = Window.partitionBy("customer_id").orderBy("year")

    def get_category_at(offset: int) -> Column:
        is_adjacent = lead("year", offset).over(customer_window) == col("year") + offset
        count = when(
            is_adjacent, lead("transaction_count", offset).over(customer_window)
        ).otherwise(0)
        return FREQUENCY_CATEGORIES.label(count)

    categories = yearly_spend.select(
        "year",
        get_category_at(-1).alias("before"),
        FREQUENCY_CATEGORIES.label("transaction_count").alias("during"),
        get_category_at(+1).alias("after"),
    )
    year, prev_category, category, next_category = map(col, categories.columns)
    # If the next year is active, its own row already emits the transition into it.
    inactive_year = when(next_category == NO_TRANSACTIONS, year + 1)
    transitions = explode_rows(
        [
            {"year": year, "from_category": prev_category, "to_category": category},
            {
                "year": inactive_year,
                "from_category": category,
                "to_category": next_category,
            },
        ]
    )
    return categories.select(transitions).dropna(subset="year")
