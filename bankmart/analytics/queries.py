"""Built-in analytics queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from bankmart.analytics import cube, estimates, locations, retention, rfm, running
from bankmart.sources.feed import nullify_missing_tokens
from bankmart.sources.tables import (
    MART_TRANSACTIONS,
    RAW_TRANSACTIONS,
    STAGED_TRANSACTIONS,
    read_star,
    read_table,
)
from bankmart.sources.targets import ParquetFolder, Target, replace_and_read

CUBE_TABLE = "spend_cube"
SKETCH_TABLE = "monthly_sketches"


def spend_cube(
    spark: SparkSession, data_dir: str, target: Target | None = None
) -> DataFrame:
    """Write the spending cube over year, gender, age group and balance band."""
    target = target or ParquetFolder.fresh(spark, "cube")
    return replace_and_read(
        target, CUBE_TABLE, cube.build_spending_cube(read_star(spark, data_dir))
    )


def top_locations_by_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three highest-spending locations per month, gender and age group."""
    return locations.get_top_locations_per_segment(read_star(spark, data_dir))


def location_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each location's monthly spending, share of the monthly total and growth."""
    return locations.compute_monthly_growth(read_star(spark, data_dir))


def top_customers_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-spending customers in each location."""
    return locations.get_top_customers(read_star(spark, data_dir))


def customer_running_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each staged record's sequence number, running total and 30-day count by customer."""
    return running.compute_running_spend(
        read_table(spark, data_dir, STAGED_TRANSACTIONS)
    )


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value."""
    return rfm.compute_rfm_scores(read_table(spark, data_dir, MART_TRANSACTIONS))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarterly retention and spending for each customer cohort."""
    return retention.compute_cohort_retention(
        read_table(spark, data_dir, MART_TRANSACTIONS)
    )


def frequency_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count year-over-year customer transitions between frequency categories."""
    return retention.count_frequency_transitions(read_star(spark, data_dir))


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each quarter's amount quartiles and outlier fences in a single pass."""
    return estimates.estimate_quarterly_quartiles(
        read_table(spark, data_dir, MART_TRANSACTIONS)
    )


def approx_unique_customers(
    spark: SparkSession, data_dir: str, target: Target | None = None
) -> DataFrame:
    """Write monthly sketches and estimate distinct customers and transactions from them."""
    target = target or ParquetFolder.fresh(spark, "sketches")
    sketches = estimates.monthly_sketches(
        read_table(spark, data_dir, MART_TRANSACTIONS)
    )
    return estimates.estimate_distinct_counts(
        replace_and_read(target, SKETCH_TABLE, sketches)
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers, locations and birth dates that make up about 1% or more of the raw feed."""
    feed = nullify_missing_tokens(read_table(spark, data_dir, RAW_TRANSACTIONS))
    return estimates.find_frequent_values(
        feed, ["customer_id", "location", "customer_dob"]
    )
