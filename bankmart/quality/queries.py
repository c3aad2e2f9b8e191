"""Profiling, validation and cleansing queries over the tables in a data directory."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from bankmart import schema
from bankmart.functions.age import age_at_transaction
from bankmart.maintenance.staged import with_plausible_age
from bankmart.operators import modes, outliers
from bankmart.operators.dedup import deduplicate_with_counts
from bankmart.operators.mapping import stack_tables
from bankmart.plans.profiles import OUTLIER_COLUMNS
from bankmart.quality import (
    customer_checks,
    feed_checks,
    identity,
    profiling,
    star_audits,
    towns,
)
from bankmart.sources.feed import nullify_missing_tokens
from bankmart.sources.tables import (
    MART_CUSTOMERS,
    MART_TRANSACTIONS,
    RAW_TRANSACTIONS,
    STAGED_TRANSACTIONS,
    read_raw_feed,
    read_star,
    read_table,
    read_table_with_inferred_schema,
)
from bankmart.sources.targets import ParquetFolder, Target, replace_and_read

log = logging.getLogger(__name__)

_MODE_COLUMNS = ("location", "customer_dob")


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the stored data type and missing values of each raw and staged feed column."""
    raw = nullify_missing_tokens(
        read_table_with_inferred_schema(spark, data_dir, RAW_TRANSACTIONS)
    )
    staged = read_table_with_inferred_schema(spark, data_dir, STAGED_TRANSACTIONS)
    profiles = {
        RAW_TRANSACTIONS: profiling.column_profile(raw),
        STAGED_TRANSACTIONS: profiling.column_profile(staged),
    }
    return stack_tables(profiles, "table_name")


def profile_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate and incomplete rows in the raw feed."""
    feed = nullify_missing_tokens(read_table(spark, data_dir, RAW_TRANSACTIONS))
    return profiling.duplicate_profile(feed)


def profile_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, distinct count and mode of each non-numeric raw feed column."""
    feed = nullify_missing_tokens(read_table(spark, data_dir, RAW_TRANSACTIONS))
    return profiling.text_profile(feed, schema.TEXT_COLUMNS)


def profile_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics and exact quartiles for the staged numeric columns and age."""
    staged = read_table(spark, data_dir, STAGED_TRANSACTIONS)
    with_age = staged.withColumn("age", age_at_transaction())
    return profiling.numeric_profile(with_age, [*schema.NUMBER_COLUMNS, "age"])


def profile_date_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean, min, max and exact quartiles of staged dates to expose misparsed centuries."""
    staged = read_table(spark, data_dir, STAGED_TRANSACTIONS)
    return profiling.date_profile(staged, schema.DATE_COLUMNS)


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each gender and each transaction date in the staged records."""
    staged = read_table(spark, data_dir, STAGED_TRANSACTIONS)
    return profiling.value_frequencies(staged, ["gender", "transaction_date"])


def preview_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return the first ``n`` staged records in arrival order, regardless of storage layout."""
    return (
        read_table(spark, data_dir, STAGED_TRANSACTIONS)
        .orderBy(*schema.ARRIVAL_ORDER)
        .limit(n)
    )


def lookup_customer(
    spark: SparkSession, data_dir: str, customer_id: str = "C7700123"
) -> DataFrame:
    """Return all raw rows for a customer, unmodified."""
    return read_table(spark, data_dir, RAW_TRANSACTIONS).filter(
        col("customer_id") == customer_id
    )


def validate_feed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid, missing and invalid values per raw column, with an example of each."""
    return feed_checks.check_values(read_raw_feed(spark, data_dir))


def dedup_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize missing values to null, then deduplicate the raw feed with occurrence counts."""
    return deduplicate_with_counts(
        nullify_missing_tokens(read_table(spark, data_dir, RAW_TRANSACTIONS))
    )


def parse_feed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the three date parsers on each distinct date string in the raw feed."""
    return feed_checks.compare_date_parsers(
        read_table(spark, data_dir, RAW_TRANSACTIONS)
    )


def audit_conflicting_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw transaction IDs that still have multiple rows after dropping exact duplicates."""
    return feed_checks.find_conflicting_transactions(
        read_table(spark, data_dir, RAW_TRANSACTIONS)
    )


def derive_customer_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the corrected birth date, age and age plausibility flag for each staged record."""
    return customer_checks.check_ages(read_table(spark, data_dir, STAGED_TRANSACTIONS))


def age_completed_years(
    spark: SparkSession, data_dir: str, as_of: date = date(2024, 6, 30)
) -> DataFrame:
    """Compute each customer's age in completed years on the ``as_of`` date."""
    return customer_checks.compute_ages_as_of(
        read_table(spark, data_dir, STAGED_TRANSACTIONS), as_of
    )


def audit_negative_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged records with a negative customer age before birth date correction."""
    return customer_checks.negative_ages(
        read_table(spark, data_dir, STAGED_TRANSACTIONS)
    )


def audit_customer_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose staged records conflict on birth date, gender or location."""
    return customer_checks.find_conflicting_customers(
        read_table(spark, data_dir, STAGED_TRANSACTIONS)
    )


def mode_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's most frequent location and birth date, with their row counts."""
    staged = read_table(spark, data_dir, STAGED_TRANSACTIONS)
    customer_modes = modes.mode_per_key(staged, "customer_id", _MODE_COLUMNS)
    return customer_modes.withColumnRenamed("customer_dob_rows", "dob_rows")


def replace_with_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged records with location and birth date set to the per-customer mode."""
    staged = read_table(spark, data_dir, STAGED_TRANSACTIONS)
    return modes.overwrite_with_mode(staged, "customer_id", _MODE_COLUMNS)


def link_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run entity resolution on staged customer IDs to avoid double-counting people."""
    return identity.link_customers(read_table(spark, data_dir, STAGED_TRANSACTIONS))


def resolve_location_towns(
    spark: SparkSession, data_dir: str, target: Target | None = None
) -> DataFrame:
    """Write an address-to-town lookup table for reports to join on ``location``."""
    mapping = towns.location_towns(read_table(spark, data_dir, MART_CUSTOMERS))
    target = target or ParquetFolder.fresh(spark, "towns")
    return replace_and_read(target, towns.TOWN_TABLE, mapping)


def exact_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact quartiles, IQR fences and outlier counts for mart balances, ages and amounts."""
    star = read_star(spark, data_dir)
    customer_stats = outliers.quartile_report(
        star.customers, ["account_balance", "age"]
    )
    return customer_stats.unionByName(
        outliers.quartile_report(star.transactions, ["amount"])
    )


def iqr_filter_sequential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter balance, amount and age outliers from staged records in turn, logging each step."""
    staged = with_plausible_age(read_table(spark, data_dir, STAGED_TRANSACTIONS))
    candidates = staged.dropna(subset=OUTLIER_COLUMNS)
    filtered, fences = outliers.remove_outliers(candidates, OUTLIER_COLUMNS)
    for step in outliers.removal_report(candidates, fences).collect():
        log.info("step %d keeps %s from %s to %s and removes %d rows", *step)
    return filtered.select(
        "arrival_id", "transaction_id", "customer_id", *OUTLIER_COLUMNS
    )


def iqr_trim_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat the IQR filter on mart transaction amounts until convergence, reporting each pass."""
    return outliers.trim_until_stable(
        read_table(spark, data_dir, MART_TRANSACTIONS), "amount"
    )


def outliers_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged records whose amount is an outlier within their location."""
    staged = read_table(spark, data_dir, STAGED_TRANSACTIONS)
    records = staged.select("arrival_id", "location", "amount")
    return outliers.outliers_per_group(records, ["location"], "amount")


def audit_star_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report key and value constraint violations in the stored star schema."""
    return star_audits.integrity_report(read_star(spark, data_dir))


def audit_date_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the date dimension and total the transactions that reports drop as a result."""
    return star_audits.find_date_gaps(read_star(spark, data_dir))


def audit_join_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how join fan-out would inflate totals with one customer row per staged record."""
    return star_audits.measure_join_fanout(
        read_table(spark, data_dir, STAGED_TRANSACTIONS)
    )
