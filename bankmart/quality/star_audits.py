"""Star schema audits: key integrity checks and the impact of violations on report totals."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    date_sub,
    explode,
    isnotnull,
    lead,
    lit,
    sequence,
    try_divide,
    when,
)

from bankmart import schema
from bankmart.functions import measures
from bankmart.functions.age import is_plausible_age
from bankmart.functions.clock import is_valid_hhmmss
from bankmart.functions.columns import explode_rows, is_true, coalesce_zero
from bankmart.operators.mapping import union_all
from bankmart.star import Star

# These checks must pass, or joins will duplicate or drop transactions.
_KEY_CHECKS = (
    "repeated_customer_id",
    "repeated_date",
    "unknown_customer",
    "unknown_date",
)


class StarIntegrityError(RuntimeError):
    """Raised when joining the star schema's tables would duplicate or drop transactions."""


def integrity_report(star: Star) -> DataFrame:
    """Run ten independent key and value checks, counting violations and rows checked for each."""
    customer_value_checks = _value_checks(
        star.customers,
        bad_age=is_plausible_age("age"),
        bad_gender=col("gender").isin(*schema.GENDERS),
    )
    transaction_value_checks = _value_checks(
        star.transactions,
        bad_time=is_valid_hhmmss("transaction_time"),
        null_amount=isnotnull("amount"),
    )
    transaction_id_checks = _run_checks(
        star.transactions.groupBy("transaction_id").count(),
        repeated_transaction_id=(col("count") - 1, col("count")),
    )
    date_key_checks = _date_key_checks(star).filter(
        col("check_name") != "repeated_date"
    )
    key_checks = [_customer_key_checks(star), transaction_id_checks, date_key_checks]
    return union_all([*key_checks, customer_value_checks, transaction_value_checks])


def require_key_integrity(star: Star) -> None:
    """Raise StarIntegrityError on duplicate dimension keys or orphaned transactions."""
    checks = _customer_key_checks(star).unionByName(_date_key_checks(star))
    failed = checks.filter(
        col("check_name").isin(*_KEY_CHECKS) & (col("violations") > 0)
    )
    if errors := [
        f"{row.check_name}: {row.violations} rows" for row in failed.collect()
    ]:
        raise StarIntegrityError("; ".join(errors))


def _run_checks(rows: DataFrame, **checks: tuple[Column, Column]) -> DataFrame:
    """Sum each check's per-row (violations, rows checked) expressions into one result row."""
    return rows.agg(
        explode_rows(
            {
                "check_name": name,
                "violations": coalesce_zero(F.sum(violations)),
                "rows_checked": coalesce_zero(F.sum(rows_checked)),
            }
            for name, (violations, rows_checked) in checks.items()
        )
    )


def _value_checks(rows: DataFrame, **rules: Column) -> DataFrame:
    checks = {
        name: ((~is_true(rule)).cast("int"), lit(1)) for name, rule in rules.items()
    }
    return _run_checks(rows, **checks)


def _customer_key_checks(star: Star) -> DataFrame:
    return _key_checks(
        star.customers.select("customer_id"),
        star.transactions.select("customer_id"),
        repeated="repeated_customer_id",
        unused="customer_without_transactions",
        unknown="unknown_customer",
    )


def _date_key_checks(star: Star) -> DataFrame:
    return _key_checks(
        star.dates.select("date"),
        star.transactions.select("transaction_date"),
        repeated="repeated_date",
        unused="date_without_transactions",
        unknown="unknown_date",
    )


def _key_checks(
    dim_keys: DataFrame, fact_keys: DataFrame, repeated: str, unused: str, unknown: str
) -> DataFrame:
    """Check for duplicate, unreferenced and orphaned keys using counts instead of a join."""
    dim_rows = dim_keys.toDF("key").withColumns({"listed": lit(1), "used": lit(0)})
    fact_rows = fact_keys.toDF("key").withColumns({"listed": lit(0), "used": lit(1)})
    combined = dim_rows.unionByName(fact_rows)
    keys = combined.groupBy("key").agg(
        F.sum("listed").alias("listed"), F.sum("used").alias("used")
    )
    dim_count = col("listed")
    fact_count = col("used")
    checks = {
        repeated: (when(dim_count > 0, dim_count - 1), dim_count),
        unused: (when(fact_count == 0, dim_count), dim_count),
        unknown: (when(dim_count == 0, fact_count), fact_count),
    }
    return _run_checks(keys, **checks)


def find_date_gaps(star: Star) -> DataFrame:
    """Find missing ranges within the date dimension and total the transactions in each.

    Transactions are pre-aggregated by day, so later steps handle at most one row per date.
    """
    next_date = lead("date").over(Window.orderBy("date"))
    gaps = star.dates.select(
        date_add("date", 1).alias("gap_start"), date_sub(next_date, 1).alias("gap_end")
    ).filter(col("gap_start") <= col("gap_end"))
    gap_days = gaps.withColumn(
        "transaction_date", explode(sequence("gap_start", "gap_end"))
    )
    daily_totals = star.transactions.groupBy("transaction_date").agg(
        *measures.spend_aggregates()
    )
    return (
        gap_days.join(daily_totals, "transaction_date", "left")
        .groupBy("gap_start", "gap_end")
        .agg(
            count("*").alias("gap_days"),
            coalesce_zero(F.sum("transaction_count")).alias("lost_transactions"),
            F.sum("total_amount").alias("lost_amount"),
        )
    )


def measure_join_fanout(records: DataFrame) -> DataFrame:
    """Measure join fan-out per gender if each record were both a customer and a transaction row.

    That join would produce n * n rows for a customer with n records. Its row count and total
    amount are derived by multiplying per-customer aggregates, without running the join.
    """
    customer_window = Window.partitionBy("customer_id")
    row_count = col("transaction_count")
    amount = col("total_amount")
    customer_gender_totals = (
        records.filter(isnotnull("customer_id"))
        .groupBy("customer_id", "gender")
        .agg(*measures.spend_aggregates())
        .withColumn("pairs", row_count * F.sum(row_count).over(customer_window))
        .withColumn("paired_amount", row_count * F.sum(amount).over(customer_window))
    )
    return customer_gender_totals.groupBy("gender").agg(
        F.sum("pairs").alias("joined_rows"),
        F.sum("paired_amount").alias("joined_amount"),
        F.sum(row_count).alias("true_rows"),
        F.sum(amount).alias("true_amount"),
        try_divide(F.sum("paired_amount"), F.sum(amount)).alias("inflation"),
    )
