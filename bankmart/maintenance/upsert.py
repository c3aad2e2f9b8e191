"""Upsert rows by key, with audit columns that record the last change to each row."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from bankmart.operators.joins import anti_join
from bankmart.workspace import written

# Delivery name for rows from the initial load, before any upsert.
INITIAL_DELIVERY = "opening"


def with_initial_audit_columns(df: DataFrame) -> DataFrame:
    """Add the ``action`` and ``delivery`` audit columns with their initial values."""
    return df.withColumns(
        {"action": lit("inserted"), "delivery": lit(INITIAL_DELIVERY)}
    )


def upsert(
    target_df: DataFrame,
    changes_df: DataFrame,
    matched_keys_df: DataFrame,
    delivery: str,
) -> DataFrame:
    """Upsert changes into the target, replacing all existing rows for each changed key.

    A change's ``action`` is ``updated`` if its key already existed and ``inserted`` otherwise.

    Args:
        changes_df: the rows to upsert, at most one per key.
        matched_keys_df: the key column of only the target rows being replaced.
    """
    keys_df = written(matched_keys_df.distinct())
    updated_keys_df = keys_df.withColumn("action", lit("updated"))
    tagged_df = changes_df.join(updated_keys_df, keys_df.columns, "left").fillna(
        "inserted", "action"
    )
    unchanged_df = anti_join(target_df, keys_df)
    upserted_df = unchanged_df.unionByName(
        tagged_df.withColumn("delivery", lit(delivery))
    )
    return upserted_df.select(*target_df.columns)


def with_delivery_action(delivery: str, df: DataFrame) -> DataFrame:
    """Set ``action`` to ``kept`` for rows not changed by this delivery and drop ``delivery``."""
    action = when(col("delivery") == delivery, col("action")).otherwise("kept")
    return df.withColumn("action", action).drop("delivery")
