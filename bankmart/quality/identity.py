"""Entity resolution: find customer IDs that belong to the same person."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from bankmart.operators.components import connected_components
from bankmart.operators.joins import salted_join
from bankmart.workspace import checkpoint

# Two IDs are treated as the same person if any of their records match on all of these columns.
MATCH_KEY_COLUMNS = ("customer_dob", "gender", "location", "account_balance")


def link_customers(staged_df: DataFrame) -> DataFrame:
    """Map each customer ID to its person's smallest ID (``person_id``) and ``id_count``.

    A person is a connected component of IDs linked, directly or transitively, by shared match keys.
    """
    components = connected_components(
        _build_match_edges(staged_df), "customer_id", "first_id"
    )
    non_root_ids = components.select(
        col("node").alias("customer_id"), col("root").alias("person_id")
    )
    component_sizes = non_root_ids.groupBy("person_id").agg(
        (count("*") + 1).alias("id_count")
    )
    members = salted_join(non_root_ids, component_sizes, ["person_id"]).unionByName(
        component_sizes.withColumn("customer_id", col("person_id"))
    )
    customers = staged_df.select("customer_id").dropna().distinct()
    return customers.join(members, "customer_id", "left").select(
        "customer_id",
        coalesce("person_id", "customer_id").alias("person_id"),
        coalesce("id_count", lit(1)).alias("id_count"),
    )


def _build_match_edges(staged_df: DataFrame) -> DataFrame:
    """Link each ID to the smallest ID with the same match key, to avoid generating all pairs.

    Keys with a null or a zero balance are excluded, as they are too common to identify a person.
    """
    candidates = (
        staged_df.select("customer_id", *MATCH_KEY_COLUMNS)
        .dropna()
        .filter("account_balance != 0")
    )
    match_keys = checkpoint(candidates.distinct())
    shared_keys = (
        match_keys.groupBy(*MATCH_KEY_COLUMNS)
        .agg(F.min("customer_id").alias("first_id"), count("*").alias("ids"))
        .filter(col("ids") > 1)
    )
    return salted_join(match_keys, shared_keys, MATCH_KEY_COLUMNS).select(
        "customer_id", "first_id"
    )
