"""Customer dimension maintenance: initial load, upserts and SCD Type 2 history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from bankmart import schema
from bankmart.functions.age import age_at_transaction, is_plausible_age
from bankmart.functions.columns import all_of
from bankmart.maintenance.staged import filter_identified, with_plausible_age
from bankmart.maintenance.upsert import with_initial_audit_columns, upsert
from bankmart.operators.dedup import last_per_key
from bankmart.operators.joins import semi_join, salted_join
from bankmart.sources.versioned import VersionedTables
from bankmart.star import CUSTOMER_TABLE
from bankmart.workspace import written

_TRACKED_COLUMNS = ("gender", "location")

# Recency ordering: by transaction, then by arrival for corrections to the same transaction.
_AS_OF_COLUMNS = (*schema.EVENT_ORDER, *schema.ARRIVAL_ORDER)


def _get_latest_details(records: DataFrame) -> DataFrame:
    details = records.select(*schema.CUSTOMERS, *schema.STAGED_EVENT_ORDER)
    return last_per_key(details, ["customer_id"], schema.STAGED_EVENT_ORDER)


def customers_from_staged(staged: DataFrame) -> DataFrame:
    """Return one row per customer with the values from their latest transaction, including nulls."""
    records = staged.filter(isnotnull("customer_id")).withColumn(
        "age", age_at_transaction()
    )
    last_transaction_date = col("transaction_date").alias("last_transaction_date")
    return _get_latest_details(records).select(*schema.CUSTOMERS, last_transaction_date)


def init_customers(store: VersionedTables, customers: DataFrame) -> None:
    """Initialize the store's customer table from an existing table."""
    store.open_table(
        CUSTOMER_TABLE, with_initial_audit_columns(customers.select(*schema.CUSTOMERS))
    )


def upsert_customer_details(
    store: VersionedTables, staged: DataFrame, batch_id: str
) -> None:
    """Upsert each customer's latest complete, plausible record, replacing their existing rows.

    The batch is skipped if ``batch_id`` has already been processed.
    """
    progress_key = f"{CUSTOMER_TABLE}/{batch_id}"
    if store.progress(progress_key):
        return
    latest = written(
        _get_latest_details(with_plausible_age(staged.dropna())).select(
            *schema.CUSTOMERS
        )
    )
    existing = store.read(CUSTOMER_TABLE)
    replaced_keys = semi_join(
        existing.select("customer_id"), latest.select("customer_id")
    )
    with store.change(progress_key) as change:
        change.replace(
            CUSTOMER_TABLE, upsert(existing, latest, replaced_keys, batch_id)
        )


def init_dated_customers(
    store: VersionedTables, customers: DataFrame, transactions: DataFrame
) -> None:
    """Initialize the customer table for refreshes, with ``as_of`` set to the latest transaction."""
    null_arrival_cols = (
        lit(None).cast(schema.STAGED_FEED[n]).alias(n) for n in schema.ARRIVAL_ORDER
    )
    as_of = F.max(struct(*schema.EVENT_ORDER, *null_arrival_cols)).alias("as_of")
    last_seen = transactions.groupBy("customer_id").agg(as_of)
    with_as_of = salted_join(
        customers.select(*schema.CUSTOMERS), last_seen, ["customer_id"], "left"
    )
    store.open_table(CUSTOMER_TABLE, with_initial_audit_columns(with_as_of))


def refresh_customers(store: VersionedTables, staged: DataFrame, batch_id: str) -> None:
    """Upsert a customer for every transaction in the batch, without overwriting newer details.

    A customer's latest complete, plausible record replaces their existing rows only if it is newer.
    New customers without such a record are inserted with partial details and a null ``as_of``, so
    any complete record supersedes them. The batch is skipped if ``batch_id`` was already processed.
    """
    progress_key = f"{CUSTOMER_TABLE}/{batch_id}"
    if store.progress(progress_key):
        return
    age = age_at_transaction()
    records = filter_identified(staged).withColumn(
        "age", when(is_plausible_age(age), age)
    )
    as_of = when(
        all_of(map(isnotnull, records.columns)), struct(*_AS_OF_COLUMNS)
    ).alias("as_of")
    candidates = records.select(*schema.CUSTOMERS, as_of, *_AS_OF_COLUMNS)
    latest = written(
        last_per_key(candidates, ["customer_id"], ["as_of", *_AS_OF_COLUMNS]).drop(
            *_AS_OF_COLUMNS
        )
    )

    existing = store.read(CUSTOMER_TABLE)
    # Wrap in a struct so a null as_of sorts lowest instead of making the comparison null.
    as_of_key = struct("as_of")
    matched = semi_join(existing, latest.select("customer_id"))
    existing_as_of = matched.groupBy("customer_id").agg(F.max(as_of_key).alias("held"))
    should_upsert = isnull("held") | (as_of_key > col("held"))
    changes = written(
        latest.join(existing_as_of, "customer_id", "left").filter(should_upsert)
    )
    replaced_keys = changes.filter(isnotnull("held")).select("customer_id")
    with store.change(progress_key) as change:
        change.replace(
            CUSTOMER_TABLE,
            upsert(existing, changes.drop("held"), replaced_keys, batch_id),
        )


def customer_versions(staged: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each customer's gender and location.

    The latest record of each day sets that day's state, and each state change starts a new version.
    ``valid_to`` is exclusive, and null for the current version. To limit skew, records are
    deduplicated to one row per customer per day before the window functions run.
    """
    daily_key = ["customer_id", "transaction_date"]
    records = staged.select(
        "customer_id", *_TRACKED_COLUMNS, *schema.STAGED_EVENT_ORDER
    )
    valid_records = records.dropna(subset=[*daily_key, *_TRACKED_COLUMNS])
    daily_states = last_per_key(valid_records, daily_key, schema.STAGED_EVENT_ORDER)

    window = Window.partitionBy("customer_id").orderBy("transaction_date")
    state = struct(*_TRACKED_COLUMNS)
    changes = daily_states.withColumn(
        "same", state.eqNullSafe(lag(state).over(window))
    ).filter("NOT same")
    return changes.select(
        "customer_id",
        row_number().over(window).cast("bigint").alias("version_no"),
        *_TRACKED_COLUMNS,
        col("transaction_date").alias("valid_from"),
        lead("transaction_date").over(window).alias("valid_to"),
    )
