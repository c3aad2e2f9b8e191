"""Column names and types for the feeds and the star schema."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from bankmart.functions.columns import quoted

Columns = Mapping[str, str]

# Maps feed file header fields to column names, in file order.
FEED_HEADER = {
    "TransactionID": "transaction_id",
    "CustomerID": "customer_id",
    "CustomerDOB": "customer_dob",
    "CustGender": "gender",
    "CustLocation": "location",
    "CustAccountBalance": "account_balance",
    "TransactionDate": "transaction_date",
    "TransactionTime": "transaction_time",
    "TransactionAmount (INR)": "amount",
}
FEED_COLUMNS = tuple(FEED_HEADER.values())
NUMBER_COLUMNS = ("account_balance", "transaction_time", "amount")
DATE_COLUMNS = ("customer_dob", "transaction_date")
TEXT_COLUMNS = tuple(name for name in FEED_COLUMNS if name not in NUMBER_COLUMNS)

# The gender codes that the bank issues.
GENDERS = ("M", "F")

RAW_FEED: Columns = dict.fromkeys(FEED_COLUMNS, "string")

TYPED_FEED: Columns = {
    **RAW_FEED,
    "customer_dob": "date",
    "account_balance": "double",
    "transaction_date": "date",
    "transaction_time": "bigint",
    "amount": "double",
}

STAGED_FEED: Columns = {
    "arrival_id": "bigint",
    "arrived_at": "timestamp_ntz",
    **TYPED_FEED,
}

DELIVERED_LINES: Columns = {
    "file_path": "string",
    "line_no": "bigint",
    "line_text": "string",
    "delivered_at": "timestamp_ntz",
}

CUSTOMERS: Columns = {
    "customer_id": "string",
    "age": "bigint",
    "gender": "string",
    "location": "string",
    "account_balance": "double",
}

TRANSACTIONS: Columns = {
    "transaction_id": "string",
    "transaction_date": "date",
    "transaction_time": "bigint",
    "amount": "double",
    "customer_id": "string",
}

DATES: Columns = {
    "date": "date",
    "year": "bigint",
    "month": "bigint",
    "month_name": "string",
    "quarter": "bigint",
    "date_id": "bigint",
}

# Sort keys for ordering records by event time or ingestion time.
EVENT_ORDER = ("transaction_date", "transaction_time", "transaction_id")
STAGED_EVENT_ORDER = (*EVENT_ORDER, "arrival_id")
ARRIVAL_ORDER = ("arrived_at", "arrival_id")


class SchemaValidationError(ValueError):
    """Raised when a required column is missing or has the wrong data type."""


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string for Spark readers."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in columns.items()
    )


def require_columns(df: DataFrame, columns: Columns, table_name: str) -> None:
    """Raise SchemaValidationError listing all missing or mistyped columns. Extras are allowed."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{name} should be {data_type} but is {actual_types.get(name, 'absent')}"
        for name, data_type in columns.items()
        if actual_types.get(name) != data_type
    ]
    if errors:
        raise SchemaValidationError(f"{table_name}: {'; '.join(errors)}")
