"""The spending cube: every subtotal over year, gender, age group and balance band."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bit_get,
    col,
    collect_set,
    count,
    explode,
    get,
    lit,
    row_number,
    sequence,
    size,
    struct,
    when,
)

from bankmart.functions import measures
from bankmart.reports.rollup import (
    customer_profiles,
    spend_per_customer,
    with_customer_bands,
)
from bankmart.star import Star

_BANDS = ("age_group", "balance_category")
_CUSTOMER_DIMENSIONS = ("gender", *_BANDS)
DIMENSIONS = ("year", *_CUSTOMER_DIMENSIONS)


def build_spending_cube(star: Star) -> DataFrame:
    """Aggregate transactions, exact distinct customers and spending for all 16 grouping sets.

    ``rolled_up`` is the grouping ID: a bitmask of the omitted ``DIMENSIONS`` (8, 4, 2 and 1) that
    distinguishes a subtotal's null from a null gender.

    ``DataFrame.cube`` with a distinct count would buffer and shuffle every customer 16 times.
    Instead, each customer's first row in a cell is flagged. The flags are additive, so
    ``customer_id`` can be aggregated out before the rows are expanded into grouping sets.
    """
    profiles = customer_profiles(
        with_customer_bands(star.customers), _CUSTOMER_DIMENSIONS
    )
    yearly_spend = spend_per_customer(star.dated_transactions("year"), ["year"])
    is_first_year = (
        row_number().over(Window.partitionBy("customer_id").orderBy("year")) == 1
    )
    totals = (
        yearly_spend.withColumn("first_year", is_first_year)
        .join(_add_first_profile_flags(profiles), "customer_id")
        .groupBy(*DIMENSIONS, "first_year", "first_profile")
        .agg(
            count("*").alias("customers"),
            *measures.weighted_spend_aggregates(weight="copies")
        )
    )

    grouping_id = col("rolled_up")
    year_mask = 2 ** len(_CUSTOMER_DIMENSIONS)
    is_first_profile = get("first_profile", grouping_id % year_mask)
    is_first_in_cell = is_first_profile & (
        col("first_year") | (grouping_id < year_mask)
    )
    customer_count = F.sum(when(is_first_in_cell, col("customers")))
    group_keys = ("rolled_up", *DIMENSIONS)
    return (
        _expand_grouping_sets(totals)
        .groupBy(*group_keys)
        .agg(
            customer_count.alias("unique_customers"),
            *measures.weighted_spend_aggregates()
        )
        .select(*group_keys, "transaction_count", "unique_customers", "total_amount")
    )


def _add_first_profile_flags(profiles: DataFrame) -> DataFrame:
    """Add ``first_profile``, an array with one flag per ``rolled_up`` value from 0 to 7.

    A flag is true if no earlier profile of the customer matches on the grouped dimensions. Both
    windows share one sort and collect only band pairs, so their state stays bounded however many
    gender values a customer has.
    """
    bands = struct(*_BANDS)
    windows = {
        "earlier_of_gender": Window.partitionBy("customer_id", "gender").orderBy(
            *_BANDS
        ),
        "earlier": Window.partitionBy("customer_id").orderBy("gender", *_BANDS),
    }
    # Repartition by customer up front. Otherwise the first window would also shuffle by gender,
    # a partitioning that neither the second window nor the join can reuse.
    df = profiles.repartition("customer_id")
    flags = []
    for name, window in windows.items():
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        df, seen = df.withColumn(name, collect_set(bands).over(preceding)), col(name)
        flags += [
            ~array_contains(seen, bands),
            *(~array_contains(seen[band], col(band)) for band in _BANDS),
            size(seen) == 0,
        ]
    return df.select(*profiles.columns, array(*flags).alias("first_profile"))


def _expand_grouping_sets(df: DataFrame) -> DataFrame:
    """Repeat each row once per ``rolled_up`` value, setting the omitted dimensions to null."""
    grouping_ids = sequence(lit(0), lit(2 ** len(DIMENSIONS) - 1).cast("bigint"))
    masked_dimensions = {
        name: when(bit_get("rolled_up", lit(bit)) == 0, col(name))
        for bit, name in enumerate(reversed(DIMENSIONS))
    }
    return df.withColumn("rolled_up", explode(grouping_ids)).withColumns(
        masked_dimensions
    )
