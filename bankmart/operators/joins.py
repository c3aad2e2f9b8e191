"""Broadcast and salted joins that handle key skew."""

import math
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from bankmart.functions.columns import first_match

# Fits a time table covering five centuries, and takes only a few megabytes for narrow rows.
MAX_BROADCAST_ROWS = 200_000

# A hot key gets this many salt buckets for each shuffle partition that its rows would fill.
SALTS_PER_PARTITION = 4

_SKETCH_ITEMS_PER_PARTITION = 16
_MIN_SKETCH_ITEMS = 1000
_MAX_SKETCH_ITEMS = 1_000_000

_ROW_SALT = "_row_salt"
_LOOKUP_SALT = "_lookup_salt"
_KEY = "_key"


class KeyCounts(NamedTuple):
    """A materialized table with the ``row_count`` of each key, and the sum of those counts."""

    table: DataFrame
    total: int


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint to a narrow table of at most ``max_rows``; otherwise Spark decides."""
    return broadcast(df) if _has_at_most(df, max_rows) else df


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Drop rows with no match in ``keys_df``, but only if it is small enough to broadcast.

    Before an inner join with a small batch, this avoids shuffling all of a large table.
    """
    if not _has_at_most(keys_df, max_rows):
        return df
    return df.join(broadcast(keys_df), keys_df.columns, "left_semi")


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows with a match in ``keys_df``, scanning ``df`` once.

    ``keys_df`` should be materialized. A small key set is broadcast; for a large materialized one,
    adaptive query execution (AQE) handles the skew.
    """
    return df.join(broadcast_if_small(keys_df), keys_df.columns, "left_semi").select(
        *df.columns
    )


def anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows with no match in ``keys_df``, the complement of ``semi_join``."""
    return df.join(broadcast_if_small(keys_df), keys_df.columns, "left_anti").select(
        *df.columns
    )


def _has_at_most(df: DataFrame, max_rows: int) -> bool:
    return df.offset(max_rows).isEmpty()


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
    lookup_repeats: bool = False,
    key_counts: KeyCounts | None = None,
) -> DataFrame:
    """Perform ``df.join(lookup_df, keys, how)``, salting hot keys to spread them across tasks.

    Use this when individual rows must be preserved; if totals suffice, aggregate first instead.
    Salting is skipped when Spark will broadcast the lookup. Otherwise, one pass over the join keys
    detects every hot key. Each gets salt buckets in proportion to its share of the rows, and only
    its lookup rows are replicated per bucket. Hot key detection affects performance, never results.

    AQE skew join handling is not sufficient: it does not split a join whose lookup side is an
    aggregate on the join key, which is the usual case here.

    Args:
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        nulls_match: use null-safe equality for the join keys.
        lookup_repeats: also salt hot keys on the lookup side (inner joins only). A key that is hot
            on both sides is joined across every pair of salt buckets.
        key_counts: precomputed row counts per key in ``df``, which avoid the detection pass.
    """
    if (
        how not in ("inner", "left", "left_semi", "left_anti")
        or lookup_repeats
        and how != "inner"
    ):
        raise ValueError(
            f"this salted join cannot be {how!r}: it would repeat unmatched rows"
        )
    join_cols = [_KEY] if nulls_match else list(keys)

    if not _will_be_broadcast(lookup_df):
        row_salt_count = _salt_counts(df, keys, key_counts)
        lookup_salt_count = _salt_counts(lookup_df, keys) if lookup_repeats else None
        if row_salt_count is not None:
            df, lookup_df = _add_salt_columns(df, lookup_df, row_salt_count, _ROW_SALT)
            join_cols.append(_ROW_SALT)
        if lookup_salt_count is not None:
            lookup_df, df = _add_salt_columns(
                lookup_df, df, lookup_salt_count, _LOOKUP_SALT
            )
            join_cols.append(_LOOKUP_SALT)
    if nulls_match:
        # Struct equality compares fields null-safely.
        df = df.withColumn(_KEY, struct(*keys))
        lookup_df = lookup_df.withColumn(_KEY, struct(*keys)).drop(*keys)
    return df.join(lookup_df, join_cols, how).drop(_ROW_SALT, _LOOKUP_SALT, _KEY)


def _will_be_broadcast(df: DataFrame) -> bool:
    """Check the optimizer's size estimate against the broadcast threshold without running a job."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def _add_salt_columns(
    skewed_df: DataFrame, replicated_df: DataFrame, salt_count: Column, salt_col: str
) -> tuple[DataFrame, DataFrame]:
    # Hashing the partition ID spreads duplicate rows across buckets. Unlike a random salt, this
    # keeps both inputs deterministic when a failed task is retried.
    row_hash = F.hash(*skewed_df.columns, spark_partition_id())
    return (
        skewed_df.withColumn(
            salt_col, when(salt_count > 1, pmod(row_hash, salt_count)).otherwise(0)
        ),
        replicated_df.withColumn(salt_col, explode(sequence(lit(0), salt_count - 1))),
    )


def _salt_counts(
    df: DataFrame, keys: Sequence[str], key_counts: KeyCounts | None = None
) -> Column | None:
    """Return each key's salt bucket count (a power of two), or None if no key needs salting."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_hash = xxhash64(*keys)
    hashes_by_salt_count = defaultdict(list)
    for hot_hash, share in _hot_key_shares(
        df, key_hash, num_partitions, key_counts
    ).items():
        salt_count = 2 ** math.ceil(
            math.log2(SALTS_PER_PARTITION * share * num_partitions)
        )
        hashes_by_salt_count[salt_count].append(hot_hash)
    cases = [
        (key_hash.isin(hashes), salt_count)
        for salt_count, hashes in hashes_by_salt_count.items()
    ]
    return first_match(cases, otherwise=1) if cases else None


def _hot_key_shares(
    df: DataFrame, key: Column, num_partitions: int, key_counts: KeyCounts | None
) -> dict[int, float]:
    """Return the row share of each key that would fill over half an average shuffle partition."""
    values_df = df.select(key.alias("value"))
    sketch_size = max(_SKETCH_ITEMS_PER_PARTITION * num_partitions, _MIN_SKETCH_ITEMS)
    if key_counts is not None:
        total = key_counts.total
        # An integer threshold lets the scan skip files using their statistics.
        hot_keys_df = key_counts.table.filter(
            col("row_count") > total // (2 * num_partitions)
        )
        top_counts = hot_keys_df.select(key, "row_count").collect()
    elif sketch_size <= _MAX_SKETCH_ITEMS:
        sketch = expr(f"approx_top_k(value, {2 * num_partitions}, {sketch_size})")
        total, top_counts = values_df.agg(F.count("*"), sketch).first()
    else:
        total = values_df.count()
        counts_df = values_df.groupBy("value").count()
        top_counts = counts_df.filter(
            col("count") > total / (2 * num_partitions)
        ).collect()
    return {
        value: count / total
        for value, count in top_counts
        if 2 * count * num_partitions > total
    }
