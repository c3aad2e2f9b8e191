"""Exact quantiles of columns too large for one task.

Spark's ``percentile`` collects every distinct value in one task, and its approximate variants
do not interpolate. These quantiles are exact and linearly interpolated at the zero-based position
``p * (n - 1)`` of the sorted values. Null and NaN values are ignored.
"""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, isnan, lit, log, struct, when

from bankmart.functions.columns import any_of, first_match
from bankmart.operators.partitioning import SLICE_COLUMN, with_ordered_slices

# Initial bins have a relative width under 1%; each refinement splits a bin into equal sub-bins.
BINS_PER_LOG_UNIT = 128
SPLITS_PER_BIN = 16_384


@dataclass(frozen=True)
class OrderStatistics:
    """A column's value count and its values at selected zero-based ranks."""

    count: int
    value_at: Mapping[int, float]

    def quantile(self, probability: float) -> float | None:
        if not self.count:
            return None
        position = probability * (self.count - 1)
        lower = self.value_at[math.floor(position)]
        upper = self.value_at[math.ceil(position)]
        return lower + (upper - lower) * (position % 1)


@dataclass(frozen=True)
class _Bin:
    """A histogram bin covering a column's values from ``low`` to ``high``, with their ranks."""

    column: str
    low: float
    high: float
    ranks: range

    def holds(self, value: Column) -> Column:
        return value.between(self.low, self.high)

    def part_of(self, value: Column) -> Column:
        return floor((value - self.low) / (self.high - self.low) * SPLITS_PER_BIN)


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    weight: str | None = None,
) -> dict[str, OrderStatistics]:
    """Return the per-column statistics needed to evaluate ``quantile`` at each probability."""

    def get_bounding_ranks(count: int) -> list[int]:
        return [
            round_fn(p * (count - 1))
            for p in probabilities
            for round_fn in (math.floor, math.ceil)
        ]

    return order_statistics(df, columns, get_bounding_ranks, weight)


def order_statistics(
    df: DataFrame,
    columns: Sequence[str],
    ranks: Callable[[int], Iterable[int]],
    weight: str | None = None,
) -> dict[str, OrderStatistics]:
    """Find the values at given ranks of each column, without sorting or shuffling the rows.

    A logarithmic histogram locates the bin containing each rank. Later passes refine only those
    bins, until each contains a single value. This takes one pass for ages, two or three for
    monetary amounts and at most five for arbitrary doubles. Only histograms are collected; their
    size is bounded by the module constants, regardless of the row count.

    Args:
        ranks: a function from a column's value count to the zero-based ranks to find.
        weight: a column holding each row's frequency weight.
    """
    bins = _build_initial_bins(df, columns, weight)
    counts = {
        name: sum(len(bin_.ranks) for bin_ in bins if bin_.column == name)
        for name in columns
    }
    target_ranks = {name: set(ranks(count)) for name, count in counts.items() if count}
    values_by_rank: dict[str, dict[int, float]] = {name: {} for name in columns}

    while bins:
        unresolved = []
        for bin_ in bins:
            ranks_in_bin = [
                rank for rank in target_ranks[bin_.column] if rank in bin_.ranks
            ]
            if bin_.low == bin_.high:
                values_by_rank[bin_.column].update(
                    dict.fromkeys(ranks_in_bin, bin_.low)
                )
            elif ranks_in_bin:
                unresolved.append(bin_)
        bins = _refine_bins(df, unresolved, weight) if unresolved else []
    return {
        name: OrderStatistics(counts[name], values_by_rank[name]) for name in columns
    }


def _build_initial_bins(
    df: DataFrame, columns: Sequence[str], weight: str | None
) -> list[_Bin]:
    root_bins = [_Bin(name, -math.inf, math.inf, range(0)) for name in columns]
    parent_index = first_match(
        (col("column") == name, index) for index, name in enumerate(columns)
    )
    bin_keys = [col("value") < 0, floor(log(F.abs("value")) * BINS_PER_LOG_UNIT)]
    return _build_histogram(
        _unpivot_values(df, columns, weight), root_bins, parent_index, bin_keys
    )


def _refine_bins(df: DataFrame, bins: Sequence[_Bin], weight: str | None) -> list[_Bin]:
    df = df.filter(any_of(bin_.holds(col(bin_.column).cast("double")) for bin_ in bins))
    values_df = _unpivot_values(df, sorted({bin_.column for bin_ in bins}), weight)
    value = col("value")
    bin_conditions = [
        (col("column") == bin_.column) & bin_.holds(value) for bin_ in bins
    ]
    parent_index = first_match(zip(bin_conditions, range(len(bins))))
    child_index = first_match(
        zip(bin_conditions, (bin_.part_of(value) for bin_ in bins))
    )
    return _build_histogram(
        values_df.filter(parent_index.isNotNull()), bins, parent_index, [child_index]
    )


def _unpivot_values(
    df: DataFrame, columns: Sequence[str], weight: str | None
) -> DataFrame:
    """Unpivot the columns into rows of ``column``, ``value`` and ``weight``."""
    numeric_df = df.select(
        (col(weight) if weight else lit(1)).alias("_weight"),
        *(col(name).cast("double") for name in columns),
    )
    unpivoted_df = numeric_df.unpivot("_weight", list(columns), "column", "value")
    return unpivoted_df.withColumnRenamed("_weight", "weight").filter(
        _is_number(col("value"))
    )


def _is_number(value: Column) -> Column:
    return value.isNotNull() & ~isnan(value)


def _build_histogram(
    values_df: DataFrame,
    parents: Sequence[_Bin],
    parent_index: Column,
    bin_keys: Sequence[Column],
) -> list[_Bin]:
    """Split each parent bin by ``bin_keys``, which must group values into contiguous intervals."""
    bin_stats = (
        values_df.groupBy(parent_index.alias("parent"), *bin_keys)
        .agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.sum("weight").alias("n"),
        )
        .select("low", "high", "n", "parent")
        .collect()
    )
    bins = []
    for index, parent in enumerate(parents):
        children = sorted(child for child in bin_stats if child[-1] == index)
        start_ranks = accumulate(
            (n for _, _, n, _ in children), initial=parent.ranks.start
        )
        bins += [
            _Bin(parent.column, low, high, range(start, start + n))
            for (low, high, n, _), start in zip(children, start_ranks)
        ]
    return bins


def grouped_quantiles(
    df: DataFrame, keys: Sequence[str], column: str, probabilities: Mapping[str, float]
) -> DataFrame:
    """Return one row per group that has values, with its keys and a column per named quantile.

    Supports any number and size of groups, and treats null as a regular key. Equal values are
    counted first; the distinct values are then ranked within each slice (range partition), and
    only in slices that contain a target rank.
    """
    value = col(column).cast("double")
    value_counts = (
        df.filter(_is_number(value))
        .groupBy(*keys, value.alias("_value"))
        .agg(F.count("*").alias("_copies"))
    )
    sliced_df = with_ordered_slices(value_counts, [*keys, "_value"]).select(
        struct(*keys).alias("_group"), SLICE_COLUMN, "_value", "_copies"
    )

    group_window = Window.partitionBy("_group")
    slice_offsets = (
        sliced_df.groupBy("_group", SLICE_COLUMN)
        .agg(F.sum("_copies").alias("size"))
        .withColumn("end", F.sum("size").over(group_window.orderBy(SLICE_COLUMN)))
        .withColumns(
            {"start": col("end") - col("size"), "n": F.sum("size").over(group_window)}
        )
    )
    positions = {name: p * (col("n") - 1) for name, p in probabilities.items()}
    target_slices = slice_offsets.filter(
        any_of(
            (ceil(position) >= col("start")) & (position < col("end"))
            for position in positions.values()
        )
    )

    slice_window = Window.partitionBy("_group", SLICE_COLUMN).orderBy("_value")
    ranked_df = sliced_df.join(target_slices, ["_group", SLICE_COLUMN]).withColumn(
        "ranks_up_to", col("start") + F.sum("_copies").over(slice_window)
    )

    def get_value_at(rank: Column) -> Column:
        return F.min(when(col("ranks_up_to") > rank, col("_value")))

    def interpolate(position: Column) -> Column:
        lower = get_value_at(floor(position))
        upper = get_value_at(ceil(position))
        return lower + (upper - lower) * F.min(position % 1)

    return (
        ranked_df.groupBy("_group")
        .agg(
            *(interpolate(position).alias(name) for name, position in positions.items())
        )
        .select("_group.*", *positions)
    )
