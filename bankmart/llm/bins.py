"""Exact weighted quantile binning of a column's values."""

import itertools
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    from_json,
    get,
    lit,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, DataType, IntegerType, StructType

from bankmart.operators.partitioning import SLICE_COLUMN, with_ordered_slices
from bankmart.session import create_summary_df


def equal_weight_bin(
    rows: DataFrame, value: Column, weight: Column, num_bins: int
) -> Column:
    """Return an expression over ``rows`` for the bin index of ``value`` (0 to ``num_bins - 1``).

    Each value is binned by the midpoint of its cumulative weight range, so equal values share a bin
    and a heavily weighted value leaves adjacent bins empty. Nulls sort first. The value may be of
    any type that Spark can sort, and weights must be positive integers.
    """
    weights_df = rows.groupBy(value.alias("value")).agg(F.sum(weight).alias("weight"))
    sliced_df = with_ordered_slices(weights_df, ["value"])
    slice_totals = dict(
        sorted(sliced_df.groupBy(SLICE_COLUMN).agg(F.sum("weight")).collect())
    )
    if not slice_totals:
        return lit(0)
    *offsets, total_weight = [0, *itertools.accumulate(slice_totals.values())]
    schema = {SLICE_COLUMN: "int", "earlier": "bigint"}
    offsets_df = create_summary_df(
        rows.sparkSession, list(zip(slice_totals, offsets)), schema
    )

    running_total = col("earlier") + F.sum("weight").over(
        Window.partitionBy(SLICE_COLUMN).orderBy("value")
    )
    twice_midpoint = (2 * running_total - col("weight")).cast("decimal(20, 0)")
    bin_id = call_function(
        "div", twice_midpoint * num_bins, lit(2 * total_weight)
    ).cast("int")
    binned_df = sliced_df.join(broadcast(offsets_df), SLICE_COLUMN).withColumn(
        "bin", bin_id
    )
    lower_edge = to_json(struct(F.min("value").alias("value")))
    bin_ids, edges = zip(*sorted(binned_df.groupBy("bin").agg(lower_edge).collect()))
    inner_edges = _array_literal(edges[1:], StructType([weights_df.schema["value"]]))[
        "value"
    ]
    edge_index = _bisect_right(inner_edges, len(edges), value)
    return get(_array_literal(map(str, bin_ids), IntegerType()), edge_index)


def _array_literal(json_items: Iterable[str], element_type: DataType) -> Column:
    """Build an array that constant-folds to one literal. ``lit`` would call the JVM per item."""
    return from_json(lit(f"[{','.join(json_items)}]"), ArrayType(element_type))


def _bisect_right(edges: Column, max_edges: int, value: Column) -> Column:
    """Count the edges <= ``value`` by binary search. ``edges`` must be sorted ascending."""

    def advance(index: Column, stride: Column) -> Column:
        next_index = index + stride
        return when(get(edges, next_index - 1) <= value, next_index).otherwise(index)

    strides = [1 << bit for bit in reversed(range(max_edges.bit_length()))]
    return aggregate(lit(strides), lit(0), advance)
