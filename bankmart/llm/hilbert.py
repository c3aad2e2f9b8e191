"""Compute the Hilbert curve index of a grid cell as a column expression.

The curve visits the orthants of a hypercube in Gray-code order and recurses into each one, rotated
and reflected. Following Hamilton, "Compact Hilbert Indices" (2006), these orientations form a small
state transition table, in which Spark does one lookup per bit of the coordinates.
"""

import functools
import operator
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array, get, getbit, lit, shiftleft, struct

MAX_DIMENSIONS = 5


def hilbert_index(coordinates: Sequence[Column], bits: int) -> Column:
    """Return the Hilbert index of the cell at ``coordinates``, each from 0 to ``2**bits - 1``."""
    dimensions = len(coordinates)
    if not 1 <= dimensions <= MAX_DIMENSIONS or not 1 <= bits * dimensions <= 62:
        raise ValueError(
            f"a curve has 1 to {MAX_DIMENSIONS} dimensions and 1 to 62 bits in all"
        )
    num_orthants = 1 << dimensions
    transitions = lit(_build_transition_table(dimensions))

    def get_orthant(level: int) -> Column:
        level_bits = [
            getbit(coordinate, lit(level)).cast("int") for coordinate in coordinates
        ]
        return functools.reduce(
            operator.add, map(shiftleft, level_bits, range(dimensions))
        )

    def build_state(index: Column, row_offset: Column) -> Column:
        return struct(index.alias("index"), row_offset.alias("row"))

    def advance_state(state: Column, orthant: Column) -> Column:
        entry = get(transitions, state["row"] + orthant)
        return build_state(
            state["index"] * num_orthants + entry % num_orthants,
            entry - entry % num_orthants,
        )

    orthants = array(*map(get_orthant, reversed(range(bits))))
    return aggregate(orthants, build_state(lit(0).cast("long"), lit(0)), advance_state)[
        "index"
    ]


def _build_transition_table(dimensions: int) -> list[int]:
    """Build a flattened table with one row per orientation and one entry per orthant.

    Each entry is the orthant's rank along the curve plus the row offset of the next orientation.
    """
    num_orthants = 1 << dimensions

    def rotate_left(value: int, shift: int) -> int:
        return (value << shift | value >> (dimensions - shift)) % num_orthants

    orientations, transitions = [(0, 0)], []
    for (
        entry,
        axis,
    ) in orientations:  # the list grows as new orientations are discovered
        row = [0] * num_orthants
        for rank in range(num_orthants):
            child_entry = _gray_code((rank - 1) // 2 * 2) if rank else 0
            child_axis = (
                _count_trailing_ones(rank if rank % 2 else rank - 1) if rank else 0
            )
            child = (
                entry ^ rotate_left(child_entry, axis + 1),
                (axis + child_axis + 1) % dimensions,
            )
            if child not in orientations:
                orientations.append(child)
            row[entry ^ rotate_left(_gray_code(rank), axis + 1)] = (
                orientations.index(child) * num_orthants + rank
            )
        transitions += row
    return transitions


def _gray_code(number: int) -> int:
    return number ^ number >> 1


def _count_trailing_ones(number: int) -> int:
    return (number ^ (number + 1)).bit_length() - 1
