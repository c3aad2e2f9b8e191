"""Helpers for composing column expressions."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def quoted(column_name: str) -> str:
    """Quote a column name as a SQL identifier, allowing spaces, dots and backticks."""
    return "`" + column_name.replace("`", "``") + "`"


def double(value: float | None) -> Column:
    """Return a literal of type double, even if the value is null."""
    return lit(value).cast("double")


def coalesce_zero(value: Column) -> Column:
    return coalesce(value, lit(0))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def is_true(condition: Column) -> Column:
    """Return the condition, treating null as false."""
    return coalesce(condition, lit(False))


def first_match(
    cases: Iterable[tuple[Column, object]], otherwise: object = None
) -> Column:
    """Build a ``CASE WHEN`` from ``(condition, value)`` pairs. Requires at least one pair."""
    first, *rest = cases
    return reduce(lambda acc, case: acc.when(*case), rest, when(*first)).otherwise(
        otherwise
    )


def explode_rows(rows: Iterable[dict[str, object]]) -> Column:
    """Explode each input row into several, given as ``{column name: expression or literal}``."""
    structs = [
        struct(*(lit(value).alias(name) for name, value in row.items())) for row in rows
    ]
    return inline(array(*structs))
