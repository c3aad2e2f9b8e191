"""Table transformations: declarative column mappings and user-defined pipeline steps."""

from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct
from pyspark.sql.types import DataType

from bankmart.functions.columns import quoted
from bankmart.schema import SchemaValidationError

Tables = Mapping[str, DataFrame]
Step = Callable[[Tables], Tables]


class ColumnMapping(NamedTuple):
    """Source-to-target mapping for one column. Types are Spark SQL type names."""

    source: str
    source_type: str
    target: str
    target_type: str
    dropped: bool = False


def apply_mapping(df: DataFrame, mapping: Iterable[ColumnMapping | tuple]) -> DataFrame:
    """Select, rename and cast columns in mapping order, omitting dropped and unlisted columns.

    Raises:
        SchemaValidationError: for an unknown column, a source type mismatch or a duplicate target.
    """
    entries = [ColumnMapping(*entry) for entry in mapping]
    source_types = {field.name: field.dataType for field in df.schema}
    for entry in entries:
        if entry.source not in source_types:
            raise SchemaValidationError(
                f"the mapping names an unknown column: {entry.source}"
            )
        if source_types[entry.source] != DataType.fromDDL(entry.source_type):
            actual_type = source_types[entry.source].simpleString()
            raise SchemaValidationError(
                f"{entry.source} is {actual_type}, not {entry.source_type}"
            )

    selected = [entry for entry in entries if not entry.dropped]
    target_counts = Counter(entry.target.lower() for entry in selected)
    if duplicates := [name for name, count in target_counts.items() if count > 1]:
        raise SchemaValidationError(
            f"the mapping names a target twice: {', '.join(duplicates)}"
        )
    return df.select(
        [
            col(quoted(entry.source)).cast(entry.target_type).alias(entry.target)
            for entry in selected
        ]
    )


def run_step(step: Step, tables: Tables, selector: str | int = 0) -> DataFrame:
    """Run a step on the named tables and return one output, selected by name or index."""
    outputs = step(dict(tables))
    return outputs[resolve_output_name(outputs, selector)]


def resolve_output_name(outputs: Tables, selector: str | int) -> str:
    names = list(outputs)
    if selector in names:
        return selector
    if isinstance(selector, int) and -len(names) <= selector < len(names):
        return names[selector]
    raise LookupError(f"no output {selector!r} among the step's {names}")


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name."""
    return reduce(DataFrame.unionByName, tables)


def stack_tables(tables: Tables, label_column: str) -> DataFrame:
    """Union the tables, prepending ``label_column`` with each row's source table name."""
    return union_all(
        df.select(lit(name).alias(label_column), "*") for name, df in tables.items()
    )


def with_pushdown_barrier(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Stop predicate pushdown from recomputing ``columns``. The columns move to the end.

    The optimizer inlines a column's expression into every filter that references it, so a date can
    be parsed a dozen times. Filters cannot be pushed below a generator, so the values are passed
    through one that yields exactly one row.
    """
    other_columns = [name for name in df.columns if name not in columns]
    return df.select(*other_columns, inline(array(struct(*columns))))
