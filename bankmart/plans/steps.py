"""Custom cleaning steps that run on the raw feed before a load's own rules."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from bankmart import schema
from bankmart.functions.columns import any_of
from bankmart.functions.text import is_missing
from bankmart.operators.mapping import Step, Tables, resolve_output_name
from bankmart.operators.modes import overwrite_with_mode
from bankmart.workspace import written

FEED_TABLE = "feed"


class PipelineStep(NamedTuple):
    """A step and the name or index of the output to pass downstream. The rest are side outputs."""

    step: Step
    pick: str | int = 0


def run_steps(
    feed: DataFrame, steps: Iterable[PipelineStep]
) -> tuple[DataFrame, Tables]:
    """Run the steps in order and return the transformed feed and the side outputs.

    The first step receives the ``feed`` table. Each later step receives the previous selected
    output under its own name, materialized in the shared directory to avoid recomputation.

    Raises:
        SchemaValidationError: if a selected output lacks a raw column, or side output names clash.
    """
    name, side_outputs = FEED_TABLE, {}
    for index, (step, output_key) in enumerate(steps):
        outputs = dict(step({name: written(feed) if index else feed}))
        feed = outputs.pop(name := resolve_output_name(outputs, output_key))
        schema.require_columns(feed, schema.RAW_FEED, name)
        if conflicting_names := sorted(outputs.keys() & side_outputs.keys()):
            raise schema.SchemaValidationError(
                f"two steps have side tables called {', '.join(conflicting_names)}"
            )
        side_outputs |= outputs
    return feed.select(*schema.FEED_COLUMNS), side_outputs


def screen_rows(tables: Tables) -> Tables:
    """Split rows into ``kept`` (distinct, complete, known gender) and ``set_aside`` (invalid)."""
    (feed,) = tables.values()
    is_invalid = any_of(map(is_missing, schema.FEED_COLUMNS)) | ~col("gender").isin(
        *schema.GENDERS
    )
    return {
        "kept": feed.filter(~is_invalid).distinct(),
        "set_aside": feed.filter(is_invalid),
    }


def make_customers_agree(tables: Tables) -> Tables:
    """Return ``agreed``: rows with location and birth date strings set to the customer's mode."""
    (feed,) = tables.values()
    return {
        "agreed": overwrite_with_mode(feed, "customer_id", ["location", "customer_dob"])
    }
