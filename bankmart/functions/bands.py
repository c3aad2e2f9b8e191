"""Bands used by the reports to bucket age, balance, transaction frequency and hour of day.

A null matches no band and falls through to the default label, as in a SQL ``CASE``.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column

from bankmart.functions.columns import ColumnOrName, as_column, first_match


@dataclass(frozen=True)
class Bands:
    """Labels with ascending, exclusive upper bounds, plus a default label for all other values."""

    below: Mapping[str, float]
    otherwise: str

    def label(self, value: ColumnOrName) -> Column:
        value = as_column(value)
        cases = [
            (value < upper_bound, label) for label, upper_bound in self.below.items()
        ]
        return first_match(cases, self.otherwise)


HourRanges = Mapping[str, tuple[int, int]]

# Labels and bounds used by the published reports, in years, rupees and transaction counts.
NO_TRANSACTIONS = "No Transactions"
AGE_GROUPS = Bands({"Young Adult": 25, "Adult": 40, "Middle Age": 60}, "Senior")
BALANCE_CATEGORIES = Bands(
    {"Low Balance": 1000, "Medium Balance": 5000, "High Balance": 10000},
    "Very High Balance",
)
FREQUENCY_CATEGORIES = Bands(
    {NO_TRANSACTIONS: 1, "Low Frequency": 3, "Medium Frequency": 6}, "High Frequency"
)

# Inclusive hour ranges for each part of the day. The legacy bounds are in HHMMSS but are compared
# with the hour, so they never match. They are kept to reproduce previously published figures.
DAY_PARTS: HourRanges = {"Morning": (6, 11), "Afternoon": (12, 16), "Evening": (17, 21)}
LEGACY_DAY_PARTS: HourRanges = {
    "Morning": (60000, 110000),
    "Afternoon": (120000, 160000),
    "Evening": (170000, 210000),
}
NIGHT = "Night"


def time_of_day(hour: ColumnOrName, day_parts: HourRanges = DAY_PARTS) -> Column:
    """Return the label of the range containing the hour, defaulting to ``NIGHT``."""
    hour = as_column(hour)
    return first_match(
        [(hour.between(*bounds), label) for label, bounds in day_parts.items()], NIGHT
    )
