"""The four cleaning profiles. They share one implementation but produce different results."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from bankmart.functions.age import MAX_AGE, MIN_AGE
from bankmart.functions.dates import DAY_FIRST, FIXED_FORMAT, MONTH_FIRST, DateRule
from bankmart.operators.outliers import IQR_MULTIPLIER
from bankmart.schema import DATE_COLUMNS, GENDERS
from bankmart.star import Star, conformed_star, detailed_star, newest_only_star


@dataclass(frozen=True)
class CleaningProfile:
    """Configuration for parsing and filtering the feed.

    Attributes:
        birth_date: parsing rule for ``customer_dob``.
        transaction_date: parsing rule for ``transaction_date``.
        repair_same_day: move a birth date back a century even if it equals the transaction date.
        typed: parse the monetary and time columns, and treat tokens such as ``nan`` as missing.
            Otherwise they remain strings, and only empty fields count as missing.
        min_age: minimum allowed age.
        max_age: maximum allowed age.
        genders: allowed gender values; if empty, all are allowed.
        dates_compare_as_text: deduplicate on raw date strings rather than parsed dates.
        outlier_columns: columns to filter for outliers, in order.
        outlier_reach: IQR multiplier for the outlier bounds.
        newest_only: keep only the latest row for each customer.
        guarded_columns: columns whose parse errors fail the load if ``stop_on_unreadable`` is set.
        star: builds the three star schema tables from the cleaned rows.
    """

    birth_date: DateRule = DAY_FIRST
    transaction_date: DateRule = DAY_FIRST
    repair_same_day: bool = False
    typed: bool = True
    min_age: int = MIN_AGE
    max_age: int = MAX_AGE
    genders: tuple[str, ...] = ()
    dates_compare_as_text: bool = False
    outlier_columns: tuple[str, ...] = ()
    outlier_reach: float = IQR_MULTIPLIER
    newest_only: bool = False
    guarded_columns: tuple[str, ...] = DATE_COLUMNS
    star: Callable[[DataFrame], Star] = conformed_star

    def date_rules(self) -> tuple[DateRule, DateRule]:
        return self.birth_date, self.transaction_date

    def with_stamped_dates(self) -> "CleaningProfile":
        """Return a copy that also accepts ISO dates and dates with a time component."""
        birth_date, transaction_date = (
            replace(rule, stamped=True) for rule in self.date_rules()
        )
        return replace(self, birth_date=birth_date, transaction_date=transaction_date)


OUTLIER_COLUMNS = ("account_balance", "amount", "age")

STRICT = CleaningProfile(
    birth_date=MONTH_FIRST,
    transaction_date=FIXED_FORMAT,
    repair_same_day=True,
    genders=GENDERS,
    dates_compare_as_text=True,
    outlier_columns=OUTLIER_COLUMNS,
    newest_only=True,
    guarded_columns=("account_balance", "amount", "customer_dob"),
    star=newest_only_star,
)
BASIC = CleaningProfile(
    birth_date=MONTH_FIRST,
    transaction_date=MONTH_FIRST,
    repair_same_day=True,
    dates_compare_as_text=True,
    star=detailed_star,
)
LENIENT = CleaningProfile(typed=False, star=detailed_star)
CONFORMED = CleaningProfile()

PROFILES = {
    "strict": STRICT,
    "basic": BASIC,
    "lenient": LENIENT,
    "conformed": CONFORMED,
}
