"""Tests for the physical plan properties that the jobs rely on at scale."""

import re
from dataclasses import replace

import pytest

from bankmart.analytics.cube import build_spending_cube
from bankmart.catalogue import discover_queries
from bankmart.plans.cleaning import validate_rows
from bankmart.plans.loads import conformed_load
from bankmart.plans.profiles import CONFORMED
from bankmart.sources.tables import RAW_TRANSACTIONS, read_star, read_table
from bankmart.sources.targets import CatalogDatabase, ParquetFolder
from bankmart.star import TRANSACTION_TABLE, Star
from tests.builders import feed
from tests.comparison import assert_rows, get_plan

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture
def plan(spark, odd_dir):
    return lambda name, mode="simple": get_plan(
        discover_queries()[name](spark, odd_dir), mode
    )


def shuffle_keys(plan_text):
    """Return the hash partitioning columns of each shuffle, from the last shuffle to the first."""
    shuffles = re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan_text)
    return [re.findall(r"(\w+)#", keys) for keys in shuffles]


def test_customer_lookup_uses_predicate_pushdown(plan):
    assert "EqualTo(customer_id,C7700123)" in plan("lookup_customer", "formatted")


@pytest.mark.parametrize("kind", [ParquetFolder, CatalogDatabase])
def test_date_filter_prunes_fact_table_partitions(spark, kind):
    partition_keys = {TRANSACTION_TABLE: ["transaction_date"]}
    target = replace(kind.fresh(spark, "test"), partition_keys=partition_keys)
    earlier_rows = [{"transaction_id": f"T{i}"} for i in range(20)]
    conformed_load(
        feed(spark, *earlier_rows, {"transaction_date": "14/8/23", "amount": "7"}),
        target,
    )

    star = Star.read(target)
    star.require_report_columns()
    assert len(star.transactions.inputFiles()) == 2
    filtered_df = star.transactions.filter(
        "transaction_date = DATE '2023-08-14'"
    ).select("amount")
    assert re.search(
        "PartitionFilters: .*2023-08-14", get_plan(filtered_df, "formatted")
    )
    assert_rows(filtered_df, [(7.0,)])


@pytest.mark.parametrize(
    ("name", "unread"),
    [
        ("report_age_groups", {"transaction_time", "location", "account_balance"}),
        (
            "report_gender_quarter",
            {"transaction_id", "transaction_time", "location", "age"},
        ),
        (
            "report_location_hour",
            {"transaction_id", "transaction_date", "gender", "age"},
        ),
        ("report_balance_bands", {"transaction_id", "transaction_date", "location"}),
        ("report_quarterly_growth", {"transaction_id", "customer_id"}),
    ],
)
def test_reports_prune_unused_columns(plan, name, unread):
    schemas = re.findall(r"ReadSchema: (.*)", plan(name, "formatted"))
    scanned_columns = set(re.findall(r"(\w+):", " ".join(schemas)))
    assert "amount" in scanned_columns and not scanned_columns & unread


def test_report_broadcasts_only_date_dimension_and_aggregates_before_customer_join(
    plan,
):
    plan_text = plan("report_gender_quarter")
    assert re.findall(r"BroadcastHashJoin \[(\w+)#", plan_text) == ["transaction_date"]
    assert ["customer_id", "year", "quarter"] in shuffle_keys(
        plan_text.split("SortMergeJoin")[1]
    )


@pytest.mark.parametrize(
    "name",
    [
        "report_top_locations",
        "top_locations_by_demographics",
        "top_customers_per_location",
    ],
)
def test_rankings_apply_window_group_limit_before_shuffle(plan, name):
    assert re.search(r"WindowGroupLimit .* Partial", plan(name))


def test_preview_avoids_global_sort(plan):
    plan_text = plan("preview_rows")
    assert "TakeOrderedAndProject" in plan_text and "Exchange" not in plan_text


def test_cube_does_not_shuffle_by_customer_after_explode(spark, odd_dir):
    after_explode = get_plan(build_spending_cube(read_star(spark, odd_dir))).split(
        "Generate"
    )[0]
    (keys,) = shuffle_keys(after_explode)
    assert "customer_id" not in keys


def test_cube_aggregates_across_customers_before_explode(spark, odd_dir):
    after_explode, before_explode = get_plan(
        build_spending_cube(read_star(spark, odd_dir))
    ).split("Generate")
    assert "customer_id" not in after_explode
    assert (
        "customer_id" not in re.search(r"Aggregate\(keys?=\[(.*?)\]", before_explode)[1]
    )
    assert before_explode.count("Sort [customer_id") == 2


def test_each_value_is_parsed_once_regardless_of_filters(spark, odd_dir):
    validated_df = validate_rows(
        read_table(spark, odd_dir, RAW_TRANSACTIONS), CONFORMED
    )
    generated_code = get_plan(
        validated_df.filter("reason IS NULL AND age > 30"), "codegen"
    )
    parsed_column_count = 5  # Two date columns and three numeric columns.
    assert generated_code.count(".matcher(") == parsed_column_count
