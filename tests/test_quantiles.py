"""Tests for exact quantiles and outlier filters, using NumPy as the reference."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bankmart.operators import outliers
from bankmart.operators.quantiles import (
    exact_quantiles,
    grouped_quantiles,
    order_statistics,
)
from tests.builders import table
from tests.comparison import assert_rows

PROBABILITIES = [0, 0.1, 0.25, 0.5, 0.75, 1]

_random = random.Random(5)
EDGE_CASE_DISTRIBUTIONS = {
    "long tail": [_random.lognormvariate(5, 3) for _ in range(3000)],
    "dense cluster": [1000 + _random.random() * 1e-9 for _ in range(3000)],
    "neighbouring doubles": [1 + step * 2**-52 for step in range(500)] + [1.005],
    "one hot value": [250.0] * 2000 + [_random.uniform(249, 251) for _ in range(1000)],
    "both signs and zeros": [-5.5, -1e-300, -0.0, 0.0, 0.0, 5e-324, 1e-300, 5.5, 1e300],
    "single value": [7.0],
}


def make_numeric_df(spark, values):
    return table(spark, [(value,) for value in values], x="double")


@pytest.mark.parametrize(
    "values", EDGE_CASE_DISTRIBUTIONS.values(), ids=EDGE_CASE_DISTRIBUTIONS
)
def test_exact_quantiles_match_numpy_on_edge_cases(spark, values):
    actual = exact_quantiles(make_numeric_df(spark, values), ["x"], PROBABILITIES)["x"]
    assert actual.count == len(values)
    expected = np.quantile(values, PROBABILITIES)
    assert list(map(actual.quantile, PROBABILITIES)) == pytest.approx(
        expected, rel=1e-15, abs=0
    )


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(st.lists(st.floats(allow_nan=False), min_size=1, max_size=25))
def test_order_statistics_match_sorted_values(spark, values):
    actual = order_statistics(make_numeric_df(spark, values), ["x"], ranks=range)["x"]
    assert [actual.value_at[rank] for rank in range(len(values))] == sorted(values)


def test_exact_quantiles_ignore_null_and_nan_per_column(spark):
    rows = [(1.0, None, None), (float("nan"), 4, None), (2.0, 8, None)]
    actual = exact_quantiles(
        table(spark, rows, a="double", b="int", c="double"), "abc", [0.5]
    )
    assert [(c.count, c.quantile(0.5)) for c in actual.values()] == [
        (2, 1.5),
        (2, 6),
        (0, None),
    ]


def test_weighted_quantiles_match_repeated_rows(spark):
    df = table(spark, [(1.0, 3), (2.0, 1), (10.0, 4)], x="double", n="bigint")
    actual = exact_quantiles(df, ["x"], PROBABILITIES, weight="n")["x"]
    expected = np.quantile([1] * 3 + [2] + [10] * 4, PROBABILITIES)
    assert list(map(actual.quantile, PROBABILITIES)) == pytest.approx(expected)


def test_grouped_quantiles_span_partitions_and_keep_null_group(spark, as_on_a_cluster):
    groups = {**EDGE_CASE_DISTRIBUTIONS, None: [1.0, 2.0, 4.0, 10.0]}
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    rows.append(("no values", None))
    probs = {f"q{i}": p for i, p in enumerate(PROBABILITIES)}
    actual = grouped_quantiles(
        table(spark, rows, key="string", x="double"), ["key"], "x", probs
    )
    assert_rows(
        actual, [(name, *np.quantile(v, PROBABILITIES)) for name, v in groups.items()]
    )


def test_fences_are_interpolated(spark):
    (fences,) = outliers.column_fences(
        make_numeric_df(spark, [1.0, 2.0, 4.0, 10.0]), ["x"]
    )
    assert fences == outliers.Fences("x", 4, 1.75, 3.0, 5.5, -3.875, 11.125)


@pytest.mark.parametrize(
    ("values", "kept"),
    [([1, 2, 3, 4, 7], [1, 2, 3, 4, 7]), ([5, 5, 5, 5, 9], [5, 5, 5, 5]), ([], [])],
    ids=["a value on the fence stays", "no spread keeps one value", "no rows"],
)
def test_outlier_filter(spark, values, kept):
    filtered_df, _ = outliers.remove_outliers(make_numeric_df(spark, values), ["x"])
    assert_rows(filtered_df, [(value,) for value in kept])


def test_outliers_are_removed_sequentially_by_column(spark):
    df = table(
        spark, [(1, 1), (2, 2), (3, 3), (4, 10), (100, 11)], a="double", b="double"
    )
    filtered_df, steps = outliers.remove_outliers(df, ["a", "b"])
    assert_rows(filtered_df, [(1, 1), (2, 2), (3, 3)])
    report = outliers.removal_report(df, steps)
    assert_rows(report, [(1, "a", -1, 7, 1), (2, "b", -2.75, 9.25, 1)])


@pytest.mark.parametrize("name", ["long tail", "one hot value", "both signs and zeros"])
def test_trimming_repeats_until_convergence(spark, name):
    values = np.array(EDGE_CASE_DISTRIBUTIONS[name])
    expected = []
    while not expected or expected[-1][-1]:
        q1, q3 = np.quantile(values, [0.25, 0.75]).tolist()
        lower = round(q1 - 1.5 * (q3 - q1), 6)
        upper = round(q3 + 1.5 * (q3 - q1), 6)
        inliers = values[(values >= lower) & (values <= upper)]
        removed = len(values) - len(inliers)
        expected.append((len(expected) + 1, len(values), q1, q3, lower, upper, removed))
        values = inliers
    assert_rows(
        outliers.trim_until_stable(
            make_numeric_df(spark, EDGE_CASE_DISTRIBUTIONS[name]), "x"
        ),
        expected,
    )
