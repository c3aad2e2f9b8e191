"""Tests that the nearest-neighbour block join exactly matches a brute-force search."""

import numpy as np
import pytest

from bankmart.llm.neighbours import (
    Quantised,
    may_reach_threshold,
    find_nearest_neighbours,
    inner_product_bounds,
)
from bankmart.llm.queries import embedding_neighbours
from bankmart.sqltext import load_sql
from tests.builders import table
from tests.comparison import assert_rows, get_plan, collect_rows
from tests.llm.samples import run_duckdb_query, with_conflicting_columns


def vectors(spark, rows):
    return with_conflicting_columns(
        table(spark, rows, vec_id="bigint", embedding="array<double>")
    )


def brute_force_neighbours(queries, corpus, k):
    ids = np.array([vec_id for vec_id, _ in corpus])
    matrix = np.array([embedding for _, embedding in corpus])
    for query_id, query in queries:
        scores = np.cumsum(matrix * query, axis=1)[:, -1]
        top_k = [
            index for index in np.lexsort((ids, -scores)) if ids[index] != query_id
        ][:k]
        yield from (
            (query_id, rank, ids[index], scores[index])
            for rank, index in enumerate(top_k, 1)
        )


@pytest.mark.parametrize("width", [1, 64, 1500])
def test_inner_product_bounds_are_valid_and_tight(width):
    rng = np.random.default_rng(width)
    points = rng.normal(size=(200, width)) * 10.0 ** rng.integers(-30, 30, (200, 1))
    quantised = Quantised.of(np.arange(200), points)
    lower, upper = inner_product_bounds(quantised, quantised)
    assert quantised.codes.dtype == np.int8
    assert (lower <= points @ points.T).all() and (points @ points.T <= upper).all()
    assert (upper - lower < 0.06 * np.outer(quantised.norms, quantised.norms)).all()


@pytest.mark.parametrize("width", [1, 64, 1500])
@pytest.mark.parametrize("decades", [0, 30])
def test_prefilter_keeps_all_pairs_that_reach_threshold(width, decades):
    rng = np.random.default_rng(width)
    points = rng.normal(size=(200, width)) * 10.0 ** rng.uniform(
        -decades, decades, (200, 1)
    )
    quantised = Quantised.of(np.arange(200), points)
    products = points @ points.T
    for thresholds in (*np.sort(products).T[::19], np.full(200, -np.inf)):
        assert may_reach_threshold(quantised, quantised, thresholds)[
            products >= thresholds[:, None]
        ].all()


def test_prefilter_leaves_few_candidates_to_rescore():
    points = np.random.default_rng(0).normal(size=(1000, 64))
    quantised = Quantised.of(np.arange(1000), points)
    top_20_thresholds = np.sort(points @ points.T)[:, -20]
    assert may_reach_threshold(quantised, quantised, top_20_thresholds).mean() < 0.04


def test_embedding_neighbours_match_sql_on_sample_data(spark, sample_dir):
    expected = run_duckdb_query(
        load_sql("llm/embedding_neighbours"), sample_dir, "embeddings"
    )
    assert_rows(embedding_neighbours(spark, sample_dir), expected)


@pytest.mark.parametrize(("count", "block_components"), [(600, 200), (50_000, 1 << 20)])
def test_handles_duplicates_clusters_and_unequal_norms_across_blocks_or_tiles(
    spark, count, block_components
):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(count, 8)) * rng.lognormal(0, 0.3, (count, 1))
    points[::9] = 3 * points[0]
    points[1::7] = 3 * points[1] + rng.normal(size=points[1::7].shape) * 1e-4
    corpus = list(enumerate(points.tolist()))
    vectors_df = vectors(spark, corpus)
    neighbours_df = find_nearest_neighbours(
        vectors_df.filter("vec_id < 40"), vectors_df, 5, block_components
    )
    assert sorted(collect_rows(neighbours_df)) == list(
        brute_force_neighbours(corpus[:40], corpus, 5)
    )
    assert "Join" not in get_plan(neighbours_df) and "Cartesian" not in get_plan(
        neighbours_df
    )


def test_skips_invalid_vectors_and_mismatched_dimensions(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [-1.0, 0.0]),
        (2, [-1.0, 0.0]),
        (3, [1.0, 2.0, 3.0]),
    ]
    vectors_df = vectors(
        spark, [*enumerate(invalid_embeddings, 10), (None, [1.0, 1.0]), *valid_rows]
    )
    expected = [(1, 1, 2, -1.0), (1, 2, 2, -1.0), (2, 1, 1, -1.0), (2, 2, 1, -1.0)]
    assert_rows(find_nearest_neighbours(vectors_df, vectors_df, 20), expected)


def test_returns_no_rows_for_empty_queries_or_corpus(spark):
    vectors_df = vectors(spark, [(1, [1.0]), (2, [2.0])])
    assert find_nearest_neighbours(vectors_df.limit(0), vectors_df, 3).isEmpty()
    assert find_nearest_neighbours(vectors_df, vectors_df.limit(0), 3).isEmpty()
