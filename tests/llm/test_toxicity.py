"""Test maximal segments against brute force, and the toxicity model on held-out documents."""

import itertools

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bankmart.llm.queries import toxicity_scores
from bankmart.llm.segments import Gumbel, find_maximal_segments
from bankmart.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from tests.builders import table
from tests.comparison import assert_rows, collect_rows
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    documents,
    prose,
    read_sample_rows,
    with_conflicting_columns,
)

# Made-up words used in place of real insults.
TOXIC_TEXT = "Grobnak, you schnörk, you blarg"


def find_segments(scores):
    prefix_sums = np.cumsum(scores)
    positive_indices = np.flatnonzero(np.array(scores) > 0)
    segments = find_maximal_segments(
        (prefix_sums[i] - scores[i], prefix_sums[i]) for i in positive_indices
    )
    return [
        (
            positive_indices[segment.first],
            positive_indices[segment.last] + 1,
            segment.score,
        )
        for segment in segments
    ]


def reference_maximal_segments(scores, start, end):
    """Find the shortest maximum-sum segment by brute force, then recurse on both sides of it."""
    intervals = itertools.combinations(range(start, end + 1), 2)
    best = max(
        intervals, key=lambda s: (sum(scores[slice(*s)]), s[0] - s[1]), default=(0, 0)
    )
    if (score := sum(scores[slice(*best)])) <= 0:
        return []
    left = reference_maximal_segments(scores, start, best[0])
    right = reference_maximal_segments(scores, best[1], end)
    return [*left, (*best, score), *right]


def labels(spark, rows):
    return table(spark, rows, doc_id="bigint", toxic="int")


@pytest.fixture(scope="module")
def model(spark):
    """Train on data that includes edge cases and near duplicates of a toxic text with a rare word."""
    rows = [
        (n, f"{prose(40, n)} {TOXIC_TEXT * (n % 8 == 0)} {prose(40, -n)}")
        for n in range(100, 500)
    ]
    near_duplicates = [
        (8 * n, f"{TOXIC_TEXT} zebra {prose(200, 0)} {n}") for n in range(100, 200)
    ]
    label_rows = [
        (doc_id, int(doc_id % 8 == 0)) for doc_id, _ in rows + near_duplicates
    ]
    edge_case_labels = [
        (1, 0),
        (2, 0),
        (9, 0),
        (104, 0),
        (4, None),
        (None, 1),
        (5000, 1),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows + near_duplicates + EDGE_CASE_DOCUMENTS)
    )
    return train_toxicity_model(docs_df, labels(spark, label_rows + edge_case_labels))


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.integers(-5, 5), max_size=18))
def test_maximal_segments_match_brute_force(scores):
    assert find_segments(scores) == reference_maximal_segments(scores, 0, len(scores))


def test_gumbel_p_values_are_calibrated_on_random_scores():
    rng = np.random.default_rng(0)
    null_scores = [score for *_, score in find_segments(rng.normal(-1, 1, 200_000))]
    gumbel = Gumbel.fit(np.array(null_scores), 200_000)
    max_scores = [
        max(score for *_, score in find_segments(rng.normal(-1, 1, 300)))
        for _ in range(1000)
    ]
    p_values = np.exp([-gumbel.surprise(score, 300) for score in max_scores])
    assert (
        0.02 < (p_values < 0.05).mean() < 0.09 and 0.4 < (p_values < 0.5).mean() < 0.6
    )


def test_locates_each_toxic_passage_in_long_text(spark, model):
    text = f"😀 {LONG_TEXT} {TOXIC_TEXT}! {LONG_TEXT} {TOXIC_TEXT.upper()}"
    (result,) = score_toxicity(documents(spark, [(1, text)]), model).collect()
    assert result.score > 0.9
    assert [text[passage.start : passage.end] for passage in result.passages] == [
        TOXIC_TEXT,
        TOXIC_TEXT.upper(),
    ]


def test_lexicon_excludes_words_seen_only_in_near_duplicates(model):
    assert sorted(model.lexicon.words) == ["blarg", "grobnak", "schnörk", "you"]


def test_edge_case_rows_score_low_and_only_toxic_rows_are_dropped(
    spark, model, odd_docs, no_docs
):
    scores = score_toxicity(odd_docs, model).collect()
    assert len(scores) == len(EDGE_CASE_DOCUMENTS)
    assert all(0 < row.score < 0.1 and not row.passages for row in scores)
    mixed_df = odd_docs.union(
        with_conflicting_columns(
            documents(spark, [(9, TOXIC_TEXT), (None, TOXIC_TEXT)])
        )
    )
    assert_rows(drop_toxic(mixed_df, model), collect_rows(odd_docs))
    assert score_toxicity(no_docs, model).isEmpty()


@pytest.mark.parametrize(("known", "score"), [([], 0.5), ([(4, 0), (7, 0)], 0.25)])
def test_score_is_constant_without_toxic_training_examples(
    spark, odd_docs, known, score
):
    scores_df = score_toxicity(
        odd_docs, train_toxicity_model(odd_docs, labels(spark, known))
    )
    assert_rows(scores_df.select("score").distinct(), [(score,)])


def test_held_out_auc_and_accuracy_exceed_thresholds(spark, sample_dir):
    true_labels = dict(read_sample_rows(sample_dir, "labels", "doc_id", "toxic"))
    held_out = toxicity_scores(spark, sample_dir).filter("held_out").collect()
    rows = [row for row in held_out if row.doc_id in true_labels]
    toxic_scores, clean_scores = (
        np.array([r.score for r in rows if true_labels[r.doc_id] == label])
        for label in (1, 0)
    )
    auc = (np.sign(toxic_scores[:, None] - clean_scores).mean() + 1) / 2
    assert auc > 0.9
    assert np.mean([row.predicted == true_labels[row.doc_id] for row in rows]) > 0.95
