"""Toxicity scoring based on the highest-scoring passages in each text.

Averaging word scores dilutes a single abusive paragraph, while summing them flags any sufficiently
long text. Instead, per-word log-odds are scanned for maximal scoring segments. A Gumbel null
distribution, fitted to clean texts, gives each segment's surprisal for that text length. The
surprisals of significant segments are summed and calibrated into a probability.
"""

import functools
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_min,
    arrow_udf,
    bool_or,
    col,
    get,
    lit,
    pmod,
    row_number,
    split,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from bankmart.llm.batches import bounded_slices, flatten_to_bytes, iter_runs
from bankmart.llm.corpus import bounded_sample, text_or_empty
from bankmart.llm.lexicon import SPLIT_BYTES, Lexicon, fit_lexicons, split_words
from bankmart.llm.segments import Gumbel, find_maximal_segments
from bankmart.llm.workers import ship_library
from bankmart.operators.joins import broadcast_if_small
from bankmart.workspace import written

TOXICITY_THRESHOLD = 0.7
SIGNIFICANCE_LEVEL = 0.01
MAX_EXAMPLES = 50_000
NUM_FOLDS = 4

_SHINGLE_WORDS = 3
_NEWTON_STEPS = 50

_PASSAGE_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "log_odds": pa.float64(),
        "p_value": pa.float64(),
    }
)
_PREDICTION_TYPE = pa.struct(
    {"score": pa.float64(), "passages": pa.list_(_PASSAGE_TYPE)}
)


class Passage(NamedTuple):
    start: int
    end: int
    log_odds: float


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    chance: Gumbel
    intercept: float
    slope: float

    def judge(self, texts: pa.Array) -> Iterator[dict]:
        for num_words, passages in find_passages(texts, self.lexicon):
            scores = [passage.log_odds for passage in passages]
            raw_score = _total_surprisal(scores, num_words, self.chance)
            p_values = (
                math.exp(-self.chance.surprise(score, num_words)) for score in scores
            )
            yield {
                "score": float(_logistic(self.intercept + self.slope * raw_score)),
                "passages": [
                    (*passage, p_value)
                    for passage, p_value in zip(passages, p_values)
                    if p_value <= SIGNIFICANCE_LEVEL
                ],
            }


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Train on the texts of up to ``max_examples`` ids with a ``toxic`` value in ``labels``.

    Labels with a null id or value are ignored, and an id is toxic if any of its labels is true.
    Exact duplicates and most near-duplicates count once. Calibration uses out-of-fold scores. With
    no examples every text scores 0.5; with examples of only one class, every text scores the
    smoothed class prior.
    """
    ship_library(docs.sparkSession)
    examples = written(_sample_training_examples(docs, labels, max_examples))
    *held_out_lexicons, lexicon = fit_lexicons(examples, NUM_FOLDS)
    scan = functools.partial(_scan_held_out, lexicons=held_out_lexicons)
    scored_rows = sorted(
        examples.mapInArrow(
            scan, "toxic boolean, words long, scores array<double>"
        ).collect()
    )
    clean_rows = [row for row in scored_rows if not row.toxic]
    clean_scores = np.array([score for row in clean_rows for score in row.scores])
    null_dist = Gumbel.fit(clean_scores, sum(row.words for row in clean_rows))
    raw_scores = np.array(
        [_total_surprisal(row.scores, row.words, null_dist) for row in scored_rows]
    )
    is_toxic = np.array([row.toxic for row in scored_rows], bool)
    return ToxicityModel(lexicon, null_dist, *_fit_platt_scaling(raw_scores, is_toxic))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, toxicity ``score`` from 0 to 1, and significant ``passages``.

    Each passage has ``start`` and ``end`` code point offsets, ``log_odds`` and a ``p_value``.
    Scoring uses the full text and no other columns. Null or empty text gets no passages and the
    minimum score.
    """
    ship_library(docs.sparkSession)
    return docs.select("doc_id", _prediction_column(model).alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score below the threshold, unchanged."""
    ship_library(docs.sparkSession)
    return docs.where(_prediction_column(model)["score"] < threshold)


def find_passages(
    texts: pa.Array, lexicon: Lexicon
) -> Iterator[tuple[int, list[Passage]]]:
    """Yield the word count and maximal scoring segments of each text."""
    for row_slice in bounded_slices(texts, SPLIT_BYTES):
        content, text_bounds = flatten_to_bytes(texts[row_slice])
        words = split_words(content, text_bounds)
        scores = lexicon.log_odds(words.spellings)[words.codes]
        hits = np.flatnonzero(scores > 0)
        passages = [[] for _ in range(row_slice.start, row_slice.stop)]
        for text_idx, hit_slice in iter_runs(
            words.bounds.searchsorted(hits, "right") - 1
        ):
            positions = hits[hit_slice]
            non_hits_before = positions - positions[0] - np.arange(len(positions))
            cum_scores = (
                np.cumsum(scores[positions]) + lexicon.ordinary * non_hits_before
            )
            first_byte, end_byte = text_bounds[text_idx : text_idx + 2]
            char_offsets = first_byte + np.flatnonzero(
                content[first_byte:end_byte] >> 6 != 0b10
            )
            for segment in find_maximal_segments(
                zip((cum_scores - scores[positions]).tolist(), cum_scores.tolist())
            ):
                byte_span = (
                    words.starts[positions[segment.first]],
                    words.ends[positions[segment.last]],
                )
                passages[text_idx].append(
                    Passage(
                        *char_offsets.searchsorted(byte_span).tolist(), segment.score
                    )
                )
        yield from zip(np.diff(words.bounds).tolist(), passages)


def _prediction_column(model: ToxicityModel) -> Column:
    @arrow_udf(from_arrow_type(_PREDICTION_TYPE))
    def predict_toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(list(model.judge(texts)), _PREDICTION_TYPE)

    return predict_toxicity(text_or_empty())


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    valid_labels = labels.na.drop(subset=["doc_id", "toxic"])
    doc_labels = valid_labels.groupBy("doc_id").agg(
        bool_or(col("toxic").cast("boolean")).alias("toxic")
    )
    sampled_labels = broadcast_if_small(
        bounded_sample(doc_labels, "doc_id", max_examples)
    )
    texts = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    texts = texts.select("toxic", text_or_empty().alias("text"))

    # Deduplicate by MinHash, or every rare word in a heavily duplicated toxic text would look toxic.
    words = col("words")
    shingles = transform(
        words,
        lambda _, i: xxhash64(*(get(words, i + n) for n in range(_SHINGLE_WORDS))),
    )
    dedup_window = Window.partitionBy("toxic", "min_hash").orderBy("draw")
    return (
        texts.withColumn("words", split("text", " "))
        .select("toxic", "text", array_min(shingles).alias("min_hash"))
        .withColumn("draw", xxhash64("text"))
        .withColumn("place", row_number().over(dedup_window))
        .where("place = 1")
        .select("text", "toxic", pmod("draw", lit(NUM_FOLDS)).cast("int").alias("fold"))
    )


def _scan_held_out(
    batches: Iterator[pa.RecordBatch], lexicons: Sequence[Lexicon]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for fold, lexicon in enumerate(lexicons):
            fold_batch = batch.filter(pc.equal(batch["fold"], fold))
            results = list(find_passages(fold_batch["text"], lexicon))
            scores = [
                [passage.log_odds for passage in passages] for _, passages in results
            ]
            yield pa.record_batch(
                {
                    "toxic": fold_batch["toxic"],
                    "words": pa.array(
                        [num_words for num_words, _ in results], pa.int64()
                    ),
                    "scores": pa.array(scores, pa.list_(pa.float64())),
                }
            )


def _total_surprisal(
    scores: Sequence[float], num_words: int, null_dist: Gumbel
) -> float:
    """Return log1p of the summed surprisal of the top segment and all other significant segments."""
    surprisals = sorted(
        (null_dist.surprise(score, num_words) for score in scores), reverse=True
    )
    significant = [
        surprisal
        for surprisal in surprisals[1:]
        if surprisal >= -math.log(SIGNIFICANCE_LEVEL)
    ]
    return math.log1p(sum(surprisals[:1] + significant))


def _logistic(log_odds: np.ndarray | float) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _fit_platt_scaling(
    raw_scores: np.ndarray, is_toxic: np.ndarray
) -> tuple[float, float]:
    """Fit the Platt scaling intercept and slope. Label smoothing keeps them finite on separable data."""
    num_toxic = is_toxic.sum()
    num_clean = (~is_toxic).sum()
    targets = np.where(is_toxic, (num_toxic + 1) / (num_toxic + 2), 1 / (num_clean + 2))
    features = np.column_stack([np.ones(len(raw_scores)), raw_scores])
    weights = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probs = _logistic(features @ weights)
        hessian = (features.T * probs * (1 - probs)) @ features + 0.1 * np.eye(2)
        weights += np.linalg.solve(hessian, features.T @ (targets - probs))
    return float(weights[0]), max(float(weights[1]), 0.0)
