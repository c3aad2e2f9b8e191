"""Learn per-word toxicity scores from labelled texts.

A word's score is its log-odds between the two classes under Dirichlet priors. Words significantly
associated with toxic texts get their own lexicon entry. The rest are grouped by prefix stem, which
catches variants of an insult that are too rare to be significant alone. All other words share a
slightly negative default score, so that a passage's score decays over neutral words.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    desc,
    get,
    lit,
    log,
    posexplode,
    substring,
    when,
)

from bankmart.functions.columns import coalesce_zero
from bankmart.llm.batches import bounded_slices, build_binary_array, flatten_to_bytes
from bankmart.workspace import written

PRIOR_COUNT = (
    2.0  # pseudocount per word, split between the classes in proportion to their size
)
MIN_LOG_ODDS = 2.0
MIN_LOG_LIKELIHOOD_RATIO = 9.0
STEM_LENGTH = 5
MAX_ENTRIES = 100_000  # model size limit; the most significant entries are kept

# Splitting uses about 30x the text's size in memory, and larger slices bring no benefit.
SPLIT_BYTES = 1 << 20

_MIN_DRIFT = 0.005
_CLASSES = ("toxic", "clean")

# Words are runs of ASCII letters, digits and non-ASCII characters, trimmed of the punctuation below.
_IS_WORD_BYTE = np.array([code > 0x7F or chr(code).isalnum() for code in range(256)])
_UNICODE_PUNCTUATION = "¡¿«»‘’‚“”„…–—\N{NO-BREAK SPACE}"


class TokenizedTexts(NamedTuple):
    """The words of a batch of texts. Text ``i`` spans words ``bounds[i]`` to ``bounds[i + 1]``."""

    spellings: pa.Array
    codes: np.ndarray  # each word's index into ``spellings``
    starts: np.ndarray  # byte offsets into the concatenated texts
    ends: np.ndarray
    bounds: np.ndarray


def split_words(content: np.ndarray, text_offsets: np.ndarray) -> TokenizedTexts:
    """Split texts, as returned by ``flatten_to_bytes``, into lowercase words."""
    is_word_byte = _IS_WORD_BYTE[content]
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[1:-1] = is_word_byte[1:] != is_word_byte[:-1]
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_word = is_word_byte[boundaries[:-1]]
    words = build_binary_array(content, boundaries).filter(is_word).dictionary_encode()
    spellings = pc.utf8_lower(
        pc.utf8_trim(words.dictionary.cast(pa.string()), _UNICODE_PUNCTUATION)
    )
    starts = boundaries[:-1][is_word]
    ends = boundaries[1:][is_word]
    bounds = starts.searchsorted(text_offsets)
    return TokenizedTexts(spellings, words.indices.to_numpy(), starts, ends, bounds)


@dataclass(frozen=True)
class Lexicon:
    words: dict[str, float]
    stems: dict[str, float]
    ordinary: float

    def log_odds(self, spellings: pa.Array) -> np.ndarray:
        stems = pc.utf8_slice_codeunits(spellings, 0, STEM_LENGTH)
        scores = pc.coalesce(
            _lookup_scores(self.words, spellings), _lookup_scores(self.stems, stems)
        )
        return scores.fill_null(self.ordinary).to_numpy()


def fit_lexicons(examples_df: DataFrame, num_folds: int) -> list[Lexicon]:
    """Fit one lexicon per held-out fold, followed by one trained on all folds.

    ``examples_df`` has ``text``, boolean ``toxic`` and ``fold`` columns. Each word is counted once
    per text (document frequency), so repetition in one text cannot make it look significant.
    """
    partial_counts_df = examples_df.mapInArrow(
        _count_words, "word string, fold int, toxic long, clean long"
    )

    def sum_training_counts(label: str) -> Column:
        counts = (
            col(label) * (col("fold") != fold).cast("int")
            for fold in range(num_folds + 1)
        )
        return array(*map(F.sum, counts)).alias(label)

    def sum_class_totals(label: str) -> Column:
        return array(
            *(
                coalesce_zero(F.sum(col(label)[fold])) + 1
                for fold in range(num_folds + 1)
            )
        )

    counts_df = written(
        partial_counts_df.groupBy("word").agg(*map(sum_training_counts, _CLASSES))
    )
    toxic_totals, clean_totals = counts_df.agg(*map(sum_class_totals, _CLASSES)).first()
    toxic_shares = [
        toxic / (toxic + clean) for toxic, clean in zip(toxic_totals, clean_totals)
    ]
    toxic_share = get(lit(toxic_shares), "left_out")

    fold_counts_df = counts_df.select(
        "word", posexplode(arrays_zip(*_CLASSES)).alias("left_out", "seen")
    )
    stem = substring("word", 1, STEM_LENGTH).alias("stem")
    words_df = _add_significance_stats(
        fold_counts_df.select("left_out", stem, "word", "seen.*"), toxic_share
    )
    # Significant words keep their own grouping key; the rest are aggregated by stem.
    word_key = when(col("listed"), col("word")).alias("word")
    sums = (F.sum(label).alias(label) for label in _CLASSES)
    entries_df = _add_significance_stats(
        words_df.groupBy("left_out", "stem", word_key).agg(*sums), toxic_share
    )
    ranked_df = entries_df.filter("listed").orderBy(
        desc("evidence"), "left_out", "stem", "word"
    )
    top_entries = ranked_df.limit(MAX_ENTRIES * (num_folds + 1)).collect()

    def build_lexicon(held_out_fold: int) -> Lexicon:
        fold_entries = [
            entry for entry in top_entries if entry.left_out == held_out_fold
        ]
        toxic_oov_rate = (
            1 - sum(entry.toxic for entry in fold_entries) / toxic_totals[held_out_fold]
        )
        clean_oov_rate = (
            1 - sum(entry.clean for entry in fold_entries) / clean_totals[held_out_fold]
        )
        return Lexicon(
            words={
                entry.word: entry.log_odds
                for entry in fold_entries
                if entry.word is not None
            },
            stems={
                entry.stem: entry.log_odds
                for entry in fold_entries
                if entry.word is None
            },
            ordinary=min(math.log(toxic_oov_rate / clean_oov_rate), -_MIN_DRIFT),
        )

    return [build_lexicon(held_out_fold) for held_out_fold in range(num_folds + 1)]


def _lookup_scores(scores: dict[str, float], keys: pa.Array) -> pa.Array:
    indices = pc.index_in(keys, value_set=pa.array(list(scores), pa.string()))
    return pa.array(list(scores.values()), pa.float64()).take(indices)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in bounded_slices(batch["text"], SPLIT_BYTES):
            words = split_words(*flatten_to_bytes(batch["text"][rows]))
            encoded = words.spellings.dictionary_encode()
            text_indices = np.repeat(
                np.arange(rows.start, rows.stop), np.diff(words.bounds)
            )
            text_word_keys = pc.unique(
                text_indices << 32 | encoded.indices.to_numpy()[words.codes]
            ).to_numpy()
            text_metadata = batch.select(["fold", "toxic"]).take(text_word_keys >> 32)
            occurrences = pa.table(
                text_metadata.append_column(
                    "code", pa.array(text_word_keys & 0xFFFFFFFF)
                )
            )
            counts = occurrences.group_by(
                ["code", "fold"], use_threads=False
            ).aggregate([("toxic", "sum"), ("toxic", "count")])
            toxic = counts["toxic_sum"].cast(pa.int64())
            yield from pa.table(
                {
                    "word": encoded.dictionary.take(counts["code"]),
                    "fold": counts["fold"],
                    "toxic": toxic,
                    "clean": pc.subtract(counts["toxic_count"], toxic),
                }
            ).to_batches()


def _add_significance_stats(counts_df: DataFrame, toxic_share: Column) -> DataFrame:
    """Add the log-odds, the G-test log-likelihood ratio, and whether both meet their thresholds."""
    total = col("toxic") + col("clean")
    classes = [(col("toxic"), toxic_share), (col("clean"), 1 - toxic_share)]
    toxic_rate, clean_rate = (count / share + PRIOR_COUNT for count, share in classes)
    log_likelihood_ratio = sum(
        when(count > 0, count * log(count / (total * share))).otherwise(0.0)
        for count, share in classes
    )
    is_significant = (col("log_odds") >= MIN_LOG_ODDS) & (
        col("evidence") >= MIN_LOG_LIKELIHOOD_RATIO
    )
    scores = {
        "log_odds": log(toxic_rate / clean_rate),
        "evidence": log_likelihood_ratio,
    }
    return counts_df.withColumns(scores).withColumn("listed", is_significant)
