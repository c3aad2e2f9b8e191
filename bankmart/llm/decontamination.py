"""Benchmark decontamination of training documents using Spark built-in functions.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Each
benchmark item is split into n-grams of ``ngram_size`` words; a shorter item is a single n-gram. The
n-grams are broadcast and joined by hash to every position in every document, and each match is
verified by comparing the words. The corpus itself is not shuffled: only one narrow row per
document is.
"""

import functools
import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    flatten,
    get,
    greatest,
    lit,
    octet_length,
    pmod,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from bankmart.llm.corpus import document_key, replace_text, exclude_documents
from bankmart.workspace import unique_name, written

WINDOW_WORDS = 10

# Benchmark n-grams exceeding this size are broadcast in chunks, with one corpus scan per chunk.
MAX_BROADCAST_BYTES = 256 << 20
_BYTES_PER_WORD, _BYTES_PER_WINDOW = 16, 96

_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return one row per document describing its overlap with a benchmark (``item_id``, ``text``).

    Output columns are ``doc_id``, the document's ``key``, ``n_words``, ``n_hit`` (the number of
    words covered by a matching n-gram), ``spans`` (zero-based, end-exclusive ranges of those words)
    and ``items`` (the matching item IDs, sorted as strings).

    Null text is treated as empty in both inputs. Items with a null ID match but are not listed.
    Documents are deduplicated by ID and text. If the benchmark is empty, every document is clean.
    """
    if ngram_size < 1:
        raise ValueError("a window needs at least one word")
    ngrams_df = written(_build_benchmark_ngrams(benchmark_df, ngram_size))
    num_chunks = math.ceil(_estimate_size_bytes(ngrams_df) / max_broadcast_bytes)
    if num_chunks <= 1:
        matches_df = _scan(docs_df, ngrams_df)
    else:
        chunk_id = pmod(xxhash64("window", "item_id"), lit(num_chunks))
        scans = [
            written(_scan(docs_df, ngrams_df.filter(chunk_id == i)))
            for i in range(num_chunks)
        ]
        matches_df = functools.reduce(DataFrame.unionByName, scans)

    doc_matches_df = matches_df.groupBy("key", "n_words").agg(
        _sorted_union("places").alias("places"), _sorted_union("items").alias("items")
    )
    return doc_matches_df.select(
        "key.doc_id",
        "key",
        "n_words",
        size("places").cast("long").alias("n_hit"),
        _collapse_to_ranges(col("places")).alias("spans"),
        "items",
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, ngram_size: int = WINDOW_WORDS
) -> DataFrame:
    """Drop documents that contain any benchmark n-gram, leaving the rest unchanged."""
    overlap_df = find_contamination(docs_df, benchmark_df, ngram_size)
    return exclude_documents(
        docs_df, written(overlap_df.filter("n_hit > 0").select("key"))
    )


def remove_contaminated_spans(
    docs_df: DataFrame, benchmark_df: DataFrame, ngram_size: int = WINDOW_WORDS
) -> DataFrame:
    """Remove matched words and their trailing separators from the text, keeping all rows.

    Removing a span joins the words on either side, which can create a new match. Only the
    modified documents are rescanned, repeating until no matches remain.
    """
    key_col = unique_name("key")
    spans_col = unique_name("spans")
    clean_dfs = []
    while True:
        overlap_df = find_contamination(docs_df, benchmark_df, ngram_size)
        spans_df = written(overlap_df.filter("n_hit > 0").select("key", "spans"))
        if spans_df.isEmpty():
            return functools.reduce(DataFrame.union, clean_dfs, docs_df)
        clean_dfs.append(exclude_documents(docs_df, spans_df))
        matched_df = docs_df.join(
            spans_df.toDF(key_col, spans_col), document_key() == col(key_col)
        )
        cleaned_text = _remove_word_spans(col("text"), col(spans_col))
        docs_df = written(
            replace_text(matched_df, cleaned_text).drop(key_col, spans_col)
        )


def _tokenize_words() -> Column:
    text = coalesce("text", lit(""))
    lowercased = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return regexp_extract_all(lowercased, lit(f"[^{_SEPARATORS}]+"), 0).alias("words")


def _build_benchmark_ngrams(benchmark_df: DataFrame, ngram_size: int) -> DataFrame:
    items_df = benchmark_df.select(
        col("item_id").cast("string"), _tokenize_words()
    ).filter(size("words") > 0)
    starts = sequence(lit(1), greatest(size("words") - ngram_size + 1, lit(1)))
    return (
        items_df.withColumn("start", explode(starts))
        .select("item_id", F.slice("words", col("start"), ngram_size).alias("window"))
        .distinct()
    )


def _estimate_size_bytes(ngrams_df: DataFrame) -> int:
    content_bytes = octet_length(concat_ws("", "window", "item_id"))
    row_bytes = content_bytes + _BYTES_PER_WORD * size("window") + _BYTES_PER_WINDOW
    return ngrams_df.agg(F.sum(row_bytes)).first()[0] or 0


def _scan(docs_df: DataFrame, ngrams_df: DataFrame) -> DataFrame:
    """Return a row per n-gram match, and at least one per document to keep unmatched documents."""
    # Prefilter on the first word, so candidates are hashed only for n-gram lengths that can match.
    first_words_df = ngrams_df.select(
        xxhash64(col("window")[0]).alias("opener"), size("window").alias("width")
    ).distinct()
    lookup_df = ngrams_df.groupBy("window").agg(collect_set("item_id").alias("items"))

    position = col("place")
    candidate = F.slice("words", position + 1, col("width"))
    is_match = col("window") == candidate
    return (
        docs_df.select(document_key().alias("key"), _tokenize_words())
        .select("key", "words", posexplode_outer("words").alias("place", "word"))
        .join(broadcast(first_words_df), xxhash64("word") == col("opener"), "left")
        .join(broadcast(lookup_df), xxhash64(candidate) == xxhash64("window"), "left")
        .filter(col("window").isNotNull() | (coalesce(position, lit(0)) == 0))
        .select(
            "key",
            size("words").cast("long").alias("n_words"),
            when(is_match, sequence(position, position + size("window") - 1)).alias(
                "places"
            ),
            when(is_match, col("items")).alias("items"),
        )
    )


def _sorted_union(column_name: str) -> Column:
    return sort_array(array_distinct(flatten(collect_set(column_name))))


def _collapse_to_ranges(positions: Column) -> Column:
    """Collapse sorted, distinct integers into contiguous, end-exclusive ranges."""
    starts = F.filter(
        positions, lambda pos, i: ~get(positions, i - 1).eqNullSafe(pos - 1)
    )
    ends = F.filter(
        positions, lambda pos, i: ~get(positions, i + 1).eqNullSafe(pos + 1)
    )
    return zip_with(
        starts,
        ends,
        lambda start, end: struct(start.alias("start"), (end + 1).alias("end")),
    )


def _remove_word_spans(text: Column, spans: Column) -> Column:
    def build_span_mask(span: Column, index: Column) -> Column:
        gap_len = span["start"] - coalesce(get(spans, index - 1)["end"], lit(0))
        span_len = span["end"] - span["start"]
        return concat(
            array_repeat(lit(False), gap_len), array_repeat(lit(True), span_len)
        )

    leading_separators = regexp_extract(text, f"^[{_SEPARATORS}]*", 0)
    words = regexp_extract_all(text, lit(f"[^{_SEPARATORS}]+[{_SEPARATORS}]*"), 0)
    mask = flatten(transform(spans, build_span_mask))
    clean_words = zip_with(
        words, mask, lambda word, is_match: when(is_match, "").otherwise(word)
    )
    return concat(leading_separators, array_join(clean_words, ""))
