"""Tests for detecting and removing benchmark contamination, checked against a reference search."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64

from bankmart.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from bankmart.llm.queries import benchmark_overlap
from bankmart.sqltext import load_sql
from tests.builders import table
from tests.comparison import assert_rows, get_plan
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    documents,
    prose,
    run_duckdb_query,
    with_conflicting_columns,
)

TWELVE_WORDS = "one two three four five six seven eight nine ten eleven twelve"
BENCHMARK_ITEMS = [
    (2, TWELVE_WORDS),
    (10, "ONE, two; three four five six seven eight nine ten!"),
    (3, "word"),
    (4, "ΣΟΦΟΣ straße"),
    (5, "σοφος"),
    (11, "Word for word"),
    (6, None),
    (7, " ... "),
    (None, prose(60, "no id")),
    (8, LONG_TEXT[-200:]),
    (8, prose(60, "repeated")[:90]),
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return with_conflicting_columns(
        table(spark, items, item_id="bigint", text="string")
    )


def split_words(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def reference_contamination(doc_id, text):
    words = split_words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_words in (
        (item_id, split_words(item)) for item_id, item in BENCHMARK_ITEMS
    ):
        ngram_size = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[i : i + ngram_size])
            for i in range(len(item_words) - ngram_size + 1)
        }
        for start in range(len(words) if ngram_size else 0):
            if tuple(words[start : start + ngram_size]) in ngrams:
                matched_positions.update(range(start, start + ngram_size))
                matched_item_ids.add(item_id)
    return (
        doc_id,
        len(words),
        len(matched_positions),
        sorted(map(str, matched_item_ids - {None})),
    )


def test_benchmark_overlap_matches_sql_on_sample_data(spark, sample_dir):
    expected = run_duckdb_query(
        load_sql("llm/benchmark_overlap"), sample_dir, "documents", "benchmark"
    )
    assert any(row[-1] for row in expected)
    assert_rows(benchmark_overlap(spark, sample_dir), expected)


@pytest.mark.parametrize("max_broadcast_bytes", [1 << 20, 12_000])
def test_edge_cases_match_reference_with_single_or_multiple_broadcasts(
    spark, max_broadcast_bytes
):
    overlap_rows = [
        (20, f"a {TWELVE_WORDS.upper()} b_{TWELVE_WORDS[4:]}"),
        (21, TWELVE_WORDS.replace("six", "and")),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, EDGE_CASE_DOCUMENTS + overlap_rows)
    )
    result_df = find_contamination(
        docs_df, benchmark(spark), max_broadcast_bytes=max_broadcast_bytes
    )
    expected = [
        reference_contamination(*row) for row in set(EDGE_CASE_DOCUMENTS + overlap_rows)
    ]
    assert (20, 25, 23, ["10", "2"]) in expected
    assert_rows(result_df.select("doc_id", "n_words", "n_hit", "items"), expected)


def test_hash_collisions_do_not_cause_false_matches(spark, monkeypatch):
    original_hash = xxhash64
    monkeypatch.setattr(F, "xxhash64", lambda *cols: original_hash(*cols) % 2)
    rows = [(1, TWELVE_WORDS.replace("six", "and")), (2, TWELVE_WORDS)]
    result_df = find_contamination(documents(spark, rows), benchmark(spark))
    assert_rows(result_df.select("doc_id", "n_hit"), [(1, 0), (2, 12)])


def test_drops_only_contaminated_documents(spark, odd_docs):
    clean_df = drop_contaminated(odd_docs, benchmark(spark))
    assert clean_df.columns == odd_docs.columns
    assert_rows(
        clean_df.select("doc_id", "text"),
        [row for row in EDGE_CASE_DOCUMENTS if not reference_contamination(*row)[2]],
    )


def test_removes_only_matched_words(spark):
    rows = [
        (1, f"> Größe: {TWELVE_WORDS}. Kept, Word too!"),
        (2, "Clean."),
        (3, None),
        (4, "word"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows)).withColumn(
        "n_chars", lit(99)
    )
    clean_df = remove_contaminated_spans(docs_df, benchmark(spark))
    assert clean_df.dtypes == docs_df.dtypes
    expected = [
        (1, "> Größe: Kept, too!", 19),
        (2, "Clean.", 99),
        (3, None, 99),
        (4, "", 0),
    ]
    assert_rows(clean_df.select("doc_id", "text", "n_chars"), expected)


def test_removes_matches_created_by_earlier_span_removal(spark):
    split_match_row = (1, f"Before {TWELVE_WORDS.replace('six', 'six word')} after")
    docs_df = with_conflicting_columns(
        documents(spark, [split_match_row, split_match_row, (2, "A word less")])
    )
    clean_df = remove_contaminated_spans(docs_df, benchmark(spark))
    assert_rows(
        clean_df.select("doc_id", "text"), [*[(1, "Before after")] * 2, (2, "A less")]
    )


def test_handles_empty_corpus_or_benchmark(spark, odd_docs, no_docs):
    assert find_contamination(no_docs, benchmark(spark)).isEmpty()
    assert drop_contaminated(odd_docs, benchmark(spark, [])).count() == len(
        EDGE_CASE_DOCUMENTS
    )


def test_plan_uses_broadcast_joins_and_no_python_udfs(spark, odd_docs, as_on_a_cluster):
    plan = get_plan(find_contamination(odd_docs, benchmark(spark)))
    assert plan.count("BroadcastHashJoin") == 2
    assert not re.search("SortMergeJoin|NestedLoop|Python|Arrow|Pandas", plan)
