"""Tests that anchor expansion finds all regex matches plus extra PII kinds. All data is synthetic."""

import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from bankmart.llm.pii import PLAIN_KINDS, find_pii, find_pii_spans, redact_pii
from bankmart.llm.queries import personal_data_findings
from tests.comparison import assert_rows, get_plan, collect_rows
from tests.llm.plain_spans import search, summarize_spans
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    documents,
    read_sample_rows,
)

CARD = "4111 1111 1111 1111"


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match[0])]


def is_card(match):
    weighted_digits = (
        digit * (1 + index % 2)
        for index, digit in enumerate(reversed(extract_digits(match)))
    )
    return (
        14 <= len(extract_digits(match)) <= 19
        and sum(n // 10 + n % 10 for n in weighted_digits) % 10 == 0
    )


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
}
TEXT_FRAGMENTS = [
    *"@.+- ()a_0:é😀٣\n",
    "b.c",
    "x@y.z",
    "1.2",
    "256",
    "0255",
    "+1 555",
    "0000000",
    CARD,
]


@settings(max_examples=3000, deadline=None, database=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=16).map("".join))
def test_plain_kinds_match_leftmost_regex_search(text):
    plain_spans = [
        span[:3] for span in find_pii_spans(text) if span.kind in PLAIN_KINDS
    ]
    assert plain_spans == search(text, RULES)


@pytest.mark.parametrize(
    ("text", "kind", "value"),
    [
        (f"paid {CARD} 12 times", "inner_card", CARD),
        ("call +1 (555) 555-0100 20240101", "inner_phone", "+1 (555) 555-0100"),
        ("to jo [at] example [dot] org.", "spelled_email", "jo [at] example [dot] org"),
        ("host 2001:db8::8a2e:7334.", "ipv6", "2001:db8::8a2e:7334"),
        ("to GB82 WEST 1234 5698 7654 32 BIC", "iban", "GB82 WEST 1234 5698 7654 32"),
        ("Account no. 0012-345-678, due", "account", "0012-345-678"),
        ("😀 SSN: 000-12-3456", "identity", "000-12-3456"),
        ("at 12B Old Example Street, Town", "address", "12B Old Example Street"),
        ("see ftp://jo:p!ss@host/file", "login", "jo:p!ss"),
    ],
)
def test_detects_additional_kinds_from_context_and_format(text, kind, value):
    (span,) = find_pii_spans(text)
    assert (span.kind, text[span.start : span.end]) == (kind, value)


@pytest.mark.parametrize(
    "text",
    [
        "At 12:30:45 on 2024-01-02, std::vector grew by 3.5%; see https://example.org/@name.",
        "My account has 12 friends down the road, and GB82 WEST 1234 5698 7654 33 is mistyped.",
    ],
)
def test_no_false_positives_on_pii_like_text(text):
    assert find_pii_spans(text) == []


@pytest.mark.parametrize(
    "unit", [*"a@1:", "1 ", "1.", "+1", "a:", "http://", " Street", "AB1 "]
)
def test_runs_in_linear_time_on_adversarial_text(unit):
    start = time.process_time()
    find_pii_spans(unit * 50_000 + "@")
    assert time.process_time() - start < 5


def test_findings_match_regex_reference_on_sample_data(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    expected = [summarize_spans(*row, RULES) for row in rows]
    assert all(any(row[kind_index] for row in expected) for kind_index in range(1, 5))
    assert_rows(personal_data_findings(spark, sample_dir).drop("spans"), expected)


def test_redaction_merges_overlaps_and_scans_full_text_once(spark):
    rows = [(1, f"é jo@10.0.0.1 and {CARD}."), (2, LONG_TEXT + " +44 20 7946 0000")]
    redacted_df = redact_pii(documents(spark, rows).withColumn("n_chars", lit(0)))
    expected_texts = ["é [EMAIL] and [CARD].", LONG_TEXT + " [PHONE]"]
    assert get_plan(redacted_df).count("redacted(") == 1
    assert_rows(
        redacted_df,
        [(doc_id, text, len(text)) for doc_id, text in enumerate(expected_texts, 1)],
    )


def test_edge_case_rows_without_pii_are_unchanged(odd_docs, no_docs):
    assert_rows(find_pii(odd_docs), [(doc_id, []) for doc_id, _ in EDGE_CASE_DOCUMENTS])
    assert_rows(redact_pii(odd_docs), collect_rows(odd_docs))
    assert find_pii(no_docs).isEmpty()
