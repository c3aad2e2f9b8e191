"""Tests for secret detection in plaintext and nested encodings. All secrets are fake."""

import base64
import bz2
import gzip
import io
import itertools
import lzma
import time
import zipfile
import zlib
from urllib.parse import quote, quote_plus

import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from bankmart.llm import secret_scan
from bankmart.llm.decoders import Decoded
from bankmart.llm.queries import secret_findings
from bankmart.llm.secret_scan import (
    PLAIN_KINDS,
    find_secrets,
    redact_secrets,
    find_secret_spans,
)
from tests.comparison import assert_rows, collect_rows
from tests.llm.plain_spans import search, summarize_spans
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    documents,
    prose,
    read_sample_rows,
)

KEY = "AKIA" + "MADEUP" * 3
RULES = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 12,
    ),
    "access": (r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 18),
    "hex": (r"[0-9a-f]+", lambda match: len(match[0]) >= 16),
}
TEXT_FRAGMENTS = [
    *"=: '\"é😀\n%",
    "token",
    "API_Key",
    "AKIA",
    "ZZZZZZZ",
    "0123abcd",
    "%41",
]
TEXT_FRAGMENTS += ["\N{LATIN SMALL LETTER LONG S}ecret", "to\N{KELVIN SIGN}en"]

TEXT_ENCODINGS = {
    "url": lambda data: "".join(f"%{byte:02X}" for byte in data).encode(),
    "unicode": lambda data: "".join(f"\\u{byte:04X}" for byte in data).encode(),
    "base64": base64.b64encode,
}
COMPRESSIONS = {
    module.__name__: module.compress for module in (gzip, zlib, bz2, lzma, zstandard)
}


def found_in(text, **options):
    return [
        (kind, text[start:end], via)
        for kind, start, end, via in find_secret_spans(text, **options)
    ]


@settings(max_examples=2000, deadline=None, database=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=16).map("".join))
def test_plaintext_spans_match_leftmost_regex_search(text):
    plaintext_spans = [
        span[:3] for span in find_secret_spans(text) if span.kind in PLAIN_KINDS
    ]
    assert plaintext_spans == search(text, RULES)


@pytest.mark.parametrize("outer", TEXT_ENCODINGS)
def test_detects_secret_under_three_encoding_layers(outer):
    encodings = TEXT_ENCODINGS | COMPRESSIONS
    for middle, inner in itertools.product(encodings, repeat=2):
        blob = encodings[outer](
            encodings[middle](encodings[inner](KEY.encode()))
        ).decode()
        spans = found_in(f"😀 before {blob} after")
        assert ("decoded_access", blob) in [span[:2] for span in spans], (middle, inner)
        assert all(via.startswith(outer) for _, _, via in spans)


@pytest.mark.parametrize(
    ("before", "hidden", "kind", "via"),
    [
        ("?a=%20&", quote("password=made-up-value"), "assign", "url"),
        ("", quote_plus("token = made-up-value"), "assign", "url"),
        ("x ", quote(quote("secret:made-up-value")), "assign", "url>url"),
        ("&#233; ", "AK&#73;&#x41;" + KEY[4:], "access", "unicode"),
        ("", "ＡＫ\N{ZERO WIDTH SPACE}" + KEY[2:], "access", "unicode"),
        (
            "",
            "dir/x" + base64.urlsafe_b64encode(f"{KEY}?>?".encode()).decode(),
            "access",
            "base64",
        ),
        (
            "",
            base64.b64encode(KEY.encode("utf-16-le")).decode(),
            "access",
            "base64>utf-16",
        ),
        (
            "",
            base64.encodebytes(f"{'.' * 50}{KEY}".encode()).decode().strip(),
            "access",
            "base64",
        ),
    ],
)
def test_partial_and_irregular_encodings_map_to_source_offsets(
    before, hidden, kind, via
):
    assert found_in(f"first line\n{before}{hidden} rest") == [
        (f"decoded_{kind}", hidden, via)
    ]


def test_plaintext_secret_next_to_escape_is_reported_once():
    assert found_in(f"%20 {KEY} \\u0020") == [("access", KEY, "")]


def test_scan_terminates_on_decoding_cycle(monkeypatch):
    def cyclic_unwrap(text, max_size):
        return [Decoded("loop", text[::-1], lambda start, end: (start, end))]

    monkeypatch.setattr(secret_scan, "unwrap", cyclic_unwrap)
    assert find_secret_spans("round and round") == []


def test_scans_every_zip_member():
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zip_file:
        zip_file.writestr("notes.txt", f"{prose(200, 'notes')} {KEY}")
        zip_file.writestr("settings/env", f"{prose(200, 'env')} token=made-up-value")
    blob = base64.b64encode(archive.getvalue()).decode()
    kinds = ("decoded_access", "decoded_assign")
    assert found_in(blob) == [(kind, blob, "base64>zip") for kind in kinds]


def test_detects_secret_in_stream_with_invalid_checksum():
    # Deliberately corrupt the gzip trailer.
    corrupted = gzip.compress(f"{KEY} {prose(300, 'rest')}".encode())[:-8] + bytes(8)
    blob = base64.b64encode(corrupted).decode()
    assert found_in(blob) == [("decoded_access", blob, "base64>gzip")]


def test_scans_raw_compressed_bytes_in_text(spark):
    content = f"{prose(200, 'lead')} {KEY}".encode()
    texts = [compress(content).decode("latin-1") for compress in COMPRESSIONS.values()]
    findings = find_secrets(documents(spark, enumerate(texts))).collect()
    assert all(
        "decoded_access" in [span.kind for span in row.spans] for row in findings
    )


@pytest.mark.parametrize(("name", "module"), [("bzip2", bz2), ("zstd", zstandard)])
def test_reports_decompression_bomb_and_continues_scanning(name, module):
    bomb = base64.b64encode(module.compress(bytes(30_000_000))).decode()
    encoded_key = base64.b64encode(KEY.encode()).decode()
    assert found_in(f"{bomb} {encoded_key}", allowance=100_000) == [
        ("undecoded", bomb, f"base64>{name}"),
        ("decoded_access", encoded_key, "base64"),
    ]


@pytest.mark.parametrize(
    "unit", ["A", "25", "%41\n", "x^", "\\", "token ", "token=", "&#9999999;"]
)
def test_scan_time_is_bounded_on_adversarial_input(unit):
    start = time.process_time()
    find_secret_spans("%" + unit * 20_000, allowance=0)
    assert time.process_time() - start < 5


def test_sample_findings_match_reference_search(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    expected = [summarize_spans(*row, RULES) for row in rows]
    assert any(sum(row[1:4]) for row in expected)
    assert_rows(secret_findings(spark, sample_dir).drop("spans"), expected)


def test_redacts_each_encoding_at_end_of_long_text(spark):
    variants = [
        KEY,
        "Ａ" + KEY[1:],
        *(encode(KEY.encode()).decode() for encode in TEXT_ENCODINGS.values()),
    ]
    docs_df = documents(
        spark, enumerate(f"{LONG_TEXT} {variant}" for variant in variants)
    )
    placeholders = ["[ACCESS]"] + ["[DECODED_ACCESS]"] * 4
    assert_rows(
        redact_secrets(docs_df),
        enumerate(f"{LONG_TEXT} {placeholder}" for placeholder in placeholders),
    )


def test_edge_case_rows_without_secrets_are_unchanged(odd_docs, no_docs):
    assert_rows(
        find_secrets(odd_docs), [(doc_id, []) for doc_id, _ in EDGE_CASE_DOCUMENTS]
    )
    assert_rows(redact_secrets(odd_docs), collect_rows(odd_docs))
    assert find_secrets(no_docs).isEmpty()
