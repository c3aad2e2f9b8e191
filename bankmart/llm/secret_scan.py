"""Secret detection in text, including secrets under any number of nested encodings.

A worklist is seeded with the original text. Each entry is scanned, and any URL escapes, Unicode
escapes, base64 or compressed data in it are decoded and enqueued, until no new content is found.
Each match is mapped back through its encoding layers to offsets in the original text.
"""

import re
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from bankmart.llm.corpus import text_or_empty, replace_text
from bankmart.llm.decoders import ENCODING_PATTERNS, Decoded, unwrap
from bankmart.llm.spans import SPANS_TYPE, Span, sort_spans, redact
from bankmart.llm.workers import ship_library

# Limit on decoded characters per text: a budget per input character plus a fixed base budget.
DECODE_BUDGET_PER_CHARACTER = 32
DECODE_BUDGET = 16 << 20


class SecretRule(NamedTuple):
    """A match is a secret if its ``value`` group has at least ``min_length`` characters."""

    pattern: re.Pattern
    min_length: int = 0


RULES = {
    "assign": SecretRule(
        re.compile(
            r"(?i:password|passwd|secret|token|api_?key)"
            r"""["']? *[:=] *["']?(?P<value>[A-Za-z0-9+/_.=-]+)""",
            re.ASCII,
        ),
        min_length=12,
    ),
    "access": SecretRule(re.compile(r"(?P<value>AKIA[A-Z0-9]{14,})")),
    "hex": SecretRule(re.compile(r"(?P<value>[0-9a-f]{16,})")),
}
PLAIN_KINDS = tuple(RULES)

_PREFILTER_PATTERN = "|".join(
    pattern.pattern.replace("?P<value>", "?:")
    for pattern in (*(rule.pattern for rule in RULES.values()), *ENCODING_PATTERNS)
)


class Layer(NamedTuple):
    decoded: Decoded
    outer: "Layer | None"

    def trace(self, kind: str, start: int, end: int) -> Span:
        """Map a span in this layer back to the enclosing span in the original text."""
        layer, encodings = self, deque()
        while layer:
            start, end = layer.decoded.locate(start, end)
            encodings.appendleft(layer.decoded.encoding)
            layer = layer.outer
        return Span(kind, start, end, ">".join(encodings))


def find_secrets(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and the ``spans`` from ``find_secret_spans`` on its full text.

    Null or empty text has no spans. Rows are processed independently, regardless of their ids.
    """
    ship_library(docs.sparkSession)

    @arrow_udf(from_arrow_type(SPANS_TYPE))
    def find_secrets_udf(texts: pa.Array) -> pa.Array:
        return pa.array(list(_scan(texts)), SPANS_TYPE)

    return docs.select("doc_id", find_secrets_udf(text_or_empty()).alias("spans"))


def redact_secrets(docs: DataFrame) -> DataFrame:
    """Replace secrets with placeholders such as ``[ACCESS]``. Rows without any are unchanged."""
    ship_library(docs.sparkSession)

    @arrow_udf("string")
    def redact_udf(texts: pa.Array) -> pa.Array:
        scanned = zip(texts, _scan(texts))
        redacted = [
            redact(text.as_py(), spans) if spans else None for text, spans in scanned
        ]
        return pa.array(redacted, pa.string())

    return replace_text(docs, redact_udf(text_or_empty()))


def find_secret_spans(text: str, allowance: int = DECODE_BUDGET) -> list[Span]:
    """Return all secret spans in the text, sorted by start. Spans of different kinds may overlap.

    There are three plaintext kinds: ``assign`` (a value of 12 or more characters assigned to a
    keyword such as "password"), ``access`` (an AWS access key) and ``hex`` (16 or more hex digits).
    Encoded secrets are reported as ``decoded_assign`` and so on, with ``via`` listing the encodings
    from outermost to innermost.

    Content that would exceed the decode budget is reported as a single ``undecoded`` span, so a
    decompression bomb can neither exhaust memory nor evade detection.
    """
    spans = {match: Span(*match, via="") for match in _iter_rule_matches(text)}
    allowance += DECODE_BUDGET_PER_CHARACTER * len(text)
    worklist, seen = deque([(text, None)]), set()
    while worklist:
        outer_text, outer_layer = worklist.popleft()
        for decoded in unwrap(outer_text, max_size=lambda: allowance + 1):
            layer = Layer(decoded, outer_layer)
            source_span = layer.trace("undecoded", 0, len(decoded.text))
            # The same content at the same offsets means a cycle, or two decodings that commute.
            if (decoded.text, source_span.start, source_span.end) in seen:
                continue
            if len(decoded.text) > allowance:
                spans.setdefault(source_span[:3], source_span)
                allowance //= (
                    2  # Caps the total cost of many decompression bombs at that of two
                )
                continue
            seen.add((decoded.text, source_span.start, source_span.end))
            allowance -= len(decoded.text)
            worklist.append((decoded.text, layer))
            for kind, start, end in _iter_rule_matches(decoded.text):
                span = layer.trace(f"decoded_{kind}", start, end)
                spans.setdefault((kind, span.start, span.end), span)
    return sort_spans(spans.values(), PLAIN_KINDS)


def _iter_rule_matches(text: str) -> Iterator[tuple[str, int, int]]:
    for kind, rule in RULES.items():
        for match in rule.pattern.finditer(text):
            if len(match["value"]) >= rule.min_length:
                yield kind, *match.span()


def _scan(texts: pa.Array) -> Iterator[list[Span]]:
    """Yield each text's spans. An Arrow prefilter skips texts with nothing to match or decode."""
    for text, is_candidate in zip(
        texts, pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist()
    ):
        yield find_secret_spans(text.as_py()) if is_candidate else []
