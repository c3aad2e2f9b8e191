"""Text spans reported by scanners, with helpers to sort and redact them."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import pyarrow as pa


class Span(NamedTuple):
    """A match at code point offsets ``[start, end)``. ``via`` records how it was detected."""

    kind: str
    start: int
    end: int
    via: str


SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "via": pa.string(),
        }
    )
)


def sort_spans(spans: Iterable[Span], priority_kinds: Sequence[str]) -> list[Span]:
    """Sort spans by start, breaking ties in ``priority_kinds`` order with other kinds last."""
    ranks = {kind: rank for rank, kind in enumerate(priority_kinds)}
    return sorted(
        spans, key=lambda span: (span.start, ranks.get(span.kind, len(ranks)), span)
    )


def redact(text: str, spans: Iterable[Span]) -> str:
    """Replace each span with ``[KIND]``. Overlapping spans merge and take the first one's kind."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
