"""Regex reference implementation of span detection and summaries, used to validate the scanners."""

import hashlib
import re


def search(text, rules):
    """Return valid spans sorted by start. ``rules`` maps each kind to a (pattern, validator) pair."""
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "", re.ASCII)
        if is_valid(match)
    ]
    return sorted(spans, key=lambda span: span[1])


def summarize_spans(doc_id, text, rules):
    spans = search(text, rules)
    serialized = ",".join(":".join(map(str, span)) for span in spans)
    counts = [sum(span[0] == kind for span in spans) for kind in rules]
    return doc_id, *counts, hashlib.sha256(serialized.encode()).hexdigest()
