"""Anchor-based detection and redaction of personally identifiable information (PII).

A single Aho-Corasick pass finds every at-sign, digit, plus sign, URL scheme and identifier keyword.
A small parser then expands each anchor to the boundaries of its value and validates it. Text
without anchors needs only that pass, and no parser rescans input it has consumed, so the running
time is linear even on input that makes a regex search quadratic.
"""

import functools
import ipaddress
import re
import string
from collections import defaultdict
from collections.abc import Callable, Iterator
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from bankmart.llm.corpus import text_or_empty, replace_text
from bankmart.llm.spans import SPANS_TYPE, Span, sort_spans, redact
from bankmart.llm.workers import ship_library

# PII kinds identifiable by format alone. The others need a context keyword or additional checks.
PLAIN_KINDS = ("email", "ip", "card", "phone")

_SCHEMES = ("http://", "https://", "ftp://", "ssh://")
_OBFUSCATED_AT_SIGNS = ("[at]", "(at)")
_ACCOUNT_KEYWORDS = ("account", "acct", "a/c")
_IDENTITY_KEYWORDS = ("ssn", "social security", "passport", "aadhaar", "tax id")
_STREET_KEYWORDS = (" street", " road", " avenue", " lane", " boulevard", " drive")

_MAILBOX_CHARACTERS = frozenset(string.ascii_letters + string.digits + "._%+-")
_IPV6_CHARACTERS = frozenset(string.hexdigits + ":")
_ADDRESS_LOOKBACK_CHARS = 80

# Each pattern is matched at a single position only.
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_OBFUSCATED_DOMAIN = re.compile(
    r" ?[A-Za-z0-9-]+(?:(?:\.| ?[\[(](?i:dot)[\])] ?)[A-Za-z0-9-]+)+"
)
_DIGITS = re.compile(r"[0-9]+")
_DOTTED_QUAD = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_DIGIT_GROUPS = re.compile(r"[0-9]+(?:[ -][0-9]+)*")
_CARD_LAYOUT = re.compile(r"(?:[0-9]{14,19}|[0-9]{4}(?:[ -][0-9]{4}){3})(?![0-9])")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IPV6 = re.compile(r"[0-9A-Fa-f:]+")
_IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}\b")
_LOGIN = re.compile(r"[^\s/@:]+(?::[^\s/@]*)?(?=@)")
_IDENTIFIER = re.compile(
    r"(?i: ?(?:number|no\.?))?[ :#=]{1,4}([A-Z]{0,2}[0-9](?:[ -]?[0-9]){6,19})\b"
)
_HOUSE_AND_STREET = re.compile(r"\b[0-9]{1,5}[A-Za-z]?,?(?: [A-Z][\w.'-]*){2,5}\Z")


class ParseResult(NamedTuple):
    """The offset where a parser may resume, and its ``(kind, start, end)`` matches at an anchor."""

    resume_at: int
    found: tuple[tuple[str, int, int], ...] = ()


# A parser takes the text, the anchor's start and end offsets, and the minimum start of a match.
Parser = Callable[[str, int, int, int], ParseResult]


def find_pii(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and the ``spans`` that ``find_pii_spans`` finds in its full text.

    Null or empty text has no spans. Rows are processed independently, regardless of their ids.
    """
    ship_library(docs.sparkSession)

    @arrow_udf(from_arrow_type(SPANS_TYPE))
    def find_pii_udf(texts: pa.Array) -> pa.Array:
        return pa.array([find_pii_spans(text.as_py()) for text in texts], SPANS_TYPE)

    return docs.select("doc_id", find_pii_udf(text_or_empty()).alias("spans"))


def redact_pii(docs: DataFrame) -> DataFrame:
    """Replace PII spans with placeholders such as ``[EMAIL]``. Rows without PII are unchanged."""
    ship_library(docs.sparkSession)

    @arrow_udf("string")
    def redact_udf(texts: pa.Array) -> pa.Array:
        scanned = (
            (text, find_pii_spans(text)) for text in (text.as_py() for text in texts)
        )
        redacted = [redact(text, spans) if spans else None for text, spans in scanned]
        return pa.array(redacted, pa.string())

    return replace_text(docs, redact_udf(text_or_empty()))


def find_pii_spans(text: str) -> list[Span]:
    """Return all PII spans in the text, sorted by start. Spans of different kinds may overlap.

    ================  ===========================================================================
    ``email``         a local part, an at-sign and a domain containing a dot
    ``ip``            an IPv4 address: four dot-separated numbers up to 255
    ``card``          14 to 19 digits, optionally grouped, that pass the Luhn check
    ``phone``         a plus sign and 10 to 15 digits, optionally grouped
    ``inner_card``    a card number embedded in a longer digit sequence that is not a valid card
    ``inner_phone``   a phone number followed by more digit groups
    ``spelled_email`` an email address obfuscated with ``[at]``
    ``ipv6``          a valid IPv6 address with at least three groups
    ``iban``          an IBAN with valid check digits
    ``account``       a number following an account keyword
    ``identity``      a number following an identity document keyword
    ``address``       a house number and a capitalised street name
    ``login``         the username and password in a URL
    ================  ===========================================================================
    """
    spans, resume_at = [], defaultdict(int)
    for last_index, (anchor, parsers) in _build_anchor_automaton().iter(text):
        start = last_index + 1 - len(anchor)
        for parse in parsers:
            if start >= resume_at[parse]:
                resume_at[parse], matches = parse(
                    text, start, last_index + 1, resume_at[parse]
                )
                spans += (Span(*match, via=anchor) for match in matches)
    return sort_spans(spans, PLAIN_KINDS)


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


@functools.cache
def _build_anchor_automaton() -> ahocorasick.Automaton:
    parsers: dict[tuple[str, ...], tuple[Parser, ...]] = {
        ("@",): (_parse_email,),
        ("+",): (_parse_phone,),
        (":",): (_parse_ipv6,),
        tuple(string.digits): (_parse_ipv4, _parse_card, _parse_iban),
        _OBFUSCATED_AT_SIGNS: (_parse_obfuscated_email,),
        _SCHEMES: (_parse_url_credentials,),
        _ACCOUNT_KEYWORDS: (functools.partial(_parse_identifier, "account"),),
        _IDENTITY_KEYWORDS: (functools.partial(_parse_identifier, "identity"),),
        _STREET_KEYWORDS: (_parse_address,),
    }
    automaton = ahocorasick.Automaton()
    for anchors, anchor_parsers in parsers.items():
        for anchor in anchors:
            for variant in {
                anchor,
                anchor.upper(),
                anchor.title(),
                anchor.capitalize(),
            }:
                automaton.add_word(variant, (anchor, anchor_parsers))
    automaton.make_automaton()
    return automaton


def _expand_left(
    text: str, start: int, min_start: int, allowed_chars: frozenset[str]
) -> int:
    while start > min_start and text[start - 1] in allowed_chars:
        start -= 1
    return start


def _single_span_result(kind: str, start: int, end: int) -> ParseResult:
    return ParseResult(end, ((kind, start, end),))


def _extract_digits(number: str) -> str:
    return "".join(_DIGITS.findall(number))


def _is_card_number(number: str) -> bool:
    digits = _extract_digits(number)
    return 14 <= len(digits) <= 19 and passes_luhn(digits)


def _parse_email(text: str, start: int, end: int, min_start: int) -> ParseResult:
    span_start = _expand_left(text, start, min_start, _MAILBOX_CHARACTERS)
    domain = _DOMAIN.match(text, end)
    return (
        _single_span_result("email", span_start, domain.end())
        if domain and span_start < start
        else ParseResult(end)
    )


def _parse_obfuscated_email(
    text: str, start: int, end: int, min_start: int
) -> ParseResult:
    start -= text[start - 1 : start] == " "
    span_start = _expand_left(text, start, min_start, _MAILBOX_CHARACTERS)
    domain = _OBFUSCATED_DOMAIN.match(text, end)
    if not domain or span_start >= start:
        return ParseResult(end)
    return _single_span_result("spelled_email", span_start, domain.end())


def _parse_ipv4(text: str, start: int, end: int, min_start: int) -> ParseResult:
    if not (match := _DOTTED_QUAD.match(text, start)):
        return ParseResult(_DIGITS.match(text, start).end())
    octets = [octet.lstrip("0") or "0" for octet in match[0].split(".")]
    is_valid = all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)
    return (
        _single_span_result("ip", *match.span())
        if is_valid
        else ParseResult(match.end())
    )


def _parse_card(text: str, start: int, end: int, min_start: int) -> ParseResult:
    match = _DIGIT_GROUPS.match(text, start)
    if _is_card_number(match[0]):
        return _single_span_result("card", *match.span())
    return ParseResult(match.end(), tuple(_find_embedded_cards(text, *match.span())))


def _find_embedded_cards(
    text: str, start: int, end: int
) -> Iterator[tuple[str, int, int]]:
    for group in _DIGITS.finditer(text, start, end):
        card = _CARD_LAYOUT.match(text, group.start())
        if card and card.start() >= start and _is_card_number(card[0]):
            start = card.end()
            yield "inner_card", *card.span()


def _parse_phone(text: str, start: int, end: int, min_start: int) -> ParseResult:
    if not (match := _PHONE.match(text, start)):
        return ParseResult(end)
    if 10 <= len(_extract_digits(match[0])) <= 15:
        return _single_span_result("phone", *match.span())
    num_digits, spans = 0, ()
    for group in _DIGITS.finditer(text, *match.span()):
        num_digits += len(group[0])
        if 10 <= num_digits <= 15:
            spans = (("inner_phone", start, group.end()),)
    return ParseResult(match.end(), spans)


def _parse_ipv6(text: str, start: int, end: int, min_start: int) -> ParseResult:
    span_start = _expand_left(text, start, min_start, _IPV6_CHARACTERS)
    span_end = _IPV6.match(text, start).end()
    groups = [group for group in text[span_start:span_end].split(":") if group]
    if (
        len(groups) < 3
        or text[span_start - 1 : span_start].isalnum()
        or text[span_end : span_end + 1].isalnum()
    ):
        return ParseResult(span_end)
    try:
        ipaddress.IPv6Address(text[span_start:span_end])
    except ValueError:
        return ParseResult(span_end)
    return _single_span_result("ipv6", span_start, span_end)


def _parse_iban(text: str, start: int, end: int, min_start: int) -> ParseResult:
    match = _IBAN.match(text, start - 2) if start - 2 >= min_start else None
    groups = match[0].split(" ") if match else []
    # The pattern can also consume a trailing uppercase word, so retry with fewer groups.
    while len(iban := "".join(groups)) >= 15:
        if int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1:
            return _single_span_result(
                "iban", match.start(), match.start() + len(" ".join(groups))
            )
        groups.pop()
    return ParseResult(_DIGITS.match(text, start).end())


def _parse_url_credentials(
    text: str, start: int, end: int, min_start: int
) -> ParseResult:
    credentials = _LOGIN.match(text, end)
    return (
        _single_span_result("login", *credentials.span())
        if credentials
        else ParseResult(end)
    )


def _parse_identifier(
    kind: str, text: str, start: int, end: int, min_start: int
) -> ParseResult:
    match = None if text[start - 1 : start].isalpha() else _IDENTIFIER.match(text, end)
    return _single_span_result(kind, *match.span(1)) if match else ParseResult(end)


def _parse_address(text: str, start: int, end: int, min_start: int) -> ParseResult:
    address = _HOUSE_AND_STREET.search(
        text, max(min_start, start - _ADDRESS_LOOKBACK_CHARS), end
    )
    if not address or text[end : end + 1].isalpha():
        return ParseResult(min_start)
    return _single_span_result("address", *address.span())
