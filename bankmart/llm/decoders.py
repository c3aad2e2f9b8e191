"""Decoders that remove one layer of encoding and map decoded offsets back to the source text.

Decoded bytes are represented as code points 0 to 255 (Latin-1). This leaves ASCII secrets
unchanged and lets compressed data pass through the same worklist as text.
"""

import base64
import bisect
import bz2
import lzma
import re
import struct
import sys
import unicodedata
import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import zstandard

_URL_ESCAPE = re.compile(r"%[0-9A-Fa-f]{2}")
# In form-encoded data, a plus sign next to an escaped colon or equals sign represents a space.
_URL_ESCAPE_OR_PLUS = re.compile(
    rf"{_URL_ESCAPE.pattern}|\+(?=%3[ADad])|(?<=%3[ADad])\+"
)
_INVISIBLE_CHARACTERS = (
    "\u00ad\u200b\u200c\u200d\u2060\ufeff"  # the soft hyphen and zero-width characters
)
_UNICODE_ESCAPE = re.compile(
    r"[\\%]u[0-9A-Fa-f]{4}|\\U[0-9A-Fa-f]{8}|\\x[0-9A-Fa-f]{2}|\\[\\/\"']"
    r"|&#[0-9]{1,7};|&#[xX][0-9A-Fa-f]{1,6};|&quot;|&amp;"
    f"|[\uff01-\uff5e{_INVISIBLE_CHARACTERS}]"  # includes full-width ASCII variants
)
_UTF16_TEXT = re.compile(r"(?:[\x20-\x7E]\x00){15,}[\x20-\x7E]?")
# Even the shortest secret encodes to over 20 characters. MIME and PEM wrap base64 across lines.
_BASE64_RUN = re.compile(r"[A-Za-z0-9+/_-]{20,}")
_WRAPPED_BASE64 = re.compile(r"(?:[A-Za-z0-9+/_-]{60,}\r?\n)*[A-Za-z0-9+/_-]+={0,2}")
# Magic numbers of each compression format; for zip, the local file header of a deflated entry.
_MAGIC_NUMBER = re.compile(
    r"(?P<gzip>\x1f\x8b\x08)|(?P<zlib>x[\x01\x5e\x9c\xda])|(?P<bzip2>BZh[1-9]1AY&SY)"
    r"|(?P<xz>\xfd7zXZ)|(?P<zstd>\x28\xb5\x2f\xfd)"
    r"|(?P<zip>PK\x03\x04[\x00-\xff]{4}\x08\x00[\x00-\xff]{20})"
)

# Text that matches none of these patterns has nothing to decode.
ENCODING_PATTERNS = (
    _URL_ESCAPE,
    _UNICODE_ESCAPE,
    _UTF16_TEXT,
    _BASE64_RUN,
    _MAGIC_NUMBER,
)

_MAX_WINDOW_BYTES = 128 << 20
_INPUT_CHUNK_BYTES = 128


class Decoded(NamedTuple):
    """A decoded segment. ``locate`` maps a span of ``text`` to its span in the source text."""

    encoding: str
    text: str
    locate: Callable[[int, int], tuple[int, int]]


class _ZstdDecompressor:
    """Adapter for Zstandard, which has no output limit. One chunk expands to a few MB at most."""

    def __init__(self) -> None:
        self._frame = zstandard.ZstdDecompressor(
            max_window_size=_MAX_WINDOW_BYTES
        ).decompressobj()
        self.eof, self.unused_data = False, b""

    def decompress(self, chunk: bytes, max_length: int) -> bytes:
        output = self._frame.decompress(chunk)
        self.eof, self.unused_data = self._frame.eof, self._frame.unused_data
        return output[:max_length]


_DECOMPRESSORS = {
    "gzip": lambda: zlib.decompressobj(16 + zlib.MAX_WBITS),
    "zlib": zlib.decompressobj,
    "bzip2": bz2.BZ2Decompressor,
    "xz": lambda: lzma.LZMADecompressor(memlimit=_MAX_WINDOW_BYTES),
    "zstd": _ZstdDecompressor,
    "zip": lambda: zlib.decompressobj(-zlib.MAX_WBITS),
}


def unwrap(text: str, max_size: Callable[[], int]) -> Iterator[Decoded]:
    """Decode each encoded segment of the text. Decompression stops after ``max_size()`` bytes."""
    yield from _unescape_lines("url", text, _URL_ESCAPE_OR_PLUS, _decode_url_escape)
    yield from _unescape_lines("unicode", text, _UNICODE_ESCAPE, _decode_unicode_escape)
    for match in _UTF16_TEXT.finditer(text):
        yield Decoded("utf-16", match[0][::2], _make_blob_locator(*match.span()))
    yield from _decode_base64(text)
    yield from _decompress(text, max_size)


def _decode_url_escape(escape: str) -> str:
    return " " if escape == "+" else chr(int(escape[1:], 16))


def _decode_unicode_escape(escape: str) -> str:
    if len(escape) == 1:
        return (
            ""
            if escape in _INVISIBLE_CHARACTERS
            else unicodedata.normalize("NFKC", escape)
        )
    if len(escape) == 2:
        return escape[1]
    if entity_char := {"&quot;": '"', "&amp;": "&"}.get(escape):
        return entity_char
    number = escape.strip("\\%&#;")
    code_point = int(number) if number.isdigit() else int(number[1:], 16)
    return chr(min(code_point, sys.maxunicode))


def _unescape_lines(
    encoding: str, text: str, pattern: re.Pattern, decode_escape: Callable[[str], str]
) -> Iterator[Decoded]:
    """Decode each line containing an escape in full, since a secret may be only partly escaped."""
    line_end = 0
    while first_match := pattern.search(text, line_end):
        cursor = text.rfind("\n", 0, first_match.start()) + 1
        line_end = text.find("\n", first_match.end()) % (len(text) + 1)
        # Between escapes, decoded and source offsets differ by a constant.
        parts = []
        decoded_offsets = [0]
        source_offsets = [cursor]
        for escape in pattern.finditer(text, first_match.start(), line_end):
            parts.append(text[cursor : escape.start()] + decode_escape(escape[0]))
            decoded_offsets.append(decoded_offsets[-1] + len(parts[-1]))
            source_offsets.append(cursor := escape.end())
        yield Decoded(
            encoding,
            "".join([*parts, text[cursor:line_end]]),
            _make_offset_locator(decoded_offsets, source_offsets),
        )


def _make_offset_locator(
    decoded_offsets: list[int], source_offsets: list[int]
) -> Callable[[int, int], tuple[int, int]]:
    def to_source_offset(offset: int) -> int:
        index = bisect.bisect_right(decoded_offsets, offset) - 1
        return source_offsets[index] + offset - decoded_offsets[index]

    return lambda start, end: (to_source_offset(start), to_source_offset(end))


def _make_blob_locator(start: int, end: int) -> Callable[[int, int], tuple[int, int]]:
    """Build a locator that maps any span to the whole blob, which cannot be partially redacted."""
    return lambda *_: (start, end)


def _decode_base64(text: str) -> Iterator[Decoded]:
    cursor = 0
    while match := _BASE64_RUN.search(text, cursor):
        blob = _WRAPPED_BASE64.match(text, match.start())
        cursor = blob.end()
        encoded = "".join(blob[0].rstrip("=").split())
        # A path or name may directly precede the payload, so try all four alignments.
        for offset in range(4):
            payload = encoded[offset : -1 if (len(encoded) - offset) % 4 == 1 else None]
            decoded = base64.urlsafe_b64decode(payload + "=" * (-len(payload) % 4))
            yield Decoded(
                "base64", decoded.decode("latin-1"), _make_blob_locator(*blob.span())
            )


def _decompress(text: str, max_size: Callable[[], int]) -> Iterator[Decoded]:
    """Decompress embedded streams in small chunks, so corrupt ones still yield partial output."""
    for magic in _MAGIC_NUMBER.finditer(text):
        encoding = magic.lastgroup
        output = bytearray()
        end = magic.start()
        if encoding == "zip":
            # The header ends with the lengths of the file name and the extra field that follow it.
            end = magic.end() + sum(
                struct.unpack("<HH", magic[0][-4:].encode("latin-1"))
            )
        decompressor = _DECOMPRESSORS[encoding]()
        while end < len(text) and len(output) < max_size() and not decompressor.eof:
            chunk = text[end : end + _INPUT_CHUNK_BYTES].encode("latin-1", "replace")
            end += len(chunk)
            try:
                output += decompressor.decompress(chunk, max_size() - len(output))
            except (zlib.error, lzma.LZMAError, zstandard.ZstdError, OSError):
                break
        if output:
            end -= len(decompressor.unused_data)
            yield Decoded(
                encoding,
                output.decode("latin-1"),
                _make_blob_locator(magic.start(), end),
            )
