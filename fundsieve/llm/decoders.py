"""Decode one layer of escaping, base64, hex or compression from the encoded parts of a text.

Decoded bytes are represented as Latin-1 characters (U+0000 to U+00FF). UTF-8 sequences among them
are treated as another kind of escape, so binary and text encodings can be nested in any order.
"""

import base64
import bz2
import html
import lzma
import re
import unicodedata
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from itertools import groupby
from typing import NamedTuple

import zstandard

Span = tuple[int, int]

# Matches one escaped character. A repeatedly escaped prefix (e.g. %2525) is consumed in one match.
_ESCAPE_PATTERN = re.compile(
    r"(?=[%+\\&\x00\xad\xc2-\xf4\u200b-\u2060\ufeff-\uff5e\U0001d400-\U0001d7ff])(?:"
    r"(?P<url>%(?:25)*[0-9A-Fa-f]{2}|\+(?=%3[ADad]|[:=])|(?:(?<=%3[ADad])|(?<=[:=]))\+)"
    r"|(?P<unicode>\\(?:u005[Cc]|x5[Cc])*"
    r"(?:x[0-9A-Fa-f]{2}|u[0-9A-Fa-f]{4}|U000[0-9A-Fa-f]{5}|u\{[0-9A-Fa-f]{1,5}\})"
    r"|%u[0-9A-Fa-f]{4})"
    r"""|(?P<quoted>(?<!\\)(?:\\++["'/]|\\{2,}+(?=[uUx])))"""
    r"|(?P<entity>&(?:amp;)*(?:#[0-9]{1,7}|#[xX][0-9A-Fa-f]{1,6}|[A-Za-z]{2,8});)"
    r"|(?P<utf8>[\xc2-\xdf][\x80-\xbf]|[\xe0-\xef][\x80-\xbf]{2}|[\xf0-\xf4][\x80-\xbf]{3})"
    r"|(?P<invisible>[\x00\xad\u200b-\u200f\u2060\ufeff]+)"
    r"|(?P<lookalike>[\uff01-\uff5e\U0001d400-\U0001d7ff]))"
)
_ESCAPE_DECODERS = {
    "url": lambda escape: " " if escape == "+" else chr(int(escape[-2:], 16)),
    "unicode": lambda escape: chr(int(re.split("[uUx{]", escape)[-1].rstrip("}"), 16)),
    "quoted": lambda escape: escape[-1],
    "entity": lambda escape: html.unescape(f"&{escape[1:].split(';')[-2]};"),
    "utf8": lambda escape: escape.encode("latin-1").decode(errors="replace"),
    "invisible": lambda escape: "",
    "lookalike": lambda escape: unicodedata.normalize("NFKC", escape),
}

# Match runs long enough to encode at least 16 bytes. Base64 may be line-wrapped.
_BASE64_PATTERN = re.compile(
    r"[\w+/-]{22,}+(?:(?<=[\w+/-]{60})\r?\n[\w+/-]++)*+={0,2}", re.ASCII
)
_HEX_PATTERN = re.compile(r"(?:[0-9A-Fa-f]{2}){16,}+")
_TO_STANDARD_BASE64 = str.maketrans("-_", "+/", "\r\n=")

# Magic bytes of each compression format.
_COMPRESSION_HEADER = re.compile(
    r"\x1f\x8b\x08(?P<gzip>)|x[\x01\x5e\x9c\xda](?P<zlib>)|BZh[1-9]1AY&SY(?P<bzip2>)"
    r"|\xfd7zXZ\x00(?P<xz>)|\(\xb5/\xfd(?P<zstd>)"
)
COMPRESSION_FORMATS = frozenset(_COMPRESSION_HEADER.groupindex)
_DECOMPRESSORS = {
    "gzip": lambda: zlib.decompressobj(zlib.MAX_WBITS | 16),
    "zlib": zlib.decompressobj,
    "bzip2": bz2.BZ2Decompressor,
    "xz": lambda: lzma.LZMADecompressor(memlimit=1 << 27),
}
# Decompressors copy all unconsumed input, so feed them small chunks.
_CHUNK_BYTES = 4096


class DecodedText(NamedTuple):
    """A decoded part of a text. ``source`` maps a decoded span back to its span in the input."""

    text: str
    encoding: str
    source: Callable[[int, int], Span]


def iter_decodings(text: str, max_decompressed_bytes: int) -> Iterator[DecodedText]:
    """Yield all single-layer decodings, truncating each stream at ``max_decompressed_bytes``."""
    yield from _unescape_lines(text)
    yield from _decode_base64_and_hex(text)
    yield from _decompress_embedded_streams(text, max_decompressed_bytes)


def _unescape_lines(text: str) -> Iterator[DecodedText]:
    line_span = (0, -1)

    def find_line_span(escape: re.Match) -> Span:
        nonlocal line_span
        if escape.start() > line_span[1]:
            end = text.find("\n", escape.start())
            line_span = text.rfind("\n", 0, escape.start()) + 1, (
                len(text) if end < 0 else end
            )
        return line_span

    for (start, end), escapes in groupby(
        _ESCAPE_PATTERN.finditer(text), find_line_span
    ):
        decoded = _unescape_span(text, start, end, escapes)
        if decoded.text and decoded.text != text[start:end]:
            yield decoded


def _unescape_span(
    text: str, start: int, end: int, escapes: Iterator[re.Match]
) -> DecodedText:
    parts, encodings = [], {}
    # One (decoded start, decoded end, source start, source end) tuple per escape.
    edits = [(0, 0, start, start)]
    for escape in escapes:
        _, decoded_end, _, source_end = edits[-1]
        literal = text[source_end : escape.start()]
        unescaped = _ESCAPE_DECODERS[escape.lastgroup](escape[0])
        parts += [literal, unescaped]
        edits.append(
            (
                decoded_end + len(literal),
                decoded_end + len(literal) + len(unescaped),
                *escape.span(),
            )
        )
        encodings[escape.lastgroup] = True

    def find_source_span(position: int) -> Span:
        _, decoded_end, source_start, source_end = edits[
            bisect_right(edits, position, key=lambda edit: edit[0]) - 1
        ]
        offset = position - decoded_end
        return (
            (source_start, source_end)
            if offset < 0
            else (source_end + offset, source_end + offset + 1)
        )

    return DecodedText(
        "".join(parts) + text[edits[-1][3] : end],
        "+".join(encodings),
        lambda span_start, span_end: (
            find_source_span(span_start)[0],
            find_source_span(span_end - 1)[1],
        ),
    )


def _decode_base64_and_hex(text: str) -> Iterator[DecodedText]:
    for match in _BASE64_PATTERN.finditer(text):
        normalized = match[0].translate(_TO_STANDARD_BASE64)
        # A name or path may directly precede the payload, so try all four alignments.
        for offset in range(4):
            payload = normalized[
                offset : len(normalized) - ((len(normalized) - offset) % 4 == 1)
            ]
            yield _wrap_decoded_bytes(
                base64.b64decode(payload + "=="), "base64", match.span()
            )
        for hex_match in _HEX_PATTERN.finditer(text, *match.span()):
            yield _wrap_decoded_bytes(
                bytes.fromhex(hex_match[0]), "hex", hex_match.span()
            )


def _decompress_embedded_streams(text: str, max_bytes: int) -> Iterator[DecodedText]:
    raw_bytes = None
    for header in _COMPRESSION_HEADER.finditer(text):
        raw_bytes = raw_bytes or memoryview(text.encode("latin-1", "replace"))
        try:
            data, n_unused = _decompress_stream(
                raw_bytes[header.start() :], header.lastgroup, max_bytes
            )
        except (zlib.error, OSError, lzma.LZMAError, zstandard.ZstdError):
            continue
        if data:
            yield _wrap_decoded_bytes(
                data, header.lastgroup, (header.start(), len(text) - n_unused)
            )


def _decompress_stream(
    stream: memoryview, encoding: str, max_bytes: int
) -> tuple[bytes, int]:
    """Return the decompressed data and the number of trailing input bytes (0 if unknown)."""
    if encoding == "zstd":
        return zstandard.ZstdDecompressor().stream_reader(stream).read(max_bytes), 0
    decompressor = _DECOMPRESSORS[encoding]()
    data = bytearray()
    while stream and len(data) < max_bytes and not decompressor.eof:
        data += decompressor.decompress(stream[:_CHUNK_BYTES], max_bytes - len(data))
        stream = stream[_CHUNK_BYTES:]
    return bytes(data), (
        len(decompressor.unused_data) + len(stream) if decompressor.eof else 0
    )


def _wrap_decoded_bytes(data: bytes, encoding: str, source_span: Span) -> DecodedText:
    """Wrap bytes as ``DecodedText`` in which every span maps back to the whole ``source_span``."""
    return DecodedText(data.decode("latin-1"), encoding, lambda start, end: source_span)
