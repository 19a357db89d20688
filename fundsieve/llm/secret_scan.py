"""Detect credentials in text, including those inside arbitrarily nested encodings.

A worklist is seeded with the original text. Each layer is scanned, and any decodable content is
pushed as a new layer, until the worklist is empty. A layer already visited at the same span is a
cycle and is skipped. Every layer maps its offsets back to its source, so all findings are reported
as spans of the original text.
"""

import hashlib
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from fundsieve.functions.names import as_column
from fundsieve.llm.decoders import (
    COMPRESSION_FORMATS,
    DecodedText,
    Span,
    iter_decodings,
)
from fundsieve.llm.texts import map_text

REDACTION_PLACEHOLDER = "[REDACTED]"
# Finding kind for a span that expands past the size limit. It cannot be verified as safe, so it is
# treated as a secret.
OPAQUE = "opaque"
MAX_INFLATED_BYTES = 16 << 20

# A layer stays in memory until its descendants are processed, so layers deeper than this count
# towards the size limit.
_BASE_DECODE_DEPTH = 64
_FINDINGS_SCHEMA = "array<struct<kind string, start bigint, end bigint, value_start bigint, under string>>"


@dataclass(frozen=True)
class SecretDetector:
    """Detects matches of ``pattern`` whose ``value`` group is at least ``min_length`` long."""

    kind: str
    pattern: re.Pattern
    min_length: int = 0


DETECTORS = (
    SecretDetector(
        "assign",
        re.compile(
            r"""(?=[PSTApsta])(?ai:password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
            r"(?P<value>[A-Za-z0-9+/_.=-]+)"
        ),
        min_length=12,
    ),
    SecretDetector("access", re.compile(r"(?P<value>AKIA[A-Z0-9]{14,})")),
    SecretDetector("hex", re.compile(r"(?P<value>[0-9a-f]{16,})")),
)


class Finding(NamedTuple):
    """A secret's span in code points. ``under`` lists its enclosing encodings, outermost first."""

    kind: str
    start: int
    end: int
    value_start: int
    under: str


def find_secret_spans(
    text: Column | str, detectors: Sequence[SecretDetector] = DETECTORS
) -> Column:
    """Return ``find_secrets`` results as an array of structs; empty for null, empty or clean text.

    Each text is scanned in full and independently; duplicate rows and other columns have no effect.
    """
    return map_text(text, partial(find_secrets, detectors=detectors), _FINDINGS_SCHEMA)


def redact_secrets(
    text: Column | str, detectors: Sequence[SecretDetector] = DETECTORS
) -> Column:
    """Replace each secret value in a text column with a placeholder, preserving nulls."""
    redacted = map_text(text, partial(redact, detectors=detectors), "string")
    return F.when(as_column(text).isNotNull(), redacted)


def find_secrets(
    text: str,
    detectors: Sequence[SecretDetector] = DETECTORS,
    max_inflated: int = MAX_INFLATED_BYTES,
) -> list[Finding]:
    """Return all findings, sorted by start offset and then by detector order.

    A span covers the full match, and the secret value begins at ``value_start``. For escaped text
    the span covers only the characters that encode the match; for base64, hex or compressed data it
    covers the entire encoded run. ``under`` is empty for plaintext secrets.

    Memory use is bounded by ``max_inflated``. An entire run is reported as ``opaque`` if its
    decompressed size, or the total size of the text's layers deeper than 64, exceeds that limit.
    """
    findings: dict[tuple, Finding] = {}
    visited, inflated_sizes = set(), Counter()
    plaintext = DecodedText(text, "", lambda start, end: (start, end))
    worklist = [iter([_Layer(plaintext, None, (0, len(text)))])]
    while worklist:
        if (layer := next(worklist[-1], None)) is None:
            worklist.pop()
            continue
        content = layer.decoded.text
        source_span = layer.span
        if layer.parent:
            layer_key = (
                source_span,
                hashlib.sha256(content.encode(errors="surrogatepass")).digest(),
            )
            if layer_key in visited:
                continue
            visited.add(layer_key)
            is_deep = len(worklist) - 1 > _BASE_DECODE_DEPTH
            if is_deep or layer.decoded.encoding in COMPRESSION_FORMATS:
                budget_key = "deep layers" if is_deep else source_span
                inflated_sizes[budget_key] += len(content)
                if inflated_sizes[budget_key] > max_inflated:
                    findings[OPAQUE, *source_span] = Finding(
                        OPAQUE, *source_span, source_span[0], layer.encodings()
                    )
                    continue
        for finding in layer.scan(detectors):
            findings.setdefault(finding[:3], finding)
        worklist.append(map(layer.below, iter_decodings(content, max_inflated + 1)))

    kinds = [*(detector.kind for detector in detectors), OPAQUE]
    return sorted(
        findings.values(), key=lambda f: (f.start, kinds.index(f.kind), f.end)
    )


def redact(text: str, detectors: Sequence[SecretDetector] = DETECTORS) -> str:
    """Replace each secret value with a placeholder, merging overlapping findings."""
    parts, cursor = [], 0
    for start, end in sorted(
        (f.value_start, f.end) for f in find_secrets(text, detectors)
    ):
        if start >= cursor:
            parts += [text[cursor:start], REDACTION_PLACEHOLDER]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


@dataclass(frozen=True)
class _Layer:
    decoded: DecodedText
    parent: "_Layer | None"
    span: Span

    def below(self, decoded: DecodedText) -> "_Layer":
        return _Layer(decoded, self, self.origin(*decoded.source(0, len(decoded.text))))

    def scan(self, detectors: Sequence[SecretDetector]) -> Iterator[Finding]:
        for detector in detectors:
            for match in detector.pattern.finditer(self.decoded.text):
                if len(match["value"]) >= detector.min_length:
                    span = self.origin(*match.span())
                    value_span = self.origin(*match.span("value"))
                    yield Finding(detector.kind, *span, value_span[0], self.encodings())

    def origin(self, start: int, end: int) -> Span:
        """Map a span in this layer back to the corresponding span in the original text."""
        for layer in self._outwards():
            if (start, end) == (0, len(layer.decoded.text)):
                return layer.span
            start, end = layer.decoded.source(start, end)
        return start, end

    def encodings(self) -> str:
        return ">".join(
            reversed([layer.decoded.encoding for layer in self._outwards()])
        )

    def _outwards(self) -> Iterator["_Layer"]:
        layer = self
        while layer.parent:
            yield layer
            layer = layer.parent
