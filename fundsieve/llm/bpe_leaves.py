"""Building blocks for tree-based BPE: pre-tokenization and standard merging of short spans.

An encoding is stored as a ``token_at`` array with one element per byte: the id of the token that
starts at that byte, or ``NO_TOKEN_START``.
"""

import heapq
import re
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa

from fundsieve.llm.arrays import (
    build_char_class_table,
    to_code_points,
    sizes_to_offsets,
    expand_ranges,
)

NO_TOKEN_START = -1

_NO_MERGE = np.iinfo(np.int32).max
_PADDED_WIDTHS = (4, 8, 16, 64)
# Below this many spans, merging one at a time is faster than a vectorized batch.
_MIN_BATCH_ROWS = 50
_CONTRACTION = re.compile(r"'(?:[stmd]|re|ve|ll)")
_LETTER, _NUMBER, _BLANK = 1, 2, 3


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Wrap ``data`` as a zero-copy Arrow binary array split at ``offsets``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def deduplicate_spans(
    spans: pa.LargeBinaryArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the bytes and offsets of the distinct spans, and each input's index into them."""
    encoded = spans.dictionary_encode()
    _, offsets, data = encoded.dictionary.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(encoded.dictionary) + 1)
    return (
        np.frombuffer(data, np.uint8, offsets[-1]),
        offsets,
        encoded.indices.to_numpy(),
    )


class PreTokenizer:
    """Vectorized equivalent of ``vocabulary.SPLIT_PATTERN``, based on character class lookups."""

    def __init__(self):
        patterns = {_LETTER: r"\p{L}", _NUMBER: r"\p{N}", _BLANK: r"\s"}
        self._kinds = sum(
            np.uint8(class_id) * build_char_class_table(pattern)
            for class_id, pattern in patterns.items()
        )

    def split(self, texts: Sequence[str]) -> tuple[pa.LargeBinaryArray, np.ndarray]:
        """Split texts into UTF-8 pieces, returning the pieces and each text's offset into them."""
        joined = "".join(texts)
        text_offsets = sizes_to_offsets(list(map(len, texts)))
        code_points = to_code_points(joined)
        classes = self._kinds[code_points]
        is_text_start = np.zeros(len(code_points) + 1, bool)
        is_text_start[text_offsets] = True
        is_piece_start = is_text_start.copy()
        is_piece_start[1:-1] |= classes[1:] != classes[:-1]

        # Split off the last whitespace character before other text; a space prefixes that text.
        last_whitespace = np.flatnonzero(
            (classes[:-1] == _BLANK) & (classes[1:] != _BLANK) & ~is_text_start[1:-1]
        )
        is_piece_start[last_whitespace] = True
        is_piece_start[
            last_whitespace[code_points[last_whitespace] == ord(" ")] + 1
        ] = False
        for start, end in (match.span() for match in _CONTRACTION.finditer(joined)):
            if is_piece_start[start] and not is_text_start[start + 1 : end].any():
                is_piece_start[start + 1], is_piece_start[end] = False, True

        data = np.frombuffer(joined.encode(), np.uint8)
        is_start_byte = np.append(data & 0xC0 != 0x80, True)
        is_start_byte[is_start_byte.copy()] = is_piece_start
        pieces = to_binary_array(data, np.flatnonzero(is_start_byte))
        return pieces, np.searchsorted(np.flatnonzero(is_piece_start), text_offsets)


class PairMerger:
    """Standard BPE: repeatedly merge the lowest-ranked pair in each span, leftmost first on ties."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(list(merges), dtype=np.int64)
        self._pair_ranks = np.array([*merges.values(), _NO_MERGE], np.int32)

    def mark(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        token_at: np.ndarray,
    ) -> None:
        """Encode each span of ``data`` independently, overwriting its slice of ``token_at``."""
        if not len(starts):
            return
        sizes = ends - starts
        positions = expand_ranges(starts, sizes)
        distinct_data, offsets, span_indices = deduplicate_spans(
            to_binary_array(data[positions], sizes_to_offsets(sizes))
        )
        token_at[positions] = self._marks(distinct_data, offsets)[
            expand_ranges(offsets[span_indices], sizes)
        ]

    def _marks(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        token_at = self._byte_ids[data]
        sizes = np.diff(offsets)
        size_buckets = np.searchsorted(_PADDED_WIDTHS, sizes)
        for bucket in np.flatnonzero(np.bincount(size_buckets)):
            span_indices = np.flatnonzero(size_buckets == bucket)
            if bucket == len(_PADDED_WIDTHS) or len(span_indices) < _MIN_BATCH_ROWS:
                for start, end in zip(offsets[span_indices], offsets[span_indices + 1]):
                    token_at[start:end] = self._merge_one(data[start:end].tobytes())
                continue
            positions = expand_ranges(offsets[span_indices], sizes[span_indices])
            is_filled = (
                np.arange(_PADDED_WIDTHS[bucket] + 1) < sizes[span_indices, None]
            )
            rows = np.full(is_filled.shape, NO_TOKEN_START, np.int32)
            rows[is_filled] = token_at[positions]
            token_at[positions] = self._merge_rows(rows)[is_filled]
        return token_at

    def _merge_rows(self, rows: np.ndarray) -> np.ndarray:
        """Apply one merge per row at each step. Rows end in padding, which is never merged."""
        token_ids, width = rows.ravel(), rows.shape[1]
        next_index = np.arange(len(token_ids)) + 1
        prev_index = np.arange(len(token_ids)) - 1
        ranks = self._rank_of(token_ids, np.roll(token_ids, -1))
        active_rows = np.arange(len(rows))
        while len(active_rows):
            left = active_rows * width + ranks.reshape(rows.shape)[active_rows].argmin(
                1
            )
            can_merge = ranks[left] != _NO_MERGE
            active_rows = active_rows[can_merge]
            left = left[can_merge]
            right = next_index[left]
            before = prev_index[left]
            after = next_index[right]
            token_ids[left], token_ids[right], ranks[right] = (
                ranks[left],
                NO_TOKEN_START,
                _NO_MERGE,
            )
            next_index[left], prev_index[after] = after, left
            ranks[before] = self._rank_of(token_ids[before], token_ids[left])
            ranks[left] = self._rank_of(token_ids[left], token_ids[after])
        return rows

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pair_ranks[
            self._pairs.get_indexer(left.astype(np.int64) << 32 | right)
        ]

    def _merge_one(self, span: bytes) -> list[int]:
        """Encode a single span using a heap of candidate pairs, which scales to long spans."""
        # ends[i]: end of the token starting at byte i, or 0. starts[i]: start of the one ending at i.
        ends = list(range(1, len(span) + 1))
        starts = list(range(-1, len(span)))
        heap = []

        def push_pair(middle: int) -> None:
            if 0 < middle < len(span):
                start, end = starts[middle], ends[middle]
                if (rank := self._ranks.get(span[start:end])) is not None:
                    heapq.heappush(heap, (rank, start, middle, end))

        for middle in range(len(span)):
            push_pair(middle)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if ends[start] == middle and ends[middle] == end:
                ends[start], ends[middle], starts[end] = end, 0, start
                push_pair(start)
                push_pair(end)
        return [
            self._ranks[span[start:end]] if end else NO_TOKEN_START
            for start, end in enumerate(ends)
        ]
