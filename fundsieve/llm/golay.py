"""Generate blocking keys for 64-bit fingerprints using the perfect (23, 12, 7) Golay code.

Every 23-bit word is within Hamming distance 3 of exactly one of 4,096 codewords. Decoding a word
and its 23 neighbours gives one or six codeword indices. Two words within distance 2 have a common
neighbour and therefore share an index (Berkovich and El-Qawasmeh, "Reversing the Error-Correction
Scheme for a Fault-Tolerant Indexing", 2000).

Each fingerprint is split into three segments. An error layout is one way to distribute the
differing bits of a close pair across them. Each layout has its own keys, built from the raw values
of error-free segments and the codeword indices of the others. At distance 2 this gives about 46
keys per fingerprint, and two unrelated fingerprints share a key with probability about 2**-37.
"""

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np

# (bit offset, width) of each segment. Segments are implicitly zero-padded to 23 bits.
SEGMENTS = ((0, 22), (22, 21), (43, 21))

# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
_GENERATOR_POLYNOMIAL = 0b110001110101
_WORD_BITS = 23
_CHECK_BITS = 11
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_UNUSED = -1


class GolayCode:
    """Table-based syndrome decoder. A codeword's index is its 12 most significant bits."""

    def __init__(self):
        error_positions = (
            bits for n in range(4) for bits in combinations(range(_WORD_BITS), n)
        )
        error_patterns = np.array(
            [sum(1 << bit for bit in bits) for bits in error_positions]
        )
        self._check_bits = _compute_syndromes(
            np.arange(1 << _WORD_BITS - _CHECK_BITS) << _CHECK_BITS
        )
        self._errors = error_patterns[np.argsort(self._syndromes(error_patterns))]

        # By linearity, words with the same syndrome have nearby codewords at the same XOR offsets.
        neighbour_indices = self.decode(
            self._errors[:, None] ^ (1 << np.arange(_WORD_BITS))
        )
        self._nearby = np.full((len(error_patterns), 6), _UNUSED)
        for row, indices in zip(self._nearby, neighbour_indices.tolist()):
            distinct_indices = sorted(set(indices))
            row[: len(distinct_indices)] = distinct_indices

    def decode(self, words: np.ndarray) -> np.ndarray:
        """Return the index of each word's nearest codeword."""
        return (words ^ self._errors[self._syndromes(words)]) >> _CHECK_BITS

    def nearby(self, words: np.ndarray) -> np.ndarray:
        """Return six codeword indices per word: its own, then its neighbours', padded with -1."""
        offsets = self._nearby[self._syndromes(words)]
        return np.where(
            offsets == _UNUSED, _UNUSED, offsets ^ self.decode(words)[:, None]
        )

    def _syndromes(self, words: np.ndarray) -> np.ndarray:
        return self._check_bits[words >> _CHECK_BITS] ^ (words & (1 << _CHECK_BITS) - 1)


def generate_blocking_keys(
    code: GolayCode, fingerprints: np.ndarray, max_distance: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (mask of segments allowed to differ, fingerprints, keys) for each error layout.

    Two fingerprints that differ in 1 to ``max_distance`` bits share a key in a layout whose mask
    covers exactly the segments in which they differ.
    """
    segments = [fingerprints >> shift & (1 << width) - 1 for shift, width in SEGMENTS]
    for layout in product(range(max_distance + 1), repeat=len(SEGMENTS)):
        if sum(layout) != max_distance:
            continue
        source_indices = np.arange(len(fingerprints))
        keys = np.full(len(source_indices), int.from_bytes(bytes(layout)), np.uint64)
        for segment, n_errors in zip(segments, layout):
            segment_keys = _compute_segment_keys(code, segment, n_errors)[
                source_indices
            ]
            rows, cols = np.nonzero(segment_keys != _UNUSED)
            source_indices = source_indices[rows]
            keys = keys[rows] * _HASH_MULTIPLIER + segment_keys[rows, cols].astype(
                np.uint64
            )
        mask = sum(
            1 << segment_index
            for segment_index, n_errors in enumerate(layout)
            if n_errors
        )
        yield mask, fingerprints[source_indices], keys.view(np.int64)


def _compute_segment_keys(
    code: GolayCode, segments: np.ndarray, n_errors: int
) -> np.ndarray:
    """Compute keys such that any two segments within ``n_errors`` bits share at least one."""
    if n_errors == 0:
        return segments[:, None]
    if n_errors > 2:
        return np.zeros((len(segments), 1), np.int64)
    indices = code.nearby(segments)
    if n_errors == 1:
        # Words one bit apart have opposite parity, so only the odd one needs its neighbours' indices.
        indices[np.bitwise_count(segments) % 2 == 0, 1:] = _UNUSED
    return indices


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Reduce each word, as a polynomial over GF(2), modulo the generator polynomial."""
    for bit in reversed(range(_CHECK_BITS, _WORD_BITS)):
        words = words ^ (words >> bit & 1) * (
            _GENERATOR_POLYNOMIAL << bit - _CHECK_BITS
        )
    return words
