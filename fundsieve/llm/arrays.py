"""NumPy helpers for vectorized processing of characters, words and spans across many texts."""

import numpy as np
import regex

_N_CODE_POINTS = 0x110000


def to_code_points(text: str) -> np.ndarray:
    """Convert text to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def build_char_class_table(character_class: str) -> np.ndarray:
    """Build a boolean lookup table of the code points that match a regex character class."""
    all_chars = (
        np.arange(_N_CODE_POINTS, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    table = np.zeros(_N_CODE_POINTS, bool)
    for match in regex.finditer(f"{character_class}+", all_chars):
        table[match.start() : match.end()] = True
    return table


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total size."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=offsets[1:])
    return offsets


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Expand each range ``[start, start + size)`` into its indices and concatenate them."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def repeat_range_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the range index for each element of the ``expand_ranges`` output."""
    return np.repeat(np.arange(len(sizes)), sizes)
