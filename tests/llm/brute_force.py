"""Brute-force reference implementations for verifying operator results."""

import base64
import hashlib
import re
import struct
import zlib
from collections import defaultdict
from functools import cache
from itertools import accumulate, combinations
from pathlib import Path

import tiktoken
import xxhash
from tokenizers import Tokenizer

from fundsieve.llm.reports import MULTILINGUAL_RANKS, PACKING_TOKENIZER
from fundsieve.llm.vocabulary import SPLIT_PATTERN, tokenizer_path

_SECRET_KEY_PATTERN = "(?ai)(password|passwd|secret|token|api_?key)"
_SECRET_RULES = {
    "assign": (
        _SECRET_KEY_PATTERN + r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def fingerprint(text: str) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text)
    )
    shingles = [words[n : n + 3] for n in range(max(len(words) - 2, bool(words)))]
    bits = "".join(
        f"{xxhash.xxh64_intdigest(' '.join(s).encode(), 42):064b}" for s in shingles
    )
    return int(
        "".join(
            str(int(2 * bits[n::64].count("1") > len(shingles))) for n in range(64)
        ),
        2,
    )


def close_pairs(values: set[int], max_distance: int) -> set[tuple[int, int]]:
    pairs = combinations(sorted(values), 2)
    return {(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance}


def find_connected_components(values: set[int]) -> dict[int, frozenset[int]]:
    components = {value: frozenset([value]) for value in values}
    for a, b in close_pairs(values, 2):
        components |= dict.fromkeys(
            components[a] | components[b], components[a] | components[b]
        )
    return components


def find_secrets_reference(text: str) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in _SECRET_RULES.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@cache
def multilingual_ranks() -> dict[bytes, int]:
    lines = Path(tokenizer_path(MULTILINGUAL_RANKS)).read_text().splitlines()
    return {base64.b64decode(token): int(rank) for token, rank in map(str.split, lines)}


def build_tiktoken_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "t", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@cache
def packing_tokenizer() -> Tokenizer:
    tokenizer = Tokenizer.from_file(tokenizer_path(PACKING_TOKENIZER))
    tokenizer.encode_special_tokens = True
    return tokenizer


def split_into_chunks(doc_id: int | None, text: str) -> list[tuple]:
    """Return the document ID, chunk index, start offset, length and checksum of each chunk."""
    token_ids = [*packing_tokenizer().encode(text, add_special_tokens=False).ids, 2]
    ends = sorted(range(len(token_ids), 0, -1024))
    token_bytes = struct.pack(f"<{len(token_ids)}I", *token_ids)
    return [
        (doc_id, n, start, end - start, zlib.crc32(token_bytes[4 * start : 4 * end]))
        for n, (start, end) in enumerate(zip([0, *ends], ends))
    ]


def best_fit_remaining_capacities(lengths: list[int], capacity: int) -> list[int]:
    remaining = []
    for length in sorted(lengths, reverse=True):
        if candidates := [space for space in remaining if space >= length]:
            remaining[remaining.index(min(candidates))] -= length
        else:
            remaining.append(capacity - length)
    return sorted(remaining)


def validate_and_count_sequences(rows: list, capacity: int) -> int:
    """Assert that each sequence is contiguous and within capacity; return the sequence count."""
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for chunks in sequences.values():
        offsets, lengths = zip(*sorted(chunks))
        assert (
            list(offsets) == [0, *accumulate(lengths[:-1])] and sum(lengths) <= capacity
        )
    return len(sequences)


def validate_and_count_shard_rows(rows: list, n_shards: int) -> list[int]:
    """Assert that slots are contiguous and shard sizes differ by at most one; return the sizes."""
    slots = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(n_shards)
    ]
    sizes = list(map(len, slots))
    assert slots == [list(range(size)) for size in sizes]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    return sizes
