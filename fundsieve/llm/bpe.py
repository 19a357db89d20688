"""Divide-and-conquer byte-level BPE: encode each half separately, then merge at the boundary.

A token sequence is the encoding of its bytes if and only if every adjacent pair is the encoding of
its own bytes (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). To merge two
encodings, it is therefore enough to re-encode a window around the boundary, widening it until its
first and last tokens are unchanged. Every pair outside the window or across its edges stays valid.

Encoding time is thus near linear in the length of a piece (a pre-tokenizer match), even a very long
one. Each task takes a few megabytes of text at a time and tree-reduces all of its distinct pieces
together, level by level. No shuffle is required.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from fundsieve.functions.names import as_column
from fundsieve.llm.arrays import sizes_to_offsets, expand_ranges
from fundsieve.llm.bpe_leaves import (
    NO_TOKEN_START,
    PairMerger,
    PreTokenizer,
    to_binary_array,
    deduplicate_spans,
)
from fundsieve.llm.texts import BATCH_BYTES, map_text_slices
from fundsieve.llm.vocabulary import read_ranks

LEAF_BYTES = 8
LEAF_TOKENS = 512


class BytePairEncoding:
    """BPE column functions backed by a rank file vocabulary, which is broadcast once.

    Each match of ``vocabulary.SPLIT_PATTERN`` is encoded separately and there are no special
    tokens, so token ids match tiktoken's ``encode_ordinary``. Ties are broken by merging the
    leftmost pair first. Texts are encoded in full, independently of other rows and columns.
    """

    def __init__(self, spark: SparkSession, rank_file: str):
        ranks = spark.sparkContext.broadcast(read_ranks(spark, rank_file))
        self._open_coder = lambda: TreeCodec(ranks.value)

    def encode(self, text: Column | str) -> Column:
        """Encode text to token ids. Null or empty text yields an empty array."""
        return self._map(text, TreeCodec.encode, "array<int>")

    def decode(self, token_ids: Column | str) -> Column:
        """Decode token ids to bytes. Null yields empty bytes; an unknown id fails the job."""
        create_codec = self._open_coder

        def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codec = create_codec()
            for batch in batches:
                yield pa.array(
                    [codec.decode(row.values.to_numpy()) for row in batch], pa.binary()
                )

        non_null_ids = F.coalesce(as_column(token_ids), F.array()).cast("array<int>")
        return F.arrow_udf(decode_ids, "binary")(non_null_ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode text in one pass, returning a struct of ``ids`` and ``decoded`` bytes."""

        def encode_and_decode(
            codec: TreeCodec, texts: list[str]
        ) -> list[tuple[np.ndarray, bytes]]:
            return [
                (token_ids, codec.decode(token_ids))
                for token_ids in codec.encode(texts)
            ]

        return self._map(text, encode_and_decode, "ids array<int>, decoded binary")

    def _map(self, text: Column | str, batch_fn: Callable, result_type: str) -> Column:
        def init_task() -> Callable[[list[str]], list]:
            return partial(batch_fn, self._open_coder())

        return map_text_slices(text, init_task, result_type, BATCH_BYTES)


class TreeCodec:
    """Task-local BPE encoder and decoder."""

    def __init__(self, ranks: dict[bytes, int], leaf_bytes: int = LEAF_BYTES):
        self._splitter = PreTokenizer()
        self._merger = PairMerger(ranks)
        self._leaf_bytes = leaf_bytes
        self._spellings = np.full(max(ranks.values()) + 1, None)
        self._spellings[list(ranks.values())] = np.array(list(ranks), object)
        self._tokens = pa.array(self._spellings, pa.large_binary())

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Return the token ids of each text."""
        if not any(texts):
            return [np.empty(0, np.int32)] * len(texts)
        pieces, piece_offsets = self._splitter.split(texts)
        data, offsets, piece_indices = deduplicate_spans(pieces)
        token_at = np.full(len(data), NO_TOKEN_START, np.int32)
        # A piece found in the vocabulary is emitted as one token, even if merging would differ.
        vocab_ids = (
            pc.index_in(to_binary_array(data, offsets), self._tokens)
            .fill_null(NO_TOKEN_START)
            .to_numpy()
        )
        token_at[offsets[:-1]] = vocab_ids
        unmatched = np.flatnonzero(vocab_ids == NO_TOKEN_START)
        self._encode_halves(data, offsets[unmatched], offsets[unmatched + 1], token_at)

        token_starts = np.flatnonzero(token_at != NO_TOKEN_START)
        first_tokens = np.searchsorted(token_starts, offsets)
        n_tokens = np.diff(first_tokens)[piece_indices]
        token_ids = token_at[token_starts][
            expand_ranges(first_tokens[piece_indices], n_tokens)
        ]
        return np.split(token_ids, sizes_to_offsets(n_tokens)[piece_offsets[1:-1]])

    def decode(self, token_ids: np.ndarray) -> bytes:
        """Decode the token ids of a single text to bytes."""
        if len(token_ids) <= LEAF_TOKENS:
            return b"".join(self._spellings[token_ids.view(np.uint32)].tolist())
        middle = len(token_ids) // 2
        return self.decode(token_ids[:middle]) + self.decode(token_ids[middle:])

    def _encode_halves(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        token_at: np.ndarray,
    ) -> None:
        """Recursively encode the given spans of ``data``, updating ``token_at`` in place."""
        is_leaf = ends - starts <= self._leaf_bytes
        self._merger.mark(data, starts[is_leaf], ends[is_leaf], token_at)
        starts, ends = starts[~is_leaf], ends[~is_leaf]
        if len(starts):
            bounds = np.column_stack([starts, (starts + ends) // 2, ends])
            self._encode_halves(
                data, bounds[:, :2].ravel(), bounds[:, 1:].ravel(), token_at
            )
            self._join(data, bounds, token_at)

    def _join(self, data: np.ndarray, bounds: np.ndarray, token_at: np.ndarray) -> None:
        """Merge the two encoded halves of each (start, middle, end) row of ``bounds`` in place."""
        original = token_at.copy()
        token_starts = np.flatnonzero(np.append(token_at, 0) != NO_TOKEN_START)
        start, middle, end = np.searchsorted(token_starts, bounds).T
        n_left = n_right = np.ones_like(middle)
        while len(middle):
            low = np.maximum(middle - n_left, start)
            high = np.minimum(middle + n_right, end)
            self._merger.mark(data, token_starts[low], token_starts[high], token_at)
            left_stable = (low == start) | (
                token_at[token_starts[low]] == original[token_starts[low]]
            )
            right_stable = (high == end) | (
                token_at[token_starts[high - 1]] == original[token_starts[high - 1]]
            )
            n_left = n_left * (2 - left_stable)
            n_right = n_right * (2 - right_stable)
            is_pending = ~(left_stable & right_stable)
            start, middle, end, n_left, n_right = np.stack(
                [start, middle, end, n_left, n_right]
            )[:, is_pending]
