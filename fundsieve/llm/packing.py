"""Pack documents into training sequences using hierarchical best-fit bin packing.

See Ding et al., "Fewer Truncations Improve Language Modeling" (2024). Each task tokenizes its
partition and packs it locally with best-fit decreasing. Nearly full bins are final, so most tokens
are never shuffled. Underfull bins go through a merge tree: each node repacks its children's bins
as items and passes only those that remain underfull to its parent.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fundsieve.functions.names import quoted_col
from fundsieve.llm.arrays import sizes_to_offsets, repeat_range_ids
from fundsieve.llm.texts import limit_arrow_batch_size, iter_text_slices, utf8
from fundsieve.llm.vocabulary import TextEncoder, encoder_factory
from fundsieve.scratch import materialize_with_metrics

_PIECE_SCHEMA = "piece int, start bigint, length bigint, ids binary, piece_key bigint"
_PLACEMENT_SCHEMA = (
    "sequence_id bigint, offset bigint, is_underfull boolean, node bigint"
)
_TOKEN_ID_DTYPE = np.dtype("<u4")


@dataclass(frozen=True)
class PackingConfig:
    """Output sequence settings and per-task size limits for packing."""

    capacity: int
    end_id: int
    nearly_full: float = 0.995
    fan_in: int = 8
    tokens_per_leaf: int = 8_000_000
    pieces_per_merge: int = 1_000_000


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    config: PackingConfig,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece with its sequence placement.

    The output has the id column, ``piece``, ``start``, ``length``, ``ids`` (little-endian uint32),
    ``sequence_id`` and ``offset``. ``end_id`` is appended to every document, so null or empty text
    yields one token. Only documents longer than ``capacity`` are split: the first piece holds the
    remainder and the rest are full. Document ids are passed through, so null and duplicate ids are
    packed normally. Pieces of equal length are placed in row order. Other columns are ignored, and
    empty input yields no rows.
    """
    limit_arrow_batch_size(docs.sparkSession)
    create_encoder = encoder_factory(docs.sparkSession, tokenizer_file)
    texts = docs.select(
        quoted_col(id_column).alias("id"), utf8(text_column).alias("text")
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        pieces = _tokenize_and_split(
            batches, create_encoder(), config, first_key=partition_id << 36
        )
        for i, leaf in enumerate(_group_leaf_batches(pieces, config.tokens_per_leaf)):
            bins = best_fit_decreasing(leaf["length"].to_numpy(), config.capacity)
            yield from _with_placement(
                leaf, bins, config, node=partition_id + i
            ).to_batches()

    schema = StructType(
        [
            texts.schema["id"],
            *StructType.fromDDL(f"{_PIECE_SCHEMA}, {_PLACEMENT_SCHEMA}"),
        ]
    )
    pieces, n_nodes, n_underfull = _materialize_level(
        texts.mapInArrow(pack_partition, schema)
    )
    if n_underfull and n_nodes > 1:
        underfull_df = pieces.where("is_underfull")
        placements_df = _merge_underfull_bins(
            underfull_df, n_nodes, n_underfull, config
        )
        repacked_df = underfull_df.drop("sequence_id", "offset").join(
            placements_df, "piece_key"
        )
        pieces = pieces.where("NOT is_underfull").unionByName(repacked_df)
    return pieces.select(
        F.col("id").alias(id_column),
        "piece",
        "start",
        "length",
        "ids",
        "sequence_id",
        "offset",
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids`` and piece start ``offsets``."""
    return pieces.groupBy("sequence_id").agg(
        F.expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
        F.sort_array(F.collect_list("offset")).alias("offsets"),
    )


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's bin index, placing items longest first into the tightest-fitting bin."""
    order = np.argsort(-lengths, kind="stable")
    bins_by_free_space = [[] for _ in range(capacity + 1)]
    # Bit r of the mask is set while some bin has exactly r units of free space.
    free_space_mask = n_bins = 0
    bins = np.empty(len(lengths), np.int64)
    for item, length in zip(order, lengths[order].tolist()):
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space = capacity
            bin_id = n_bins
            n_bins = n_bins + 1
        bins_by_free_space[free_space - length].append(bin_id)
        free_space_mask |= 1 << free_space - length
        bins[item] = bin_id
    return bins


def _materialize_level(placed_df: DataFrame) -> tuple[DataFrame, int, int]:
    """Materialize a tree level and return it with its counts of nodes and underfull-bin pieces."""
    metric_exprs = {"last_node": F.max("node"), "n_open": F.count_if("is_underfull")}
    level_df, metrics = materialize_with_metrics(placed_df, **metric_exprs)
    return level_df, (metrics["last_node"] or 0) + 1, metrics["n_open"]


def _merge_underfull_bins(
    underfull_df: DataFrame, n_nodes: int, n_underfull: int, config: PackingConfig
) -> DataFrame:
    """Merge underfull bins level by level and return the final placements of their pieces.

    Merging continues only while the average piece count per node stays within ``pieces_per_merge``.
    Bins that are still underfull at the top level are emitted as sequences unchanged.
    """

    def merge_group(group_key: tuple, items: pa.Table) -> pa.Table:
        items = items.sort_by("piece_key")
        bins = _repack(
            items["length"].to_numpy(), items["sequence_id"].to_numpy(), config
        )
        return _with_placement(
            items.select(["piece_key", "length"]), bins, config, group_key[0].as_py()
        )

    placement_columns = ["piece_key", "sequence_id", "offset"]
    finalized_df = underfull_df.select(*placement_columns).limit(0)
    while n_underfull:
        n_parents = max(
            ceil(n_nodes / config.fan_in), ceil(n_underfull / config.pieces_per_merge)
        )
        if n_parents >= n_nodes:
            break
        items = underfull_df.select(
            *placement_columns, "length", (F.col("node") % n_parents).alias("node")
        )
        schema = f"piece_key bigint, length bigint, {_PLACEMENT_SCHEMA}"
        level_df, n_nodes, n_underfull = _materialize_level(
            items.groupBy("node").applyInArrow(merge_group, schema)
        )
        finalized_df = finalized_df.union(
            level_df.where("NOT is_underfull").select(*placement_columns)
        )
        underfull_df = level_df.where("is_underfull")
    return finalized_df.union(underfull_df.select(*placement_columns))


def _repack(
    lengths: np.ndarray, old_bins: np.ndarray, config: PackingConfig
) -> np.ndarray:
    """Pack existing bins as single items, unless repacking individual pieces uses fewer bins."""
    bin_ids = np.unique(old_bins, return_inverse=True)[1]
    merged_bins = best_fit_decreasing(
        np.bincount(bin_ids, lengths).astype(np.int64), config.capacity
    )[bin_ids]
    return min(merged_bins, best_fit_decreasing(lengths, config.capacity), key=np.max)


def _with_placement(
    pieces: pa.Table, bins: np.ndarray, config: PackingConfig, node: int
) -> pa.Table:
    """Add the placement columns, using each sequence's first ``piece_key`` as its unique id."""
    lengths = pieces["length"].to_numpy()
    order = np.argsort(bins, kind="stable")
    bin_sizes = np.bincount(bins, lengths).astype(np.int64)
    offsets = np.empty_like(lengths)
    offsets[order] = (
        sizes_to_offsets(lengths[order])[:-1] - sizes_to_offsets(bin_sizes)[bins[order]]
    )
    first_pieces = np.unique(bins, return_index=True)[1]
    placement = {
        "sequence_id": pieces["piece_key"].to_numpy()[first_pieces][bins],
        "offset": offsets,
        "is_underfull": bin_sizes[bins] < config.nearly_full * config.capacity,
        "node": np.full(len(bins), node),
    }
    return pa.table(dict(zip(pieces.column_names, pieces.columns)) | placement)


def _tokenize_and_split(
    batches: Iterable[pa.RecordBatch],
    encode: TextEncoder,
    config: PackingConfig,
    first_key: int,
) -> Iterator[pa.RecordBatch]:
    """Tokenize documents and split them into pieces with sequential keys from ``first_key``."""
    end_token = np.array([config.end_id], _TOKEN_ID_DTYPE)
    for batch in batches:
        first_row = 0
        for texts in iter_text_slices(batch["text"]):
            encoded = [
                np.concatenate([encode(text), end_token], dtype=_TOKEN_ID_DTYPE)
                for text in texts
            ]
            sizes = np.array([len(ids) for ids in encoded])
            n_pieces = -(-sizes // config.capacity)
            rows = repeat_range_ids(n_pieces)
            piece_indices = np.arange(len(rows)) - sizes_to_offsets(n_pieces)[rows]
            ends = sizes[rows] - (n_pieces[rows] - 1 - piece_indices) * config.capacity
            lengths = np.minimum(ends, config.capacity)
            spans = zip(rows.tolist(), (ends - lengths).tolist(), ends.tolist())
            yield pa.record_batch(
                {
                    "id": batch["id"].take(first_row + rows),
                    "piece": piece_indices.astype(np.int32),
                    "start": ends - lengths,
                    "length": lengths,
                    "ids": [
                        encoded[row][start:stop].tobytes() for row, start, stop in spans
                    ],
                    "piece_key": first_key + np.arange(len(rows)),
                }
            )
            first_row = first_row + len(texts)
            first_key = first_key + len(rows)


def _group_leaf_batches(
    pieces: Iterable[pa.RecordBatch], tokens_per_leaf: int
) -> Iterator[pa.Table]:
    """Buffer batches into tables of at least ``tokens_per_leaf`` tokens, then flush the rest."""
    buffer, n_tokens = [], 0
    for batch in pieces:
        buffer.append(batch)
        n_tokens += batch["length"].to_numpy().sum()
        if n_tokens >= tokens_per_leaf:
            yield pa.Table.from_batches(buffer)
            buffer, n_tokens = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)
