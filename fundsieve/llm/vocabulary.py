"""Load pretrained tokenizer files."""

import base64
import json
import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import tiktoken
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from fundsieve.sources.files import Location

# Pre-tokenization regex: byte-level BPE tokenizers encode each match separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

TextEncoder = Callable[[str], np.ndarray]


def tokenizer_path(file_name: str, directory: str | None = None) -> str:
    """Return the path of a file in the tokenizer directory (default: ``$TOKENIZER_DIR``)."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {file_name}.")
    return f"{directory}/{file_name}"


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Read a BPE rank file, where each line has a base64-encoded token and its rank."""
    fields = (
        line.split()
        for line in _read_text_file(spark, path).splitlines()
        if line.strip()
    )
    return {base64.b64decode(token): int(rank) for token, rank in fields}


def encoder_factory(spark: SparkSession, path: str) -> Callable[[], TextEncoder]:
    """Broadcast a ``tokenizers`` JSON file and return a factory that builds an encoder in a task.

    The encoder adds no special tokens and treats any that appear in the input as ordinary text. A
    plain byte-level BPE runs on tiktoken, which produces the same ids several times faster.
    """
    tokenizer_json = _read_text_file(spark, path)
    broadcast = spark.sparkContext.broadcast(
        (tokenizer_json, _extract_bpe_ranks(json.loads(tokenizer_json)))
    )

    def create_encoder() -> TextEncoder:
        tokenizer_json, ranks = broadcast.value
        if not ranks:
            return _build_fallback_encoder(tokenizer_json)
        encoding = tiktoken.Encoding(
            "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

        def encode(text: str) -> np.ndarray:
            try:
                return encoding.encode_to_numpy(text, disallowed_special=())
            except ValueError:
                # tiktoken's regex engine fails on a million consecutive whitespace characters.
                return _build_fallback_encoder(tokenizer_json)(text)

        return encode

    return create_encoder


def _read_text_file(spark: SparkSession, path: str) -> str:
    """Read a file local to the driver, or from any file system if the path has a URI scheme."""
    return (
        Location(spark, path).read_text()
        if "://" in path
        else Path(path).read_text("utf-8")
    )


def _build_fallback_encoder(tokenizer_json: str) -> TextEncoder:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: np.array(
        tokenizer.encode(text, add_special_tokens=False).ids, np.uint32
    )


def _extract_bpe_ranks(config: dict) -> dict[bytes, int] | None:
    """Return the token ranks of a plain byte-level BPE with ids in merge order, otherwise None."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    is_plain_bpe = (
        model.get("type") == "BPE"
        and not any(model.get(option) for option in unsupported_options)
        and config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and all(token["special"] for token in config["added_tokens"])
    )
    if not is_plain_bpe:
        return None
    vocab = model["vocab"]
    symbol_to_byte = _build_symbol_to_byte_map()
    merged = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    if (
        merged != sorted(set(merged), key=vocab.get)
        or not symbol_to_byte.keys() <= vocab.keys()
    ):
        return None
    return {
        bytes(map(symbol_to_byte.get, token)): vocab[token]
        for token in (*symbol_to_byte, *merged)
    }


def _build_symbol_to_byte_map() -> dict[str, int]:
    """Map BPE symbols to bytes: printable bytes represent themselves, the rest start at U+0100."""
    printable = {chr(byte): byte for byte in range(33, 256) if chr(byte).isprintable()}
    non_printable = (byte for byte in range(256) if chr(byte) not in printable)
    return printable | {
        chr(256 + offset): byte for offset, byte in enumerate(non_printable)
    }
