"""Test best-fit bin packing, the tree merge of underfilled bins, and tokenization."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fundsieve.llm.packing import (
    PackingConfig,
    assemble_sequences,
    best_fit_decreasing,
    pack_documents,
)
from fundsieve.llm.reports import PACKING_TOKENIZER
from fundsieve.llm.vocabulary import encoder_factory, tokenizer_path
from tests.llm.brute_force import (
    best_fit_remaining_capacities,
    packing_tokenizer,
    validate_and_count_sequences,
)


@pytest.fixture(scope="module")
def encode(spark):
    return encoder_factory(spark, tokenizer_path(PACKING_TOKENIZER))()


def pack_sample_documents(spark, n_tokens_expr: str, config: PackingConfig):
    """Pack 80 documents in 8 partitions, each ``n_tokens_expr`` tokens long including EOS."""
    text_expr = f"repeat(' a', int({n_tokens_expr}) - 1) AS text"
    docs = spark.range(0, 80, numPartitions=8).selectExpr("id AS doc_id", text_expr)
    return pack_documents(docs, tokenizer_path(PACKING_TOKENIZER), config)


@given(st.lists(st.integers(1, 20), min_size=1))
def test_best_fit_remaining_capacities_match_brute_force(lengths):
    bin_loads = np.bincount(best_fit_decreasing(np.array(lengths), 20), lengths)
    assert sorted(20 - bin_loads) == best_fit_remaining_capacities(lengths, 20)


@settings(deadline=None)
@given(st.text(" \n\t\xa0's.re1é漢😀<|>"))
def test_fast_encoder_matches_tokenizers_library(encode, text):
    text = f"{text}<|endoftext|>{text}"
    assert encode(text).tolist() == packing_tokenizer().encode(text).ids


def test_encodes_very_long_whitespace_run(encode):
    assert len(encode("\t" * 1_000_001 + "x")) == 1_000_002


def test_encoder_supports_other_tokenizer_types(spark):
    path = tokenizer_path("word_bpe_49k.json")
    text = "Some  Words, lowered"
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert encoder_factory(spark, path)()(text).tolist() == expected


def test_tree_merge_packs_complementary_pieces_across_partitions(spark):
    pieces_df = pack_sample_documents(
        spark, "if(id div 10 % 2 = 0, 6, 4)", PackingConfig(10, end_id=2, fan_in=2)
    )
    assert validate_and_count_sequences(pieces_df.collect(), 10) == 40
    [token_id] = packing_tokenizer().encode(" a").ids
    for _, ids, offsets in assemble_sequences(pieces_df).collect():
        documents = [
            part.tolist() for part in np.split(np.frombuffer(ids, "<u4"), offsets[1:])
        ]
        assert sorted(documents, key=len) == [
            [*[token_id] * 3, 2],
            [*[token_id] * 5, 2],
        ]


def test_keeps_unfillable_bins_without_merging_in_single_task(spark):
    rows = pack_sample_documents(
        spark, "6", PackingConfig(10, end_id=2, fan_in=2, pieces_per_merge=20)
    ).collect()
    assert validate_and_count_sequences(rows, 10) == len(rows) == 80
