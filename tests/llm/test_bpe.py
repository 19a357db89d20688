"""Tests that tree-reduction BPE matches tiktoken's token IDs for any text and vocabulary."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fundsieve.llm.bpe import BytePairEncoding, TreeCodec
from fundsieve.llm.reports import MULTILINGUAL_RANKS
from fundsieve.llm.vocabulary import tokenizer_path
from tests.llm.brute_force import build_tiktoken_encoding, multilingual_ranks
from tests.llm.corpus import documents

TEXT_FRAGMENTS = [
    *" \n\t\xa0\x1c\u3000'.sdtx1é漢😀\u0301²",
    "re",
    "ll",
    "  ",
    "the",
    "aaaa",
]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1
)


@pytest.fixture(scope="module", params=[1, 8])
def coder(request):
    return TreeCodec(multilingual_ranks(), leaf_bytes=request.param)


@pytest.fixture(scope="module")
def library():
    return build_tiktoken_encoding(multilingual_ranks())


def assert_same_token_ids(codec, reference_encoding, texts):
    for text, token_ids in zip(texts, codec.encode(texts), strict=True):
        assert token_ids.tolist() == reference_encoding.encode_ordinary(text)
        assert codec.decode(token_ids) == text.encode()


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_matches_tiktoken_on_arbitrary_texts(coder, library, texts):
    assert_same_token_ids(coder, library, texts)


def test_matches_tiktoken_on_long_pieces_with_cascading_boundary_merges(coder, library):
    letters = "".join(random.Random(0).choices("etaoinshr", k=100_000))
    assert_same_token_ids(
        coder, library, ["a" * 10_001, "ab" * 5001, " " * 7777, "漢" * 3001, letters]
    )


@pytest.mark.parametrize("seed", range(3))
def test_matches_tiktoken_when_ranks_are_not_in_merge_order(seed):
    rng = random.Random(seed)

    def random_word(max_length: int) -> str:
        return "".join(rng.choices("abc", k=rng.randint(2, max_length)))

    tokens = [
        *(bytes([byte]) for byte in range(256)),
        *(random_word(6).encode() for _ in range(150)),
    ]
    ranks = {token: rank for rank, token in enumerate(dict.fromkeys(tokens))}
    texts = [random_word(max_length) for max_length in (6, 20, 200) for _ in range(200)]
    assert_same_token_ids(
        TreeCodec(ranks, leaf_bytes=2 + 3 * seed), build_tiktoken_encoding(ranks), texts
    )


def test_encode_and_decode_round_trip_as_separate_columns(spark, library):
    texts = ["Grüße, 世界!", "", None]
    encoding = BytePairEncoding(spark, tokenizer_path(MULTILINGUAL_RANKS))
    encoded_df = (
        documents(spark, texts).coalesce(1).select(encoding.encode("text").alias("ids"))
    )
    rows = encoded_df.select("ids", encoding.decode("ids")).collect()
    assert rows == [
        (library.encode_ordinary(t or ""), (t or "").encode()) for t in texts
    ]
