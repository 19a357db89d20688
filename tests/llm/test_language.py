"""Test word-to-n-gram backoff language identification against a reference implementation."""

import math
import re
import time
from collections import Counter, defaultdict

import pytest

from fundsieve.llm.language import (
    _count_words_and_ngrams,
    drop_unidentified,
    train_language_model,
)
from fundsieve.sources.tables import create_literal_df
from tests.compare import assert_rows_equal
from tests.llm.corpus import GERMAN_SYLLABLES, documents, generate_text

TRAINING_TEXTS = {
    "de": generate_text(200, 1, GERMAN_SYLLABLES),
    "en": generate_text(300, 2),
}
SCHEMA = "lang string, text string"


def features(word: str, width: int) -> list[str]:
    """Return the character n-grams of the space-padded word, or all of it if ``width`` is 0."""
    padded, size = f" {word} ", width or len(word) + 2
    ngrams = (padded[start : start + size] for start in range(len(padded) - size + 1))
    return [ngram for ngram in ngrams if ngram != " "]


def identify_language_reference(text: str) -> tuple[str, float]:
    frequencies = defaultdict(dict)
    for language, sample in TRAINING_TEXTS.items():
        for width in range(6):
            counts = Counter(
                ngram for word in sample.split() for ngram in features(word, width)
            )
            for ngram, count in counts.items():
                frequencies[width, ngram][language] = count / counts.total()
    unseen_freq = min(min(freqs.values()) for freqs in frequencies.values()) / 10

    scores = dict.fromkeys(TRAINING_TEXTS, 0.0)
    words = re.findall(r"[^\W\d_]+", text.lower())
    n_known_letters = 0
    for word, word_count in Counter(words).items():
        for width in (0, 5, 4, 3, 2, 1):
            matches = list(
                filter(
                    None, (frequencies[width, ngram] for ngram in features(word, width))
                )
            )
            for language in scores:
                log_probs = [
                    math.log(freqs.get(language, unseen_freq)) for freqs in matches
                ]
                scores[language] += word_count * sum(log_probs) / max(len(log_probs), 1)
            if matches:
                n_known_letters += word_count * len(word)
                break
    best = max(scores, key=scores.get)
    odds = (
        math.exp((score - scores[best]) / len(words) ** 0.5)
        for score in scores.values()
    )
    return best, n_known_letters / sum(map(len, words)) / sum(odds)


@pytest.fixture(scope="module")
def model(spark):
    rows = [*TRAINING_TEXTS.items(), (None, "unlabelled words"), ("en", None)]
    return train_language_model(create_literal_df(spark, rows, SCHEMA))


def test_scores_match_reference_backoff(spark, model):
    mixed_language_text = (
        f"{generate_text(30, 3, GERMAN_SYLLABLES)} " * 1500
        + f"{generate_text(40, 4)} " * 3000
    )
    texts = [
        "The",
        "keit" * 5,
        "zzäzz",
        "of, und 7 x",
        "漢字",
        "the 漢字",
        generate_text(9, 5),
    ]
    texts.append(mixed_language_text)
    predictions_df = (
        documents(spark, texts)
        .coalesce(1)
        .select("doc_id", model.identify("text").alias("is"))
    )
    expected = [
        (doc_id, *identify_language_reference(text))
        for doc_id, text in enumerate(texts)
    ]
    assert_rows_equal(predictions_df.select("doc_id", "is.*"), expected)


def test_drops_texts_without_letters_or_in_unseen_script(spark, model):
    docs = documents(spark, [generate_text(20, 6), None, "", "12 + 3", "漢字"])
    assert_rows_equal(drop_unidentified(docs, model).select("doc_id"), [(0,)])


@pytest.mark.parametrize("labels", [["en"], ["de", "en"]])
def test_drops_texts_mostly_in_unseen_script(spark, labels):
    model = train_language_model(
        create_literal_df(
            spark, [(lang, TRAINING_TEXTS[lang]) for lang in labels], SCHEMA
        )
    )
    texts = [
        f"{generate_text(30, 6)} слово",
        f"{'слово ' * 50}{generate_text(10, 6)}",
        "слово",
    ]
    assert_rows_equal(
        drop_unidentified(documents(spark, texts), model).select("doc_id"), [(0,)]
    )


def test_ngram_counting_is_linear_in_word_length(spark):
    letters = generate_text(60_000, 7, GERMAN_SYLLABLES).replace(" ", "𐐨")
    words = [letters[:length] for length in (*range(1, 140), len(letters))]
    words_df = create_literal_df(
        spark, [(f" {word} ",) for word in words], "word string"
    )
    start_time = time.monotonic()
    rows = _count_words_and_ngrams(
        words_df.selectExpr("word", "'de' AS lang", "1 AS count")
    ).collect()
    assert time.monotonic() - start_time < 60
    word_widths = [
        (word, width)
        for word in words
        for width in range(6)
        if width or len(word) <= 64
    ]
    expected = Counter(
        (width, ngram) for word, width in word_widths for ngram in features(word, width)
    )
    assert {(width, ngram): count for _, width, ngram, count in rows} == expected


def test_model_without_labels_drops_only_texts_without_letters(spark):
    docs = create_literal_df(spark, [(None, "word"), (None, "123")], SCHEMA)
    assert_rows_equal(
        drop_unidentified(docs, train_language_model(docs)), [(None, "word")]
    )
