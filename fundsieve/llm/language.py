"""Language identification that tries whole words first and backs off to character n-grams.

See Jauhiainen, Lindén and Jauhiainen, "HeLI, a Word-Based Backoff Method for Language
Identification" (2016). A word in the vocabulary is scored by its log frequency in each language.
An out-of-vocabulary word gets the mean score of its longest known n-grams, down to unigrams.
Spark counts the words and n-grams, and the most frequent are broadcast as the model.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundsieve.functions.names import quoted_col
from fundsieve.llm.arrays import (
    build_char_class_table,
    to_code_points,
    sizes_to_offsets,
    expand_ranges,
    repeat_range_ids,
)
from fundsieve.llm.rows import row_key
from fundsieve.llm.texts import map_text_slices, text_or_empty
from fundsieve.operators.joins import lookup_join
from fundsieve.scratch import materialize

UNDETERMINED = "und"
DOCS_PER_LANGUAGE = 2000
MAX_ENTRIES = 300_000
MAX_NGRAM_LENGTH = 5

_WORD_CHARACTER = r"[\p{L}\p{M}]"
_LETTER = r"\p{L}"
# Sentinel ``width`` that distinguishes whole words from n-grams.
_WHOLE_WORD = 0
# Smoothing: an entry missing from a language gets the model's lowest frequency divided by this.
_UNSEEN_PENALTY = 10
# Longer words are represented only by their n-grams, which bounds the size of an entry.
_MAX_WORD_LENGTH = 64
_CHARS_PER_BATCH = 1 << 18
_HASH_BASE = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class LanguageModel:
    """A language identification model returned by ``train_language_model``."""

    languages: Sequence[str]
    entries: Broadcast

    def identify(self, text: Column | str) -> Column:
        """Return a struct with the text's most likely ``lang`` and a ``score`` from 0 to 1.

        The score is the language's softmax probability times the fraction of letters in words
        that match any model entry. Text in an unknown script therefore scores low even if it
        quotes some known words. Ties are broken by language name. Returns ``und`` and 0 if the
        text is null or has no letters, or if the model has no languages. Text is never truncated,
        and the result does not depend on other rows or columns.
        """
        return map_text_slices(
            text, lambda: _LanguageScorer(self).identify, "lang string, score double"
        )


def train_language_model(
    docs: DataFrame,
    text_column: str = "text",
    label_column: str = "lang",
    docs_per_language: int = DOCS_PER_LANGUAGE,
    max_entries: int = MAX_ENTRIES,
) -> LanguageModel:
    """Train a language identification model on the rows with a non-null label.

    Each language is fitted on a hash sample of about ``docs_per_language`` full documents, or on
    all of them if it has fewer. The model keeps the top ``max_entries`` entries by relative
    frequency, which bounds the data collected to the driver and broadcast.
    """
    labelled_df = docs.select(
        quoted_col(label_column).cast("string").alias("lang"),
        text_or_empty(text_column).alias("text"),
        row_key(docs)["high"].alias("lot"),
    ).where(F.col("lang").isNotNull())
    doc_counts = materialize(
        labelled_df.groupBy("lang").agg(F.count("*").alias("n_docs"))
    )
    is_sampled = F.pmod("lot", "n_docs") < docs_per_language
    word = F.explode(
        F.regexp_extract_all(F.lower("text"), F.lit(f"{_WORD_CHARACTER}+"), 0)
    )
    word_counts = (
        lookup_join(labelled_df, doc_counts, ["lang"])
        .where(is_sampled)
        .select("lang", word.alias("word"))
        .groupBy("lang", F.concat(F.lit(" "), "word", F.lit(" ")).alias("word"))
        .count()
    )
    entry_counts = materialize(_count_words_and_ngrams(word_counts))
    totals = materialize(
        entry_counts.groupBy("lang", "width").agg(F.sum("count").alias("total"))
    )
    top_entries = (
        lookup_join(entry_counts, totals, ["lang", "width"])
        .select(
            "lang",
            "width",
            "entry",
            (F.col("count") / F.col("total")).alias("frequency"),
        )
        .orderBy(F.desc("frequency"), "width", "entry", "lang")
        .limit(max_entries)
        .toArrow()
    )
    languages, entries = _build_model_index(top_entries)
    return LanguageModel(languages, docs.sparkSession.sparkContext.broadcast(entries))


def drop_unidentified(
    docs: DataFrame,
    model: LanguageModel,
    text_column: str = "text",
    min_score: float = 0.5,
) -> DataFrame:
    """Keep the rows identified as one of the model's languages with a score above ``min_score``.

    A model with no languages cannot classify text, so it only drops rows that have no letters.
    """
    if not model.languages:
        return docs.where(text_or_empty(text_column).rlike(_LETTER))
    return docs.where(model.identify(text_column)["score"] > min_score)


def _count_words_and_ngrams(word_counts: DataFrame) -> DataFrame:
    """Expand counts of space-padded words into word and n-gram counts, keyed by ``entry``.

    Spark's substring cost grows with the start offset, so n-grams are extracted from short
    overlapping chunks to keep the running time linear in word length.
    """
    step = _MAX_WORD_LENGTH + 2
    chunk_pattern = f"(?=(.{{1,{step + MAX_NGRAM_LENGTH - 1}}})).{{1,{step}}}"
    chunk, width = F.col("stretch"), F.col("width")
    first_width = F.when(F.length("word") <= step, _WHOLE_WORD).otherwise(1)
    widths = F.sequence(
        "first_width", F.least(F.length(chunk), F.lit(MAX_NGRAM_LENGTH))
    )
    length = F.when(width == _WHOLE_WORD, F.length(chunk)).otherwise(width)
    starts = F.sequence(F.lit(1), F.least(F.length(chunk) - length + 1, F.lit(step)))
    return (
        word_counts.withColumn("first_width", first_width)
        .withColumn(
            "stretch", F.explode(F.regexp_extract_all("word", F.lit(chunk_pattern)))
        )
        .withColumn("width", F.explode(widths))
        .withColumn("start", F.explode(starts))
        .withColumn("entry", chunk.substr(F.col("start"), length))
        .where(F.col("entry") != " ")
        .groupBy("lang", "width", "entry")
        .agg(F.sum("count").alias("count"))
    )


def _build_model_index(table: pa.Table) -> tuple[list[str], dict[str, np.ndarray]]:
    """Return the sorted languages and each entry's hash key, language id and log frequency."""
    languages, lang_ids = np.unique(table["lang"].to_numpy(), return_inverse=True)
    texts = table["entry"].to_pylist()
    frequencies = table["frequency"].to_numpy()
    offsets = sizes_to_offsets(list(map(len, texts)))
    codes = to_code_points("".join(texts))
    keys = _SpanHasher(len(codes)).over(codes)(
        offsets[:-1], offsets[1:], table["width"].to_numpy()
    )
    gains = np.log(frequencies * _UNSEEN_PENALTY / frequencies.min(initial=1.0))
    order = np.argsort(keys, kind="stable")
    return languages.tolist(), {
        "key": keys[order],
        "lang": lang_ids[order],
        "gain": gains[order],
    }


class _SpanHasher:
    """Compute 64-bit polynomial hashes of arbitrary text spans from one prefix-sum pass."""

    def __init__(self, max_length: int):
        bases = (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
        self._powers, self._inverses = (
            np.full(max_length, b, np.uint64).cumprod() for b in bases
        )

    def over(self, codes: np.ndarray) -> Callable[..., np.ndarray]:
        prefix_sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * self._powers[: len(codes)], out=prefix_sums[1:])

        def hash_spans(
            starts: np.ndarray, ends: np.ndarray, width: np.ndarray | int
        ) -> np.ndarray:
            hashes = (prefix_sums[ends] - prefix_sums[starts]) * self._inverses[starts]
            return hashes * np.uint64(_HASH_BASE) + np.asarray(width).astype(np.uint64)

        return hash_spans


@dataclass
class _ScoreAccumulator:
    """Per-text language scores and counts of words, letters and letters in unmatched words."""

    totals: np.ndarray
    n_words: np.ndarray
    n_letters: np.ndarray
    n_strange_letters: np.ndarray


class _LanguageScorer:
    """Executor-side scorer, vectorized over all words in a batch of texts."""

    def __init__(self, model: LanguageModel):
        self._languages = model.languages
        self._entries = model.entries.value
        keys, self._firsts, self._sizes = np.unique(
            self._entries["key"], return_index=True, return_counts=True
        )
        self._index = pd.Index(keys)
        self._span_keys = _SpanHasher(_CHARS_PER_BATCH + 2)
        self._has_letter = regex.compile(_LETTER).search
        self._is_word_char = build_char_class_table(_WORD_CHARACTER)

    def identify(self, texts: list[str]) -> list[tuple[str, float]]:
        if not self._languages:
            return [(UNDETERMINED, 0.0)] * len(texts)
        lowered = [text.lower() for text in texts]
        text_ends = np.cumsum([len(text) + 1 for text in lowered])
        totals = np.zeros((len(texts), len(self._languages)))
        acc = _ScoreAccumulator(totals, *np.zeros((3, len(texts))))
        for offset, block in _blocks(" ".join(lowered)):
            self._score_block(block, text_ends - offset, acc)

        # Words are not independent, so scale the totals by the square root of the word count.
        logits = totals / np.sqrt(np.maximum(acc.n_words, 1))[:, None]
        coverage = 1 - acc.n_strange_letters / np.maximum(acc.n_letters, 1)
        scores = coverage / np.exp(logits - logits.max(1, keepdims=True)).sum(1)
        return [
            (
                (self._languages[lang_id], score)
                if self._has_letter(text)
                else (UNDETERMINED, 0.0)
            )
            for text, lang_id, score in zip(
                texts, totals.argmax(1), scores.round(9).tolist()
            )
        ]

    def _score_block(
        self, block: str, text_ends: np.ndarray, acc: _ScoreAccumulator
    ) -> None:
        """Score the words in a block and accumulate the results per source text."""
        totals = acc.totals
        codes = to_code_points(f" {block} ")
        in_word = self._is_word_char[codes]
        hash_spans = self._span_keys.over(np.where(in_word, codes, np.uint32(ord(" "))))
        boundaries = np.flatnonzero(np.diff(in_word))
        starts, ends = boundaries[0::2], boundaries[1::2] + 2
        text_ids = np.searchsorted(text_ends, starts, side="right")
        acc.n_words += np.bincount(text_ids, minlength=len(totals))
        acc.n_letters += np.bincount(text_ids, ends - starts - 2, len(totals))

        for width in (_WHOLE_WORD, *range(MAX_NGRAM_LENGTH, 0, -1)):
            if width == _WHOLE_WORD:
                word_ids = np.arange(len(starts))
                keys = hash_spans(starts, ends, width)
            else:
                n_ngrams = np.maximum(ends - starts - width + 1, 0)
                word_ids = repeat_range_ids(n_ngrams)
                ngram_starts = expand_ranges(starts, n_ngrams)
                keys = hash_spans(ngram_starts, ngram_starts + width, width)
            key_ids = self._index.get_indexer(keys)
            word_ids = word_ids[key_ids >= 0]
            key_ids = key_ids[key_ids >= 0]
            n_matches = np.bincount(word_ids, minlength=len(starts))
            rows = expand_ranges(self._firsts[key_ids], self._sizes[key_ids])
            word_ids = np.repeat(word_ids, self._sizes[key_ids])
            flat_indices = (
                text_ids[word_ids] * totals.shape[1] + self._entries["lang"][rows]
            )
            np.add.at(
                totals.reshape(-1),
                flat_indices,
                self._entries["gain"][rows] / n_matches[word_ids],
            )
            starts, ends, text_ids = (
                values[n_matches == 0] for values in (starts, ends, text_ids)
            )
        acc.n_strange_letters += np.bincount(text_ids, ends - starts - 2, len(totals))


def _blocks(text: str) -> Iterator[tuple[int, str]]:
    """Yield ``(offset, block)`` pairs of bounded length, splitting at spaces where possible."""
    start = 0
    while start < len(text):
        end = start + _CHARS_PER_BATCH
        if end < len(text):
            end = text.rfind(" ", start, end) + 1 or end
        yield start, text[start:end]
        start = end
