"""Text quality filters, applied as a cascade that short-circuits on the first failed rule.

The rules follow Rae et al., "Scaling Language Models" (2021), appendix A, excluding the
English-only ones. Each rule's runtime and rejections are profiled on a sample. The cascade then
runs the rule that rejects the most remaining texts per second first. Reordering does not affect
which texts pass.
"""

import operator
import re
import time
from collections import Counter
from collections.abc import Callable, Sequence
from copy import copy
from dataclasses import dataclass
from functools import cached_property
from itertools import islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundsieve.functions.names import quoted_col
from fundsieve.llm.texts import map_text

SAMPLE_SIZE = 2000
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

_WINDOW_WORDS = 5
_SYMBOLS = "#*$%&|<>"
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_LETTER = re.compile(r"[^\W\d_]")


class TextStats:
    """Statistics for a single text, computed lazily and cached."""

    def __init__(self, text: str):
        self.text = text

    @cached_property
    def words(self) -> list[str]:
        return _WORD.findall(self.text)

    @cached_property
    def lines(self) -> list[str]:
        """Non-blank lines."""
        return list(filter(_WORD.search, self.text.split("\n")))

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        return sum(map(len, self.words))

    @cached_property
    def n_symbols(self) -> int:
        return sum(map(self.text.count, _SYMBOLS))

    @cached_property
    def n_dup_lines(self) -> int:
        """Number of lines that duplicate an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def dup_line_chars(self) -> int:
        return sum(map(len, self.lines)) - sum(map(len, set(self.lines)))

    @cached_property
    def n_repeat_words(self) -> int:
        """Number of words covered by a 5-gram that occurs more than once."""
        ngrams = list(
            zip(*(islice(self.words, offset, None) for offset in range(_WINDOW_WORDS)))
        )
        counts = Counter(ngrams)
        if len(counts) == len(ngrams):
            return 0
        n_covered = covered_until = 0
        for start, ngram in enumerate(ngrams):
            if counts[ngram] > 1:
                n_covered += start + _WINDOW_WORDS - max(start, covered_until)
                covered_until = start + _WINDOW_WORDS
        return n_covered

    @cached_property
    def n_echoed_words(self) -> int:
        """Number of words identical to the preceding word."""
        return sum(map(operator.eq, self.words, islice(self.words, 1, None)))

    @cached_property
    def n_letterless_words(self) -> int:
        return sum(
            not _LETTER.search(word) for word in self.words if not word.isalpha()
        )

    @cached_property
    def n_capital_words(self) -> int:
        return sum(map(str.isupper, self.words))

    @cached_property
    def top_word_count(self) -> int:
        return max(Counter(self.words).values(), default=0)

    @cached_property
    def n_teaser_lines(self) -> int:
        return sum(line.rstrip().endswith(("...", "…")) for line in self.lines)


@dataclass(frozen=True)
class QualityRule:
    """A named predicate that returns true if a text should be rejected."""

    name: str
    rejects: Callable[[TextStats], bool]


RULES = (
    QualityRule("too_short", lambda t: t.n_words < MIN_WORDS),
    QualityRule(
        "repeated_passages",
        lambda t: 100 * t.n_repeat_words > MAX_REPEAT_PERCENT * t.n_words,
    ),
    QualityRule("repeated_lines", lambda t: t.dup_line_chars > 0.2 * len(t.text)),
    QualityRule("stuttering", lambda t: t.n_echoed_words > 0.4 * t.n_words),
    QualityRule(
        "one_word_dominates",
        lambda t: t.top_word_count > max(0.3 * t.n_words, MIN_WORDS),
    ),
    QualityRule(
        "odd_word_length", lambda t: not 2 * t.n_words <= t.word_chars <= 15 * t.n_words
    ),
    QualityRule("symbols", lambda t: t.n_symbols > 0.1 * t.n_words),
    QualityRule("few_letters", lambda t: t.n_letterless_words > 0.45 * t.n_words),
    QualityRule("shouting", lambda t: t.n_capital_words > 0.5 * t.n_words),
    QualityRule("teasers", lambda t: t.n_teaser_lines > max(0.3 * len(t.lines), 1)),
    QualityRule(
        "broken_encoding", lambda t: t.text.count("\ufffd") > 0.01 * len(t.text)
    ),
)


@dataclass(frozen=True)
class Cascade:
    """Quality rules in evaluation order, and the ``TextStats`` metrics to report for each text."""

    rules: Sequence[QualityRule] = RULES
    reported: Sequence[str] = ()

    def judge(self, text: Column | str) -> Column:
        """Return a struct of the reported metrics and ``rejected_by`` (first failed rule, or null).

        A null or empty text has no words, so all its metrics are 0 and it fails as too short. Each
        text is evaluated in full and independently; duplicate rows and other columns have no effect.
        """

        def evaluate_text(text: str) -> tuple:
            stats = TextStats(text)
            rejected_by = next(
                (rule.name for rule in self.rules if rule.rejects(stats)), None
            )
            return *self._report(stats), rejected_by

        fields = [*(f"{name} bigint" for name in self.reported), "rejected_by string"]
        return map_text(text, evaluate_text, ", ".join(fields))

    def tuned(
        self, docs: DataFrame, text_column: str = "text", sample_size: int = SAMPLE_SIZE
    ) -> "Cascade":
        """Return a cascade reordered for speed by profiling about ``sample_size`` random rows."""
        fraction = min(1.0, sample_size / max(docs.count(), 1))
        sample = docs.select(quoted_col(text_column).alias("text")).sample(
            fraction, seed=0
        )
        profile = map_text(
            "text", self._try_all, "failed array<int>, seconds array<double>"
        )
        total_seconds = [
            F.sum(F.col("trial.seconds")[i]) for i in range(len(self.rules))
        ]
        # Safe to collect: at most one row per sampled text.
        results = (
            sample.select(profile.alias("trial"))
            .groupBy("trial.failed")
            .agg(
                F.count("*").alias("n_texts"), F.array(*total_seconds).alias("seconds")
            )
            .collect()
        )
        costs = [sum(row.seconds[i] for row in results) for i in range(len(self.rules))]
        order = order_rules_by_efficiency(
            costs, {frozenset(row.failed): row.n_texts for row in results}
        )
        return Cascade([self.rules[i] for i in order], self.reported)

    def _report(self, stats: TextStats) -> list[int]:
        return [getattr(stats, name) for name in self.reported]

    def _try_all(self, text: str) -> tuple[list[int], list[float]]:
        """Return the failed rule indices and each rule's CPU time, excluding reported metrics."""
        base_stats = TextStats(text)
        self._report(base_stats)
        failed, seconds = [], []
        for index, rule in enumerate(self.rules):
            stats = copy(base_stats)
            start_time = time.thread_time()
            if rule.rejects(stats):
                failed.append(index)
            seconds.append(time.thread_time() - start_time)
        return failed, seconds


def order_rules_by_efficiency(
    costs: Sequence[float], failure_counts: dict[frozenset[int], int]
) -> list[int]:
    """Greedily order rules by rejections per unit cost, ignoring texts an earlier rule rejects.

    ``failure_counts`` maps each set of rule indices to the number of texts that fail exactly those
    rules. Ties are broken in favour of the cheaper rule.
    """
    order, remaining = [], list(range(len(costs)))
    while remaining:
        rejections = Counter()
        for failed, n_texts in failure_counts.items():
            if failed.isdisjoint(order):
                rejections.update(dict.fromkeys(failed, n_texts))
        scores = {
            i: (rejections[i] / max(costs[i], 1e-9), -costs[i]) for i in remaining
        }
        order.append(max(scores, key=scores.get))
        remaining.remove(order[-1])
    return order


def drop_low_quality(
    docs: DataFrame, text_column: str = "text", rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Return the rows that pass every rule, evaluated independently, with all columns preserved."""
    result = Cascade(rules).tuned(docs, text_column).judge(text_column)
    return docs.where(result["rejected_by"].isNull())
