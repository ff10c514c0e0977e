"""Quality rules combined by weak supervision, using only built-in Spark functions.

Each rule votes good or bad on a text, or abstains. No labels are needed: expectation-maximisation
(Dawid and Skene, 1979) estimates each rule's accuracy on good and bad text from the agreement
between rules across the corpus. Each text is scored by its posterior probability of being good,
so a single unreliable rule cannot reject it.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_remove,
    col,
    concat_ws,
    expr,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tallyhouse.llm.texts import doc_id, sanitize_text
from tallyhouse.llm.training import sigmoid
from tallyhouse.llm.workspace import persist_result

GOOD, ABSTAIN, BAD = 1, 0, -1
WINDOW_WORDS = 5
# The model is fitted on vote pattern counts, and there can be up to 3**rules patterns.
MAX_RULES = 12
MAX_ITERATIONS = 200
# Priors, as (correct, incorrect) pseudo-counts. Good text passes nearly every rule, while bad text
# typically fails only some. The priors dominate only for very small corpora.
PRIOR_ON_GOOD = (9.8, 0.2)
PRIOR_ON_BAD = (4.0, 6.0)
PRIOR_GOOD_TEXTS, PRIOR_BAD_TEXTS = 4.0, 1.0


@dataclass(frozen=True)
class Rule:
    """A threshold rule on ``measure``, a SQL expression over text statistics (higher is worse).

    The rule abstains when the value is null or between the two thresholds.
    """

    name: str
    measure: str
    good_up_to: float
    bad_from: float

    def vote(self) -> Column:
        """Return ``GOOD``, ``BAD`` or ``ABSTAIN``, always abstaining on texts with no words."""
        value = when(col("n_words") > 0, expr(self.measure))
        label = when(value <= self.good_up_to, GOOD).when(value >= self.bad_from, BAD)
        return label.otherwise(ABSTAIN)


RULES = (
    Rule("symbols", "n_symbols / n_words", 0.05, 0.2),
    Rule("non_letters", "n_non_letters / word_chars", 0.08, 0.2),
    Rule("letterless_words", "n_letterless_words / n_words", 0.05, 0.2),
    Rule("capitals", "n_capitals / word_chars", 0.1, 0.4),
    Rule("doubled_marks", "n_doubled_marks / n_words", 0.02, 0.2),
    Rule("duplicate_lines", "n_dup_lines / n_lines", 0.1, 0.3),
    Rule("repeated_passages", "n_repeat_words / n_words", 0.05, 0.2),
    Rule("stutter", "n_stutters / n_words", 0.05, 0.25),
    Rule(
        "small_vocabulary",
        "1 - try_divide(ln(n_distinct_words), ln(n_words))",
        0.12,
        0.25,
    ),
    Rule("odd_word_length", "abs(ln(word_chars / n_words / 5))", 0.5, 1.0),
)


@dataclass(frozen=True)
class LabelModel:
    """Dawid-Skene model: the fraction of good texts and each rule's per-class voting accuracy."""

    good_share: float
    accuracy_on_good: Sequence[float]
    accuracy_on_bad: Sequence[float]

    @classmethod
    def fit(
        cls, pattern_counts: Mapping[tuple[int, ...], int], n_rules: int
    ) -> "LabelModel":
        """Fit the model by expectation-maximisation on the number of texts per vote pattern."""
        patterns = sorted(pattern_counts)
        votes = np.array(patterns, int).reshape(-1, n_rules)
        counts = np.array([pattern_counts[pattern] for pattern in patterns], float)
        good_votes = votes == GOOD
        bad_votes = votes == BAD
        # Initialise texts with two or more BAD votes as bad. This also fixes which class is good.
        posterior = np.clip(1 - bad_votes.sum(axis=1) / 2, 0, 1)
        for _ in range(MAX_ITERATIONS):
            n_good = counts * posterior
            n_bad = counts * (1 - posterior)
            share = _smoothed_rate(
                n_good.sum(), n_bad.sum(), (PRIOR_GOOD_TEXTS, PRIOR_BAD_TEXTS)
            )
            sensitivity = _smoothed_rate(
                n_good @ good_votes, n_good @ bad_votes, PRIOR_ON_GOOD
            )
            specificity = _smoothed_rate(
                n_bad @ bad_votes, n_bad @ good_votes, PRIOR_ON_BAD
            )
            model = cls(float(share), sensitivity.tolist(), specificity.tolist())
            prior, good_weights, bad_weights = model._log_odds()
            log_odds = prior + good_votes @ good_weights + bad_votes @ bad_weights
            prev_posterior = posterior
            posterior = (1 + np.tanh(log_odds / 2)) / 2
            if np.allclose(prev_posterior, posterior, rtol=0, atol=1e-9):
                break
        return model

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a text is good, given its array of votes."""
        prior, good_weights, bad_weights = self._log_odds()
        terms = (
            when(votes[i] == GOOD, w_good).when(votes[i] == BAD, w_bad).otherwise(0.0)
            for i, (w_good, w_bad) in enumerate(
                zip(good_weights.tolist(), bad_weights.tolist())
            )
        )
        return sigmoid(sum(terms, lit(prior)))

    def _log_odds(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log-odds of good text and each rule's good and bad vote weights."""
        sensitivity = np.array(self.accuracy_on_good)
        specificity = np.array(self.accuracy_on_bad)
        prior = math.log(self.good_share / (1 - self.good_share))
        return (
            prior,
            np.log(sensitivity / (1 - specificity)),
            np.log((1 - sensitivity) / specificity),
        )


def score_by_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES
) -> tuple[DataFrame, LabelModel]:
    """Fit a label model and return the scored documents along with the model.

    Each row has the :func:`compute_text_statistics` columns, ``votes`` and ``quality``.
    ``quality`` is the posterior probability of good text, or 0 if the text is null or has no words.
    Texts are read once without truncation, and only vote pattern counts are shuffled. Duplicate
    rows are counted separately and get the same score, null IDs are preserved and other columns
    are ignored. Empty input produces empty output and a model based only on the priors.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"give between 1 and {MAX_RULES} rules")
    votes = array(*(rule.vote() for rule in rules))
    votes_df = persist_result(
        compute_text_statistics(docs), "text-statistics"
    ).withColumn("votes", votes)
    has_words = col("n_words") > 0
    pattern_counts = votes_df.filter(has_words).groupBy("votes").count().collect()
    model = LabelModel.fit(
        {tuple(pattern): count for pattern, count in pattern_counts}, len(rules)
    )
    quality = when(has_words, model.probability(col("votes"))).otherwise(0.0)
    return votes_df.withColumn("quality", quality), model


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and the counts available to rules (all 0 for empty text).

    Words are split on ASCII whitespace, and blank lines are ignored. ``n_repeat_words`` counts
    words covered by a five-word window that occurs more than once in the text. ``n_stutters``
    counts words equal to the preceding word.
    """
    text = col("text")
    words = col("words")
    lines = col("lines")
    split_df = docs.select(doc_id(), sanitize_text().alias("text")).withColumns(
        {
            "words": array_remove(split(text, r"\s+"), ""),
            "lines": F.filter(split(text, "\n"), lambda line: line.rlike(r"\S")),
        }
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": _count_matches(text, "[#*$%&|<>]"),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _evaluate_once(
            _sliding_windows(words), _count_words_in_repeated_windows
        ),
        "n_lines": size(lines),
        "n_distinct_words": size(array_distinct(words)),
        "n_stutters": size(F.filter(words, lambda word, i: word == get(words, i - 1))),
        "n_letterless_words": _count_matches(text, r"(?<!\S)[^\s\p{L}]++(?!\S)"),
        "n_non_letters": _count_matches(text, r"[^\p{L}\s\p{M}]"),
        "n_capitals": _count_matches(text, r"\p{Lu}"),
        "n_doubled_marks": _count_matches(text, r"(\p{Punct})\1(?!\1)"),
    }
    return split_df.select(
        "doc_id", *(n.cast("long").alias(name) for name, n in counts.items())
    )


def _smoothed_rate(
    successes: np.ndarray, failures: np.ndarray, prior: tuple[float, float]
) -> np.ndarray:
    return (successes + prior[0]) / (successes + failures + sum(prior))


def _count_matches(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)`` without re-evaluating ``value`` per array element inside ``func``."""
    return transform(array(value), func)[0]


def _sliding_windows(words: Column) -> Column:
    first_words = F.slice(words, 1, greatest(size(words) - WINDOW_WORDS + 1, lit(0)))
    return transform(
        first_words,
        lambda first, i: concat_ws(
            " ", first, *(words[i + n] for n in range(1, WINDOW_WORDS))
        ),
    )


def _count_words_in_repeated_windows(windows: Column) -> Column:
    """Find duplicate windows by sorting and count the words they cover, counting overlaps once."""

    def find_duplicate_starts(entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                *(get(entries, i + step)["window"] for step in (-1, 1))
            )

        return sort_array(F.filter(entries, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(WINDOW_WORDS)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    indexed = transform(
        windows, lambda w, i: struct(w.alias("window"), i.alias("start"))
    )
    starts = _evaluate_once(sort_array(indexed), find_duplicate_starts)
    all_distinct = size(array_distinct(windows)) == size(windows)
    return when(all_distinct, 0).otherwise(_evaluate_once(starts, count_covered_words))
