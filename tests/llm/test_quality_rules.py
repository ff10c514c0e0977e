"""Tests for quality rules, statistics and the label model, using deliberately corrupted texts."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tallyhouse.llm.quality_rules import (
    RULES,
    LabelModel,
    Rule,
    score_by_rules,
    compute_text_statistics,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_rows, physical_plan

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0d]+")


def reference_quality_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_statistics_match_reference_without_python_udfs(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "b ", "A\t", "\n", "#\r\n", "\U0001f9ff "]
    random_rows = [
        (n, "".join(rng.choices(fragments, k=n % 70))) for n in range(100, 400)
    ]
    rows = [*EDGE_CASE_ROWS, *random_rows, (10, "a a a a a"), (11, "a a a a a a")]
    stats_df = compute_text_statistics(documents(spark, rows))
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    assert_rows(
        stats_df.select("doc_id", *count_columns),
        [(n, *reference_quality_counts(t)) for n, t in rows],
    )
    assert not re.search("EvalPython|MapIn", physical_plan(stats_df))


def test_label_model_estimates_accuracies_without_labels():
    rng = np.random.default_rng(1)
    acc_good = np.array([0.99, 0.95, 0.9, 0.97, 0.6])
    acc_bad = np.array([0.9, 0.7, 0.8, 0.5, 0.5])
    is_good = rng.random((50_000, 1)) < 0.8
    is_correct = rng.random((50_000, 5)) < np.where(is_good, acc_good, acc_bad)
    votes = np.where(is_correct == is_good, 1, -1) * (rng.random((50_000, 5)) < 0.8)
    model = LabelModel.fit(Counter(map(tuple, votes.tolist())), 5)
    assert model.good_share == pytest.approx(0.8, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(acc_good, abs=0.03)
    assert model.accuracy_on_bad == pytest.approx(acc_bad, abs=0.03)


def test_texts_are_rejected_by_rule_agreement_not_by_one_noisy_rule(spark):
    corruptions = (
        lambda t: t.replace(" ", " | "),
        lambda t: t.upper().replace(" ", "!! "),
    )
    rows = [
        (n, generate_text(n) if n % 5 else corruptions[n % 2](generate_text(n)))
        for n in range(200)
    ]
    noisy_rule = Rule("odd_length", "word_chars DIV 2 % 2", good_up_to=0, bad_from=1)
    scored_df, model = score_by_rules(documents(spark, rows), [*RULES, noisy_rule])
    assert_rows(
        scored_df.selectExpr("doc_id", "quality > 0.5"),
        [(n, n % 5 > 0) for n, _ in rows],
    )
    assert model.accuracy_on_good[-1] < 0.7 < min(model.accuracy_on_good[:-1])


def test_edge_case_rows_are_scored_and_blank_texts_score_zero(spark):
    scored_df, _ = score_by_rules(documents(spark, EDGE_CASE_ROWS))
    assert_rows(
        scored_df.filter("quality BETWEEN 0 AND 1").selectExpr("doc_id", "quality = 0"),
        [(n, not WORD_PATTERN.search(text or "")) for n, text in EDGE_CASE_ROWS],
    )
    assert score_by_rules(documents(spark, []))[0].isEmpty()


def test_rejects_too_many_rules(spark):
    with pytest.raises(ValueError, match="rules"):
        score_by_rules(documents(spark, []), RULES * 2)
