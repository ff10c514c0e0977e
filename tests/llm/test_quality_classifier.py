"""Tests for the compression-based quality classifier, using deliberately corrupted texts."""

import numpy as np
import pytest

from tallyhouse.llm.quality_classifier import train_quality_classifier
from tallyhouse.llm.training import Calibration, sample_labels
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_rows

LABEL_SCHEMA = "doc_id long, quality int"


def generate_low_quality_text(seed: int, n_words: int = 120) -> str:
    return generate_text(seed, n_words).upper().replace(" ", "$$$ ")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n) if n % 4 else generate_low_quality_text(n))
        for n in range(100, 300)
    ]
    labels = spark.createDataFrame([(n, int(n % 4 > 0)) for n, _ in rows], LABEL_SCHEMA)
    return train_quality_classifier(documents(spark, rows), labels)


def test_unseen_texts_are_scored_over_their_full_length(spark, model):
    rows = [
        (1, generate_text(1)),
        (2, generate_low_quality_text(2)),
        (3, f"{generate_text(3, 1000)} {generate_low_quality_text(3, 20_000)}"),
        (4, f"{generate_low_quality_text(4, 1000)} {generate_text(4, 20_000)}"),
    ]
    scores = model.assess(documents(spark, rows)).selectExpr("doc_id", "round(score)")
    assert_rows(scores, [(1, 1.0), (2, 0.0), (3, 0.0), (4, 1.0)])


def test_edge_case_rows_are_scored_and_empty_texts_score_zero(spark, model):
    scored_df = model.assess(documents(spark, EDGE_CASE_ROWS)).filter(
        "score BETWEEN 0 AND 1"
    )
    assert_rows(
        scored_df.selectExpr("doc_id", "score = 0"),
        [(n, not text) for n, text in EDGE_CASE_ROWS],
    )
    assert model.assess(documents(spark, [])).isEmpty()


@pytest.mark.parametrize(
    ("labels", "expected"),
    [
        ([], "score = 0.5"),
        ([(1, 0), (7, 1), (8, 1)], "score > 0.5"),
        ([(7, 0)], "score < 0.5"),
    ],
)
def test_insufficient_labels_still_produce_scores(spark, labels, expected):
    docs = documents(spark, EDGE_CASE_ROWS)
    classifier = train_quality_classifier(
        docs, spark.createDataFrame(labels, LABEL_SCHEMA)
    )
    assert classifier.assess(docs.filter("doc_id = 7")).filter(expected).count() == 2


def test_sample_labels_respects_limit_and_drops_invalid_or_conflicting_labels(spark):
    invalid_labels = [(None, 1), (1, None), (2, 0), (2, 1), (3, 7)]
    labels = spark.createDataFrame(
        [*invalid_labels, (4, 1), (4, 1), (5, 0)], LABEL_SCHEMA
    )
    assert_rows(sample_labels(labels, "quality", 10), [(4, 1), (5, 0)])
    assert sample_labels(labels, "quality", 1).count() == 1


def test_calibration_recovers_known_logistic_coefficients():
    rng = np.random.default_rng(1)
    features = rng.normal(5, 2, (20_000, 1))
    labels = rng.random(20_000) < 1 / (1 + np.exp(6 - 1.5 * features[:, 0]))
    calibration = Calibration.fit(features, labels.astype(int))
    assert (calibration.intercept, *calibration.slopes) == pytest.approx(
        (-6, 1.5), rel=0.05
    )
