"""Tests for toxic passage detection. The "insults" are made-up nonsense words."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm import toxicity
from tallyhouse.llm.toxicity import find_maximal_segments, train_toxicity
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_rows, physical_plan

INSULTS = ("blorgish", "blorged", "blorgest", "snarfle")
LABEL_SCHEMA = "doc_id long, toxic int"


def generate_toxic_text(seed: int) -> str:
    words = generate_text(seed).split(" ")
    for position in (20, 45, 70):
        words[position] = INSULTS[(seed + position) % len(INSULTS)]
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n) if n % 5 else generate_toxic_text(n))
        for n in range(100, 400)
    ]
    # Near-duplicates of one toxic text must not cause its benign words to be learned as toxic.
    rows += [
        (n, f"{generate_toxic_text(1)} quokka wombat numbat copy{n}")
        for n in range(1000, 1500, 5)
    ]
    labels = [(n, int(n % 5 == 0)) for n, _ in rows] + [
        (None, 1),
        (101, None),
        (101, 0),
        (9, 1),
    ]
    return train_toxicity(
        documents(spark, rows + rows[:9]), spark.createDataFrame(labels, LABEL_SCHEMA)
    )


def reference_maximal_segments(
    scores: list[float], start: int, end: int
) -> list[tuple]:
    """Find the highest-scoring segment (shortest on ties) by brute force; recurse on both sides."""
    spans = [(a, b) for a in range(start, end) for b in range(a + 1, end + 1)]
    a, b = max(
        spans, key=lambda s: (sum(scores[s[0] : s[1]]), s[0] - s[1]), default=(0, 0)
    )
    if sum(scores[a:b]) <= 0:
        return []
    segment = (a, b, sum(scores[a:b]))
    return [
        *reference_maximal_segments(scores, start, a),
        segment,
        *reference_maximal_segments(scores, b, end),
    ]


@given(st.lists(st.sampled_from([-2, -2, -2, 1, 3, 7]), max_size=30))
def test_maximal_segments_match_reference(scores):
    hits = [(position, score) for position, score in enumerate(scores) if score > 0]
    assert find_maximal_segments(hits, -2) == reference_maximal_segments(
        scores, 0, len(scores)
    )


def test_finds_offsets_of_all_toxic_passages_in_long_text(spark, model):
    first = "«Blorgish» ba SNARFLE,blorged"
    second = "blorgest snarfle"
    text = f"é {LONG_TEXT} {first} {generate_text(5, 5000)} {second}!"
    (row,) = model.assess(documents(spark, [(1, text)])).collect()
    assert row.score > 0.9
    assert [text[passage.start : passage.end] for passage in row.passages] == [
        first,
        second,
    ]


def test_unseen_texts_and_inflections_are_classified_by_words_alone(spark, model):
    docs = documents(
        spark,
        [
            (1, generate_toxic_text(2)),
            (2, f"{generate_text(3)} blorging blorgy"),
            (3, generate_text(4)),
            (4, f"{generate_text(5)} quokka wombat numbat"),
        ],
    )
    filtered_df = model.drop_toxic(docs)
    assert filtered_df.columns == docs.columns
    assert_rows(filtered_df.select("doc_id", "score"), [(3, "mine"), (4, "mine")])
    assert physical_plan(filtered_df).count(") ArrowEvalPython") == 1


def test_edge_case_rows_are_not_toxic(spark, model):
    scored_df = model.assess(documents(spark, EDGE_CASE_ROWS))
    actual_df = scored_df.selectExpr(
        "doc_id", "score BETWEEN 0 AND 0.1", "size(passages)"
    )
    assert_rows(actual_df, [(doc_id, True, 0) for doc_id, _ in EDGE_CASE_ROWS])
    assert model.assess(documents(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "labels", [[], [(1, 1), (7, 1), (8, 1)]], ids=["none", "one class"]
)
def test_empty_or_single_class_labels_drop_no_rows(spark, labels):
    docs = documents(spark, EDGE_CASE_ROWS)
    classifier = train_toxicity(docs, spark.createDataFrame(labels, LABEL_SCHEMA))
    assert classifier.drop_toxic(docs).count() == len(EDGE_CASE_ROWS)


def test_large_lexicon_retains_scores_for_rarest_terms(spark):
    common_words = [f"{n:05}" for n in range(50_100)]
    texts = [
        " ".join(random.Random(n).sample(common_words, len(common_words)))
        for n in range(50)
    ]
    rows = [(n, text + " snarfle" * (n > 0)) for n, text in enumerate(texts)]
    rows += [(n, generate_text(n)) for n in range(50, 60)]
    labels = spark.createDataFrame([(n, int(n < 50)) for n, _ in rows], LABEL_SCHEMA)
    lexicon = train_toxicity(documents(spark, rows), labels).lexicon
    assert lexicon.words["snarfle"] > 0 and lexicon.stems["snarf"] > 0
    assert min(len(lexicon.words), len(lexicon.stems)) > 50_000


def test_stored_lexicon_fallback_matches_in_memory_results(spark, monkeypatch):
    rows = [
        (n, generate_text(n) if n % 5 else generate_toxic_text(n))
        for n in range(100, 400)
    ]
    rows = [(n, text + " blorgon" * (n % 50 == 1)) for n, text in rows]
    labels = spark.createDataFrame(
        [(n, int(n % 5 == 0)) for n, _ in rows], LABEL_SCHEMA
    )
    in_memory_model = train_toxicity(documents(spark, rows), labels)
    monkeypatch.setattr(toxicity, "MAX_SHIPPED_BYTES", 0)
    stored_model = train_toxicity(documents(spark, rows), labels)
    assert isinstance(stored_model.lexicon, toxicity.StoredLexicon)
    docs = documents(
        spark, [*rows, *rows[:9], *EDGE_CASE_ROWS, (9, "é «Blorging» blorgon blorgy")]
    )
    assert_rows(stored_model.assess(docs), in_memory_model.assess(docs).collect())
    assert_rows(
        stored_model.drop_toxic(docs), in_memory_model.drop_toxic(docs).collect()
    )
