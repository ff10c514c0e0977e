"""Tests for apportionment and weighted source mixing."""

from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm import mixing
from tallyhouse.llm.jobs import DEFAULT_MIX_CONFIG
from tallyhouse.llm.mixing import (
    Recipe,
    allocate_capped_shares,
    mix_documents,
    plan_mix,
    allocate_sainte_lague,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_rows

# Sorted by code point with nulls last, the sources get weights 1, 2, 3, 1 and 2.
SOURCE_DOCUMENTS = {"B": 600, "a": 100, "b": 10, "é": 0, None: 90}


@pytest.fixture
def docs(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MIN_SHARD_WORDS", 1000)
    sources = [
        source for source, count in SOURCE_DOCUMENTS.items() for _ in range(count)
    ]
    rows = [(n, generate_text(n, 10), source) for n, source in enumerate(sources)]
    return documents(spark, [*rows, (-1, None, "é")], "source")


def test_sainte_lague_matches_textbook_example():
    assert allocate_sainte_lague([53_000, 24_000, 23_000], 7, [7, 7, 7]) == [3, 2, 2]


@given(
    st.lists(st.tuples(st.integers(0, 9), st.integers(0, 30)), max_size=6),
    st.integers(0, 99),
)
def test_sainte_lague_matches_sequential_allocation(sources, budget):
    weights = [source[0] for source in sources]
    caps = [source[1] for source in sources]
    allocations = [0] * len(sources)
    for _ in range(budget):
        if eligible := [
            n for n in range(len(sources)) if weights[n] and allocations[n] < caps[n]
        ]:
            allocations[
                max(
                    eligible, key=lambda n: Fraction(weights[n], 2 * allocations[n] + 1)
                )
            ] += 1
    assert allocate_sainte_lague(weights, budget, caps) == allocations


def test_capped_shares_redistribute_all_excess():
    assert allocate_capped_shares([1, 1, 1, 0], 90, [10, 35, 100, 100]) == [
        10,
        35,
        45,
        0,
    ]


def test_each_source_meets_target_within_repeat_limit(docs):
    plan = plan_mix(docs, DEFAULT_MIX_CONFIG).collect()
    targets = {row.source: row.target for row in plan}
    assert targets == {"B": 2000, "a": 3000, "b": 300, "é": 0, None: 2700}
    for source, count in SOURCE_DOCUMENTS.items():
        source_rows = [row for row in plan if row.source == source]
        assert {row.source_size for row in source_rows} == {10 * count}
        assert sum(row.taken for row in source_rows) == targets[source]
        assert all(0 <= row.taken <= 3 * row.size for row in source_rows)


def test_mix_depends_on_seed_but_not_row_order(docs):
    config = Recipe({"B": 1}, share=0.25)
    plan = sorted(plan_mix(docs, config).select("doc_id", "taken").collect())
    assert sum(row.taken for row in plan) == 2000
    assert_rows(
        plan_mix(docs.repartition(7, "text"), config).select("doc_id", "taken"), plan
    )
    reseeded_plan_df = plan_mix(docs, Recipe({"B": 1}, share=0.25, seed=1))
    assert sorted(reseeded_plan_df.select("doc_id", "taken").collect()) != plan


def test_mix_emits_planned_copies_of_whole_documents(docs):
    mixed_df = mix_documents(docs, DEFAULT_MIX_CONFIG)
    assert mixed_df.columns == docs.columns and set(mixed_df.collect()) <= set(
        docs.collect()
    )
    planned_copies = Counter(
        dict(plan_mix(docs, DEFAULT_MIX_CONFIG).select("doc_id", "copies").collect())
    )
    assert Counter(row.doc_id for row in mixed_df.collect()) == planned_copies


def test_single_source_samples_each_edge_case_row_once(spark):
    docs_df = documents(spark, [(*row, None) for row in EDGE_CASE_ROWS], "source")
    word_counts = [
        (doc_id, len((text or "").encode().split())) for doc_id, text in EDGE_CASE_ROWS
    ]
    plan_df = plan_mix(docs_df, Recipe({None: 1}, block_words=1))
    assert_rows(plan_df.filter("size = taken").select("doc_id", "size"), word_counts)


@pytest.mark.parametrize("rows", [[], [(1, "", "a")]], ids=["no documents", "no words"])
def test_empty_input(spark, rows):
    docs_df = documents(spark, rows, "source")
    assert_rows(
        plan_mix(docs_df, DEFAULT_MIX_CONFIG).select("target", "taken"),
        [(0.0, 0)] * len(rows),
    )
    assert mix_documents(docs_df, DEFAULT_MIX_CONFIG).isEmpty()


def test_mix_handles_high_cardinality_sources(spark):
    n_hosts = 100_002
    docs_df = spark.range(n_hosts).selectExpr(
        "id AS doc_id", "'ba de' AS text", "format_string('%06d.example', id) AS source"
    )
    plan_df = plan_mix(docs_df, DEFAULT_MIX_CONFIG).selectExpr(
        "doc_id % 3 + 1 AS weight", "target", "taken"
    )
    expected = [(weight, float(weight), weight, n_hosts // 3) for weight in (1, 2, 3)]
    assert_rows(plan_df.groupBy(*plan_df.columns).count(), expected)


@pytest.mark.parametrize(
    "recipe",
    [
        DEFAULT_MIX_CONFIG,
        Recipe(lambda names: dict.fromkeys(names, 0.1), share=Fraction(102, 8000)),
        Recipe({"b": 1, None: 2}, share=9),
    ],
    ids=["in turn", "tied", "all capped"],
)
def test_distributed_allocation_matches_driver_allocation(docs, monkeypatch, recipe):
    plan = plan_mix(docs, recipe).collect()
    monkeypatch.setattr(mixing, "MAX_SOURCES_IN_MEMORY", 1)
    assert Counter(plan_mix(docs, recipe).collect()) == Counter(plan)
    if recipe is DEFAULT_MIX_CONFIG:
        actual_copies = Counter(
            row.doc_id for row in mix_documents(docs, recipe).collect()
        )
        assert actual_copies == Counter({row.doc_id: row.copies for row in plan})
