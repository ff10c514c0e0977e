"""Tests for the Jaccard similarity join against a brute-force, all-pairs reference."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import components
from tallyhouse.llm.jaccard import join, tiles
from tallyhouse.llm.jaccard.shingles import BUCKET_TEXT_BYTES, count_exclusive_shingles
from tallyhouse.llm.jaccard.signatures import Threshold, generate_signatures
from tallyhouse.llm.workspace import workspace
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_text,
)
from tests.support import assert_rows


def shingles(text: str | None) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(zip(*(words[start:] for start in range(min(5, len(words))))))


def jaccard_similarity(left: frozenset, right: frozenset) -> float:
    n_shared = len(left & right)
    return n_shared and n_shared / (len(left) + len(right) - n_shared)


def reference_duplicate_groups(rows: list[tuple]) -> list[list[tuple]]:
    shingle_sets = [shingles(text) for _, text in rows]
    group_by_index = {index: {index} for index in range(len(rows))}
    for a, b in combinations(group_by_index, 2):
        if (
            group_by_index[a] is not group_by_index[b]
            and jaccard_similarity(shingle_sets[a], shingle_sets[b]) >= 0.75
        ):
            group_by_index |= dict.fromkeys(
                merged := group_by_index[a] | group_by_index[b], merged
            )
    return [
        [rows[index] for index in group]
        for group in set(map(frozenset, group_by_index.values()))
    ]


def min_doc_id(rows: list[tuple]) -> int | None:
    return min({doc_id for doc_id, _ in rows} - {None}, default=None)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Build near-duplicate clusters, transitive chains, shared templates and borderline pairs."""
    rng = random.Random(1)
    variants = [generate_text(1)]
    for seed in range(250):
        variants.append(
            replace_random_words(rng.choice(variants), seed, rng.choice([1, 1, 2, 4]))
        )
    words = [f"w{n}" for n in range(400)]
    texts = [
        *variants,
        *(" ".join(words[start : start + 60]) for start in range(0, 300, 7)),
        *(
            f"{generate_text(2, 80)} {generate_text(seed, seed % 30)}"
            for seed in range(300, 360)
        ),
        *(
            generate_text(3, n_words)
            for n_words in (1, 4, 5, 7, 8, 11, 28, 36, 47, 100, 132, 176)
        ),
        *["Same Words", " same\twords\n", "É é", "é é"],
    ]
    ids = rng.sample(range(100, 10_000), len(texts))
    return [*EDGE_CASE_ROWS, *zip(ids, texts)]


@settings(max_examples=300, deadline=None)
@given(
    st.integers(1, 300),
    st.floats(0, 1),
    st.sampled_from([0.3, 0.75, 0.9, 1]),
    st.integers(0),
)
def test_signature_overlap_of_similar_sets_exceeds_slack(
    n_shared, left_fraction, min_similarity, seed
):
    threshold = Threshold.of(min_similarity)
    n_different = n_shared * threshold.denominator // threshold.numerator - n_shared
    hashes = np.random.default_rng(seed).integers(
        1, 2**64, n_shared + n_different, np.uint64
    )
    n_left_only = round(left_fraction * n_different)
    pair = hashes[: n_left_only + n_shared], hashes[n_left_only:]
    band = (max(map(len, pair)) - 1).bit_length()
    search_bounds = (
        threshold.reach(len(shingle_hashes), len(shingle_hashes) - n_shared)
        for shingle_hashes in pair
    )
    (left_slack, left), (right_slack, right) = (
        (slack, set(signatures))
        for shingle_hashes, bound in zip(pair, search_bounds)
        for signature_band, slack, signatures in generate_signatures(
            shingle_hashes, bound, threshold
        )
        if signature_band == band
    )
    assert len(left & right) > max(left_slack, right_slack) >= 0


@pytest.mark.parametrize(("max_parcels", "relays"), [(64, 0), (8, 1), (5, 2)])
def test_exclusive_shingle_counts_are_independent_of_shuffle_rounds(
    spark, rows, monkeypatch, max_parcels, relays
):
    monkeypatch.setattr("tallyhouse.llm.jaccard.shingles.MAX_PARCELS", max_parcels)
    indexed_texts = list(enumerate(sorted({text or "" for _, text in rows}), start=1))
    shingle_sets = {text_id: shingles(text) for text_id, text in indexed_texts}
    doc_frequency = Counter(
        shingle for shingle_set in shingle_sets.values() for shingle in shingle_set
    )
    expected_counts = Counter(
        n
        for n, shingle_set in shingle_sets.items()
        for shingle in shingle_set
        if doc_frequency[shingle] == 1
    )
    texts_df = documents(spark, indexed_texts * 2).selectExpr(
        "doc_id AS text_hash", "text"
    )
    with workspace(spark, "test") as scratch:
        counts_df = count_exclusive_shingles(
            texts_df, 5, 60 * BUCKET_TEXT_BYTES, scratch
        )
        assert_rows(counts_df, expected_counts.items())
        assert len(scratch.folder.names()) == 2 * relays
        if relays:
            first_round_df = spark.read.parquet((scratch.folder / "step-0").path)
            assert (
                first_round_df.count() <= max_parcels * texts_df.rdd.getNumPartitions()
            )


@pytest.mark.parametrize("leaders", [2, 0], ids=["with leaders", "by the search alone"])
def test_near_duplicate_groups_match_brute_force(spark, rows, monkeypatch, leaders):
    monkeypatch.setattr(join, "LEADERS_PER_SET", leaders)
    monkeypatch.setattr(tiles, "BLOCK_SHINGLES", 4000)
    assert_rows(
        join.find_near_duplicate_groups(documents(spark, rows)),
        [
            (doc_id, len(shingles(text)), min_doc_id(group))
            for group in reference_duplicate_groups(rows)
            for doc_id, text in group
        ],
    )


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, rows):
    shingle_sets = [shingles(text) for _, text in rows]
    canonical_ids = {
        shingle_set: min_doc_id(
            [row for row, s in zip(rows, shingle_sets) if s == shingle_set]
        )
        for shingle_set in shingle_sets
    }
    pairs = join.find_similar_pairs(documents(spark, rows), similarity=0.6)
    assert_rows(
        pairs.links,
        [
            (
                *sorted([canonical_ids[left], canonical_ids[right]]),
                jaccard_similarity(left, right),
            )
            for left, right in combinations(canonical_ids, 2)
            if jaccard_similarity(left, right) >= 0.6
        ],
    )
    expected_members = [
        (n, len(shingle_set), canonical_ids[shingle_set] if shingle_set else n)
        for (n, _), shingle_set in zip(rows, shingle_sets)
    ]
    assert_rows(pairs.members, expected_members)


def test_drop_near_duplicates_keeps_one_row_per_group(spark, rows):
    docs_df = documents(spark, rows)
    deduped_df = join.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_rows(
        deduped_df.select("doc_id"),
        [(min_doc_id(group),) for group in reference_duplicate_groups(rows)],
    )


def test_finds_connected_components_across_small_blocks(spark, monkeypatch, setting):
    monkeypatch.setattr(components, "BLOCK_EDGES", 50)
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    chain = random.Random(1).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((700, n) for n in range(100, 1000)),
        (50, 51),
        (51, 50),
    ]
    with workspace(spark, "test") as scratch:
        components_df = components.connected_components(
            spark.createDataFrame(edges), scratch
        )
        expected = [
            *((n, 0) for n in range(1, 40)),
            *((n, 100) for n in range(101, 1000)),
        ]
        assert_rows(components_df, [*expected, (51, 50)])


def test_empty_input(spark):
    assert join.find_near_duplicate_groups(documents(spark, [])).isEmpty()
