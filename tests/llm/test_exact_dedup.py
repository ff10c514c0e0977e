"""Tests for exact deduplication using content-defined chunking."""

from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm.dedup.chunks import Chunking, find_exact_duplicates
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_rows


@given(st.binary(max_size=600))
def test_chunks_reconstruct_text_and_respect_size_bounds(text):
    chunks = Chunking(min_bytes=8, max_bytes=40, cut_bits=4).cut(text)
    assert b"".join(chunks) == text
    assert all(8 <= len(chunk) <= 40 for chunk in chunks[:-1])


def test_insertion_changes_only_nearby_chunks():
    before, after = (
        Chunking().cut(text.encode()) for text in (LONG_TEXT, f"new {LONG_TEXT}")
    )
    assert len(before) > 200 and len(set(after) - set(before)) <= 3


def test_recipes_and_distinct_chunks_reconstruct_every_text(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    chunking = Chunking()
    chunks_by_id = dict(chunking.distinct_chunks(docs_df).collect())
    for text, recipe in docs_df.select("text", chunking.recipe()).collect():
        chunk_ids = (recipe[start : start + 16] for start in range(0, len(recipe), 16))
        assert b"".join(map(chunks_by_id.get, chunk_ids)).decode() == (text or "")


@pytest.mark.parametrize("id_bytes", [16, 1], ids=["long ids", "colliding ids"])
def test_groups_identical_texts_and_keeps_one_row_per_group(spark, id_bytes):
    rows = [
        *EDGE_CASE_ROWS,
        (20, LONG_TEXT),
        (21, f"{LONG_TEXT} "),
        (22, generate_text(7).upper()),
        (None, "only without an id"),
        *((n, generate_text(n, 5)) for n in range(100, 400)),
        *((n, "a very frequent text") for n in range(1000, 2000)),
    ]
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    canonical_ids = {
        text: max(set(ids) - {None}, default=None) for text, ids in ids_by_text.items()
    }

    result_df = find_exact_duplicates(
        documents(spark, rows), Chunking(id_bytes=id_bytes)
    )
    expected = [
        (n, canonical_ids[text], len(ids))
        for text, ids in ids_by_text.items()
        for n in ids
    ]
    assert_rows(result_df.drop("kept"), expected)
    assert_rows(result_df.filter("kept").select("doc_id"), zip(canonical_ids.values()))


def test_empty_input(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()
