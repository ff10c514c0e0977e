"""Tests for tokenization and sequence packing."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm import token_ids
from tallyhouse.llm.jobs import PACKING_TOKENIZER, resolve_tokenizer_path
from tallyhouse.llm.packing import (
    assemble_sequences,
    pack_pieces,
    pack_by_sum_of_squares,
)
from tallyhouse.llm.token_ids import Encoder, tokenize_to_pieces
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_rows

FRAGMENTS = [
    " ",
    "\n",
    "\x1c",
    " ",
    "e",
    "́",
    "Σ",
    "'s",
    "'",
    "1",
    ".",
    "<|endoftext|>",
]
TEXTS = st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join)


@pytest.fixture(scope="module", params=[PACKING_TOKENIZER, "byte_bpe_50k.json"])
def encoders(request) -> tuple[Encoder, Tokenizer]:
    tokenizer_path = resolve_tokenizer_path(request.param)
    return Encoder(tokenizer_path), Tokenizer.from_file(tokenizer_path)


def reference_packing_gaps(lengths: list[int], capacity: int) -> list[int]:
    """Return the sorted remaining bin capacities after brute-force sum-of-squares bin packing."""
    gaps = []
    for length in sorted(lengths, reverse=True):
        gaps.sort()
        candidates = [
            [*gaps[:n], g - length, *gaps[n + 1 :]]
            for n, g in enumerate(gaps)
            if g >= length
        ]
        if not candidates:
            candidates.append([*gaps, capacity - length])
        gaps = min(
            candidates,
            key=lambda candidate: sum(
                n * n for g, n in Counter(candidate).items() if g
            ),
        )
    return sorted(gaps)


@given(st.lists(st.integers(1, 12), max_size=40))
def test_sum_of_squares_packing_matches_brute_force(lengths):
    bins, _ = pack_by_sum_of_squares(np.array(lengths, int), 12)
    assert sorted(12 - np.bincount(bins, lengths)) == reference_packing_gaps(
        lengths, 12
    )


@pytest.mark.parametrize("length", [0, 13, np.nan])
def test_packing_rejects_invalid_length(length):
    with pytest.raises(ValueError, match="between 1 and 12"):
        pack_by_sum_of_squares(np.array([5, length]), 12)


@settings(deadline=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=5))
def test_encoder_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == expected


def test_encoder_matches_reference_with_zero_capacity_word_cache(encoders, monkeypatch):
    monkeypatch.setattr(token_ids, "MAX_KNOWN_BYTES", 0)
    encoder, tokenizer = encoders
    for text in (generate_text(1), generate_text(2)):
        (ids,) = encoder.encode(pa.array([text]))
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_sequences_contain_every_token_exactly_once(spark):
    rows = [*EDGE_CASE_ROWS, (10, "a " * 255), (11, "a " * 256)]
    rows += [(n, generate_text(n, n)) for n in range(20, 99)]
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER)
    tokenizer, expected = Tokenizer.from_file(tokenizer_path), []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        starts = range(0, len(ids), 256)
        expected += [
            (doc_id, start // 256, start, ids[start : start + 256].tobytes())
            for start in starts
        ]

    pieces_df = tokenize_to_pieces(
        documents(spark, rows), tokenizer_path, max_length=256
    )
    conflicting_df = pieces_df.selectExpr(
        "*", "'old' AS offset", "'mine' AS piece_id", "'mine' AS row"
    )
    packed_df = pack_pieces(conflicting_df, capacity=256, shard_pieces=500)
    assert_rows(
        packed_df.filter("piece_id = row").select("doc_id", "piece", "start", "ids"),
        expected,
    )

    sequences = dict(
        assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    )
    for piece in packed_df.collect():
        assert (
            sequences[piece.sequence_id][4 * piece.offset :][: 4 * piece.length]
            == piece.ids
        )
    total_bytes = sum(len(ids) for *_, ids in expected)
    assert (
        sum(map(len, sequences.values())) == total_bytes
        and max(map(len, sequences.values())) == 1024
    )
    assert len(sequences) <= total_bytes / 1024 + 4


def test_empty_input(spark):
    pieces_df = tokenize_to_pieces(
        documents(spark, []), resolve_tokenizer_path(PACKING_TOKENIZER)
    )
    assert pack_pieces(pieces_df).isEmpty()
