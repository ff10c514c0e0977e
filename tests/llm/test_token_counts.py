"""Tests that token counts match the reference tokenizer libraries."""

import json
from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallyhouse.llm.jobs import (
    COUNTING_TOKENIZER,
    PACKING_TOKENIZER,
    resolve_tokenizer_path,
)
from tallyhouse.llm.token_counts import count_tokens, load_counter
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_rows

BYTE_TOKENIZER = "byte_bpe_50k.json"
FRAGMENTS = [
    " ",
    " " * 15,
    "▁",
    "a",
    "aa",
    "in",
    "the",
    "ing",
    "=",
    "--",
    "\n",
    "中",
    "é",
    "<s>",
]
FRAGMENTS += ["<|endoftext|>", "<|startoftext|>", "<|", "'s", "12", "İ", "</w>"]
TEXTS = st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join)


@pytest.fixture(
    scope="module", params=[COUNTING_TOKENIZER, PACKING_TOKENIZER, BYTE_TOKENIZER]
)
def path(request) -> str:
    return resolve_tokenizer_path(request.param)


@pytest.fixture(scope="module")
def library_count(path) -> Callable[[str], int]:
    if path.endswith(".json"):
        tokenizer = Tokenizer.from_file(path)
        return lambda text: len(tokenizer.encode(text, add_special_tokens=False))
    model = SentencePieceProcessor(model_file=path)
    return lambda text: len(model.encode(text))


@pytest.fixture(scope="module")
def counter(path):
    return load_counter(path)


@settings(max_examples=200, deadline=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=8))
def test_counts_match_library_for_arbitrary_text(library_count, counter, texts):
    assert counter.count(pa.array(texts)).tolist() == list(map(library_count, texts))


def test_counts_match_library_for_long_unbroken_runs(library_count, counter):
    patterns = (" ", "=", "ab", "中文的", generate_text(1).replace(" ", ""))
    texts = [
        (pattern * length)[:length]
        for pattern in patterns
        for length in (127, 128, 129, 3001)
    ]
    assert counter.count(pa.array(texts)).tolist() == list(map(library_count, texts))


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS, EDGE_CASE_ROWS[:2], []], ids=["odd", "blank", "none"]
)
def test_counts_bytes_and_tokens_for_each_row(spark, path, library_count, rows):
    texts = [(doc_id, text or "") for doc_id, text in rows]
    assert_rows(
        count_tokens(documents(spark, rows), path),
        [(doc_id, len(text.encode()), library_count(text)) for doc_id, text in texts],
    )


def test_rejects_incompatible_sentencepiece_model(monkeypatch):
    monkeypatch.setattr(
        SentencePieceProcessor, "encode", lambda _, texts: map(str.split, texts)
    )
    with pytest.raises(ValueError, match="byte-pair"):
        load_counter(resolve_tokenizer_path(COUNTING_TOKENIZER))


@pytest.mark.parametrize(
    "change",
    [
        lambda config: config["model"].update(ignore_merges=True),
        lambda config: config["added_tokens"][0].update(lstrip=True),
        lambda config: config.update(pre_tokenizer={"type": "Whitespace"}),
    ],
    ids=["whole words first", "token that strips", "no bytes"],
)
def test_rejects_tokenizer_settings_that_change_counts(tmp_path, change):
    config = json.loads(Path(resolve_tokenizer_path(BYTE_TOKENIZER)).read_bytes())
    change(config)
    (tmp_path / "changed.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="byte-pair"):
        load_counter(tmp_path / "changed.json")
