"""Token counting for byte-pair encoding (BPE) tokenizers, using vectorised merges.

Each batch of texts is split into pre-tokens, whose boundaries no token can cross. The distinct
pre-tokens are mapped to symbol ids and merged in bulk, and the resulting token counts are summed
per text. The tokenizer's library supplies the vocabulary and reference counts for a few probe
texts; it never runs BPE merges on a document.
"""

import json
import re
from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.normalizers import Normalizer
from tokenizers.pre_tokenizers import ByteLevel, PreTokenizer

from tallyhouse.llm.merges import MergeTable
from tallyhouse.llm.texts import (
    as_bytes,
    select_id_and_text,
    broadcast_per_worker,
    make_text_udf,
)

# SentencePiece's space symbol. A literal occurrence in the input is also treated as a space.
SPACE_MARKER = "▁"
# Unsupported options of a ``tokenizers`` model and of its added tokens.
MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")
# A count mismatch on these texts means the model uses unsupported normalisation or merge rules.
PROBE_TEXTS = (
    "",
    " ",
    "  Two  spaces, a\ttab and\r\nlines. ",
    "ﬁne ＡＢＣ é ▁ <s> </s> \U0001f9ff 中文",
    "Internationalisation unbelievably 1234567 aaaaaaaaaaa" + " " * 37,
)


@dataclass(frozen=True)
class SentencePieceCounter:
    """Token counter for SentencePiece models with byte fallback and no text normalisation.

    ``symbol_of`` maps each code point to a symbol id. Ids below ``n_pieces`` are vocabulary pieces,
    and ``n_pieces + k`` represents any out-of-vocabulary character that falls back to ``k`` bytes.
    """

    n_pieces: int
    symbol_of: np.ndarray
    merges: MergeTable

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        pre_tokens, text_offsets = _split_before_spaces(texts)
        encoded = pre_tokens.dictionary_encode()
        code_points, lengths = _to_code_points(encoded.dictionary)
        symbols = self.symbol_of[code_points]
        starts = np.cumsum(lengths) - lengths
        extra_byte_tokens = np.add.reduceat(
            np.maximum(symbols - self.n_pieces - 1, 0), starts
        )
        token_counts = self.merges.survivors(symbols, lengths) + extra_byte_tokens
        return _sum_by_text(token_counts[encoded.indices.to_numpy()], text_offsets)


@dataclass(frozen=True)
class ByteLevelCounter:
    """Token counter for byte-level ``tokenizers`` models, using their normaliser and pre-tokenizer.

    Attributes:
        added: pattern matching added tokens, each always one token, or None if there are none.
        symbol_of: maps each character of the byte-level alphabet to its symbol id.
        last_symbol_of: the same mapping for the last character of a pre-token, which has an
            end-of-word suffix in some vocabularies.
    """

    added: re.Pattern | None
    normalizer: Normalizer | None
    splitter: PreTokenizer
    symbol_of: np.ndarray
    last_symbol_of: np.ndarray
    merges: MergeTable

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        pre_tokens, text_offsets, n_added = [], [0], []
        for text in texts.to_pylist():
            parts = self.added.split(text) if self.added else [text]
            if self.normalizer is not None:
                parts = [self.normalizer.normalize_str(part) for part in parts]
            for part in parts:
                pre_tokens += (
                    piece for piece, _ in self.splitter.pre_tokenize_str(part) if piece
                )
            text_offsets.append(len(pre_tokens))
            n_added.append(len(parts) - 1)
        encoded = pa.array(pre_tokens, pa.large_string()).dictionary_encode()
        code_points, lengths = _to_code_points(encoded.dictionary)
        symbols = self.symbol_of[code_points]
        last_indices = np.cumsum(lengths) - 1
        symbols[last_indices] = self.last_symbol_of[code_points[last_indices]]
        token_counts = self.merges.survivors(symbols, lengths)
        return (
            _sum_by_text(token_counts[encoded.indices.to_numpy()], text_offsets)
            + n_added
        )


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return ``doc_id``, UTF-8 ``n_bytes`` and ``n_tokens`` per row, in one pass without a shuffle.

    Counts match the tokenizer's own library, without BOS/EOS tokens, truncation or padding. A
    special token string is therefore plain text for a SentencePiece ``.model``, and one token for a
    ``tokenizers`` ``.json``. Null or empty texts have zero tokens. Long texts are counted in full,
    duplicate rows and null ids are preserved, other columns are ignored, and empty input gives
    empty output. Executors do not need access to the tokenizer file.
    """
    counter = broadcast_per_worker(docs.sparkSession, load_counter(tokenizer_file))
    count_udf = make_text_udf(lambda texts: counter.value.count(texts), "long")
    return select_id_and_text(docs).select(
        "doc_id",
        octet_length("text").cast("long").alias("n_bytes"),
        count_udf("text").alias("n_tokens"),
    )


def load_counter(tokenizer_file: str) -> SentencePieceCounter | ByteLevelCounter:
    """Load a counter from a ``.json`` or ``.model`` file. Raise ``ValueError`` if unsupported."""
    path = Path(tokenizer_file)
    return (
        _load_byte_level_model(path)
        if path.suffix == ".json"
        else _load_sentencepiece_model(path)
    )


def _load_sentencepiece_model(path: Path) -> SentencePieceCounter:
    model = SentencePieceProcessor(model_file=str(path))
    n_pieces = model.get_piece_size()
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    pieces = {
        model.id_to_piece(symbol).replace(SPACE_MARKER, " "): symbol
        for symbol in range(n_pieces)
        if not any(check(symbol) for check in special_checks)
    }
    _, ranks = np.unique(
        [-model.get_score(i) for i in range(n_pieces)], return_inverse=True
    )
    utf8_lengths = 1 + np.searchsorted(
        [0x80, 0x800, 0x10000], np.arange(0x110000), "right"
    )
    symbol_of = (n_pieces + utf8_lengths).astype(np.int32)
    merges = {}
    for piece, symbol in pieces.items():
        if len(piece) == 1:
            symbol_of[ord(piece)] = symbol
        for split_at in range(1, len(piece)):
            if piece[:split_at] in pieces and piece[split_at:] in pieces:
                merges[pieces[piece[:split_at]], pieces[piece[split_at:]]] = (
                    ranks[symbol],
                    symbol,
                )
    counter = SentencePieceCounter(n_pieces, symbol_of, MergeTable.of(merges))
    has_multiword_pieces = any(" " in piece.lstrip(" ") for piece in pieces)
    expected = [len(ids) for ids in model.encode(list(PROBE_TEXTS))]
    if (
        has_multiword_pieces
        or counter.count(pa.array(PROBE_TEXTS)).tolist() != expected
    ):
        raise ValueError(f"{path} is not a plain byte-pair model with byte fallback")
    return counter


def _load_byte_level_model(path: Path) -> ByteLevelCounter:
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    config = json.loads(tokenizer.to_str())
    model = config["model"]
    added_tokens = config["added_tokens"]
    vocabulary = model["vocab"]
    word_suffix = model.get("end_of_word_suffix") or ""
    alphabet = ByteLevel.alphabet()
    unsupported_error = ValueError(f"{path} is not a plain byte-pair model over bytes")
    if (
        model["type"] != "BPE"
        or "ByteLevel" not in json.dumps(config["pre_tokenizer"])
        or any(model.get(option) for option in MODEL_OPTIONS)
        or any(
            token[option] for token in added_tokens for option in ADDED_TOKEN_OPTIONS
        )
        or any(
            byte + suffix not in vocabulary
            for byte in alphabet
            for suffix in ("", word_suffix)
        )
    ):
        raise unsupported_error

    symbols = np.zeros((2, ord(max(alphabet)) + 1), np.int32)
    for byte in alphabet:
        symbols[:, ord(byte)] = vocabulary[byte], vocabulary[byte + word_suffix]
    merges = {
        (vocabulary[left], vocabulary[right]): (rank, vocabulary[left + right])
        for rank, (left, right) in enumerate(model["merges"])
    }
    longest_first = sorted(
        (token["content"] for token in added_tokens), key=len, reverse=True
    )
    counter = ByteLevelCounter(
        re.compile("|".join(map(re.escape, longest_first))) if added_tokens else None,
        tokenizer.normalizer,
        tokenizer.pre_tokenizer,
        *symbols,
        MergeTable.of(merges),
    )
    expected = [
        len(tokenizer.encode(probe, add_special_tokens=False)) for probe in PROBE_TEXTS
    ]
    if counter.count(pa.array(PROBE_TEXTS)).tolist() != expected:
        raise unsupported_error
    return counter


def _to_code_points(pre_tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all pre-tokens and the length of each pre-token."""
    code_points = np.frombuffer(
        "".join(pre_tokens.to_pylist()).encode("utf-32-le"), "<u4"
    )
    return code_points, pc.utf8_length(pre_tokens).to_numpy().astype(np.int64)


def _sum_by_text(token_counts: np.ndarray, text_offsets: Sequence[int]) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(token_counts)])[text_offsets])


def _split_before_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each run of spaces, a boundary that no vocabulary piece crosses.

    Returns the pre-tokens and each text's offset into them.
    """
    marker = SPACE_MARKER.encode()
    prefixed = [
        b" " + text.replace(marker, b" ") if text else b"" for text in as_bytes(texts)
    ]
    text_starts = np.cumsum([0, *map(len, prefixed)])
    content = b"".join(prefixed)
    is_space = np.frombuffer(content, np.uint8) == ord(" ")
    is_start = np.zeros(len(content) + 1, bool)
    is_start[1:-1] = is_space[1:] & ~is_space[:-1]
    is_start[text_starts] = True
    starts = np.flatnonzero(is_start)
    pre_tokens = pa.LargeStringArray.from_buffers(
        len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(content)
    )
    return pre_tokens, np.searchsorted(starts, text_starts)
