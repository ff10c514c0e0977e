"""Tokenize documents into pieces of token ids, ready to be packed into training sequences."""

from collections.abc import Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tallyhouse.llm.texts import select_id_and_text, map_slices, broadcast_per_worker

ID_TYPE = np.dtype("<u4")
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
# Size limit for each Python worker's cache of words and their token ids.
MAX_KNOWN_BYTES = 40 * 2**20
WORDS_PER_CALL = 512
# A tokenizer ignores whitespace if encoding this text whole and word by word gives the same ids.
PROBE_TEXT = " It's  two\twords,\nor 12 3 (more) .\r\n\x0b\x0cEnd "


class Encoder:
    """Encodes texts with a ``tokenizers`` file, without special tokens, truncation or padding.

    If the tokenizer ignores whitespace, a text's ids are the concatenated ids of its words. Each
    distinct word is then encoded only once, which is about ten times as fast.
    """

    def __init__(self, tokenizer_file: str) -> None:
        self._tokenizer = Tokenizer.from_str(
            Path(tokenizer_file).read_text(encoding="utf-8")
        )
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known_words = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))
        per_word_ids = self._encode_words(PROBE_TEXT.split()).flatten().to_pylist()
        self._ignores_white_space = (
            per_word_ids == self._encode_whole(PROBE_TEXT).tolist()
        )

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text."""
        if not self._ignores_white_space:
            return [self._encode_whole(text) for text in texts.to_pylist()]
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = word_lists.flatten().dictionary_encode()
        ids = self._recall(words.dictionary).take(words.indices)
        text_offsets = ids.offsets.take(word_lists.offsets).to_numpy()
        return np.split(ids.flatten().to_numpy(), text_offsets[1:-1])

    def _encode_whole(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, ID_TYPE
        )

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct ``words``, caching new words if the cache has room."""
        input_indices = pc.index_in(self._known_words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known_words) + np.arange(
            len(new_words)
        )
        ids = pa.concat_arrays(
            [self._known_ids, self._encode_words(new_words.to_pylist())]
        )
        if self._known_words.nbytes + ids.nbytes <= MAX_KNOWN_BYTES:
            self._known_words = pa.concat_arrays([self._known_words, new_words])
            self._known_ids = ids
        return ids.take(cache_indices)

    def _encode_words(self, words: Sequence[str]) -> pa.ListArray:
        ids, lengths = [], [[0]]
        for start in range(0, len(words), WORDS_PER_CALL):
            batch = words[start : start + WORDS_PER_CALL]
            encoded = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(encoded.ids)
            lengths.append(
                np.bincount(np.array(encoded.word_ids, int), minlength=len(batch))
            )
        offsets = np.cumsum(np.concatenate(lengths), dtype=np.int32)
        return pa.ListArray.from_arrays(
            offsets, np.fromiter(chain.from_iterable(ids), ID_TYPE)
        )


def tokenize_to_pieces(
    docs: DataFrame, tokenizer_file: str, *, max_length: int = 2048, end_id: int = 0
) -> DataFrame:
    """Encode each row, append ``end_id``, and split the result only if it exceeds ``max_length``.

    Returns ``doc_id``, ``piece`` (zero-based index), ``start`` (token offset in the document),
    ``length`` and ``ids`` (little-endian unsigned 32-bit integers, the format that training code
    memory-maps). A null or empty text gives one piece containing only ``end_id``. Duplicate rows
    each produce their own pieces, null ids are preserved, and other columns are ignored. Executors
    do not need access to the tokenizer file.
    """
    encoder = broadcast_per_worker(docs.sparkSession, Encoder(tokenizer_file))

    def tokenize_batch(batch: pa.RecordBatch) -> list[tuple]:
        pieces = []
        for doc_id, ids in zip(
            batch["doc_id"].to_pylist(), encoder.value.encode(batch["text"])
        ):
            ids_with_eos = np.append(ids, ID_TYPE.type(end_id))
            for piece_index, start in enumerate(
                range(0, len(ids_with_eos), max_length)
            ):
                piece = ids_with_eos[start : start + max_length]
                pieces.append((doc_id, piece_index, start, len(piece), piece.tobytes()))
        return list(zip(*pieces))

    return map_slices(select_id_and_text(docs), tokenize_batch, PIECE_SCHEMA)
