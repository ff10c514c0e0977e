"""Exact duplicate detection using content-defined chunking.

A rolling hash determines chunk boundaries, so identical passages are split the same way regardless
of offset. Distinct chunks are shuffled once and compared byte for byte to rule out id collisions.
Each text is then represented by its *recipe*, the ordered sequence of its chunk ids. Aggregations
and joins use only the recipes, which are about 1% of the size of the text.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    struct,
)

from tallyhouse.llm.texts import as_bytes, doc_id, map_slices, make_text_udf
from tallyhouse.llm.workspace import persist_result, workspace

# The Gear hash shifts left and adds a fixed random value per byte, giving a 32-byte window.
GEAR_TABLE = np.frombuffer(hashlib.shake_128(b"gear").digest(4 * 256), "<u4")
GEAR_WINDOW = 32


@dataclass(frozen=True)
class Chunking:
    """Configuration for splitting texts into chunks and computing chunk ids.

    Attributes:
        min_bytes, max_bytes: chunk size limits; only the last chunk of a text may be shorter.
        cut_bits: after ``min_bytes``, each position is a boundary with probability 1 in
            ``2**cut_bits``.
        id_bytes: length of the SHA-256 digest prefix used as the chunk id.
    """

    min_bytes: int = 1024
    max_bytes: int = 16384
    cut_bits: int = 10
    id_bytes: int = 16

    def cut(self, text: bytes) -> list[bytes]:
        """Split a text into chunks. Empty text returns an empty list."""
        if len(text) <= self.min_bytes:
            return [text] if text else []
        hashes = GEAR_TABLE.take(np.frombuffer(text, np.uint8))
        window = 1
        while window < GEAR_WINDOW:
            hashes[window:] += hashes[:-window] << window
            window *= 2
        boundaries = np.flatnonzero(hashes < 2 ** (32 - self.cut_bits)) + 1
        chunks, start = [], 0
        while start < len(text):
            candidates = boundaries[boundaries.searchsorted(start + self.min_bytes) :]
            end = min(
                candidates[0] if len(candidates) else len(text), start + self.max_bytes
            )
            chunks.append(text[start:end])
            start = end
        return chunks

    def identify(self, chunk: bytes) -> bytes:
        """Return the chunk id, a truncated SHA-256 digest."""
        return hashlib.sha256(chunk).digest()[: self.id_bytes]

    def recipe(self) -> Column:
        """Return the chunk ids of the ``text`` column, concatenated in order."""

        def compute_recipes(texts: pa.Array) -> list[bytes]:
            return [
                b"".join(map(self.identify, self.cut(text))) for text in as_bytes(texts)
            ]

        return make_text_udf(compute_recipes, "binary")(_text_bytes())

    def distinct_chunks(self, docs: DataFrame) -> DataFrame:
        """Return distinct ``chunk_id, content`` rows, enough to rebuild texts from recipes."""

        def extract_chunks(batch: pa.RecordBatch) -> tuple[list[bytes], list[bytes]]:
            all_chunks = (
                chunk for text in as_bytes(batch["text"]) for chunk in self.cut(text)
            )
            unique_chunks = list(dict.fromkeys(all_chunks))
            return list(map(self.identify, unique_chunks)), unique_chunks

        texts = docs.select(_text_bytes().alias("text"))
        return map_slices(
            texts, extract_chunks, "chunk_id binary, content binary"
        ).distinct()

    def verified(self, docs: DataFrame) -> "Chunking":
        """Return this config with ``id_bytes`` doubled until no chunk ids collide in ``docs``."""
        chunk_id_counts = self.distinct_chunks(docs).groupBy("chunk_id").count()
        if chunk_id_counts.filter("count > 1").isEmpty():
            return self
        if self.id_bytes >= hashlib.sha256().digest_size:
            raise RuntimeError("two different chunks have the same SHA-256 digest")
        return replace(self, id_bytes=2 * self.id_bytes).verified(docs)


def find_exact_duplicates(
    docs: DataFrame, chunking: Chunking = Chunking(), carry: Sequence[Column] = ()
) -> DataFrame:
    """Group rows with byte-identical text and mark the largest id in each group as kept.

    Returns each row's ``doc_id``, its group's ``keep_id`` and ``group_size`` (in rows), a ``kept``
    flag, and the pass-through expressions in ``carry``. Exactly one row per group is kept, even if
    several share the ``keep_id``, which is null only if all ids in the group are null. Null and
    empty texts form one group, long texts are compared in full, other columns are ignored, and
    empty input produces an empty result.
    """
    recipe = chunking.verified(docs).recipe()
    with workspace(docs.sparkSession, "recipes") as ws:
        recipes_df = ws.store(
            docs.select(
                doc_id(),
                recipe.alias("recipe"),
                monotonically_increasing_id().alias("row_no"),
                *carry,
            )
        )
        canonical_row = F.max(struct("doc_id", "row_no")).alias("keeper")
        groups = ws.summarize(recipes_df, ["recipe"], canonical_row)
        report_df = groups.attach(recipes_df, spread_by="row_no").select(
            "doc_id",
            col("keeper.doc_id").alias("keep_id"),
            col("n_rows").alias("group_size"),
            (col("row_no") == col("keeper.row_no")).alias("kept"),
            *docs.select(*carry).columns,
        )
        return persist_result(report_df, "copies")


def _text_bytes() -> Column:
    return coalesce(col("text"), lit("")).cast("binary")
