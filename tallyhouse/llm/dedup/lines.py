"""Line-level deduplication of boilerplate such as notices, menus and licence lines.

Text is split on ``\\n``; empty text has one empty line. A line's *key* is the line with leading and
trailing ASCII whitespace stripped and A-Z lowercased. Keys are compared by 128-bit hash, so the
full text is shuffled only once, to join it with the line numbers to drop.
"""

from itertools import pairwise

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    lit,
    percentile_approx,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyhouse.llm.dedup.line_index import LineIndex
from tallyhouse.llm.texts import as_bytes, doc_id, map_slices, sanitize_text
from tallyhouse.llm.workspace import (
    MIN_SLICE_ROWS,
    KeyedTable,
    find_hot_document_keys,
    persist_result,
    workspace,
)
from tallyhouse.operators.joins import find_skew


def dedup_lines(
    docs: DataFrame,
    *,
    min_length: int = 20,
    min_docs: int = 3,
    batches: int = 4,
    index: LineIndex | None = None,
) -> DataFrame:
    """Deduplicate repeated lines, keeping each only in the largest-id document that contains it.

    Returns each input ``row`` as a struct, with its ``doc_id``, deduplicated ``text``, ``n_lines``
    and ``n_dropped``. Rows with the same id, including null, count as one document, and null sorts
    lowest. The document that keeps a line retains every occurrence of it. Null text is treated as
    one empty line, long texts are read in full, other columns are preserved in ``row`` regardless
    of name, and empty input produces an empty result.

    Args:
        min_length: minimum key length in code points; lines with shorter keys are always kept.
        min_docs: minimum number of documents a line must appear in to count as repeated.
        batches: number of id ranges to split the documents into for indexing. The largest ids are
            indexed first, so lines they resolve are pruned from all later batches.
        index: persistent index for deduplicating ``docs`` together with documents from earlier
            calls. Its ``min_docs`` takes precedence, and earlier results are not updated. Defaults
            to a temporary index for this call.
    """
    keyed_df = docs.select(
        struct("*").alias("row"),
        doc_id(),
        xxhash64(sanitize_text()).alias("text_hash"),
        sanitize_text().alias("text"),
    )
    with workspace(docs.sparkSession, "lines") as ws:
        lines = ws.store(_compute_line_keys(keyed_df.drop("row"), min_length))
        index = index or LineIndex(ws.folder / "index", min_docs=min_docs)
        for batch_filter in _split_id_ranges(lines, batches):
            index.add(lines.filter(batch_filter))
        (join_key,) = find_skew(lines, ["key"], min_rows=MIN_SLICE_ROWS)
        repeated_lookup = KeyedTable(ws.store(index.repeated_lines()), join_key)
        lines_to_drop = (
            repeated_lookup.attach_stored(lines, "doc_id")
            .filter("doc_id IS DISTINCT FROM keeper")
            .groupBy("doc_id", "text_hash")
            .agg(collect_set("line_no").alias("lost"))
        )
        lines_to_drop = persist_result(lines_to_drop, "lost-lines")

    drop_lookup = KeyedTable(
        lines_to_drop.hint("shuffle_hash"), find_hot_document_keys(keyed_df)
    )
    split_df = drop_lookup.attach_stored(keyed_df, "doc_id", "left").select(
        "row",
        "doc_id",
        split(sanitize_text("row.text"), "\n").alias("lines"),
        coalesce("lost", array().cast("array<int>")).alias("lost"),
    )
    keep_indices = array_except(sequence(lit(0), size("lines") - 1), "lost")
    return split_df.select(
        "row",
        "doc_id",
        array_join(transform(keep_indices, lambda i: col("lines")[i]), "\n").alias(
            "text"
        ),
        size("lines").cast("long").alias("n_lines"),
        size("lost").cast("long").alias("n_dropped"),
    )


def drop_repeated_lines(docs: DataFrame, **options) -> DataFrame:
    """Apply :func:`dedup_lines` to ``docs``, updating ``text`` only where lines were dropped."""
    text = when(col("n_dropped") > 0, col("text")).otherwise(col("row.text"))
    updated_row = col("row").withField("text", text).alias("row")
    return dedup_lines(docs, **options).select(updated_row).select("row.*")


def _compute_line_keys(docs: DataFrame, min_length: int) -> DataFrame:
    def hash_lines(batch: pa.RecordBatch) -> tuple:
        row_indices, line_numbers, keys = [], [], []
        for row_index, text in enumerate(as_bytes(batch["text"])):
            for line_number, line in enumerate(
                map(bytes.strip, text.lower().split(b"\n"))
            ):
                # UTF-8 uses at most four bytes per code point, so most lines can skip decoding.
                if len(line) >= 4 * min_length or len(line.decode()) >= min_length:
                    row_indices.append(row_index)
                    line_numbers.append(line_number)
                    keys.append(xxhash.xxh3_128_digest(line))
        ids = batch.select(["doc_id", "text_hash"]).take(
            pa.array(row_indices, pa.int32())
        )
        return *ids.columns, line_numbers, keys

    return map_slices(
        docs, hash_lines, "doc_id long, text_hash long, line_no int, key binary"
    )


def _split_id_ranges(lines: DataFrame, batches: int) -> list[Column]:
    """Return filters that split all lines into similarly sized id ranges, largest ids first."""
    id_col = col("doc_id")
    quantiles = [batch / batches for batch in range(1, batches)]
    bounds = (
        lines.agg(percentile_approx(id_col, quantiles)).first()[0]
        if quantiles
        else None
    )
    if not bounds:
        return [lit(True)]
    bounds = sorted(set(bounds), reverse=True)
    inner_ranges = (
        (id_col <= upper) & (id_col > lower) for upper, lower in pairwise(bounds)
    )
    return [id_col > bounds[0], *inner_ranges, (id_col <= bounds[-1]) | id_col.isNull()]
