"""Stage-by-stage tests for the corpus pipeline. Nonsense words stand in for toxic terms."""

from collections import Counter

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tallyhouse.llm.workspace import persist_result
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_text,
)

BOILERPLATE_LINE = "This notice is on nearly every page."
CLEAN = range(100, 300)
TOXIC = range(300, 350)
NEAR_COPIES = range(400, 420)


def write_corpus(spark, corpus_dir, rows: list[tuple], labels: list[tuple]) -> str:
    docs_df = documents(spark, rows, "source").withColumn(
        "n_chars", length("text").cast("long")
    )
    docs_df.write.parquet(f"{corpus_dir}/documents.parquet")
    labels_df = spark.createDataFrame(labels, "doc_id long, toxic int")
    labels_df.write.parquet(f"{corpus_dir}/labels.parquet")
    return str(corpus_dir)


@pytest.fixture
def corpus(spark, tmp_path) -> str:
    rows = [
        *(
            (n, f"{generate_text(n, 900)}\n{BOILERPLATE_LINE}", "abc"[n % 3])
            for n in CLEAN
        ),
        *((n, f"blorg {generate_text(n)} snarfle blorg", "a") for n in TOXIC),
        # Keep near-duplicates on one line, or line deduplication would remove their shared text first.
        *(
            (
                n,
                replace_random_words(generate_text(100, 900).replace("\n", " "), n, 2),
                "b",
            )
            for n in NEAR_COPIES
        ),
        *((*row, None) for row in EDGE_CASE_ROWS),
    ]
    return write_corpus(
        spark, tmp_path, rows, [(n, int(n in TOXIC)) for n in (*CLEAN, *TOXIC)]
    )


def test_each_stage_transforms_previous_stage_output(spark, corpus):
    stage_dfs = [spark.read.parquet(f"{corpus}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(persist_result(stage(spark, stage_dfs[-1], corpus), "test"))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, non_toxic, line_deduped, doc_deduped, mixed, packed = (
        df.collect() for df in stage_dfs
    )

    assert Counter(non_toxic) == Counter(row for row in raw if row.doc_id not in TOXIC)

    assert len(line_deduped) == len(non_toxic)
    assert [
        row.doc_id for row in line_deduped if BOILERPLATE_LINE in (row.text or "")
    ] == [CLEAN[-1]]
    assert all(
        row.n_chars == len(row.text) for row in line_deduped if row.text is not None
    )

    dropped_ids = Counter(row.doc_id for row in line_deduped) - Counter(
        row.doc_id for row in doc_deduped
    )
    assert dropped_ids == Counter([*NEAR_COPIES, 7, None])

    word_counts = Counter()
    for row in mixed:
        word_counts[row.source] += len(row.text.split())
    assert set(mixed) <= set(doc_deduped)
    assert (
        word_counts["b"] / word_counts["a"],
        word_counts["c"] / word_counts["a"],
    ) == pytest.approx((2, 3), rel=0.05)

    first_piece_counts = Counter(piece.doc_id for piece in packed if piece.piece == 0)
    assert first_piece_counts == Counter(row.doc_id for row in mixed)
    assert max(piece.offset + len(piece.ids) // 4 for piece in packed) == 2048


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    result_df = corpus_pipeline.run_pipeline(
        spark, write_corpus(spark, tmp_path, [], [])
    )
    assert result_df.isEmpty() and {"doc_id", "ids", "sequence_id", "offset"} <= set(
        result_df.columns
    )
