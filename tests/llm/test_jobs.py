"""Tests for the jobs on a sample corpus, validated against reference SQL or held-out labels."""

import html
import re
import zlib

import pytest
from pyspark.sql.functions import col, when

from tallyhouse.llm import __main__ as command
from tallyhouse.llm import jobs
from tests.llm.corpus import assert_matches_sql
from tests.support import assert_rows, get_sample_warehouse_path


@pytest.fixture
def sample() -> str:
    return get_sample_warehouse_path("sf0.01")


@pytest.mark.parametrize(
    "job", [jobs.line_dedup, jobs.exact_dedup, jobs.jaccard_groups]
)
def test_job_matches_reference_sql(spark, sample, job):
    assert_matches_sql(job(spark, sample), sample, job.__name__)


def test_rule_verdicts_match_reference_counts_and_labels(spark, sample):
    verdicts_df = jobs.rule_verdicts(spark, sample)
    assert_matches_sql(
        verdicts_df.drop("base_failed", "kept", "posterior"), sample, "base_statistics"
    )
    labelled_pdf = verdicts_df.join(
        jobs.read_table(spark, sample, "labels"), "doc_id"
    ).toPandas()
    failed = (labelled_pdf.n_words < 10) | (
        5 * labelled_pdf.n_repeat_words > labelled_pdf.n_words
    )
    assert (labelled_pdf.base_failed == failed).all() and not labelled_pdf.kept[
        failed
    ].any()
    assert (labelled_pdf.kept == labelled_pdf.quality)[~failed].mean() > 0.98


@pytest.mark.parametrize(
    ("job", "label", "folds", "fold", "threshold"),
    [
        (jobs.toxicity_scores, "toxic", 5, 0, 0.5),
        (jobs.quality_scores, "quality", 4, 2, 0.7),
    ],
)
def test_classifier_accuracy_on_held_out_labels(
    spark, job, label, folds, fold, threshold
):
    source_path = get_sample_warehouse_path("sf0.1")
    labelled_pdf = (
        job(spark, source_path)
        .join(jobs.read_table(spark, source_path, "labels"), "doc_id")
        .toPandas()
    )
    assert labelled_pdf.held_out.tolist() == [
        zlib.crc32(b"%d" % n) % folds == fold for n in labelled_pdf.doc_id
    ]
    assert (labelled_pdf.predicted == (labelled_pdf.score >= threshold)).all()
    holdout_pdf = labelled_pdf[labelled_pdf.held_out]
    is_correct = holdout_pdf.predicted == holdout_pdf[label]
    assert (
        is_correct.mean() > 0.98
        and is_correct.groupby(holdout_pdf[label]).mean().min() > 0.9
    )


@pytest.mark.parametrize(
    ("job", "label", "holdout"),
    [
        (jobs.toxicity_scores, "toxic", jobs.TOXICITY_HOLDOUT),
        (jobs.quality_scores, "quality", jobs.QUALITY_HOLDOUT),
    ],
)
def test_scores_ignore_held_out_labels_and_metadata_columns(
    spark, sample, tmp_path, job, label, holdout
):
    flipped_label = when(jobs.is_held_out(*holdout), 1 - col(label)).otherwise(
        col(label)
    )
    labels_df = jobs.read_table(spark, sample, "labels").withColumn(
        label, flipped_label
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    docs_df = (
        jobs.read_table(spark, sample, "documents")
        .select("doc_id", "text")
        .repartition(3)
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    expected_scores = job(spark, sample).select("doc_id", "score").collect()
    assert_rows(job(spark, str(tmp_path)).select("doc_id", "score"), expected_scores)


def test_page_texts_extracts_article_text(spark, sample):
    expected = []
    for page in jobs.read_table(spark, sample, "pages").collect():
        article = page.html.partition("<article>")[2].partition("</article>")[0]
        blocks = (
            html.unescape(re.sub("<.*?>", "", part)) for part in article.split("<p>")
        )
        text = "\n".join(" ".join(block.split()) for block in blocks if block.strip())
        expected.append((page.page_id, page.url, text, len(text)))
    assert_rows(jobs.page_texts(spark, sample), expected)


def test_cli_writes_report(spark, sample, tmp_path, monkeypatch):
    monkeypatch.setattr(command, "build_session", lambda master: spark)
    command.main(["token_counts", sample, str(tmp_path / "report")])
    report_pdf = spark.read.parquet(str(tmp_path / "report")).toPandas()
    assert (
        len(report_pdf) == 1000
        and (report_pdf.over_limit == (report_pdf.n_tokens > 4096)).all()
    )
