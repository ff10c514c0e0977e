"""Tests that jobs return the same results when shuffle outputs are lost mid-run."""

from collections import defaultdict
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import pytest
from pyspark.sql import SparkSession

import corpus_pipeline
from tallyhouse.llm import jobs
from tests.support import assert_rows, get_sample_warehouse_path


@contextmanager
def losing_shuffles(spark: SparkSession, stages_apart: int) -> Iterator[None]:
    """Simulate executor loss by unregistering all shuffle outputs every ``stages_apart`` stages."""
    map_output_tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    status_tracker = spark.sparkContext.statusTracker()
    stop_event = Event()

    def inject_shuffle_loss() -> int:
        n_losses, next_stage = 0, 0
        while not stop_event.wait(0.01):
            stage = max(status_tracker.getActiveStageIds(), default=-1)
            if stage >= next_stage:
                map_output_tracker.removeOutputsOnExecutor("driver")
                n_losses = n_losses + 1
                next_stage = stage + stages_apart
        return n_losses

    with ThreadPoolExecutor(1) as pool:
        loss_count_future = pool.submit(inject_shuffle_loss)
        try:
            yield
        finally:
            stop_event.set()
    assert loss_count_future.result() > 1


@pytest.fixture
def sample() -> str:
    return get_sample_warehouse_path("sf0.01")


@pytest.mark.parametrize("job", [jobs.exact_dedup, jobs.source_mix, jobs.page_texts])
def test_job_returns_same_rows_after_shuffle_loss(spark, sample, job):
    baseline_rows = job(spark, sample).collect()
    with losing_shuffles(spark, stages_apart=3):
        assert_rows(job(spark, sample), baseline_rows)


def test_pipeline_packs_same_pieces_without_gaps_or_overlaps_after_shuffle_loss(
    spark, sample
):
    piece_columns = ["doc_id", "piece", "ids_crc32"]
    baseline_rows = (
        corpus_pipeline.run_pipeline(spark, sample).select(piece_columns).collect()
    )
    with losing_shuffles(spark, stages_apart=7):
        packed_df = corpus_pipeline.run_pipeline(spark, sample)
        spans = packed_df.select("sequence_id", "offset", "length").collect()
    assert_rows(packed_df.select(piece_columns), baseline_rows)
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(spans):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= jobs.SEQUENCE_TOKENS
