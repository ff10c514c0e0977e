"""Tests for cleanup of intermediate results in the shared scratch directory."""

from pathlib import Path

import pytest

import corpus_pipeline
from tallyhouse.llm import __main__ as command
from tallyhouse.llm.workspace import persist_result, temporary_results
from tests.support import list_data_files, get_sample_warehouse_path


@pytest.fixture
def shared(monkeypatch, folder) -> Path:
    """Redirect the shared scratch directory to an isolated path for this test."""
    scratch_dir = folder / "shared"
    monkeypatch.setattr(
        "tallyhouse.sources.scratch.shared_folder", lambda spark: scratch_dir
    )
    return Path(scratch_dir.path)


def test_temporary_results_removes_only_results_created_in_its_scope(spark, shared):
    earlier_df = persist_result(spark.range(3), "earlier")
    files_before = list_data_files(shared)
    with temporary_results(spark):
        outer_df = persist_result(spark.range(4), "outer")
        with temporary_results(spark):
            assert persist_result(spark.range(5), "inner").count() == 5
        assert outer_df.count() == 4
    assert list_data_files(shared) == files_before and earlier_df.count() == 3


def test_temporary_results_keeps_tables_and_stops_tracking_on_error(spark, shared):
    with pytest.raises(RuntimeError), temporary_results(spark):
        retained_df = persist_result(spark.range(4), "kept")
        raise RuntimeError("stopped")
    persist_result(spark.range(3), "later")
    assert retained_df.count() == 4 and list(shared.glob("*/later-*"))


def test_cli_writes_report_and_removes_intermediate_results(
    spark, shared, tmp_path, monkeypatch
):
    monkeypatch.setattr(command, "build_session", lambda master: spark)
    command.main(
        ["source_mix", get_sample_warehouse_path("sf0.001"), str(tmp_path / "report")]
    )
    assert list_data_files(tmp_path / "report") and not list_data_files(shared)


def test_pipeline_retains_only_the_pieces_table_backing_its_result(spark, shared):
    packed_df = corpus_pipeline.run_pipeline(
        spark, get_sample_warehouse_path("sf0.001")
    )
    assert [table.name.partition("-")[0] for table in shared.glob("*/*")] == ["pieces"]
    assert not packed_df.isEmpty()
