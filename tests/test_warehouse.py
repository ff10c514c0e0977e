"""Tests for reading different warehouse layouts and using the shared scratch directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tallyhouse.plans.run import Run
from tallyhouse.session import fallback_settings
from tallyhouse.sources.scratch import (
    iterate_until_done,
    shared_folder,
    store,
    temporary_folder,
)
from tallyhouse.streaming.sellers import stream_seller_current
from tests.support import assert_rows, physical_plan


@pytest.fixture(params=["partitioned folder", "catalog"])
def other_layout(request, run, tmp_path) -> Run:
    """Build a run over the edge-case warehouse's member table, partitioned by date."""
    writer = run.read("seller_topic").write.partitionBy("dt").mode("overwrite")
    if request.param == "catalog":
        run.spark.sql("CREATE DATABASE IF NOT EXISTS shop")
        writer.saveAsTable("shop.seller_topic")
        return Run(run.spark, "catalog:shop")
    writer.parquet(str(tmp_path / "seller_topic.parquet"))
    return Run(run.spark, str(tmp_path))


def test_snapshot_prunes_partitions_and_keeps_dt_as_string(run, other_layout):
    members_df = other_layout.snapshot("seller_topic")
    assert_rows(members_df, run.snapshot("seller_topic").collect())
    assert (
        "= 2021-04-14"
        in physical_plan(members_df).split("PartitionFilters")[1].splitlines()[0]
    )
    assert other_layout.warehouse.has("seller_topic")
    assert not other_layout.warehouse.has("brand_dim")


def test_streams_read_every_layout(run, other_layout):
    expected = stream_seller_current(run.spark, run.source).collect()
    assert_rows(stream_seller_current(run.spark, other_layout.source), expected)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(settings: dict):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=settings, sparkContext=context)

    assert (
        shared_folder(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///work"})
        ).path
        == "hdfs:///work"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_cluster_session({}))


def test_temporary_folder_is_deleted_on_exit(spark):
    with temporary_folder(spark, "test") as folder:
        assert store(spark.range(3), folder).count() == 3
    assert not folder.exists()


def test_iterate_until_done_keeps_only_final_iteration_output(spark, tmp_path):
    prefix = tmp_path.name + tmp_path.parent.name
    result_df = iterate_until_done(
        spark.range(1),
        lambda df, iteration: df.selectExpr(f"id + {10**iteration} AS id"),
        lambda df: df.first().id > 100,
        prefix,
    )
    assert_rows(result_df, [(111,)])
    final_folder = Path(result_df.inputFiles()[0]).parent.name
    folders = (shared_folder(spark) / "tallyhouse").names()
    assert [name for name in folders if name.startswith(prefix)] == [final_folder]


def test_fallback_settings_preserve_session_config_and_are_unset_on_exit(spark):
    settings = {"spark.sql.shuffle.partitions": "3", "spark.tallyhouse.example": "on"}
    with fallback_settings(spark, settings):
        assert [spark.conf.get(key) for key in settings] == ["8", "on"]
    assert spark.conf.get("spark.tallyhouse.example", None) is None
