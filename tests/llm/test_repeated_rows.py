"""Data skew tests on a corpus where most rows are exact duplicates of one row, including its ID."""

from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from tallyhouse.llm.dedup.lines import dedup_lines
from tallyhouse.llm.jaccard.join import drop_near_duplicates
from tallyhouse.llm.mixing import Recipe, mix_documents, plan_mix
from tallyhouse.llm.workspace import workspace
from tests.llm.corpus import documents, generate_text

N_REPEATS, N_OTHERS = 4000, 40
BOILERPLATE_LINE = "a notice that every one of these documents carries"
REPEATED_TEXT = f"{generate_text(0, 400)}\n{BOILERPLATE_LINE}"


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory) -> DataFrame:
    unique_rows = [
        (n, f"{generate_text(n)}\n{BOILERPLATE_LINE}", "web")
        for n in range(1, N_OTHERS + 1)
    ]
    rows = [(None, REPEATED_TEXT, "web")] * N_REPEATS + unique_rows
    path = str(tmp_path_factory.mktemp("repeats") / "documents")
    documents(spark, rows, "source").withColumn("_metadata", lit("mine")).write.parquet(
        path
    )
    return spark.read.parquet(path)


@pytest.fixture(autouse=True)
def shuffles_as_at_scale(setting) -> None:
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.adaptive.enabled", False)


def max_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_sizes = Counter(
        row.task for row in df.withColumn("task", spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_group_summary_join_spreads_duplicates_across_partitions(spark, docs):
    df = docs.select("doc_id", "source")
    with workspace(spark, "test") as ws:
        joined_df = ws.summarize(df, ["source"]).attach_stored(df, "doc_id")
        assert joined_df.columns == ["doc_id", "source", "n_rows"]
        assert max_partition_share(joined_df) < 0.5


def test_line_dedup_spreads_duplicates_across_partitions(docs):
    deduped_df = dedup_lines(docs, batches=1).select("doc_id", "n_dropped")
    expected = {(None, 1): N_REPEATS, (N_OTHERS, 0): 1} | {
        (n, 1): 1 for n in range(1, N_OTHERS)
    }
    assert Counter(map(tuple, deduped_df.collect())) == expected
    assert max_partition_share(deduped_df) < 0.5


def test_mixing_spreads_duplicates_across_shards(docs):
    config = Recipe({"web": 1}, share=0.5)
    plan = plan_mix(docs, config)
    taken, target, copies = plan.agg(
        F.sum("taken"), F.max("target"), F.sum("copies")
    ).first()
    assert taken == pytest.approx(target, rel=0.001)
    assert mix_documents(docs, config).count() == copies
    assert Counter(plan_mix(docs, config).collect()) == Counter(plan.collect())
    assert max_partition_share(plan) < 0.5


def test_drop_near_duplicates_keeps_one_copy_of_identical_rows(docs):
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert Counter(deduped_df.collect()) == Counter(docs.distinct().collect())
