"""Test the reusable operators on inputs small enough to verify by hand or by brute force."""

import random
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, spark_partition_id

from tallyhouse.operators.changes import (
    changed_columns,
    diff,
    apply_changes,
    deduplicate_rows,
)
from tallyhouse.operators.joins import (
    broadcast_if_small,
    find_skew,
    join_dimension,
    with_row_hash,
)
from tallyhouse.operators.rollups import distinct_rollup, merge_summaries, subtotal_cube
from tallyhouse.operators.series import fill_gaps
from tallyhouse.operators.snapshots import (
    join_as_of,
    latest_snapshot,
    filter_month_ends,
    build_validity_periods,
)
from tests.support import assert_rows, physical_plan


def days(spark, *values):
    return spark.createDataFrame([(value,) for value in values], "dt string")


@pytest.mark.parametrize(
    ("day", "expected"), [(14, ["2021-04-13"]), (16, ["2021-04-13"]), (17, [])]
)
def test_latest_snapshot_looks_back_at_most_three_days(spark, day, expected):
    result = latest_snapshot(
        days(spark, "2021-04-12", "2021-04-13"), date(2021, 4, day)
    )
    assert [row.dt for row in result.collect()] == expected


def test_filter_month_ends_handles_leap_years(spark):
    result = filter_month_ends(
        days(spark, "2020-02-28", "2020-02-29", "2021-02-28", "2021-03-30")
    )
    assert_rows(result, [("2020-02-29",), ("2021-02-28",)])


def test_reverted_value_starts_new_validity_period(spark):
    levels = [None, None, 2, None]
    snapshots = spark.createDataFrame(
        [(1, f"2021-01-0{day}", level) for day, level in enumerate(levels, start=1)],
        "id int, dt string, level int",
    )
    jan = [None, *(date(2021, 1, day) for day in range(1, 5))]
    assert_rows(
        build_validity_periods(snapshots, "id", ["level"]),
        [
            (1, jan[1], jan[3], jan[2], None, 2),
            (1, jan[3], jan[4], jan[3], 2, 1),
            (1, jan[4], None, jan[4], None, 1),
        ],
    )


def test_as_of_join_uses_latest_snapshot_even_if_value_is_null(spark):
    snapshots = spark.createDataFrame(
        [(1, "2021-01-02", "north"), (1, "2021-01-04", None)],
        "id int, dt string, area string",
    )
    df = spark.createDataFrame(
        [(1, date(2021, 1, day)) for day in range(1, 6)], "id int, day date"
    )
    areas = [
        row.area for row in join_as_of(df, snapshots, "id", "day").sort("day").collect()
    ]
    assert areas == [None, "north", "north", None, None]


def test_fill_gaps_zero_fills_and_forward_fills_up_to_last_period(spark):
    series = spark.createDataFrame(
        [("a", 1, 5, 5), ("a", 3, 2, 7), ("a", 9, 1, 8), ("b", 5, 1, 1)],
        "key string, period int, flow int, level int",
    )
    assert_rows(
        fill_gaps(series, ["key"], "period", 4, zeros=["flow"]),
        [("a", 1, 5, 5), ("a", 2, 0, 5), ("a", 3, 2, 7), ("a", 4, 0, 7)],
    )


def test_merge_summaries_matches_null_keys(spark):
    left = spark.createDataFrame([(None, 1), ("a", 2)], "key string, x int")
    right = spark.createDataFrame([(None, 3), ("b", 4)], "key string, y int")
    assert_rows(
        merge_summaries(["key"], left, right),
        [(None, 1, 3), ("a", 2, None), ("b", None, 4)],
    )


def test_applying_diff_produces_new_rows_and_is_idempotent(spark):
    schema = "id int, b string, a string"
    old_df = spark.createDataFrame(
        [(1, None, None), (2, "", "x"), (3, "gone", None)], schema
    )
    new_df = spark.createDataFrame(
        [(1, None, None), (2, None, "X"), (4, None, None)], schema
    )
    changes = diff(old_df, new_df, ["id"])
    assert_rows(
        changes.select("id", "action", changed_columns(new_df.columns)),
        [(2, "update", "a,b"), (3, "delete", None), (4, "insert", None)],
    )
    assert_rows(apply_changes(old_df, changes, ["id"]), new_df.collect())
    assert_rows(apply_changes(new_df, changes, ["id"]), new_df.collect())


def test_deduplicate_rows_removes_only_exact_duplicates(spark):
    distinct_rows = [(1, None), (1, ""), (1, "a"), (1, "A"), (None, None), (None, "a")]
    df = spark.createDataFrame(distinct_rows * 2, "id int, a string")
    assert_rows(deduplicate_rows(df, ["id"], tasks=3), distinct_rows)


def test_heavily_duplicated_rows_are_deduplicated_before_repartitioning(
    spark, monkeypatch
):
    df = spark.range(30_000).selectExpr("least(id, 2) AS id", "id % 2 AS a")
    original_repartition = type(df).repartition
    row_counts = []

    def spy_repartition(input_df, *args):
        row_counts.append(input_df.count())
        return original_repartition(input_df, *args)

    monkeypatch.setattr(type(df), "repartition", spy_repartition)
    assert_rows(deduplicate_rows(df, ["id"], tasks=3), [(0, 0), (1, 1), (2, 0), (2, 1)])
    assert row_counts == [4]


@pytest.fixture(scope="module")
def facts(spark):
    rng = random.Random(5)
    rows = [
        (
            rng.randrange(40),
            rng.randint(1, 4),
            rng.choice("ab"),
            rng.choice([None, *range(30)]),
        )
        for _ in range(600)
    ]
    return spark.createDataFrame(rows, "day int, brand int, kind string, user int")


def test_subtotal_cube_matches_builtin_cube(facts):
    expected_df = facts.cube("brand", "kind").agg(F.sum("day"), count_distinct("user"))
    total_labels = {"brand": 0, "kind": "all"}
    cube = subtotal_cube(
        facts, [], total_labels, {"users": col("user")}, {"days": col("day")}
    )
    assert_rows(cube, expected_df.fillna(total_labels).collect())


def test_distinct_rollup_matches_separate_count_per_grouping_set(facts):
    periods = {"long": expr("day - day % 20"), "short": expr("day - day % 5")}
    levels = {"brand": ["brand"], "shop": []}
    expected = [
        (row.kind, grain, row.period, level, row.asDict().get("brand"), row.users)
        for grain, period in periods.items()
        for level, columns in levels.items()
        for row in facts.groupBy("kind", period.alias("period"), *columns)
        .agg(count_distinct("user").alias("users"))
        .collect()
    ]
    rollup = distinct_rollup(
        facts, ["kind"], "day", periods, levels, {"users": col("user")}
    )
    assert_rows(rollup, expected)


@pytest.fixture
def skewed(spark, tmp_path):
    """Return 90,000 rows: 1/3 duplicates of one row, 1/6 with null keys, 1/2 with unique keys."""
    spark.range(90_000, numPartitions=2).selectExpr(
        "if(id % 3 = 0, 0, id) AS id",
        "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 6 != 1 THEN id END AS key",
    ).write.parquet(str(tmp_path / "skewed"))
    return with_row_hash(spark.read.parquet(str(tmp_path / "skewed")), "id")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_lookup_matches_unsalted_join(skewed, how):
    lookup_df = skewed.groupBy("key").count().filter("key IS NULL OR key % 5 != 0")
    (key_skew,) = find_skew(skewed, ["key"])
    salted_df = key_skew.lookup(skewed, lookup_df, how)
    expected_df = skewed.join(
        lookup_df.toDF("other", "count"), expr("key <=> other"), how
    ).drop("other")
    assert len(key_skew.hot) == 2
    assert salted_df.columns == expected_df.columns
    assert (
        salted_df.exceptAll(expected_df).isEmpty()
        and expected_df.exceptAll(salted_df).isEmpty()
    )


def test_salted_lookup_balances_partitions(skewed, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.adaptive.enabled", False)
    (key_skew,) = find_skew(skewed, ["key"])
    joined_df = key_skew.lookup(skewed, skewed.groupBy("key").count())
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 1.6 * 90_000 / 8


@pytest.mark.parametrize(("name_length", "is_broadcast"), [(10, True), (10**6, False)])
def test_dimension_broadcast_depends_on_measured_size(
    spark, skewed, name_length, is_broadcast
):
    dim_df = spark.range(50).selectExpr(
        "id AS key", f"repeat('x', {name_length} + int(id)) AS name"
    )
    plan = physical_plan(skewed.join(broadcast_if_small(dim_df), "key"))
    assert ("BroadcastHashJoin" in plan) == is_broadcast


def test_join_dimension_salts_hot_keys_when_too_large_to_broadcast(
    spark, skewed, setting, monkeypatch
):
    monkeypatch.setattr("tallyhouse.operators.joins.MAX_BROADCAST_BYTES", -1)
    setting("spark.sql.adaptive.enabled", False)
    dim_df = spark.range(50).selectExpr("id AS key", "'known' AS name")
    joined_df = join_dimension(skewed.drop("row_hash"), dim_df, ["key"], "id", "left")
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 90_000 and max(partition_sizes) < 1.6 * 90_000 / 8
