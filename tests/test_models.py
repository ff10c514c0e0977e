"""Test the ML models for accuracy on holdout months and for data leakage."""

from datetime import date, datetime

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.ml.classification import LogisticRegressionModel

from tallyhouse.models.forecast import brand_sales_forecast, forecast_month
from tallyhouse.models.propensity import (
    build_buyer_features,
    collect_purchase_days,
    model_path,
    repurchase_propensity,
    score,
)
from tallyhouse.models.segments import buyer_rfm_clusters, segment_buyers
from tallyhouse.plans.run import Run
from tests.support import (
    assert_matches_sql,
    assert_rows,
    make_sale,
    get_sample_warehouse_path,
    get_sql_path,
    write_warehouse,
)

# Each model's prediction column and the reference SQL file for its remaining columns.
MODELS = {
    brand_sales_forecast: ("predicted_gmv", "brand_month_sales"),
    repurchase_propensity: ("score", "buyer_outcomes"),
    buyer_rfm_clusters: ("segment", "buyer_profiles"),
}


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    n_pos, n_neg = labels.sum(), (1 - labels).sum()
    return (scores.rank()[labels == 1].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )


@pytest.fixture
def one_sale(tmp_path) -> str:
    return write_warehouse(tmp_path, order_goods=[make_sale(at="2021-02-10")])


@pytest.mark.parametrize("warehouse", ["awkward", "one_sale", "empty"])
@pytest.mark.parametrize("job", MODELS)
def test_model_returns_all_rows_with_valid_predictions(spark, request, job, warehouse):
    source, (prediction_col, sql_name) = request.getfixturevalue(warehouse), MODELS[job]
    result = job(spark, source)
    assert_matches_sql(
        result.drop(prediction_col), source, get_sql_path(job, sql_name).read_text()
    )
    assert all(
        np.isfinite(value) and value >= 0
        for (value,) in result.select(prediction_col).collect()
    )


@pytest.mark.parametrize("job", [brand_sales_forecast, repurchase_propensity])
def test_holdout_month_does_not_leak_into_predictions(spark, tmp_path, job):
    source = get_sample_warehouse_path("sf0.01")
    order_lines = pq.read_table(f"{source}/order_goods.parquet")
    history = order_lines.filter(pc.field("created_at") < datetime(2021, 3, 1))
    pq.write_table(history, tmp_path / "order_goods.parquet")
    with_holdout_df = job(spark, source)
    without_holdout_df = job(spark, str(tmp_path))
    columns = [with_holdout_df.columns[0], MODELS[job][0]]
    assert_rows(
        without_holdout_df.select(columns), with_holdout_df.select(columns).collect()
    )


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_propensity_beats_recency_baseline_and_is_calibrated(spark, size):
    buyers = repurchase_propensity(spark, get_sample_warehouse_path(size)).toPandas()
    recency_auc = compute_roc_auc(-buyers.recency, buyers.repurchased)
    assert compute_roc_auc(buyers.score, buyers.repurchased) > recency_auc
    assert buyers.score.mean() == pytest.approx(buyers.repurchased.mean(), abs=0.05)
    assert buyers.score.between(0, 1).all()


def test_saved_propensity_model_reproduces_scores(spark, run):
    scored_df = repurchase_propensity(spark, run.source, output=run.output)
    model = LogisticRegressionModel.load(model_path(run))
    rescored_df = score(
        model,
        build_buyer_features(
            collect_purchase_days(run.sales()), [date(2021, 3, 1)], 31
        ),
    )
    assert_rows(
        rescored_df.select("user_id", "score"),
        scored_df.select("user_id", "score").collect(),
    )


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_forecast_beats_last_month_baseline(spark, size):
    brands = (
        brand_sales_forecast(spark, get_sample_warehouse_path(size))
        .toPandas()
        .astype(float)
    )
    forecast_error = (brands.predicted_gmv - brands.actual_gmv).abs().sum()
    assert forecast_error < (brands.last_month_gmv - brands.actual_gmv).abs().sum()


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_segments_are_compact_and_ordered_by_spend(spark, size):
    buyers = (
        buyer_rfm_clusters(spark, get_sample_warehouse_path(size))
        .toPandas()
        .astype(float)
    )
    features = np.log1p(buyers[["recency", "order_cnt", "paid_amount"]].clip(lower=0))
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(buyers.segment).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert buyers.groupby("segment").paid_amount.mean().is_monotonic_increasing

    sq_distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[
        np.arange(len(buyers)), buyers.segment.astype(int)
    ]
    assert (sq_distances.argmin(axis=1) == buyers.segment).mean() >= 0.95
    assert assigned_sq_distances.sum() <= 0.35 * (features.to_numpy() ** 2).sum()


@pytest.mark.parametrize(
    ("amounts", "n_segments"),
    [
        ([1, *(1000 + n / 100 for n in range(1, 201))], 5),
        ([1, 9, 9], 2),
        ([1, 2, 3, 4, 4], 4),
    ],
    ids=["a tight crowd and an outlier", "two points", "four points"],
)
def test_segmentation_separates_near_identical_or_few_distinct_points(
    spark, amounts, n_segments
):
    profiles = spark.createDataFrame(
        [(user, 7, 1, float(amount)) for user, amount in enumerate(amounts)],
        "user_id long, recency int, order_cnt long, paid_amount double",
    )
    segments = [
        buyer.segment for buyer in segment_buyers(profiles).orderBy("user_id").collect()
    ]
    assert segments == sorted(segments) and set(segments) == set(range(n_segments))


def test_propensity_model_trains_on_single_month_of_history(spark, tmp_path):
    order_lines = pq.read_table(
        f"{get_sample_warehouse_path('sf0.1')}/order_goods.parquet"
    )
    recent_lines = order_lines.filter(pc.field("created_at") >= datetime(2021, 2, 1))
    pq.write_table(recent_lines, tmp_path / "order_goods.parquet")
    run = Run(spark, str(tmp_path), output=str(tmp_path / "output"))
    buyers = repurchase_propensity(spark, run.source, output=run.output).toPandas()
    recency_auc = compute_roc_auc(-buyers.recency, buyers.repurchased)
    assert compute_roc_auc(buyers.score, buyers.repurchased) > recency_auc - 0.02
    assert buyers.score.mean() == pytest.approx(buyers.repurchased.mean(), abs=0.12)
    assert LogisticRegressionModel.load(model_path(run))


def test_training_limit_is_configurable(spark, awkward):
    limited, unlimited = (
        sorted(repurchase_propensity(spark, awkward, n).collect()) for n in (1, None)
    )
    assert [row[:-1] for row in limited] == [
        row[:-1] for row in unlimited
    ] and limited != unlimited


def test_forecast_learns_growth_from_short_history(table):
    monthly_sales = (
        make_sale(at=f"2020-0{month}-01", gmv=100 * 2**month) for month in range(1, 7)
    )
    (brand,) = forecast_month(
        table("order_goods", *monthly_sales), date(2020, 6, 30)
    ).collect()
    assert brand.last_month_gmv < brand.predicted_gmv < 1.1 * float(brand.actual_gmv)
