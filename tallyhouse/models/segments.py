"""Segment buyers by recency, frequency and monetary value (RFM) with k-means."""

from datetime import date

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    datediff,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
    to_date,
)

from tallyhouse.functions.codes import decode
from tallyhouse.functions.measures import money_sum_or_zero
from tallyhouse.operators.lines import filter_not_null
from tallyhouse.plans.run import Run
from tallyhouse.reports.repurchase.rhythm import filter_trailing_year
from tallyhouse.sources.scratch import materialize, store, temporary_folder

FEATURE_COLUMNS = {
    "x_recency": "recency",
    "x_orders": "order_cnt",
    "x_spend": "paid_amount",
}
NUM_SEGMENTS = 5
# K-means can produce an empty cluster, in which case it is retried with the next seed.
SEEDS = range(1, 11)


def buyer_profiles(sales: DataFrame, run_day: date) -> DataFrame:
    """Compute each buyer's recency in days, order count and amount paid over the trailing year."""
    return (
        filter_trailing_year(filter_not_null(sales, "user_id"), run_day)
        .groupBy("user_id")
        .agg(
            datediff(lit(run_day), to_date(F.max("created_at"))).alias("recency"),
            count_distinct("order_id").alias("order_cnt"),
            money_sum_or_zero("order_goods_amount").alias("paid_amount"),
        )
    )


def segment_buyers(profiles: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Add a ``segment`` to each profile, numbered from 0 in ascending order of mean spend."""
    profiles = materialize(profiles, "profiles")
    scaled = _standardize_features(profiles)
    if scaled is None:
        return profiles.withColumn("segment", lit(0))
    clustered = _fit_kmeans(scaled, num_segments).transform(_assemble_features(scaled))
    mean_spend = clustered.groupBy("prediction").agg(avg("paid_amount").alias("spend"))
    ranked = sorted(
        mean_spend.collect(), key=lambda cluster: (cluster.spend, cluster.prediction)
    )
    cluster_to_segment = {
        cluster.prediction: rank for rank, cluster in enumerate(ranked)
    }
    segment = decode(col("prediction"), cluster_to_segment)
    return clustered.select(*profiles.columns, segment.alias("segment"))


def buyer_rfm_clusters(spark: SparkSession, source: str, **options) -> DataFrame:
    """Cluster the trailing year's buyers into five segments by recency, frequency and spend."""
    run = Run(spark, source, **options)
    return segment_buyers(buyer_profiles(run.sales(), run.run_day))


def _standardize_features(profiles: DataFrame) -> DataFrame | None:
    """Add log-transformed, z-scored features. Return ``None`` if no feature varies."""
    log_df = profiles.withColumns(
        {
            name: log1p(greatest(raw_col, lit(0)))
            for name, raw_col in FEATURE_COLUMNS.items()
        }
    )
    stats = log_df.agg(
        *(struct(avg(name), stddev_pop(name)) for name in FEATURE_COLUMNS)
    ).first()
    if not any(std for _, std in stats):
        return None
    return log_df.withColumns(
        {
            name: (col(name) - mean) / (std or 1)
            for name, (mean, std) in zip(FEATURE_COLUMNS, stats)
        }
    )


def _fit_kmeans(df: DataFrame, num_segments: int) -> KMeansModel:
    """Fit k-means on distinct points weighted by buyer count, capping k at the number of points."""
    points = df.groupBy(*FEATURE_COLUMNS).agg(count("*").alias("buyers"))
    with temporary_folder(df.sparkSession, "points") as folder:
        points = _assemble_features(
            store(points.sortWithinPartitions(*FEATURE_COLUMNS), folder)
        )
        k = min(num_segments, points.count())
        for seed in SEEDS:
            kmeans = KMeans(
                k=k, seed=seed, weightCol="buyers", initSteps=k, maxIter=30, tol=1e-9
            )
            model = kmeans.fit(points)
            if model.transform(points).select("prediction").distinct().count() == k:
                break
        return model


def _assemble_features(df: DataFrame) -> DataFrame:
    return VectorAssembler(
        inputCols=list(FEATURE_COLUMNS), outputCol="features"
    ).transform(df)
