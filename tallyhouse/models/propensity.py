"""Predict each buyer's probability of repurchasing in a given month with logistic regression.

The model is trained on consecutive *periods* leading up to that month. Features are computed as of
each period's first day, and the label is whether the buyer purchased during the period. The period
length is the length of the month or half of the history, whichever is shorter.
"""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    ceil,
    col,
    collect_set,
    datediff,
    exists,
    explode,
    lit,
    log1p,
    size,
    to_date,
    transform,
    when,
)

from tallyhouse.functions.periods import month_start
from tallyhouse.operators.lines import filter_not_null
from tallyhouse.operators.rollups import explode_variants, union_all
from tallyhouse.plans.run import Run
from tallyhouse.sources.scratch import materialize

TRAINING_PERIODS = 4
FEATURES = ("recency", "tenure", "active_months", "buying_days", "recent_buying_days")
MONTH_DAYS, RECENT_DAYS = 30, 90
# Features and labels for two synthetic buyers: a recent one who repurchases and a lapsed one who
# does not. They act as a weak prior that matters only when there is very little labelled data.
PSEUDO_OBSERVATIONS = (((1, 1, 1, 1, 1), 1), ((365, 365, 1, 1, 0), 0))


def collect_purchase_days(sales: DataFrame) -> DataFrame:
    """Collect each known buyer's distinct purchase ``days``. The date range bounds the set size."""
    days = collect_set(to_date("created_at")).alias("days")
    return filter_not_null(sales, "user_id").groupBy("user_id").agg(days)


def build_buyer_features(
    buyers: DataFrame, cutoffs: Iterable[date], period_days: int
) -> DataFrame:
    """Build features for each buyer as of each ``cutoff`` after their first purchase.

    ``buyers`` is the output of :func:`collect_purchase_days`. Features use only days before the
    cutoff; ``repurchased`` is the label for the period starting at the cutoff.
    """
    ages, past = col("ages"), col("past")
    months_ago = transform(past, lambda days_ago: ceil(days_ago / MONTH_DAYS))
    return (
        buyers.withColumn("cutoff", explode(lit(list(cutoffs)).cast("array<date>")))
        .withColumn("ages", transform("days", lambda day: datediff("cutoff", day)))
        .withColumn("past", F.filter(ages, lambda days_ago: days_ago > 0))
        .filter(array_min("days") < col("cutoff"))
        .select(
            "user_id",
            "cutoff",
            array_min(past).alias("recency"),
            array_max(past).alias("tenure"),
            size(array_distinct(months_ago)).alias("active_months"),
            size(past).alias("buying_days"),
            size(F.filter(past, lambda days_ago: days_ago <= RECENT_DAYS)).alias(
                "recent_buying_days"
            ),
            exists(ages, lambda days_ago: days_ago.between(1 - period_days, 0))
            .cast("int")
            .alias("repurchased"),
        )
    )


def train(
    training_df: DataFrame, periods_per_month: float = 1.0
) -> LogisticRegressionModel:
    """Fit a logistic regression that predicts ``repurchased`` from the features.

    Purchase odds are assumed to scale with period length, so weighting positive examples by
    ``periods_per_month`` calibrates a model trained on shorter periods to full months.
    """
    buyers = (
        dict(zip(FEATURES, values), repurchased=label)
        for values, label in PSEUDO_OBSERVATIONS
    )
    synthetic_df = training_df.sparkSession.range(1, numPartitions=1).select(
        explode_variants(*buyers)
    )
    weight = when(col("repurchased") == 1, periods_per_month).otherwise(1.0)
    estimator = LogisticRegression(
        labelCol="repurchased",
        weightCol="weight",
        family="binomial",
        regParam=0.01,
        tol=1e-4,
    )
    return estimator.fit(
        _with_feature_vector(
            union_all(training_df, synthetic_df).withColumn("weight", weight)
        )
    )


def score(model: LogisticRegressionModel, df: DataFrame) -> DataFrame:
    """Add ``score``, the probability of a purchase in the month starting at the cutoff."""
    probability = F.round(vector_to_array(col("probability"))[1], 6).alias("score")
    return model.transform(_with_feature_vector(df)).select(*df.columns, probability)


def repurchase_propensity(
    spark: SparkSession,
    source: str,
    training_periods: int | None = TRAINING_PERIODS,
    **options,
) -> DataFrame:
    """Train and save the model, and return buyer scores and labels for the last complete month.

    Training uses only earlier days, so the result is an out-of-time evaluation.
    ``training_periods`` limits the labelled rows to that many of the most recent periods, for all
    buyers; ``None`` uses every period. Features always use the full history before their cutoff.
    """
    run = Run(spark, source, **options)
    month = month_start(run.last_month_end)
    month_days = run.last_month_end.day
    buyers = materialize(collect_purchase_days(run.sales()), "buying-days")
    history_days = (
        month - (buyers.agg(F.min(array_min("days"))).first()[0] or month)
    ).days
    period_days = max(1, min(month_days, history_days // 2))
    offsets = range(period_days, history_days, period_days)[:training_periods]
    training_df = build_buyer_features(
        buyers, (month - timedelta(n) for n in offsets), period_days
    )

    model = train(training_df, month_days / period_days)
    model.write().overwrite().save(model_path(run))
    scored = score(model, build_buyer_features(buyers, [month], month_days))
    return scored.select("user_id", "recency", "repurchased", "score")


def model_path(run: Run) -> str:
    """Return the path of the run's saved model, for use with ``LogisticRegressionModel.load``."""
    return (
        run.folder / "models" / f"repurchase_propensity_{run.last_month_end:%Y_%m}"
    ).path


def _with_feature_vector(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(array(*map(log1p, FEATURES))))
