"""A one-month-ahead sales forecast for each own brand.

A brand's run rate (GMV per day) is averaged over several trailing windows. One ridge regression
across all brands and months fits the residual from the mean of those run rates, which also captures
the shop's growth; with little history it shrinks towards that mean. The forecast is a weighted
average of this blend and the naive baseline, last month's sales. Planners need it never to do much
worse than that baseline, so the weight minimizes the worst monthly error in a rolling backtest.
"""

from collections.abc import Iterable
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    dayofmonth,
    greatest,
    lag,
    last_day,
    lit,
    map_from_arrays,
    when,
)

from tallyhouse.functions.codes import is_own_brand
from tallyhouse.functions.measures import (
    money_sum_or_zero,
    zero_if_null,
    safe_divide,
    total,
)
from tallyhouse.functions.periods import (
    month_number_to_date,
    month_number,
    to_month_number,
)
from tallyhouse.operators.lines import filter_not_null
from tallyhouse.operators.series import fill_gaps
from tallyhouse.plans.run import Run
from tallyhouse.sources.scratch import materialize

# Run-rate projection columns and their trailing window lengths in months.
PROJECTIONS = {"at_month_pace": 1, "at_quarter_pace": 3, "at_year_pace": 12}
# Strength of the shrinkage towards the mean run rate, measured in average brand-months.
RIDGE = 1.0
# Candidate weights for last month's sales in the forecast, backtested on earlier months.
LAST_MONTH_SHARES = [step / 10 for step in range(10)]


def build_brand_history(sales: DataFrame, last_month: date) -> DataFrame:
    """Return monthly GMV and run-rate projections per own brand, excluding its first month."""
    monthly_gmv = (
        filter_not_null(sales, "brand_id")
        .filter(is_own_brand())
        .groupBy("brand_id", to_month_number("created_at").alias("month"))
        .agg(money_sum_or_zero("gmv").alias("gmv"))
    )
    days_in_month = dayofmonth(last_day(month_number_to_date(col("month"))))
    run_rate = greatest(col("gmv").cast("double"), lit(0)) / days_in_month
    brand_window = Window.partitionBy("brand_id").orderBy("month")
    projections = {
        name: days_in_month
        * avg(run_rate).over(brand_window.rowsBetween(-lookback, -1))
        for name, lookback in PROJECTIONS.items()
    }
    return (
        fill_gaps(
            monthly_gmv, ["brand_id"], "month", month_number(last_month), zeros=["gmv"]
        )
        .withColumns({"last_month_gmv": lag("gmv").over(brand_window), **projections})
        .filter("last_month_gmv IS NOT NULL")
    )


def forecast_month(sales: DataFrame, month: date) -> DataFrame:
    """Return each own brand's ``predicted_gmv`` for ``month``, trained on earlier months only."""
    history = materialize(build_brand_history(sales, month), "brand-history")
    history = history.withColumn("blend", _blend_projections(history))

    def predict(weight: float) -> Column:
        weighted_avg = weight * col("last_month_gmv") + (1 - weight) * col("blend")
        return greatest(weighted_avg, lit(0.0))

    def relative_error(weight: float) -> Column:
        model_error, naive_error = (
            F.sum(F.abs(predict(w) - col("gmv"))) for w in (weight, 1)
        )
        return zero_if_null(safe_divide(model_error, naive_error))

    is_past = col("month") < month_number(month)
    backtest = (
        history.filter(is_past)
        .groupBy("month")
        .agg(*map(relative_error, LAST_MONTH_SHARES))
    )
    errors = np.reshape(backtest.drop("month").collect(), (-1, len(LAST_MONTH_SHARES)))
    best_weight = LAST_MONTH_SHARES[errors.max(axis=0, initial=0).round(9).argmin()]
    return history.filter(~is_past).select(
        "brand_id",
        "last_month_gmv",
        col("gmv").alias("actual_gmv"),
        F.round(predict(best_weight), 2).alias("predicted_gmv"),
    )


def brand_sales_forecast(spark: SparkSession, source: str, **options) -> DataFrame:
    """Forecast each own brand's sales for the last complete month, alongside actual sales."""
    run = Run(spark, source, **options)
    return forecast_month(run.sales(), run.last_month_end)


def _blend_projections(history: DataFrame) -> Column:
    """Blend each row's projections using a ridge regression fitted on the preceding months.

    The normal equations are aggregated per month in one pass; their running totals give each fit.
    """
    projections = list(map(col, PROJECTIONS))
    mean_projection = sum(projections) / len(projections)
    # Variance grows with monthly sales volume, so downweight large months.
    weight = when(mean_projection > 0, 1 / mean_projection)

    def weighted_sums(values: Iterable[Column]) -> Column:
        return array(*(total(weight * value) for value in values))

    normal_equations = history.groupBy("month").agg(
        count(weight),
        weighted_sums(x_i * x_j for x_i in projections for x_j in projections),
        weighted_sums(x * (col("gmv") - mean_projection) for x in projections),
    )
    months, monthly_coefs = [], []
    n_rows = 0
    xtx = np.zeros((len(projections), len(projections)))
    xty = np.zeros(len(projections))
    for month, month_rows, month_xtx, month_xty in sorted(normal_equations.collect()):
        penalty = (
            RIDGE
            * (xtx.diagonal().mean() + 1)
            / (n_rows + 1)
            * np.eye(len(projections))
        )
        months.append(month)
        monthly_coefs.append(
            (1 / len(projections) + np.linalg.solve(xtx + penalty, xty)).tolist()
        )
        n_rows += month_rows
        xtx += np.reshape(month_xtx, xtx.shape)
        xty += month_xty
    coefs = map_from_arrays(
        lit(months).cast("array<int>"), lit(monthly_coefs).cast("array<array<double>>")
    )[col("month")]
    return sum(coefs[i] * projection for i, projection in enumerate(projections))
