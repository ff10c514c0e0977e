"""Reports on the rolling forecast, which finance prepares manually each month."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, dayofmonth, expr

from tallyhouse.functions.codes import ALL, parse_integer
from tallyhouse.functions.measures import money_sum, zero_if_null, safe_divide
from tallyhouse.functions.periods import month_label, month_number, to_month_number
from tallyhouse.operators.lines import filter_by_source, filter_not_null
from tallyhouse.operators.rollups import add_total_rows
from tallyhouse.plans.jobs import publish
from tallyhouse.plans.run import Run


def parse_forecasts(plan_figures: DataFrame) -> DataFrame:
    """Parse forecast rows; invalid ``made_on``, ``made_for`` or ``brand_id`` values become null."""
    return filter_by_source(plan_figures, "forecast").select(
        col("dt").try_cast("date").alias("made_on"),
        col("predict_time").try_cast("date").alias("made_for"),
        parse_integer(col("brand_id")).alias("brand_id"),
        "bar_code",
        "gmv",
        "quantity",
    )


def get_month_start_forecasts(plan_figures: DataFrame) -> DataFrame:
    """Return forecasts issued on the 1st, with the target ``month`` number and ``months_ahead``."""
    target_month = to_month_number("made_for")
    return (
        parse_forecasts(plan_figures)
        .filter(dayofmonth("made_on") == 1)
        .withColumns(
            {
                "month": target_month,
                "months_ahead": target_month - to_month_number("made_on"),
            }
        )
    )


def get_next_month_forecast(plan_figures: DataFrame) -> DataFrame:
    """Aggregate one-month-ahead forecasts by month and brand; brand 0 is the total."""
    forecasts = get_month_start_forecasts(plan_figures).filter("months_ahead = 1")
    return (
        add_total_rows(forecasts, "brand_id", ALL)
        .groupBy("brand_id", "month")
        .agg(
            month_label(col("month")).alias("predict_month"),
            month_label(col("month") - 1).alias("dt"),
            money_sum("gmv").alias("predicted_gmv"),
            F.sum("quantity").alias("predicted_quantity"),
        )
        .drop("month")
    )


def get_nearest_forecast(
    plan_figures: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return ``gmv_forecast`` per brand for a period, using each forecast's shortest horizon."""
    return (
        parse_forecasts(plan_figures)
        .filter("made_for > made_on")
        .groupBy("made_on", "made_for", "brand_id")
        .agg(F.sum("gmv").alias("gmv"))
        .withColumn("nearest", F.min("made_for").over(Window.partitionBy("made_on")))
        .filter(
            expr("made_for = nearest") & col("made_for").between(start_date, end_date)
        )
        .groupBy("brand_id")
        .agg(money_sum("gmv").alias("gmv_forecast"))
    )


def compute_forecast_errors(
    plan_figures: DataFrame, sales: DataFrame, run_day: date
) -> DataFrame:
    """Compute forecast error and bias for completed months, by brand and ``months_ahead``.

    Absolute errors are computed per barcode and month so they do not cancel out within a brand.
    """
    forecasts = (
        filter_not_null(
            get_month_start_forecasts(plan_figures), "brand_id", "bar_code", "gmv"
        )
        .filter((col("months_ahead") >= 1) & (col("month") < month_number(run_day)))
        .groupBy("brand_id", "bar_code", "month", "months_ahead")
        .agg(F.sum("gmv").alias("forecast"))
    )
    actuals = sales.groupBy(
        "bar_code", to_month_number("created_at").alias("month")
    ).agg(F.sum("gmv").alias("actual"))
    return (
        forecasts.join(actuals, ["bar_code", "month"], "left")
        .withColumn("actual", zero_if_null("actual"))
        .groupBy("brand_id", "months_ahead")
        .agg(
            count("*").alias("cell_cnt"),
            money_sum("forecast").alias("forecast_gmv"),
            money_sum("actual").alias("actual_gmv"),
            money_sum(expr("abs(forecast - actual)")).alias("abs_error"),
        )
        .withColumn("error_rate", safe_divide("abs_error", "actual_gmv"))
        .withColumn(
            "bias", safe_divide(expr("forecast_gmv - actual_gmv"), "actual_gmv")
        )
    )


def finance_forecast_next_month(
    spark: SparkSession, source: str, **options
) -> DataFrame:
    """Publish the one-month-ahead forecast for each brand and in total."""
    run = Run(spark, source, **options)
    return publish(
        run,
        "finance_forecast_next_month",
        lambda: get_next_month_forecast(run.read("plan_figures")),
    )


def forecast_accuracy(spark: SparkSession, source: str, **options) -> DataFrame:
    """Compare the rolling forecast with actual sales, by brand and forecast horizon."""
    run = Run(spark, source, **options)
    return compute_forecast_errors(run.read("plan_figures"), run.sales(), run.run_day)
