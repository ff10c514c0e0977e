"""Year-to-date and month-to-date sales. All years use the same cutoff day so they are comparable."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    explode,
    expr,
    lit,
    month,
    row_number,
    to_date,
    trunc,
    when,
)

from tallyhouse.functions.codes import ALL, has_barcode
from tallyhouse.functions.measures import (
    MONEY_TYPE,
    positive_or_null,
    money_sum_or_zero,
    zero_if_null,
    safe_divide,
)
from tallyhouse.functions.periods import (
    ONE_DAY,
    REPORT_START_DATE,
    is_before_calendar_day,
    is_in_date_range,
    year_start,
)
from tallyhouse.operators.lines import filter_not_null, exclude_brands
from tallyhouse.operators.rollups import explode_ids, union_all
from tallyhouse.operators.series import build_date_spine
from tallyhouse.plans.jobs import publish
from tallyhouse.plans.run import Run

# Nested periods, from outermost to innermost: full year, year to date and month to date.
PERIODS = ("y", "ytd", "mtd")

# Metric names mapped to the source columns to sum or count distinct values of.
SUM_COLUMNS = {
    "gmv": "gmv",
    "pay_amount": "order_goods_amount",
    "quantity": "count_coll",
}
DISTINCT_COUNT_COLUMNS = {"buyer_cnt": "user_id", "order_cnt": "order_id"}


def compute_period_totals(
    lines: DataFrame, keys: Sequence[str], run_day: date
) -> DataFrame:
    """Aggregate sales, buyers and orders by ``keys`` and year: full year (``_y``), ``_ytd`` and ``_mtd``.

    The to-date periods end before the run day's month and day, so MTD metrics are 0 on the 1st.
    The periods are nested, so each line, buyer or order is tagged only with its innermost period.
    """
    depth = (
        when(~is_before_calendar_day("created_at", run_day), PERIODS.index("y"))
        .when(month("created_at") < run_day.month, PERIODS.index("ytd"))
        .otherwise(PERIODS.index("mtd"))
    )
    lines = lines.withColumns({"stat_year": F.year("created_at"), "depth": depth})
    keys = [*keys, "stat_year"]
    sums = lines.groupBy(*keys, "depth").agg(
        *(F.sum(column).alias(name) for name, column in SUM_COLUMNS.items())
    )
    distinct_counts = (
        filter_not_null(lines.select(*keys, "depth", _explode_ids()), "id")
        .groupBy(*keys, "counter", "id")
        .agg(F.max("depth").alias("depth"))
        .groupBy(*keys, "depth")
        .agg(
            *(
                count_if(col("counter") == i).alias(name)
                for i, name in enumerate(DISTINCT_COUNT_COLUMNS)
            )
        )
    )
    metrics = (
        expr(f"sum({name} * int(depth >= {depth}))").alias(f"{name}_{period}")
        for depth, period in enumerate(PERIODS)
        for name in (*SUM_COLUMNS, *DISTINCT_COUNT_COLUMNS)
    )
    money_columns = [
        f"{name}_{period}" for name in ("gmv", "pay_amount") for period in PERIODS
    ]
    return (
        union_all(sums, distinct_counts)
        .fillna(0, subset=list(DISTINCT_COUNT_COLUMNS))
        .groupBy(lit(run_day - ONE_DAY).alias("stat_date"), *keys)
        .agg(*metrics)
        .withColumns({column: col(column).cast(MONEY_TYPE) for column in money_columns})
    )


def compute_shop_totals(sales: DataFrame, run_day: date) -> DataFrame:
    """Compute period totals by brand type and overall, flagged by ``is_total`` as 0 is also a real type."""
    lines = sales.withColumn("is_total", explode(lit([False, True])))
    lines = lines.withColumn("brand_type", expr(f"if(is_total, {ALL}, brand_type)"))
    totals = compute_period_totals(lines, ["brand_type", "is_total"], run_day)
    return totals.select(*totals.drop("is_total").columns, "is_total")


def compute_barcode_totals(sales: DataFrame, run_day: date) -> DataFrame:
    """Compute period totals by barcode."""
    return compute_period_totals(sales, ["brand_type", "bar_code", "brand_id"], run_day)


def compute_totals_by_run_day(
    sales: DataFrame, last: date, first: date = REPORT_START_DATE
) -> DataFrame:
    """Compute the shop's YTD and MTD totals as of each run day from ``first`` to ``last``.

    Each buyer or order is counted on its first day in a period. Running sums of these counts give
    the distinct counts for all run days at once.
    """
    lines = sales.filter(
        is_in_date_range("created_at", year_start(first), last - ONE_DAY)
    )
    lines = lines.withColumn("day", to_date("created_at"))
    id_year_window = Window.partitionBy("id", "counter", F.year("day"))
    first_seen_counts = (
        filter_not_null(lines.select("day", _explode_ids()), "id")
        .groupBy("counter", "id", trunc("day", "month"))
        .agg(F.min("day").alias("day"))
        .withColumn("opens_year", col("day") == F.min("day").over(id_year_window))
        .groupBy("day")
        .agg(
            *(
                expr(f"count_if(counter = {i} AND {is_first_seen}) AS {name}_{period}")
                for i, name in enumerate(DISTINCT_COUNT_COLUMNS)
                for period, is_first_seen in (("ytd", "opens_year"), ("mtd", "true"))
            )
        )
    )
    daily_gmv = lines.groupBy("day").agg(F.sum("gmv").alias("gmv"))
    daily_totals = (
        build_date_spine(sales.sparkSession, "day", year_start(first), last)
        .join(first_seen_counts, "day", "left")
        .join(daily_gmv, "day", "left")
    )

    metrics = []
    for period, unit in (("ytd", "year"), ("mtd", "month")):
        prior_days_window = Window.partitionBy(trunc("day", unit)).orderBy("day")
        prior_days_window = prior_days_window.rowsBetween(Window.unboundedPreceding, -1)
        metrics.append(
            zero_if_null(F.sum("gmv").over(prior_days_window))
            .cast(MONEY_TYPE)
            .alias(f"gmv_{period}")
        )
        for count_column in (f"{name}_{period}" for name in DISTINCT_COUNT_COLUMNS):
            metrics.append(
                zero_if_null(F.sum(count_column).over(prior_days_window)).alias(
                    count_column
                )
            )
    return daily_totals.select(col("day").alias("run_day"), *metrics).filter(
        col("run_day") >= first
    )


def rank_best_sellers(sales: DataFrame, run_day: date, top_n: int = 10) -> DataFrame:
    """Rank each brand's best-selling barcodes this year, with brand share and year-on-year growth."""
    year = F.year("created_at")
    barcode_sales = (
        sales.filter(
            is_in_date_range(
                "created_at", date(run_day.year - 1, 1, 1), run_day - ONE_DAY
            )
        )
        .filter(has_barcode() & is_before_calendar_day("created_at", run_day))
        .groupBy("brand_id", "bar_code")
        .agg(
            money_sum_or_zero(when(year == run_day.year, col("gmv"))).alias("gmv_ytd"),
            money_sum_or_zero(when(year < run_day.year, col("gmv"))).alias(
                "gmv_last_ytd"
            ),
        )
        .filter("gmv_ytd > 0")
    )
    brand_window = Window.partitionBy("brand_id")
    return barcode_sales.select(
        "brand_id",
        row_number()
        .over(brand_window.orderBy(desc("gmv_ytd"), "bar_code"))
        .alias("sales_rank"),
        "bar_code",
        "gmv_ytd",
        "gmv_last_ytd",
        safe_divide("gmv_ytd", F.sum("gmv_ytd").over(brand_window)).alias(
            "brand_share"
        ),
        safe_divide(
            expr("gmv_ytd - gmv_last_ytd"), positive_or_null("gmv_last_ytd")
        ).alias("growth"),
    ).filter(col("sales_rank") <= top_n)


def read_eligible_sales(run: Run) -> DataFrame:
    """Read yesterday's sales snapshot, dropping brands that are excluded from shop totals."""
    return exclude_brands(run.sales(), run.policy.brands_outside_totals)


def platform_mtd_ytd(spark: SparkSession, source: str, **options) -> DataFrame:
    """Publish full-year, year-to-date and month-to-date sales by brand type and in total."""
    run = Run(spark, source, **options)
    return publish(
        run,
        "platform_mtd_ytd",
        lambda: compute_shop_totals(read_eligible_sales(run), run.run_day),
    )


def barcode_mtd_ytd(spark: SparkSession, source: str, **options) -> DataFrame:
    """Publish the full-year, year-to-date and month-to-date sales of each barcode."""
    run = Run(spark, source, **options)
    return publish(
        run,
        "barcode_mtd_ytd",
        lambda: compute_barcode_totals(read_eligible_sales(run), run.run_day),
    )


def mtd_ytd_backfill(spark: SparkSession, source: str, **options) -> DataFrame:
    """Compute the month-to-date and year-to-date totals for every past run day in a single run."""
    run = Run(spark, source, **options)
    return compute_totals_by_run_day(
        read_eligible_sales(run), run.run_day, run.policy.start(REPORT_START_DATE)
    )


def top_barcodes_year_on_year(spark: SparkSession, source: str, **options) -> DataFrame:
    """List each brand's top ten barcodes this year, compared with the same period last year."""
    run = Run(spark, source, **options)
    return rank_best_sellers(read_eligible_sales(run), run.run_day)


def _explode_ids() -> Column:
    return explode_ids(map(col, DISTINCT_COUNT_COLUMNS.values()))
