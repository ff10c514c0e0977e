"""Own-brand complaint reports, grouped by the order's payment month."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_distinct, count_if, struct

from tallyhouse.functions.codes import QUALITY_REASON, has_barcode, is_own_brand
from tallyhouse.functions.measures import safe_divide, total
from tallyhouse.functions.periods import is_on_or_after, month_label, to_month_number
from tallyhouse.plans.jobs import publish
from tallyhouse.plans.run import Run

COMPLAINTS_START_DATE = date(2020, 6, 1)
TICKET_METRICS = ("ticket_count", "order_count", "tickets_goods_count")
CATEGORY_BRAND_COLUMNS = (
    "cate_level1_id",
    "cate_level1_name",
    "cate_id",
    "cate_name",
    "brand_id",
    "brand_name",
    "brand_type",
)


def count_brand_complaints(
    tickets: DataFrame, skus: DataFrame, start_date: date = COMPLAINTS_START_DATE
) -> DataFrame:
    """Count tickets by month, category, own brand and reason.

    Category and brand are product-level (SPU) attributes. If a product's SKUs have different
    descriptions, a ticket is counted once per description. Orders are counted per SKU, so the
    same order can be counted more than once.
    """
    sku_counts = _count_tickets(
        tickets,
        start_date,
        col("tickets_goods_sku_id").alias("sku_id"),
        ["gd_cate_level1_name"],
    )
    spu_attributes = (
        skus.filter(is_own_brand())
        .fillna({"cate_name": "Unsorted"})
        .groupBy("spu_id", *CATEGORY_BRAND_COLUMNS)
        .agg(
            count_distinct(struct("goods_name", "goods_name_en")).alias("descriptions")
        )
    )
    sku_attributes = skus.select("sku_id", "spu_id").join(spu_attributes, "spu_id")
    return (
        sku_counts.join(sku_attributes, "sku_id")
        .groupBy("stat_date", *CATEGORY_BRAND_COLUMNS, "gd_cate_level1_name")
        .agg(
            *(
                F.sum(col(metric) * col("descriptions")).alias(metric)
                for metric in TICKET_METRICS
            )
        )
    )


def count_quality_complaints(
    tickets: DataFrame,
    start_date: date = COMPLAINTS_START_DATE,
    quality_reason: int = QUALITY_REASON,
) -> DataFrame:
    """Count own-brand quality tickets by barcode, month and detailed reason."""
    return _count_tickets(
        tickets.filter(is_own_brand() & _has_reason(quality_reason)),
        start_date,
        col("goods_bar_code").alias("bar_code"),
        ["gd_cate_level1_name", "gd_cate_level4_name"],
    )


def compute_complaint_rates(
    sales: DataFrame,
    tickets: DataFrame,
    start_date: date = COMPLAINTS_START_DATE,
    quality_reason: int = QUALITY_REASON,
) -> DataFrame:
    """Compute the monthly share of each own-brand barcode's orders with a ticket for it."""
    orders = (
        sales.filter(
            is_own_brand() & has_barcode() & is_on_or_after("paid_at", start_date)
        )
        .select("order_id", "bar_code", to_month_number("paid_at").alias("stat_date"))
        .distinct()
    )
    complaints = tickets.groupBy(
        col("order_sn").alias("order_id"), col("goods_bar_code").alias("bar_code")
    ).agg(
        count_distinct("ticket_id").alias("tickets"),
        bool_or(_has_reason(quality_reason)).alias("about_quality"),
    )
    return (
        orders.join(complaints, ["order_id", "bar_code"], "left")
        .groupBy("bar_code", "stat_date")
        .agg(
            count("*").alias("order_cnt"),
            count("tickets").alias("complaint_order_cnt"),
            count_if("about_quality").alias("quality_order_cnt"),
            total("tickets").alias("ticket_cnt"),
        )
        .withColumns(
            {
                "stat_date": month_label(col("stat_date")),
                "complaint_rate": safe_divide("complaint_order_cnt", "order_cnt"),
                "quality_rate": safe_divide("quality_order_cnt", "order_cnt"),
            }
        )
    )


def build_quality_report(run: Run) -> DataFrame:
    """Build the quality complaint report from yesterday's snapshot using the run's policy."""
    tickets = run.snapshot("aftersale_tickets")
    start_date = run.policy.start(COMPLAINTS_START_DATE)
    return count_quality_complaints(tickets, start_date, run.policy.quality_reason)


def brand_complaint_monthly(spark: SparkSession, source: str, **options) -> DataFrame:
    """Publish own-brand ticket counts by month, category and reason from the latest snapshot."""
    run = Run(spark, source, **options)

    def build_report() -> DataFrame:
        tickets = run.latest_snapshot("aftersale_tickets")
        skus = run.snapshot("goods_sku")
        return count_brand_complaints(
            tickets, skus, run.policy.start(COMPLAINTS_START_DATE)
        )

    return publish(run, "brand_complaint_monthly", build_report)


def barcode_quality_complaint(spark: SparkSession, source: str, **options) -> DataFrame:
    """Publish quality complaint counts by own-brand barcode, month and reason."""
    run = Run(spark, source, **options)
    return publish(run, "barcode_quality_complaint", lambda: build_quality_report(run))


def barcode_complaint_rate(spark: SparkSession, source: str, **options) -> DataFrame:
    """Compute the monthly share of orders with a complaint for each own-brand barcode."""
    run = Run(spark, source, **options)
    tickets = run.snapshot("aftersale_tickets")
    start_date = run.policy.start(COMPLAINTS_START_DATE)
    return compute_complaint_rates(
        run.sales(), tickets, start_date, run.policy.quality_reason
    )


def _count_tickets(
    tickets: DataFrame, start_date: date, item_col: Column, reason_cols: list[str]
) -> DataFrame:
    return (
        tickets.filter(is_on_or_after("paid_at", start_date))
        .fillna("Others", subset=reason_cols)
        .groupBy(item_col, to_month_number("paid_at").alias("stat_date"), *reason_cols)
        .agg(
            count("*").alias("ticket_count"),
            count_distinct("order_sn").alias("order_count"),
            F.sum("tickets_goods_count").alias("tickets_goods_count"),
        )
        .withColumn("stat_date", month_label(col("stat_date")))
    )


def _has_reason(reason_id: int) -> Column:
    return col("gd_cate_level1_id") == reason_id
