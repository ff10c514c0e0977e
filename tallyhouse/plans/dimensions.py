"""Load jobs for the reporting copies of the dimension tables.

Snapshot-based dimensions use a freshness check: the target is overwritten with yesterday's
snapshot unless it is already up to date. Each job returns the target's contents.
"""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.lines import filter_by_source, filter_not_null
from tallyhouse.plans.gates import always, if_missing, if_stale
from tallyhouse.plans.jobs import publish
from tallyhouse.plans.run import Run


def barcodes(skus: DataFrame) -> DataFrame:
    """Return one row per SKU that has a barcode. Multiple SKUs can share a barcode."""
    return filter_not_null(skus, "bar_code").select(
        "dt", "bar_code", "sku_id", "goods_name", "brand_id", "del_flag"
    )


def categories(skus: DataFrame) -> DataFrame:
    """Return the distinct combinations of category attributes in the SKU catalog."""
    columns = ["dt", "cate_id", "cate_name", "cate_level1_id", "cate_level1_name"]
    return skus.select(columns).distinct()


def products(skus: DataFrame) -> DataFrame:
    """Return the distinct combinations of product (SPU) attributes in the SKU catalog."""
    columns = ["dt", "spu_id", "goods_name", "goods_name_en", "brand_id", "cate_id"]
    return filter_not_null(skus, "spu_id").select(columns).distinct()


def select_activities(promo_activities: DataFrame, src: str) -> DataFrame:
    """Select platform-wide campaigns (``platform``) or brand promotions (``promotion``)."""
    return filter_by_source(promo_activities, src).drop("src")


def dim_brand_load(spark: SparkSession, source: str, **options) -> DataFrame:
    """Refresh the brand dimension from yesterday's snapshot if stale."""
    run = Run(spark, source, **options)
    return _refresh_if_stale(run, "dim_brand", lambda: run.snapshot("brand_dim"))


def dim_sku_load(spark: SparkSession, source: str, **options) -> DataFrame:
    """Refresh the SKU dimension, including deleted SKUs, from yesterday's snapshot if stale."""
    run = Run(spark, source, **options)
    return _refresh_if_stale(run, "dim_sku", lambda: run.snapshot("goods_sku"))


def dim_barcode_load(spark: SparkSession, source: str, **options) -> DataFrame:
    """Refresh the barcode dimension from yesterday's snapshot if stale."""
    run = Run(spark, source, **options)
    return _refresh_if_stale(
        run, "dim_barcode", lambda: barcodes(run.snapshot("goods_sku"))
    )


def dim_category_load(spark: SparkSession, source: str, **options) -> DataFrame:
    """Refresh the category dimension from yesterday's snapshot if stale."""
    run = Run(spark, source, **options)
    return _refresh_if_stale(
        run, "dim_category", lambda: categories(run.snapshot("goods_sku"))
    )


def dim_spu_load(spark: SparkSession, source: str, **options) -> DataFrame:
    """Refresh the product dimension from yesterday's snapshot if stale."""
    run = Run(spark, source, **options)
    return _refresh_if_stale(
        run, "dim_spu", lambda: products(run.snapshot("goods_sku"))
    )


def platform_activity_load(spark: SparkSession, source: str, **options) -> DataFrame:
    """Overwrite the platform-wide campaigns on every run, since they have no snapshot date."""
    run = Run(spark, source, **options)
    campaigns = select_activities(run.read("promo_activities"), "platform")
    return publish(run, "platform_activities", lambda: campaigns, always)


def promotion_activities_load(spark: SparkSession, source: str, **options) -> DataFrame:
    """Load the brand promotions into their reporting table unless it already exists."""
    run = Run(spark, source, **options)
    promotions = select_activities(run.read("promo_activities"), "promotion")
    return publish(run, "brand_promotions", lambda: promotions, if_missing)


def _refresh_if_stale(
    run: Run, target: str, query: Callable[[], DataFrame]
) -> DataFrame:
    # Disable resume so only freshness matters and a truncated or rolled-back target is reloaded.
    return publish(replace(run, resume=False), target, query, if_stale)
