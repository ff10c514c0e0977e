"""Market basket analysis of barcodes bought together, for planning bundles and gift packs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    explode,
    lit,
    row_number,
    sequence,
    size,
    sort_array,
)

from tallyhouse.functions.codes import has_barcode
from tallyhouse.functions.measures import safe_divide
from tallyhouse.plans.run import Run

# Large baskets are split into slices of this size to distribute pair generation across tasks.
BARCODES_PER_SLICE = 64


def compute_basket_associations(
    sales: DataFrame, top_n: int = 10, min_orders: int = 2
) -> DataFrame:
    """Return each barcode's ``top_n`` most often co-purchased barcodes, with confidence and lift.

    A pair must occur in at least ``min_orders`` orders. A basket is an order's set of distinct
    barcodes, so the catalogue size bounds both the basket size and the number of pairs. Identical
    baskets are grouped, and pair counts are partially aggregated map-side.
    """
    order_lines = sales.filter(has_barcode())
    n_baskets = order_lines.select("order_id").distinct().count()
    slice_starts = sequence(lit(1), size("basket"), lit(BARCODES_PER_SLICE))
    pairs = (
        order_lines.groupBy("order_id")
        .agg(sort_array(collect_set("bar_code")).alias("basket"))
        .select("basket", explode(slice_starts).alias("start"))
        .groupBy("basket", "start")
        .count()
        .withColumn("bar_code", explode(F.slice("basket", "start", BARCODES_PER_SLICE)))
        .select("bar_code", explode("basket").alias("partner_code"), "count")
        .groupBy("bar_code", "partner_code")
        .agg(F.sum("count").alias("pair_orders"))
        .filter(col("pair_orders") >= min_orders)
    )
    # A barcode's self-pair occurs in all its baskets, so its maximum pair count is its order count.
    order_counts = {
        f"{prefix}_orders": F.max("pair_orders").over(Window.partitionBy(barcode_col))
        for prefix, barcode_col in (
            ("partner", "partner_code"),
            ("barcode", "bar_code"),
        )
    }
    rank_window = Window.partitionBy("bar_code").orderBy(
        desc("pair_orders"), "partner_code"
    )
    expected_orders = safe_divide(
        col("barcode_orders").cast("double") * col("partner_orders"), "baskets"
    )
    return (
        pairs.withColumns({**order_counts, "baskets": lit(n_baskets)})
        .filter("bar_code != partner_code")
        .select(
            "bar_code",
            row_number().over(rank_window).alias("partner_rank"),
            "partner_code",
            "pair_orders",
            "barcode_orders",
            "partner_orders",
            safe_divide("pair_orders", "barcode_orders").alias("confidence"),
            safe_divide("pair_orders", expected_orders).alias("lift"),
        )
        .filter(col("partner_rank") <= top_n)
    )


def barcodes_bought_together(spark: SparkSession, source: str, **options) -> DataFrame:
    """List the ten most frequently co-purchased barcodes for each barcode."""
    return compute_basket_associations(Run(spark, source, **options).sales())
