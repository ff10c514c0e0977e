"""Buyer overlap between own brands."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    least,
    lit,
    pmod,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
)

from tallyhouse.functions.codes import is_own_brand
from tallyhouse.operators.lines import filter_not_null
from tallyhouse.plans.run import Run

# A theta sketch with 2**14 entries is exact up to that many buyers, with about 0.8% error above that.
SKETCH_LG_NOM_ENTRIES = 14
BRAND_BLOCKS = 8


def shared_buyers(
    sales: DataFrame, lg_nom_entries: int = SKETCH_LG_NOM_ENTRIES
) -> DataFrame:
    """Estimate per-brand and shared buyer counts for each pair of own brands.

    A single pass aggregates the order lines into one bounded-size sketch per brand. Only sketches
    are compared, which avoids a self-join on buyer. Brands are hashed into blocks, and each pair
    of blocks gets its own join key.
    """
    brand_sketches = (
        filter_not_null(sales, "user_id", "brand_id")
        .filter(is_own_brand())
        .groupBy("brand_id")
        .agg(theta_sketch_agg("user_id", lg_nom_entries).alias("sketch"))
    )

    def build_join_side(suffix: str, other_suffix: str) -> DataFrame:
        return brand_sketches.select(
            col("brand_id").alias(f"brand_{suffix}"),
            col("sketch").alias(f"sketch_{suffix}"),
            _estimate_distinct_count(col("sketch")).alias(f"buyers_{suffix}"),
            pmod(F.hash("brand_id"), BRAND_BLOCKS).alias(f"block_{suffix}"),
            explode(lit(list(range(BRAND_BLOCKS)))).alias(f"block_{other_suffix}"),
        )

    overlap_estimate = _estimate_distinct_count(
        theta_intersection("sketch_a", "sketch_b")
    )
    capped_overlap = least(overlap_estimate, "buyers_a", "buyers_b")
    return (
        build_join_side("a", "b")
        .join(build_join_side("b", "a"), ["block_a", "block_b"])
        .filter("brand_a < brand_b")
        .select(
            "brand_a",
            "brand_b",
            "buyers_a",
            "buyers_b",
            capped_overlap.alias("shared_buyers"),
        )
    )


def brand_buyer_overlap_approx(
    spark: SparkSession, source: str, **options
) -> DataFrame:
    """Estimate how many buyers each pair of own brands has in common."""
    return shared_buyers(Run(spark, source, **options).sales())


def _estimate_distinct_count(sketch: Column) -> Column:
    return theta_sketch_estimate(sketch).cast("bigint")
