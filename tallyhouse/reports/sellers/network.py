"""Referral network reports. Each member buys through one seller, their upline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct, when

from tallyhouse.functions.measures import MONEY_TYPE, money_sum_or_zero
from tallyhouse.operators.hierarchy import find_roots, sum_descendants
from tallyhouse.operators.lines import filter_not_null, is_sale
from tallyhouse.operators.rollups import union_all
from tallyhouse.plans.run import Run

SELLER_ID_COLUMN = "grow_or_sup_id_code_bo"


def build_referral_edges(order_lines: DataFrame) -> DataFrame:
    """Return an adjacency list with one row per buyer or seller (``node``) in an order snapshot.

    The upline (``parent``) is the seller credited on the member's latest order line, ignoring
    self-referrals. ``weight`` is the GMV of the member's own purchases.
    """
    buyers = filter_not_null(order_lines, "id_code").withColumnRenamed(
        "id_code", "node"
    )
    uplines = (
        buyers.filter(col(SELLER_ID_COLUMN) != col("node"))
        .groupBy("node")
        .agg(
            max_by(SELLER_ID_COLUMN, struct("created_at", "order_goods_id")).alias(
                "parent"
            )
        )
    )
    purchases = buyers.select("node", when(is_sale(), col("gmv")).alias("gmv"))
    sellers = filter_not_null(order_lines, SELLER_ID_COLUMN).select(
        col(SELLER_ID_COLUMN).alias("node")
    )
    return (
        union_all(uplines, purchases, sellers)
        .groupBy("node")
        .agg(F.max("parent").alias("parent"), money_sum_or_zero("gmv").alias("weight"))
    )


def seller_upline_roots(spark: SparkSession, source: str, **options) -> DataFrame:
    """Find each member's root seller and flag members in or downstream of a referral cycle."""
    edges = build_referral_edges(Run(spark, source, **options).snapshot("order_goods"))
    return find_roots(edges).selectExpr(
        "node AS id_code",
        "parent AS upline_code",
        "root AS root_code",
        "int(depth) AS depth",
        "status",
    )


def seller_team_sales(spark: SparkSession, source: str, **options) -> DataFrame:
    """Compute the size, depth and GMV of each seller's entire downline."""
    edges = build_referral_edges(Run(spark, source, **options).snapshot("order_goods"))
    return sum_descendants(edges).selectExpr(
        "node AS id_code",
        "children AS direct_cnt",
        "size AS team_size",
        "int(height) AS team_depth",
        f"CAST(weight AS {MONEY_TYPE}) AS team_gmv",
    )
