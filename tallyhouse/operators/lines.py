"""Filters and brand lookups for order lines and events."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from tallyhouse.functions.codes import parse_integer
from tallyhouse.operators.joins import join_dimension


def is_sale() -> Column:
    """Return a predicate for paid order lines, excluding free goods and zero amounts."""
    return expr("paid_at IS NOT NULL AND is_free_goods = 'N' AND is_zero_amount = 'N'")


def exclude_brands(lines: DataFrame, brand_ids: Collection[int]) -> DataFrame:
    """Drop lines whose brand is null or in ``brand_ids``."""
    return filter_not_null(lines, "brand_id").filter(
        ~col("brand_id").isin(list(brand_ids))
    )


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows with no nulls in ``columns``. Unlike ``dropna``, this pushes down to the scan."""
    return df.filter(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))


def filter_by_source(df: DataFrame, src: str) -> DataFrame:
    """Filter a table shared by related sources to the rows from ``src``."""
    return df.filter(col("src") == src)


def resolve_brand_id(events: DataFrame, brands: DataFrame) -> DataFrame:
    """Replace the tracked brand string with its id in the ``brands`` snapshot; null if unmatched."""
    events = events.withColumn("tracked_brand", parse_integer(col("brand_id"))).drop(
        "brand_id"
    )
    brand_lookup = brands.selectExpr("brand_id AS tracked_brand", "brand_id")
    joined = join_dimension(events, brand_lookup, ["tracked_brand"], "event_id", "left")
    return joined.drop("tracked_brand")
