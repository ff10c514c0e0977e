"""Business codes and their reporting labels."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, when

# Sentinels for "all values" and "missing" in the numeric dimensions of summary tables.
ALL = 0
UNKNOWN = -1

OWN_BRAND = 1
OWN_BRAND_DESCRIPTION = "自有品牌"
BRAND_GROUPS = {1: "Own Brands", 2: "Allied Brands"}

# Brands excluded from sales totals and from buyer cohorts.
BRANDS_EXCLUDED_FROM_TOTALS = (130,)
BRANDS_EXCLUDED_FROM_COHORTS = (7, 130)

# Member regions: Australia/New Zealand and China.
REGIONS = {"澳新区": "ANZ", "中国区": "CN"}

# Audit status and change type codes for member level applications.
APPROVED = 1
REGISTRATION = 0
DOWNGRADE = 5

# Ticket reason code for defective products.
QUALITY_REASON = 557

# Barcode size bands, mapped to their minimum quarterly GMV.
SIZE_BANDS = {
    "sku_1b": 1_000_000_000,
    "sku_500m": 500_000_000,
    "sku_100m": 100_000_000,
    "sku_10m": 10_000_000,
}
# Quarterly GMV threshold above which a product launch counts as a hit.
LAUNCH_HIT_GMV = 10_000_000

# Sentinel for "all member levels" in visit summaries, where level 0 means guests.
ALL_LEVELS = 99


def decode(
    code: Column, labels: Mapping[object, object], default: object = None
) -> Column:
    """Map codes to labels. Unmapped and null codes return ``default``, a literal or column."""
    label_col = lit(default)
    for value, label in labels.items():
        label_col = when(code == value, label).otherwise(label_col)
    return label_col


def parse_integer(text: Column) -> Column:
    """Parse ASCII digits with an optional sign and surrounding spaces as bigint; otherwise null."""
    return when(text.rlike(r"\A *[+-]?[0-9]+ *\z"), text.try_cast("bigint"))


def region_label() -> Column:
    """Map ``user_area`` to its reporting region."""
    return decode(col("user_area"), REGIONS, "Other")


def sharer_label() -> Column:
    """Map ``is_sharer`` to "sharer" for members who share links, or "buyer" otherwise."""
    return decode(col("is_sharer"), {1: "sharer"}, "buyer")


def is_own_brand() -> Column:
    """Check whether ``brand_type`` identifies one of the shop's own brands."""
    return col("brand_type") == OWN_BRAND


def has_barcode() -> Column:
    """Check whether ``bar_code`` is neither null nor empty."""
    return col("bar_code") != ""
