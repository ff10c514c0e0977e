"""First purchases and next-month repurchase, per buyer and item (such as a brand).

Order lines are aggregated before any window function, so a buyer's window partition holds one row
per item and month, even for the walk-in account.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    expr,
    lead,
    lit,
    struct,
    when,
)

from tallyhouse.functions.codes import ALL
from tallyhouse.functions.periods import to_month_number
from tallyhouse.operators.joins import find_skew, with_row_hash
from tallyhouse.operators.rollups import add_total_rows

BUYER_KEY = "id_code"
AMOUNT_UPPER_BOUND = 10**16
REPURCHASE_MEASURES = ("gmv", "order_cnt", "quantity", "paid_amount")


def aggregate_buyer_months(
    lines: DataFrame,
    item_col: str,
    *,
    pooled: bool = False,
    reported: Column | None = None,
    least: Sequence[str] = (),
) -> DataFrame:
    """Aggregate sales by buyer, item and ``month`` number, and add purchase history flags.

    Args:
        lines: the full sales history, used to identify first purchases.
        item_col: the item column, such as ``brand_id`` or ``bar_code``.
        pooled: whether to add item 0, the total across all items.
        reported: filter for the lines that are output and count as repurchases; defaults to all.
        least: additional columns of ``lines`` to aggregate with ``min``.

    Returns:
        ``gmv``, ``order_cnt``, ``quantity``, ``paid_amount``, ``refund_gmv``, and:

        - ``is_first``: the row includes a line with the buyer's earliest timestamp. Ties all
          qualify, so ``is_new_buyer`` flags just one such row per non-null buyer.
        - ``is_item_first``: the row includes the buyer's earliest line for the item.
        - ``is_leading``: the row includes a first-purchase line with its order's highest amount.
        - ``rebuys_item``, ``rebuys_any``: the buyer has a row for this item, or for any item, in
          the next month. Both are false for a null buyer, as is ``rebuys_item`` for a null item.
        - ``rp_gmv``, ``rp_order_cnt``, ``rp_quantity``, ``rp_paid_amount``: the item's measures in
          the next month, or null if it was not repurchased.
    """
    group_keys = [BUYER_KEY, item_col, "month", "reported"]
    lines = lines.withColumns(
        {
            "month": to_month_number("created_at"),
            "reported": lit(True) if reported is None else reported.eqNullSafe(True),
            "first_at": col("created_at"),
            "quantity": col("count_coll"),
            "paid_amount": col("order_goods_amount"),
            "refund_gmv": expr("if(is_buy_refund_same_month = 'Y', gmv, 0)"),
        }
    )
    agg_exprs = [
        *(
            F.sum(name).alias(name)
            for name in ("gmv", "quantity", "paid_amount", "refund_gmv")
        ),
        *(F.min(name).alias(name) for name in ("first_at", *least)),
    ]
    orders = _aggregate_unit_orders(lines, group_keys, item_col, agg_exprs)
    should_count_order = col("opens_item")
    if pooled:
        orders = add_total_rows(orders, item_col, ALL)
        should_count_order = expr(f"if({item_col} <=> {ALL}, opens_order, opens_item)")
    monthly = orders.groupBy(*group_keys).agg(
        *agg_exprs,
        count(when(should_count_order, col("order_id"))).alias("order_cnt"),
        F.min("top_line_at").alias("top_line_at"),
    )
    monthly = _with_item_history(_with_buyer_history(monthly, item_col), item_col)
    if pooled:
        # The all-items total always counts as leading for a first order.
        is_total = col(item_col) == ALL
        monthly = monthly.withColumn(
            "is_leading", col("is_leading") | (is_total & col("is_first"))
        )
    return monthly.filter("reported").drop("reported", "first_at", "top_line_at")


def _aggregate_unit_orders(
    lines: DataFrame,
    group_keys: Sequence[str],
    item_col: str,
    agg_exprs: Sequence[Column],
) -> DataFrame:
    """Pre-aggregate lines by ``group_keys``, order and amount, so only aggregates are shuffled.

    ``top_line_at`` is the time of the group's line with the order's highest amount, where null
    ranks highest. For distinct order counts, ``opens_item`` flags one row per group and order, and
    ``opens_order`` flags one row among those that differ only in item and amount.
    """
    (order_key,) = find_skew(lines, ["order_id"])
    amount = coalesce("order_goods_amount", lit(AMOUNT_UPPER_BOUND)).alias("amount")
    orders = lines.groupBy(*group_keys, "order_id", "order_goods_amount").agg(
        *agg_exprs, amount
    )
    window = Window.partitionBy(
        *order_key.window(BUYER_KEY), *(key for key in group_keys if key != item_col)
    )
    row_number, item_rank = (
        rank.over(window.orderBy(item_col)) for rank in (F.row_number(), F.rank())
    )
    return order_key.with_greatest(orders, "amount", BUYER_KEY).withColumns(
        {
            "top_line_at": expr("if(amount = greatest, first_at, NULL)"),
            "opens_item": row_number == item_rank,
            "opens_order": row_number == 1,
        }
    )


def _with_buyer_history(monthly: DataFrame, item_col: str) -> DataFrame:
    buyer_window = Window.partitionBy(BUYER_KEY).orderBy("month")
    # Order a buyer's rows by time, breaking ties in favour of reported rows and then by item.
    sort_key = struct("first_at", ~col("reported"), item_col)
    history_cols = {
        "started_at": F.min("first_at").over(buyer_window),
        "is_earliest": sort_key == F.min(sort_key).over(buyer_window),
        "is_active_next": bool_or("reported").over(buyer_window.rangeBetween(1, 1)),
    }
    return monthly.withColumns(history_cols).selectExpr(
        *monthly.columns,
        "first_at = started_at AS is_first",
        "top_line_at <=> started_at AS is_leading",
        f"{BUYER_KEY} IS NOT NULL AND is_earliest AS is_new_buyer",
        f"{BUYER_KEY} IS NOT NULL AND is_active_next IS TRUE AS rebuys_any",
    )


def _with_item_history(monthly: DataFrame, item_col: str) -> DataFrame:
    # Reported rows sort last, so the row after a reported row is also reported.
    item_window = Window.partitionBy(BUYER_KEY, item_col).orderBy("reported", "month")
    unbounded_window = item_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    history_cols = {"item_started_at": F.min("first_at").over(unbounded_window)} | {
        f"next_{name}": lead(name).over(item_window)
        for name in ("month", *REPURCHASE_MEASURES)
    }
    has_repurchase = f"{BUYER_KEY} IS NOT NULL AND {item_col} IS NOT NULL AND next_month <=> month + 1"
    return monthly.withColumns(history_cols).selectExpr(
        *monthly.columns,
        "first_at = item_started_at AS is_item_first",
        f"{has_repurchase} AS rebuys_item",
        *(
            f"if({has_repurchase}, next_{name}, NULL) AS rp_{name}"
            for name in REPURCHASE_MEASURES
        ),
    )


def flag_first_lines(lines: DataFrame) -> DataFrame:
    """Add ``is_first``, ``is_brand_first``, ``is_barcode_first`` and ``is_leading`` to each line.

    The flags are defined as in :func:`aggregate_buyer_months`. Earliest timestamps and maximum
    amounts are aggregated and joined back, because a window would sort all of a buyer's lines in
    one task.
    """
    product_cols = [BUYER_KEY, "brand_id", "bar_code"]
    product_key, order_key = find_skew(lines, product_cols, ["order_id"])
    partition_cols_by_flag = {
        "is_first": [BUYER_KEY],
        "is_brand_first": [BUYER_KEY, "brand_id"],
        "is_barcode_first": [BUYER_KEY, "bar_code"],
    }
    first_purchases = lines.groupBy(*product_cols).agg(
        F.min("created_at").alias("first_at")
    )
    first_purchases = first_purchases.select(
        *product_cols,
        *(
            F.min("first_at")
            .over(Window.partitionBy(*partition_cols))
            .alias(f"{flag}_at")
            for flag, partition_cols in partition_cols_by_flag.items()
        ),
    )
    max_amounts = lines.groupBy("order_id").agg(
        expr(
            "if(every(order_goods_amount IS NOT NULL), max(order_goods_amount), NULL) AS top"
        )
    )
    lines = with_row_hash(lines, "order_goods_id")
    flagged = product_key.lookup(lines, first_purchases).select(
        *lines.columns,
        *(expr(f"created_at = {flag}_at AS {flag}") for flag in partition_cols_by_flag),
    )
    return (
        order_key.lookup(flagged, max_amounts)
        .withColumn("is_leading", expr("is_first AND order_goods_amount <=> top"))
        .drop("top", "row_hash")
    )
