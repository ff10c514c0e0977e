"""Schemas of the warehouse tables.

Explicit schemas keep ``dt`` and barcodes as strings in any storage layout, and avoid a schema
inference job per read. A *snapshot* table holds one full copy of its rows per ``dt``.
"""

SCHEMAS = {
    # Order lines (snapshot).
    "order_goods": """
        order_goods_id bigint, dt string, order_id bigint, user_id bigint, id_code bigint,
        sku_id bigint, bar_code string, brand_id bigint, brand_name string, brand_type int,
        goods_type int, order_platform int, gmv decimal(18,2), order_goods_amount decimal(18,2),
        count_coll int, created_at timestamp_ntz, paid_at timestamp_ntz, is_free_goods string,
        is_zero_amount string, is_first_order string, is_buy_refund_same_month string,
        level_by_order_new int, upgrade_gift_type int, grow_or_sup_id_code_bo bigint,
        share_income decimal(18,2)
    """,
    # Clickstream events; dt is the arrival date.
    "track_events": """
        event_id bigint, src string, dt string, event_time timestamp_ntz, user_id bigint,
        event_type string, brand_id string, bar_code string, platform string, login_type string,
        member_level int
    """,
    # After-sales complaint tickets for order lines (snapshot).
    "aftersale_tickets": """
        ticket_id bigint, dt string, order_sn bigint, tickets_goods_sku_id bigint,
        goods_bar_code string, brand_type int, paid_at timestamp_ntz, opened_at timestamp_ntz,
        gd_cate_level1_id bigint, gd_cate_level1_name string, gd_cate_level4_name string,
        tickets_goods_count int, remark string
    """,
    # End-of-day member attributes (snapshot).
    "seller_topic": """
        id_code bigint, dt string, member_level int, is_sharer int, sharer_level int,
        user_area string
    """,
    # Registrations and level changes (snapshot).
    "level_applications": """
        apply_id bigint, dt string, id_code bigint, audit_at timestamp_ntz, applay_level int,
        old_level int, change_type int, audit_status int
    """,
    # Trade aggregates by barcode, brand or shop; src identifies the grain.
    "trade_stats": """
        src string, dt string, barcode string, brand_id bigint, brand_name string, brand_type int,
        goods_type int, goods_type_desc string, level_by_order int, level_by_order_desc string,
        is_new_buy int, order_env int, order_platform int, pmt_gmv decimal(18,2),
        pmt_refund_goods_amount decimal(18,2), pmt_user_cnt bigint, pmt_order_cnt bigint,
        pmt_goods_cnt bigint, pmt_goods_cnt_coll bigint, pct double, pupo double, pupg double,
        pot double, pgt double
    """,
    # Daily member penetration rate by barcode or brand.
    "penetration_stats": """
        src string, dt string, bar_code string, brand_id bigint, pene_type int, user_count bigint,
        payment_user_count bigint, pene_rate double
    """,
    # Month-to-date visitor counts, by day.
    "visit_stats": """
        src string, dt string, platform string, login_type string, member_level int,
        brand_id bigint, brand_name string, user_cnt bigint, goods_uv bigint,
        addcart_user_cnt bigint, addbuy_user_cnt bigint, buynow_user_cnt bigint, pay_suc_cnt bigint
    """,
    # Product catalog (snapshot). An SPU is a product; its SKUs are the variants.
    "goods_sku": """
        sku_id bigint, dt string, spu_id bigint, bar_code string, goods_name string,
        goods_name_en string, brand_id bigint, brand_name string, brand_type int, cate_id bigint,
        cate_name string, cate_level1_id bigint, cate_level1_name string, del_flag int,
        is_watched string
    """,
    # Brand dimension (snapshot).
    "brand_dim": """
        brand_id bigint, dt string, brand_name string, brand_type int, brand_type_desc string
    """,
    # Manually entered forecasts and targets; src identifies the record type.
    "plan_figures": """
        src string, dt string, predict_time string, brand_id string, bar_code string,
        gmv decimal(18,2), quantity bigint, plan_month string, start_time string,
        brand_name string, target_gmv decimal(18,2), high_person bigint, middle_person bigint,
        vvip_person bigint, primary_person bigint
    """,
    # Shop-wide campaigns and brand promotions.
    "promo_activities": """
        activity_id bigint, src string, activity_name string, activity_type string,
        brand_id bigint, start_time timestamp_ntz, end_time timestamp_ntz, rule_text string
    """,
}
