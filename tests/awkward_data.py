"""Randomly generated warehouse tables with a high density of edge cases. All data is synthetic.

Values are sampled from small pools to force key collisions and ties on timestamps and amounts.
Every nullable column is sometimes null, rows are duplicated, an order can span buyers and months,
and many timestamps fall on a period boundary.
"""

import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal

BOUNDARY_TIMESTAMPS = [
    datetime.fromisoformat(day)
    for day in (
        "2019-01-01 2019-12-01 2020-01-01 2020-02-29 2020-04-01 2020-04-14 2020-04-15 2020-06-01 "
        "2020-10-01 2020-10-17 2020-10-18 2021-01-01 2021-03-01 2021-04-01 2021-04-05 2021-04-08 "
        "2021-04-12 2021-04-15"
    ).split()
]
# Falls in a daylight saving gap, so it does not exist in the test session's time zone.
DST_GAP_TIMESTAMP = datetime(2020, 10, 4, 2, 30)

BRANDS = [1, 1, 2, 4, 7, 130, 9001]
BRAND_ID_STRINGS = [
    "1",
    "2",
    "4",
    "0004",
    " +2 ",
    "-4",
    "0",
    "9001",
    "",
    "4,13",
    "4.0",
    "\t4",
    "9" * 20,
]
BARCODES = ["012", "012", "12", "77", "Z", "é", ""]
AMOUNTS = [
    Decimal(text)
    for text in "0 0.01 5 5 19.99 -5 10000000 99999999.99 600000000".split()
]
EDGE_CASE_STRINGS = [
    "",
    "NULL",
    " padded ",
    'a "quote", a comma',
    "two\r\nlines",
    "back\\",
    "外包装 🙂",
    "Others",
]
AREAS = ["中国区", "澳新区", "中国区 ", "", "elsewhere"]
MEMBER_IDS = range(1, 41)


class RandomRowGenerator(random.Random):
    """Random generator for test rows and column values."""

    def maybe(self, values: Sequence) -> object:
        """Return a random element of ``values``, or occasionally None."""
        return None if self.random() < 0.07 else self.choice(values)

    def row(self, **columns: Sequence) -> dict:
        """Build a row by sampling a nullable value for each column."""
        return {name: self.maybe(values) for name, values in columns.items()}

    def moment(self) -> datetime:
        """Return a boundary timestamp, or a random one from mid-2019 to just after the run date."""
        if self.random() < 0.35:
            return self.choice(BOUNDARY_TIMESTAMPS) - timedelta(
                microseconds=self.choice([0, 0, 1])
            )
        if self.random() < 0.03:
            return DST_GAP_TIMESTAMP
        return datetime(2021, 5, 2) - timedelta(days=int(self.triangular(0, 650, 0)))

    def repeated(self, rows: list[dict]) -> list[dict]:
        """Return the rows shuffled, with 10% of them duplicated."""
        rows = rows + self.sample(rows, len(rows) // 10)
        self.shuffle(rows)
        return rows


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every warehouse table, keyed by table name."""
    rng = RandomRowGenerator(seed)
    return {
        "order_goods": rng.repeated(_generate_order_goods(rng)),
        "track_events": rng.repeated(_generate_track_events(rng)),
        "aftersale_tickets": rng.repeated(_generate_tickets(rng)),
        "seller_topic": _generate_seller_topic(rng),
        "level_applications": rng.repeated(_generate_applications(rng)),
        "trade_stats": rng.repeated(_generate_trade_stats(rng)),
        "penetration_stats": rng.repeated(_generate_penetration_stats(rng)),
        "visit_stats": rng.repeated(_generate_visit_stats(rng)),
        "goods_sku": _generate_goods_sku(rng),
        "brand_dim": _generate_brand_dim(rng),
        "plan_figures": rng.repeated(_generate_plan_figures(rng)),
        "promo_activities": _generate_activities(rng),
    }


def _versions(
    rng: RandomRowGenerator,
    key_column: str,
    n_records: int,
    snapshot_dates: Sequence[str],
    generate_row,
) -> list[dict]:
    """Generate dated snapshots in which records may appear, disappear or change in one column."""
    rows = []
    for record_id in range(1, n_records + 1):
        values = generate_row()
        for snapshot_date in snapshot_dates:
            if rng.random() < 0.3:
                column = rng.choice(sorted(values))
                values = values | {column: generate_row()[column]}
            if rng.random() < 0.9:
                rows.append({key_column: record_id, "dt": snapshot_date, **values})
    return rows


def _generate_order_goods(rng: RandomRowGenerator) -> list[dict]:
    def generate_row() -> dict:
        created_at = rng.moment()
        return {"order_id": rng.randint(1, 250), "created_at": created_at} | rng.row(
            user_id=[1] * 15 + list(MEMBER_IDS),
            id_code=[1] * 15 + list(MEMBER_IDS) + [rng.randint(100, 199)] * 10,
            sku_id=range(1, 35),
            bar_code=BARCODES,
            brand_id=BRANDS,
            brand_name=["Alder", "alder", "Ａ", "🙂"],
            brand_type=[1, 1, 1, 1, 0, 2],
            goods_type=[1, 2, 3],
            order_platform=[1, 2, 3],
            gmv=AMOUNTS,
            order_goods_amount=AMOUNTS,
            count_coll=[1, 2, -1],
            paid_at=[created_at, created_at + timedelta(days=1), rng.moment()],
            is_free_goods="NNNNNNNNNNNNYn",
            is_zero_amount="NNNNNNNNNNNNYn",
            is_first_order="YNy",
            is_buy_refund_same_month="YNy",
            level_by_order_new=[1, 2, 5],
            upgrade_gift_type=range(7),
            grow_or_sup_id_code_bo=range(1, 46),
            share_income=AMOUNTS[:5],
        )

    return _versions(
        rng, "order_goods_id", 1200, ["2021-03-31", "2021-04-14"], generate_row
    )


def _generate_track_events(rng: RandomRowGenerator) -> list[dict]:
    ingestion_dates = [
        "2019-12-31",
        "2020-01-01",
        "2020-10-05",
        "2021-01-01",
        "2021-02-10",
    ]
    ingestion_dates += ["2021-03-31", "2021-04-07", "2021-04-14", "2021-04-15"]
    event_times = [rng.moment() for _ in range(40)] + [
        DST_GAP_TIMESTAMP,
        datetime(1970, 1, 1),
    ]
    event_times += [
        datetime(2021, 4, day, hour, 20) for day in (4, 5, 11, 12) for hour in (0, 23)
    ]

    def generate_row() -> dict:
        return {"src": rng.choice(["goods", "goods", "platform"])} | rng.row(
            event_time=event_times,
            user_id=[1] * 15 + list(MEMBER_IDS),
            event_type=["Browse"] * 5
            + ["browse", "AddCart", "AddBuy", "BuyNow", "PaySuc"],
            brand_id=BRAND_ID_STRINGS + ["1"] * 5,
            bar_code=BARCODES,
            platform=["app", "h5"],
            login_type="01",
            member_level=[0, 1, 5],
        )

    rows = _versions(rng, "event_id", 700, ingestion_dates, generate_row)
    return [row for row in rows if rng.random() < 0.2]


def _generate_tickets(rng: RandomRowGenerator) -> list[dict]:
    long_texts = ["x" * 65_535, "x" * 65_536, "装" * 21_846]

    def generate_row() -> dict:
        return {"opened_at": rng.moment()} | rng.row(
            order_sn=range(1, 120),
            tickets_goods_sku_id=range(1, 35),
            goods_bar_code=BARCODES,
            brand_type=[1, 1, 0],
            paid_at=BOUNDARY_TIMESTAMPS[6:9] + [rng.moment()],
            gd_cate_level1_id=[557, 558],
            gd_cate_level1_name=["Others", "Quality", ""],
            gd_cate_level4_name=EDGE_CASE_STRINGS * 8 + long_texts[1:2],
            tickets_goods_count=[1, 3],
            remark=EDGE_CASE_STRINGS * 8 + long_texts,
        )

    snapshot_dates = ["2021-04-07", "2021-04-13", "2021-04-14", "2021-04-17"]
    return _versions(rng, "ticket_id", 200, snapshot_dates, generate_row)


def _generate_seller_topic(rng: RandomRowGenerator) -> list[dict]:
    def generate_row() -> dict:
        return rng.row(
            member_level=[1, 2], is_sharer=[0, 1], sharer_level=[0, 1], user_area=AREAS
        )

    snapshot_dates = [
        "2019-12-31",
        "2020-01-01",
        "2020-01-31",
        "2020-02-29",
        "2020-10-17",
    ]
    snapshot_dates += ["2021-03-31", "2021-04-12", "2021-04-14"]
    return _versions(rng, "id_code", len(MEMBER_IDS), snapshot_dates, generate_row)


def _generate_applications(rng: RandomRowGenerator) -> list[dict]:
    def generate_row() -> dict:
        return rng.row(
            id_code=range(1, 46),
            audit_at=[rng.moment()],
            applay_level=range(1, 6),
            old_level=[0, 1],
            change_type=[0, 1, 5],
            audit_status=[0, 1, 1, 1, 2],
        )

    return _versions(rng, "apply_id", 300, ["2021-04-13", "2021-04-14"], generate_row)


def _generate_trade_stats(rng: RandomRowGenerator) -> list[dict]:
    months = ["2019-12", "2020-01", "2021-04"]
    periods = dict.fromkeys(["barcode_month", "brand_month", "platform_month"], months)
    periods["barcode_day"] = [
        "2020-12-31",
        "2021-01-01",
        "2021-01-03",
        "2021-01-04",
        "2021-04-14",
    ]
    count_columns = [
        "pmt_user_cnt",
        "pmt_order_cnt",
        "pmt_goods_cnt",
        "pmt_goods_cnt_coll",
    ]
    return [
        {"src": src, "dt": rng.choice(periods[src])}
        | rng.row(
            barcode=BARCODES,
            brand_id=[0, 1, 2, 4],
            brand_type=[1, 1, 1, 0],
            goods_type=[0, 1, 1, 2, 3],
            level_by_order=range(5),
            is_new_buy=range(3),
            order_env=[0] * 6 + [1],
            order_platform=[0] * 6 + [1],
            **dict.fromkeys(
                ["brand_name", "goods_type_desc", "level_by_order_desc"],
                EDGE_CASE_STRINGS,
            ),
            **dict.fromkeys(["pmt_gmv", "pmt_refund_goods_amount"], AMOUNTS),
            **dict.fromkeys(count_columns, range(1000)),
            **dict.fromkeys(
                ["pct", "pupo", "pupg", "pot", "pgt"], [0.1, 1 / 3, 1e-30, 2e22]
            ),
        )
        for src in periods
        for _ in range(400 if src == "barcode_day" else 100)
    ]


def _generate_penetration_stats(rng: RandomRowGenerator) -> list[dict]:
    dates = "2018-12-31 2020-02-28 2020-02-29 2021-02-28 2021-03-30 2021-03-31 2021-04-14".split()
    return [
        {"src": rng.choice(["sku", "brand"]), "dt": rng.choice(dates)}
        | rng.row(
            bar_code=BARCODES,
            brand_id=BRANDS,
            pene_type=[0, 1],
            user_count=[10, 20],
            payment_user_count=[1],
            pene_rate=[0.0, 0.1, 0.05],
        )
        for _ in range(300)
    ]


def _generate_visit_stats(rng: RandomRowGenerator) -> list[dict]:
    count_columns = (
        "user_cnt goods_uv addcart_user_cnt addbuy_user_cnt buynow_user_cnt pay_suc_cnt"
    )
    return [
        {
            "src": rng.choice(["brand", "platform_level", "platform_login"]),
            "dt": "2021-04-11",
        }
        | rng.row(
            platform=["app"],
            login_type=["0", "1", "all", "ALL"],
            member_level=[0, 1, 99],
            brand_id=BRANDS,
            brand_name=["Alder", "ALDER", "Birch"],
            **dict.fromkeys(count_columns.split(), range(100)),
        )
        for _ in range(200)
    ]


def _generate_goods_sku(rng: RandomRowGenerator) -> list[dict]:
    def generate_row() -> dict:
        return rng.row(
            spu_id=range(1, 7),
            bar_code=BARCODES,
            goods_name=EDGE_CASE_STRINGS[:4],
            goods_name_en=EDGE_CASE_STRINGS[4:5],
            brand_id=[1],
            brand_name=["Alder"],
            brand_type=[1, 1, 1, 0],
            cate_id=[1, 2],
            cate_name=["Unsorted", "Tea"],
            cate_level1_id=[1],
            cate_level1_name=["Food"],
            del_flag=[0, 0, 1],
            is_watched="YN",
        )

    return _versions(
        rng, "sku_id", 30, ["2021-04-12", "2021-04-13", "2021-04-14"], generate_row
    )


def _generate_brand_dim(rng: RandomRowGenerator) -> list[dict]:
    brands = [
        (1, "Alder", "自有品牌"),
        (2, "Alder", "自有品牌"),
        (4, "Birch", "其他"),
        (7, None, "自有品牌"),
        (130, "Cedar", None),
    ]
    return [
        {
            "brand_id": brand_id,
            "dt": snapshot_date,
            "brand_name": name,
            "brand_type_desc": description,
        }
        | rng.row(brand_type=[0, 1, 2])
        for brand_id, name, description in brands
        for snapshot_date in ("2021-04-12", "2021-04-13", "2021-04-14")
    ]


def _generate_plan_figures(rng: RandomRowGenerator) -> list[dict]:
    dates = [
        str(date(2020, 11, 1) + timedelta(days))
        for days in (0, 30, 61, 75, 92, 120, 150, 151)
    ]
    months = ["2020-12", "2021-01", "2021-03", "2021-04", "2021-05"]
    level_columns = ["high_person", "middle_person", "vvip_person", "primary_person"]
    brand_id_strings = [text for text in BRAND_ID_STRINGS if text != "0"]
    columns = {
        "forecast": {
            "dt": dates,
            "predict_time": dates,
            "brand_id": brand_id_strings,
            "bar_code": BARCODES,
            "gmv": AMOUNTS,
            "quantity": [1, 20],
        },
        "brand_target": {
            "plan_month": months,
            "start_time": ["2020-12-31 23:59:59", "2021-01-01 00:00:00"],
            "brand_id": brand_id_strings,
            "brand_name": EDGE_CASE_STRINGS,
            "target_gmv": AMOUNTS[:4],
        },
        "member_target": {
            "plan_month": months,
            **dict.fromkeys(level_columns, [0, 3, 10]),
        },
    }
    row_counts = {"forecast": 400, "brand_target": 40, "member_target": 8}
    return [
        {"src": src} | rng.row(**columns[src])
        for src in row_counts
        for _ in range(row_counts[src])
    ]


def _generate_activities(rng: RandomRowGenerator) -> list[dict]:
    return [
        {"activity_id": activity_id, "src": rng.choice(["platform", "promotion"])}
        | rng.row(
            brand_id=[*BRANDS, 555, None],
            start_time=[rng.moment()],
            end_time=[rng.moment()],
            **dict.fromkeys(
                ["activity_name", "activity_type", "rule_text"], EDGE_CASE_STRINGS
            ),
        )
        for activity_id in range(1, 61)
    ]
