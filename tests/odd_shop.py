"""Seeded generator of synthetic shop data in which nearly every message is an edge case.

IDs have low cardinality, so keys collide and rows are reassigned between orders and users. Timestamps cluster on and
around the boundaries that the jobs depend on. The data also includes missing fields, duplicate messages and
deliberately corrupted payloads.
"""

import json
import random

from tests.shop import MIDNIGHT_MS, change, insert, make_message_row
from tillhouse.functions.clock import DAY, HOUR, MINUTE, SECOND

_TIME_BOUNDARIES_MS = (
    0,
    0,
    5 * SECOND,
    10 * SECOND,
    MINUTE,
    30 * MINUTE,
    1805 * SECOND,
    HOUR,
    5 * HOUR,
)
_MALFORMED_PAYLOADS = (None, "", "  ", "ping", "17", "null", "[]", "{}")

USER_IDS = [1, 2, 3, "3", 4, 5, 6, -1, ""]
ORDER_IDS = [*5 * [9, 10], *range(11, 30)]
ORDER_LINE_IDS = [*20 * [99], *range(95, 195)]
PRODUCT_IDS = [1, 1, 2, 3, 4, 5, 6, 7]
AMOUNTS = [
    "0.00",
    "12.50",
    "999.99",
    "1000.00",
    "4000.00",
    "4000.01",
    "-3.10",
    7,
    "n/a",
]
QUANTITIES = [1, 2, "3", 5, "many"]
SEARCHES = [
    "手机",
    "手机",
    "台灯",
    "手机壳 iPhone15",
    "ABC-手机机壳é耳机",
    "",
    "，",
    "台灯 台灯",
]
COMMENTS = [
    "fine",
    "",
    "ok,zorp",
    "zorp,ok,,",
    "ok, zorp",
    "🙂zorpix 咕噜咕",
    "a，zorp",
    "Zorp,Zorp",
    "blip blap",
]
BIRTHDAYS = [
    5025,
    "9000",
    11016,
    13674,
    13675,
    7000,
    4000,
    -8000,
    19000,
    30000,
    123456,
    "",
    "soon",
]

# Ensure that two source tables end up feeding the user dimension, regardless of the random rule changes.
_FINAL_ROUTING_RULES = [
    insert(
        "table_process_dim",
        MIDNIGHT_MS + 9 * DAY,
        source_table=source,
        sink_table=sink,
        sink_columns=columns,
        sink_row_key=key,
    )
    for source, sink, columns, key in [
        ("user_info", "dim_user_info", "nick_name,gender,user_level", "id"),
        ("user_info_sup_msg", "dim_user_info", "weight,height", "uid"),
        ("order_detail", "../Lines=1", "sku_num, sku_id,sku_name,nope,sku_num", "id"),
    ]
]


class EdgeCaseShop:
    """Generates edge-case rows for the log, CDC and config topics."""

    def __init__(self, seed: int):
        self._random = random.Random(seed)
        self.topics = {
            "topic_log": self._rows(
                [self._record() for _ in range(500)], stored_twice=0.03
            ),
            "topic_db": self._rows([self._change() for _ in range(3000)]),
            "topic_config": self._rows(
                [self._rule() for _ in range(50)] + 2 * _FINAL_ROUTING_RULES
            ),
        }

    def _pick(self, values):
        return self._random.choice(list(values))

    def _time(self, days=(0, 0, 0, 1)) -> int:
        offset = self._pick([-1, 1]) * self._pick(_TIME_BOUNDARIES_MS) + self._pick(
            [-1, 0, 0, 1]
        )
        return MIDNIGHT_MS + self._pick(days) * DAY + offset

    def _object(self, **choices) -> dict:
        """Build a dict with a random choice for each field, occasionally nulling or omitting a field."""
        fields = {
            name: None if self._random.random() < 0.04 else self._pick(values)
            for name, values in choices.items()
        }
        return {
            name: value
            for name, value in fields.items()
            if self._random.random() > 0.03
        }

    def _record(self) -> dict:
        common = self._object(
            mid=["mid_0", "", "1", *[f"m{number}" for number in range(8)]],
            uid=[*USER_IDS, None, None],
            is_new=["0", "1", 1, "2"],
            vc=["v1", "v2"],
            ch=["web", "Web", ""],
            ar=["1"],
            os=["iOS 17", "Android 14 beta", "ios", " x", "a,b 1"],
            md=["A", "B,C", "😀", "￮"],
            ba=["X", "Y"],
        )
        if self._random.random() < 0.15:
            common |= {
                "mid": f"n{self._random.randrange(40)}",
                "uid": str(100 + self._random.randrange(40)),
            }
        common["sid"] = {"v1": "s1", "v2": common.get("ch")}.get(common.get("vc"))
        item_choices = self._pick(
            [
                {"item_type": ["keyword"], "item": SEARCHES},
                *2 * [{"item_type": ["sku_id"], "item": PRODUCT_IDS}],
            ]
        )
        sections = {
            "page": self._object(
                page_id=["home", "good_detail", "cart"],
                last_page_id=["", "login", "search", "search", "home"],
                during_time=[0, 1500, "20", -5, "long"],
                from_pos_id=[1, "2"],
                **item_choices,
            ),
            "displays": [
                self._object(
                    item=PRODUCT_IDS, item_type=["sku_id", "ad"], pos_id=[1, 2]
                )
                for _ in range(self._pick(range(3)))
            ],
            "actions": [
                self._object(action_id=["cart_add", "favor_add"])
                for _ in range(self._pick(range(3)))
            ],
            "start": self._pick(
                [
                    *8 * [None],
                    {},
                    "cold",
                    self._object(entry=["icon"], loading_time=[100, 255, "slow"]),
                ]
            ),
            "err": self._pick(
                [*8 * [None], {}, 17, self._object(error_code=[500], msg=["oops"])]
            ),
        }
        ts = self._pick(
            [
                *20 * [self._time(days=(-9, -8, -1, 0, 0, 1, 8))],
                str(self._time()),
                MIDNIGHT_MS // 1000,
                "noon",
                None,
            ]
        )
        return {
            "common": common,
            "ts": ts,
            **{
                name: value
                for name, value in sections.items()
                if self._random.random() > 0.1
            },
        }

    def _image(self, table: str) -> dict:
        timestamps = [
            self._time(),
            self._time(),
            self._time(days=range(2, 12)),
            MIDNIGHT_MS // 1000,
        ]
        order_choices = {"order_id": [*ORDER_IDS, 99], "sku_id": PRODUCT_IDS}
        payment_choices = {
            "id": ORDER_LINE_IDS,
            **order_choices,
            "payment_type": [1101, "1102", "9"],
            "total_amount": AMOUNTS,
            "callback_time": timestamps,
        }
        choices = {
            "order_info": {
                "id": ORDER_IDS,
                "user_id": USER_IDS,
                "province_id": [1, 2, 3, 4],
                "order_status": [
                    *3 * ["1001", "1003", "1005", "1006"],
                    1001,
                    "1002",
                    "1004",
                    "7",
                ],
                "consignee": ["Ann", "Bo"],
                **dict.fromkeys(
                    ["total_amount", "original_total_amount", "coupon_reduce_amount"],
                    AMOUNTS,
                ),
                **dict.fromkeys(["create_time", "operate_time"], timestamps),
            },
            "order_detail": {
                "id": ORDER_LINE_IDS,
                **order_choices,
                "sku_name": ["Phone", "灯"],
                "sku_num": QUANTITIES,
                "create_time": timestamps,
                **dict.fromkeys(
                    [
                        "order_price",
                        "split_activity_amount",
                        "split_coupon_amount",
                        "split_total_amount",
                    ],
                    AMOUNTS,
                ),
            },
            "order_detail_activity": {
                "id": ORDER_LINE_IDS,
                "order_detail_id": ORDER_LINE_IDS,
                "activity_id": [1, 2],
                "activity_rule_id": [3, 4],
            },
            "order_detail_coupon": {
                "id": ORDER_LINE_IDS,
                "order_detail_id": ORDER_LINE_IDS,
                "coupon_id": [1, 2],
            },
            "payment_info": {**payment_choices, "payment_status": ["1601", "1602"]},
            "refund_payment": {**payment_choices, "refund_status": ["1601", "1602"]},
            "order_refund_info": {
                "id": ORDER_LINE_IDS,
                **order_choices,
                "user_id": USER_IDS,
                "refund_type": ["1501", "1102", "9"],
                "refund_reason_type": ["1301"],
                "refund_num": QUANTITIES,
                "refund_amount": AMOUNTS,
                "refund_status": ["0701", "0705", "0705"],
                "create_time": timestamps,
            },
            "comment_info": {
                "id": ORDER_LINE_IDS,
                **order_choices,
                "user_id": USER_IDS,
                "appraise": ["1201", "1202", "9"],
                "comment_txt": COMMENTS,
            },
            "cart_info": {
                "id": [1, 2],
                "user_id": USER_IDS,
                "sku_id": PRODUCT_IDS,
                "sku_num": QUANTITIES,
            },
            "user_info": {
                "id": [*USER_IDS, 100, 50],
                "name": ["Ann", "Bo\n"],
                "nick_name": ["ann_1", "小安【】", "", "a b", "é", "ok\n", "a.b"],
                "gender": ["M", "F", "f"],
                "user_level": [1, ""],
                "birthday": BIRTHDAYS,
            },
            "user_info_sup_msg": {
                "uid": USER_IDS,
                "height": [170, 180],
                "weight": ["60", ""],
                "unit_weight": ["kg"],
            },
            "sku_info": {
                "id": [1, 2, 3, 7],
                "sku_name": ["New", ""],
                "price": AMOUNTS,
                "tm_id": [1, 2],
            },
            "base_dic": {"dic_code": ["1101"], "dic_name": ["Cash"]},
        }
        return self._object(**choices[table])

    def _envelope(self, table: str, old_image: dict, new_image: dict) -> dict:
        op = self._pick([*"ccccccuuuuuurdd", "bootstrap-insert"])
        before = (
            self._pick([*6 * [old_image], {"id": new_image.get("id")}])
            if op in "ud"
            else None
        )
        after = self._pick([*20 * [None if op == "d" else new_image], {}, new_image])
        ts_ms = self._pick([*40 * [self._time()], MIDNIGHT_MS // 1000, None])
        return change(
            table,
            op,
            ts_ms,
            after,
            before,
            db=self._pick([*9 * ["shop"], "shop_staging"]),
        )

    def _change(self) -> dict:
        common_tables = (
            "order_detail",
            "payment_info",
            "refund_payment",
            "order_refund_info",
            "comment_info",
            "cart_info",
        )
        rare_tables = (
            "order_detail_activity",
            "order_detail_coupon",
            "user_info",
            "user_info_sup_msg",
            "sku_info",
            "base_dic",
        )
        table = self._pick([*8 * ["order_info"], *3 * common_tables, *rare_tables])
        return self._envelope(table, self._image(table), self._image(table))

    def _rule(self) -> dict:
        def make_rule_image() -> dict:
            return self._object(
                source_table=[
                    "user_info",
                    "sku_info",
                    "cart_info",
                    "user_info_sup_msg",
                ],
                source_type=["insert", "update", "delete", "c", "r"],
                sink_table=[
                    *3 * ["dim_user_info"],
                    "dim_other",
                    "Dim_Other",
                    "../up=1",
                    "",
                ],
                sink_columns=[
                    "id,nick_name,gender,user_level,sku_num",
                    "id, price,sku_name,weight,nope,id",
                    "gender,user_id",
                ],
                sink_row_key=["id", "id", "id", "uid"],
            )

        return self._envelope(
            self._pick(["table_process_dim", "table_process_dwd"]),
            make_rule_image(),
            make_rule_image(),
        )

    def _text(self, message: dict) -> str | None:
        text = json.dumps(
            message,
            ensure_ascii=self._pick([True, False]),
            indent=self._pick([None, None, 1]),
        )
        escaped = text.replace("_info", "_\\u0069nfo").replace(
            "keyword", "\\u006beyword"
        )
        corrupted = [
            text[: self._random.randrange(len(text))],
            text + text,
            f"{text} x",
            f"[{text}]",
            self._pick(_MALFORMED_PAYLOADS),
        ]
        return self._pick([*12 * [text], f" {text}\n", escaped, self._pick(corrupted)])

    def _rows(self, messages: list[dict], stored_twice: float = 0.0) -> list[tuple]:
        payloads = [self._text(message) for message in messages]
        for payload in self._random.sample(payloads, len(payloads) // 15):
            payloads.insert(self._random.randrange(len(payloads)), payload)
        rows = []
        msg_id = 2**40
        arrived_ms = MIDNIGHT_MS + 5 * DAY + 19 * HOUR + 58 * MINUTE
        for payload in payloads:
            msg_id += self._pick([1, 1, 10**7])
            arrived_ms += self._pick([0, 0, 0, 125, 500])
            row = make_message_row(
                msg_id,
                arrived_ms,
                payload,
                self._pick(["mid_0", "MID_0", "m1", "M1", "设备", None]),
            )
            rows += [row, row] if self._random.random() < stored_twice else [row]
        return rows
