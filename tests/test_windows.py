from decimal import Decimal
from pathlib import Path

import pytest

from tests.compare import rows
from tests.shop import MIDNIGHT_MS, insert, simulate_crash_before_commit, make_page_view
from tillhouse.functions.clock import MINUTE, SECOND
from tillhouse.plans.dwd.order_lines import start_order_lines
from tillhouse.plans.dws import trade
from tillhouse.plans.live import views
from tillhouse.streaming.watermarks import with_event_time


def test_resent_order_line_replaces_previous_amounts(warehouse, shop):
    shop.deliver("topic_db", insert("order_info", MIDNIGHT_MS, id=7, province_id=1))
    for ts_ms, amount in ((MIDNIGHT_MS, "10.00"), (MIDNIGHT_MS + MINUTE, "0.00")):
        shop.deliver(
            "topic_db",
            insert(
                "order_detail",
                ts_ms,
                id=1,
                order_id=7,
                sku_id=1,
                split_total_amount=amount,
            ),
        )
        warehouse.run(
            start_order_lines,
            (trade.start_product_windows, trade.start_province_windows),
        )
    for table in (trade.PRODUCT_ORDERS, trade.PROVINCE_ORDERS):
        assert rows(warehouse.read(table.spec), "stt", "order_amount") == [
            ("2025-06-01 00:01:00", Decimal(0))
        ]


def test_live_traffic_drops_and_counts_views_behind_watermark(warehouse, shop):
    shop.deliver(
        "topic_log", make_page_view(MIDNIGHT_MS), make_page_view(MIDNIGHT_MS + MINUTE)
    )
    warehouse.run(views.start_live_traffic)
    shop.deliver(
        "topic_log",
        *[make_page_view(MIDNIGHT_MS + 1)] * 50,
        make_page_view(MIDNIGHT_MS + MINUTE + 1)
    )
    warehouse.run(views.start_live_traffic)
    simulate_crash_before_commit(
        Path(warehouse.progress_dir, views.TRAFFIC_UPDATES.name)
    )
    windows_df = views.read_live_traffic(warehouse.run(views.start_live_traffic))
    assert rows(windows_df, "right(stt, 5)", "pv_ct", "dropped_ct") == [
        ("00:00", 1, 50),
        ("01:00", 2, 0),
    ]


def test_future_dated_view_does_not_advance_watermark(warehouse, shop):
    for batch in (
        [make_page_view(MIDNIGHT_MS), make_page_view(9 * 10**12)],
        [make_page_view(MIDNIGHT_MS + 1)],
    ):
        shop.deliver("topic_log", *batch)
        warehouse.run(views.start_live_traffic)
    windows_df = views.read_live_traffic(warehouse)
    assert rows(windows_df, "left(stt, 4)", "pv_ct", "dropped_ct") == [
        ("2025", 2, 0),
        ("2255", 0, 1),
    ]


def test_event_time_uses_first_parseable_field(spark):
    input_rows = [
        ("1700000000", "5"),
        (None, "1700000001000"),
        ("noon", "1700000002"),
        (None, None),
    ]
    events_df = spark.createDataFrame(
        input_rows, "first string, second string"
    ).selectExpr("*", "now() AS arrived_at")
    result_df = with_event_time(events_df, "first", "second", tolerance_ms=0)
    assert rows(result_df, "unix_seconds(event_time) - 1700000000") == [
        (0,),
        (1,),
        (2,),
    ]


def test_original_amounts_are_rounded_once_after_aggregation(warehouse, shop):
    shop.deliver("topic_db", insert("order_info", MIDNIGHT_MS, id=7))
    for line_id in (1, 2):
        shop.deliver(
            "topic_db",
            insert(
                "order_detail",
                MIDNIGHT_MS,
                id=line_id,
                order_id=7,
                sku_num=1.5,
                order_price=0.33,
            ),
        )
        warehouse.run(start_order_lines, trade.start_product_windows)
    assert rows(
        warehouse.read(trade.PRODUCT_ORDERS.spec), "string(original_amount)"
    ) == [("0.99",)]


def test_live_dedup_state_survives_batch_replay(warehouse, shop):
    first, second = (insert("cart_info", MIDNIGHT_MS, id=cart_id) for cart_id in (1, 2))
    for batch in ([first, first], [first, second], [second]):
        shop.deliver("topic_db", *batch)
        warehouse.run(views.start_live_changes)
        simulate_crash_before_commit(
            Path(warehouse.progress_dir, views.LIVE_CHANGES.name)
        )
    assert rows(warehouse.read(views.LIVE_CHANGES), "row_key") == [("1",), ("2",)]


def test_live_comment_joins_order_that_arrives_later(warehouse, shop):
    for message in (
        insert("comment_info", MIDNIGHT_MS, order_id=7),
        insert("order_info", MIDNIGHT_MS + MINUTE, id=7),
    ):
        shop.deliver("topic_db", message)
        warehouse.run(views.start_live_comments)
    assert rows(warehouse.read(views.LIVE_COMMENTS), "msg_id", "info_msg_id") == [
        (1, 2)
    ]
