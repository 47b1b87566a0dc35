import json
from dataclasses import replace
from decimal import Decimal
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import rows
from tests.shop import MIDNIGHT_MS, change, insert, simulate_crash_before_commit
from tillhouse.functions.clock import DAY
from tillhouse.plans.dwd import comments, daily_partitions, routing, settlement
from tillhouse.plans.dwd.line_versions import read_signed_lines, start_line_retractions
from tillhouse.plans.dwd.order_lines import ORDER_LINES, start_order_lines

ORDER = insert("order_info", MIDNIGHT_MS, id=7, user_id=3, province_id=1)


def line(ts_ms=MIDNIGHT_MS, **fields):
    return insert("order_detail", ts_ms, **{"id": 1, "order_id": 7, **fields})


def make_favor_rule(ts_ms, sink_table):
    fields = {
        "source_table": "favor_info",
        "source_type": "insert",
        "sink_columns": "id,sku_id",
    }
    return insert("table_process_dwd", ts_ms, sink_table=sink_table, **fields)


def test_late_arriving_coupon_updates_existing_order_line(warehouse, shop):
    shop.deliver("topic_db", line(sku_num=2, order_price="1299.00"), ORDER)
    columns = ("split_original_amount", "coupon_id")
    assert rows(warehouse.run(start_order_lines).read(ORDER_LINES), *columns) == [
        ("2598.0000", None)
    ]
    shop.deliver(
        "topic_db",
        insert(
            "order_detail_coupon",
            MIDNIGHT_MS - 30 * DAY,
            order_detail_id=1,
            coupon_id=4,
        ),
    )
    assert rows(warehouse.run(start_order_lines).read(ORDER_LINES), *columns) == [
        ("2598.0000", "4")
    ]


def test_payment_table_and_status_are_configurable(warehouse, shop):
    payment = change(
        "wallet",
        "u",
        MIDNIGHT_MS,
        {"order_id": 7, "payment_type": 1101, "state": "done"},
        {"state": "open"},
    )
    shop.deliver("topic_db", line(), ORDER, payment)
    job = partial(
        settlement.start_paid_lines,
        payments=settlement.select_settlements("wallet", "state", "done"),
    )
    assert rows(
        warehouse.run(start_order_lines, job).read(settlement.PAID_LINES),
        "payment_type_name",
    ) == [("Card",)]


def test_comment_facts_include_source_metadata_and_all_order_fields(warehouse, shop):
    duplicate_key_json = json.dumps(ORDER).replace('"id": 7', '"id": 7, "id": 7')
    shop.deliver(
        "topic_db",
        insert("comment_info", MIDNIGHT_MS, id=1, order_id=7),
        duplicate_key_json,
    )
    comment_orders_df = warehouse.run(comments.start_comment_orders).read(
        comments.COMMENT_ORDERS
    )
    order_fields = {"info_id": "7", "info_user_id": "3", "info_province_id": "1"}
    assert rows(
        comment_orders_df, "db", "table", "server_id", "dic_name", "order_fields"
    ) == [("shop", "comment_info", "7", "N/A", order_fields)]


def test_retraction_of_negative_amount_is_positive(warehouse, shop):
    shop.deliver("topic_db", line(split_total_amount="-5.00"), line())
    signed_df = read_signed_lines(warehouse.run(start_line_retractions))
    assert rows(signed_df, "msg_id", "sign", "total_amount") == [
        (1, 1, Decimal(-5)),
        (2, -1, Decimal(5)),
        (2, 1, Decimal(0)),
    ]


def test_routed_facts_are_written_as_json_exactly_once(warehouse, shop):
    shop.deliver("topic_config", make_favor_rule(MIDNIGHT_MS, "favors"))
    shop.deliver(
        "topic_db",
        insert("favor_info", MIDNIGHT_MS, id=1, sku_id=None, user_id=3),
        "ping",
    )
    warehouse.run(routing.start_fact_routing)
    simulate_crash_before_commit(Path(warehouse.progress_dir, routing.FACT_TOPICS))
    shop.deliver("topic_db", insert("favor_info", MIDNIGHT_MS + 1, id=2))
    warehouse.run(routing.start_fact_routing)
    topic_dir = Path(warehouse.path(routing.FACT_TOPICS), "sink_table=favors")
    assert [
        json.loads(text)
        for text in sorted(part.read_text() for part in topic_dir.glob("part-*"))
    ] == [
        {"msg_id": 2, "ts_ms": MIDNIGHT_MS, "fields": {"id": "1"}},
        {"msg_id": 4, "ts_ms": MIDNIGHT_MS + 1, "fields": {"id": "2"}},
    ]


def test_strict_routing_fails_on_malformed_json(warehouse, shop):
    shop.deliver("topic_config", make_favor_rule(MIDNIGHT_MS, "favors"))
    shop.deliver("topic_db", None, insert("favor_info", MIDNIGHT_MS, id=1))
    strict_job = partial(routing.start_fact_routing, strict=True)
    assert routing.read_routed_fields(warehouse.run(strict_job)).count() == 1
    shop.deliver("topic_db", "ping")
    with pytest.raises(StreamingQueryException, match="Unreadable JSON in message 4"):
        warehouse.run(strict_job)


def test_live_routing_applies_new_rules_without_restart(warehouse, shop):
    shop.deliver("topic_config", make_favor_rule(MIDNIGHT_MS, "old"))
    shop.deliver(
        "topic_db",
        *[
            insert("favor_info", MIDNIGHT_MS + offset, id=offset)
            for offset in (-1, 0, 10)
        ],
    )
    query = routing.start_live_routing(
        replace(warehouse, trigger_interval="100 milliseconds")
    )
    try:
        query.processAllAvailable()
        assert rows(
            warehouse.read(routing.ROUTED_CHANGES), "fields.id", "sink_table"
        ) == [("0", "old"), ("10", "old")]
        shop.deliver("topic_config", make_favor_rule(MIDNIGHT_MS + 10, "new"))
        # Wait twice: the first call may return based on a directory listing taken just before the file was written.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows(warehouse.read(routing.ROUTED_CHANGES), "fields.id", "sink_table") == [
        ("0", "old"),
        ("10", "new"),
    ]


def test_load_rewrites_only_affected_partitions_and_is_idempotent(warehouse, shop):
    def run_load(run_id, condition):
        daily_partitions.load_order_lines(
            warehouse, warehouse.inputs.topic("topic_db").filter(condition), run_id
        )
        return rows(
            daily_partitions.read_lines_by_day(warehouse), "id", "date_id", "coupon_id"
        )

    shop.deliver(
        "topic_db",
        ORDER,
        line(id=1, create_time=MIDNIGHT_MS),
        line(id=2, create_time=MIDNIGHT_MS + DAY),
        line(id=3),
    )
    run_load(0, "msg_id <= 4")

    moved_line = line(MIDNIGHT_MS + 1, id=2, create_time=MIDNIGHT_MS + 2 * DAY)
    shop.deliver(
        "topic_db",
        moved_line,
        insert("order_detail_coupon", MIDNIGHT_MS, order_detail_id=3, coupon_id=4),
    )
    expected = [("1", "2025-06-01", None), ("2", "2025-06-03", None), ("3", None, "4")]
    assert run_load(1, "msg_id > 4") == expected
    assert run_load(1, "msg_id > 4") == expected
    assert run_load(0, "msg_id <= 4") == expected
    partitions = [
        Path(file).parts[-3:-1]
        for file in daily_partitions.read_lines_by_day(warehouse).inputFiles()
    ]
    assert [day for run, day in partitions if run == "run=0000000000"] == [
        "date_id=2025-06-01"
    ]


def test_live_routing_writes_topics_and_retracts_rows_rerouted_by_late_rule(
    spark, warehouse, shop
):
    shop.deliver(
        "topic_db", insert("favor_info", MIDNIGHT_MS + 9, id=1, sku_id=2, user_id=3)
    )
    for sink_table, ts_ms in (
        ("old_topic", MIDNIGHT_MS),
        ("new_topic", MIDNIGHT_MS + 5),
    ):
        shop.deliver("topic_config", make_favor_rule(ts_ms, sink_table))
        warehouse.run(routing.start_live_routing, routing.start_live_topics)
    topics_df = spark.read.schema(f"{routing.FACT_SCHEMA}, sign int").json(
        warehouse.path(routing.LIVE_FACT_TOPICS)
    )
    fields = {"id": "1", "sku_id": "2"}
    expected = [
        ("new_topic", 1, fields),
        ("old_topic", -1, fields),
        ("old_topic", 1, fields),
    ]
    assert rows(topics_df, "sink_table", "sign", "fields") == expected
