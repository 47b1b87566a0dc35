"""Tests for lifetime buyer metrics, cohort retention, and the audit of the CDC feed that both rely on."""

from decimal import Decimal
from pathlib import Path
from random import Random

from tests.compare import rows
from tests.metrics import measure_rows_read
from tests.shop import (
    MIDNIGHT_MS,
    change,
    insert,
    simulate_crash_before_commit,
    make_page_view,
)
from tillhouse.functions.clock import DAY, HOUR
from tillhouse.operators.union import union_all
from tillhouse.plans.dwd.order_lines import ORDER_LINES, start_order_lines
from tillhouse.plans.dws.buyers import (
    ORDER_STEPS,
    STEPS,
    TRADE_SUMMARIES,
    update_summaries,
    start_trade_summaries,
    trade_summaries,
)
from tillhouse.plans.ods.gaps import change_feed_gaps
from tillhouse.plans.reports.retention import user_retention_cohorts


def test_reassigned_order_is_retracted_from_previous_buyer(spark, warehouse, shop):
    orders = [
        insert("order_info", MIDNIGHT_MS, id=n, user_id=user)
        for n, user in enumerate(["a", "b", "c", ""])
    ]
    lines = [
        insert(
            "order_detail",
            MIDNIGHT_MS + n,
            id=n,
            order_id=n % 4,
            split_total_amount="1.50",
        )
        for n in range(5)
    ]
    shop.deliver("topic_db", *orders, *lines, *lines)
    warehouse.run(start_order_lines, start_trade_summaries)
    simulate_crash_before_commit(Path(warehouse.progress_dir, TRADE_SUMMARIES.name))
    shop.deliver("topic_db", insert("order_info", MIDNIGHT_MS + 9, id=0, user_id="b"))
    summaries_df = warehouse.run(start_order_lines, start_trade_summaries).read(
        TRADE_SUMMARIES
    )

    time_offset_exprs = [
        f"{name} - {MIDNIGHT_MS}" for name in ("first_order_ms", "last_order_ms")
    ]
    expected = [("b", 2, "4.50", 0, 4), ("c", 1, "1.50", 2, 2)]
    assert (
        rows(
            summaries_df,
            "user_id",
            "order_count",
            "string(order_amount)",
            *time_offset_exprs,
        )
        == expected
    )
    second_batch_df = spark.read.parquet(
        f"{warehouse.path(TRADE_SUMMARIES.name)}/batches/*/*1"
    )
    assert rows(second_batch_df, "user_id", "sign") == [("a", -1), ("b", -1), ("b", 1)]


def test_incremental_totals_match_full_recompute(spark):
    random = Random(5)

    def make_steps_df(order_ids):
        keys = [
            (user, order, step)
            for user in range(300)
            for order in order_ids
            for step in STEPS
        ]
        sampled_rows = [
            (
                str(user),
                order,
                step,
                random.randrange(4) if step == "order" else None,
                1,
                Decimal(user % 5 - 2),
            )
            for user, order, step in random.sample(keys, len(keys) // 5)
        ]
        return spark.createDataFrame(sampled_rows, ORDER_STEPS.columns).coalesce(1)

    unchanged_df = make_steps_df("ab")
    before_df = make_steps_df("cd")
    after_df = make_steps_df("cd")
    updated = update_summaries(
        *map(trade_summaries, (unchanged_df.union(before_df), before_df, after_df))
    ).collect()
    expected = {
        row.user_id: tuple(row)
        for row in trade_summaries(unchanged_df.union(after_df)).collect()
    }
    assert {row.user_id for row in updated} == set(expected) and 0 < sum(
        row.is_stale for row in updated
    ) < 100
    for *summary, is_stale in updated:
        assert tuple(summary[:-2]) == expected[summary[0]][:-2]
        assert is_stale or tuple(summary) == expected[summary[0]]


def test_new_order_for_high_volume_buyer_avoids_full_scan(spark, warehouse):
    def write_orders(id_range, batch_id):
        exprs = [
            "string(id) AS order_id",
            "'busy' AS user_id",
            "'2' AS split_total_amount",
            "id AS ts_ms",
        ]
        lines_df = spark.range(id_range.start, id_range.stop, 1, 1).selectExpr(
            *exprs, "string(id) AS id"
        )
        full_schema_df = union_all(
            warehouse.table(ORDER_LINES).read().limit(0), lines_df
        )
        warehouse.table(ORDER_LINES).replace(
            full_schema_df, batch_id, lambda existing_df: existing_df.limit(0)
        )

    write_orders(range(100_000), 0)
    warehouse.run(start_trade_summaries)
    write_orders(range(100_000, 100_001), 1)
    assert (
        measure_rows_read(spark, lambda: warehouse.run(start_trade_summaries)) < 5_000
    )
    columns = ("order_count", "int(order_amount)", "first_order_ms", "last_order_ms")
    assert rows(warehouse.read(TRADE_SUMMARIES), *columns) == [
        (100_001, 200_002, 0, 100_000)
    ]


def test_cohorts_exclude_existing_accounts_and_days_before_signup(spark, shop):
    existing_user_changes = [
        change("user_info", "u", MIDNIGHT_MS - 1, {"id": 3}),
        insert("user_info", MIDNIGHT_MS, id=3),
    ]
    delete_event = change("user_info", "d", MIDNIGHT_MS + 1, before={"id": 2})
    shop.deliver(
        "topic_db",
        *[insert("user_info", MIDNIGHT_MS, id=uid) for uid in (1, 1, 2, "")],
        delete_event,
        *existing_user_changes,
    )
    visits = [("1", -1), ("1", 400 * DAY), ("1", 400 * DAY), ("3", 0), ("", 0)]
    shop.deliver(
        "topic_log",
        *[make_page_view(MIDNIGHT_MS + offset, uid=uid) for uid, offset in visits],
    )
    assert rows(user_retention_cohorts(spark, str(shop.folder))) == [
        ("2025-06-01", 0, 2, 0, 0.0),
        ("2025-06-01", 400, 2, 1, 0.5),
    ]


def test_cdc_audit_compares_each_change_to_previous_change_or_snapshot(spark, shop):
    def make_brand_change(op, hours, after=None, before=None):
        return change("base_trademark", op, MIDNIGHT_MS + hours * HOUR, after, before)

    rename_event = make_brand_change(
        "u",
        0,
        {"id": 1, "tm_name": "Apex"},
        {"id": "1", "tm_name": "Acme", "logo": None},
    )
    shop.deliver(
        "topic_db",
        make_brand_change("d", 5, before={"tm_name": None, "id": 1, "logo": ""}),
        rename_event,
        rename_event,
        make_brand_change("u", 9, {"id": 1}, {"id": 1}),
        make_brand_change("c", 0, {"id": 2}),
        make_brand_change("u", 0, {"id": 2, "tm_name": "Bolt"}, {"id": 2}),
        make_brand_change("r", 0, {"id": 3}),
    )
    assert rows(
        change_feed_gaps(spark, str(shop.folder)),
        "msg_id",
        "problem",
        "differing_fields",
    ) == [
        (1, "image_differs", "logo,tm_name"),
        (4, "missing_row", None),
        (5, "row_exists", None),
    ]
