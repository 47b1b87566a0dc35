"""Tests for jobs that use Spark's state store, and for replaying topics in micro-batches."""

from collections import Counter
from hashlib import md5
from pathlib import Path

import pytest

from tests.compare import assert_equals_sql, rows, run_sql
from tests.odd_shop import EdgeCaseShop
from tests.shop import (
    LOOKUPS,
    MIDNIGHT_MS,
    insert,
    simulate_crash_before_commit,
    make_message_row,
)
from tillhouse.functions.clock import MINUTE, SECOND
from tillhouse.plans.dws import trade
from tillhouse.plans.expected import build_expected_sql
from tillhouse.plans.live import views
from tillhouse.sources.inputs import Inputs
from tillhouse.streaming.replay import iter_replay_batches, replay
from tillhouse.streaming.warehouse import Warehouse

BATCH_CUTOFFS_MS = [
    int(cutoff.timestamp()) * SECOND for _, cutoff in LOOKUPS["batch_cuts"]
]


def test_skewed_order_key_is_joined_across_multiple_tasks(warehouse, shop):
    comments = [
        insert("comment_info", MIDNIGHT_MS, id=comment_id, order_id=7)
        for comment_id in range(2)
    ]
    shop.deliver(
        "topic_db", *comments, *[insert("order_info", MIDNIGHT_MS, id=7)] * 200
    )
    joined_df = warehouse.run(views.start_live_comments).read(views.LIVE_COMMENTS)
    assert rows(joined_df, "count(*)", "count(DISTINCT msg_id, info_msg_id)") == [
        (400, 400)
    ]
    assert len(set(rows(joined_df, "input_file_name()"))) > 1


def test_expired_order_line_versions_are_evicted_from_state(warehouse, shop):
    def make_version_row(msg_id):
        line_id, seconds = divmod(msg_id + 1, 2)
        message = insert(
            "order_detail", MIDNIGHT_MS, id=line_id, sku_id=1, split_total_amount=msg_id
        )
        return make_message_row(
            msg_id, MIDNIGHT_MS + line_id * 10 * MINUTE + seconds * SECOND, message
        )

    state_row_counts = []
    for start_id in (0, 100, 200):
        # Each order line has two versions one second apart, and every batch boundary splits such a pair.
        shop.deliver_rows(
            "topic_db", map(make_version_row, range(start_id, start_id + 100))
        )
        query = trade.start_product_arrival_windows(warehouse)
        query.awaitTermination()
        state_row_counts.append(query.lastProgress.stateOperators[0].numRowsTotal)
        simulate_crash_before_commit(
            Path(warehouse.progress_dir, trade.PRODUCT_ARRIVALS.name)
        )
    assert state_row_counts == [1, 1, 1]
    stored_df = warehouse.read(trade.PRODUCT_ARRIVALS.spec)
    assert rows(stored_df, "sum(versions)", "sum(retractions)") == [(300, 149)]
    assert_equals_sql(
        stored_df.toArrow(),
        build_expected_sql("sku_order_wall_clock_window"),
        shop.folder,
    )


def test_arrival_windows_are_independent_of_batch_boundaries(warehouse, shop):
    shop.deliver_rows("topic_db", EdgeCaseShop(seed=2).topics["topic_db"])
    stored_df = replay(warehouse, "topic_db", trade.start_product_arrival_windows).read(
        trade.PRODUCT_ARRIVALS.spec
    )
    assert_equals_sql(
        stored_df.toArrow(),
        build_expected_sql("sku_order_wall_clock_window"),
        shop.folder,
    )


def test_replay_emits_complete_batches_in_order(warehouse, shop):
    arrivals = [
        BATCH_CUTOFFS_MS[1] + 1,
        BATCH_CUTOFFS_MS[0] - 1,
        BATCH_CUTOFFS_MS[0],
        BATCH_CUTOFFS_MS[1] - 1,
        BATCH_CUTOFFS_MS[1],
    ]
    shop.deliver_rows(
        "topic_db",
        [
            make_message_row(n, arrived_ms, None)
            for n, arrived_ms in enumerate(arrivals)
        ],
    )
    batches = []

    def record_batches(wh):
        return wh.start_batches(
            "notes",
            wh.topic("topic_db"),
            lambda batch_df, _: batches.append(rows(batch_df, "msg_id")),
        )

    replay(warehouse, "topic_db", record_batches)
    assert batches == [[(1,)], [(2,), (3,)], [(0,), (4,)]]


def test_replaying_empty_topic_yields_one_batch(warehouse):
    (replay_warehouse,) = iter_replay_batches(warehouse, "topic_db")
    assert (
        replay_warehouse.run(views.start_live_changes)
        .read(views.LIVE_CHANGES)
        .isEmpty()
    )


def test_dropped_view_counts_match_reference_implementation(spark, test_data):
    data_dir = test_data / "sf0.01"
    _, cutoffs = run_sql("SELECT epoch_ms(cut_at) FROM batch_cuts", data_dir)
    _, arrivals = run_sql(
        f"SELECT arrived_ms, ts FROM ({build_expected_sql('log_records')}) WHERE is_page_view",
        data_dir,
    )
    batches = {}
    max_event_ts = 0
    dropped_counts = Counter()
    for arrived_ms, ts in sorted(arrivals):
        batches.setdefault(
            sum(cutoff <= arrived_ms for (cutoff,) in cutoffs), []
        ).append((ts, ts <= arrived_ms + MINUTE))
    for batch in batches.values():
        for ts, is_valid_ts in batch:
            window = ts // views.WINDOW_LENGTH
            dropped_counts[window] += (
                not is_valid_ts
                or (window + 1) * views.WINDOW_LENGTH <= max_event_ts - SECOND
            )
        max_event_ts = max(
            [max_event_ts, *[ts for ts, is_valid_ts in batch if is_valid_ts]]
        )

    window = "timestampdiff(SECOND, TIMESTAMP_NTZ '1970-01-01 08:00:00', CAST(stt AS timestamp_ntz)) div 10 AS window"
    actual_df = (
        views.live_traffic_window(spark, str(data_dir))
        .filter("dropped_ct > 0")
        .selectExpr(window, "dropped_ct")
    )
    assert dropped_counts.total() > 0
    assert dict(rows(actual_df.groupBy("window").sum("dropped_ct"))) == +dropped_counts
