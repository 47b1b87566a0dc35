"""Watermarked variants of the traffic windows, the change deduplication and the comment join.

The other layers read stored history so that every message is counted, however late. These jobs read only new messages
and evict state older than the watermark, which suits dashboards and alerts that refresh every second.
Messages that arrive behind the watermark are dropped; ``late_page_views`` shows what a given tolerance would drop.
The watermark only advances between batches, so a backlog processed in a single batch loses no data to it. Messages
timestamped more than ``max_ahead_ms`` after their arrival are also dropped, so that one skewed clock cannot close all
windows.

The queries replay the recorded topics in their original batches, reproducing what the running jobs would have seen.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.clock import DAY, SECOND, format_window_columns, window_start
from tillhouse.operators.union import union_all
from tillhouse.plans.dwd.comments import COMMENT_VERSIONS, ORDER_JOIN_RANGE
from tillhouse.plans.ods.dedup import get_keyed_changes
from tillhouse.sources.app_log import parse_page_views
from tillhouse.sources.changes import ChangeSelection
from tillhouse.streaming.replay import replay
from tillhouse.streaming.warehouse import TableSpec, Warehouse
from tillhouse.streaming.watermarks import (
    MAX_CLOCK_SKEW_MS,
    start_stateful,
    with_event_time,
)

ORDER_STATUSES = ChangeSelection(
    "order_info", ("id", "order_status"), rename={"id": "order_id"}
)

WINDOW_LENGTH = 10 * SECOND
DIMENSIONS = ("vc", "ch", "ar")
_METRIC_COLUMNS = ("sv_ct", "pv_ct", "dur_sum")

# Salt buckets spread a burst of changes to one order across state keys. Comments are far fewer, so they are
# replicated to every bucket.
ORDER_BUCKETS = 8

TRAFFIC_UPDATES = TableSpec(
    "live_traffic_updates",
    "stt string, vc string, ch string, ar string, edt string, cur_date string,"
    " sv_ct bigint, pv_ct bigint, dur_sum bigint, dropped_ct bigint, batch_id bigint",
)
LIVE_CHANGES = TableSpec(
    "live_changed_rows", "source_table string, row_key string, ts_ms bigint"
)
LIVE_COMMENTS = TableSpec(
    "live_comment_orders",
    "order_id string, msg_id bigint, ts_ms bigint, comment_txt string, info_msg_id bigint, info_order_status string",
)


def start_live_traffic(
    warehouse: Warehouse,
    tolerance_ms: int = SECOND,
    max_ahead_ms: int = MAX_CLOCK_SKEW_MS,
) -> StreamingQuery:
    """Aggregate sessions, page views and dwell time per window, emitting updates until the watermark closes it.

    Each batch also records in ``dropped_ct`` how many of its page views were dropped for lateness or clock skew.
    """
    views = parse_page_views(
        warehouse.topic("topic_log"),
        [*DIMENSIONS, "last_page_id", "during_time", "arrived_at"],
    )
    updates = (
        with_event_time(
            views, "ts", tolerance_ms=tolerance_ms, max_ahead_ms=max_ahead_ms
        )
        .groupBy(F.window("event_time", f"{WINDOW_LENGTH} milliseconds"), *DIMENSIONS)
        .agg(
            F.expr("count_if(coalesce(last_page_id, '') = '') AS sv_ct"),
            F.expr("count(*) AS pv_ct"),
            F.expr("coalesce(sum(try_cast(during_time AS bigint)), 0) AS dur_sum"),
        )
        .select(
            F.unix_millis("window.start").alias("window_ms"),
            *DIMENSIONS,
            *_METRIC_COLUMNS,
        )
    )
    is_ahead = F.expr(f"ts > unix_millis(arrived_at) + {max_ahead_ms} AS is_ahead")
    arrivals = views.select(
        window_start("ts", WINDOW_LENGTH).alias("window_ms"), *DIMENSIONS, is_ahead
    )

    def with_dropped_count(batch: DataFrame) -> DataFrame:
        # Every accepted view updates its window, so if a window has no update, all of its views were dropped.
        windows = batch.groupBy("window_ms", *DIMENSIONS).agg(
            *[F.max(name).alias(name) for name in _METRIC_COLUMNS],
            F.expr(
                "if(max(pv_ct) IS NULL, count(is_ahead), count_if(is_ahead)) AS dropped_ct"
            ),
        )
        return windows.withColumns(format_window_columns("window_ms", WINDOW_LENGTH))

    return start_stateful(
        warehouse,
        TRAFFIC_UPDATES,
        union_all(updates, arrivals),
        "update",
        with_dropped_count,
    )


def read_live_traffic(warehouse: Warehouse) -> DataFrame:
    """Return the latest totals and the cumulative number of dropped page views for each window row."""
    latest_totals = [
        F.expr(f"coalesce(max_by({name}, pv_ct), 0) AS {name}")
        for name in _METRIC_COLUMNS
    ]
    windows = warehouse.read(TRAFFIC_UPDATES).groupBy(
        "stt", *DIMENSIONS, "edt", "cur_date"
    )
    return windows.agg(*latest_totals, F.expr("sum(dropped_ct) AS dropped_ct"))


def start_live_changes(
    warehouse: Warehouse, tolerance_ms: int = DAY, max_ahead_ms: int = MAX_CLOCK_SKEW_MS
) -> StreamingQuery:
    """Emit one deduplicated record per row change, for example to invalidate caches.

    Keys are retained in state for ``tolerance_ms``.
    """
    changes = get_keyed_changes(warehouse.topic("topic_db"))
    # Unlike dropDuplicates, an aggregation collapses bursts of duplicates before the shuffle. The current timestamp is
    # fixed per micro-batch, even on replay, so it identifies the keys first seen in this batch.
    first_seen = (
        with_event_time(
            changes, "ts_ms", tolerance_ms=tolerance_ms, max_ahead_ms=max_ahead_ms
        )
        .withColumn("seen_at", F.current_timestamp())
        .groupBy("event_time", *LIVE_CHANGES.column_names())
        .agg(F.expr("min(seen_at) AS seen_at"))
    )
    return start_stateful(
        warehouse,
        LIVE_CHANGES,
        first_seen.filter("seen_at = current_timestamp()"),
        mode="update",
    )


def start_live_comments(
    warehouse: Warehouse,
    tolerance_ms: int = 3 * SECOND,
    max_ahead_ms: int = MAX_CLOCK_SKEW_MS,
) -> StreamingQuery:
    """Interval-join comments to their order's changes within one minute, emitting as soon as both have arrived."""
    messages = warehouse.topic("topic_db")
    join_range = ORDER_JOIN_RANGE
    # Including the time slot in the join key spreads a hot order's state across tasks and keeps each lookup small.
    all_salts = f"explode(sequence(0, {ORDER_BUCKETS - 1}))"
    row_salt = f"pmod(hash(msg_id), {ORDER_BUCKETS})"
    comments = COMMENT_VERSIONS.read(messages, ["arrived_at"]).selectExpr(
        "order_id",
        "msg_id",
        "ts_ms",
        "comment_txt",
        "arrived_at",
        f"{join_range.slots} AS slot",
        f"{all_salts} AS lane",
    )
    changes = ORDER_STATUSES.read(messages, ["arrived_at"])
    orders = changes.selectExpr(
        "*", f"{join_range.slot} AS slot", f"{row_salt} AS lane"
    )
    prefixed = orders.withColumnsRenamed(
        {name: f"info_{name}" for name in orders.columns if name != "arrived_at"}
    )
    with_watermark = partial(
        with_event_time, tolerance_ms=tolerance_ms, max_ahead_ms=max_ahead_ms
    )
    joined = with_watermark(comments, "ts_ms").join(
        with_watermark(prefixed, "info_ts_ms", name="info_time"),
        F.expr(
            f"""order_id = info_order_id AND slot = info_slot AND lane = info_lane
                AND info_time >= event_time - INTERVAL {join_range.before} MILLISECONDS
                AND info_time <= event_time + INTERVAL {join_range.after} MILLISECONDS"""
        ),
    )
    return start_stateful(warehouse, LIVE_COMMENTS, joined)


def live_traffic_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions, page views, dwell time and dropped views by ten-second window, app version, channel and area."""
    return read_live_traffic(
        replay(Warehouse.scratch(spark, data_dir), "topic_log", start_live_traffic)
    )


def live_changed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the change feed by table, row key and event time, using bounded state."""
    return replay(
        Warehouse.scratch(spark, data_dir), "topic_db", start_live_changes
    ).read(LIVE_CHANGES)


def live_comment_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each comment to the status from every change to its order within one minute, using bounded state."""
    return replay(
        Warehouse.scratch(spark, data_dir), "topic_db", start_live_comments
    ).read(LIVE_COMMENTS)
