"""Reports computed directly from the app log: click-through rate, app health, rolling visitors and late events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.clock import SECOND, local_date, time_label, window_start
from tillhouse.functions.values import parse_integer
from tillhouse.operators.running import (
    RunningAggregate,
    with_running_aggregates,
    with_quantile_chunks,
)
from tillhouse.session import materialize
from tillhouse.sources.app_log import parse_page_views, parse_log_records
from tillhouse.sources.inputs import Inputs

# HyperLogLog sketches with 2 ** 14 registers take 8 KB and have a standard error of 0.8%.
SKETCH_PRECISION = 14


def display_click_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute impressions, clicks and click-through rate per product and display slot."""
    fields = ["displays", "page_id", "item", "item_type", "from_pos_id"]
    records = parse_log_records(
        Inputs(spark, data_dir).topic("topic_log"), fields, where="start IS NULL"
    )
    # Prepend the click to the record's displays so a single explode yields both; position 0 identifies the click.
    click = "if(page_id = 'good_detail', struct(item, item_type, from_pos_id AS pos_id, string(NULL) AS pos_seq), NULL)"
    events = records.selectExpr(
        f"posexplode(array_prepend(coalesce(displays, array()), {click})) AS (position, touch)"
    )
    sku_events = events.filter(
        "touch.item_type = 'sku_id' AND touch.item IS NOT NULL AND touch.pos_id IS NOT NULL"
    )
    counts = sku_events.groupBy(F.expr("touch.item AS sku_id"), "touch.pos_id").agg(
        F.expr("count_if(position > 0) AS exposure_ct"),
        F.expr("count_if(position = 0) AS click_ct"),
    )
    return counts.withColumn("click_rate", F.expr("try_divide(click_ct, exposure_ct)"))


def app_health_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate launches, mean loading time, errors and affected devices per day and app version."""
    records = parse_log_records(
        Inputs(spark, data_dir).topic("topic_log"), ["mid", "vc", "start", "err"]
    )
    typed_records = records.withColumns(
        {"day": local_date("ts"), "loading_ms": parse_integer("start.loading_time")}
    )
    metrics = typed_records.groupBy("day", "vc").agg(
        F.expr("count(*) AS record_ct"),
        F.expr("count(start) AS start_ct"),
        F.expr("count(err) AS error_ct"),
        F.expr("count(DISTINCT if(err IS NULL, NULL, mid)) AS error_devices"),
        F.expr("avg(loading_ms) AS avg_loading_ms"),
    )
    return metrics.selectExpr(
        "string(day) AS cur_date",
        "* EXCEPT (day)",
        "error_ct / record_ct AS error_rate",
    )


def rolling_visitors_approx(
    spark: SparkSession, data_dir: str, days: int = 7
) -> DataFrame:
    """Compute daily page views per channel, and approximate distinct devices for the day and the trailing ``days``.

    The log is aggregated to one HyperLogLog sketch per day and channel; only those are exploded across the window.
    """
    views = parse_page_views(Inputs(spark, data_dir).topic("topic_log"), ["mid", "ch"])
    daily_sketches = views.groupBy(local_date("ts").alias("day"), "ch").agg(
        F.expr("count(*) AS views"),
        F.expr(f"hll_sketch_agg(mid, {SKETCH_PRECISION}) AS devices"),
    )
    exploded = daily_sketches.selectExpr(
        "*", f"explode(sequence(0, {days - 1})) AS days_later"
    )
    rolling_counts = exploded.groupBy(
        F.expr("string(date_add(day, days_later)) AS cur_date"), "ch"
    ).agg(
        F.expr("max(if(days_later = 0, views, NULL)) AS pv_ct"),
        F.expr("max(if(days_later = 0, hll_sketch_estimate(devices), NULL)) AS uv_day"),
        F.expr("hll_sketch_estimate(hll_union_agg(devices)) AS uv_week"),
    )
    return rolling_counts.filter("pv_ct IS NOT NULL")


def late_page_views(
    spark: SparkSession,
    data_dir: str,
    window_ms: int = 10 * SECOND,
    tolerance_ms: int = SECOND,
) -> DataFrame:
    """Count, per window, the page views that a streaming job would accept and those it would drop as late.

    The simulated watermark is the maximum event time seen so far (``clock``) minus ``tolerance_ms``. A window closes
    once the watermark reaches its end.
    """
    views = parse_page_views(Inputs(spark, data_dir).topic("topic_log"), [])
    arrivals = materialize(
        views.groupBy("msg_id", "ts").agg(F.expr("count(*) AS copies"))
    )
    # The running max can safely include the current row: a view that advances it is never late and has zero lag.
    with_max_event_time = with_running_aggregates(
        with_quantile_chunks(arrivals.selectExpr("*", "ts AS clock"), "msg_id"),
        [],
        ["msg_id"],
        {"clock": RunningAggregate.MAX},
    )
    is_late = f"window_ms + {window_ms} <= clock - {tolerance_ms}"
    windows = (
        with_max_event_time.withColumn("window_ms", window_start("ts", window_ms))
        .groupBy("window_ms")
        .agg(
            time_label("window_ms").alias("stt"),
            F.expr(f"sum(if({is_late}, 0, copies)) AS on_time_ct"),
            F.expr(f"sum(if({is_late}, copies, 0)) AS late_ct"),
            F.expr("max(clock - ts) AS max_lag_ms"),
        )
    )
    return windows.drop("window_ms")
