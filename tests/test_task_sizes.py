"""Tests that a larger backlog increases the task count, not the task size. All messages are synthetic."""

from random import Random

import pytest

from tests.compare import rows
from tests.metrics import measure_max_task_bytes, measure_peak_avg_task_bytes
from tests.shop import MIDNIGHT_MS, insert, make_page_view
from tillhouse.functions.clock import DAY
from tillhouse.operators.joins import salted_left_join
from tillhouse.plans.daily_run import warehouse_daily_run
from tillhouse.plans.dwd.routing import read_live_routes, start_live_routing
from tillhouse.plans.dws.traffic import dws_traffic_window
from tillhouse.plans.reports import dashboard
from tillhouse.session import session_settings


@pytest.fixture
def backlog(shop):
    """Return a shop whose log is one row group of 2,000 page views from 100 devices (1.3 MB on disk, 5 MB as text)."""
    rng = Random(1)
    common_fields = [
        {"mid": f"m{n % 100}", "vc": f"v{n % 2}", "ch": f"c{n % 4}"}
        for n in range(2_000)
    ]
    page_views = [
        make_page_view(
            MIDNIGHT_MS + n // 1_000 * DAY,
            is_new="1",
            md=rng.randbytes(250).hex() + "x" * 2000,
            **fields,
        )
        for n, fields in enumerate(common_fields)
    ]
    shop.deliver("topic_log", *page_views)
    return shop


def run_in_small_tasks(spark, query, shop):
    """Return the query's result over the backlog, asserting that no task reads much more than the log file's size."""
    results = []
    assert (
        measure_max_task_bytes(
            spark, lambda: results.append(query(spark, str(shop.folder)))
        )
        < 2_000_000
    )
    return results[0]


def test_traffic_windows_bound_task_size_for_large_row_group(spark, backlog):
    windows_df = run_in_small_tasks(spark, dws_traffic_window, backlog)
    totals_df = windows_df.groupBy("cur_date", "is_new").sum("uv_ct", "pv_ct")
    assert rows(totals_df) == [
        ("2025-06-01", "1", 100, 1_000),
        ("2025-06-02", "0", 100, 1_000),
    ]


def test_visitors_by_channel_bounds_task_size_for_large_row_group(spark, backlog):
    report_df = run_in_small_tasks(spark, dashboard.report_visitors_by_channel, backlog)
    assert rows(report_df) == [(f"c{n}", 50, 0) for n in range(4)]


def test_visitors_by_version_bounds_task_size_for_large_row_group(spark, backlog):
    report_df = run_in_small_tasks(spark, dashboard.report_visitors_by_version, backlog)
    assert rows(report_df) == [("v0", 100), ("v1", 100)]


def test_daily_run_bounds_task_size_for_large_row_group(spark, backlog):
    metrics_df = run_in_small_tasks(spark, warehouse_daily_run, backlog)
    expected = [("2025-06-01", 100, 1_000, 100), ("2025-06-02", 100, 1_000, 100)]
    assert rows(metrics_df, "cur_date", "uv_ct", "pv_ct", "home_uv_ct") == expected


def test_salted_join_spreads_hot_key_across_partitions(spark):
    skewed_df = spark.range(4_000).selectExpr(
        "id", "decode(id, 0, NULL, 1, 'unknown', 'shared') AS mid"
    )
    days_df = spark.createDataFrame([("shared", 7), (None, 8)], "mid string, day int")
    with session_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        joined_df = salted_left_join(skewed_df, days_df, "mid", by="id")
        joined_rows = joined_df.selectExpr(
            "id", "day", "spark_partition_id()"
        ).collect()
    assert sorted(row[:2] for row in joined_rows) == [
        (0, None),
        (1, None),
        *[(n, 7) for n in range(2, 4_000)],
    ]
    partition_ids = [row[2] for row in joined_rows]
    assert max(map(partition_ids.count, set(partition_ids))) < 1_500


def test_live_routing_does_not_read_uncompressed_copy_of_batch(spark, warehouse, shop):
    rule = {
        "source_table": "favor_info",
        "source_type": "insert",
        "sink_table": "favors",
        "sink_columns": "id",
    }
    shop.deliver("topic_config", insert("table_process_dwd", MIDNIGHT_MS, **rule))
    shop.deliver(
        "topic_db",
        *[
            insert("favor_info", MIDNIGHT_MS + 1, id=n, note="x" * 5000)
            for n in range(2_000)
        ],
    )
    assert (
        measure_peak_avg_task_bytes(spark, lambda: warehouse.run(start_live_routing))
        < 1_000_000
    )
    assert rows(
        read_live_routes(warehouse).groupBy("sink_table", "kept_fields").count()
    ) == [("favors", "id", 2_000)]
