"""End-to-end run of the core pipeline: raw topics to fact tables to windowed aggregates to daily metrics."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.union import union_all
from tillhouse.plans.dwd.cart import start_cart_additions
from tillhouse.plans.dwd.order_lines import start_order_lines
from tillhouse.plans.dwd.traffic import start_log_split
from tillhouse.plans.dws import trade, traffic
from tillhouse.session import new_scratch_folder
from tillhouse.sources.inputs import Inputs
from tillhouse.streaming.warehouse import Warehouse

FACT_JOBS = (
    partial(start_log_split, branches=["page", "dirty"]),
    start_order_lines,
    start_cart_additions,
)
WINDOW_JOBS = (
    traffic.start_traffic_windows,
    traffic.start_home_detail_windows,
    traffic.start_login_windows,
    trade.start_cart_windows,
    trade.start_province_windows,
)
WINDOW_TABLES = (
    traffic.TRAFFIC,
    traffic.HOME_AND_DETAIL,
    traffic.LOGINS,
    trade.CART_USERS,
    trade.PROVINCE_ORDERS,
)

METRIC_COLUMNS = (
    "uv_ct",
    "sv_ct",
    "pv_ct",
    "dur_sum",
    "home_uv_ct",
    "good_detail_uv_ct",
    "uu_ct",
    "back_ct",
    "cart_add_uu_ct",
    "order_count",
    "order_amount",
)


def compute_daily_metrics(warehouse: Warehouse) -> DataFrame:
    """Sum the stored window tables by day. A metric is zero on days when its table has no windows."""
    window_dfs = [
        warehouse.read(table.spec).selectExpr("cur_date", *table.measures)
        for table in WINDOW_TABLES
    ]
    combined_df = union_all(*window_dfs)
    return combined_df.groupBy("cur_date").agg(
        *[F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in METRIC_COLUMNS]
    )


def run_warehouse(
    spark: SparkSession, input_dir: str, output_dir: str, checkpoint_dir: str
) -> DataFrame:
    """Incrementally process all messages received since the last run and return the daily metrics.

    An interrupted run resumes from its checkpoint, and a run with no new messages is a no-op.
    """
    return compute_daily_metrics(
        Warehouse(Inputs(spark, input_dir), output_dir, checkpoint_dir).run(
            FACT_JOBS, WINDOW_JOBS
        )
    )


def warehouse_daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visitors, sessions, logins, cart users, orders and revenue per day."""
    scratch_dir = new_scratch_folder(spark)
    return run_warehouse(
        spark, data_dir, f"{scratch_dir}/tables", f"{scratch_dir}/progress"
    )
