"""The order-line fact table, partitioned by day and loaded incrementally in scheduled runs.

Each run rewrites every affected partition in full, as ``run=<id>/date_id=<day>``, and publishes them all atomically.
Readers take each partition from the latest run that wrote it.
"""

import datetime
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.values import amount, total
from tillhouse.plans.dwd.order_lines import (
    ORDER_LINE_INPUTS,
    ORDER_LINES,
    order_line_facts,
    with_date_id,
)
from tillhouse.session import cached, run_in_parallel
from tillhouse.sources.changes import parse_changes
from tillhouse.sources.folders import FileSystem
from tillhouse.streaming.pruning import build_key_filter
from tillhouse.streaming.tables import AppendTable
from tillhouse.streaming.warehouse import Warehouse

LINES_BY_DAY = "dwd_trade_order_detail_by_day"

# The directory name that Spark uses for a null partition value.
NULL_DAY_PARTITION = "__HIVE_DEFAULT_PARTITION__"

FIRST_RUN_CUTOFF = datetime.datetime.fromisoformat("2025-06-06 20:00:01+08:00")


def load_order_lines(warehouse: Warehouse, messages: DataFrame, run_id: int) -> None:
    """Load ``messages`` into the fact table as run ``run_id`` (zero-based), rewriting only the affected partitions.

    The run's inserts are stored first, then the affected partitions are rebuilt from the inserts of all runs. The
    load is idempotent: a failed run can be retried, and repeating a successful run is a no-op.
    """
    root = warehouse.path(LINES_BY_DAY)
    fs = FileSystem(warehouse.spark, root)
    staging_path = f"{root}/staging/{uuid.uuid4().hex}"
    target_path = f"{root}/runs/run={run_id:010d}"
    if fs.exists(target_path):
        return

    with cached(parse_changes(messages, *ORDER_LINE_INPUTS)) as parsed:
        lines, *other_inputs = [
            selection.rows(parsed) for selection in ORDER_LINE_INPUTS
        ]
        new_inserts = [with_date_id(lines, "create_time"), *other_inputs]
        inserts_by_table = {
            AppendTable(
                warehouse.spark, f"{root}_inputs/{selection.table}", df.schema, [key]
            ): df
            for selection, df, key in zip(
                ORDER_LINE_INPUTS, new_inserts, ("id", "order_id", "id", "id")
            )
        }
        run_in_parallel(
            warehouse.spark,
            lambda table: table.append(inserts_by_table[table], run_id),
            inserts_by_table,
        )
        all_inserts = [table.read() for table in inserts_by_table]
        if all(table.is_new(before=run_id) for table in inserts_by_table):
            days, facts = [], order_line_facts(*all_inserts)
        else:
            days = _find_affected_days(*new_inserts, all_lines=all_inserts[0])
            facts = _build_lines_for_days(days, *all_inserts)

    facts.hint("rebalance", "date_id").write.partitionBy("date_id").parquet(
        staging_path
    )
    for day in days:
        # A partition with no remaining rows needs an empty directory to supersede its previous version.
        fs.make_folder(f"{staging_path}/date_id={day}")
    fs.publish(staging_path, target_path)


def read_lines_by_day(warehouse: Warehouse) -> DataFrame:
    """Read the latest version of each partition. Filters on ``date_id`` benefit from partition pruning."""
    runs_path = f"{warehouse.path(LINES_BY_DAY)}/runs"
    fs = FileSystem(warehouse.spark, runs_path)
    latest_paths = {
        partition: f"{runs_path}/{run}/{partition}"
        for run in sorted(fs.names(runs_path))
        for partition in fs.names(f"{runs_path}/{run}")
        if partition.startswith("date_id=")
    }
    reader = warehouse.spark.read.schema(ORDER_LINES.columns).option(
        "basePath", runs_path
    )
    return reader.parquet(*latest_paths.values()).selectExpr(
        *ORDER_LINES.column_names()
    )


def compute_daily_line_totals(lines: DataFrame) -> DataFrame:
    """Aggregate line, order, activity-line and coupon-line counts and the order amount by day."""
    return (
        lines.withColumn("amount", amount("split_total_amount"))
        .groupBy("date_id")
        .agg(
            F.expr("count(*) AS line_count"),
            F.expr("count(DISTINCT order_id) AS order_count"),
            F.expr("count(activity_id) AS activity_lines"),
            F.expr("count(coupon_id) AS coupon_lines"),
            total("amount").alias("order_amount"),
        )
    )


def _find_affected_days(
    lines: DataFrame, orders: DataFrame, *promotions: DataFrame, all_lines: DataFrame
) -> list[str]:
    """Return the days of all versions of the lines affected by new inserts, including any day a line moves out of."""
    line_ids = build_key_filter(orders.select("order_id").dropna())(all_lines).select(
        "id"
    )
    for df in (lines, *promotions):
        line_ids = line_ids.union(df.select("id"))
    affected_lines = build_key_filter(line_ids.dropna())(all_lines)
    return [
        row.date_id or NULL_DAY_PARTITION
        for row in affected_lines.select("date_id").distinct().collect()
    ]


def _build_lines_for_days(
    days: Sequence[str], lines: DataFrame, orders: DataFrame, *promotions: DataFrame
) -> DataFrame:
    """Build the fact rows for ``days``, pruning each input to the relevant join keys first."""
    in_days = F.col("date_id").isin(days) | F.isnull("date_id") & (
        NULL_DAY_PARTITION in days
    )
    line_filter, order_filter = (
        build_key_filter(lines.filter(in_days).select(key).dropna())
        for key in ("id", "order_id")
    )
    return order_line_facts(
        line_filter(lines), order_filter(orders), *map(line_filter, promotions)
    ).filter(in_days)


def order_lines_incremental_load(
    spark: SparkSession, data_dir: str, cutoff: datetime.datetime = FIRST_RUN_CUTOFF
) -> DataFrame:
    """Load the messages that arrived before ``cutoff`` in one run and the rest in another, then return daily totals."""
    warehouse = Warehouse.scratch(spark, data_dir)
    messages = warehouse.inputs.topic("topic_db")
    before_cutoff = F.col("arrived_at") < cutoff
    load_order_lines(warehouse, messages.filter(before_cutoff), run_id=0)
    load_order_lines(warehouse, messages.filter(~before_cutoff), run_id=1)
    return compute_daily_line_totals(read_lines_by_day(warehouse))
