"""Two strategies to avoid double counting an order line that is delivered more than once.

*Retraction* emits every version immediately and retracts the previous one. *Settling* deduplicates a line's versions
within a hold window, which opens on arrival and lasts a few seconds, and keeps only the latest version.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.clock import SECOND
from tillhouse.functions.values import amount, amount_or_zero
from tillhouse.operators.dedup import ARRIVAL_ORDER
from tillhouse.operators.holds import find_hold_starts
from tillhouse.operators.joins import Reach, join_latest
from tillhouse.operators.running import (
    RunningAggregate,
    with_running_aggregates,
    with_quantile_chunks,
)
from tillhouse.plans.dwd.order_lines import SPLIT_AMOUNT_COLUMNS, original_amount
from tillhouse.sources.changes import NOT_DELETE, ChangeSelection
from tillhouse.streaming.late_join import JoinSide, start_late_join
from tillhouse.streaming.warehouse import TableSpec, Warehouse

LINE_VERSIONS = ChangeSelection(
    "order_detail",
    ("id", "sku_id", "sku_num", "order_price", *SPLIT_AMOUNT_COLUMNS),
    NOT_DELETE,
)

AMOUNT_COLUMNS = ("original_amount", "activity_amount", "coupon_amount", "total_amount")
_VERSION_SCHEMA = "id string, sku_id string, ts_ms bigint, " + ", ".join(
    f"{name} decimal(38,2)" for name in AMOUNT_COLUMNS
)

SIGNED_LINES = TableSpec(
    "dwd_order_line_signed",
    f"msg_id bigint, direction int, {_VERSION_SCHEMA}",
    key=("id", "msg_id", "direction"),
)
SETTLED_LINES = TableSpec(
    "dwd_order_line_settled",
    "id string, opener_msg_id bigint, versions bigint, msg_id bigint, ts_ms bigint, split_total_amount decimal(16,2)",
    key=("id", "opener_msg_id"),
)


def parse_line_versions(messages: DataFrame) -> DataFrame:
    """Parse every order-line version with its arrival time. Duplicate deliveries count as separate versions."""
    return LINE_VERSIONS.read(messages, ["arrived_at"]).filter("id IS NOT NULL")


def parse_version_amounts(versions: DataFrame) -> DataFrame:
    """Parse the four amounts of each version as numbers, defaulting missing values to zero."""
    amounts = [
        F.coalesce(F.round(original_amount(), 2), F.lit(0)),
        *map(amount_or_zero, SPLIT_AMOUNT_COLUMNS),
    ]
    with_amounts = versions.withColumns(dict(zip(AMOUNT_COLUMNS, amounts)))
    return with_amounts.selectExpr(
        "msg_id",
        "id",
        "sku_id",
        "ts_ms",
        *AMOUNT_COLUMNS,
        "unix_millis(arrived_at) AS arrived_ms",
    )


def signed_versions(versions: DataFrame, wanted: str = "true") -> DataFrame:
    """Emit each version with ``direction`` 1, and retract its predecessor with direction -1 and negated amounts.

    Both rows carry the new version's ``msg_id`` and, as ``emitted_ms``, its arrival time. Versions that don't match
    the ``wanted`` predicate are used only as predecessors.
    """
    passthrough_columns = ("sku_id", "ts_ms", "arrived_ms")
    chunked = with_quantile_chunks(
        versions.withColumn(
            "previous", F.struct("msg_id", *passthrough_columns, *AMOUNT_COLUMNS)
        ),
        "msg_id",
    )
    with_previous = with_running_aggregates(
        chunked,
        ["id"],
        ARRIVAL_ORDER,
        {"previous": RunningAggregate.MAX},
        inclusive=False,
        wanted=wanted,
    )
    signed = with_previous.selectExpr(
        "*", "explode(if(previous IS NULL, array(1), array(-1, 1))) AS direction"
    )
    return signed.selectExpr(
        "msg_id",
        "direction",
        "id",
        "arrived_ms AS emitted_ms",
        *[
            f"if(direction = 1, {name}, previous.{name}) AS {name}"
            for name in passthrough_columns
        ],
        *[
            f"if(direction = 1, {name}, -previous.{name}) AS {name}"
            for name in AMOUNT_COLUMNS
        ],
    )


def settled_lines(versions: DataFrame, hold_ms: int = 5 * SECOND) -> DataFrame:
    """Return one row per hold window, with its first message id, version count and latest version."""
    hold_micros = 1000 * hold_ms
    arrivals = versions.groupBy("id", F.expr("unix_micros(arrived_at) AS at")).agg(
        F.expr("min(msg_id) AS msg_id"),
        F.expr("count(*) AS versions"),
        F.expr("max(struct(ts_ms, msg_id, split_total_amount)) AS newest"),
    )
    # Window start times are unique per line, so no real message id is needed as a tiebreaker.
    window_starts = find_hold_starts(arrivals, "id", hold_micros).withColumn(
        "msg_id", F.lit(0)
    )
    windowed = join_latest(
        arrivals,
        window_starts,
        ["id"],
        Reach(before=hold_micros - 1, after=0),
        "opener",
        time="at",
    )
    windows = windowed.groupBy("id", F.expr("opener.at AS opened_at")).agg(
        F.expr("min_by(msg_id, at) AS opener_msg_id"),
        F.expr("sum(versions) AS versions"),
        F.expr("max(newest) AS newest"),
    )
    return windows.selectExpr("id", "opener_msg_id", "versions", "newest.*")


def start_line_retractions(warehouse: Warehouse) -> StreamingQuery:
    """Start the query that appends the signed versions of all order lines.

    A version that arrives out of order also corrects the retraction emitted for the line's next version.
    """
    versions = parse_version_amounts(parse_line_versions(warehouse.topic("topic_db")))
    return start_late_join(
        warehouse, SIGNED_LINES, signed_versions, JoinSide(versions, on=["id"])
    )


def start_settled_lines(
    warehouse: Warehouse, hold_ms: int = 5 * SECOND
) -> StreamingQuery:
    """Start the query that upserts one row per hold window. Open windows are written early and updated in place."""
    versions = parse_line_versions(warehouse.topic("topic_db")).select(
        "id",
        "msg_id",
        "ts_ms",
        "arrived_at",
        amount("split_total_amount").alias("split_total_amount"),
    )
    return start_late_join(
        warehouse,
        SETTLED_LINES,
        partial(settled_lines, hold_ms=hold_ms),
        JoinSide(versions, on=["id"]),
    )


def read_signed_lines(warehouse: Warehouse) -> DataFrame:
    """Read the output of ``start_line_retractions``, with ``direction`` renamed to ``sign``."""
    return warehouse.read(SIGNED_LINES).withColumnRenamed("direction", "sign")


def order_line_retractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order-line retraction stream, in which each line's amounts sum to those of its latest version."""
    return read_signed_lines(
        Warehouse.scratch(spark, data_dir).run(start_line_retractions)
    )


def order_line_settled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each order line per five-second hold window."""
    return (
        Warehouse.scratch(spark, data_dir).run(start_settled_lines).read(SETTLED_LINES)
    )
