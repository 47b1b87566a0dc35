"""Fact tables for cancelled, paid and refunded order lines."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.clock import MINUTE, SECOND
from tillhouse.operators.dedup import latest_per_id
from tillhouse.operators.joins import UNBOUNDED, Reach, join_latest, lookup_join
from tillhouse.plans.dim.codes import (
    ORDER_CANCELLED,
    PAYMENT_SETTLED,
    ORDER_PLACED,
    with_code_name,
)
from tillhouse.plans.dwd.order_lines import ORDER_LINES, start_order_lines, with_date_id
from tillhouse.sources.changes import UPDATE, ChangeSelection, StatusTransition
from tillhouse.streaming.late_join import JoinSide, start_late_join
from tillhouse.streaming.warehouse import TableSpec, Warehouse

# An order can be paid or cancelled within 30 minutes; the extra five seconds allow for clock skew.
CANCELLATION_JOIN_RANGE = Reach.within(30 * MINUTE + 5 * SECOND)
PAYMENT_JOIN_RANGE = Reach(before=5 * SECOND, after=30 * MINUTE)


def select_settlements(
    table: str, status_field: str, status: str = PAYMENT_SETTLED
) -> ChangeSelection:
    """Select the updates in which a payment table row transitions to ``status``."""
    return ChangeSelection(
        table,
        ("order_id", "payment_type", "callback_time"),
        UPDATE,
        StatusTransition(status_field, to=status),
    )


CANCELLATIONS = ChangeSelection(
    "order_info",
    ("id", "operate_time"),
    UPDATE,
    StatusTransition("order_status", ORDER_CANCELLED, ORDER_PLACED),
    rename={"id": "order_id"},
)
PAYMENTS = select_settlements("payment_info", "payment_status")
REFUND_PAYMENTS = select_settlements("refund_payment", "refund_status")

CANCELLED_LINES = TableSpec(
    "dwd_trade_order_cancel",
    ORDER_LINES.columns.replace("create_time", "cancel_time"),
    key=("id",),
)
PAID_LINES = TableSpec(
    "dwd_trade_payment_success",
    "order_detail_id string, order_id string, user_id string, sku_id string, sku_name string, province_id string,"
    " activity_id string, activity_rule_id string, coupon_id string, payment_type_code string,"
    " payment_type_name string, callback_time string, sku_num string, split_original_amount string,"
    " split_activity_amount string, split_coupon_amount string, split_payment_amount string, ts_ms bigint",
    key=("order_detail_id",),
)
REFUND_PAYMENT_LINES = replace(PAID_LINES, name="dwd_trade_refund_payment_lines")


def cancelled_lines(lines: DataFrame, cancellations: DataFrame) -> DataFrame:
    """Join lines to their unpaid order's latest cancellation within the join range, and use its timestamps."""
    cancelled = join_latest(
        lines, cancellations, ["order_id"], CANCELLATION_JOIN_RANGE, "cancellation"
    ).withColumns(
        {
            "ts_ms": F.expr("cancellation.ts_ms"),
            "cancel_time": F.expr("cancellation.operate_time"),
        }
    )
    return with_date_id(cancelled, "cancel_time").drop("cancellation", "create_time")


def payable(lines: DataFrame) -> DataFrame:
    """Rename order-line columns to match the payment fact schema."""
    return lines.withColumnsRenamed(
        {"id": "order_detail_id", "split_total_amount": "split_payment_amount"}
    )


def paid_lines(
    lines: DataFrame,
    payments: DataFrame,
    codes: DataFrame,
    reach: Reach = PAYMENT_JOIN_RANGE,
) -> DataFrame:
    """Join lines to their order's latest payment of a known type within the time range ``reach``."""
    enriched_payments = with_code_name(
        payments, "payment_type", codes, "payment_type_name"
    )
    if reach == UNBOUNDED:
        latest_payments = latest_per_id(enriched_payments, "order_id").selectExpr(
            "order_id", "struct(*) AS payment"
        )
        paid = lookup_join(lines, latest_payments, ["order_id"])
    else:
        paid = join_latest(lines, enriched_payments, ["order_id"], reach, "payment")
    return paid.selectExpr(
        "* EXCEPT (payment, ts_ms)",
        "payment.payment_type AS payment_type_code",
        "payment.payment_type_name",
        "payment.callback_time",
        "payment.ts_ms",
    )


def start_cancelled_lines(warehouse: Warehouse) -> StreamingQuery:
    """Start the query that maintains the cancelled-line fact table from the order-line fact and the change feed."""
    cancellations = JoinSide(
        CANCELLATIONS.read(warehouse.topic("topic_db")),
        on=["order_id"],
        reach=CANCELLATION_JOIN_RANGE,
    )
    return start_late_join(
        warehouse,
        CANCELLED_LINES,
        cancelled_lines,
        JoinSide(ORDER_LINES, on=["id"]),
        cancellations,
    )


def start_paid_lines(
    warehouse: Warehouse,
    payments: ChangeSelection = PAYMENTS,
    reach: Reach = PAYMENT_JOIN_RANGE,
    target: TableSpec = PAID_LINES,
) -> StreamingQuery:
    """Start the paid-line fact query. Build ``payments`` with ``select_settlements`` for another table or status."""
    return start_late_join(
        warehouse,
        target,
        lambda lines, settled_payments: paid_lines(
            lines, settled_payments, warehouse.lookup("base_dic"), reach
        ),
        JoinSide(ORDER_LINES, on=["order_detail_id"], rows=payable),
        JoinSide(
            payments.read(warehouse.topic("topic_db")), on=["order_id"], reach=reach
        ),
    )


def start_paid_back_lines(warehouse: Warehouse) -> StreamingQuery:
    """Start the query that maintains all lines of orders with a settled refund payment, with no time bound."""
    return start_paid_lines(warehouse, REFUND_PAYMENTS, UNBOUNDED, REFUND_PAYMENT_LINES)


def dwd_order_cancel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines that were cancelled before payment."""
    return (
        Warehouse.scratch(spark, data_dir)
        .run(start_order_lines, start_cancelled_lines)
        .read(CANCELLED_LINES)
    )


def dwd_payment_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines that were paid within 30 minutes."""
    return (
        Warehouse.scratch(spark, data_dir)
        .run(start_order_lines, start_paid_lines)
        .read(PAID_LINES)
    )


def dwd_refund_payment_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines of every order with a settled refund payment."""
    return (
        Warehouse.scratch(spark, data_dir)
        .run(start_order_lines, start_paid_back_lines)
        .read(REFUND_PAYMENT_LINES)
    )
