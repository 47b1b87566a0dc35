"""Order reports: status history, amounts, and net sales after cancellations and refunds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.clock import format_date
from tillhouse.functions.values import amount, total
from tillhouse.operators.dedup import get_current_rows, latest_per_id
from tillhouse.plans.dim import codes
from tillhouse.plans.dim.products import read_products_with_categories
from tillhouse.plans.dwd.order_lines import PLACED_LINE_INPUTS, extract_placed_lines
from tillhouse.plans.dwd.refunds import (
    REFUNDED_ORDERS,
    SETTLED_REFUND_PAYMENTS,
    SETTLED_REQUESTS,
    completed_refunds,
)
from tillhouse.plans.dwd.settlement import CANCELLATIONS, cancelled_lines
from tillhouse.session import materialize
from tillhouse.sources.changes import (
    INSERT,
    NOT_DELETE,
    UPDATE,
    ChangeSelection,
    parse_changes,
)
from tillhouse.sources.inputs import Inputs

STATUS_COLUMNS = {
    codes.ORDER_PLACED: "placed_ms",
    codes.ORDER_PAID: "paid_ms",
    codes.ORDER_CANCELLED: "cancelled_ms",
    codes.ORDER_CLOSED: "closed_ms",
    codes.ORDER_REFUND_REQUESTED: "refund_asked_ms",
    codes.ORDER_REFUNDED: "refunded_ms",
}
ORDER_AMOUNTS = (
    "total_amount",
    "original_total_amount",
    "activity_reduce_amount",
    "coupon_reduce_amount",
)

_ORDER_ID = {"id": "order_id"}
STATUSES = ChangeSelection(
    "order_info", ("id", "order_status"), NOT_DELETE, rename=_ORDER_ID
)
STATUS_UPDATES = ChangeSelection(
    "order_info", ("id", "order_status"), UPDATE, previous=("order_status",)
)
AMOUNT_CHANGES = ChangeSelection("order_info", ("id", *ORDER_AMOUNTS), rename=_ORDER_ID)
HEADER_TOTALS = ChangeSelection(
    "order_info", ("id", "total_amount"), INSERT, rename=_ORDER_ID
)
LINE_TOTALS = ChangeSelection(
    "order_detail", ("id", "order_id", "split_total_amount"), INSERT
)


def pivot_status_times(statuses: DataFrame) -> DataFrame:
    """Pivot to one row per order, with the latest timestamp of each status as a column.

    Filtered aggregates need one shuffle, whereas ``pivot`` needs two.
    """
    status_aggs = [
        F.expr(f"max(ts_ms) FILTER (WHERE order_status = '{code}') AS {name}")
        for code, name in STATUS_COLUMNS.items()
    ]
    return statuses.filter("order_id IS NOT NULL").groupBy("order_id").agg(*status_aggs)


def unpivot_amounts(orders: DataFrame, keep_nulls: bool) -> DataFrame:
    """Unpivot the amount columns to one row per order and amount field."""
    typed_orders = orders.withColumns({name: amount(name) for name in ORDER_AMOUNTS})
    amounts = typed_orders.unpivot(
        "order_id", list(ORDER_AMOUNTS), "amount_name", "amount"
    )
    return amounts if keep_nulls else amounts.filter("amount IS NOT NULL")


def count_transitions(updates: DataFrame) -> DataFrame:
    """Count status transitions per day and status pair, deduplicating redelivered change events."""
    transitions = updates.filter(
        "id IS NOT NULL AND order_status <> before_order_status"
    ).selectExpr(
        "id", "ts_ms", "before_order_status AS from_status", "order_status AS to_status"
    )
    by_day = transitions.distinct().groupBy(
        format_date("ts_ms").alias("cur_date"), "from_status", "to_status"
    )
    return by_day.agg(
        F.expr("count(*) AS transitions"), F.expr("count(DISTINCT id) AS order_count")
    )


def reconcile_orders(header_inserts: DataFrame, line_inserts: DataFrame) -> DataFrame:
    """Return orders whose header and lines don't reconcile, with the reason in ``problem``."""
    headers = latest_per_id(header_inserts, "order_id").select(
        "order_id",
        F.lit(True).alias("has_header"),
        amount("total_amount").alias("header_amount"),
    )
    line_totals = (
        latest_per_id(line_inserts.withColumn("amount", amount("split_total_amount")))
        .filter("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(total("amount").alias("line_amount"), F.expr("count(*) AS line_count"))
    )
    problem = """CASE WHEN has_header IS NULL THEN 'no_header'
                      WHEN line_count IS NULL THEN 'no_lines'
                      WHEN header_amount IS DISTINCT FROM line_amount THEN 'mismatch' END"""
    reconciliation = headers.join(line_totals, "order_id", "full").selectExpr(
        "order_id",
        f"{problem} AS problem",
        "header_amount",
        "line_amount",
        "coalesce(line_count, 0) AS line_count",
    )
    return reconciliation.filter("problem IS NOT NULL")


def compute_net_sales(
    lines: DataFrame, cancellations: DataFrame, refunds: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate order, cancellation, refund and net amounts per day and top-level category."""
    transactions = (
        lines.selectExpr(
            "'order' AS kind", "sku_id", "ts_ms", "split_total_amount AS amount"
        )
        .union(
            cancellations.selectExpr(
                "'cancel'", "sku_id", "ts_ms", "split_total_amount"
            )
        )
        .union(refunds.selectExpr("'refund'", "sku_id", "ts_ms", "refund_amount"))
        .withColumns({"cur_date": format_date("ts_ms"), "amount": amount("amount")})
    )
    by_category = transactions.join(products, "sku_id", "left").groupBy(
        "cur_date", "category1_name"
    )
    sums = [
        total(f"if(kind = '{kind}', amount, 0)").alias(f"{kind}_amount")
        for kind in ("order", "cancel", "refund")
    ]
    return by_category.agg(*sums).withColumn(
        "net_amount", F.expr("order_amount - cancel_amount - refund_amount")
    )


def order_status_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with the latest timestamp recorded for each status."""
    return pivot_status_times(STATUSES.read(Inputs(spark, data_dir).topic("topic_db")))


def order_amounts_unpivot(
    spark: SparkSession, data_dir: str, keep_nulls: bool = False
) -> DataFrame:
    """Unpivot each current order's four amounts to name/amount rows, dropping nulls unless ``keep_nulls`` is set."""
    changes = AMOUNT_CHANGES.read(Inputs(spark, data_dir).topic("topic_db"), ["op"])
    return unpivot_amounts(get_current_rows(changes, "order_id"), keep_nulls)


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count status transitions and distinct orders per day and from/to status pair."""
    return count_transitions(
        STATUS_UPDATES.read(Inputs(spark, data_dir).topic("topic_db"))
    )


def order_amount_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders the order-line fact table would drop or misreport: no header, no lines, or mismatched totals."""
    inserts = materialize(
        parse_changes(
            Inputs(spark, data_dir).topic("topic_db"), HEADER_TOTALS, LINE_TOTALS
        )
    )
    return reconcile_orders(HEADER_TOTALS.rows(inserts), LINE_TOTALS.rows(inserts))


def net_sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ordered, cancelled, refunded and net amounts per event date and top-level category."""
    inputs = Inputs(spark, data_dir)
    refund_inputs = (SETTLED_REFUND_PAYMENTS, SETTLED_REQUESTS, REFUNDED_ORDERS)
    changes = materialize(
        parse_changes(
            inputs.topic("topic_db"), *PLACED_LINE_INPUTS, CANCELLATIONS, *refund_inputs
        )
    )
    lines = extract_placed_lines(changes)
    refunds = completed_refunds(
        *[selection.rows(changes) for selection in refund_inputs],
        inputs.lookup("base_dic"),
    )
    return compute_net_sales(
        lines,
        cancelled_lines(lines, CANCELLATIONS.rows(changes)),
        refunds,
        read_products_with_categories(inputs),
    )
