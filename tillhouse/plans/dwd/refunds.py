"""Refund fact tables: refund requests and completed refunds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.clock import SECOND
from tillhouse.operators.dedup import latest, latest_per_id
from tillhouse.operators.joins import Reach, join_latest, lookup_join
from tillhouse.plans.dim.codes import (
    PAYMENT_SETTLED,
    ORDER_REFUND_REQUESTED,
    REFUND_SETTLED,
    ORDER_REFUNDED,
    with_code_name,
)
from tillhouse.plans.dwd.order_lines import with_date_id
from tillhouse.sources.changes import (
    INSERT,
    UPDATE,
    ChangeSelection,
    StatusTransition,
    parse_changes,
)
from tillhouse.streaming.late_join import JoinSide, start_late_join
from tillhouse.streaming.warehouse import TableSpec, Warehouse

# A refund request and its order's status update are written in the same transaction.
SAME_TRANSACTION_RANGE = Reach.within(5 * SECOND)


def _select_order_transitions(status: str) -> ChangeSelection:
    fields = ("id", "user_id", "province_id")
    return ChangeSelection(
        "order_info",
        fields,
        UPDATE,
        StatusTransition("order_status", status),
        rename={"id": "order_id"},
    )


REQUEST_INSERTS = ChangeSelection(
    "order_refund_info",
    (
        "id",
        "user_id",
        "order_id",
        "sku_id",
        "create_time",
        "refund_type",
        "refund_reason_type",
        "refund_reason_txt",
        "refund_num",
        "refund_amount",
    ),
    INSERT,
    rename={
        "refund_type": "refund_type_code",
        "refund_reason_type": "refund_reason_type_code",
    },
)
SETTLED_REQUESTS = ChangeSelection(
    "order_refund_info",
    ("order_id", "sku_id", "refund_num"),
    UPDATE,
    StatusTransition("refund_status", REFUND_SETTLED),
)
SETTLED_REFUND_PAYMENTS = ChangeSelection(
    "refund_payment",
    ("id", "order_id", "sku_id", "payment_type", "callback_time", "total_amount"),
    UPDATE,
    StatusTransition("refund_status", PAYMENT_SETTLED),
    rename={"payment_type": "payment_type_code", "total_amount": "refund_amount"},
)
REFUND_REQUESTED_ORDERS = _select_order_transitions(ORDER_REFUND_REQUESTED)
REFUNDED_ORDERS = _select_order_transitions(ORDER_REFUNDED)

REFUND_REQUESTS = TableSpec(
    "dwd_trade_order_refund",
    "id string, user_id string, order_id string, sku_id string, province_id string, date_id string,"
    " create_time string, refund_type_code string, refund_type_name string, refund_reason_type_code string,"
    " refund_reason_type_name string, refund_reason_txt string, refund_num string, refund_amount string, ts_ms bigint",
    key=("id",),
)
COMPLETED_REFUNDS = TableSpec(
    "dwd_trade_refund_success",
    "id string, user_id string, order_id string, sku_id string, province_id string, payment_type_code string,"
    " payment_type_name string, callback_time string, refund_num string, refund_amount string, ts_ms bigint",
    key=("id",),
)


def refund_requests(
    requests: DataFrame, orders: DataFrame, codes: DataFrame
) -> DataFrame:
    """Join requests with a known type and reason to their order's refund status update, adding the province."""
    enriched = latest_per_id(requests)
    for prefix in ("refund_type", "refund_reason_type"):
        enriched = with_code_name(enriched, f"{prefix}_code", codes, f"{prefix}_name")
    with_order = join_latest(
        enriched, orders, ["order_id"], SAME_TRANSACTION_RANGE, "header"
    )
    return with_date_id(
        with_order.selectExpr("* EXCEPT (header, msg_id)", "header.province_id"),
        "create_time",
    )


def completed_refunds(
    refund_payments: DataFrame, requests: DataFrame, orders: DataFrame, codes: DataFrame
) -> DataFrame:
    """Join settled refund payments to their settled requests and refunded orders, with no time bound."""
    facts = with_code_name(
        latest_per_id(refund_payments), "payment_type_code", codes, "payment_type_name"
    )
    for right_df, join_keys in (
        (requests, ["order_id", "sku_id"]),
        (orders, ["order_id"]),
    ):
        facts = lookup_join(
            facts, latest(right_df, join_keys).drop("msg_id", "ts_ms"), join_keys
        )
    return facts.drop("msg_id")


def start_refund_requests(warehouse: Warehouse) -> StreamingQuery:
    """Start the query that maintains the refund-request fact table."""
    changes = parse_changes(
        warehouse.topic("topic_db"), REQUEST_INSERTS, REFUND_REQUESTED_ORDERS
    )
    return start_late_join(
        warehouse,
        REFUND_REQUESTS,
        lambda *sides: refund_requests(*sides, warehouse.lookup("base_dic")),
        JoinSide(changes, on=["id"], rows=REQUEST_INSERTS.rows),
        JoinSide(
            changes,
            on=["order_id"],
            rows=REFUND_REQUESTED_ORDERS.rows,
            reach=SAME_TRANSACTION_RANGE,
        ),
    )


def start_completed_refunds(warehouse: Warehouse) -> StreamingQuery:
    """Start the query that maintains the completed-refund fact table."""
    changes = parse_changes(
        warehouse.topic("topic_db"),
        SETTLED_REFUND_PAYMENTS,
        SETTLED_REQUESTS,
        REFUNDED_ORDERS,
    )
    return start_late_join(
        warehouse,
        COMPLETED_REFUNDS,
        lambda *sides: completed_refunds(*sides, warehouse.lookup("base_dic")),
        JoinSide(changes, on=["id"], rows=SETTLED_REFUND_PAYMENTS.rows),
        JoinSide(changes, on=["order_id", "sku_id"], rows=SETTLED_REQUESTS.rows),
        JoinSide(changes, on=["order_id"], rows=REFUNDED_ORDERS.rows),
    )


def dwd_order_refund(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every refund request with its province and the names of its type and reason."""
    return (
        Warehouse.scratch(spark, data_dir)
        .run(start_refund_requests)
        .read(REFUND_REQUESTS)
    )


def dwd_refund_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every completed refund."""
    return (
        Warehouse.scratch(spark, data_dir)
        .run(start_completed_refunds)
        .read(COMPLETED_REFUNDS)
    )
