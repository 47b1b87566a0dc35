"""Add-to-cart facts, derived from cart inserts and quantity increases."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.values import parse_integer
from tillhouse.operators.dedup import ARRIVAL_ORDER, latest
from tillhouse.sources.changes import INSERT, UPDATE, ChangeSelection
from tillhouse.streaming.warehouse import TableSpec, Warehouse

CART_CHANGES = ChangeSelection(
    "cart_info",
    ("id", "user_id", "sku_id", "sku_num"),
    INSERT + UPDATE,
    previous=("sku_num",),
)

CART_ADDITIONS = TableSpec(
    "dwd_trade_cart_add",
    "id string, ts_ms bigint, user_id string, sku_id string, sku_num string",
    key=("ts_ms", "id"),
    bookkeeping="msg_id bigint",
)

deduplicate_cart_additions = partial(
    latest, key=CART_ADDITIONS.key, order=ARRIVAL_ORDER
)


def cart_additions(cart_changes_df: DataFrame) -> DataFrame:
    """Return the changes that add items to a cart, with the added quantity as ``sku_num``. Does not deduplicate."""
    quantities_df = cart_changes_df.withColumns(
        {"now": parse_integer("sku_num"), "was": parse_integer("before_sku_num")}
    )
    return quantities_df.filter(
        "id IS NOT NULL AND (op = 'c' OR now > was)"
    ).selectExpr(
        "id",
        "ts_ms",
        "user_id",
        "sku_id",
        "if(op = 'c', sku_num, string(now::decimal(20) - was)) AS sku_num",
        "msg_id",
    )


def start_cart_additions(warehouse: Warehouse) -> StreamingQuery:
    """Start upserting add-to-cart facts, keeping one row per cart item id and event time."""
    additions_df = cart_additions(
        CART_CHANGES.read(warehouse.topic("topic_db"), ["op"])
    )
    return warehouse.start_merge(
        CART_ADDITIONS, additions_df, deduplicate_cart_additions
    )


def dwd_cart_add(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all add-to-cart facts."""
    return (
        Warehouse.scratch(spark, data_dir)
        .run(start_cart_additions)
        .read(CART_ADDITIONS)
    )
