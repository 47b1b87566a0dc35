"""Keyed replicas of database tables, maintained from an out-of-order change feed.

Deletes are stored as tombstones, so that a late-arriving older change cannot restore a deleted row.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.values import amount, epoch_ms
from tillhouse.operators.dedup import latest_per_id
from tillhouse.sources.changes import SHOP_DATABASE, ChangeSelection
from tillhouse.streaming.warehouse import TableSpec, Warehouse

ORDER_CHANGES = ChangeSelection(
    "order_info",
    (
        "id",
        "user_id",
        "province_id",
        "order_status",
        "consignee",
        "total_amount",
        "create_time",
        "operate_time",
    ),
)
PRODUCT_CHANGES = ChangeSelection(
    "sku_info",
    ("id", "spu_id", "sku_name", "price", "tm_id", "category3_id"),
    database=SHOP_DATABASE,
)

ORDERS = TableSpec(
    "ods_order_info",
    "id string, user_id string, province_id string, order_status string, consignee string,"
    " total_amount decimal(16,2), create_time bigint, operate_time bigint, ts_ms bigint",
    key=("id",),
    bookkeeping="msg_id bigint, op string",
    visible="op <> 'd'",
)
PRODUCTS = TableSpec(
    "ods_sku_info",
    "id string, spu_id string, sku_name string, price string, tm_id string, category3_id string, ts_ms bigint",
    key=("id",),
    bookkeeping="msg_id bigint, op string",
    visible="op <> 'd'",
)


def start_order_replica(warehouse: Warehouse) -> StreamingQuery:
    """Start a stream that upserts each order's latest state. A change replaces the whole row."""
    changes = ORDER_CHANGES.read(warehouse.topic("topic_db"), ["op"]).withColumns(
        {
            "total_amount": amount("total_amount"),
            **{name: epoch_ms(name) for name in ("create_time", "operate_time")},
        }
    )
    return warehouse.start_merge(ORDERS, changes, latest_per_id)


def start_product_replica(warehouse: Warehouse) -> StreamingQuery:
    """Bootstrap the table from the product snapshot on the first run, then merge the changes into it."""
    table = warehouse.table(PRODUCTS)
    if table.is_new():
        # Snapshot rows have a null timestamp, so any change supersedes them.
        table.replace(
            warehouse.lookup("sku_info").selectExpr(
                "*", "NULL AS ts_ms", "NULL AS msg_id", "'r' AS op"
            ),
            0,
        )
    changes = PRODUCT_CHANGES.read(warehouse.topic("topic_db"), ["op"])
    return warehouse.start_batches(
        PRODUCTS.name,
        changes,
        lambda batch, batch_id: table.merge(batch, batch_id + 1, latest_per_id),
    )


def sku_snapshot_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product table after merging all changes into its snapshot."""
    return Warehouse.scratch(spark, data_dir).run(start_product_replica).read(PRODUCTS)
