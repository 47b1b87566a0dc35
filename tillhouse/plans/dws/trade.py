"""Windowed aggregates of add-to-cart users and order amounts.

The fact tables are streamed as signed changelogs: a redelivered or corrected fact arrives together with a retraction
of its previous version, so weighting by ``sign`` replaces the previous amounts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.clock import SECOND, local_date, window_start
from tillhouse.functions.values import amount, total
from tillhouse.plans.dim.products import read_wide_products
from tillhouse.plans.dwd.cart import CART_ADDITIONS, start_cart_additions
from tillhouse.plans.dwd.line_versions import (
    AMOUNT_COLUMNS,
    parse_line_versions,
    signed_versions,
    parse_version_amounts,
)
from tillhouse.plans.dwd.order_lines import (
    ORDER_LINES,
    SPLIT_AMOUNT_COLUMNS,
    start_order_lines,
)
from tillhouse.plans.dws.windows import WindowTable
from tillhouse.session import cached
from tillhouse.streaming.state import track_previous_rows, start_stateful_batches
from tillhouse.streaming.warehouse import TableSpec, Warehouse

_ORDER_AMOUNT_COLUMNS = (
    "original_amount",
    "activity_reduce_amount",
    "coupon_reduce_amount",
    "order_amount",
)

CART_USERS = WindowTable("dws_cart_add", 5 * SECOND, counts=("cart_add_uu_ct",))
PRODUCT_ORDERS = WindowTable(
    "dws_sku_order",
    10 * SECOND,
    dimensions=("sku_id",),
    labels=(
        "sku_name",
        "spu_id",
        "spu_name",
        "trademark_id",
        "trademark_name",
        "category3_id",
        "category3_name",
        "category2_id",
        "category2_name",
        "category1_id",
        "category1_name",
    ),
    amounts=_ORDER_AMOUNT_COLUMNS,
    hidden=("line_count",),
    rounded=("original_amount",),
)
PROVINCE_ORDERS = WindowTable(
    "dws_province_order",
    10 * SECOND,
    dimensions=("province_id",),
    labels=("province_name",),
    counts=("order_count",),
    amounts=("order_amount",),
)
PRODUCT_ARRIVALS = WindowTable(
    "dws_sku_order_by_arrival",
    10 * SECOND,
    dimensions=("sku_id",),
    counts=("versions", "retractions"),
    amounts=_ORDER_AMOUNT_COLUMNS,
)

CART_TIMES = TableSpec(
    "dws_cart_add_times",
    "day date, user_id string, ts_ms bigint, additions bigint",
    key=("day", "user_id", "ts_ms"),
)
ORDERS_PER_WINDOW = TableSpec(
    "dws_province_order_orders",
    "window_ms bigint, province_id string, order_id string, line_count bigint, amount decimal(38,2)",
    key=("window_ms", "province_id", "order_id"),
)


def start_cart_windows(warehouse: Warehouse) -> StreamingQuery:
    """Maintain the number of users whose first cart addition of the day falls in each window."""
    times = warehouse.table(CART_TIMES)
    windows = warehouse.table(CART_USERS.spec)
    additions = (
        warehouse.stream(CART_ADDITIONS)
        .filter("user_id IS NOT NULL")
        .withColumn("day", local_date("ts_ms"))
    )

    def sum_additions(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*CART_TIMES.key)
            .agg(F.expr("sum(additions) AS additions"))
            .filter("additions <> 0")
        )

    def get_daily_first(df: DataFrame) -> DataFrame:
        return df.groupBy("day", "user_id").agg(F.expr("min(ts_ms) AS ts_ms"))

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        changes = times.derived_changes(
            times.merge(batch, batch_id, sum_additions),
            batch_id,
            ["day", "user_id"],
            get_daily_first,
        )
        windows.merge(
            CART_USERS.contributions(changes, "ts_ms", cart_add_uu_ct="sign"),
            batch_id,
            CART_USERS.add_up,
        )

    return warehouse.start_batches(
        CART_USERS.name,
        additions.selectExpr(*CART_TIMES.key, "sign AS additions"),
        process_batch,
    )


def start_product_windows(warehouse: Warehouse) -> StreamingQuery:
    """Maintain order amounts per product. Names are joined after aggregation: once per window row, not per line."""
    lines = _read_order_line_topic(warehouse).withColumns(
        {name: amount(name) for name in SPLIT_AMOUNT_COLUMNS}
    )
    amount_exprs = (
        "try_cast(split_original_amount AS decimal(33,4))",
        *SPLIT_AMOUNT_COLUMNS,
    )
    signed_amounts = {
        name: f"if(sign > 0, {expr}, -{expr})"
        for name, expr in zip(_ORDER_AMOUNT_COLUMNS, amount_exprs)
    }

    def aggregate_and_enrich(df: DataFrame) -> DataFrame:
        return PRODUCT_ORDERS.add_up(df).join(
            read_wide_products(warehouse.inputs), "sku_id", "left"
        )

    deltas = PRODUCT_ORDERS.contributions(
        lines, "ts_ms", line_count="sign", **signed_amounts
    )
    return warehouse.start_merge(PRODUCT_ORDERS.spec, deltas, aggregate_and_enrich)


def start_province_windows(warehouse: Warehouse) -> StreamingQuery:
    """Maintain order counts and amounts per province.

    Lines are first aggregated per order and window. An order is then counted once for as long as that row exists.
    """
    orders = warehouse.table(ORDERS_PER_WINDOW)
    windows = warehouse.table(PROVINCE_ORDERS.spec)
    lines = _read_order_line_topic(warehouse).withColumns(
        {
            "window_ms": window_start("ts_ms", PROVINCE_ORDERS.length),
            "amount": amount("split_total_amount"),
        }
    )

    def aggregate_by_order(df: DataFrame) -> DataFrame:
        totals = df.groupBy(*ORDERS_PER_WINDOW.key).agg(
            F.expr("sum(line_count) AS line_count"), total("amount").alias("amount")
        )
        return totals.filter("line_count <> 0 OR amount <> 0")

    def aggregate_and_enrich(df: DataFrame) -> DataFrame:
        provinces = warehouse.lookup("base_province").toDF(
            "province_id", "province_name"
        )
        return PROVINCE_ORDERS.add_up(df).join(provinces, "province_id", "left")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        changes = orders.merge(batch, batch_id, aggregate_by_order)
        deltas = PROVINCE_ORDERS.contributions(
            changes, "window_ms", order_count="sign", order_amount="sign * amount"
        )
        windows.merge(deltas, batch_id, aggregate_and_enrich)

    line_deltas = lines.selectExpr(
        *ORDERS_PER_WINDOW.key, "sign AS line_count", "sign * amount AS amount"
    )
    return warehouse.start_batches(PROVINCE_ORDERS.name, line_deltas, process_batch)


def start_product_arrival_windows(
    warehouse: Warehouse, memory_ms: int = 10 * SECOND
) -> StreamingQuery:
    """Maintain amounts per product, windowed by the arrival time of line versions, as on an operations dashboard.

    Windows use the broker's arrival time, so replays are deterministic. A version retracts its predecessor only if
    the predecessor arrived less than ``memory_ms`` earlier; an older one has expired and remains counted. Batches must
    be processed in arrival order, and only recent lines are kept in state between them.
    """
    windows = warehouse.table(PRODUCT_ARRIVALS.spec)
    versions = parse_version_amounts(parse_line_versions(warehouse.topic("topic_db")))
    previous_versions = track_previous_rows(
        versions, "id", order="msg_id", clock="arrived_ms", ttl_ms=memory_ms
    )
    measures = {"versions": "int(direction > 0)", "retractions": "int(direction < 0)"}
    measures |= dict(zip(_ORDER_AMOUNT_COLUMNS, AMOUNT_COLUMNS))

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            changes = signed_versions(batch, wanted="is_fresh").filter(
                f"emitted_ms - arrived_ms < {memory_ms}"
            )
            deltas = PRODUCT_ARRIVALS.contributions(changes, "emitted_ms", **measures)
            windows.merge(deltas, batch_id, PRODUCT_ARRIVALS.add_up)

    all_versions = versions.selectExpr("*", "true AS is_fresh").union(
        previous_versions.selectExpr("*", "false")
    )
    return start_stateful_batches(
        warehouse, PRODUCT_ARRIVALS.name, all_versions, process_batch
    )


def _read_order_line_topic(warehouse: Warehouse) -> DataFrame:
    """Stream the order-line topic, filtering out null messages."""
    return warehouse.stream(ORDER_LINES).filter("id IS NOT NULL")


def dws_cart_add_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users making their first cart addition of the day, per five-second window."""
    return (
        Warehouse.scratch(spark, data_dir)
        .run(start_cart_additions, start_cart_windows)
        .read(CART_USERS.spec)
    )


def dws_sku_order_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order amounts per ten-second window and product, enriched with the SPU, brand and categories."""
    return (
        Warehouse.scratch(spark, data_dir)
        .run(start_order_lines, start_product_windows)
        .read(PRODUCT_ORDERS.spec)
    )


def dws_province_order_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct order count and order amount per ten-second window and province."""
    return (
        Warehouse.scratch(spark, data_dir)
        .run(start_order_lines, start_province_windows)
        .read(PROVINCE_ORDERS.spec)
    )


def sku_order_wall_clock_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order amounts per product and ten-second arrival-time window, with a ten-second TTL on line versions."""
    return (
        Warehouse.scratch(spark, data_dir)
        .run(start_product_arrival_windows)
        .read(PRODUCT_ARRIVALS.spec)
    )
