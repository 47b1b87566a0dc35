"""Point-in-time order enrichment: the product version at order time, and last-touch channel attribution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.clock import DAY, HOUR
from tillhouse.operators.dedup import latest_per_id
from tillhouse.operators.joins import AS_OF, Reach, join_latest, lookup_join
from tillhouse.operators.running import (
    RunningAggregate,
    with_running_aggregates,
    with_time_chunks,
)
from tillhouse.plans.dwd.traffic import raw_page_views
from tillhouse.sources.changes import (
    INSERT,
    SHOP_DATABASE,
    ChangeSelection,
    parse_changes,
)
from tillhouse.streaming.late_join import JoinSide, start_late_join
from tillhouse.streaming.warehouse import TableSpec, Warehouse

LINE_PRODUCTS = ChangeSelection("order_detail", ("id", "sku_id"), INSERT)
PRODUCT_VERSIONS = ChangeSelection(
    "sku_info",
    ("id", "sku_name", "price"),
    database=SHOP_DATABASE,
    rename={"id": "sku_id"},
)
ORDER_BUYERS = ChangeSelection(
    "order_info", ("id", "user_id"), INSERT, rename={"id": "order_id"}
)

LINES_WITH_PRODUCT = TableSpec(
    "dwd_order_line_product",
    "id string, sku_id string, ts_ms bigint, found boolean, sku_name string, price string, version_ts_ms bigint",
    key=("id",),
)
ORDER_CHANNELS = TableSpec(
    "dwd_order_channel",
    "order_id string, user_id string, ts_ms bigint, view_count bigint, ch string, view_ts bigint",
    key=("order_id",),
)


def join_products_as_of(
    lines: DataFrame, product_changes: DataFrame, snapshot: DataFrame
) -> DataFrame:
    """As-of join each line to its product's latest change, falling back to the snapshot row if there is none."""
    initial_products = snapshot.selectExpr(
        "id AS sku_id",
        "struct(bigint(NULL) AS ts_ms, 'r' AS op, sku_name, price) AS initial",
    )
    with_change = join_latest(
        latest_per_id(lines), product_changes, ["sku_id"], AS_OF, "change", how="left"
    )
    version = F.coalesce(F.col("change").dropFields("msg_id"), "initial")
    with_product = with_change.join(initial_products, "sku_id", "left").withColumn(
        "product", F.when(version["op"] != "d", version)
    )
    return with_product.selectExpr(
        "id",
        "sku_id",
        "ts_ms",
        "product IS NOT NULL AS found",
        "product.sku_name",
        "product.price",
        "product.ts_ms AS version_ts_ms",
    )


def attribute_channels(
    orders: DataFrame, views: DataFrame, lookback_ms: int = DAY
) -> DataFrame:
    """Return each order with its buyer's page view count in the lookback window and the last view's channel.

    This avoids a range join between orders and views. It computes a running view count per buyer, and an order's
    count is the difference between the running counts at the two boundaries of its lookback window.
    """
    latest_orders = latest_per_id(orders, "order_id").withColumn(
        "since_ms", F.expr(f"ts_ms - {lookback_ms} - 1")
    )
    boundaries = latest_orders.filter("user_id <> ''").selectExpr(
        "user_id", "explode(array(since_ms, ts_ms)) AS at", "true AS asked"
    )
    timeline = (
        views.selectExpr(
            "user_id", "ts_ms AS at", "struct(ts_ms, msg_id, ch) AS last_view"
        )
        .unionByName(boundaries, allowMissingColumns=True)
        .groupBy("user_id", "at")
        .agg(
            F.expr("count(last_view) AS views"),
            F.expr("max(last_view) AS last_view"),
            F.expr("max(asked) AS asked"),
        )
    )
    aggregates = {"views": RunningAggregate.SUM, "last_view": RunningAggregate.MAX}
    running_totals = with_running_aggregates(
        with_time_chunks(timeline, "at", HOUR),
        ["user_id"],
        ["at"],
        aggregates,
        wanted="asked",
    )
    # Each boundary ends the window of an order placed at that time, and starts that of one placed a lookback later.
    signed_totals = running_totals.selectExpr(
        "*", f"stack(2, at, 1, at + {lookback_ms} + 1, -1) AS (ts_ms, side)"
    )
    window_totals = signed_totals.groupBy("user_id", "ts_ms").agg(
        F.expr("sum(side * views) AS view_count"), F.expr("max(last_view) AS last_view")
    )
    attributed = lookup_join(
        latest_orders,
        window_totals.filter("view_count > 0"),
        ["user_id", "ts_ms"],
        "left",
    )
    return attributed.selectExpr(
        "order_id",
        "user_id",
        "ts_ms",
        "coalesce(view_count, 0) AS view_count",
        "last_view.ch",
        "last_view.ts_ms AS view_ts",
    )


def start_line_products(warehouse: Warehouse) -> StreamingQuery:
    """Start the query that maintains each line's product version. A late product change corrects subsequent lines."""
    changes = parse_changes(
        warehouse.topic("topic_db"), LINE_PRODUCTS, PRODUCT_VERSIONS
    )
    return start_late_join(
        warehouse,
        LINES_WITH_PRODUCT,
        lambda *sides: join_products_as_of(*sides, warehouse.lookup("sku_info")),
        JoinSide(changes, on=["id"], rows=LINE_PRODUCTS.rows),
        JoinSide(
            changes,
            on=["sku_id"],
            rows=lambda df: PRODUCT_VERSIONS.rows(df, ["op"]),
            reach=AS_OF,
        ),
    )


def start_channel_attribution(
    warehouse: Warehouse, lookback_ms: int = DAY
) -> StreamingQuery:
    """Start the query that maintains each order's last-touch channel from the change feed and the app log."""
    views = (
        raw_page_views(warehouse, ["uid", "ch"], {})
        .filter("uid <> ''")
        .withColumnsRenamed({"uid": "user_id", "ts": "ts_ms"})
    )
    return start_late_join(
        warehouse,
        ORDER_CHANNELS,
        lambda *sides: attribute_channels(*sides, lookback_ms),
        JoinSide(ORDER_BUYERS.read(warehouse.topic("topic_db")), on=["order_id"]),
        JoinSide(views, on=["user_id"], reach=Reach(before=lookback_ms, after=0)),
    )


def order_lines_sku_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every order line with its product's name and price as of order time."""
    return (
        Warehouse.scratch(spark, data_dir)
        .run(start_line_products)
        .read(LINES_WITH_PRODUCT)
    )


def order_channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute every order to the channel of its buyer's last page view in the preceding 24 hours."""
    return (
        Warehouse.scratch(spark, data_dir)
        .run(start_channel_attribution)
        .read(ORDER_CHANNELS)
    )
