"""The order-line fact table: each line as it was placed, enriched with its buyer, province, promotion and coupon."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.clock import format_date
from tillhouse.functions.values import amount, epoch_ms
from tillhouse.operators.dedup import latest_per_id
from tillhouse.operators.joins import lookup_join
from tillhouse.session import materialize
from tillhouse.sources.changes import INSERT, ChangeSelection, parse_changes
from tillhouse.sources.inputs import Inputs
from tillhouse.streaming.late_join import JoinSide, start_late_join
from tillhouse.streaming.warehouse import TableSpec, Warehouse

SPLIT_AMOUNT_COLUMNS = (
    "split_activity_amount",
    "split_coupon_amount",
    "split_total_amount",
)

LINE_INSERTS = ChangeSelection(
    "order_detail",
    (
        "id",
        "order_id",
        "sku_id",
        "sku_name",
        "create_time",
        "sku_num",
        "order_price",
        *SPLIT_AMOUNT_COLUMNS,
    ),
    INSERT,
)
ORDER_INSERTS = ChangeSelection(
    "order_info", ("id", "user_id", "province_id"), INSERT, rename={"id": "order_id"}
)
ACTIVITY_INSERTS = ChangeSelection(
    "order_detail_activity",
    ("order_detail_id", "activity_id", "activity_rule_id"),
    INSERT,
    rename={"order_detail_id": "id"},
)
COUPON_INSERTS = ChangeSelection(
    "order_detail_coupon",
    ("order_detail_id", "coupon_id"),
    INSERT,
    rename={"order_detail_id": "id"},
)
ORDER_LINE_INPUTS = (LINE_INSERTS, ORDER_INSERTS, ACTIVITY_INSERTS, COUPON_INSERTS)

# The subset of inputs and fields needed to determine each line's buyer, product and amount.
PLACED_LINE_INPUTS = (
    replace(LINE_INSERTS, fields=("id", "order_id", "sku_id", "split_total_amount")),
    ORDER_INSERTS,
)

ORDER_LINES = TableSpec(
    "dwd_trade_order_detail",
    "id string, order_id string, user_id string, sku_id string, sku_name string, province_id string,"
    " activity_id string, activity_rule_id string, coupon_id string, date_id string, create_time string,"
    " sku_num string, split_original_amount string, split_activity_amount string, split_coupon_amount string,"
    " split_total_amount string, ts_ms bigint",
    key=("id",),
)


def original_amount() -> Column:
    """Return the line amount before discounts: quantity times price, exact to four decimal places."""
    return amount("sku_num") * amount("order_price")


def with_date_id(df: DataFrame, time_column: str) -> DataFrame:
    """Add ``date_id``, the date of the epoch milliseconds in ``time_column``, or null if they can't be parsed."""
    return df.withColumn("date_id", epoch_ms(time_column)).withColumn(
        "date_id", format_date("date_id")
    )


def build_placed_lines(
    lines: DataFrame, orders: DataFrame, *promotions: DataFrame
) -> DataFrame:
    """Deduplicate each input to its latest rows, then left join lines to ``promotions`` and inner join to orders.

    Promotions are joined first, while the lines are still partitioned by their id.
    """
    facts = latest_per_id(lines).drop("msg_id")
    for promotion in promotions:
        facts = facts.join(
            latest_per_id(promotion).drop("msg_id", "ts_ms"), "id", "left"
        )
    return lookup_join(
        facts, latest_per_id(orders, "order_id").drop("msg_id", "ts_ms"), ["order_id"]
    )


def order_line_facts(
    lines: DataFrame, orders: DataFrame, activities: DataFrame, coupons: DataFrame
) -> DataFrame:
    """Build the order-line fact rows from the four ``ORDER_LINE_INPUTS``."""
    placed_lines = with_date_id(
        build_placed_lines(lines, orders, activities, coupons), "create_time"
    )
    return placed_lines.withColumn(
        "split_original_amount", original_amount().cast("string")
    ).drop("order_price")


def extract_placed_lines(changes: DataFrame) -> DataFrame:
    """Extract each line's order, buyer, product, amount and time from changes parsed for ``PLACED_LINE_INPUTS``."""
    return build_placed_lines(
        *[selection.rows(changes) for selection in PLACED_LINE_INPUTS]
    )


def read_placed_lines(inputs: Inputs) -> DataFrame:
    """Read the current contents of the change feed as a batch and extract the placed lines."""
    return extract_placed_lines(
        materialize(parse_changes(inputs.topic("topic_db"), *PLACED_LINE_INPUTS))
    )


def start_order_lines(warehouse: Warehouse) -> StreamingQuery:
    """Start the order-line fact query. Orders, activities and coupons update their lines however late they arrive."""
    changes = parse_changes(warehouse.topic("topic_db"), *ORDER_LINE_INPUTS)
    return start_late_join(
        warehouse,
        ORDER_LINES,
        order_line_facts,
        JoinSide(changes, on=["id"], rows=LINE_INSERTS.rows),
        JoinSide(changes, on=["order_id"], rows=ORDER_INSERTS.rows),
        JoinSide(changes, on=["id"], rows=ACTIVITY_INSERTS.rows),
        JoinSide(changes, on=["id"], rows=COUPON_INSERTS.rows),
    )


def dwd_order_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the denormalized order-line fact table."""
    return Warehouse.scratch(spark, data_dir).run(start_order_lines).read(ORDER_LINES)
