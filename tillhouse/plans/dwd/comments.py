"""Comment fact tables: comments with their ratings, and comments joined to their orders for moderation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.clock import MINUTE, format_compact_date
from tillhouse.operators.dedup import latest_per_id
from tillhouse.operators.joins import Reach, interval_join
from tillhouse.plans.dim.codes import with_code_name
from tillhouse.sources.changes import (
    INSERT,
    NOT_DELETE,
    ChangeSelection,
    parse_changes_with_all_fields,
)
from tillhouse.streaming.late_join import JoinSide, start_late_join
from tillhouse.streaming.warehouse import TableSpec, Warehouse

ORDER_JOIN_RANGE = Reach.within(MINUTE)
UNKNOWN_RATING = "N/A"

COMMENT_INSERTS = ChangeSelection(
    "comment_info", ("id", "user_id", "sku_id", "appraise", "comment_txt"), INSERT
)
COMMENT_VERSIONS = ChangeSelection(
    "comment_info",
    ("id", "order_id", "user_id", "sku_id", "nick_name", "appraise", "comment_txt"),
    NOT_DELETE,
)

COMMENTS = TableSpec(
    "dwd_interaction_comment",
    "id string, user_id string, sku_id string, appraise string, appraise_name string, comment_txt string, ts_ms bigint",
    key=("id",),
    bookkeeping="msg_id bigint",
)
COMMENT_ORDERS = TableSpec(
    "dwd_comment_order",
    "msg_id bigint, info_msg_id bigint, op string, ts_ms bigint, id string, order_id string, user_id string,"
    " sku_id string, nick_name string, appraise string, dic_name string, comment_txt string, ds string,"
    " info_op string, info_ts_ms bigint, info_order_status string, info_consignee string, info_total_amount string,"
    " db string, table string, server_id string, order_fields map<string, string>",
    key=("msg_id", "info_msg_id"),
)


def parse_comment_and_order_changes(messages: DataFrame) -> DataFrame:
    """Parse comment and order changes with all fields. Order changes with no after image use the before image."""
    changes = parse_changes_with_all_fields(messages, ["comment_info", "order_info"])
    row_image_expr = (
        "if(source_table = 'comment_info' OR size(after) > 0, after, before) AS after"
    )
    return changes.selectExpr(
        "msg_id", "ts_ms", "db", "source_table", "server_id", "op", row_image_expr
    )


def comment_versions(changes: DataFrame) -> DataFrame:
    """Return every version of each comment: the original and the result of each update."""
    return COMMENT_VERSIONS.rows(
        changes, ["op", "db", "source_table AS table", "server_id"]
    )


def order_versions(changes: DataFrame) -> DataFrame:
    """Return every order change with all its fields."""
    orders = changes.filter("source_table = 'order_info'")
    return orders.selectExpr(
        "msg_id", "ts_ms", "op", "after.id AS order_id", "after AS fields"
    )


def comment_orders(
    comments: DataFrame, orders: DataFrame, codes: DataFrame
) -> DataFrame:
    """Join each comment version to every change of its order within one minute, and add the rating name."""
    rated = with_code_name(comments, "appraise", codes, "dic_name", "left").fillna(
        {"dic_name": UNKNOWN_RATING}
    )
    joined = interval_join(
        rated.withColumn("ds", format_compact_date("ts_ms")),
        orders,
        ["order_id"],
        ORDER_JOIN_RANGE,
        "info",
    )
    # Deduplicate the keys: a JSON message may repeat one, and map_from_entries rejects duplicates.
    prefixed_entries = "transform(array_distinct(map_keys(info.fields)), name -> struct('info_' || name, info.fields[name]))"
    return joined.selectExpr(
        "* EXCEPT (info)",
        *[f"info.{name} AS info_{name}" for name in ("msg_id", "op", "ts_ms")],
        *[
            f"info.fields.{name} AS info_{name}"
            for name in ("order_status", "consignee", "total_amount")
        ],
        f"map_from_entries({prefixed_entries}) AS order_fields",
    )


def start_comments(warehouse: Warehouse) -> StreamingQuery:
    """Start the query that upserts inserted comments with a known rating. Updates and deletes are ignored."""

    def enrich_and_deduplicate(comments: DataFrame) -> DataFrame:
        return latest_per_id(
            with_code_name(
                comments, "appraise", warehouse.lookup("base_dic"), "appraise_name"
            )
        )

    return warehouse.start_merge(
        COMMENTS,
        COMMENT_INSERTS.read(warehouse.topic("topic_db")),
        enrich_and_deduplicate,
    )


def start_comment_orders(warehouse: Warehouse) -> StreamingQuery:
    """Start the query that joins comments to order changes for moderation."""
    changes = parse_comment_and_order_changes(warehouse.topic("topic_db"))
    return start_late_join(
        warehouse,
        COMMENT_ORDERS,
        lambda *sides: comment_orders(*sides, warehouse.lookup("base_dic")),
        JoinSide(changes, on=["msg_id"], rows=comment_versions),
        JoinSide(changes, on=["order_id"], rows=order_versions, reach=ORDER_JOIN_RANGE),
    )


def dwd_comment_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every comment with its rating name."""
    return Warehouse.scratch(spark, data_dir).run(start_comments).read(COMMENTS)


def comment_order_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every comment joined to each change of its order within one minute."""
    joined = (
        Warehouse.scratch(spark, data_dir)
        .run(start_comment_orders)
        .read(COMMENT_ORDERS)
    )
    return joined.drop("db", "table", "server_id", "order_fields")
