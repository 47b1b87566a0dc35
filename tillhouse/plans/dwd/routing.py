"""Rule-based routing for single-table facts: each rule maps a table's changes to a topic and lists the fields to keep.

A topic is a ``sink_table=<name>`` partition directory of JSON Lines files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.joins import AS_OF, broadcast_join_if_small
from tillhouse.plans.dim.rules import (
    read_active_rules,
    snapshot_rules,
    parse_rule_changes,
)
from tillhouse.sources.changes import FIELD_MAP_TYPE, parse_changes_with_all_fields
from tillhouse.streaming.late_join import JoinSide, start_late_join
from tillhouse.streaming.warehouse import TableSpec, Warehouse

FACT_TOPICS = "dwd_topics"
LIVE_FACT_TOPICS = "dwd_live_topics"
FACT_SCHEMA = f"msg_id bigint, ts_ms bigint, fields {FIELD_MAP_TYPE}, sink_table string"

ROUTED_CHANGES = TableSpec(
    "dwd_routed_changes", f"{FACT_SCHEMA}, rule_ts_ms bigint", key=("msg_id",)
)

_PROJECTED_FIELDS_EXPR = """
    map_filter(fields, (name, value) -> value IS NOT NULL AND array_contains(split(sink_columns, ','), name))"""


def route_changes(changes: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each change to the rule for its table and operation, and project the rule's fields."""
    matched = changes.join(
        rules.selectExpr(
            "source_table", "source_op AS op", "sink_table", "sink_columns"
        ),
        ["source_table", "op"],
    )
    return matched.selectExpr(
        "msg_id", "ts_ms", f"{_PROJECTED_FIELDS_EXPR} AS fields", "sink_table"
    )


def route_as_of(changes: DataFrame, rule_versions: DataFrame) -> DataFrame:
    """Route each change using the rule version in effect at its event time.

    Each rule's versions are collected into a sorted array, and the effective version is found by binary search.
    """
    join_keys = ["source_table", "op"]
    version_expr = (
        "struct(ts_ms AS rule_ts_ms, msg_id AS rule_msg_id, sink_table, sink_columns)"
    )
    rule_histories = rule_versions.groupBy(join_keys).agg(
        F.expr(f"sort_array(collect_list({version_expr})) AS versions")
    )
    version_index_expr = """aggregate(sequence(int(log2(size(versions))) + 1, 0), -1, (found, bit) ->
        if(get(versions, found + shiftleft(1, bit)).rule_ts_ms <= ts_ms, found + shiftleft(1, bit), found))"""
    matched = broadcast_join_if_small(changes, rule_histories, join_keys)
    routed = matched.selectExpr(
        "*", f"inline(array(get(versions, {version_index_expr})))"
    ).filter("sink_table <> ''")
    return routed.selectExpr(
        "msg_id",
        "ts_ms",
        f"{_PROJECTED_FIELDS_EXPR} AS fields",
        "sink_table",
        "rule_ts_ms",
    )


def start_fact_routing(warehouse: Warehouse, strict: bool = False) -> StreamingQuery:
    """Route the change feed using the rules active at startup. With ``strict``, malformed JSON fails the query."""
    rules, tables = snapshot_rules(read_active_rules(warehouse.inputs, "dwd"))
    changes = parse_changes_with_all_fields(warehouse.topic("topic_db"), tables, strict)
    return _start_topic_sink(warehouse, FACT_TOPICS, route_changes(changes, rules))


def start_live_routing(warehouse: Warehouse) -> StreamingQuery:
    """Route the change feed, applying rule updates as they arrive.

    A late-arriving rule re-routes the changes it applies to.
    """
    changes = parse_changes_with_all_fields(warehouse.topic("topic_db")).select(
        "msg_id", "ts_ms", "source_table", "op", "fields"
    )
    rule_versions = (
        parse_rule_changes(warehouse.topic("topic_config"))
        .filter("kind = 'dwd'")
        .withColumn("sink_table", F.expr("if(op = 'd', NULL, sink_table)"))
        .selectExpr(
            "msg_id",
            "ts_ms",
            "source_table",
            "source_op AS op",
            "sink_table",
            "sink_columns",
        )
    )
    rules_side = JoinSide(rule_versions, on=["source_table", "op"], reach=AS_OF)
    return start_late_join(
        warehouse,
        ROUTED_CHANGES,
        route_as_of,
        JoinSide(changes, on=["msg_id"]),
        rules_side,
    )


def start_live_topics(warehouse: Warehouse) -> StreamingQuery:
    """Publish the output of ``start_live_routing``. A message with ``sign`` -1 retracts one that was re-routed."""
    return _start_topic_sink(
        warehouse, LIVE_FACT_TOPICS, warehouse.stream(ROUTED_CHANGES)
    )


def read_routed_fields(warehouse: Warehouse) -> DataFrame:
    """Read the topics written by ``start_fact_routing``, exploded to one row per message field."""
    facts = warehouse.spark.read.schema(FACT_SCHEMA).json(warehouse.path(FACT_TOPICS))
    exploded = facts.selectExpr("*", "explode(fields) AS (field_name, field_value)")
    return exploded.select("msg_id", "field_name", "sink_table", "field_value", "ts_ms")


def read_live_routes(warehouse: Warehouse) -> DataFrame:
    """Read the sink table, rule version and projected field names of each change routed by ``start_live_routing``."""
    field_names_expr = "concat_ws(',', sort_array(map_keys(fields))) AS kept_fields"
    return warehouse.read(ROUTED_CHANGES).selectExpr(
        "msg_id", "ts_ms", "sink_table", "rule_ts_ms", field_names_expr
    )


def _start_topic_sink(
    warehouse: Warehouse, name: str, facts: DataFrame
) -> StreamingQuery:
    return warehouse.start(
        name,
        facts.writeStream.format("json")
        .partitionBy("sink_table")
        .option("path", warehouse.path(name)),
    )


def dwd_fact_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per field of every message in the fact topics."""
    return read_routed_fields(
        Warehouse.scratch(spark, data_dir).run(start_fact_routing)
    )


def routing_with_live_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each change's sink table and projected field names under the rule in effect at its event time."""
    return read_live_routes(
        Warehouse.scratch(spark, data_dir).run(start_live_routing, start_live_topics)
    )
