"""Routing rules that map source tables and their columns to dimension tables or fact topics.

The rules are stored in two database tables and arrive on a separate CDC feed.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.dedup import latest
from tillhouse.session import collect_if_small, materialize
from tillhouse.sources.changes import parse_changes_with_all_fields
from tillhouse.sources.inputs import Inputs

DIM_RULE_TABLE = "table_process_dim"
FACT_RULE_TABLE = "table_process_dwd"

RULE_KEY = ("kind", "source_table", "source_op")

# Fact rules specify an operation as either a SQL verb or a CDC op code.
_SOURCE_OP_EXPR = "decode(fields.source_type, 'insert', 'c', 'update', 'u', 'delete', 'd', fields.source_type)"


def parse_rule_changes(messages_df: DataFrame) -> DataFrame:
    """Parse rule change events. ``kind`` is ``dim`` or ``dwd``; only fact rules have a ``source_op``."""
    changes_df = parse_changes_with_all_fields(
        messages_df, [DIM_RULE_TABLE, FACT_RULE_TABLE]
    )
    return changes_df.filter("fields.source_table IS NOT NULL").selectExpr(
        f"if(source_table = '{DIM_RULE_TABLE}', 'dim', 'dwd') AS kind",
        "fields.source_table AS source_table",
        f"if(source_table = '{FACT_RULE_TABLE}', {_SOURCE_OP_EXPR}, NULL) AS source_op",
        *[
            f"fields.{name} AS {name}"
            for name in ("sink_table", "sink_columns", "sink_family", "sink_row_key")
        ],
        "ts_ms",
        "msg_id",
        "op",
    )


def get_current_rules(messages_df: DataFrame) -> DataFrame:
    """Return the current rules. Changes are ordered by event time, so a redelivered stale change has no effect."""
    return (
        latest(parse_rule_changes(messages_df), RULE_KEY)
        .filter("op <> 'd'")
        .drop("msg_id", "op")
    )


def read_active_rules(inputs: Inputs, kind: str) -> DataFrame:
    """Read the current rules of the given ``kind`` that have a non-empty sink table."""
    return (
        get_current_rules(inputs.topic("topic_config"))
        .filter(f"kind = '{kind}' AND sink_table <> ''")
        .drop("ts_ms")
    )


def snapshot_rules(rules_df: DataFrame) -> tuple[DataFrame, list[str] | None]:
    """Snapshot a rule set of any size, also returning its source tables if it is small enough for a text prefilter."""
    local_df = collect_if_small(rules_df)
    if local_df is None:
        return materialize(rules_df), None
    return local_df, sorted({rule.source_table for rule in local_df.collect()})


def routing_rules_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current routing rules after applying all changes."""
    return get_current_rules(Inputs(spark, data_dir).topic("topic_config"))
