"""Publish dimensions as catalog tables for SQL users, creating and dropping them as the routing rules change."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.values import literal
from tillhouse.operators.dedup import ARRIVAL_ORDER, earliest
from tillhouse.plans.dim.rules import DIM_RULE_TABLE
from tillhouse.plans.dim.tables import CELL_SCHEMA, Dimensions
from tillhouse.session import new_scratch_folder
from tillhouse.sources.changes import parse_changes_with_all_fields
from tillhouse.sources.folders import sanitize_table_name
from tillhouse.sources.inputs import Inputs
from tillhouse.streaming.warehouse import Warehouse


def derive_table_actions(messages_df: DataFrame) -> DataFrame:
    """Derive DDL actions from dimension rule changes. An update drops the old table and creates the new one.

    Redelivered messages are deduplicated and produce no additional actions.
    """
    changes_df = parse_changes_with_all_fields(
        messages_df, [DIM_RULE_TABLE]
    ).selectExpr(
        "payload",
        "msg_id",
        "ts_ms",
        "if(op IN ('u', 'd'), before.sink_table, NULL) AS `drop`",
        "if(op <> 'd', after.sink_table, NULL) AS `create`",
    )
    deduplicated_df = earliest(changes_df, ["payload"], ARRIVAL_ORDER)
    actions_df = deduplicated_df.unpivot(
        ["msg_id", "ts_ms"], ["drop", "create"], "action", "sink_table"
    )
    return actions_df.filter("sink_table <> ''").select(
        "msg_id", "action", "sink_table", "ts_ms"
    )


def apply_table_actions(
    actions_df: DataFrame, database: str, base_dir: str
) -> list[str]:
    """Execute the DDL actions in event-time order and return the sink tables that exist afterwards.

    The tables are external, and each create uses its own directory under ``base_dir``. A recreated table therefore
    starts empty, and an incorrect rule can drop a table but never delete its data files.
    """
    spark = actions_df.sparkSession
    if spark.catalog.databaseExists(database):
        managed_tables = [
            table.name
            for table in spark.catalog.listTables(database)
            if table.tableType == "MANAGED"
        ]
        if managed_tables:
            raise ValueError(
                f"{database} holds managed tables, whose files a rule could drop: {managed_tables}"
            )
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {literal(base_dir)}"
    )
    sink_tables = {}
    for action in actions_df.orderBy(
        "ts_ms", "msg_id", F.desc("action")
    ).toLocalIterator():
        table_name = sanitize_table_name(action.sink_table)
        sink_tables[table_name] = action.sink_table
        if action.action == "drop":
            spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{table_name}`")
        else:
            storage_clause = f"USING parquet LOCATION {literal(f'{base_dir}/{table_name}/{action.msg_id}')}"
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS `{database}`.`{table_name}` ({CELL_SCHEMA}) {storage_clause}"
            )
    existing_tables = {
        row.tableName
        for row in spark.sql(f"SHOW TABLES IN `{database}`").collect()
        if not row.isTemporary
    }
    return sorted(
        sink_table
        for table_name, sink_table in sink_tables.items()
        if table_name in existing_tables
    )


def publish_dimensions(warehouse: Warehouse, database: str) -> None:
    """Sync the tables in ``database`` with the rules and point each at a new snapshot of its dimension."""
    base_dir = warehouse.path(f"catalog/{database}")
    sink_tables = apply_table_actions(
        derive_table_actions(warehouse.inputs.topic("topic_config")), database, base_dir
    )
    dimensions = Dimensions(warehouse)
    for sink_table in sink_tables:
        snapshot_path = (
            f"{base_dir}/{sanitize_table_name(sink_table)}/snapshot-{uuid.uuid4().hex}"
        )
        dimensions.cells(sink_table).write.parquet(snapshot_path)
        warehouse.spark.sql(
            f"ALTER TABLE `{database}`.`{sanitize_table_name(sink_table)}` SET LOCATION {literal(snapshot_path)}"
        )


def dim_table_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every create and drop action in the rule history, and whether its table exists at the end."""
    actions_df = derive_table_actions(Inputs(spark, data_dir).topic("topic_config"))
    database = f"tillhouse_{uuid.uuid4().hex}"
    try:
        existing_tables = apply_table_actions(
            actions_df, database, new_scratch_folder(spark)
        )
    finally:
        spark.sql(f"DROP DATABASE IF EXISTS {database} CASCADE")
    return actions_df.withColumn(
        "exists_at_end", F.col("sink_table").isin(existing_tables)
    )
