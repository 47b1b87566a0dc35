"""Ingestion and validation of the change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.session import new_scratch_folder
from tillhouse.sources.changes import IS_CHANGE, SHOP_DATABASE, parse_envelopes
from tillhouse.sources.inputs import MESSAGE_SCHEMA, Inputs
from tillhouse.sources.payloads import string_struct_type
from tillhouse.streaming.warehouse import Warehouse

RAW_TOPIC = "ods_topic_db"
RAW_TOPIC_SCHEMA = (
    f"{MESSAGE_SCHEMA}, db string, source_table string, op string, ts_ms bigint"
)

VALIDATION_STATUS_SQL = f"""
    CASE WHEN payload IS NULL THEN 'null'
         WHEN NOT readable THEN 'unreadable'
         WHEN startswith(op, 'bootstrap-') THEN 'bootstrap'
         WHEN ({IS_CHANGE}) IS NOT TRUE THEN 'incomplete'
         WHEN (size(if(op = 'd', before, after)) > 0) IS NOT TRUE THEN 'no_image'
         WHEN db IS DISTINCT FROM '{SHOP_DATABASE}' THEN 'other_db'
         ELSE 'ok' END"""
QUARANTINE_STATUSES = ("unreadable", "incomplete", "no_image")


def start_ingest(warehouse: Warehouse, keep_all: bool = False) -> StreamingQuery:
    """Append change messages unmodified to the raw topic, skipping those with no after image unless ``keep_all``."""
    envelopes = parse_envelopes(
        warehouse.topic("topic_db"), image_type=string_struct_type(["id"])
    )
    filtered = envelopes if keep_all else envelopes.filter("after IS NOT NULL")
    rows = filtered.select(
        "msg_id", "arrived_at", "payload", "db", "source_table", "op", "ts_ms"
    )
    return warehouse.start(
        RAW_TOPIC,
        rows.writeStream.format("parquet").option("path", warehouse.path(RAW_TOPIC)),
    )


def read_raw_topic(warehouse: Warehouse) -> DataFrame:
    """Read the messages written by ``start_ingest``."""
    return warehouse.spark.read.schema(RAW_TOPIC_SCHEMA).parquet(
        warehouse.path(RAW_TOPIC)
    )


def validate_changes(messages: DataFrame, output_dir: str) -> DataFrame:
    """Validate each message, write the results to ``output_dir`` and return counts by status, table and operation.

    Unusable messages are written to the ``quarantined=true`` partition with their raw payload. All others keep only
    a payload digest, which is also what gets shuffled to count distinct payloads.
    """
    validated = parse_envelopes(messages).selectExpr(
        "*", f"{VALIDATION_STATUS_SQL} AS verdict"
    )
    results = validated.selectExpr(
        "msg_id",
        "verdict",
        "source_table",
        "op",
        "unhex(sha2(payload, 256)) AS digest",
        f"if(verdict IN {QUARANTINE_STATUSES}, payload, NULL) AS payload",
        f"verdict IN {QUARANTINE_STATUSES} AS quarantined",
    )
    results.write.partitionBy("quarantined").parquet(output_dir)
    stored_results = messages.sparkSession.read.schema(results.schema).parquet(
        output_dir
    )
    return stored_results.groupBy("verdict", "source_table", "op").agg(
        F.expr("count(*) AS messages"),
        F.expr("count(DISTINCT digest) AS distinct_payloads"),
    )


def ods_db_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the change feed and return the raw topic: every message that has an after image."""
    warehouse = Warehouse.scratch(spark, data_dir).run(start_ingest)
    return read_raw_topic(warehouse).select(
        "msg_id", "db", "source_table", "op", "ts_ms", "payload"
    )


def db_change_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count change messages by validation status, table and operation."""
    return validate_changes(
        Inputs(spark, data_dir).topic("topic_db"), new_scratch_folder(spark)
    )
