"""Day-partitioned archive of the app log, and detection of days with missing data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.clock import format_compact_date, local_date
from tillhouse.functions.values import epoch_ms_or_seconds
from tillhouse.session import materialize, session_settings
from tillhouse.sources.app_log import parse_log_records
from tillhouse.sources.changes import IS_CHANGE, parse_envelopes
from tillhouse.sources.inputs import TOPIC_SCHEMAS, Inputs
from tillhouse.sources.payloads import string_struct_type, with_parsed_body
from tillhouse.streaming.warehouse import Warehouse

ARCHIVE = "ods_log_archive"
ERROR_BUCKET = "error_bucket"


def start_log_archive(
    warehouse: Warehouse, time_field: str = "ts", max_file_bytes: int = 128 << 20
) -> StreamingQuery:
    """Write each raw payload to partition ``day=yyyyMMdd``, or ``day=error_bucket`` if it has no valid timestamp."""
    messages = warehouse.topic("topic_log").filter("payload IS NOT NULL")
    parsed = with_parsed_body(messages, f"`{time_field}`: string").withColumn(
        "ms", epoch_ms_or_seconds(f"body.`{time_field}`")
    )
    with_day = parsed.select(
        *messages.columns,
        F.coalesce(format_compact_date("ms"), F.lit(ERROR_BUCKET)).alias("day"),
    )
    # Rebalancing coalesces a day's late records into one file and splits a large day into files of the advisory size.
    writer = (
        with_day.hint("rebalance", "day")
        .writeStream.format("parquet")
        .partitionBy("day")
    )
    size_config_keys = (
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
        "spark.sql.files.maxPartitionBytes",
    )
    with session_settings(
        warehouse.spark, dict.fromkeys(size_config_keys, str(max_file_bytes))
    ):
        return warehouse.start(
            ARCHIVE, writer.options(path=warehouse.path(ARCHIVE), compression="zstd")
        )


def read_archive(warehouse: Warehouse) -> DataFrame:
    """Read the archived messages with their ``day`` partition column."""
    return warehouse.spark.read.schema(
        f"{TOPIC_SCHEMAS['topic_log']}, day string"
    ).parquet(warehouse.path(ARCHIVE))


def compute_archive_sizes(warehouse: Warehouse) -> DataFrame:
    """Count the messages and payload bytes in each archive partition by scanning its files."""
    by_partition = read_archive(warehouse).groupBy(
        F.expr(f"if(day = '{ERROR_BUCKET}', day, 'day=' || day) AS bucket")
    )
    return by_partition.agg(
        F.expr("count(*) AS messages"),
        F.expr("sum(octet_length(payload)) AS payload_bytes"),
    )


def build_day_calendar(
    log_messages: DataFrame, change_messages: DataFrame
) -> DataFrame:
    """Count messages per topic for every day between the earliest and latest event in either topic."""
    log_events = parse_log_records(log_messages, []).selectExpr(
        "ts AS ts_ms", "1 AS topic_log", "0 AS topic_db"
    )
    changes = (
        parse_envelopes(change_messages, string_struct_type(["id"]))
        .filter(IS_CHANGE)
        .selectExpr("ts_ms", "0", "1")
    )
    by_day = log_events.union(changes).groupBy(local_date("ts_ms").alias("day"))
    daily_counts = materialize(
        by_day.agg(
            F.expr("sum(topic_log) AS topic_log"), F.expr("sum(topic_db) AS topic_db")
        )
    )
    days = daily_counts.selectExpr("explode(sequence(min(day), max(day))) AS day")
    calendar = (
        days.join(daily_counts, "day", "left")
        .fillna(0)
        .unpivot("day", ["topic_log", "topic_db"], "topic", "messages")
    )
    return calendar.selectExpr(
        "topic",
        "int(replace(string(day), '-')) AS day_id",
        "messages",
        "messages = 0 AS is_missing",
    )


def log_day_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the app log and return the size of each day partition."""
    return compute_archive_sizes(
        Warehouse.scratch(spark, data_dir).run(start_log_archive)
    )


def missing_day_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily message counts for both topics, flagging days with no data."""
    inputs = Inputs(spark, data_dir)
    return build_day_calendar(inputs.topic("topic_log"), inputs.topic("topic_db"))
