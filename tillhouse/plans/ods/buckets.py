"""Stable hash bucketing of the app log, and detection of hot keys that need a dedicated bucket."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.text import hash_bucket
from tillhouse.session import new_scratch_folder
from tillhouse.sources.app_log import PLACEHOLDER_DEVICE_ID, parse_log_records
from tillhouse.sources.changes import INSERT, ChangeSelection
from tillhouse.sources.inputs import Inputs

HOT_DEVICE_BUCKETS = {PLACEHOLDER_DEVICE_ID: "9001"}

ORDERED_PRODUCTS = ChangeSelection("order_detail", ("sku_id",), INSERT)

# With this many counters, a frequent-items sketch has an error below 0.03% of all occurrences.
MAX_TRACKED_KEYS = 10_000


def write_device_buckets(
    messages: DataFrame,
    output_dir: str,
    buckets: int = 128,
    overrides: Mapping[str, str] = HOT_DEVICE_BUCKETS,
) -> DataFrame:
    """Write messages with a non-null key partitioned by bucket, and return message and device counts per bucket."""
    bucketed = messages.filter("msg_key IS NOT NULL").withColumn(
        "bucket", hash_bucket("msg_key", buckets, overrides)
    )
    bucketed.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(output_dir)
    return bucketed.groupBy("bucket").agg(
        F.expr("count(*) AS messages"), F.expr("count(DISTINCT msg_key) AS devices")
    )


def extract_key_occurrences(
    log_messages: DataFrame, change_messages: DataFrame
) -> DataFrame:
    """Return ``kind`` and ``key_value`` rows for each log record's device and user and each order line's product."""
    log_keys = parse_log_records(log_messages, ["mid", "uid"]).selectExpr(
        "mid AS device", "nullif(uid, '') AS `user`"
    )
    sku_keys = ORDERED_PRODUCTS.read(change_messages).selectExpr("'sku'", "sku_id")
    return (
        log_keys.unpivot([], ["device", "user"], "kind", "key_value")
        .union(sku_keys)
        .filter("key_value IS NOT NULL")
    )


def find_hot_keys(occurrences: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return the keys that account for at least ``min_share`` of their ``kind``, and possibly some slightly below it.

    Each task shuffles one sketch per kind, regardless of key cardinality. The threshold is set 25% below
    ``min_share`` so that sketch error cannot cause false negatives.
    """
    threshold = 0.75 * min_share
    num_candidates = math.ceil(1 / threshold)
    sketches = occurrences.groupBy("kind").agg(
        F.expr(
            f"approx_top_k(key_value, {num_candidates}, {max(MAX_TRACKED_KEYS, 20 * num_candidates)}) AS top"
        ),
        F.expr("count(*) AS total"),
    )
    estimates = sketches.selectExpr(
        "kind", "inline(top) AS (key_value, estimated_count)", "total"
    )
    return estimates.filter(f"estimated_count >= {threshold} * total")


def device_hash_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the app log's distribution over 128 device hash buckets, plus one for the placeholder device."""
    return write_device_buckets(
        Inputs(spark, data_dir).topic("topic_log"), new_scratch_folder(spark)
    )


def hot_keys_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the devices, users and products that account for about 1% or more of the traffic for their key type."""
    inputs = Inputs(spark, data_dir)
    return find_hot_keys(
        extract_key_occurrences(inputs.topic("topic_log"), inputs.topic("topic_db"))
    )
