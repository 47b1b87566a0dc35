"""Deduplication of redelivered messages, with no limit on how late a duplicate can arrive."""

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.clock import MINUTE, window_start
from tillhouse.operators.dedup import ARRIVAL_ORDER, earliest
from tillhouse.session import cached
from tillhouse.sources.app_log import SIGNED_OUT_UID, parse_log_records
from tillhouse.sources.changes import IS_CHANGE, parse_envelopes
from tillhouse.sources.payloads import string_struct_type
from tillhouse.streaming.pruning import compute_value_ranges, within
from tillhouse.streaming.warehouse import TableSpec, Warehouse

# Candidate row key fields, in order of precedence.
ROW_KEY_FIELDS = ("id", "uid", "dic_code")

DISTINCT_CHANGES = TableSpec(
    "ods_distinct_changes",
    "source_table string, row_key string, ts_ms bigint, msg_id bigint, op string, payload string",
    key=("ts_ms", "source_table", "row_key"),
)
DISTINCT_EVENTS = TableSpec(
    "ods_distinct_events",
    "uid string, ts bigint, msg_id bigint",
    bookkeeping="minute_ms bigint, fingerprint binary",
    sorted_by=("minute_ms",),
)


def get_keyed_changes(messages: DataFrame) -> DataFrame:
    """Return the changes with a non-null ``row_key``, including their raw message columns."""
    changes = parse_envelopes(messages, string_struct_type(ROW_KEY_FIELDS)).filter(
        IS_CHANGE
    )
    key_fields_sql = ", ".join(
        f"if(op = 'd', before, after).{field}" for field in ROW_KEY_FIELDS
    )
    keyed = changes.selectExpr(
        "source_table",
        f"coalesce({key_fields_sql}) AS row_key",
        "ts_ms",
        "op",
        *messages.columns,
    )
    return keyed.filter("row_key IS NOT NULL")


def start_change_dedup(warehouse: Warehouse) -> StreamingQuery:
    """Start a stream that deduplicates changes by table, row key and event time, keeping the first to arrive."""
    deduplicate = partial(earliest, key=DISTINCT_CHANGES.key, order=ARRIVAL_ORDER)
    changes = get_keyed_changes(warehouse.topic("topic_db")).select(
        DISTINCT_CHANGES.column_names()
    )
    return warehouse.start_merge(DISTINCT_CHANGES, changes, deduplicate)


def required_hash_bits(expected_count: int, error_rate: float) -> int:
    """Return the hash bits needed to cap a new value's collision probability at ``error_rate``."""
    if (
        expected_count < 1
        or not 0 < error_rate < 1
        or expected_count / error_rate > 2**64
    ):
        raise ValueError(
            f"No 64-bit fingerprint tells {expected_count} values apart at an error rate of {error_rate}."
        )
    return math.ceil(math.log2(expected_count / error_rate))


def start_event_dedup(
    warehouse: Warehouse, expected_per_minute: int = 10**8, error_rate: float = 1e-4
) -> StreamingQuery:
    """Start a stream that deduplicates the app log by user and event time.

    Previously seen keys are identified by the shortest hash the settings allow, so each batch is checked against one
    narrow column, pruned to the minutes it covers. Duplicates are always dropped; a new key is mistaken for a
    duplicate with probability at most ``error_rate``.
    """
    table = warehouse.table(DISTINCT_EVENTS)
    dedup_key = ["minute_ms", "fingerprint"]
    unused_bits = 64 - required_hash_bits(expected_per_minute, error_rate)
    fingerprint = F.expr(f"unhex(hex(xxhash64(uid, ts) >>> {unused_bits}))")
    events = (
        parse_log_records(warehouse.topic("topic_log"), ["uid"])
        .fillna({"uid": SIGNED_OUT_UID})
        .withColumns(
            {"minute_ms": window_start("ts", MINUTE), "fingerprint": fingerprint}
        )
    )

    def append_new_events(batch: DataFrame, batch_id: int) -> None:
        deduped = earliest(batch, dedup_key, ARRIVAL_ORDER)
        if table.is_new(before=batch_id):
            table.append(deduped, batch_id)
            return
        with cached(deduped):
            existing = table.read(before=batch_id).filter(
                within("minute_ms", compute_value_ranges(deduped, "minute_ms"))
            )
            table.append(deduped.join(existing, dedup_key, "left_anti"), batch_id)

    return warehouse.start_batches(DISTINCT_EVENTS.name, events, append_new_events)


def change_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated change feed: one message per table, row key and event time."""
    return (
        Warehouse.scratch(spark, data_dir)
        .run(start_change_dedup)
        .read(DISTINCT_CHANGES)
        .drop("payload")
    )


def log_dedup_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the app log deduplicated by user and event time. A tiny fraction may be lost to hash collisions."""
    return (
        Warehouse.scratch(spark, data_dir).run(start_event_dedup).read(DISTINCT_EVENTS)
    )
