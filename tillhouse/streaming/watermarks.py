"""Helpers for stateful streaming jobs that use a watermark to bound their state."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.clock import MINUTE
from tillhouse.functions.values import epoch_ms_or_seconds
from tillhouse.streaming.pruning import Transform, unchanged
from tillhouse.streaming.state import commit_state, start_stateful_batches
from tillhouse.streaming.warehouse import TableSpec, Warehouse

# Default limit on how far a producer's clock may run ahead of the broker's.
MAX_CLOCK_SKEW_MS = MINUTE


def with_event_time(
    stream: DataFrame,
    *times: str,
    tolerance_ms: int,
    max_ahead_ms: int = MAX_CLOCK_SKEW_MS,
    name: str = "event_time",
) -> DataFrame:
    """Add an event timestamp from the first parseable epoch in ``times``, with a watermark delay of ``tolerance_ms``.

    Events timestamped more than ``max_ahead_ms`` after their ``arrived_at`` indicate clock skew. They are dropped
    because they would advance the watermark past subsequent events.
    """
    event_ms = F.coalesce(*map(epoch_ms_or_seconds, times))
    valid_df = stream.filter(
        event_ms <= F.unix_millis("arrived_at") + max_ahead_ms
    ).drop("arrived_at")
    return valid_df.withColumn(name, F.timestamp_millis(event_ms)).withWatermark(
        name, f"{tolerance_ms} milliseconds"
    )


def start_stateful(
    warehouse: Warehouse,
    target: TableSpec,
    stream: DataFrame,
    mode: str = "append",
    transform: Transform = unchanged,
) -> StreamingQuery:
    """Start a RocksDB-backed query that appends each transformed micro-batch to ``target`` with its ``batch_id``."""
    table = warehouse.table(target)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            commit_state(batch_df)
        table.append(
            transform(batch_df).withColumn("batch_id", F.lit(batch_id)), batch_id
        )

    return start_stateful_batches(warehouse, target.name, stream, process_batch, mode)
