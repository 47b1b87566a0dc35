"""Per-key state in Spark's state store, so each batch fetches only its own keys instead of scanning history.

``track_first_seen`` and ``track_distinct_values`` retain state indefinitely. They are aggregations without a
watermark, so rows are partially aggregated before the shuffle and a hot key reaches its store once per task.
``track_previous_rows`` expires state after a TTL.
"""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tillhouse.functions.clock import MINUTE
from tillhouse.session import session_settings
from tillhouse.streaming.warehouse import Warehouse

# State is stored on the executors' disks, and only its changelog is written to the checkpoint after each batch.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# current_timestamp() is fixed per micro-batch, even on replay, so it identifies the batch a row arrived in.
_IS_NEW_KEY = "min(_batch) = max(_batch)"


def start_stateful_batches(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    batch_fn: Callable[[DataFrame, int], object],
    mode: str = "update",
) -> StreamingQuery:
    """Like ``Warehouse.start_batches``, but for a stateful stream backed by RocksDB.

    State is committed by evaluating the batch, so ``batch_fn`` must consume it fully, even with nothing to write.
    """
    # Every state partition commits its own store in each batch, so default to one partition per core.
    spark = warehouse.spark
    partitions_conf = "spark.sql.shuffle.partitions"
    state_partitions = spark.conf.get(
        partitions_conf, str(spark.sparkContext.defaultParallelism)
    )
    with session_settings(spark, {**STATE_SETTINGS, partitions_conf: state_partitions}):
        return warehouse.start(
            name, stream.writeStream.outputMode(mode).foreachBatch(batch_fn)
        )


def use_batch_shuffle_settings(
    warehouse: Warehouse, batch: DataFrame
) -> AbstractContextManager[None]:
    """Temporarily apply the warehouse session's shuffle settings downstream of a stateful ``batch``.

    Otherwise shuffles use the state's partition count regardless of batch size, and adaptive execution is disabled.
    """
    conf_keys = ("spark.sql.adaptive.enabled", "spark.sql.shuffle.partitions")
    return session_settings(
        batch.sparkSession, {name: warehouse.spark.conf.get(name) for name in conf_keys}
    )


def commit_state(batch: DataFrame) -> None:
    """Evaluate a replayed batch that has nothing left to write, so that its state is committed."""
    batch.write.format("noop").save(mode="append")


def track_first_seen(stream: DataFrame, key: str, order: str) -> DataFrame:
    """Return the earliest row so far, by ``order``, for each key in a batch. Tied rows must be exact duplicates.

    ``has_moved`` flags keys that were seen in an earlier batch but whose earliest row arrived in the current one.
    """
    first_values = [
        F.min_by(name, order).alias(name) for name in stream.columns if name != key
    ]
    origin_batch = F.expr(
        f"if({_IS_NEW_KEY}, NULL, min_by(_batch, {order})) AS _origin"
    )
    first_rows = (
        stream.withColumn("_batch", F.current_timestamp())
        .groupBy(key)
        .agg(*first_values, origin_batch)
    )
    return first_rows.withColumn(
        "has_moved", F.expr("_origin <=> current_timestamp()")
    ).drop("_origin")


def track_distinct_values(stream: DataFrame, key: str, value_column: str) -> DataFrame:
    """Track each key's distinct non-null values, which must fit in a single row. See ``get_changed_sets``."""
    # Besides its set, each key has one state entry per value, which shows whether an earlier batch contained it.
    entries = stream.select(key, value_column, F.current_timestamp().alias("_batch"))
    by_entry = entries.selectExpr(
        "*", f"explode(array({value_column}, NULL)) AS entry"
    ).groupBy(key, "entry")
    return by_entry.agg(
        F.expr(f"collect_set(if(entry IS NULL, {value_column}, NULL)) AS seen"),
        F.expr(f"{_IS_NEW_KEY} AS is_added"),
    )


def get_changed_sets(batch: DataFrame, key: str) -> DataFrame:
    """Return keys that gained values in a ``track_distinct_values`` batch, with sorted ``before`` and ``after`` sets."""
    value_sets = batch.groupBy(key).agg(
        F.expr("sort_array(flatten(collect_list(seen))) AS after"),
        F.expr("collect_list(if(is_added, entry, NULL)) AS added"),
    )
    return value_sets.where("size(added) > 0").selectExpr(
        key, "array_except(after, added) AS before", "after"
    )


def track_previous_rows(
    stream: DataFrame,
    key: str,
    order: str,
    clock: str,
    ttl_ms: int,
    tolerance_ms: int = MINUTE,
) -> DataFrame:
    """Return the latest row from earlier batches, by ``order``, for each key in a batch.

    ``clock`` is a column of epoch milliseconds, and may go backwards by less than ``tolerance_ms`` between batches. A
    row is retained for at least ``ttl_ms`` on that clock, and its key is evicted once no later batch can need it.
    """
    margin_ms = ttl_ms + tolerance_ms

    def select_boundary_rows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # A row far from both ends of the batch's time range cannot directly follow or precede a row of another batch.
        for batch in batches:
            pdf = batch.select([key, order, clock]).to_pandas()
            is_interior = pdf[clock].between(
                pdf[clock].min() + margin_ms, pdf[clock].max() - margin_ms
            )
            yield batch.take(
                pdf[~is_interior].groupby(key)[order].idxmax().to_numpy("int64")
            )

    def update_state(
        _: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        previous = [tuple(state.get)] if state.exists else []
        candidates = [
            max(zip(pdf[order].tolist(), pdf[clock].tolist(), pdf["packed"]))
            for pdf in pdfs
        ]
        state.update(latest := max(previous + candidates))
        state.setTimeoutTimestamp(
            max(latest[1] + ttl_ms, state.getCurrentWatermarkMs() + 1)
        )
        for *_, row_json in previous:
            yield pd.DataFrame({"packed": [row_json]})

    boundary_rows = stream.mapInArrow(select_boundary_rows, stream.schema).selectExpr(
        key,
        order,
        clock,
        f"timestamp_millis({clock}) AS _time",
        "to_json(struct(*)) AS packed",
    )
    by_key = boundary_rows.withWatermark(
        "_time", f"{tolerance_ms} milliseconds"
    ).groupBy(key)
    previous_rows = by_key.applyInPandasWithState(
        update_state,
        "packed string",
        "position long, clock long, packed string",
        "update",
        GroupStateTimeout.EventTimeTimeout,
    )
    return previous_rows.select(F.inline(F.array(F.from_json("packed", stream.schema))))
