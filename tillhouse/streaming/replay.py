"""Replay a recorded topic through streaming jobs with its original micro-batch boundaries.

Watermarks only advance between batches, so a replay shows which rows a live job would have dropped, and how its
state and tables would have grown. The ``batch_cuts`` table holds the batch boundary timestamps.
"""

from collections.abc import Iterator
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.session import SMALL_ROW_GROUP_OPTIONS, new_scratch_folder
from tillhouse.sources.folders import FileSystem
from tillhouse.streaming.warehouse import Stage, Warehouse


def with_batch_number(messages: DataFrame, boundaries_df: DataFrame) -> DataFrame:
    """Add a ``batch`` column: the number of ``cut_at`` boundaries at or before the message's arrival time."""
    boundaries = F.lit(
        [ts for (ts,) in boundaries_df.select(F.unix_micros("cut_at")).collect()]
    ).cast("array<bigint>")
    return messages.withColumn(
        "batch",
        F.size(F.filter(boundaries, lambda ts: ts <= F.unix_micros("arrived_at"))),
    )


def iter_replay_batches(warehouse: Warehouse, topic: str) -> Iterator[Warehouse]:
    """Publish the topic's non-empty batches in order, yielding after each a copy of ``warehouse`` that reads them.

    Messages are partitioned into one scratch folder per batch in a single pass, without a shuffle. Each batch is
    published with one rename and consumed as a whole. An empty topic yields once, with no input.
    """
    inputs = warehouse.inputs
    scratch_path = new_scratch_folder(warehouse.spark)
    fs = FileSystem(warehouse.spark, scratch_path)
    pending_path = f"{scratch_path}/waiting"
    batched_df = with_batch_number(inputs.topic(topic), inputs.lookup("batch_cuts"))
    batched_df.write.options(**SMALL_ROW_GROUP_OPTIONS).partitionBy("batch").parquet(
        pending_path
    )

    replay_inputs = replace(
        inputs, elsewhere={**inputs.elsewhere, topic: f"{scratch_path}/delivered/*"}
    )
    replay_warehouse = replace(
        warehouse, inputs=replay_inputs, files_per_batch=None, bytes_per_batch=None
    )
    batch_ids = sorted(
        int(name.removeprefix("batch="))
        for name in fs.names(pending_path)
        if name.startswith("batch=")
    )
    for batch_id in batch_ids:
        fs.publish(
            f"{pending_path}/batch={batch_id}", f"{scratch_path}/delivered/{batch_id}"
        )
        yield replay_warehouse
    if not batch_ids:
        yield replay_warehouse


def replay(warehouse: Warehouse, topic: str, *stages: Stage) -> Warehouse:
    """Run ``stages`` for each batch from ``iter_replay_batches``. Every job stops and resumes between batches."""
    for replay_warehouse in iter_replay_batches(warehouse, topic):
        replay_warehouse.run(*stages)
    return warehouse
