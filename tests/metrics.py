"""Helpers that measure the cost of a Spark workload from the session's task metrics."""

from collections.abc import Callable

from pyspark.sql import SparkSession


def measure_rows_read(spark: SparkSession, workload: Callable[[], object]) -> int:
    """Run ``workload`` and return the total number of input rows its tasks read."""
    context = spark.sparkContext._jsc.sc()

    def get_next_stage_id() -> int:
        return context.dagScheduler().nextStageId()

    first_stage_id = get_next_stage_id()
    workload()
    context.listenerBus().waitUntilEmpty()
    stage_ids = filter(
        spark.sparkContext.statusTracker().getStageInfo,
        range(first_stage_id, get_next_stage_id()),
    )
    return sum(
        context.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )


def measure_peak_avg_task_bytes(
    spark: SparkSession, workload: Callable[[], object]
) -> float:
    """Run ``workload`` and return the highest per-stage average of bytes read per task (files, caches and shuffles)."""
    context = spark.sparkContext._jsc.sc()
    first_stage_id = context.dagScheduler().nextStageId()
    workload()
    context.listenerBus().waitUntilEmpty()
    stage_ids = filter(
        spark.sparkContext.statusTracker().getStageInfo,
        range(first_stage_id, context.dagScheduler().nextStageId()),
    )
    stages = map(context.statusStore().lastStageAttempt, stage_ids)
    return max(
        (stage.inputBytes() + stage.shuffleReadBytes())
        / max(stage.numCompleteTasks(), 1)
        for stage in stages
    )


def measure_max_task_bytes(spark: SparkSession, workload: Callable[[], object]) -> int:
    """Run ``workload`` and return the maximum bytes read by a single task (files, caches and shuffles)."""
    context = spark.sparkContext._jsc.sc()
    first_stage_id = context.dagScheduler().nextStageId()
    workload()
    context.listenerBus().waitUntilEmpty()
    stage_ids = filter(
        spark.sparkContext.statusTracker().getStageInfo,
        range(first_stage_id, context.dagScheduler().nextStageId()),
    )
    task_lists = [
        context.statusStore().taskList(stage_id, 0, 10_000) for stage_id in stage_ids
    ]
    optional_metrics = [
        tasks.apply(i).taskMetrics()
        for tasks in task_lists
        for i in range(tasks.size())
    ]
    metrics = [option.get() for option in optional_metrics if option.isDefined()]
    return max(
        task.inputMetrics().bytesRead() + task.shuffleReadMetrics().localBytesRead()
        for task in metrics
    )
