"""Session defaults and scratch space on the cluster's shared storage."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression slows down each micro-batch's planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Dozens of jobs rerun the same plans every batch; at the default size, their generated code is evicted in between.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Parquet pushes down IN lists up to this length value by value; longer lists are pushed down only as a min/max range.
IN_LIST_LENGTH = 256

# Settings that the jobs apply to any session that doesn't already set them.
TUNING_DEFAULTS = {
    # Keep the last value of a duplicate JSON key; by default Spark rejects the whole message.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # This acts as the minimum file split size, and 512 KB of compressed JSON is enough parsing work for one task.
    "spark.sql.files.openCostInBytes": str(512 << 10),
    # Compressed JSON expands many times when read or cached, so a backlog should produce more splits, not larger ones.
    "spark.sql.files.maxPartitionBytes": str(16 << 20),
    # Optimize skewed joins even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.pushdown.inFilterThreshold": str(IN_LIST_LENGTH),
}

# Each row group is read by a single task, so intermediate files use small row groups for read parallelism.
SMALL_ROW_GROUP_OPTIONS = {"parquet.block.size": 2 << 20}

MAX_LOCAL_ROWS = 10_000
MAX_PARALLEL_JOBS = 8

# Folders created by ``materialize`` during the innermost active ``materialize_and_clean_up`` call.
_intermediate_folders: ContextVar[list[str]] = ContextVar("intermediates")


def build_session(
    app_name: str = "tillhouse", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings. Job results don't depend on these settings."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SESSION_DEFAULTS, **(conf or {})})
        .getOrCreate()
    )


def apply_tuning_defaults(spark: SparkSession) -> None:
    """Apply each setting in ``TUNING_DEFAULTS`` that isn't already set on the session."""
    for name, value in TUNING_DEFAULTS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def new_scratch_folder(spark: SparkSession) -> str:
    """The path of a new folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave that setting out; it gets a temporary folder that lasts as long as the process.
    """
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        root = f"file://{_get_local_scratch_dir().name}"
    return f"{root.rstrip('/')}/tillhouse-{uuid.uuid4().hex}"


@cache
def _get_local_scratch_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="tillhouse-", ignore_cleanup_errors=True)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch Parquet and read them back.

    This truncates the lineage in a way that survives executor loss, and lets several consumers share one JSON parse
    while still benefiting from column pruning.
    """
    spark = rows.sparkSession
    folder = new_scratch_folder(spark)
    rows.write.parquet(folder)
    _intermediate_folders.get([]).append(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def materialize_and_clean_up(
    compute: Callable[[], DataFrame],
    store: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Persist the result of ``compute`` with ``store``, then delete the intermediate tables ``compute`` materialized.

    Only folders created during this call are deleted, and nothing is deleted if ``compute`` or ``store`` fails.
    """
    token = _intermediate_folders.set(created_folders := [])
    try:
        df = compute()
    finally:
        _intermediate_folders.reset(token)
    result = store(df)
    _delete_folders(df.sparkSession, created_folders)
    return result


@contextmanager
def staged(rows: DataFrame, parent: str) -> Iterator[DataFrame]:
    """Stage ``rows`` as Parquet in a new folder under ``parent``, and delete the folder on exit.

    Unlike a cache, the copy is compressed, supports column pruning, is read in splits of bounded size, and has no
    more partitions than its size requires. It also truncates the lineage for downstream plans.
    """
    spark = rows.sparkSession
    folder = f"{parent}/{uuid.uuid4().hex}"
    rows.write.options(**SMALL_ROW_GROUP_OPTIONS).parquet(folder)
    try:
        yield spark.read.schema(rows.schema).parquet(folder)
    finally:
        _delete_folders(spark, [folder])


def _delete_folders(spark: SparkSession, folders: Iterable[str]) -> None:
    for folder in map(getattr(spark._jvm, "org.apache.hadoop.fs.Path"), folders):
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows``. Without file statistics, the estimate is very large."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def collect_if_small(rows: DataFrame, limit: int = MAX_LOCAL_ROWS) -> DataFrame | None:
    """Collect ``rows`` into a local relation, or return ``None`` if the row count exceeds ``limit``.

    Spark knows the exact size of a local relation when planning a join, so it avoids shuffling the other side.
    """
    arrow_table = rows.limit(limit + 1).toArrow()
    return (
        rows.sparkSession.createDataFrame(arrow_table, rows.schema)
        if arrow_table.num_rows <= limit
        else None
    )


def run_in_parallel[In, Out](
    spark: SparkSession, action: Callable[[In], Out], items: Iterable[In]
) -> list[Out]:
    """Run ``action`` on the items concurrently. Stopping the calling streaming query also cancels their Spark jobs."""
    with ThreadPoolExecutor(MAX_PARALLEL_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` and unpersist them on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings``. A stream started inside the block keeps them, as it runs on a cloned session."""
    previous = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
