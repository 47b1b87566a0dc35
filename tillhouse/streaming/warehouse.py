"""Table specs and the input, output, checkpoint and trigger configuration for streaming jobs."""

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tillhouse.session import cached, estimate_size_bytes, new_scratch_folder, staged
from tillhouse.sources.connectors import KafkaConnector, to_upsert_records
from tillhouse.sources.folders import BatchLimit, FileSystem
from tillhouse.sources.inputs import Inputs
from tillhouse.streaming.pruning import Transform, unchanged
from tillhouse.streaming.tables import AppendTable, KeyedTable

Job = Callable[["Warehouse"], StreamingQuery]
Stage = Job | Sequence[Job]

MAX_BYTES_PER_BATCH = 256 << 30

# Batches up to this size need only one or two tasks, so staging them to disk is not worth the file overhead.
SMALL_BATCH_BYTES = 1 << 20


@dataclass(frozen=True)
class TableSpec:
    """Definition of a stored table. Tables with a ``key`` are upserted; tables without one are append-only.

    ``bookkeeping`` columns are internal to the job; readers see only ``columns``, for rows matching the ``visible``
    predicate. Files are sorted by the key, or by ``sorted_by`` in append-only tables. If later rows revise earlier
    ones, ``settle`` merges those revisions on read.
    """

    name: str
    columns: str
    key: Sequence[str] = ()
    bookkeeping: str = ""
    visible: str = "true"
    file_format: str = "parquet"
    sorted_by: Sequence[str] = ()
    settle: Transform = unchanged

    def column_names(self) -> list[str]:
        return StructType.fromDDL(self.columns).fieldNames()

    def open(self, spark: SparkSession, output_dir: str) -> AppendTable | KeyedTable:
        """Open the table under ``output_dir`` with its full schema, including internal columns."""
        path = f"{output_dir}/{self.name}"
        schema = StructType.fromDDL(
            ", ".join(filter(None, [self.columns, self.bookkeeping]))
        )
        if self.key:
            return KeyedTable(spark, path, schema, self.key, self.file_format)
        return AppendTable(spark, path, schema, self.sorted_by, self.file_format)

    def read(self, spark: SparkSession, output_dir: str) -> DataFrame:
        """Read the current snapshot with revisions applied, returning only visible rows and public columns."""
        stored_df = self.open(spark, output_dir).read()
        return (
            self.settle(stored_df).filter(self.visible).selectExpr(*self.column_names())
        )


@dataclass(frozen=True)
class Warehouse:
    """Runs streaming jobs that share inputs, an output directory and a checkpoint directory.

    Without a ``trigger_interval``, each job processes the available data and stops; restarting it with the same
    directories resumes from its checkpoint. With an interval such as ``"5 seconds"``, jobs run until stopped.

    File source backlogs are processed in micro-batches limited by ``files_per_batch`` if set, otherwise by
    ``bytes_per_batch``. This bounds how much data a job caches and how much it reprocesses after a failure.
    """

    inputs: Inputs
    output_dir: str
    progress_dir: str
    trigger_interval: str | None = None
    files_per_batch: int | None = None
    bytes_per_batch: int | None = MAX_BYTES_PER_BATCH

    @classmethod
    def scratch(cls, spark: SparkSession, input_dir: str) -> "Warehouse":
        """Create an empty warehouse in the session's scratch space."""
        scratch_dir = new_scratch_folder(spark)
        return cls(
            Inputs(spark, input_dir), f"{scratch_dir}/tables", f"{scratch_dir}/progress"
        )

    @property
    def spark(self) -> SparkSession:
        return self.inputs.spark

    def topic(self, name: str) -> DataFrame:
        """Read an input topic as a stream."""
        return self.inputs.stream(
            name, BatchLimit(self.files_per_batch, self.bytes_per_batch)
        )

    def lookup(self, name: str) -> DataFrame:
        """Read the current snapshot of a lookup table. Jobs call this in every micro-batch to pick up updates."""
        return self.inputs.lookup(name)

    def path(self, name: str) -> str:
        """Return the output directory for ``name``."""
        return f"{self.output_dir}/{name}"

    def table(self, spec: TableSpec) -> AppendTable | KeyedTable:
        """Open a stored table with its full schema, for the jobs that maintain it."""
        return spec.open(self.spark, self.output_dir)

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the current snapshot of a stored table."""
        return spec.read(self.spark, self.output_dir)

    def stream(self, spec: TableSpec) -> DataFrame:
        """Read a stored table as a stream. Rows from keyed tables include a ``sign`` column."""
        return self.table(spec).stream(
            BatchLimit(self.files_per_batch, self.bytes_per_batch)
        )

    def staged(self, df: DataFrame) -> AbstractContextManager[DataFrame]:
        """Materialize ``df`` in the warehouse's staging directory for reuse within a ``with`` block."""
        return staged(df, self.path("staging"))

    def computed_once(self, batch_df: DataFrame) -> AbstractContextManager[DataFrame]:
        """Materialize ``batch_df`` for reuse: cache it if it is known to be small, otherwise stage it to disk.

        Caching preserves the input partitioning, so a single task would receive an entire uncompressed row group.
        """
        return (
            cached(batch_df)
            if estimate_size_bytes(batch_df) <= SMALL_BATCH_BYTES
            else self.staged(batch_df)
        )

    def start(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        """Start a streaming query with its checkpoint stored under ``name``."""
        self._check_progress(name)
        trigger = (
            {"processingTime": self.trigger_interval}
            if self.trigger_interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", f"{self.progress_dir}/{name}")
            .trigger(**trigger)
            .start()
        )

    def start_batches(
        self, name: str, stream: DataFrame, func: Callable[[DataFrame, int], object]
    ) -> StreamingQuery:
        """Start a ``foreachBatch`` query that calls ``func`` with each micro-batch and its batch ID."""
        return self.start(name, stream.writeStream.foreachBatch(func))

    def start_merge(
        self,
        spec: TableSpec,
        stream: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> StreamingQuery:
        """Start a streaming query that merges each micro-batch into a keyed table; see ``KeyedTable.merge``."""
        table = self.table(spec)
        return self.start_batches(
            spec.name, stream, lambda df, batch_id: table.merge(df, batch_id, merge_fn)
        )

    def start_publishing(
        self, spec: TableSpec, kafka: KafkaConnector
    ) -> StreamingQuery:
        """Publish a keyed table to the compacted Kafka topic of the same name. Replayed batches are safely resent."""
        # With no file limit, a row's retraction and its new version always arrive in the same micro-batch.
        changes_df = self.table(spec).stream()
        return self.start_batches(
            f"{spec.name}_kafka",
            changes_df,
            lambda df, _: kafka.send(to_upsert_records(df, spec.key, spec.name)),
        )

    def run(self, *stages: Stage) -> "Warehouse":
        """Run stages in the given order, upstream first. A stage is a single job or a group of concurrent jobs.

        With a ``trigger_interval``, all jobs start at once. If one fails, the rest are stopped and its error is raised.
        """
        job_groups = [[stage] if callable(stage) else list(stage) for stage in stages]
        if self.trigger_interval:
            job_groups = [[job for group in job_groups for job in group]]
        for group in job_groups:
            self._run_together(group)
        return self

    def _check_progress(self, name: str) -> None:
        """Raise if a previously run job has no checkpoint, as its new batch IDs would collide with existing ones."""
        marker = self.path(f"_jobs/{name}")
        checkpoint = f"{self.progress_dir}/{name}"
        output_fs = FileSystem(self.spark, marker)
        checkpoint_fs = FileSystem(self.spark, checkpoint)
        if output_fs.exists(marker) and not checkpoint_fs.exists(checkpoint):
            raise ValueError(
                f"Job {name} has written to {self.output_dir}, but its progress is not in {checkpoint}."
            )
        checkpoint_fs.make_folder(checkpoint)
        output_fs.make_folder(marker)

    def _run_together(self, jobs: Sequence[Job]) -> None:
        queries = []
        try:
            for job in jobs:
                queries.append(job(self))
            while not all([query.awaitTermination(1) for query in queries]):
                continue
        finally:
            for query in queries:
                query.stop()
