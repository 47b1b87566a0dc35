"""File-based tables with exactly-once micro-batch writes.

Each batch is written to a staging folder and renamed to ``batches/<compaction group>/<id>`` when complete. Writes are
idempotent: a batch replayed after a failure is skipped if its folder exists. Downstream jobs stream from the same
folders. Files are never overwritten or deleted, so readers need no locks.
"""

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tillhouse.session import cached, apply_tuning_defaults
from tillhouse.sources.folders import (
    NO_LIMIT,
    BatchLimit,
    FileSystem,
    build_file_stream_reader,
)
from tillhouse.streaming.pruning import Transform, build_key_filter, unchanged

# Number of consecutive batches merged into one folder at each compaction level. The largest is a compaction group,
# whose batches are never listed again once it is compacted. The first batch is a group of its own.
COMPACTED_RUNS = (16, 256, 4096)

# Each file of a batch spans all keys. Batches at least this large are compacted individually, so a key is in one file.
LARGE_BATCH_BYTES = 8 << 20

# Lookups read whole Parquet pages, so sorted tables use small pages. Bloom filters are sized adaptively per file.
LOOKUP_WRITE_OPTIONS = {
    "parquet.page.row.count.limit": 500,
    "parquet.bloom.filter.adaptive.enabled": True,
    "parquet.bloom.filter.max.bytes": 2 << 20,
}
# For keys whose leading column is an id rather than a time. The Bloom filter is probed for many keys at once, so it
# needs a low false positive rate. Parquet writes no Bloom filter for dictionary-encoded columns.
ID_WRITE_OPTIONS = {
    "parquet.bloom.filter.enabled": True,
    "parquet.bloom.filter.fpp": 0.0001,
    "parquet.bloom.filter.candidates.number": 10,
    "parquet.enable.dictionary": False,
}


class AppendTable:
    """An append-only table whose files are sorted by ``key``, the lookup columns."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str] = (),
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = list(key)
        self.file_format = file_format
        self._files = FileSystem(spark, path)
        apply_tuning_defaults(spark)

    def create(self) -> None:
        """Create an empty table if it does not exist. Writing a batch also creates the table."""
        self._files.make_folder(f"{self.path}/batches")

    def append(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write ``rows`` as batch ``batch_id`` unless it is already committed, and return the stored batch."""
        if not self.has_batch(batch_id):
            self._write(
                _cast_to_schema(rows, self.schema), self._batch_folder(batch_id)
            )
        self._compact(batch_id)
        return self._load([self._batch_folder(batch_id)])

    @staticmethod
    def append_split(
        rows: DataFrame, column: str, tables: Mapping[str, "AppendTable"], batch_id: int
    ) -> None:
        """Append each row to the table named by its ``column`` value, in a single pass over ``rows``."""
        pending = {
            name: table
            for name, table in tables.items()
            if not table.has_batch(batch_id)
        }
        if pending:
            first_table = next(iter(pending.values()))
            staging_path = first_table._staging_folder()
            rows.write.format(first_table.file_format).partitionBy(column).save(
                staging_path
            )
            for name, table in pending.items():
                table._files.make_folder(f"{staging_path}/{column}={name}")
                table._files.publish(
                    f"{staging_path}/{column}={name}", table._batch_folder(batch_id)
                )
        for table in tables.values():
            table._compact(batch_id)

    def read(
        self, scope: Transform = unchanged, before: int | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot ``before`` a given batch, filtered by ``scope``."""
        return scope(self._load(self._folders(end=before)))

    def lookup(self, before: int | None = None) -> DataFrame:
        """Read all rows with a query plan suited to highly selective downstream filters."""
        return self.read(before=before)

    def stream(self, limit: BatchLimit = NO_LIMIT) -> DataFrame:
        """Read the table as a stream, starting from its first batch."""
        self.create()
        reader = build_file_stream_reader(self.spark, self.schema, limit).option(
            "recursiveFileLookup", True
        )
        return reader.load(f"{self.path}/batches", format=self.file_format)

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the batch is already committed, which indicates a replay."""
        return self._files.exists(self._batch_folder(batch_id))

    def next_batch_id(self) -> int:
        """Return the next batch id, for writes outside a streaming query."""
        for group_id in reversed(self._numbers("batches")):
            if batch_ids := self._numbers(f"batches/{group_id:07d}"):
                return batch_ids[-1] + 1
        return 0

    def is_new(self, before: int | None = None) -> bool:
        """Return whether the table has no committed batches, or none ``before`` the given batch."""
        return before == 0 or not (self.has_batch(0) or self._folders(end=before))

    def _numbers(self, folder: str) -> list[int]:
        return sorted(map(int, self._files.names(f"{self.path}/{folder}")))

    def _folders(self, start: int = 0, end: int | None = None) -> list[str]:
        """Return the fewest folders that cover the batch range ``[start, end)``."""
        spans = self._runs("shelves")
        for group_id in set(self._numbers("batches")) - {
            _get_compaction_group(span_start) for span_start, _, _ in spans
        }:
            folder = f"batches/{group_id:07d}"
            spans += self._runs(f"compacted/{group_id:07d}")
            spans += [
                (batch_id, batch_id + 1, f"{folder}/{batch_id:010d}")
                for batch_id in self._numbers(folder)
            ]
        folders = []
        for span_start, span_end, folder in sorted(
            spans, key=lambda span: (span[0], -span[1])
        ):
            if span_start >= start and (end is None or span_end <= end):
                folders.append(f"{self.path}/{folder}")
                start = span_end
        return folders

    def _runs(self, folder: str) -> list[tuple[int, int, str]]:
        return [
            (*map(int, name.split("-")), f"{folder}/{name}")
            for name in self._files.names(f"{self.path}/{folder}")
        ]

    def _compact(self, batch_id: int) -> None:
        """Compact the longest run of batches ending at ``batch_id``, so reads and lookups open fewer folders and files."""
        run_length = max(
            (size for size in COMPACTED_RUNS if batch_id > 0 and batch_id % size == 0),
            default=1,
        )
        if run_length == 1 and not (
            self.key
            and self._files.size(self._batch_folder(batch_id)) >= LARGE_BATCH_BYTES
        ):
            return
        start = batch_id + 1 - run_length
        end = batch_id + 1
        parent = (
            "shelves"
            if run_length == COMPACTED_RUNS[-1]
            else f"compacted/{_get_compaction_group(batch_id):07d}"
        )
        target = f"{self.path}/{parent}/{start:010d}-{end:010d}"
        if not self._files.exists(target):
            rows = self._load(self._folders(start, end))
            rows = self._condense(rows) if run_length > 1 else rows
            self._write(
                rows.repartitionByRange(*self.key) if self.key else rows, target
            )

    def _condense(self, rows: DataFrame) -> DataFrame:
        return rows

    def _write(self, rows: DataFrame, target: str) -> None:
        staging_path = self._staging_folder()
        writer = (
            rows.sortWithinPartitions(self.key).write.options(**self._lookup_options())
            if self.key
            else rows.write
        )
        writer.format(self.file_format).save(staging_path)
        self._files.publish(staging_path, target)

    def _lookup_options(self) -> dict[str, object]:
        id_columns = [
            c for c in self.key[:1] if self.schema[c].dataType == StringType()
        ]
        return LOOKUP_WRITE_OPTIONS | {
            f"{option}#{c}": value
            for option, value in ID_WRITE_OPTIONS.items()
            for c in id_columns
        }

    def _load(self, folders: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).load(
            folders, format=self.file_format
        )

    def _batch_folder(self, batch_id: int) -> str:
        return (
            f"{self.path}/batches/{_get_compaction_group(batch_id):07d}/{batch_id:010d}"
        )

    def _staging_folder(self) -> str:
        return f"{self.path}/staging/{uuid.uuid4().hex}"


class KeyedTable(AppendTable):
    """A merge-on-read table that supports upserts and deletes by key.

    Each batch stores a changelog: new rows have ``sign`` 1, and replaced or deleted rows are retracted with
    ``sign`` -1. ``read`` nets them out. ``stream`` emits both, so a downstream sum can retract an old version by
    weighting every row by its sign. A row and its retraction share an internal ``row_id``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        file_format: str = "parquet",
    ):
        metadata_schema = StructType.fromDDL(
            "sign int, row_id struct<batch: bigint, serial: bigint>"
        )
        super().__init__(
            spark, path, StructType([*schema, *metadata_schema]), key, file_format
        )
        self.columns = schema.fieldNames()
        self._content = schema

    def read(
        self, scope: Transform = unchanged, before: int | None = None
    ) -> DataFrame:
        folders = self._folders(end=before)
        rows = scope(self._load(folders))
        if len(folders) > 1 and scope is unchanged:
            # Anti-join on row_id alone, so column pruning still applies.
            retracted_ids = self._load(folders[1:]).filter("sign < 0").select("row_id")
            rows = rows.filter("sign > 0").join(retracted_ids, "row_id", "left_anti")
        elif len(folders) > 1:
            # A row and its retraction match on every data column, so filters can safely run before netting.
            rows = self._condense(rows)
        return rows.select(self.columns)

    def lookup(self, before: int | None = None) -> DataFrame:
        # Unlike the anti-join of a plain read, netting lets the caller's filters push down to the retractions too.
        return self.read(lambda rows: rows, before)

    def stream(self, limit: BatchLimit = NO_LIMIT) -> DataFrame:
        return super().stream(limit).drop("row_id")

    def replace(
        self, rows: DataFrame, batch_id: int, scope: Transform = unchanged
    ) -> DataFrame:
        """Replace the stored rows selected by ``scope`` with ``rows`` and return the signed changes."""
        changes = _cast_to_schema(rows, self._content).selectExpr(
            "*", "1 AS sign", "NULL AS row_id"
        )
        if not self.is_new(before=batch_id):
            existing_rows = self._condense(
                scope(self._load(self._folders(end=batch_id)))
            )
            grouped = changes.unionByName(_with_sign(existing_rows, -1)).groupBy(
                self.columns
            )
            changes = grouped.agg(
                F.expr("sum(sign) AS sign"), F.expr("max(row_id) AS row_id")
            ).filter("sign <> 0")
        new_row_id = f"named_struct('batch', {batch_id}L, 'serial', monotonically_increasing_id())"
        changes_with_ids = changes.withColumn(
            "row_id", F.expr(f"if(sign > 0, {new_row_id}, row_id)")
        )
        return self.append(changes_with_ids, batch_id).drop("row_id")

    def merge(self, rows: DataFrame, batch_id: int, combine: Transform) -> DataFrame:
        """Upsert ``rows`` into the table and return the signed changes.

        ``combine`` receives the new rows unioned with the existing rows for the same keys, and returns the rows to
        store for those keys, such as the latest version or the sums.
        """
        if self.is_new(before=batch_id):
            return self.replace(combine(rows), batch_id)
        with cached(rows):
            key_filter = build_key_filter(rows.select(self.key))
            existing_rows = self.read(key_filter, before=batch_id).select(rows.columns)
            return self.replace(
                combine(rows.unionByName(existing_rows)), batch_id, key_filter
            )

    def derived_changes(
        self,
        changes: DataFrame,
        batch_id: int,
        group_by: Sequence[str],
        derive: Transform,
    ) -> DataFrame:
        """Return the signed changes to ``derive(table)`` caused by a batch's ``changes``.

        ``derive`` must process each ``group_by`` group independently.
        """
        if self.is_new(before=batch_id):
            return _with_sign(derive(changes), 1)
        key_filter = build_key_filter(changes.select(*group_by))
        current_rows = self.read(key_filter, before=batch_id + 1)
        previous_rows = self.read(key_filter, before=batch_id)
        return _with_sign(derive(current_rows), 1).unionByName(
            _with_sign(derive(previous_rows), -1)
        )

    def _condense(self, rows: DataFrame) -> DataFrame:
        return (
            rows.groupBy(*self.columns, "row_id")
            .agg(F.expr("int(sum(sign)) AS sign"))
            .filter("sign <> 0")
        )


def _get_compaction_group(batch_id: int) -> int:
    return -(-batch_id // COMPACTED_RUNS[-1])


def _cast_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    return rows.selectExpr(
        *[
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema
        ]
    )


def _with_sign(rows: DataFrame, sign: int) -> DataFrame:
    return rows.withColumn("sign", F.lit(sign))
