"""Streaming joins that handle arbitrarily late data.

Spark's stream-stream joins evict rows at the watermark and cannot update emitted results. This module persists the
inputs in Parquet instead. Each micro-batch determines which result rows its messages can affect, recomputes only those
with a regular batch join, and replaces them in a keyed table. The result therefore equals the batch join over all
data received so far, regardless of arrival order or batch boundaries.

Each side's history is a separate table sorted by its lookup columns, so a batch reads only the pages that cover its
keys and time ranges.
"""

from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.joins import UNBOUNDED, Reach
from tillhouse.operators.union import union_all
from tillhouse.session import run_in_parallel
from tillhouse.streaming.pruning import (
    Transform,
    build_key_filter,
    unchanged,
    compute_value_ranges,
    within,
)
from tillhouse.streaming.tables import AppendTable
from tillhouse.streaming.warehouse import TableSpec, Warehouse

_UNBOUNDED_MS = 1 << 62


@dataclass(frozen=True)
class JoinSide:
    """One input of a join.

    ``source`` is a stream, which several sides may share, or a table that another job maintains; its event time
    column is ``ts_ms``. ``rows`` is a row-wise transform that filters and projects the source for this side.

    For the main side, ``on`` is the key by which result rows are recomputed; the result must include these columns.
    For other sides it is the join key to the main side, and ``reach`` gives the join's time bounds on ``ts_ms``.
    """

    source: DataFrame | TableSpec
    on: Sequence[str]
    rows: Transform = unchanged
    reach: Reach = UNBOUNDED


def start_late_join(
    warehouse: Warehouse,
    target: TableSpec,
    join_fn: Callable[..., DataFrame],
    main: JoinSide,
    *others: JoinSide,
) -> StreamingQuery:
    """Start a query that incrementally maintains ``target`` as ``join_fn(main rows, *other sides' rows)``."""
    table = warehouse.table(target)
    inputs = _JoinInputs(warehouse, f"{target.name}_inputs", [main, *others])

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        is_first_batch = table.is_new(before=batch_id)
        with (
            nullcontext(batch)
            if is_first_batch and inputs.streamed_sides < 2
            else warehouse.staged(batch)
        ) as batch:
            all_main, *all_others = inputs.add(batch, batch_id)
            if is_first_batch:
                table.replace(join_fn(all_main, *all_others), batch_id)
                return

            new_main, *new_others = inputs.split(batch)

            def find_affected_rows(index: int) -> DataFrame:
                return _filter_join_candidates(
                    all_main,
                    new_others[index],
                    others[index].on,
                    others[index].reach.mirrored(),
                )

            def find_candidates(index: int) -> DataFrame:
                return _filter_join_candidates(
                    all_others[index], main_df, others[index].on, others[index].reach
                )

            affected_dfs = run_in_parallel(
                batch.sparkSession, find_affected_rows, range(len(others))
            )
            with warehouse.staged(
                union_all(*[df.select(*main.on) for df in (new_main, *affected_dfs)])
            ) as affected_keys:
                key_filter = build_key_filter(affected_keys)
                with warehouse.staged(key_filter(all_main)) as main_df:
                    candidate_dfs = run_in_parallel(
                        batch.sparkSession, find_candidates, range(len(others))
                    )
                    table.replace(
                        join_fn(main_df, *candidate_dfs), batch_id, key_filter
                    )

    return warehouse.start_batches(target.name, inputs.stream, process_batch)


def _filter_join_candidates(
    df: DataFrame, other_df: DataFrame, join_keys: Sequence[str], bounds: Reach
) -> DataFrame:
    """Filter ``df`` to rows that share a join key with ``other_df`` and lie within ``bounds`` of its time ranges."""
    keyed_df = other_df.dropna(subset=list(join_keys))
    if bounds != UNBOUNDED:
        before_ms, after_ms = (
            _UNBOUNDED_MS if bound is None else bound
            for bound in (bounds.before, bounds.after)
        )
        time_ranges = [
            (start - before_ms, end + after_ms)
            for start, end in compute_value_ranges(keyed_df, "ts_ms")
        ]
        df = df.filter(within("ts_ms", time_ranges))
    return build_key_filter(keyed_df.select(*join_keys))(df)


class _JoinInputs:
    """Unions the join sources into one stream with a struct column per source, and maintains each side's history.

    Rows from streaming sources are persisted as they arrive. A table source has its own history, so its change feed
    is only used to identify changed keys.
    """

    def __init__(self, warehouse: Warehouse, name: str, sides: Sequence[JoinSide]):
        self._warehouse = warehouse
        self._sides = sides
        source_ids = [id(side.source) for side in sides]
        self._columns = [
            f"source_{source_ids.index(source_id)}" for source_id in source_ids
        ]
        streams = [
            self._feed(side).selectExpr(f"struct(*) AS {column}")
            for column, side in dict(zip(self._columns, sides)).items()
        ]
        self.stream = union_all(*streams)
        self._histories = {
            index: AppendTable(
                warehouse.spark,
                warehouse.path(f"{name}/{index}"),
                side.rows(side.source).schema,
                side.on,
            )
            for index, side in enumerate(sides)
            if not isinstance(side.source, TableSpec)
        }
        self.streamed_sides = len(self._histories)

    def add(self, batch: DataFrame, batch_id: int) -> list[DataFrame]:
        """Persist a micro-batch and return each side's full history."""
        run_in_parallel(
            batch.sparkSession,
            lambda i: self._histories[i].append(self._part(batch, i), batch_id),
            self._histories,
        )
        return [self._everything(index) for index in range(len(self._sides))]

    def split(self, batch: DataFrame) -> list[DataFrame]:
        """Split a micro-batch into one DataFrame per side."""
        return [self._part(batch, index) for index in range(len(self._sides))]

    def _everything(self, index: int) -> DataFrame:
        if index in self._histories:
            return self._histories[index].read()
        return self._sides[index].rows(
            self._warehouse.table(self._sides[index].source).lookup()
        )

    def _feed(self, side: JoinSide) -> DataFrame:
        if not isinstance(side.source, TableSpec):
            return side.source
        return side.rows(self._warehouse.stream(side.source)).selectExpr(
            *dict.fromkeys([*side.on, "ts_ms"])
        )

    def _part(self, batch: DataFrame, index: int) -> DataFrame:
        side_df = batch.selectExpr(f"{self._columns[index]}.*").filter(
            "ts_ms IS NOT NULL"
        )
        return self._sides[index].rows(side_df) if index in self._histories else side_df
