"""Parsed CDC sources for streaming jobs, read directly from the change feed or from a shared table."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.sources.changes import (
    ChangeSelection,
    build_selection_predicate,
    get_change_schema,
    parse_changes,
)
from tillhouse.streaming.warehouse import TableSpec, Warehouse

ChangeSource = Callable[[Warehouse, Sequence[ChangeSelection]], DataFrame]


def raw_changes(
    warehouse: Warehouse, selections: Sequence[ChangeSelection]
) -> DataFrame:
    """Parse the changes matching ``selections`` directly from the change feed."""
    return parse_changes(warehouse.topic("topic_db"), *selections)


@dataclass(frozen=True)
class SharedChanges:
    """A table of the changes matching ``selections``, shared across jobs so the feed is read and parsed only once."""

    name: str
    selections: Sequence[ChangeSelection]

    @property
    def spec(self) -> TableSpec:
        return TableSpec(
            self.name, get_change_schema(self.selections), sorted_by=("source_table",)
        )

    def start(self, warehouse: Warehouse) -> StreamingQuery:
        """Start the query that parses the change feed into the shared table."""
        changes = raw_changes(warehouse, self.selections)
        return warehouse.start_batches(
            self.name, changes, warehouse.table(self.spec).append
        )

    def stream(
        self, warehouse: Warehouse, selections: Sequence[ChangeSelection]
    ) -> DataFrame:
        """Stream a subset of the shared selections, returning the same rows as ``raw_changes``."""
        return warehouse.stream(self.spec).filter(build_selection_predicate(selections))
