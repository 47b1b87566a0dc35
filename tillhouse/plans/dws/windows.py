"""Shared schema and aggregation logic for window tables.

A window row holds additive measures. Each micro-batch converts its events to deltas (*contributions*), which are
negative for retractions, and the stored rows of the affected windows are replaced with the new sums. Windows never
close, so late events are always counted.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.clock import format_window_columns, window_start
from tillhouse.streaming.warehouse import TableSpec


@dataclass(frozen=True)
class WindowTable:
    """A table that sums ``counts`` and ``amounts`` by ``dimensions`` over tumbling windows of ``length`` milliseconds.

    ``labels`` are string columns that the job looks up for each row. ``hidden`` counts are not exposed to readers.
    Amounts listed in ``rounded`` have four decimal places. They are summed exactly, and only the output is rounded.
    """

    name: str
    length: int
    dimensions: Sequence[str] = ()
    labels: Sequence[str] = ()
    counts: Sequence[str] = ()
    amounts: Sequence[str] = ()
    hidden: Sequence[str] = ()
    rounded: Sequence[str] = ()

    @property
    def measures(self) -> list[str]:
        return [*self.counts, *self.amounts, *self.hidden]

    @property
    def _sums(self) -> dict[str, str]:
        """Map each measure to the column that stores its sum."""
        return {
            name: f"exact_{name}" if name in self.rounded else name
            for name in self.measures
        }

    @property
    def spec(self) -> TableSpec:
        columns = [
            *[
                f"{name} string"
                for name in ("stt", *self.dimensions, "edt", "cur_date", *self.labels)
            ],
            *[f"{name} bigint" for name in self.counts],
            *[f"{name} decimal(38,2)" for name in self.amounts],
        ]
        internal_columns = [f"{name} bigint" for name in ("window_ms", *self.hidden)]
        internal_columns += [
            f"{self._sums[name]} decimal(38,4)" for name in self.rounded
        ]
        return TableSpec(
            self.name,
            ", ".join(columns),
            ("window_ms", *self.dimensions),
            ", ".join(internal_columns),
        )

    def contributions(self, events: DataFrame, time: str, **measures: str) -> DataFrame:
        """Convert each event to a delta for the window containing its ``time``.

        ``measures`` maps measure names to SQL expressions. Omitted measures default to 0.
        """
        delta_exprs = [
            f"{measures.get(name, 0)} AS {column}"
            for name, column in self._sums.items()
        ]
        return events.withColumn(
            "window_ms", window_start(time, self.length)
        ).selectExpr("window_ms", *self.dimensions, *delta_exprs)

    def add_up(self, deltas: DataFrame) -> DataFrame:
        """Aggregate deltas into rows with formatted window columns, dropping windows that are fully retracted."""
        aggregates = [
            F.expr(f"coalesce(sum({name}), 0) AS {name}")
            for name in self._sums.values()
        ]
        totals = deltas.groupBy("window_ms", *self.dimensions).agg(*aggregates)
        any_nonzero = " OR ".join(f"{name} <> 0" for name in self._sums.values())
        rounded_amounts = {name: F.round(self._sums[name], 2) for name in self.rounded}
        return totals.filter(any_nonzero).withColumns(
            format_window_columns("window_ms", self.length) | rounded_amounts
        )
