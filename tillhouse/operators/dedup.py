"""Deduplication to one row per key.

These operators use aggregations rather than ranking window functions: with map-side partial aggregation, a hot key
sends only one row per task into the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EVENT_ORDER = ("ts_ms", "msg_id")
ARRIVAL_ORDER = ("msg_id",)


def latest(
    rows: DataFrame, key: Sequence[str], order: Sequence[str] = EVENT_ORDER
) -> DataFrame:
    """Return the last row per key, sorted by ``order``. Null keys are grouped like any other, and nulls sort first."""
    return _pick("max_by", rows, key, order)


def earliest(
    rows: DataFrame, key: Sequence[str], order: Sequence[str] = EVENT_ORDER
) -> DataFrame:
    """Return the first row per key, sorted by ``order``."""
    return _pick("min_by", rows, key, order)


def latest_per_id(changes: DataFrame, id_column: str = "id") -> DataFrame:
    """Return the latest change per id, dropping changes with a null id."""
    return latest(changes.filter(f"{id_column} IS NOT NULL"), [id_column])


def get_current_rows(changes: DataFrame, id_column: str = "id") -> DataFrame:
    """Return the current snapshot of a change log: the latest change per id, unless its ``op`` is a delete."""
    return latest_per_id(changes, id_column).filter("op <> 'd'").drop("op")


def _pick(
    agg_function: str, rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    value_columns = ", ".join(
        f"`{column}`" for column in rows.columns if column not in key
    )
    deduplicated = rows.groupBy(*key).agg(
        F.expr(
            f"{agg_function}(struct({value_columns}), struct({', '.join(order)})) AS _picked"
        )
    )
    return deduplicated.selectExpr(
        *[
            f"`{column}`" if column in key else f"_picked.`{column}`"
            for column in rows.columns
        ]
    )
