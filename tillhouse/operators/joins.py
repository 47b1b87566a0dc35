"""Equi-joins and temporal joins that tolerate key skew on either side.

Both sides of a temporal join must use the same name for their event time column. The matching right row is returned
as a single struct column, so the other column names may overlap.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.clock import HOUR
from tillhouse.operators.running import (
    RunningAggregate,
    with_running_aggregates,
    with_time_chunks,
)
from tillhouse.session import MAX_LOCAL_ROWS, collect_if_small


@dataclass(frozen=True)
class Reach:
    """Inclusive time range, relative to a left row, in which right rows match. ``None`` means unbounded."""

    before: int | None = None
    after: int | None = None

    @classmethod
    def within(cls, tolerance: int) -> "Reach":
        return cls(tolerance, tolerance)

    @property
    def span(self) -> int:
        """The length of a bounded range, including both endpoints."""
        return self.before + self.after + 1

    @property
    def slot(self) -> str:
        """SQL for the time bucket of a right row's ``ts_ms``, using buckets of width ``span``."""
        return f"ts_ms div {self.span}"

    @property
    def slots(self) -> str:
        """SQL that explodes a left row into the one or two time buckets that its range overlaps."""
        return f"explode(sequence((ts_ms - {self.before}) div {self.span}, (ts_ms + {self.after}) div {self.span}))"

    def covers(self, right_time_col: str) -> str:
        """Return a SQL predicate that checks whether ``right_time_col`` is in range of the left row's ``ts_ms``."""
        return (
            f"{right_time_col} BETWEEN ts_ms - {self.before} AND ts_ms + {self.after}"
        )

    def mirrored(self) -> "Reach":
        """Return the range with ``before`` and ``after`` swapped, i.e. relative to the right row."""
        return Reach(self.after, self.before)


UNBOUNDED = Reach()
AS_OF = Reach(after=0)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup that was aggregated by the join keys.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle. Without the
    rebalance hint, the aggregated side would reuse its existing partitioning. Spark still broadcasts a small lookup.
    """
    return df.join(lookup_df.hint("rebalance"), list(join_keys), how)


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, by: str, num_salts: int = 1024
) -> DataFrame:
    """Left join with every key, skewed or not, salted by a hash of column ``by`` to spread it across tasks.

    ``df`` is read twice, so that each ``lookup_df`` row is replicated only for the salts that occur with its key.
    """
    salted_df = df.withColumn("_salt", F.pmod(F.xxhash64(by), F.lit(num_salts)))
    replicated_df = (
        salted_df.select(join_key, "_salt").distinct().join(lookup_df, join_key)
    )
    return salted_df.join(replicated_df, [join_key, "_salt"], "left").drop("_salt")


def semi_join(left_df: DataFrame, right_df: DataFrame, join_key: str) -> DataFrame:
    """Return the rows of ``left_df`` whose join key exists in ``right_df``."""
    return lookup_join(
        left_df, right_df.select(join_key).distinct(), [join_key], "left_semi"
    )


def broadcast_join_if_small(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    max_rows: int = MAX_LOCAL_ROWS,
    how: str = "inner",
) -> DataFrame:
    """Join a lookup whose size Spark would overestimate. Avoids shuffling ``df`` for lookups of up to ``max_rows``."""
    local_df = collect_if_small(lookup_df, max_rows)
    return (
        lookup_join(df, lookup_df, join_keys, how)
        if local_df is None
        else df.join(local_df, list(join_keys), how)
    )


def interval_join(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    time_range: Reach,
    alias: str,
) -> DataFrame:
    """Join each left row to every right row with the same key whose ``ts_ms`` is within a bounded ``time_range``.

    Time is split into buckets as wide as the range, and the bucket is added to the join key. Each row is compared
    with at most two buckets instead of its key's full history, and a hot key is spread across its active buckets.
    """
    left = left_df.selectExpr("*", f"{time_range.slots} AS _slot")
    right = right_df.selectExpr(
        *join_keys,
        f"{time_range.slot} AS _slot",
        f"{_build_struct_sql(right_df, join_keys)} AS {alias}",
    )
    return (
        left.join(right, [*join_keys, "_slot"])
        .filter(time_range.covers(f"{alias}.ts_ms"))
        .drop("_slot")
    )


def join_distinct_values_in_range(
    df: DataFrame, events_df: DataFrame, join_keys: Sequence[str], time_range: Reach
) -> DataFrame:
    """Join each distinct row to each distinct value that occurs for its key within a bounded ``time_range``.

    A value consists of all ``events_df`` columns except the join keys and ``ts_ms``. The range is as wide as a time
    bucket, so it covers one end of every bucket it overlaps: a value is in range if and only if its first or last
    occurrence in such a bucket is. Only those two timestamps are joined, however often the value occurs.
    """
    value_cols = [
        column for column in events_df.columns if column not in (*join_keys, "ts_ms")
    ]
    bounds_df = events_df.groupBy(
        *join_keys, *value_cols, F.expr(f"{time_range.slot} AS _slot")
    ).agg(F.expr("min(ts_ms) AS _first"), F.expr("max(ts_ms) AS _last"))
    joined_df = (
        df.distinct()
        .selectExpr("*", f"{time_range.slots} AS _slot")
        .join(bounds_df, [*join_keys, "_slot"])
    )
    return (
        joined_df.filter(
            f"{time_range.covers('_first')} OR {time_range.covers('_last')}"
        )
        .select(*df.columns, *value_cols)
        .distinct()
    )


def join_latest(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    time_range: Reach,
    alias: str,
    how: str = "inner",
    time: str = "ts_ms",
) -> DataFrame:
    """As-of join each left row to the latest right row within ``time_range``, breaking ties by highest ``msg_id``.

    Candidate pairs are never generated. The distinct lookup timestamps are unioned with the right rows into one
    timeline per key, which is scanned in bounded time chunks, and the matches are joined back to the left rows.
    """
    return _asof_join(
        left_df, right_df, join_keys, time_range, alias, how, time, direction=1
    )


def join_earliest(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    time_range: Reach,
    alias: str,
    how: str = "inner",
    time: str = "ts_ms",
) -> DataFrame:
    """As-of join each left row to the earliest right row within ``time_range``: ``join_latest`` in reverse order."""
    return _asof_join(
        left_df,
        right_df,
        join_keys,
        time_range.mirrored(),
        alias,
        how,
        time,
        direction=-1,
    )


def _asof_join(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    time_range: Reach,
    alias: str,
    how: str,
    time: str,
    direction: int,
) -> DataFrame:
    signed_time_sql = f"{direction} * {time}"
    probe_df = left_df.selectExpr("*", f"{signed_time_sql} + {time_range.after} AS _at")
    candidate_sql = f"struct({signed_time_sql} AS at, {direction} * msg_id AS tie, {_build_struct_sql(right_df, join_keys)} AS partner)"
    timeline_df = (
        right_df.selectExpr(
            *join_keys, f"{signed_time_sql} AS _at", f"{candidate_sql} AS _offer"
        )
        .unionByName(
            probe_df.selectExpr(*join_keys, "_at", "true AS _asked"),
            allowMissingColumns=True,
        )
        .dropna(subset=list(join_keys))
        .groupBy(*join_keys, "_at")
        .agg(F.expr("max(_offer) AS _offer"), F.expr("max(_asked) AS _asked"))
    )
    if time_range.before is None:
        matches_df = with_running_aggregates(
            with_time_chunks(timeline_df, "_at", HOUR),
            join_keys,
            ["_at"],
            {"_offer": RunningAggregate.MAX},
            wanted="_asked",
        )
    else:
        matches_df = _get_latest_candidates(timeline_df, join_keys, time_range.span)
    matches_df = matches_df.filter("_asked AND _offer IS NOT NULL").selectExpr(
        *join_keys, "_at", f"_offer.partner AS {alias}"
    )
    return probe_df.join(matches_df, [*join_keys, "_at"], how).drop("_at")


def _get_latest_candidates(
    timeline_df: DataFrame, join_keys: Sequence[str], span: int
) -> DataFrame:
    """Return the latest candidate less than ``span`` old at each timestamp.

    A candidate is replicated into the next time bucket if it can still match there.
    """
    bucket_sql = f"_at div {span}"
    last_bucket_sql = f"if(_offer IS NULL, _at, _at + {span - 1}) div {span}"
    running_window = (
        Window.partitionBy(*join_keys, "_slot")
        .orderBy("_at")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        timeline_df.selectExpr(
            "*", f"explode(sequence({bucket_sql}, {last_bucket_sql})) AS _slot"
        )
        .withColumn("_offer", F.last("_offer", ignorenulls=True).over(running_window))
        .filter(f"_slot = {bucket_sql} AND _at - _offer.at < {span}")
    )


def _build_struct_sql(df: DataFrame, exclude_cols: Sequence[str]) -> str:
    return f"struct({', '.join(f'`{column}`' for column in df.columns if column not in exclude_cols)})"
