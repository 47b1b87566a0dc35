"""Data-skipping filters that look up a batch's keys in a large history table.

Files are sorted by key and have page-level statistics and row-group Bloom filters. A batch's keys are pushed down to
Parquet as point lookups, which skip row groups with no match and read one page per key, however scattered the keys
are. Larger key sets are summarized as a few ranges, with outliers such as late messages in ranges of their own.
"""

import datetime
import math
import operator
from collections.abc import Callable, Collection
from functools import reduce
from itertools import batched, groupby, pairwise
from os.path import commonprefix

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.values import literal
from tillhouse.session import (
    IN_LIST_LENGTH,
    MAX_LOCAL_ROWS,
    run_in_parallel,
    collect_if_small,
)

Transform = Callable[[DataFrame], DataFrame]
Range = tuple[object, object]

# Maximum number of ranges per column in a scan. Beyond this, the ranges with the narrowest gaps are merged.
MAX_RANGES = 32

# Fetching one key's page costs about as much as scanning the rows of this many keys.
LOOKUP_COST = 64

# Each IN-list value adds planning time and per-file overhead. Above this limit, nearby values are merged into ranges.
MAX_POINT_LOOKUPS = 256


def unchanged(rows: DataFrame) -> DataFrame:
    """Return ``rows`` as is (the identity transform)."""
    return rows


def build_key_filter(keys: DataFrame, limit: int = MAX_LOCAL_ROWS) -> Transform:
    """Build a filter that keeps rows matching a row of ``keys`` on all its columns, using null-safe equality.

    Up to ``limit`` distinct keys use point lookups, or range scans where the keys are dense. Larger key sets are
    pruned by their value ranges.
    """
    lookup_df = collect_if_small(keys.distinct(), limit)
    if lookup_df is None:
        lookup_df = keys.distinct()
        predicates = run_in_parallel(
            keys.sparkSession,
            lambda name: within(name, compute_value_ranges(keys, name)),
            keys.columns,
        )
    elif len(key_rows := lookup_df.collect()) > MAX_POINT_LOOKUPS:
        values = {name: {key[name] for key in key_rows} for name in keys.columns}
        # The first high-cardinality column already prunes to page level. Predicates on later columns only add overhead.
        cutoff = next(
            (
                i
                for i, distinct in enumerate(values.values())
                if len(distinct) > MAX_POINT_LOOKUPS
            ),
            len(values),
        )
        lookup_df, predicates = F.broadcast(lookup_df), [
            in_values_or_ranges(c, values[c]) for c in keys.columns[: cutoff + 1]
        ]
    else:
        predicates = [
            in_values(name, {key[name] for key in key_rows}) for name in keys.columns
        ]
        if len(predicates) == 1:
            return lambda rows: rows.filter(predicates[0])
    lookup_df = lookup_df.toDF(*[f"_wanted_{name}" for name in keys.columns])
    join_condition = F.expr(
        " AND ".join(f"{name} <=> _wanted_{name}" for name in keys.columns)
    )
    return lambda rows: rows.filter(reduce(operator.and_, predicates)).join(
        lookup_df, join_condition, "left_semi"
    )


def build_since_filter(
    since_df: DataFrame, *key: str, limit: int = MAX_LOCAL_ROWS
) -> Callable[[DataFrame, str], DataFrame]:
    """Build a filter that keeps each key's rows whose given time column is at or after that key's ``since``.

    ``since_df`` has one row per key. Up to ``limit`` keys use point lookups on the first key column. With more keys,
    only those with a long lookback do, and the rest share a scan of recent rows. This prevents a few late keys from
    forcing a full scan for a large batch.
    """
    since_df = since_df.select(*key, "since")
    oldest = since_df.orderBy("since").limit(limit + 1).toArrow()
    times = oldest["since"].to_pylist()
    values = oldest[key[0]].to_pylist()
    if len(times) > limit:
        num_lookups = _count_point_lookups(times, since_df)
        values, groups = values[:num_lookups], [
            (F.isnotnull(key[0]), times[num_lookups])
        ]
    else:
        since_df, groups = (
            since_df.sparkSession.createDataFrame(oldest, since_df.schema),
            [],
        )
    # Keys of similar age share a lower bound, so no key is scanned for more than twice its required lookback.
    for _, bucket in groupby(
        zip(times, values), lambda entry: (times[-1] - entry[0]).bit_length()
    ):
        bucket_times, bucket_values = zip(*bucket)
        groups.append((in_values(key[0], set(bucket_values)), bucket_times[0]))
    lookup_df = since_df.toDF(*[f"_wanted_{name}" for name in since_df.columns])

    def apply_filter(rows: DataFrame, time_column: str) -> DataFrame:
        pruned_df = rows.filter(
            _balanced_or(
                [
                    matches_key & (F.col(time_column) >= since)
                    for matches_key, since in groups
                ]
            )
        )
        join_conditions = [
            f"{time_column} >= _wanted_since",
            *[f"{name} = _wanted_{name}" for name in key],
        ]
        return pruned_df.join(
            lookup_df, F.expr(" AND ".join(join_conditions)), "left_semi"
        )

    return apply_filter


def _count_point_lookups(oldest_times: list[int], since_df: DataFrame) -> int:
    """Estimate how many of the oldest keys are cheaper to look up than to scan, based on the rate of newer keys."""
    count, latest_time = since_df.agg(F.count("*"), F.max("since")).first()
    key_rate = (count - len(oldest_times) + 1) / (latest_time - oldest_times[-1] + 1)
    return min(
        range(len(oldest_times)),
        key=lambda n: n * LOOKUP_COST + key_rate * (latest_time - oldest_times[n]),
    )


def in_values(
    column: str, values: Collection[str | int | datetime.date | None]
) -> Column:
    """Build a null-safe IN predicate, split into short sorted lists that Parquet evaluates as point lookups."""
    chunks = batched(
        map(_to_sql_literal, sorted(value for value in values if value is not None)),
        IN_LIST_LENGTH,
    )
    predicates = [
        f"{column} >= {chunk[0]} AND {column} <= {chunk[-1]} AND {column} IN ({', '.join(chunk)})"
        for chunk in chunks
    ]
    return _balanced_or(
        [F.expr(predicate) for predicate in predicates]
        + [F.isnull(column)] * (None in values)
    )


def in_values_or_ranges(
    column: str, values: Collection[str | int | datetime.date | None]
) -> Column:
    """Like ``in_values``, but use ranges for long runs of nearly consecutive ids, so ids in the gaps also match."""
    numeric_ids = sorted(
        (parsed_id, value)
        for value in values
        if (parsed_id := _parse_numeric_id(value))
    )
    runs = [[value] for _, value in numeric_ids[:1]]
    for ((width, number), _), ((next_width, next_number), value) in pairwise(
        numeric_ids
    ):
        if next_width != width or next_number - number > LOOKUP_COST:
            runs.append([])
        runs[-1].append(value)
    longest_runs = [run for run in sorted(runs, key=len)[-MAX_RANGES:] if len(run) > 4]
    remaining_values = set(values).difference(*longest_runs)
    return within(
        column, sorted((run[0], run[-1]) for run in longest_runs)
    ) | in_values(column, remaining_values)


def _parse_numeric_id(value: object) -> tuple[int, int] | None:
    """Return a numeric id's ``(width, number)``, or None. Digit strings only sort numerically at equal width."""
    if (
        isinstance(value, str)
        and value.isascii()
        and value.isdecimal()
        and len(value) < 30
    ):
        return len(value), int(value)
    return (0, value) if isinstance(value, int) else None


def compute_value_ranges(
    rows: DataFrame, column: str, limit: int = MAX_LOCAL_ROWS
) -> list[Range]:
    """Compute a few inclusive ranges that cover all values of a column. Null is represented as ``(None, None)``.

    Values are bucketed in Spark at increasingly coarse granularity until at most ``limit`` buckets remain to collect.
    """
    type_name = rows.schema[column].dataType.typeName()
    coarseness = 0
    while True:
        bucket_expr = {
            "string": f"left({column}, length({column}) - {2**coarseness})",
            "date": f"shiftright(unix_date({column}), {4 * coarseness})",
        }.get(type_name, f"shiftright(bigint({column}), {10 + 4 * coarseness})")
        buckets = (
            rows.groupBy(F.expr(bucket_expr))
            .agg(F.min(column), F.max(column))
            .take(limit + 1)
        )
        if len(buckets) <= limit:
            ranges = coalesce_ranges(
                sorted(bucket[1:] for bucket in buckets if bucket[0] is not None)
            )
            return ranges + [bucket[1:] for bucket in buckets if bucket[0] is None]
        coarseness += 1


def within(column: str, ranges: list[Range]) -> Column:
    """Build a predicate that checks whether ``column`` falls in any of ``ranges``."""
    return _balanced_or(
        [
            F.isnull(column) if low is None else F.col(column).between(low, high)
            for low, high in ranges
        ]
    )


def coalesce_ranges(ranges: list[Range]) -> list[Range]:
    """Merge sorted ranges into at most ``MAX_RANGES``, preserving only the widest gaps."""
    gaps_by_width = sorted(
        range(1, len(ranges)),
        key=lambda i: _gap_width(ranges[i - 1][1], ranges[i][0]),
        reverse=True,
    )
    boundaries = sorted({0, *gaps_by_width[: MAX_RANGES - 1], len(ranges)})
    return [
        (ranges[start][0], max(high for _, high in ranges[start:end]))
        for start, end in pairwise(boundaries)
    ]


def _balanced_or(predicates: list[Column]) -> Column:
    """Combine predicates with OR as a balanced tree, since a long chain would overflow the planner's stack."""
    if len(predicates) > 1:
        return _balanced_or(predicates[::2]) | _balanced_or(predicates[1::2])
    return predicates[0] if predicates else F.lit(False)


def _to_sql_literal(value: str | int | datetime.date) -> str:
    if isinstance(value, datetime.date):
        return f"DATE '{value}'"
    return literal(value) if isinstance(value, str) else str(value)


def _gap_width(low: object, high: object) -> object:
    """Return the distance between two values.

    Equal-length digit strings are compared numerically. For other strings, a shorter common prefix means a wider gap.
    """
    if not isinstance(low, str):
        return high - low
    if len(low) == len(high) < 30 and (low + high).isdecimal():
        return (int(high) - int(low)) / 10 ** len(low)
    return math.pow(0.1, len(commonprefix([low, high])) + 1)
