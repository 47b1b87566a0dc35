"""Skew-tolerant running aggregates that avoid shuffling all rows of a key to a single task."""

from collections.abc import Mapping, Sequence
from enum import Enum

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_COLUMN = "_chunk"
ROWS_PER_CHUNK = 2_000_000
MIN_CHUNKS = 32


class RunningAggregate(Enum):
    """Associative aggregates that can be reapplied to their partial results. ``CONCAT`` concatenates arrays."""

    SUM = "sum({column}) {over}"
    MAX = "max({column}) {over}"
    CONCAT = "flatten(collect_list({column}) {over})"

    def sql(self, column: str, over_clause: str = "") -> str:
        return f"{self.value.format(column=column, over=over_clause)} AS {column}"


def with_time_chunks(df: DataFrame, time: str, length: int) -> DataFrame:
    """Add the chunk column for ``with_running_aggregates`` by bucketing ``time`` into intervals of ``length``."""
    return df.withColumn(CHUNK_COLUMN, F.expr(f"{time} div {length}"))


def with_quantile_chunks(
    df: DataFrame, order_col: str, rows_per_chunk: int = ROWS_PER_CHUNK
) -> DataFrame:
    """Add the chunk column for ``with_running_aggregates`` by bucketing ``order_col`` on approximate quantiles.

    Each chunk holds at most about ``rows_per_chunk`` rows. This suits columns with an unknown distribution, such as
    message ids. Eagerly scans ``df`` to count its rows and compute the quantiles.
    """
    num_chunks = max(MIN_CHUNKS, -(-df.count() // rows_per_chunk))
    quantiles = df.approxQuantile(
        order_col, [i / num_chunks for i in range(1, num_chunks)], 0.25 / num_chunks
    )
    splits = [float("-inf"), *sorted({0.0, *quantiles}), float("inf")]
    return Bucketizer(
        splits=splits, inputCol=order_col, outputCol=CHUNK_COLUMN
    ).transform(df)


def with_running_aggregates(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
    inclusive: bool = True,
    wanted: str = "true",
) -> DataFrame:
    """Replace each column in ``aggregates`` with its running aggregate per ``key``.

    ``df`` must already be chunked along ``order`` by one of the ``with_*_chunks`` functions. If ``inclusive`` is
    false, the current row is excluded. All rows are aggregated, but only those matching the SQL predicate ``wanted``
    are returned.

    Each chunk is first aggregated to one row. A small window over those rows computes each chunk's carry-over from
    the preceding chunks. The carry-over is prepended to the chunk, and the chunks are then scanned independently.
    """
    flagged_df = df.selectExpr("*", f"{wanted} AS _wanted")
    chunk_totals_df = flagged_df.groupBy(*key, CHUNK_COLUMN).agg(
        F.expr("any(_wanted) AS _inherited"),
        *[F.expr(agg.sql(name)) for name, agg in aggregates.items()],
    )
    preceding_chunks_window = _build_over_clause(key, [CHUNK_COLUMN], inclusive=False)
    carry_over_df = chunk_totals_df.selectExpr(
        *key,
        CHUNK_COLUMN,
        "_inherited",
        *[agg.sql(name, preceding_chunks_window) for name, agg in aggregates.items()],
    ).filter("_inherited")

    running_window = _build_over_clause(
        [*key, CHUNK_COLUMN], ["_inherited NULLS LAST", *order], inclusive
    )
    select_exprs = [
        aggregates[name].sql(name, running_window) if name in aggregates else name
        for name in df.columns
        if name != CHUNK_COLUMN
    ]
    running_df = flagged_df.unionByName(
        carry_over_df, allowMissingColumns=True
    ).selectExpr(*select_exprs, "_wanted")
    return running_df.filter("_wanted").drop("_wanted")


def _build_over_clause(
    partition_cols: Sequence[str], order: Sequence[str], inclusive: bool
) -> str:
    partition_clause = (
        f"PARTITION BY {', '.join(partition_cols)}" if partition_cols else ""
    )
    frame_end = "CURRENT ROW" if inclusive else "1 PRECEDING"
    return f"OVER ({partition_clause} ORDER BY {', '.join(order)} ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end})"
