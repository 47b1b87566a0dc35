"""Dimension tables defined by routing rules and kept in sync with the CDC feed.

A table stores *cells*: one row per row key and column. A change upserts only its non-empty fields. A delete is stored
as a tombstone, a cell with a null column name that hides all older cells for its row key.

Rules apply to the entire feed. When the sync starts with modified rules, it replays the feed from the beginning:
tables whose rules changed are rebuilt in a new directory, and the replayed merges are idempotent for the others.
"""

import hashlib
import json
from collections.abc import Collection, Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.values import literal
from tillhouse.operators.dedup import latest
from tillhouse.operators.joins import lookup_join
from tillhouse.plans.dim.rules import read_active_rules, snapshot_rules
from tillhouse.plans.dwd.order_lines import read_placed_lines
from tillhouse.session import cached, run_in_parallel
from tillhouse.sources.changes import SHOP_DATABASE, parse_changes_with_all_fields
from tillhouse.sources.folders import sanitize_table_name
from tillhouse.streaming.warehouse import TableSpec, Warehouse

USER_DIMENSION = "dim_user_info"
CELL_SCHEMA = "sink_table string, row_key string, column_name string, cell_value string"


def build_dimension_spec(sink_table: str, version: str) -> TableSpec:
    """Return the table spec of a dimension for the given version of its rules."""
    return TableSpec(
        f"dim/{sanitize_table_name(sink_table)}/{version}",
        CELL_SCHEMA,
        key=("row_key",),
        bookkeeping="ts_ms bigint, msg_id bigint",
        visible="column_name IS NOT NULL",
    )


def build_cell_writes(changes_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Explode each change into cell writes according to the routing rule for its source table."""
    is_sink_column = "array_contains(split(sink_columns, ','), cell.key)"
    cells_sql = f"""if(op = 'd', array(struct(string(NULL) AS key, string(NULL) AS value)),
                   filter(map_entries(fields), cell -> cell.value <> '' AND {is_sink_column}))"""
    routed_df = changes_df.join(
        rules_df.select("source_table", "sink_table", "sink_columns", "sink_row_key"),
        "source_table",
    )
    return routed_df.filter("fields[sink_row_key] <> ''").selectExpr(
        "sink_table",
        "fields[sink_row_key] AS row_key",
        f"inline({cells_sql}) AS (column_name, cell_value)",
        "ts_ms",
        "msg_id",
    )


def surviving_cells(writes: DataFrame) -> DataFrame:
    """Return the latest write per cell of one table, unless its row was deleted later. Keeps the latest tombstone."""
    deleted_at = F.max(
        F.expr("if(column_name IS NULL, struct(ts_ms, msg_id), NULL)")
    ).over(Window.partitionBy("row_key"))
    cells_df = latest(writes, ["row_key", "column_name"]).withColumn(
        "deleted_at", deleted_at
    )
    return cells_df.filter(
        "deleted_at IS NULL OR struct(ts_ms, msg_id) >= deleted_at"
    ).drop("deleted_at")


class Dimensions:
    """A warehouse's dimension tables under the current rules, optionally restricted to those named in ``only``."""

    def __init__(self, warehouse: Warehouse, only: Collection[str] | None = None):
        active_rules_df = read_active_rules(warehouse.inputs, "dim")
        self._warehouse = warehouse
        selected_rules_df = (
            active_rules_df
            if only is None
            else active_rules_df.filter(F.col("sink_table").isin(*only))
        )
        self._rules, self._source_tables = snapshot_rules(selected_rules_df)
        versions_df = self._rules.groupBy("sink_table").agg(
            F.expr("lower(hex(bit_xor(xxhash64(to_json(struct(*))))))")
        )
        self.specs = {
            name: build_dimension_spec(name, version)
            for name, version in sorted(versions_df.collect())
        }

    def start_sync(self) -> StreamingQuery:
        """Merge the shop database's changes into the tables, parsing each micro-batch once for all of them."""
        warehouse = self._warehouse
        changes_df = parse_changes_with_all_fields(
            warehouse.topic("topic_db"), self._source_tables
        )
        writes_df = build_cell_writes(
            changes_df.filter(f"db = '{SHOP_DATABASE}'"), self._rules
        )

        def merge_batch(batch_df: DataFrame, _: int) -> None:
            def merge_table(table_name: str) -> None:
                table = warehouse.table(self.specs[table_name])
                table.merge(
                    batch_df.filter(f"sink_table = {literal(table_name)}"),
                    table.next_batch_id(),
                    surviving_cells,
                )

            with cached(batch_df):
                affected_tables = [
                    row.sink_table
                    for row in batch_df.select("sink_table").distinct().collect()
                ]
                run_in_parallel(batch_df.sparkSession, merge_table, affected_tables)

        for spec in self.specs.values():
            warehouse.table(spec).create()
        version = _digest(spec.name for spec in self.specs.values())
        return warehouse.start_batches(f"dim_sync_{version}", writes_df, merge_batch)

    def cells(self, *table_names: str) -> DataFrame:
        """Return the cells of the given tables, or of all tables by default. A table with no rule is empty."""
        table_dfs = [
            self._warehouse.read(spec)
            for name, spec in self.specs.items()
            if name in table_names or not table_names
        ]
        return reduce(
            DataFrame.union,
            table_dfs or [self._warehouse.spark.createDataFrame([], CELL_SCHEMA)],
        )

    def rows(self, table_name: str) -> DataFrame:
        """Return a table as one row per ``row_key``, with its columns in a ``cells`` map."""
        grouped = self.cells(table_name).groupBy("row_key")
        return grouped.agg(
            F.expr(
                "map_from_entries(collect_list(struct(column_name, cell_value))) AS cells"
            )
        )

    def get(self, table_name: str, row_key: str) -> dict[str, str] | None:
        """Return the cells of one row, or ``None`` if the row does not exist."""
        row = self.rows(table_name).filter(F.col("row_key") == row_key).first()
        return row.cells if row else None

    def scan(self, table_name: str, limit: int) -> DataFrame:
        """Return the first ``limit`` rows ordered by row key."""
        return self.rows(table_name).orderBy("row_key").limit(limit)

    def enrich(
        self, df: DataFrame, key: str, table_name: str, columns: Sequence[str]
    ) -> DataFrame:
        """Left join ``df`` to a dimension on ``key``, adding a ``found`` flag and the requested ``columns``."""
        column_exprs = [f"cells[{literal(column)}] AS `{column}`" for column in columns]
        dimension_df = self.rows(table_name).selectExpr(
            f"row_key AS {key}", "true AS found", *column_exprs
        )
        enriched_df = lookup_join(df, dimension_df, [key], "left").fillna(
            {"found": False}
        )
        return enriched_df.select(*df.columns, "found", *columns)

    def counts(self) -> DataFrame:
        """Return the row and cell counts of each table, including empty tables."""
        grouped = self.cells().groupBy("sink_table")
        counts_df = grouped.agg(
            F.expr("count(DISTINCT row_key) AS row_count"),
            F.expr("count(*) AS cell_count"),
        )
        return (
            self._rules.select("sink_table")
            .distinct()
            .join(counts_df, "sink_table", "left")
            .fillna(0)
        )


def start_dimension_sync(warehouse: Warehouse) -> StreamingQuery:
    """Start syncing all dimension tables, using the rules that are active when the job starts."""
    return Dimensions(warehouse).start_sync()


def _digest(values: Iterable[object]) -> str:
    """Return a short, order-independent hash of ``values``."""
    return hashlib.sha256(
        "".join(sorted(map(json.dumps, values))).encode()
    ).hexdigest()[:16]


def _sync_dimensions(
    warehouse: Warehouse, only: Collection[str] | None = None
) -> Dimensions:
    dimensions = Dimensions(warehouse, only)
    warehouse.run(lambda _: dimensions.start_sync())
    return dimensions


def dim_tables_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells of all dimension tables after processing the entire CDC feed."""
    return _sync_dimensions(Warehouse.scratch(spark, data_dir)).cells()


def dim_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and cell counts of every dimension table."""
    return _sync_dimensions(Warehouse.scratch(spark, data_dir)).counts()


def dim_user_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every order line with the buyer's nickname, level and gender from the user dimension."""
    warehouse = Warehouse.scratch(spark, data_dir)
    order_lines_df = read_placed_lines(warehouse.inputs).select("id", "user_id")
    dimensions = _sync_dimensions(warehouse, only=[USER_DIMENSION])
    return dimensions.enrich(
        order_lines_df, "user_id", USER_DIMENSION, ["nick_name", "user_level", "gender"]
    )
