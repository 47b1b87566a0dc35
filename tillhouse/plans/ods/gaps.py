"""Detection of lost or out-of-order changes in the change feed, which would silently corrupt replicas and facts.

Every update or delete carries a before image. It must match the after image of the previous change or, for a row's
first change, the row in the table's snapshot.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.clock import HOUR
from tillhouse.functions.values import literal
from tillhouse.operators.dedup import ARRIVAL_ORDER, EVENT_ORDER, earliest
from tillhouse.operators.running import (
    RunningAggregate,
    with_running_aggregates,
    with_time_chunks,
)
from tillhouse.operators.union import union_all
from tillhouse.plans.ods.dedup import ROW_KEY_FIELDS
from tillhouse.session import materialize
from tillhouse.sources.changes import SHOP_DATABASE, parse_changes_with_all_fields
from tillhouse.sources.inputs import Inputs

# Key column of each table that has a snapshot from before the feed started.
SNAPSHOT_KEYS = {"sku_info": "id", "base_trademark": "id", "base_dic": "dic_code"}


def parse_row_changes(messages: DataFrame) -> DataFrame:
    """Parse keyed shop changes, deduplicated by payload, with before (``found``) and after (``left``) images."""
    changes = parse_changes_with_all_fields(messages).filter(f"db = '{SHOP_DATABASE}'")
    keyed = changes.selectExpr(
        "unhex(sha2(payload, 256)) AS digest",
        "msg_id",
        "source_table",
        f"coalesce({', '.join(f'fields.{name}' for name in ROW_KEY_FIELDS)}) AS row_key",
        "op",
        "ts_ms",
        f"{_image('before')} AS found",
        f"if(op = 'd', NULL, {_image('after')}) AS left",
    )
    return earliest(
        keyed.filter("row_key IS NOT NULL"), ["digest"], ARRIVAL_ORDER
    ).drop("digest")


def snapshots_to_changes(snapshots: Mapping[str, DataFrame]) -> DataFrame:
    """Convert snapshot rows to synthetic changes that precede all others, with the row as after image (``left``)."""
    return union_all(
        *[
            snapshot.selectExpr(
                f"{literal(table)} AS source_table",
                f"{SNAPSHOT_KEYS[table]} AS row_key",
                "-1L AS ts_ms",
                f"struct(array({', '.join(map(literal, snapshot.columns))}) AS names, array(*) AS texts) AS left",
            )
            for table, snapshot in snapshots.items()
        ]
    )


def detect_feed_gaps(changes: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the changes from ``parse_row_changes`` that conflict with their row's previous state.

    ``problem`` is ``missing_row`` for an update or delete of an unknown row, ``row_exists`` for an insert of an
    existing row, and ``image_differs`` for a mismatched before image, with the mismatches in ``differing_fields``.
    Fields absent from the before image are not compared. Each row's history is scanned in parallel hourly chunks,
    so a hot key doesn't cause task skew.
    """
    history = (
        union_all(changes, snapshots)
        .withColumn("known", F.struct(*EVENT_ORDER, "left"))
        .drop("left")
    )
    chunked = with_time_chunks(history, "ts_ms", HOUR)
    with_previous = with_running_aggregates(
        chunked,
        ["source_table", "row_key"],
        EVENT_ORDER,
        {"known": RunningAggregate.MAX},
        False,
        "op <> 'r'",
    )
    mismatch_sql = f"NOT {_image_field_sql('found', 'name')} <=> {_image_field_sql('known.left', 'name')}"
    compared = with_previous.withColumn(
        "differing",
        F.expr(f"array_distinct(filter(found.names, name -> {mismatch_sql}))"),
    )
    problem_sql = """CASE WHEN op = 'c' THEN nvl2(known.left, 'row_exists', NULL)
                      WHEN known.left IS NULL THEN 'missing_row'
                      WHEN array_size(differing) > 0 THEN 'image_differs' END AS problem"""
    differing_fields_sql = "if(problem = 'image_differs', array_join(sort_array(differing), ','), NULL) AS differing_fields"
    classified = compared.selectExpr(
        "msg_id",
        "source_table",
        "row_key",
        "op",
        "ts_ms",
        problem_sql,
        differing_fields_sql,
    )
    return classified.filter("problem IS NOT NULL")


def _image(map_col: str) -> str:
    """Build SQL for a map as two arrays, which unlike a map are orderable. Reversed so the last duplicate key wins."""
    return f"nvl2({map_col}, struct(reverse(map_keys({map_col})) AS names, reverse(map_values({map_col})) AS texts), NULL)"


def _image_field_sql(image_col: str, name_expr: str) -> str:
    return f"get({image_col}.texts, int(array_position({image_col}.names, {name_expr})) - 1)"


def change_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shop database changes that indicate an earlier change was lost or is out of order."""
    inputs = Inputs(spark, data_dir)
    snapshots = snapshots_to_changes(
        {table: inputs.lookup(table) for table in SNAPSHOT_KEYS}
    )
    return detect_feed_gaps(
        materialize(parse_row_changes(inputs.topic("topic_db"))), snapshots
    )
