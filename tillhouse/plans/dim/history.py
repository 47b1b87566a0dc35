"""Type 2 slowly changing dimensions (SCD2): every version of a row with its validity period."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.clock import HOUR
from tillhouse.operators.dedup import ARRIVAL_ORDER, latest
from tillhouse.operators.running import (
    RunningAggregate,
    with_running_aggregates,
    with_time_chunks,
)
from tillhouse.sources.changes import SHOP_DATABASE, ChangeSelection
from tillhouse.streaming.late_join import JoinSide, start_late_join
from tillhouse.streaming.warehouse import TableSpec, Warehouse


@dataclass(frozen=True)
class Scd2Dimension:
    """SCD2 history of the ``tracked`` fields of a source ``table`` with the business key ``key``."""

    table: str
    key: str
    tracked: Sequence[str]

    @property
    def spec(self) -> TableSpec:
        tracked_schema = ", ".join(f"{name} string" for name in self.tracked)
        schema = f"{self.key} string, valid_from_ms bigint, valid_to_ms bigint, version int, {tracked_schema}"
        return TableSpec(
            f"dim_{self.table}_history", schema, key=(self.key, "valid_from_ms")
        )

    def versions(self, changes_df: DataFrame) -> DataFrame:
        """Return one version per insert or tracked-field change, valid until the next such change or delete."""
        states_df = latest(changes_df, [self.key, "ts_ms"], ARRIVAL_ORDER).selectExpr(
            self.key,
            "ts_ms",
            f"if(op = 'd', NULL, struct({', '.join(self.tracked)})) AS state",
        )
        lagged_df = self._so_far(
            states_df.withColumn("previous", F.struct("ts_ms", "state")),
            "previous",
            RunningAggregate.MAX,
            False,
        )
        flagged_df = lagged_df.withColumn(
            "opens", F.expr("state IS NOT NULL AND NOT state <=> previous.state")
        )
        versioned_df = self._so_far(
            flagged_df.withColumn("version", F.expr("int(opens)")),
            "version",
            RunningAggregate.SUM,
            True,
        )
        boundaries_df = versioned_df.filter("opens OR state IS NULL").selectExpr(
            self.key,
            """inline(array(
                struct(version, if(opens, struct(ts_ms, state), NULL) AS start, bigint(NULL) AS end),
                struct(version - int(opens) AS version, NULL AS start, ts_ms AS end)))""",
        )
        periods_df = boundaries_df.groupBy(self.key, "version").agg(
            F.expr("max(start) AS start"), F.expr("min(end) AS end")
        )
        return periods_df.filter("version > 0").selectExpr(
            self.key,
            "start.ts_ms AS valid_from_ms",
            "end AS valid_to_ms",
            "version",
            "start.state.*",
        )

    def _so_far(
        self, df: DataFrame, column: str, aggregate: RunningAggregate, inclusive: bool
    ) -> DataFrame:
        return with_running_aggregates(
            with_time_chunks(df, "ts_ms", HOUR),
            [self.key],
            ["ts_ms"],
            {column: aggregate},
            inclusive,
        )


USER_HISTORY = Scd2Dimension(
    "user_info", "id", ("nick_name", "email", "user_level", "birthday", "gender")
)
USER_VERSIONS = USER_HISTORY.spec


def start_history(
    warehouse: Warehouse, history: Scd2Dimension = USER_HISTORY
) -> StreamingQuery:
    """Maintain an SCD2 table (users by default). Late-arriving changes split or correct their key's periods."""
    selection = ChangeSelection(
        history.table, (history.key, *history.tracked), database=SHOP_DATABASE
    )
    changes_df = selection.read(warehouse.topic("topic_db"), ["op"]).filter(
        f"{history.key} <> ''"
    )
    return start_late_join(
        warehouse,
        history.spec,
        history.versions,
        JoinSide(changes_df, on=[history.key]),
    )


def dim_user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each user's nickname, email, level, birthday and gender, with its validity period."""
    return Warehouse.scratch(spark, data_dir).run(start_history).read(USER_VERSIONS)
