"""The session table: one row per visit, identified by the session id that the app assigns.

Session ids are not clustered, but a session's page views are close together in the log. Each session's first message
id is therefore tracked in Spark's state store. Regardless of its size, a batch scans stored views only back to the
start of its sessions, and fetches individual pages for the few old sessions that a late view reopens.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.clock import format_date
from tillhouse.operators.dedup import ARRIVAL_ORDER, earliest
from tillhouse.operators.union import union_all
from tillhouse.plans.dwd.traffic import (
    PageViewSource,
    raw_page_views,
    stored_page_views,
)
from tillhouse.session import cached
from tillhouse.streaming.pruning import build_since_filter
from tillhouse.streaming.state import commit_state, start_stateful_batches
from tillhouse.streaming.warehouse import TableSpec, Warehouse

# The session id is the leading key column because many phones share the same placeholder device id.
SESSIONS = TableSpec(
    "dws_traffic_session",
    "mid string, sid string, uid string, ch string, cur_date string, start_ms bigint, end_ms bigint, pv_ct bigint,"
    " dur_sum bigint, entry_page string, exit_page string, page_path string, is_bounce boolean",
    key=("sid", "mid"),
    bookkeeping="first_msg_id bigint",
)
SESSION_VIEWS = TableSpec(
    "dws_traffic_session_views",
    "sid string, mid string, msg_id bigint, ts_ms bigint, uid string, ch string, page_id string, during_time string",
    sorted_by=SESSIONS.key,
)


def sessions(views: DataFrame) -> DataFrame:
    """Deduplicate page views and aggregate them into each session's user, channel, time range, dwell time and path."""
    deduplicated = earliest(views, [*SESSIONS.key, "ts_ms", "page_id"], ARRIVAL_ORDER)
    sort_key = "struct(ts_ms, msg_id)"
    aggregated = deduplicated.groupBy(*SESSIONS.key).agg(
        F.expr(f"max_by(uid, if(uid <> '', {sort_key}, NULL)) AS uid"),
        F.expr(f"min_by(ch, {sort_key}) AS ch"),
        F.expr("min(msg_id) AS first_msg_id"),
        F.expr("min(ts_ms) AS start_ms"),
        F.expr("max(ts_ms) AS end_ms"),
        F.expr("coalesce(sum(try_cast(during_time AS bigint)), 0) AS dur_sum"),
        F.expr(
            "sort_array(collect_list(struct(ts_ms, msg_id, page_id))).page_id AS pages"
        ),
    )
    return aggregated.withColumn("cur_date", format_date("start_ms")).selectExpr(
        "* EXCEPT (pages)",
        "size(pages) AS pv_ct",
        "pages[0] AS entry_page",
        "element_at(pages, -1) AS exit_page",
        "array_join(pages, '>', '') AS page_path",
        "size(pages) = 1 AS is_bounce",
    )


def start_sessions(
    warehouse: Warehouse, source: PageViewSource = stored_page_views
) -> StreamingQuery:
    """Maintain the session table. Sessions never close, so a late page view still updates its session's row."""
    table = warehouse.table(SESSIONS)
    history = warehouse.table(SESSION_VIEWS)
    views = source(
        warehouse, [*SESSIONS.key, "uid", "ch", "page_id", "during_time"], {}
    ).filter("sid <> ''")
    session_starts = views.groupBy(*SESSIONS.key).agg(F.expr("min(msg_id) AS since"))

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            if history.has_batch(batch_id):
                commit_state(batch)
            new_views = history.append(
                batch.filter("since IS NULL").withColumnRenamed("ts", "ts_ms"), batch_id
            )
            if table.is_new(before=batch_id):
                table.replace(sessions(new_views), batch_id)
                return
            since_filter = build_since_filter(
                batch.filter("since IS NOT NULL"), *SESSIONS.key
            )
            table.replace(
                sessions(since_filter(history.read(), "msg_id")),
                batch_id,
                partial(since_filter, time="first_msg_id"),
            )

    return start_stateful_batches(
        warehouse, SESSIONS.name, union_all(views, session_starts), process_batch
    )


def dws_traffic_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session with its user, channel, time range, dwell time, page path and bounce flag."""
    return (
        Warehouse.scratch(spark, data_dir)
        .run(partial(start_sessions, source=raw_page_views))
        .read(SESSIONS)
    )
