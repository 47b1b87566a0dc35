"""Windowed aggregates of visitors, sessions, page views and logins.

A unique visitor is counted in the window of their first visit of the day. First visits are stored in a keyed table;
when a late page view predates the stored one, the table's signed changelog moves the count to the earlier window.
Login metrics also depend on a user's previous login days, which are tracked in Spark's state store.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.clock import (
    DAY,
    HOUR,
    SECOND,
    UTC_OFFSET,
    day_start,
    local_date,
    window_start,
)
from tillhouse.operators.dedup import earliest
from tillhouse.plans.dwd.traffic import (
    PageViewSource,
    raw_page_views,
    start_log_split,
    stored_page_views,
)
from tillhouse.plans.dws.windows import WindowTable
from tillhouse.streaming.state import (
    commit_state,
    get_changed_sets,
    track_distinct_values,
    start_stateful_batches,
)
from tillhouse.streaming.warehouse import TableSpec, Warehouse

TRAFFIC = WindowTable(
    "dws_traffic",
    10 * SECOND,
    dimensions=("vc", "ch", "ar", "is_new"),
    counts=("uv_ct", "sv_ct", "pv_ct", "dur_sum"),
)
HOME_AND_DETAIL = WindowTable(
    "dws_home_detail", 3 * SECOND, counts=("home_uv_ct", "good_detail_uv_ct")
)
LOGINS = WindowTable("dws_user_login", 3 * HOUR, counts=("back_ct", "uu_ct"))

FIRST_VISITS = TableSpec(
    "dws_traffic_first_visits",
    "day date, mid string, ts bigint, msg_id bigint, vc string, ch string, ar string, is_new string, basis bigint",
    key=("day", "mid"),
)
FIRST_PAGE_VISITS = TableSpec(
    "dws_home_detail_first_visits",
    "day date, mid string, page_id string, ts bigint",
    key=("day", "mid", "page_id"),
)


def first_times(rows: DataFrame) -> DataFrame:
    """Return the minimum ``ts``, grouped by all other columns."""
    return rows.groupBy(*[column for column in rows.columns if column != "ts"]).agg(
        F.expr("min(ts) AS ts")
    )


def compute_login_deltas(periods: DataFrame, gap_days: int) -> DataFrame:
    """Diff users' login periods before and after a batch into added (``sign`` 1) and retracted daily first logins.

    ``is_return`` is true if the previous login day was at least ``gap_days`` earlier. A late login can move a day's
    first login to an earlier ``period_ms``, and can clear ``is_return`` for the next login day.
    """

    def build_first_logins_expr(column: str) -> str:
        gap_expr = f"(it + {UTC_OFFSET}) div {DAY} - (get({column}, at - 1) + {UTC_OFFSET}) div {DAY}"
        login_expr = (
            f"struct(it AS period_ms, ({gap_expr} >= {gap_days}) IS TRUE AS is_return)"
        )
        return f"array_compact(transform({column}, (it, at) -> if({gap_expr} = 0, NULL, {login_expr}))) AS {column}"

    diff_expr = "stack(2, 1, array_except(after, before), -1, array_except(before, after)) AS (sign, logins)"
    first_logins = periods.selectExpr(
        build_first_logins_expr("before"), build_first_logins_expr("after")
    )
    return first_logins.selectExpr(diff_expr).selectExpr("sign", "inline(logins)")


def start_traffic_windows(warehouse: Warehouse) -> StreamingQuery:
    """Maintain the traffic windows from the page topic written by ``start_log_split``.

    When a page view's ``is_new`` is revised, the view is retracted from the old value and counted under the new one.
    """
    first_visits = warehouse.table(FIRST_VISITS)
    windows = warehouse.table(TRAFFIC.spec)
    fields = [
        "mid",
        *TRAFFIC.dimensions,
        "last_page_id",
        "during_time",
        "basis",
        "is_revision",
    ]
    views = stored_page_views(warehouse, fields, {})
    get_daily_first = partial(
        earliest, key=FIRST_VISITS.key, order=["ts", "msg_id", "basis"]
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        changes = first_visits.merge(
            batch.selectExpr(*first_visits.columns), batch_id, get_daily_first
        )
        signed_views = batch.selectExpr(
            "*", "explode(if(is_revision, array(1, -1), array(1))) AS sign"
        )
        view_deltas = TRAFFIC.contributions(
            signed_views.withColumn(
                "is_new", F.expr("if(sign > 0, is_new, if(is_new = '1', '0', '1'))")
            ),
            "ts",
            pv_ct="sign",
            sv_ct="sign * int(coalesce(last_page_id, '') = '')",
            dur_sum="sign * try_cast(during_time AS bigint)",
        )
        windows.merge(
            view_deltas.union(TRAFFIC.contributions(changes, "ts", uv_ct="sign")),
            batch_id,
            TRAFFIC.add_up,
        )

    return warehouse.start_batches(
        TRAFFIC.name, views.withColumn("day", local_date("ts")), process_batch
    )


def start_home_detail_windows(
    warehouse: Warehouse, source: PageViewSource = stored_page_views
) -> StreamingQuery:
    """Maintain windowed counts of daily first visits to the home page and to product detail pages."""
    first_visits = warehouse.table(FIRST_PAGE_VISITS)
    windows = warehouse.table(HOME_AND_DETAIL.spec)
    pages = ("home", "good_detail")
    views = source(warehouse, ["mid", "page_id"], {"page_id": pages})
    measures = {f"{page}_uv_ct": f"if(page_id = '{page}', sign, 0)" for page in pages}

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        changes = first_visits.merge(batch, batch_id, first_times)
        windows.merge(
            HOME_AND_DETAIL.contributions(changes, "ts", **measures),
            batch_id,
            HOME_AND_DETAIL.add_up,
        )

    return warehouse.start_batches(
        HOME_AND_DETAIL.name,
        views.withColumn("day", local_date("ts")).drop("msg_id"),
        process_batch,
    )


def start_login_windows(
    warehouse: Warehouse, source: PageViewSource = stored_page_views, gap_days: int = 8
) -> StreamingQuery:
    """Maintain windowed counts of daily first logins and of users returning after ``gap_days`` or more.

    A login is a signed-in page view that follows the login page or starts a session. The per-user state is the set of
    periods containing a login. A period is a window, split at midnight if it spans two days: at most nine per day.
    """
    windows = warehouse.table(LOGINS.spec)
    logins = source(warehouse, ["uid", "last_page_id"], {}).filter(
        "uid <> '' AND coalesce(last_page_id, '') IN ('', 'login')"
    )
    periods = logins.withColumn(
        "period_ms", F.greatest(window_start("ts", LOGINS.length), day_start("ts"))
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if windows.has_batch(batch_id):
            commit_state(batch)
        changes = compute_login_deltas(get_changed_sets(batch, "uid"), gap_days)
        deltas = LOGINS.contributions(
            changes, "period_ms", uu_ct="sign", back_ct="sign * int(is_return)"
        )
        windows.merge(deltas, batch_id, LOGINS.add_up)

    return start_stateful_batches(
        warehouse,
        LOGINS.name,
        track_distinct_values(periods, "uid", "period_ms"),
        process_batch,
    )


TRAFFIC_STAGES = (partial(start_log_split, branches=["page"]), start_traffic_windows)


def dws_traffic_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visitors, sessions, page views and dwell time per ten-second window.

    Results are grouped by app version, channel, area and new-visitor flag.
    """
    return Warehouse.scratch(spark, data_dir).run(*TRAFFIC_STAGES).read(TRAFFIC.spec)


def dws_home_detail_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily first visits to the home page and to product detail pages, per three-second window."""
    job = partial(start_home_detail_windows, source=raw_page_views)
    return Warehouse.scratch(spark, data_dir).run(job).read(HOME_AND_DETAIL.spec)


def dws_user_login_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily first logins and users returning after eight days or more, per three-hour window."""
    job = partial(start_login_windows, source=raw_page_views)
    return Warehouse.scratch(spark, data_dir).run(job).read(LOGINS.spec)
