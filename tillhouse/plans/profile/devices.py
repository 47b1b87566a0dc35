"""Cumulative device profiles: each user's operating systems, channels, phone models, brands and searches to date.

All signed-out traffic shares one user id, so the log can be heavily skewed towards a single user. A user's history
is therefore never collected into one partition. Each value is reduced to its first-seen time, and a running list or
count over those first occurrences gives the values seen as of any later time.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.clock import HOUR, MINUTE, time_label, window_start
from tillhouse.functions.text import first_word
from tillhouse.operators.dedup import ARRIVAL_ORDER, earliest
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.running import (
    RunningAggregate,
    with_running_aggregates,
    with_time_chunks,
)
from tillhouse.operators.union import union_all
from tillhouse.session import cached, run_in_parallel, materialize
from tillhouse.sources.app_log import SIGNED_OUT_UID, parse_log_records
from tillhouse.sources.inputs import Inputs
from tillhouse.streaming.late_join import JoinSide, start_late_join
from tillhouse.streaming.pruning import (
    Transform,
    build_key_filter,
    build_since_filter,
    unchanged,
)
from tillhouse.streaming.tables import KeyedTable
from tillhouse.streaming.warehouse import TableSpec, Warehouse

DEVICE_ATTRIBUTES = ("os", "ch", "md", "ba")
ATTRIBUTES = (*DEVICE_ATTRIBUTES, "search_item")
ACTIVITY_WINDOW = 3 * MINUTE

ACTIVITY = TableSpec(
    "profile_activity",
    "window_ms bigint, uid string, ts_ms bigint, pv bigint, os array<string>, ch array<string>, md array<string>,"
    " ba array<string>, search_item array<string>",
    key=("uid", "window_ms"),
)
CONDENSED_ACTIVITY = replace(ACTIVITY, name="profile_condensed_activity")
# ``pv_before`` identifies the user's previous row. A list is also stored as an array if splitting it would be lossy.
DEVICE_PROFILES = TableSpec(
    "profile_device_windows",
    "uid string, stt string, ts bigint, pv bigint, os string, ch string, md string, ba string, search_item string",
    key=("uid", "stt"),
    bookkeeping=", ".join(
        ["pv_before bigint", *[f"exact_{name} array<string>" for name in ATTRIBUTES]]
    ),
)


def parse_user_events(messages: DataFrame) -> DataFrame:
    """Parse each log record's ``uid``, event time and attributes, stripping the version from ``os``."""
    records = parse_log_records(
        messages, ["uid", *DEVICE_ATTRIBUTES, "item", "item_type", "start"]
    )
    return records.withColumn("os", first_word("os")).selectExpr(
        "uid",
        "ts AS ts_ms",
        "msg_id",
        *DEVICE_ATTRIBUTES,
        "if(item_type = 'keyword', item, NULL) AS search_item",
        "start IS NOT NULL AS is_launch",
    )


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Keep the first event to arrive per user and event time. Signed-out events are assigned ``SIGNED_OUT_UID``."""
    return earliest(
        events.fillna({"uid": SIGNED_OUT_UID}), ["uid", "ts_ms"], ARRIVAL_ORDER
    ).drop("msg_id")


def window_activity(events: DataFrame) -> DataFrame:
    """Aggregate per user and ``window_ms``: latest event time, event count and each attribute's distinct values."""
    return (
        deduplicate_events(events)
        .groupBy(*ACTIVITY.key)
        .agg(
            F.expr("max(ts_ms) AS ts_ms"),
            F.expr("count(*) AS pv"),
            *[
                F.expr(f"sort_array(collect_set({name})) AS {name}")
                for name in ATTRIBUTES
            ],
        )
    )


def compact_activity(activity: DataFrame) -> DataFrame:
    """Compact to at most two rows per user: the latest window, and all earlier ones merged under ``window_ms`` 0."""
    latest_windows = activity.groupBy("uid").agg(F.expr("max(window_ms) AS last"))
    return (
        lookup_join(activity, latest_windows, ["uid"])
        .withColumn("window_ms", F.expr("if(window_ms < last, 0, window_ms)"))
        .select(
            *ACTIVITY.key,
            "ts_ms",
            "pv",
            F.posexplode_outer(F.arrays_zip(*ATTRIBUTES)).alias("position", "seen"),
        )
        .groupBy(*ACTIVITY.key)
        .agg(
            F.expr("max(ts_ms) AS ts_ms"),
            F.expr("sum(if(position > 0, 0, pv)) AS pv"),
            *[
                F.expr(f"sort_array(collect_set(seen.{name})) AS {name}")
                for name in ATTRIBUTES
            ],
        )
    )


def get_first_seen_times(activity: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Return the first-seen time per user, ``attribute`` and ``value``. The attribute columns must be arrays."""
    # Unlike unpivot, stack lets Spark reuse this shuffle in both passes of a running aggregate.
    stack_args = ", ".join(f"'{name}', {name}" for name in attributes)
    return (
        activity.selectExpr(
            "uid",
            "ts_ms",
            f"stack({len(attributes)}, {stack_args}) AS (attribute, seen)",
        )
        .selectExpr("uid", "ts_ms", "attribute", "explode(seen) AS value")
        .filter("value IS NOT NULL")
        .groupBy("uid", "attribute", "value")
        .agg(F.expr("min(ts_ms) AS ts_ms"))
    )


def compute_running_totals(
    activity: DataFrame,
    first_seen: DataFrame,
    listed: Sequence[str],
    counted: Sequence[str] = (),
) -> DataFrame:
    """For each ``activity`` row, compute the user's cumulative ``pv`` and values seen up to and including its time.

    ``listed`` attributes become sorted arrays and ``counted`` attributes become distinct counts. ``pv_before`` is the
    running total excluding the current row.
    """
    # Group values first seen at the same time into one row, so the running lists are built at most twice per result row.
    new_values = (
        first_seen.groupBy("uid", "ts_ms")
        .agg(
            *[
                F.expr(f"collect_list(if(attribute = '{name}', value, NULL)) AS {name}")
                for name in listed
            ],
            *[F.expr(f"count_if(attribute = '{name}') AS {name}") for name in counted],
        )
        .withColumns(
            {name: F.expr(f"if(size({name}) > 0, {name}, NULL)") for name in listed}
        )
    )
    events = activity.selectExpr(
        "uid", "ts_ms", "true AS is_activity", "pv", "pv AS own_pv"
    )
    timeline = with_time_chunks(
        events.unionByName(new_values, allowMissingColumns=True), "ts_ms", HOUR
    )
    aggregates = {
        "pv": RunningAggregate.SUM,
        **dict.fromkeys(listed, RunningAggregate.CONCAT),
        **dict.fromkeys(counted, RunningAggregate.SUM),
    }
    running_totals = with_running_aggregates(
        timeline,
        ["uid"],
        ["ts_ms", "is_activity NULLS FIRST"],
        aggregates,
        wanted="is_activity",
    )
    return running_totals.selectExpr(
        "uid",
        "ts_ms",
        "pv",
        "pv - own_pv AS pv_before",
        *[f"sort_array({name}) AS {name}" for name in listed],
        *[f"coalesce({name}, 0) AS {name}_count" for name in counted],
    )


def with_window_label(profiles: DataFrame) -> DataFrame:
    """Add ``stt``, the formatted start time of the activity window containing ``ts_ms``."""
    return profiles.withColumn(
        "stt", window_start("ts_ms", ACTIVITY_WINDOW)
    ).withColumn("stt", time_label("stt"))


def build_window_profiles(activity: DataFrame, since: str = "0") -> DataFrame:
    """Build each user's cumulative profile at the end of each activity window starting at or after ``since``.

    Earlier activity is pre-aggregated before any shuffle, to one count per user and one first-seen row per value.
    """
    merged = activity.withColumn("ts_ms", F.expr(f"if(window_ms < {since}, 0, ts_ms)"))
    pv_counts = merged.groupBy("uid", "ts_ms").agg(F.expr("sum(pv) AS pv"))
    profiles = compute_running_totals(
        pv_counts, get_first_seen_times(merged, ATTRIBUTES), listed=ATTRIBUTES
    ).filter("ts_ms > 0")
    is_ambiguous_sql = "array_contains({0}, '') OR contains(concat_ws('', {0}), ',')"
    exact_exprs = [
        f"if({is_ambiguous_sql.format(name)}, {name}, NULL) AS exact_{name}"
        for name in ATTRIBUTES
    ]
    return _format_profile_rows(
        with_window_label(profiles).selectExpr("*", *exact_exprs), ATTRIBUTES
    )


def profiles_to_activity(profiles: DataFrame) -> DataFrame:
    """Convert rows from ``build_window_profiles`` back to cumulative activity rows with ``window_ms`` 0."""
    array_exprs = [
        f"coalesce(exact_{name}, array_remove(split({name}, ','), '')) AS {name}"
        for name in ATTRIBUTES
    ]
    return profiles.selectExpr(
        "0L AS window_ms", "uid", "ts AS ts_ms", "pv", *array_exprs
    )


def _format_profile_rows(profiles: DataFrame, listed: Sequence[str]) -> DataFrame:
    return profiles.withColumns(
        {name: F.concat_ws(",", name) for name in listed}
    ).withColumnRenamed("ts_ms", "ts")


def build_running_profiles(events: DataFrame) -> DataFrame:
    """Build each user's cumulative profile as of every event. Expects the output of ``deduplicate_events``."""
    activity = events.selectExpr(
        "uid", "ts_ms", "1L AS pv", *[f"array({name}) AS {name}" for name in ATTRIBUTES]
    )
    profiles = compute_running_totals(
        activity,
        get_first_seen_times(activity, ATTRIBUTES),
        listed=DEVICE_ATTRIBUTES,
        counted=["search_item"],
    )
    return _format_profile_rows(profiles.drop("pv_before"), DEVICE_ATTRIBUTES)


def start_activity(warehouse: Warehouse) -> StreamingQuery:
    """Maintain each signed-in user's activity per window. Downstream jobs read this instead of individual events."""
    events = parse_user_events(warehouse.topic("topic_log")).filter("uid <> ''")
    windowed = events.withColumn("window_ms", window_start("ts_ms", ACTIVITY_WINDOW))
    return start_late_join(
        warehouse,
        ACTIVITY,
        window_activity,
        JoinSide(windowed, on=["window_ms", "uid"]),
    )


def start_device_profiles(warehouse: Warehouse) -> StreamingQuery:
    """Start the stream that maintains the cumulative profile per user and window.

    An event in or after its user's latest window recomputes only that window, from the user's two rows in
    ``CONDENSED_ACTIVITY``. A late event recomputes its own window and all later ones, from the preceding stored row.
    """
    activity, summaries, profiles = map(
        warehouse.table, (ACTIVITY, CONDENSED_ACTIVITY, DEVICE_PROFILES)
    )

    def write_updates(
        batch_id: int, *updates: tuple[KeyedTable, DataFrame, Transform]
    ) -> None:
        run_in_parallel(
            warehouse.spark,
            lambda update: update[0].replace(update[1], batch_id, update[2]),
            updates,
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if profiles.is_new(before=batch_id):
            all_activity = activity.read()
            write_updates(
                batch_id,
                (profiles, build_window_profiles(all_activity), unchanged),
                (summaries, compact_activity(all_activity), unchanged),
            )
            return
        user_filter = build_key_filter(batch.select("uid"))
        with cached(
            summaries.read(user_filter, before=batch_id)
        ) as prior_summaries, cached(
            _get_affected_users(batch, prior_summaries)
        ) as affected_users:
            late_filter = build_since_filter(affected_users.filter("is_late"), "uid")
            on_time_users = affected_users.filter("NOT is_late").select("uid")
            baseline_counts = (
                late_filter(profiles.lookup(before=batch_id), "ts")
                .groupBy("uid")
                .min("pv_before")
            )
            baseline_profiles = profiles.read(
                build_key_filter(baseline_counts.toDF("uid", "pv")), before=batch_id
            )
            stored_activity = activity.lookup()
            recent_activity = build_key_filter(batch)(stored_activity).unionByName(
                prior_summaries.join(batch, list(ACTIVITY.key), "left_anti")
            )
            required_activity = union_all(
                profiles_to_activity(baseline_profiles),
                late_filter(stored_activity, "window_ms"),
                recent_activity.join(on_time_users, "uid", "left_semi"),
            )
            window_filter = build_key_filter(
                batch.select("uid", time_label("window_ms").alias("stt"))
            )

            def select_stale_rows(rows: DataFrame) -> DataFrame:
                return late_filter(rows, "ts").unionByName(
                    window_filter(rows).join(on_time_users, "uid", "left_semi")
                )

            with cached(
                lookup_join(required_activity, affected_users, ["uid"])
            ) as history:
                rebuilt_profiles = build_window_profiles(history, "since")
                write_updates(
                    batch_id,
                    (profiles, rebuilt_profiles, select_stale_rows),
                    (summaries, compact_activity(history), user_filter),
                )

    return warehouse.start_batches(
        DEVICE_PROFILES.name,
        warehouse.stream(ACTIVITY).select(*ACTIVITY.key),
        process_batch,
    )


def _get_affected_users(changed_windows: DataFrame, summaries: DataFrame) -> DataFrame:
    """Return each user's earliest changed window (``since``) and whether a later one is already stored (``is_late``)."""
    latest_stored = summaries.groupBy("uid").agg(F.expr("max(window_ms) AS last"))
    earliest_changed = changed_windows.groupBy("uid").agg(
        F.expr("min(window_ms) AS since")
    )
    return earliest_changed.join(latest_stored, "uid", "left").selectExpr(
        "uid", "since", "coalesce(since < last, false) AS is_late"
    )


def running_device_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user's cumulative event count, device attributes and distinct search count at each app log event."""
    return build_running_profiles(
        materialize(
            deduplicate_events(
                parse_user_events(Inputs(spark, data_dir).topic("topic_log"))
            )
        )
    )


def device_profile_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each signed-in user's cumulative profile for every three-minute window with activity."""
    return (
        Warehouse.scratch(spark, data_dir)
        .run(start_activity, start_device_profiles)
        .read(DEVICE_PROFILES)
    )
