"""Streaming age scores that measure how well user activity around a profile change matches the declared age.

Three jobs score two features each. A fourth sums the scores and maps the total to an age band.
"""

import datetime
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.clock import DAY, HOUR, SECOND, format_date, day_start
from tillhouse.functions.labels import scored_age_band
from tillhouse.operators.joins import (
    Reach,
    interval_join,
    join_earliest,
    join_distinct_values_in_range,
)
from tillhouse.plans.dim.products import read_products_with_brand
from tillhouse.plans.profile import base, devices
from tillhouse.plans.profile.base import PROFILE_KEY
from tillhouse.plans.profile.interests import (
    build_term_dictionary,
    with_interest_categories,
)
from tillhouse.plans.profile.labels import AGES_AS_OF, with_order_labels
from tillhouse.plans.profile.weights import SCORE_TYPE, compute_band_scores, with_score
from tillhouse.sources.changes import NOT_DELETE, ChangeSelection
from tillhouse.sources.exports import DailyCsvExport
from tillhouse.sources.inputs import Inputs
from tillhouse.streaming.feeds import SharedChanges
from tillhouse.streaming.late_join import JoinSide, start_late_join
from tillhouse.streaming.pruning import in_values, coalesce_ranges, within
from tillhouse.streaming.warehouse import Stage, TableSpec, Warehouse

Scorer = Callable[[DataFrame, DataFrame, Inputs], DataFrame]

ORDER_JOIN_RANGE = Reach.within(HOUR)
ACTIVITY_JOIN_RANGE = Reach.within(DAY)
SEARCH_SCORE_JOIN_RANGE = Reach.within(5 * SECOND)
GOODS_SCORE_JOIN_RANGE = Reach.within(5 * HOUR)

ORDERS = ChangeSelection(
    "order_info",
    ("id", "user_id", "total_amount", "create_time"),
    NOT_DELETE,
    rename={"id": "order_id", "user_id": "uid"},
)
BUYERS = ChangeSelection(
    "order_info", ("id", "user_id"), NOT_DELETE, rename=ORDERS.rename
)
GOODS = ChangeSelection("order_detail", ("order_id", "sku_id"), NOT_DELETE)
CHANGES = SharedChanges(
    "profile_changes", (base.ACCOUNTS, base.SUPPLEMENTS, ORDERS, BUYERS, GOODS)
)

PURCHASES = TableSpec(
    "profile_purchases",
    "order_id string, uid string, sku_id string, ts_ms bigint",
    key=("ts_ms", "order_id", "uid", "sku_id"),
)
TIME_PRICE_SCORES = TableSpec(
    "profile_score_time_price",
    "uid string, ts_ms bigint, age_group string, order_id string, total_amount decimal(16,2), time_period string,"
    f" price_range string, time_score {SCORE_TYPE}, price_score {SCORE_TYPE}",
    key=PROFILE_KEY,
)
CATEGORY_BRAND_SCORES = TableSpec(
    "profile_score_category_brand",
    "uid string, ts_ms bigint, category_name string, tm_name string, age_group string,"
    f" category_score {SCORE_TYPE}, brand_score {SCORE_TYPE}",
    key=(*PROFILE_KEY, "category_name", "tm_name"),
)
DEVICE_SEARCH_SCORES = TableSpec(
    "profile_score_device_search",
    "uid string, ts_ms bigint, stt string, age_group string, pv bigint, judge_os string, search_category string,"
    f" device_score {SCORE_TYPE}, search_score {SCORE_TYPE}, score_sum {SCORE_TYPE},"
    f" device_scores map<string, {SCORE_TYPE}>, search_scores map<string, {SCORE_TYPE}>",
    key=(*PROFILE_KEY, "stt"),
)
SCORED_AGE_BANDS = TableSpec(
    "profile_scored_age_bands",
    "uid string, ts_ms bigint, search_ts_ms bigint, stt string, goods_ts_ms bigint, category_name string,"
    f" tm_name string, order_id string, age_group string, all_sum {SCORE_TYPE}, new_age_group string",
    key=(
        "ts_ms",
        "uid",
        "search_ts_ms",
        "stt",
        "goods_ts_ms",
        "category_name",
        "tm_name",
    ),
)
CSV_EXPORT = f"{SCORED_AGE_BANDS.name}_csv"


def time_price_scores(
    profiles: DataFrame, orders: DataFrame, inputs: Inputs
) -> DataFrame:
    """Score each profile by the time of day and the price band of its user's earliest order change within an hour."""
    labelled_orders = with_order_labels(orders).filter(
        "uid <> '' AND time_period IS NOT NULL AND price_range IS NOT NULL"
    )
    profile_orders = join_earliest(
        profiles, labelled_orders, ["uid"], ORDER_JOIN_RANGE, "placed"
    ).selectExpr(
        *profiles.columns,
        "placed.order_id",
        "placed.total_amount",
        "placed.time_period",
        "placed.price_range",
    )
    scores = compute_band_scores(inputs.lookup("age_weights"))
    return with_score(
        with_score(profile_orders, scores, "time", "time_period"),
        scores,
        "price",
        "price_range",
    )


def purchases(buyers: DataFrame, goods: DataFrame) -> DataFrame:
    """Join order changes to order line changes within an hour, using the later timestamp as the purchase time.

    Either side can be the later one, so each runs a one-hour lookback join instead of generating all pairs.
    """
    lookback = Reach(before=ORDER_JOIN_RANGE.before, after=0)
    at_line_time = join_distinct_values_in_range(
        goods.drop("msg_id"), buyers.drop("msg_id"), ["order_id"], lookback
    )
    at_order_time = join_distinct_values_in_range(
        buyers.drop("msg_id"), goods.drop("msg_id"), ["order_id"], lookback
    )
    return at_line_time.unionByName(at_order_time).dropna().distinct()


def category_brand_scores(
    profiles: DataFrame, bought: DataFrame, inputs: Inputs
) -> DataFrame:
    """Score each profile by the cross product of the top-level categories and brands its user bought within an hour."""
    enriched_purchases = bought.join(
        read_products_with_brand(inputs), "sku_id"
    ).selectExpr(
        "uid",
        "ts_ms",
        "nullif(category1_name, '') AS category_name",
        "nullif(trademark_name, '') AS tm_name",
    )
    # The collected sets are bounded by the number of top-level categories and brands, not by purchase volume.
    purchase_sets = (
        join_distinct_values_in_range(
            profiles, enriched_purchases, ["uid"], ORDER_JOIN_RANGE
        )
        .groupBy(profiles.columns)
        .agg(
            F.expr("collect_set(category_name) AS categories"),
            F.expr("collect_set(tm_name) AS brands"),
        )
    )
    combinations = purchase_sets.selectExpr(
        *profiles.columns,
        "explode(categories) AS category_name",
        "explode(brands) AS tm_name",
    )
    scores = compute_band_scores(inputs.lookup("age_weights"))
    return with_score(
        with_score(combinations, scores, "category", "category_name"),
        scores,
        "brand",
        "tm_name",
    )


def device_search_scores(
    profiles: DataFrame, so_far: DataFrame, inputs: Inputs
) -> DataFrame:
    """Score each profile against its user's cumulative device profile (``so_far``) per activity window within a day.

    The device feature is the first operating system in the list. The interest lookup treats the entire search list
    as one term, so it only matches while the user has searched for a single category.
    """
    activity_features = with_interest_categories(
        so_far, build_term_dictionary(inputs)
    ).selectExpr(
        "uid",
        "ts_ms",
        "stt",
        "pv",
        "substring_index(os, ',', 1) AS judge_os",
        "search_category",
    )
    profile_activity = interval_join(
        profiles, activity_features, ["uid"], ACTIVITY_JOIN_RANGE, "seen"
    ).selectExpr(
        *profiles.columns,
        "seen.stt",
        "seen.pv",
        "seen.judge_os",
        "seen.search_category",
    )
    scores = compute_band_scores(inputs.lookup("age_weights"))
    scored = with_score(
        with_score(profile_activity, scores, "device", "judge_os"),
        scores,
        "search",
        "search_category",
    )
    return scored.withColumn("score_sum", F.expr("device_score + search_score"))


def total_scores(
    time_price: DataFrame, device_search: DataFrame, category_brand: DataFrame
) -> DataFrame:
    """Interval-join the three score tables by user, sum each matching combination, and map the total to an age band."""
    search_scores = device_search.selectExpr(*PROFILE_KEY, "stt", "score_sum")
    goods_scores = category_brand.selectExpr(
        *PROFILE_KEY,
        "category_name",
        "tm_name",
        "category_score + brand_score AS score_sum",
    )
    with_search_scores = interval_join(
        time_price, search_scores, ["uid"], SEARCH_SCORE_JOIN_RANGE, "search"
    )
    totals = interval_join(
        with_search_scores, goods_scores, ["uid"], GOODS_SCORE_JOIN_RANGE, "goods"
    ).selectExpr(
        *PROFILE_KEY,
        "search.ts_ms AS search_ts_ms",
        "search.stt",
        "goods.ts_ms AS goods_ts_ms",
        "goods.category_name",
        "goods.tm_name",
        "order_id",
        "age_group",
        "time_score + price_score + search.score_sum + goods.score_sum AS all_sum",
    )
    return totals.withColumn("new_age_group", scored_age_band("all_sum"))


def start_profiles(warehouse: Warehouse) -> StreamingQuery:
    """Start the query that maintains the profile topic from the parsed changes shared by the scoring jobs."""
    return base.start_base_profiles(warehouse, CHANGES.stream)


def start_purchases(warehouse: Warehouse) -> StreamingQuery:
    """Start the query that maintains the purchases table used for category and brand scoring."""
    changes = CHANGES.stream(warehouse, [BUYERS, GOODS])
    sides = JoinSide(changes, ["order_id"], BUYERS.rows), JoinSide(
        changes, ["order_id"], GOODS.rows, ORDER_JOIN_RANGE
    )
    return start_late_join(warehouse, PURCHASES, purchases, *sides)


def start_time_price_scores(
    warehouse: Warehouse, as_of: datetime.date = AGES_AS_OF
) -> StreamingQuery:
    """Start the query that maintains time and price scores from the profile topic and the change feed."""
    orders_side = JoinSide(
        ORDERS.rows(CHANGES.stream(warehouse, [ORDERS])),
        on=["uid"],
        reach=ORDER_JOIN_RANGE,
    )
    return _start_scoring_job(
        warehouse, TIME_PRICE_SCORES, time_price_scores, orders_side, as_of
    )


def start_category_brand_scores(
    warehouse: Warehouse, as_of: datetime.date = AGES_AS_OF
) -> StreamingQuery:
    """Start the query that maintains category and brand scores from the profile topic and the purchases table."""
    purchases_side = JoinSide(PURCHASES, on=["uid"], reach=ORDER_JOIN_RANGE)
    return _start_scoring_job(
        warehouse, CATEGORY_BRAND_SCORES, category_brand_scores, purchases_side, as_of
    )


def start_device_search_scores(
    warehouse: Warehouse, as_of: datetime.date = AGES_AS_OF
) -> StreamingQuery:
    """Start the query that maintains device and search scores from the profile topic and cumulative device profiles."""
    devices_side = JoinSide(
        devices.DEVICE_PROFILES,
        ["uid"],
        lambda df: df.withColumnRenamed("ts", "ts_ms"),
        ACTIVITY_JOIN_RANGE,
    )
    return _start_scoring_job(
        warehouse, DEVICE_SEARCH_SCORES, device_search_scores, devices_side, as_of
    )


def _start_scoring_job(
    warehouse: Warehouse,
    target: TableSpec,
    scorer: Scorer,
    features_side: JoinSide,
    as_of: datetime.date,
) -> StreamingQuery:
    def build_scores(birthdays: DataFrame, features: DataFrame) -> DataFrame:
        return scorer(
            base.get_profile_age_groups(birthdays, as_of), features, warehouse.inputs
        )

    profiles_side = JoinSide(
        base.BASE_PROFILES, on=PROFILE_KEY, rows=base.profile_birthdays
    )
    return start_late_join(
        warehouse, target, build_scores, profiles_side, features_side
    )


def start_total_scores(warehouse: Warehouse) -> StreamingQuery:
    """Start the query that maintains total scores and scored age bands from the three score topics."""
    return start_late_join(
        warehouse,
        SCORED_AGE_BANDS,
        total_scores,
        JoinSide(TIME_PRICE_SCORES, on=PROFILE_KEY),
        JoinSide(DEVICE_SEARCH_SCORES, on=["uid"], reach=SEARCH_SCORE_JOIN_RANGE),
        JoinSide(CATEGORY_BRAND_SCORES, on=["uid"], reach=GOODS_SCORE_JOIN_RANGE),
    )


def start_score_export(warehouse: Warehouse) -> StreamingQuery:
    """Start the CSV export of total scores, partitioned by profile date. Only changed days are read and rewritten."""
    table = warehouse.table(SCORED_AGE_BANDS)
    export = DailyCsvExport(warehouse.spark, warehouse.path(CSV_EXPORT))

    def export_batch(batch: DataFrame, batch_id: int) -> None:
        day_starts = dict(batch.distinct().collect())
        time_ranges = coalesce_ranges(
            [(start_ms, start_ms + DAY - 1) for start_ms in sorted(day_starts.values())]
        )
        scores = (
            table.lookup()
            .filter(within("ts_ms", time_ranges))
            .withColumn("day", format_date("ts_ms"))
        )
        export.replace_days(
            scores.filter(in_values("day", day_starts)), day_starts, batch_id
        )

    return warehouse.start_batches(
        CSV_EXPORT,
        table.stream().select(format_date("ts_ms"), day_start("ts_ms")),
        export_batch,
    )


def get_score_export_paths(warehouse: Warehouse) -> dict[str, str]:
    """Return a mapping from each day to the directory containing its current CSV files."""
    return DailyCsvExport(warehouse.spark, warehouse.path(CSV_EXPORT)).current_folders()


def build_scoring_stages(as_of: datetime.date = AGES_AS_OF) -> list[Stage]:
    """Return the pipeline stages that compute and export scored age bands from the raw topics."""
    scoring_jobs = (
        start_device_search_scores,
        start_category_brand_scores,
        start_time_price_scores,
    )
    return [
        (devices.start_activity, CHANGES.start),
        (devices.start_device_profiles, start_purchases, start_profiles),
        [partial(job, as_of=as_of) for job in scoring_jobs],
        start_total_scores,
        start_score_export,
    ]


def score_time_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each profile by the time of day and price band of an order within an hour of the profile change."""
    warehouse = Warehouse.scratch(spark, data_dir)
    return warehouse.run(CHANGES.start, start_profiles, start_time_price_scores).read(
        TIME_PRICE_SCORES
    )


def score_category_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each profile by the top-level categories and brands purchased within an hour of the profile change."""
    warehouse = Warehouse.scratch(spark, data_dir).run(
        CHANGES.start, (start_purchases, start_profiles)
    )
    return warehouse.run(start_category_brand_scores).read(CATEGORY_BRAND_SCORES)


def score_device_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each profile by operating system and search interest, using app activity within a day of the change."""
    warehouse = Warehouse.scratch(spark, data_dir).run(
        (devices.start_activity, base.start_base_profiles)
    )
    warehouse.run(devices.start_device_profiles, start_device_search_scores)
    return warehouse.read(DEVICE_SEARCH_SCORES).drop("device_scores", "search_scores")


def age_band_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full scoring pipeline and return the total scores with their age bands."""
    return (
        Warehouse.scratch(spark, data_dir)
        .run(*build_scoring_stages())
        .read(SCORED_AGE_BANDS)
    )
