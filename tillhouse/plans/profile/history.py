"""Full-history user profiles: scores for all six age bands, per-user profile documents, and audience sizes."""

import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.clock import format_compact_date, local_date
from tillhouse.functions.labels import AGE_BANDS, time_period
from tillhouse.operators.dedup import get_current_rows, latest
from tillhouse.plans.dim.products import read_products_with_brand
from tillhouse.plans.dwd.order_lines import PLACED_LINE_INPUTS, extract_placed_lines
from tillhouse.plans.profile.devices import (
    DEVICE_ATTRIBUTES,
    deduplicate_events,
    parse_user_events,
)
from tillhouse.plans.profile.interests import (
    UNKNOWN_INTEREST,
    build_term_dictionary,
    with_interest_categories,
)
from tillhouse.plans.profile.labels import (
    AGES_AS_OF,
    ORDER_CHANGES,
    USER_CHANGES,
    label_orders,
    label_users,
)
from tillhouse.plans.profile.weights import SCORE_TYPE, compute_band_scores
from tillhouse.session import materialize, new_scratch_folder
from tillhouse.sources.changes import ChangeSelection, parse_changes
from tillhouse.sources.inputs import Inputs

MEASUREMENT_CHANGES = ChangeSelection("user_info_sup_msg", ("uid", "height", "weight"))

AUDIENCE_LABELS = ("age_group", "era", "constellation", "gender", "best_band")

# Maps each struct in a profile document to the label columns it contains.
DOCUMENT_GROUPS = {
    "base": ("gender", "birthday", "base_age", "zodiac_sign", "height", "weight"),
    "device": (*DEVICE_ATTRIBUTES, "login_time_slot"),
    "log": ("intraday_pv",),
    "purchase": ("sku_id", "tm_name", "b1_name"),
    "computed": ("best_band", "best_score"),
}


class ShopHistory:
    """Users, orders and order lines from a single parse of the change feed, which also covers ``extra_selections``."""

    def __init__(
        self,
        inputs: Inputs,
        *extra_selections: ChangeSelection,
        as_of: datetime.date = AGES_AS_OF,
    ):
        self.inputs = inputs
        selections = (
            USER_CHANGES,
            ORDER_CHANGES,
            *PLACED_LINE_INPUTS,
            *extra_selections,
        )
        self.changes = materialize(parse_changes(inputs.topic("topic_db"), *selections))
        self.users = label_users(USER_CHANGES.rows(self.changes, ["op"]), as_of)

    @cached_property
    def orders(self) -> DataFrame:
        """The current orders with their time of day and price band."""
        return label_orders(ORDER_CHANGES.rows(self.changes, ["op"]))

    @cached_property
    def lines(self) -> DataFrame:
        return extract_placed_lines(self.changes)

    @cached_property
    def products(self) -> DataFrame:
        return read_products_with_brand(self.inputs).drop("sku_name")


def get_most_frequent_values(history: ShopHistory, events: DataFrame) -> DataFrame:
    """Return the most frequent non-empty ``value`` per user and ``feature``, breaking ties by the smallest value."""
    search_item = F.expr("if(is_launch, NULL, search_item) AS search_item")
    event_counts = (
        events.filter("uid IS NOT NULL").groupBy("uid", "os", search_item).count()
    )
    event_features = with_interest_categories(
        event_counts, build_term_dictionary(history.inputs)
    ).selectExpr(
        "uid",
        "count",
        f"stack(2, 'device', os, 'search', nullif(search_category, '{UNKNOWN_INTEREST}')) AS (feature, value)",
    )
    order_features = history.orders.selectExpr(
        "user_id", "1", "stack(2, 'time', time_period, 'price', price_range)"
    )
    product_features = history.lines.join(history.products, "sku_id").selectExpr(
        "user_id", "1", "stack(2, 'category', category1_name, 'brand', trademark_name)"
    )
    by_value = (
        event_features.union(order_features)
        .union(product_features)
        .filter("value <> ''")
        .groupBy("uid", "feature", "value")
    )
    ranked = by_value.agg(F.expr("-sum(count) AS rank")).groupBy("uid", "feature")
    return ranked.agg(F.expr("min(struct(rank, value)).value AS value"))


def score_users(history: ShopHistory, events: DataFrame) -> DataFrame:
    """Return users with ``scores`` per age band, plus ``best_band`` and ``best_score`` if any score is positive."""
    band_sums_sql = ", ".join(
        f"CAST(coalesce(sum(scores['{band}']), 0) AS {SCORE_TYPE})"
        for band in AGE_BANDS
    )
    feature_scores = get_most_frequent_values(history, events).join(
        compute_band_scores(history.inputs.lookup("age_weights")), ["feature", "value"]
    )
    scored = history.users.join(
        feature_scores.groupBy("uid").agg(F.expr(f"array({band_sums_sql}) AS scores")),
        "uid",
        "left",
    )
    return (
        scored.withColumn(
            "scores",
            F.expr(f"coalesce(scores, array_repeat(0.000BD, {len(AGE_BANDS)}))"),
        )
        .withColumn(
            "best_score", F.expr("if(array_max(scores) > 0, array_max(scores), NULL)")
        )
        .withColumn(
            "best_band",
            F.expr(
                f"get(array{AGE_BANDS}, int(array_position(scores, best_score)) - 1)"
            ),
        )
    )


def build_device_labels(events: DataFrame) -> DataFrame:
    """Return each user's devices and channels, the time of day of their latest event, and that day's event count."""
    daily_activity = (
        deduplicate_events(events)
        .groupBy("uid", local_date("ts_ms"))
        .agg(
            F.expr("max(ts_ms) AS ts_ms"),
            F.expr("count(*) AS pv"),
            *[F.expr(f"collect_set({name}) AS {name}") for name in DEVICE_ATTRIBUTES],
        )
    )
    return daily_activity.groupBy("uid").agg(
        *[
            F.expr(
                f"concat_ws(',', sort_array(array_distinct(flatten(collect_list({name}))))) AS {name}"
            )
            for name in DEVICE_ATTRIBUTES
        ],
        time_period("max(ts_ms)").alias("login_time_slot"),
        F.expr("max_by(pv, ts_ms) AS intraday_pv"),
    )


def build_profile_documents(history: ShopHistory, events: DataFrame) -> DataFrame:
    """Build one nested profile row per user. ``history`` must include ``MEASUREMENT_CHANGES``."""
    measurements = get_current_rows(
        MEASUREMENT_CHANGES.rows(history.changes, ["op"]), "uid"
    ).select("uid", "height", "weight")
    latest_lines = latest(
        history.lines.select("user_id", "ts_ms", "id", "sku_id"),
        ["user_id"],
        ["ts_ms", "id"],
    )
    latest_purchases = latest_lines.join(history.products, "sku_id", "left").selectExpr(
        "user_id AS uid",
        "sku_id",
        "trademark_name AS tm_name",
        "category1_name AS b1_name",
    )
    labels = score_users(history, events).withColumnsRenamed(
        {"age": "base_age", "constellation": "zodiac_sign"}
    )
    for extra_labels in (measurements, build_device_labels(events), latest_purchases):
        labels = labels.join(extra_labels, "uid", "left")
    struct_exprs = [
        f"struct({', '.join(columns)}) AS {group}"
        for group, columns in DOCUMENT_GROUPS.items()
    ]
    return (
        labels.fillna({"intraday_pv": 0})
        .withColumn("ds", format_compact_date("ts_ms"))
        .selectExpr("uid", "uname", *struct_exprs, "ts_ms", "ds")
    )


def compute_audience_sizes(history: ShopHistory, events: DataFrame) -> DataFrame:
    """Count users and buyers for each value of each audience label."""
    buyers = history.lines.selectExpr("user_id AS uid", "true AS is_buyer").distinct()
    users = score_users(history, events).join(buyers, "uid", "left")
    by_value = users.unpivot(
        "is_buyer", list(AUDIENCE_LABELS), "label", "label_value"
    ).groupBy("label", "label_value")
    return by_value.agg(
        F.expr("count(*) AS users"), F.expr("count(is_buyer) AS buyers")
    )


def user_age_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's score for all six age bands, with the highest-scoring band flagged."""
    inputs = Inputs(spark, data_dir)
    users = score_users(
        ShopHistory(inputs), parse_user_events(inputs.topic("topic_log"))
    )
    band_scores = users.selectExpr(
        "uid",
        "best_band",
        f"inline(arrays_zip(array{AGE_BANDS}, scores)) AS (age_band, score)",
    )
    return band_scores.selectExpr(
        "uid", "age_band", "score", "age_band <=> best_band AS is_best"
    )


def user_profile_document(
    spark: SparkSession, data_dir: str, documents_dir: str | None = None
) -> DataFrame:
    """Write one JSON document per user to ``documents_dir``, and return the documents' labels as flat rows."""
    inputs = Inputs(spark, data_dir)
    output_dir = documents_dir or new_scratch_folder(spark)
    documents = build_profile_documents(
        ShopHistory(inputs, MEASUREMENT_CHANGES),
        materialize(parse_user_events(inputs.topic("topic_log"))),
    )
    documents.write.json(output_dir)
    stored_documents = spark.read.schema(documents.schema).json(output_dir)
    return stored_documents.selectExpr(
        "uid", "uname", *[f"{group}.*" for group in DOCUMENT_GROUPS], "ts_ms", "ds"
    )


def profile_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return audience sizes by gender, declared and scored age band, era and zodiac sign."""
    inputs = Inputs(spark, data_dir)
    return compute_audience_sizes(
        ShopHistory(inputs), parse_user_events(inputs.topic("topic_log"))
    )
