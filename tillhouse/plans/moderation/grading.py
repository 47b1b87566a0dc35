"""Comment grading: ``P0`` if the last comma-separated token is a banned word, ``P1`` if one occurs anywhere.

Only ``P0`` counts as a violation; ``P1`` flags a comment for manual review.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.text import split_on_commas
from tillhouse.operators.dedup import ARRIVAL_ORDER, earliest
from tillhouse.operators.dictionary import with_matches
from tillhouse.operators.joins import join_distinct_values_in_range
from tillhouse.plans.dwd import comments
from tillhouse.plans.moderation.words import BANNED_WORDS, read_word_lists
from tillhouse.session import materialize
from tillhouse.sources.inputs import Inputs
from tillhouse.streaming.late_join import JoinSide, start_late_join
from tillhouse.streaming.warehouse import TableSpec, Warehouse

GRADED_COMMENTS = TableSpec(
    "comment_grades",
    "order_id string, ts_ms bigint, user_id string, consignee string, ds string, msg string, is_violation int,"
    " violation_grade string, violation_msg string",
    key=("order_id", "ts_ms"),
)


def with_grades(comment_texts: DataFrame, banned_words: DataFrame) -> DataFrame:
    """Grade ``msg``, adding ``is_violation``, ``violation_grade`` and ``violation_msg`` (the offending words)."""
    # A banned last token is always among the matched words, so one scan covers both the P0 and P1 checks.
    matched_words = F.expr("sort_array(array_distinct(matches.word))")
    flagged = (
        with_matches(comment_texts, "msg", banned_words)
        .withColumns(
            {
                "found": matched_words,
                "last_piece": F.try_element_at(split_on_commas("msg"), F.lit(-1)),
            }
        )
        .withColumn(
            "is_violation", F.expr("int(array_contains(found, last_piece) IS TRUE)")
        )
    )
    return flagged.selectExpr(
        *comment_texts.columns,
        "is_violation",
        "CASE WHEN is_violation = 1 THEN 'P0' WHEN size(found) > 0 THEN 'P1' ELSE '' END AS violation_grade",
        "if(is_violation = 1, last_piece, concat_ws(', ', found)) AS violation_msg",
    )


def grade_comments(comment_orders: DataFrame, banned_words: DataFrame) -> DataFrame:
    """Return one grade per order and comment time, using the comment and order change pair that arrived first."""
    pairs = comment_orders.selectExpr(
        "order_id",
        "ts_ms",
        "msg_id",
        "info_msg_id",
        "user_id",
        "info_consignee AS consignee",
        "ds",
        "comment_txt AS msg",
    )
    return with_grades(
        earliest(pairs, GRADED_COMMENTS.key, ["msg_id", "info_msg_id"]), banned_words
    )


def summarize_offenders(graded_comments: DataFrame) -> DataFrame:
    """Aggregate flagged comments per user: counts by grade, worst grade, time range and latest offending words."""
    flagged = graded_comments.filter("user_id <> '' AND violation_grade <> ''")
    return flagged.groupBy("user_id").agg(
        F.expr("count_if(violation_grade = 'P0') AS p0_count"),
        F.expr("count_if(violation_grade = 'P1') AS p1_count"),
        F.expr("min(violation_grade) AS worst_grade"),
        F.expr("min(ts_ms) AS first_ts_ms"),
        F.expr("max(ts_ms) AS last_ts_ms"),
        F.expr("max_by(violation_msg, struct(ts_ms, order_id)) AS last_violation_msg"),
    )


def start_moderation(warehouse: Warehouse) -> StreamingQuery:
    """Start a stream that grades comment facts against the banned words stored at processing time."""
    if warehouse.table(BANNED_WORDS).is_new():
        raise ValueError(
            "No banned words have been loaded into this warehouse; run load_word_set first."
        )
    return start_late_join(
        warehouse,
        GRADED_COMMENTS,
        lambda comment_orders: grade_comments(
            comment_orders, warehouse.read(BANNED_WORDS)
        ),
        JoinSide(comments.COMMENT_ORDERS, on=GRADED_COMMENTS.key),
    )


def user_blacklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users whose comments contained banned words. Editing or deleting a comment doesn't clear the flag."""
    inputs = Inputs(spark, data_dir)
    changes = materialize(
        comments.parse_comment_and_order_changes(inputs.topic("topic_db"))
    )
    comment_texts = comments.comment_versions(changes).selectExpr(
        "order_id", "ts_ms", "msg_id", "user_id", "comment_txt AS msg"
    )
    # No order columns are output, so it is enough to check that the order changed within the join range.
    order_times = comments.order_versions(changes).select("order_id", "ts_ms")
    matched_comments = join_distinct_values_in_range(
        earliest(comment_texts, GRADED_COMMENTS.key, ARRIVAL_ORDER),
        order_times,
        ["order_id"],
        comments.ORDER_JOIN_RANGE,
    )
    return summarize_offenders(with_grades(matched_comments, read_word_lists(inputs)))
