"""Daily conversion funnel: user counts for page views, cart additions, orders and payments."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.clock import local_date
from tillhouse.operators.union import union_all
from tillhouse.plans.dwd.cart import (
    CART_CHANGES,
    cart_additions,
    deduplicate_cart_additions,
)
from tillhouse.plans.dwd.order_lines import PLACED_LINE_INPUTS, extract_placed_lines
from tillhouse.plans.dwd.settlement import PAYMENTS, paid_lines
from tillhouse.session import materialize
from tillhouse.sources.app_log import parse_page_views
from tillhouse.sources.changes import parse_changes
from tillhouse.sources.inputs import Inputs


def build_funnel(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Count daily distinct users who reached each stage and all stages. Each stage needs ``user_id`` and ``ts_ms``."""
    events = union_all(
        *[
            df.selectExpr("user_id", "ts_ms", f"'{name}' AS stage")
            for name, df in stages.items()
        ]
    )
    by_user_day = events.filter("user_id <> ''").groupBy(
        local_date("ts_ms").alias("day"), "user_id"
    )
    stage_flags = by_user_day.agg(
        *[F.expr(f"any(stage = '{name}') AS reached_{name}") for name in stages]
    )
    return stage_flags.groupBy(F.expr("string(day) AS cur_date")).agg(
        *[F.expr(f"count_if(reached_{name}) AS {name}_users") for name in stages],
        F.expr(
            f"count_if({' AND '.join(f'reached_{name}' for name in stages)}) AS all_stage_users"
        ),
    )


def daily_user_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily user counts for the page view, cart addition, order and payment stages."""
    inputs = Inputs(spark, data_dir)
    changes = materialize(
        parse_changes(
            inputs.topic("topic_db"), CART_CHANGES, *PLACED_LINE_INPUTS, PAYMENTS
        )
    )
    order_lines = extract_placed_lines(changes)
    return build_funnel(
        {
            "view": parse_page_views(inputs.topic("topic_log"), ["uid"]).selectExpr(
                "uid AS user_id", "ts AS ts_ms"
            ),
            "cart": deduplicate_cart_additions(
                cart_additions(CART_CHANGES.rows(changes, ["op"]))
            ),
            "order": order_lines,
            "pay": paid_lines(
                order_lines, PAYMENTS.rows(changes), inputs.lookup("base_dic")
            ),
        }
    )
