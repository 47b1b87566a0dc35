"""Lifetime order, payment, cancellation and refund totals per buyer.

The job consumes the signed changelogs of the four fact tables, so a fact that is updated, deleted or reassigned to
another user retracts its previous version. Lines are first aggregated per order. A user's stored totals are then
updated incrementally by subtracting the changed orders' old values and adding their new ones, which avoids reading a
high-volume buyer's other orders.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.values import amount, total
from tillhouse.operators.union import union_all
from tillhouse.plans.dwd.order_lines import ORDER_LINES, start_order_lines
from tillhouse.plans.dwd.refunds import COMPLETED_REFUNDS, start_completed_refunds
from tillhouse.plans.dwd.settlement import (
    CANCELLED_LINES,
    PAID_LINES,
    start_cancelled_lines,
    start_paid_lines,
)
from tillhouse.streaming.pruning import build_key_filter
from tillhouse.streaming.replay import replay
from tillhouse.streaming.warehouse import TableSpec, Warehouse

# Maps each trade step to its fact table and amount column.
STEPS = {
    "order": (ORDER_LINES, "split_total_amount"),
    "paid": (PAID_LINES, "split_payment_amount"),
    "cancel": (CANCELLED_LINES, "split_total_amount"),
    "refund": (COMPLETED_REFUNDS, "refund_amount"),
}

ORDER_STEPS = TableSpec(
    "dws_user_trade_steps",
    "user_id string, order_id string, step string, ordered_ms bigint, fact_count bigint, amount decimal(38,2)",
    key=("user_id", "order_id", "step", "ordered_ms"),
)
TRADE_SUMMARIES = TableSpec(
    "dws_user_trade_summary",
    ", ".join(
        [
            "user_id string",
            *[f"{step}_count bigint" for step in STEPS],
            *[f"{step}_amount decimal(38,2)" for step in STEPS],
            "first_order_ms bigint, last_order_ms bigint",
        ]
    ),
    key=("user_id",),
)


def compute_step_deltas(facts: DataFrame, step: str) -> DataFrame:
    """Convert a step's changelog rows to count and amount deltas for their orders, dropping facts without a user."""
    user_facts = facts.filter("user_id <> ''").withColumn(
        "amount", amount(STEPS[step][1])
    )
    return user_facts.withColumn("step", F.lit(step)).selectExpr(
        "user_id",
        "order_id",
        "step",
        "if(step = 'order', ts_ms, NULL) AS ordered_ms",
        "sign AS fact_count",
        "sign * amount AS amount",
    )


def per_order(steps: DataFrame) -> DataFrame:
    """Aggregate deltas into ``ORDER_STEPS`` rows, dropping steps whose facts have all been retracted."""
    aggregates = F.expr("sum(fact_count) AS fact_count"), total("amount").alias(
        "amount"
    )
    return (
        steps.groupBy(*ORDER_STEPS.key)
        .agg(*aggregates)
        .filter("fact_count <> 0 OR amount <> 0")
    )


def trade_summaries(steps: DataFrame) -> DataFrame:
    """Compute per-user totals. To limit skew, rows are partitioned by order and then pre-aggregated in each task."""
    orders = steps.groupBy("user_id", "order_id", "step").agg(
        F.expr("sum(amount) AS amount"),
        F.expr("min(ordered_ms) AS first_ms"),
        F.expr("max(ordered_ms) AS last_ms"),
    )
    return orders.groupBy("user_id").agg(
        *[F.expr(f"count_if(step = '{step}') AS {step}_count") for step in STEPS],
        *[
            total(f"if(step = '{step}', amount, NULL)").alias(f"{step}_amount")
            for step in STEPS
        ],
        F.expr("min(first_ms) AS first_order_ms"),
        F.expr("max(last_ms) AS last_order_ms"),
    )


def update_summaries(
    stored: DataFrame, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Incrementally update the ``stored`` summaries from the changed orders' ``before`` and ``after`` summaries.

    ``is_stale`` flags users whose first or last order time was retracted and not replaced by one at least as early or
    as late, respectively. The new value must be recomputed from all of their orders.
    """
    sum_columns = [
        f"{step}_{measure}" for measure in ("count", "amount") for step in STEPS
    ]
    parts = {"stored": stored, "before": before, "after": after}
    combined = union_all(
        *[df.withColumn("part", F.lit(name)) for name, df in parts.items()]
    )
    signed = combined.withColumns(
        {name: F.expr(f"if(part = 'before', -{name}, {name})") for name in sum_columns}
    )

    def build_stale_check(column: str, op: str) -> str:
        stored_ms, before_ms, after_ms = (
            f"max(if(part = '{name}', {column}, NULL))" for name in parts
        )
        return f"({before_ms} = {stored_ms}) IS TRUE AND ({after_ms} {op} {stored_ms}) IS NOT TRUE"

    updated = signed.groupBy("user_id").agg(
        *[F.sum(name).alias(name) for name in sum_columns],
        F.expr("min(first_order_ms) AS first_order_ms"),
        F.expr("max(last_order_ms) AS last_order_ms"),
        F.expr(
            f"{build_stale_check('first_order_ms', '<=')} OR {build_stale_check('last_order_ms', '>=')} AS is_stale"
        ),
    )
    return updated.filter(" OR ".join(f"{step}_count > 0" for step in STEPS))


def start_trade_summaries(warehouse: Warehouse) -> StreamingQuery:
    """Maintain one summary row per buyer from the order-line, payment, cancellation and completed-refund facts."""
    steps = warehouse.table(ORDER_STEPS)
    summaries = warehouse.table(TRADE_SUMMARIES)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        changes = steps.merge(batch, batch_id, per_order)
        if steps.is_new(before=batch_id):
            summaries.replace(trade_summaries(changes), batch_id)
            return
        user_filter = build_key_filter(changes.select("user_id"))
        order_filter = build_key_filter(changes.select("user_id", "order_id"))
        before, after = (
            trade_summaries(steps.read(order_filter, before=end))
            for end in (batch_id, batch_id + 1)
        )
        with warehouse.staged(
            update_summaries(
                summaries.read(user_filter, before=batch_id), before, after
            )
        ) as updated:
            recomputed = trade_summaries(
                steps.read(
                    build_key_filter(updated.filter("is_stale").select("user_id"))
                )
            )
            summaries.replace(
                union_all(updated.filter("NOT is_stale"), recomputed),
                batch_id,
                user_filter,
            )

    deltas = [
        compute_step_deltas(warehouse.stream(spec), step)
        for step, (spec, _) in STEPS.items()
    ]
    return warehouse.start_batches(
        TRADE_SUMMARIES.name, union_all(*deltas), process_batch
    )


TRADE_SUMMARY_STAGES = (
    (start_order_lines, start_completed_refunds),
    (start_paid_lines, start_cancelled_lines),
    start_trade_summaries,
)


def dws_user_trade_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the change feed and return each buyer's order counts and amounts for every trade step."""
    return replay(
        Warehouse.scratch(spark, data_dir), "topic_db", *TRADE_SUMMARY_STAGES
    ).read(TRADE_SUMMARIES)
