"""Daily user retention by registration cohort."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.clock import local_date
from tillhouse.operators.dedup import earliest
from tillhouse.operators.union import union_all
from tillhouse.sources.app_log import parse_page_views
from tillhouse.sources.changes import ChangeSelection
from tillhouse.sources.inputs import Inputs

ACCOUNT_CHANGES = ChangeSelection("user_info", ("id",), rename={"id": "uid"})


def get_new_users(changes: DataFrame) -> DataFrame:
    """Return each ``uid`` whose earliest change is an insert, with the insert date as its ``cohort``.

    All other accounts predate the change feed.
    """
    first_changes = earliest(changes.filter("uid <> ''"), ["uid"])
    return first_changes.filter("op = 'c'").select(
        "uid", local_date("ts_ms").alias("cohort")
    )


def compute_retention(users: DataFrame, views: DataFrame) -> DataFrame:
    """Count the new users with a page view per cohort and ``day_offset``. Offset 0 always has a row.

    Each task pre-aggregates a user's views to a set of dates, and the cohort is attached in the same shuffle.
    """
    activity = union_all(
        users, views.filter("uid <> ''").select("uid", local_date("ts").alias("day"))
    )
    by_user = activity.groupBy("uid").agg(
        F.expr("max(cohort) AS cohort"), F.expr("collect_set(day) AS days")
    )
    # Every user gets a row for the registration date, active or not, so that date's row count is the cohort size.
    user_days = by_user.filter("cohort IS NOT NULL").selectExpr(
        "cohort",
        "array_contains(days, cohort) AS starts_active",
        "explode(array_append(filter(days, day -> day > cohort), cohort)) AS day",
    )
    daily_counts = user_days.groupBy("cohort", "day").agg(
        F.expr("count(*) AS users"),
        F.expr("count_if(day > cohort OR starts_active) AS active_users"),
    )
    return daily_counts.withColumn(
        "cohort_size", F.max("users").over(Window.partitionBy("cohort"))
    ).selectExpr(
        "string(cohort) AS cohort_date",
        "datediff(day, cohort) AS day_offset",
        "cohort_size",
        "active_users",
        "active_users / cohort_size AS retention_rate",
    )


def user_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each daily cohort's active user count and retention rate for the registration date and later dates."""
    inputs = Inputs(spark, data_dir)
    users = get_new_users(ACCOUNT_CHANGES.read(inputs.topic("topic_db"), ["op"]))
    return compute_retention(
        users, parse_page_views(inputs.topic("topic_log"), ["uid"])
    )
