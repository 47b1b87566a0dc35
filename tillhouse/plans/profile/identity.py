"""Identity resolution: group devices and accounts that are linked by logins."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import lookup_join
from tillhouse.session import materialize
from tillhouse.sources.app_log import PLACEHOLDER_DEVICE_ID, parse_log_records
from tillhouse.sources.inputs import Inputs


def build_identity_groups(logins: DataFrame) -> DataFrame:
    """Assign each device (``mid``) and user (``uid``) to its connected component in the login graph.

    The group ID is the smallest node ID. The placeholder device ID is excluded because many devices share it.
    """
    pairs = logins.selectExpr(
        f"'device:' || nullif(mid, '{PLACEHOLDER_DEVICE_ID}') AS a",
        "'user:' || nullif(uid, '') AS b",
    )
    distinct_pairs = materialize(pairs.distinct())
    nodes = (
        distinct_pairs.selectExpr("explode(array(a, b)) AS node").dropna().distinct()
    )
    node_components = nodes.join(
        connected_components(distinct_pairs.dropna()), "node", "left"
    )
    members = materialize(
        node_components.selectExpr("node", "coalesce(component, node) AS component")
    )
    groups = members.groupBy("component").agg(
        F.expr("min(node) AS group_id"),
        F.expr("count_if(startswith(node, 'device:')) AS device_count"),
        F.expr("count_if(startswith(node, 'user:')) AS user_count"),
    )
    return lookup_join(members, groups, ["component"]).selectExpr(
        "split(node, ':', 2)[0] AS kind",
        "split(node, ':', 2)[1] AS member_id",
        "group_id",
        "device_count",
        "user_count",
    )


def device_user_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the groups of devices and accounts in the app log that are linked through shared logins."""
    return build_identity_groups(
        parse_log_records(Inputs(spark, data_dir).topic("topic_log"), ["mid", "uid"])
    )
