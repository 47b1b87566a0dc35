"""Registry of the library's streaming jobs, queries and tables, keyed by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Collection, Iterator

from pyspark.sql import DataFrame, SparkSession

from tillhouse import plans
from tillhouse.plans.dim import history
from tillhouse.plans.dim import tables as dimensions
from tillhouse.plans.dwd import (
    cart,
    comments,
    line_versions,
    order_context,
    order_lines,
    refunds,
    routing,
    settlement,
)
from tillhouse.plans.dwd import traffic as traffic_facts
from tillhouse.plans.dws import buyers, search, sessions, trade, traffic
from tillhouse.plans.dws.windows import WindowTable
from tillhouse.plans.live import views as live
from tillhouse.plans.moderation import grading
from tillhouse.plans.ods import archive, dedup, ingest, replicas
from tillhouse.plans.profile import devices, scoring
from tillhouse.sources.folders import FileSystem
from tillhouse.streaming.warehouse import Job, TableSpec

# The jobs of each tier read only the input topics and the tables of earlier tiers.
JOB_TIERS: tuple[dict[str, Job], ...] = (
    {
        "ingest": ingest.start_ingest,
        "log-archive": archive.start_log_archive,
        "change-dedup": dedup.start_change_dedup,
        "event-dedup": dedup.start_event_dedup,
        "order-replica": replicas.start_order_replica,
        "product-replica": replicas.start_product_replica,
        "dimensions": dimensions.start_dimension_sync,
        "user-history": history.start_history,
        "fact-routing": routing.start_fact_routing,
        "live-routing": routing.start_live_routing,
        "log-split": traffic_facts.start_log_split,
        "visitor-tracking": traffic_facts.start_visitor_tracking,
        "cart-additions": cart.start_cart_additions,
        "order-lines": order_lines.start_order_lines,
        "refund-requests": refunds.start_refund_requests,
        "completed-refunds": refunds.start_completed_refunds,
        "comments": comments.start_comments,
        "comment-orders": comments.start_comment_orders,
        "line-retractions": line_versions.start_line_retractions,
        "product-arrival-windows": trade.start_product_arrival_windows,
        "settled-lines": line_versions.start_settled_lines,
        "line-products": order_context.start_line_products,
        "channel-attribution": order_context.start_channel_attribution,
        "profile-changes": scoring.CHANGES.start,
        "activity": devices.start_activity,
        "live-traffic": live.start_live_traffic,
        "live-changes": live.start_live_changes,
        "live-comments": live.start_live_comments,
    },
    {
        "live-topics": routing.start_live_topics,
        "cancelled-lines": settlement.start_cancelled_lines,
        "paid-lines": settlement.start_paid_lines,
        "paid-back-lines": settlement.start_paid_back_lines,
        "traffic-windows": traffic.start_traffic_windows,
        "home-detail-windows": traffic.start_home_detail_windows,
        "login-windows": traffic.start_login_windows,
        "sessions": sessions.start_sessions,
        "keyword-windows": search.start_keyword_windows,
        "cart-windows": trade.start_cart_windows,
        "product-windows": trade.start_product_windows,
        "province-windows": trade.start_province_windows,
        "moderation": grading.start_moderation,
        "device-profiles": devices.start_device_profiles,
        "base-profiles": scoring.start_profiles,
        "purchases": scoring.start_purchases,
    },
    {
        "trade-summaries": buyers.start_trade_summaries,
        "time-price-scores": scoring.start_time_price_scores,
        "category-brand-scores": scoring.start_category_brand_scores,
        "device-search-scores": scoring.start_device_search_scores,
    },
    {"total-scores": scoring.start_total_scores},
    {"score-export": scoring.start_score_export},
)
JOB_NAMES = tuple(name for tier in JOB_TIERS for name in tier)


def stages(names: Collection[str] = JOB_NAMES) -> list[list[Job]]:
    """Group the named jobs into stages for ``Warehouse.run``."""
    return [[job for name, job in tier.items() if name in names] for tier in JOB_TIERS]


def find_queries() -> dict[str, Callable[..., DataFrame]]:
    """Discover all functions in this package whose first two parameters are ``(spark, data_dir)``."""
    return {
        member.__name__: member
        for member in _iter_module_members()
        if inspect.isfunction(member)
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }


def find_tables() -> dict[str, TableSpec]:
    """Discover all table specs declared in this package."""
    specs = [
        member.spec if isinstance(member, WindowTable) else member
        for member in _iter_module_members()
    ]
    return {spec.name: spec for spec in specs if isinstance(spec, TableSpec)}


def register_tables(spark: SparkSession, output_dir: str) -> None:
    """Register the current snapshot of each table stored in ``output_dir`` as a temporary view of the same name."""
    stored_names = FileSystem(spark, output_dir).names(output_dir)
    for name, spec in find_tables().items():
        if name in stored_names:
            spec.read(spark, output_dir).createOrReplaceTempView(name)


def _iter_module_members() -> Iterator[object]:
    for module in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        yield from vars(importlib.import_module(module.name)).values()
