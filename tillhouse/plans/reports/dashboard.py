"""The six management dashboard series, each aggregated from a stored window table into ``name`` and ``value``."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.plans.dwd.order_lines import start_order_lines
from tillhouse.plans.dws.search import KEYWORDS, start_keyword_windows_from_log
from tillhouse.plans.dws.trade import (
    PRODUCT_ORDERS,
    PROVINCE_ORDERS,
    start_product_windows,
    start_province_windows,
)
from tillhouse.plans.dws.traffic import TRAFFIC, TRAFFIC_STAGES
from tillhouse.plans.dws.windows import WindowTable
from tillhouse.streaming.warehouse import Stage, Warehouse


@dataclass(frozen=True)
class Chart:
    """A series that sums a window table's ``value`` column by its ``name`` column. ``stages`` populate the table."""

    table: WindowTable
    name: str
    value: str
    stages: Sequence[Stage]

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Aggregate the series from the table's current contents."""
        by_name = warehouse.read(self.table.spec).groupBy(
            F.expr(f"{self.name} AS name")
        )
        return by_name.agg(F.expr(f"sum({self.value}) AS value"))

    def build(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Build the series from the raw topics by running ``stages`` in a scratch warehouse."""
        return self.read(Warehouse.scratch(spark, data_dir).run(*self.stages))


_PROVINCE_STAGES = (start_order_lines, start_province_windows)

VISITORS_BY_VERSION = Chart(TRAFFIC, "vc", "uv_ct", TRAFFIC_STAGES)
VISITORS_BY_CHANNEL = Chart(TRAFFIC, "ch", "uv_ct", TRAFFIC_STAGES)
ORDERS_BY_PROVINCE = Chart(
    PROVINCE_ORDERS, "province_name", "order_count", _PROVINCE_STAGES
)
AMOUNT_BY_PROVINCE = Chart(
    PROVINCE_ORDERS, "province_name", "order_amount", _PROVINCE_STAGES
)
KEYWORD_TOTALS = Chart(
    KEYWORDS, "keyword", "keyword_count", (start_keyword_windows_from_log,)
)
AMOUNT_BY_TRADEMARK = Chart(
    PRODUCT_ORDERS,
    "trademark_name",
    "order_amount",
    (start_order_lines, start_product_windows),
)


def report_visitors_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum daily unique visitors by the app version of their first page view of the day."""
    return VISITORS_BY_VERSION.build(spark, data_dir)


def report_visitors_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum daily unique visitors by install channel, as a single bar chart ``series``."""
    return VISITORS_BY_CHANNEL.build(spark, data_dir).withColumn("series", F.lit(0))


def report_orders_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count by province name, as a single bar chart ``series``."""
    return ORDERS_BY_PROVINCE.build(spark, data_dir).withColumn("series", F.lit(0))


def report_amount_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total order amount by province name, for a map chart."""
    return AMOUNT_BY_PROVINCE.build(spark, data_dir)


def report_keyword_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total search count for each keyword."""
    return KEYWORD_TOTALS.build(spark, data_dir)


def report_amount_by_trademark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total order amount by brand name."""
    return AMOUNT_BY_TRADEMARK.build(spark, data_dir)
