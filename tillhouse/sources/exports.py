"""JSON and CSV table exports for downstream systems. Both writers fail if the output folder already exists."""

import re
import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from tillhouse.sources.folders import FileSystem

# RFC 4180 quoting, with whitespace preserved.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def camel_case(name: str) -> str:
    """Convert snake_case to camelCase, e.g. ``category3_id`` to ``category3Id``."""
    return re.sub(r"_(.)", lambda match: match[1].upper(), name)


def write_json_messages(rows: DataFrame, folder: str) -> None:
    """Write ``rows`` as JSON Lines with camelCase field names, omitting null fields."""
    rows.toDF(*map(camel_case, rows.columns)).write.json(
        folder, ignoreNullFields=True, encoding="UTF-8"
    )


def read_json_messages(
    spark: SparkSession, folder: str, schema: StructType
) -> DataFrame:
    """Read the output of ``write_json_messages``, restoring the column names from ``schema``."""
    json_schema = StructType(
        [StructField(camel_case(field.name), field.dataType) for field in schema]
    )
    return (
        spark.read.schema(json_schema)
        .json(folder, mode="FAILFAST")
        .toDF(*schema.fieldNames())
    )


def write_csv(rows: DataFrame, folder: str) -> None:
    """Write ``rows`` as CSV with a header. Null is written as an empty field and the empty string as ``""``."""
    rows.write.options(**CSV_OPTIONS).csv(folder)


class DailyCsvExport:
    """A versioned CSV export whose daily partitions can be replaced individually.

    Each version is a folder ``days/<day>/<version>``, renamed into place when complete. The highest version is
    current, so readers of older versions are unaffected. A day with no remaining rows gets an empty version.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._root = root
        self._files = FileSystem(spark, root)

    def replace_days(
        self, rows: DataFrame, days: Collection[str], version: int
    ) -> None:
        """Replace the partitions for ``days`` with ``rows``, partitioned by the ``day`` column.

        Idempotent: a retry publishes only the days that don't have this version yet.
        """
        target_paths = {day: f"{self._root}/days/{day}/{version:010d}" for day in days}
        pending_days = [
            day for day in days if not self._files.exists(target_paths[day])
        ]
        staging_path = f"{self._root}/staging/{uuid.uuid4().hex}"
        if pending_days:
            rows.hint("rebalance", "day").write.options(**CSV_OPTIONS).partitionBy(
                "day"
            ).csv(staging_path)
        for day in pending_days:
            self._files.make_folder(f"{staging_path}/day={day}")
            self._files.publish(f"{staging_path}/day={day}", target_paths[day])

    def current_folders(self) -> dict[str, str]:
        """Map each day to the folder of its latest version."""
        days_path = f"{self._root}/days"
        versions_by_day = {
            day: self._files.names(f"{days_path}/{day}")
            for day in sorted(self._files.names(days_path))
        }
        return {
            day: f"{days_path}/{day}/{max(versions)}"
            for day, versions in versions_by_day.items()
            if versions
        }
