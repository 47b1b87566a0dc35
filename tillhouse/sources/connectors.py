"""Kafka and JDBC alternatives to file-based storage. Each needs its connector JAR on the Spark classpath."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tillhouse.sources.folders import NO_LIMIT, BatchLimit

# Maximum number of partitions per topic that the message id encoding supports.
MAX_PARTITIONS = 1 << 16


@dataclass(frozen=True)
class KafkaConnector:
    """Kafka source and sink. ``options`` are passed through to Spark's connector, for example for authentication.

    The connector limits batches only by message count, so a byte limit is divided by ``message_bytes``.
    """

    servers: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    message_bytes: int = 1024

    def load(
        self,
        reader: DataFrameReader | DataStreamReader,
        topic: str,
        limit: BatchLimit = NO_LIMIT,
    ) -> DataFrame:
        """Read a topic from its earliest offset with a batch or streaming reader."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": topic,
            "startingOffsets": "earliest",
        }
        if limit.size:
            options["maxOffsetsPerTrigger"] = str(
                max(1, limit.size // self.message_bytes)
            )
        return from_kafka_records(
            reader.format("kafka").options(**{**options, **self.options}).load()
        )

    def send(self, records: DataFrame) -> None:
        """Send ``topic``, ``key`` and ``value`` rows with an idempotent producer, routing each by its ``topic``."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "kafka.acks": "all",
            "kafka.enable.idempotence": "true",
        }
        records.write.format("kafka").options(**{**options, **self.options}).save()


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the message schema.

    Message ids are unique and increase in arrival order within a partition, and therefore per key.
    """
    return records.selectExpr(
        f"`offset` * {MAX_PARTITIONS} + `partition` AS msg_id",
        "timestamp AS arrived_at",
        "string(value) AS payload",
        "string(key) AS msg_key",
    )


def to_upsert_records(changes: DataFrame, key: Sequence[str], topic: str) -> DataFrame:
    """Convert a signed changelog to one Kafka record per key: the new row as JSON, or a tombstone if it was deleted."""
    columns = [column for column in changes.columns if column != "sign"]
    net_changes = (
        changes.groupBy(columns).agg(F.expr("sum(sign) AS sign")).filter("sign <> 0")
    )
    by_key = net_changes.groupBy(
        F.lit(topic).alias("topic"), F.to_json(F.struct(*key)).alias("key")
    )
    return by_key.agg(
        F.max(F.when(F.expr("sign > 0"), F.to_json(F.struct(*columns)))).alias("value")
    )


@dataclass(frozen=True)
class JdbcConnector:
    """JDBC source and sink. ``options`` are passed through to Spark, for example credentials or a partition column."""

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self, spark: SparkSession, table: str, schema: str) -> DataFrame:
        """Read the columns in ``schema`` from a table or parenthesised subquery, cast to the declared types."""
        df = (
            spark.read.format("jdbc")
            .options(url=self.url, dbtable=table, **self.options)
            .load()
        )
        return df.select(
            [
                F.col(column.name).cast(column.dataType)
                for column in StructType.fromDDL(schema)
            ]
        )

    def append(self, df: DataFrame, table: str) -> None:
        """Append ``df`` to ``table``, using one transaction per partition."""
        df.write.format("jdbc").options(
            url=self.url, dbtable=table, **self.options
        ).save(mode="append")
