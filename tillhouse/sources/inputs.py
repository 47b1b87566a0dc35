"""Warehouse inputs, stored as one Parquet file or folder per topic and lookup table."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import apply_tuning_defaults
from tillhouse.sources.connectors import JdbcConnector, KafkaConnector
from tillhouse.sources.folders import (
    NO_LIMIT,
    BatchLimit,
    FileSystem,
    build_file_stream_reader,
)

MESSAGE_SCHEMA = "msg_id bigint, arrived_at timestamp, payload string"

TOPIC_SCHEMAS = {
    "topic_log": f"{MESSAGE_SCHEMA}, msg_key string",
    "topic_db": MESSAGE_SCHEMA,
    "topic_config": MESSAGE_SCHEMA,
}

LOOKUP_SCHEMAS = {
    "sku_info": "id string, spu_id string, sku_name string, price string, tm_id string, category3_id string",
    "spu_info": "id string, spu_name string",
    "base_trademark": "id string, tm_name string",
    "base_category": "id string, cat_level int, name string, parent_id string",
    "base_province": "id string, name string",
    "base_dic": "dic_code string, dic_name string",
    "category_compare_dic": "id bigint, category_name string, search_category string",
    "age_weights": "feature string, feature_value string, age_band string, weight decimal(5,3)",
    "text_files": "path_name string, content string",
    "general_lexicon": "entry_id bigint, word string, kind string",
    "search_phrases": "search_id bigint, phrase string",
    "batch_cuts": "cut_id bigint, cut_at timestamp",
}


@dataclass(frozen=True)
class Inputs:
    """Reader for the topics and lookup tables in ``folder``, each stored as ``<name>.parquet``.

    If ``kafka`` is set, topics are read from Kafka instead; if ``database`` is set, lookup tables are read over JDBC.
    ``elsewhere`` overrides the source of individual topics with a path or glob pattern.
    """

    spark: SparkSession
    folder: str
    kafka: KafkaConnector | None = None
    database: JdbcConnector | None = None
    elsewhere: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        apply_tuning_defaults(self.spark)

    def path(self, name: str) -> str:
        return self.elsewhere.get(
            name, f"{str(self.folder).rstrip('/')}/{name}.parquet"
        )

    def lookup(self, name: str) -> DataFrame:
        """Read the current snapshot of a lookup table. Spark decides from its size whether to broadcast it in joins."""
        if self.database:
            return self.database.read(self.spark, name, LOOKUP_SCHEMAS[name])
        return self.spark.read.schema(LOOKUP_SCHEMAS[name]).parquet(self.path(name))

    def topic(self, name: str) -> DataFrame:
        """Read a topic's current messages as a batch DataFrame."""
        if self.kafka and name not in self.elsewhere:
            return self.kafka.load(self.spark.read, name)
        return self.spark.read.schema(TOPIC_SCHEMAS[name]).parquet(self.path(name))

    def stream(self, name: str, limit: BatchLimit = NO_LIMIT) -> DataFrame:
        """Read a topic as a streaming DataFrame that picks up every new file or Kafka record."""
        if self.kafka and name not in self.elsewhere:
            return self.kafka.load(self.spark.readStream, name, limit)
        path = self.path(name)
        reader = build_file_stream_reader(self.spark, TOPIC_SCHEMAS[name], limit)
        # The file source accepts only folders and globs, so pass a single file as a glob that matches only that file.
        is_file = FileSystem(self.spark, path).is_file(path)
        return reader.parquet(f"{path[:-1]}[{path[-1]}]" if is_file else path)
