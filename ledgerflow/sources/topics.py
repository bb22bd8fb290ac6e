"""Message-topic endpoint: publish rows as messages, subscribe as a stream.

Deployed, a topic is read and written through Spark's Kafka connector with
broker options taken from configuration. Offline, a topic is a Parquet folder
of records with the connector's own columns (``key``, ``value``, ``topic``,
``partition``, ``offset``, ``timestamp``, ``timestampType``), so the same jobs
run unchanged against recorded traffic.
"""

from __future__ import annotations

import os
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerflow.sources.tables import read_table, read_table_stream

KAFKA_FORMAT = "kafka"
OFFLINE_FORMAT = "parquet"

RECORD_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, "
    "timestamp timestamp, timestampType int"
)

SECRET_OPTION_WORDS = ("password", "secret", "sasl.jaas", "token")


@dataclass(frozen=True)
class Topic:
    """A named topic on a broker cluster, or recorded in an offline folder."""

    name: str
    format: str = KAFKA_FORMAT
    location: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def offline(cls, name: str, location: str) -> "Topic":
        """Topic ``name`` recorded as Parquet records at ``location``."""
        return cls(name=name, format=OFFLINE_FORMAT, location=location)

    @classmethod
    def from_environment(cls, name: str, variable: str = "LEDGERFLOW_KAFKA_SERVERS") -> "Topic":
        """A broker topic whose bootstrap servers come from the environment."""
        return cls(name=name, options={"kafka.bootstrap.servers": os.environ[variable]})

    @property
    def is_offline(self) -> bool:
        return self.format == OFFLINE_FORMAT

    def __repr__(self) -> str:
        shown = {
            k: ("***" if any(w in k.lower() for w in SECRET_OPTION_WORDS) else v)
            for k, v in self.options.items()
        }
        return f"Topic(name={self.name!r}, format={self.format!r}, location={self.location!r}, options={shown!r})"


def subscribe(spark: SparkSession, topic: Topic, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of the topic's records, with the connector's columns."""
    if topic.is_offline:
        records = read_table_stream(
            spark, topic.location, schema=_schema(), max_files_per_trigger=max_files_per_trigger
        )
        return records.where(F.col("topic") == topic.name)
    return (
        spark.readStream.format(KAFKA_FORMAT)
        .options(**topic.options)
        .option("subscribe", topic.name)
        .load()
    )


def read_records(spark: SparkSession, topic: Topic) -> DataFrame:
    """All records currently in the topic (a bounded read)."""
    if topic.is_offline:
        return read_table(spark, topic.location).where(F.col("topic") == topic.name)
    return (
        spark.read.format(KAFKA_FORMAT)
        .options(**topic.options)
        .option("subscribe", topic.name)
        .load()
    )


def publish(messages: DataFrame, topic: Topic) -> None:
    """Write each row (``key`` and ``value``, binary or text) as one message."""
    if topic.is_offline:
        (
            messages.select(
                F.col("key").cast("binary").alias("key"),
                F.col("value").cast("binary").alias("value"),
                F.lit(topic.name).alias("topic"),
                F.spark_partition_id().alias("partition"),
                F.lit(None).cast("bigint").alias("offset"),
                F.current_timestamp().alias("timestamp"),
                F.lit(0).alias("timestampType"),
            )
            .write.mode("append")
            .parquet(topic.location)
        )
        return
    (
        messages.select("key", "value")
        .write.format(KAFKA_FORMAT)
        .options(**topic.options)
        .option("topic", topic.name)
        .save()
    )


def _schema() -> StructType:
    return StructType.fromDDL(RECORD_SCHEMA)
