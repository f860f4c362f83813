"""Message topics: Kafka when it is configured, captured message files otherwise.

Kafka settings come from the environment and are never logged:

* ``TIDEMARK_KAFKA_BOOTSTRAP``  bootstrap servers
* ``TIDEMARK_KAFKA_TOPIC``      topic to read
* ``TIDEMARK_KAFKA_GROUP``      group prefix; output topics are named after it
* ``TIDEMARK_KAFKA_USER`` / ``TIDEMARK_KAFKA_PASSWORD``  SASL/PLAIN credentials

Connections use SASL over TLS with host-name verification left on.  When no
bootstrap servers are set (or the Kafka connector is not on the classpath),
a topic is a folder of captured messages with the columns a Kafka consumer
sees (partition, offset, timestamp, key, value); the decoding downstream is
the same either way.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import SCHEMAS


@dataclass(frozen=True)
class KafkaSettings:
    bootstrap: str
    topic: str | None
    group: str | None
    user: str | None
    password: str | None

    def __repr__(self) -> str:
        return f"KafkaSettings(bootstrap={self.bootstrap!r}, topic={self.topic!r}, group={self.group!r})"

    def options(self) -> dict[str, str]:
        opts = {"kafka.bootstrap.servers": self.bootstrap}
        if self.user:
            jaas = ("org.apache.kafka.common.security.plain.PlainLoginModule required "
                    f'username="{self.user}" password="{self.password or ""}";')
            opts.update({"kafka.security.protocol": "SASL_SSL",
                         "kafka.sasl.mechanism": "PLAIN",
                         "kafka.sasl.jaas.config": jaas})
        return opts


def kafka_settings() -> KafkaSettings | None:
    """Kafka settings from the environment, or None when Kafka is not configured."""
    bootstrap = os.environ.get("TIDEMARK_KAFKA_BOOTSTRAP")
    if not bootstrap:
        return None
    return KafkaSettings(bootstrap, os.environ.get("TIDEMARK_KAFKA_TOPIC"),
                         os.environ.get("TIDEMARK_KAFKA_GROUP"),
                         os.environ.get("TIDEMARK_KAFKA_USER"),
                         os.environ.get("TIDEMARK_KAFKA_PASSWORD"))


def _kafka_columns(df: DataFrame) -> DataFrame:
    return df.select(F.col("partition").cast("int").alias("kafka_partition"),
                     F.col("offset").alias("kafka_offset"),
                     F.col("timestamp").alias("kafka_timestamp"),
                     F.col("key").cast("string").alias("message_key"),
                     F.col("value").cast("string").alias("value"))


def read_messages_stream(spark: SparkSession, captured: str | None = None,
                         settings: KafkaSettings | None = None,
                         max_files_per_trigger: int = 100, max_offsets_per_trigger: int = 5_000_000) -> DataFrame:
    """Stream of raw messages from the first offset.

    Reads Kafka when ``settings`` are given, else the captured-message files
    at ``captured`` (read with their declared schema).  The limits bound a
    micro-batch, so a long backlog is worked off in several.
    """
    if settings is not None:
        reader = spark.readStream.format("kafka").options(**settings.options())
        reader = reader.option("subscribe", settings.topic).option("startingOffsets", "earliest")
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
        return _kafka_columns(reader.load())
    if captured is None:
        raise ValueError("either Kafka settings or a captured-message path is required")
    reader = spark.readStream.schema(SCHEMAS["traffic_messages"]).option("maxFilesPerTrigger", str(max_files_per_trigger))
    # A pattern that fits this path alone: with a plain path, a stream reads only folders, not a single file.
    path = captured.rstrip("/")
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def output_topic(group: str | None, name: str = "process_events_kafka") -> str:
    """Output topic name: the group prefix plus ``.<name>``."""
    return f"{group}.{name}" if group else name


def write_messages(df: DataFrame, topic: str, *, settings: KafkaSettings | None,
                   folder: str | None = None, partition_by: list[str] | None = None) -> None:
    """Publish rows with value (and key) to ``topic``: Kafka if configured, else a topic folder.

    The folder form writes JSON lines under ``folder/topic`` and replaces what an earlier
    run wrote there, or only the partitions that ``df`` holds if it has ``partition_by``.
    """
    if settings is not None:
        key = "CAST(key AS STRING)" if "key" in df.columns else "CAST(NULL AS STRING)"
        (df.selectExpr(f"{key} AS key", "CAST(value AS STRING) AS value")
           .write.format("kafka").options(**settings.options()).option("topic", topic).save())
        return
    if folder is None:
        raise ValueError("a topic folder is required when Kafka is not configured")
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic" if partition_by else "static")
    writer.partitionBy(*(partition_by or [])).json(f"{folder}/{topic}")
