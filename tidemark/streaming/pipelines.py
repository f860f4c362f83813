"""Recoverable streaming pipelines over the traffic topic.

Sinks are written from ``foreachBatch`` into tables partitioned by batch id,
replacing that batch's partition.  A micro-batch that is replayed after a
failure (Spark replays the last uncommitted batch from its checkpoint)
rewrites the same partition with the same rows, so restarts neither lose nor
repeat rows.  One source read feeds every sink of a pipeline.

Keyed sinks are resolved on read: the session sink holds what each batch alone
shows of its sessions, and parts that meet become one session, in whatever
batch, order or run they arrived.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from tidemark.functions.columns import seconds_between, utc_iso_millis
from tidemark.functions.schema import flat_schema
from tidemark.session import checkpointed
from tidemark.sources.catalog import read_parquet_or_none, rebalanced
from tidemark.sources.topics import KafkaSettings, write_messages
from tidemark.streaming.sessions import merge_sessions, sessionize_split
from tidemark.streaming.traffic import decode_messages, enrich_location

log = logging.getLogger(__name__)

CHECKPOINT_INTERVAL = "10 seconds"
WATERMARK_DELAY = "15 seconds"
SESSION_GAP = "5 minutes"
SESSION_KEY = ["ip", "host"]


def write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Replace batch ``batch_id``'s partition of a batch-partitioned sink table."""
    (df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy("batch_id").parquet(path))


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """All committed batches of a sink table (None before the first batch)."""
    try:
        with_batch = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
        return spark.read.schema(with_batch).parquet(path)
    except AnalysisException:
        return None


@dataclass
class RunReport:
    """What a pipeline run did, from its progress events."""
    batches: int
    input_rows: int
    late: int = 0


def start(stream_writer, *, available_now: bool) -> StreamingQuery:
    """Start a pipeline that drains the backlog and ends, or runs every 10 seconds until the caller stops it."""
    trigger = {"availableNow": True} if available_now else {"processingTime": CHECKPOINT_INTERVAL}
    return stream_writer.trigger(**trigger).start()


def run(stream_writer, *, available_now: bool) -> RunReport | StreamingQuery:
    """Drain the backlog and report on it, or start a pipeline that goes on and return its query."""
    query = start(stream_writer, available_now=available_now)
    if not available_now:
        return query
    query.awaitTermination()
    return RunReport(len(query.recentProgress), sum(int(p.get("numInputRows", 0) or 0) for p in query.recentProgress))


# Sessions -------------------------------------------------------------------------------------

SESSION_SCHEMA = flat_schema(
    "session_start TIMESTAMP, session_end TIMESTAMP, ip STRING, host STRING, event_count BIGINT")
BATCH_SCHEMA = flat_schema("events BIGINT, last_event TIMESTAMP, late BIGINT")


def host_metrics(sessions: DataFrame) -> DataFrame:
    """Per host: session count and mean events per session, half-up to 2 decimals."""
    totals = sessions.groupBy("host").agg(F.count(F.lit(1)).alias("sessions"), F.sum("event_count").alias("events"))
    avg = F.round(F.col("events").cast("decimal(38,6)") / F.col("sessions"), 2)
    return totals.select("host", "sessions", avg.cast("decimal(10,2)").alias("avg_events_per_session"))


class SessionSinks:
    """The session sink and the per-host metrics read from it.

    A batch's own sessions are written under its id.  No event is dropped: one
    that arrives late extends or joins the sessions it belongs to.  Events more
    than ``delay`` behind the latest event of earlier batches are counted as late.
    """

    def __init__(self, spark: SparkSession, root: str, *, gap: str = SESSION_GAP, delay: str = WATERMARK_DELAY):
        self.spark, self.gap, self.delay = spark, gap, delay
        self.sessions_path = f"{root}/session_events_sink"
        self.metrics_path = f"{root}/session_metrics_sink"
        self.batches_path = f"{root}/session_batches"

    def write(self, batch: DataFrame, batch_id: int) -> None:
        """Add a batch of parsed events; those without event_timestamp, ip or host have no session."""
        # The micro-batch (bounded by the source's rate limit) is read twice.
        events = batch.select("ip", "host", "event_timestamp").dropna().persist()
        try:
            write_batch_partition(sessionize_split(events, SESSION_KEY, "event_timestamp", self.gap),
                                  self.sessions_path, batch_id)
            watermark = F.lit(self._last_event_before(batch_id)).cast("timestamp") - F.expr(f"INTERVAL {self.delay}")
            write_batch_partition(events.agg(
                F.count(F.lit(1)).alias("events"), F.max("event_timestamp").alias("last_event"),
                F.count(F.when(F.col("event_timestamp") < watermark, 1)).alias("late")), self.batches_path, batch_id)
        finally:
            events.unpersist()

    def _last_event_before(self, batch_id: int):
        batches = read_batches(self.spark, self.batches_path, BATCH_SCHEMA)
        return batches and batches.where(F.col("batch_id") < batch_id).agg(F.max("last_event")).first()[0]

    def late_events(self) -> int:
        """How many events have arrived late so far."""
        batches = read_batches(self.spark, self.batches_path, BATCH_SCHEMA)
        return (batches and batches.agg(F.sum("late")).first()[0]) or 0

    def sessions(self) -> DataFrame:
        rows = read_batches(self.spark, self.sessions_path, SESSION_SCHEMA)
        if rows is None:
            return self.spark.createDataFrame([], SESSION_SCHEMA)
        return merge_sessions(rows, SESSION_KEY)

    def metrics(self) -> DataFrame:
        """Replace the metrics sink by the metrics of all sessions so far, and return it."""
        found = host_metrics(self.sessions())
        found.write.mode("overwrite").parquet(self.metrics_path)
        return self.spark.read.schema(found.schema).parquet(self.metrics_path)


def start_session_pipeline(events: DataFrame, sinks: SessionSinks, checkpoint: str, *,
                           available_now: bool = True) -> RunReport | StreamingQuery:
    """Add a stream of parsed events to the session sink."""
    before = sinks.late_events()
    report = run(events.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sinks.write),
                 available_now=available_now)
    if available_now:
        report.late = sinks.late_events() - before
        if report.late:
            log.warning("%d events arrived after the watermark", report.late)
    return report


# Enrichment -----------------------------------------------------------------------------------

ENRICHED_SCHEMA = flat_schema(
    "kafka_partition INT, kafka_offset BIGINT, ip STRING, event_timestamp TIMESTAMP, "
    "referrer STRING, host STRING, url STRING, geodata STRING")
REJECTED_SCHEMA = flat_schema(
    "kafka_partition INT, kafka_offset BIGINT, kafka_timestamp TIMESTAMP, value STRING")


def enrichment_writer(locations: DataFrame, root: str):
    """foreachBatch function: decode once, quarantine rejects, enrich and write the rest."""
    processed, rejected = f"{root}/processed_events", f"{root}/quarantine"

    def write(batch: DataFrame, batch_id: int) -> None:
        # Both tables are written from what is kept here; a message's own text, several times as long as
        # the fields in use, is kept only where it could not be decoded.
        decoded = decode_messages(batch).select(
            "kafka_partition", "kafka_offset", "kafka_timestamp", "ip", "event_timestamp", "referrer", "host", "url",
            F.when(~F.col("decodable"), F.col("value")).alias("value"), "decodable").persist()
        try:
            good = decoded.filter("decodable").select(
                "kafka_partition", "kafka_offset", "ip", "event_timestamp", "referrer", "host", "url")
            write_batch_partition(enrich_location(good, locations).select(*ENRICHED_SCHEMA.names),
                                  processed, batch_id)
            write_batch_partition(decoded.filter(~F.col("decodable")).select(*REJECTED_SCHEMA.names),
                                  rejected, batch_id)
        finally:
            decoded.unpersist()

    return write


def start_enrichment_pipeline(raw: DataFrame, locations: DataFrame, root: str, *,
                              available_now: bool = True) -> RunReport | StreamingQuery:
    """Append enriched messages of a raw message stream to the processed-events table.

    Each micro-batch is decoded once; undecodable messages go to quarantine
    with partition and offset; the rest are joined to the location lookup
    and written under the batch id, so a replayed batch replaces its own
    rows and a restart from the checkpoint neither loses nor repeats rows.
    """
    writer = (raw.writeStream.option("checkpointLocation", f"{root}/checkpoint")
              .foreachBatch(enrichment_writer(locations, root)))
    return run(writer, available_now=available_now)


def processed_events(spark: SparkSession, root: str) -> DataFrame:
    """The processed-events table written by the enrichment pipeline."""
    rows = read_batches(spark, f"{root}/processed_events", ENRICHED_SCHEMA)
    if rows is None:
        return spark.createDataFrame([], ENRICHED_SCHEMA)
    return rows.select(*ENRICHED_SCHEMA.names)


def repair_locations(spark: SparkSession, root: str, locations: DataFrame) -> DataFrame:
    """Fill in the location of stored events whose IP ``locations`` has learned since; returns the repaired rows.

    Only batches that hold such events are rewritten, each as a whole, so a repair that stops half-way
    can be run again.
    """
    stored = read_batches(spark, f"{root}/processed_events", ENRICHED_SCHEMA)
    if stored is None:
        return spark.createDataFrame([], ENRICHED_SCHEMA)
    unplaced = (F.col("geodata") == "{}") & F.col("ip").isNotNull()
    known = stored.where(unplaced).join(locations.select("ip"), "ip", "left_semi")
    batches = known.select("batch_id").distinct()
    rows = stored.join(batches, "batch_id", "left_semi").withColumnRenamed("geodata", "before")
    rows = checkpointed(enrich_location(rows, locations).withColumns({
        "repaired": (F.col("before") == "{}") & (F.col("geodata") != "{}"),
        "geodata": F.when(F.col("before") == "{}", F.col("geodata")).otherwise(F.col("before"))}))
    (rebalanced(rows.select(*ENRICHED_SCHEMA.names, "batch_id"), ["batch_id"])
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id").parquet(f"{root}/processed_events"))
    return rows.where("repaired").select(*ENRICHED_SCHEMA.names)


# Topic health -------------------------------------------------------------------------------

HEALTH_SCHEMA = flat_schema("hour TIMESTAMP, messages BIGINT, undecodable BIGINT, no_event_time BIGINT, "
                            "delayed BIGINT, max_delay_seconds DOUBLE")


def start_topic_health(raw: DataFrame, root: str, *, delay_seconds: float = 15,
                       available_now: bool = False) -> StreamingQuery:
    """Count a stream of raw messages by the hour of their arrival until the caller stops the returned query.

    Each batch adds its own counts under its id, so no message is dropped or counted twice,
    and ``topic_health`` can be read at any time.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_messages(batch)
        delay = seconds_between(F.col("event_timestamp"), F.col("kafka_timestamp"))
        count = lambda condition: F.count(F.when(condition, 1))
        hour = F.timestamp_seconds(F.floor(F.unix_micros("kafka_timestamp") / 3_600_000_000) * 3600)
        write_batch_partition(decoded.groupBy(hour.alias("hour")).agg(
            F.count(F.lit(1)).alias("messages"), count(~F.col("decodable")).alias("undecodable"),
            count(F.col("decodable") & F.col("event_timestamp").isNull()).alias("no_event_time"),
            count(delay > delay_seconds).alias("delayed"), F.max(delay).alias("max_delay_seconds")), f"{root}/topic_health", batch_id)

    writer = raw.writeStream.option("checkpointLocation", f"{root}/checkpoint").foreachBatch(write)
    return start(writer, available_now=available_now)


def topic_health(spark: SparkSession, root: str) -> DataFrame:
    """One row per hour: messages, undecodable ones, ones without event time, delayed ones and the greatest delay."""
    rows = read_batches(spark, f"{root}/topic_health", HEALTH_SCHEMA)
    if rows is None:
        return spark.createDataFrame([], HEALTH_SCHEMA)
    counts = ["messages", "undecodable", "no_event_time", "delayed"]
    return rows.groupBy("hour").agg(*(F.sum(c).alias(c) for c in counts), F.max("max_delay_seconds").alias("max_delay_seconds"))


# Topic export -------------------------------------------------------------------------------

def event_messages(events: DataFrame) -> DataFrame:
    """Processed events as topic messages: where each came from, and its value as JSON."""
    body = F.struct("ip", utc_iso_millis(F.col("event_timestamp")).alias("event_timestamp"), "referrer", "host", "url", "geodata")
    rest = [c for c in events.columns if c not in ENRICHED_SCHEMA.names]
    return events.select(F.col("kafka_partition").alias("source_partition"), F.col("kafka_offset").alias("source_offset"),
                         F.to_json(body, {"ignoreNullFields": "false"}).alias("value"), *rest)


def export_new_events(spark: SparkSession, root: str, topic: str, *, settings: KafkaSettings | None = None,
                      folder: str | None = None) -> DataFrame:
    """Publish the batches of processed events that no earlier run has published.

    Returns all published messages so far with ``export_run``, the run that sent them.  A batch is
    noted as published after it was sent: a run that stops before that sends it again, which replaces
    its part of a topic folder; Kafka may then hold it twice.
    """
    log_path, log_schema = f"{root}/exported_batches", flat_schema("batch_id BIGINT, export_run INT")
    done = read_parquet_or_none(spark, log_path, log_schema)
    done = spark.createDataFrame([], log_schema) if done is None else done
    stored = read_batches(spark, f"{root}/processed_events", ENRICHED_SCHEMA)
    if stored is None:
        stored = spark.createDataFrame([], T.StructType(ENRICHED_SCHEMA.fields + [T.StructField("batch_id", T.LongType())]))
    new = checkpointed(stored.select("batch_id").distinct().join(done, "batch_id", "left_anti"))
    if not new.isEmpty():
        write_messages(event_messages(stored.join(new, "batch_id", "left_semi")), topic, settings=settings, folder=folder,
                       partition_by=["batch_id"])
        run_number = (done.agg(F.max("export_run")).first()[0] or 0) + 1
        new.withColumn("export_run", F.lit(run_number)).coalesce(1).write.mode("append").parquet(log_path)
    done = read_parquet_or_none(spark, log_path, log_schema)
    if done is None:
        done = spark.createDataFrame([], log_schema)
    return event_messages(stored.join(done, "batch_id")).select("export_run", "source_partition", "source_offset", "value")


def start_topic_export(messages: DataFrame, topic: str, checkpoint: str, *, settings=None,
                       folder: str | None = None, available_now: bool = True) -> RunReport | StreamingQuery:
    """Continuously publish (key, value) rows of a stream to ``topic``.

    With Kafka settings the Kafka sink is used (its writes are at least
    once); otherwise rows are appended as JSON lines under ``folder/topic``
    by the file sink, whose commit log makes them exactly once.
    """
    out = messages.selectExpr("CAST(key AS STRING) AS key", "CAST(value AS STRING) AS value")
    if settings is not None:
        writer = (out.writeStream.format("kafka").options(**settings.options())
                  .option("topic", topic).option("checkpointLocation", checkpoint))
    else:
        if folder is None:
            raise ValueError("a topic folder is required when Kafka is not configured")
        writer = (out.writeStream.format("json").option("path", f"{folder}/{topic}")
                  .option("checkpointLocation", checkpoint))
    return run(writer.outputMode("append"), available_now=available_now)

