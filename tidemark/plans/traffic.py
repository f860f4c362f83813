"""Traffic-topic jobs: decoding, geo enrichment, sessions, late-event audit and host metrics.

The raw topic is read from its first offset.  Messages that are not JSON
objects are quarantined with their partition and offset.  Re-delivered
messages stay: each is its own event under its own offset.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import seconds_between, utc_day
from tidemark.functions.schema import flat_schema
from tidemark.operators.patterns import running_max_before
from tidemark.plans.common import load, materialize, quarantine
from tidemark.plans.web import distinct_estimate
from tidemark.session import work_path
from tidemark.sources.catalog import read_parquet_or_none
from tidemark.sources.tables import source_path
from tidemark.sources.topics import kafka_settings, output_topic, read_messages_stream
from tidemark.streaming.pipelines import (SessionSinks, export_new_events, processed_events, start_enrichment_pipeline, start_session_pipeline,
                                          start_topic_health, topic_health)
from tidemark.streaming.sessions import in_sessions, session_seconds, session_steps, sessionize_split
from tidemark.streaming.traffic import parse_traffic, undecodable

def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "traffic_messages")


def traffic_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded messages; undecodable ones are written to quarantine with partition and offset."""
    raw = messages(spark, data_dir)
    quarantine(spark, undecodable(raw), data_dir, "traffic_undecodable")
    return parse_traffic(raw)


def traffic_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events usable for sessions: decoded, with event time, ip and host."""
    return (parse_traffic(messages(spark, data_dir))
            .filter(F.col("event_timestamp").isNotNull() & F.col("ip").isNotNull()
                    & F.col("host").isNotNull()))


def batch_sessions(spark: SparkSession, data_dir: str, gap: str = "5 minutes") -> DataFrame:
    """All sessions of the topic, as the session stream ends up with once every event is in.

    Sessionized per key and hour first, then merged, so a single busy
    (ip, host) pair does not funnel its events through one task.
    """
    return sessionize_split(traffic_events(spark, data_dir), ["ip", "host"], "event_timestamp", gap)


# Streams --------------------------------------------------------------------------------------

def _session_sinks(spark: SparkSession, data_dir: str) -> SessionSinks:
    """Run the session pipeline over the topic's backlog and return its sinks, which both session jobs read."""
    root = work_path(spark, data_dir, "session_stream")
    sinks = SessionSinks(spark, root)
    raw = read_messages_stream(spark, captured=source_path(data_dir, "traffic_messages"),
                               settings=kafka_settings())
    report = start_session_pipeline(parse_traffic(raw), sinks, f"{root}/checkpoint")
    spark.createDataFrame([(dt.datetime.now(dt.timezone.utc), report.batches, report.input_rows, report.late)],
                          "run_at TIMESTAMP, batches INT, input_rows BIGINT, late BIGINT") \
        .coalesce(1).write.mode("append").parquet(f"{root}/run_reports")
    return sinks


def traffic_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions per (ip, host) with a 5-minute gap, upserted into the session sink by a stream."""
    return _session_sinks(spark, data_dir).sessions().select(
        "session_start", "session_end", "ip", "host", "event_count")


def host_session_metrics_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host: sessions and mean events per session, kept up to date by the stream."""
    return _session_sinks(spark, data_dir).metrics()


def traffic_geo_enrichment_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each message with its IP's location and append it to processed events.

    A stream from the first offset; see ``start_enrichment_pipeline``.
    """
    root = work_path(spark, data_dir, "enrichment_stream")
    raw = read_messages_stream(spark, captured=source_path(data_dir, "traffic_messages"),
                               settings=kafka_settings())
    start_enrichment_pipeline(raw, location_lookup(spark, data_dir), root)
    return processed_events(spark, root)


def traffic_health_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour of arrival: messages, unusable ones and delayed ones, with all that has arrived by now counted.

    ``start_topic_health`` keeps such counts up to date until it is stopped.
    """
    root = work_path(spark, data_dir, "topic_health")
    raw = read_messages_stream(spark, captured=source_path(data_dir, "traffic_messages"), settings=kafka_settings())
    start_topic_health(raw, root, available_now=True).awaitTermination()
    return topic_health(spark, root)


def processed_events_topic_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish enriched events as JSON messages to ``<group>.process_events_kafka``, each once over all runs."""
    traffic_geo_enrichment_stream(spark, data_dir)
    settings = kafka_settings()
    return export_new_events(spark, work_path(spark, data_dir, "enrichment_stream"), output_topic(settings.group if settings else None),
                             settings=settings, folder=work_path(spark, data_dir, "topics")).drop("export_run")


# Batch reports over sessions -----------------------------------------------------------------

def host_pattern_session_average(spark: SparkSession, data_dir: str,
                                 pattern: str = "fernquill.io") -> DataFrame:
    """Mean events per session for each host containing ``pattern`` (case-sensitive)."""
    s = batch_sessions(spark, data_dir).filter(F.col("host").contains(pattern))
    return s.groupBy("host").agg(F.avg("event_count").alias("avg_events_per_session"))


def session_bounce_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host: sessions, single-event (bounced) sessions and the bounce rate."""
    s = batch_sessions(spark, data_dir)
    agg = s.groupBy("host").agg(F.count(F.lit(1)).alias("sessions"),
                                F.count(F.when(F.col("event_count") == 1, 1)).alias("bounced"))
    return agg.withColumn("bounce_rate", F.col("bounced") / F.col("sessions"))


def session_page_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host, how often visitors step from one page to another within a session, and in how many sessions.

    A step from NULL enters a session and one to NULL leaves it.  A page is the url before its query.
    """
    visits = in_sessions(traffic_events(spark, data_dir).select("ip", "host", "event_timestamp", "url"),
                         batch_sessions(spark, data_dir), ["ip", "host"], "event_timestamp")
    pages = visits.where(F.col("url").isNotNull()).withColumn("page", F.substring_index("url", "?", 1))
    steps = session_steps(pages, ["ip", "host"], "event_timestamp", "page")
    per_session = steps.groupBy("host", "ip", "session_start", "from_page", "to_page").agg(F.count(F.lit(1)).alias("n"))
    return per_session.groupBy("host", "from_page", "to_page").agg(F.sum("n").alias("steps"), F.count(F.lit(1)).alias("sessions"))


def compare_hosts_sessions(spark: SparkSession, data_dir: str,
                           hosts: list[str] | None = None) -> DataFrame:
    """Mean events, session count and longest session for chosen hosts (default: top 3)."""
    per_host = batch_sessions(spark, data_dir).groupBy("host").agg(
        F.avg("event_count").alias("avg_events_per_session"),
        F.count(F.lit(1)).alias("total_sessions"),
        F.max(session_seconds()).alias("longest_session_seconds"))
    if hosts is None:
        chosen = per_host.orderBy(F.desc("total_sessions"), F.asc("host")).limit(3).select("host")
    else:
        chosen = spark.createDataFrame([(h,) for h in hosts], "host string")
    # The chosen list is a handful of hosts, so it is broadcast.
    return (per_host.join(F.broadcast(chosen), "host", "left_semi")
            .orderBy(F.desc("avg_events_per_session"), F.asc("host")))


def country_host_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions and events per visitor country and host (NULL country for unknown IPs)."""
    loc = load(spark, data_dir, "ip_locations").select("ip", "country_code")
    s = batch_sessions(spark, data_dir).join(loc, "ip", "left")
    return s.groupBy("country_code", "host").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("event_count").cast("bigint").alias("events"))


def session_duration_percentiles_approx(spark: SparkSession, data_dir: str,
                                        accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of session length per host.

    ``percentile_approx`` keeps a bounded summary per host; its rank error
    is at most 1/``accuracy`` of the host's session count.
    """
    s = batch_sessions(spark, data_dir).withColumn("_secs", session_seconds())
    agg = s.groupBy("host").agg(F.count(F.lit(1)).alias("sessions"),
                                F.percentile_approx("_secs", [0.5, 0.9], accuracy).alias("_p"))
    return agg.select("host", "sessions", F.col("_p")[0].alias("p50_seconds"),
                      F.col("_p")[1].alias("p90_seconds"))


def host_daily_unique_ips_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct visitor IPs per host and UTC day, from bounded-size sketches."""
    e = (parse_traffic(messages(spark, data_dir))
         .filter(F.col("host").isNotNull() & F.col("event_timestamp").isNotNull()))
    return e.groupBy("host", utc_day("event_timestamp").alias("day")).agg(
        distinct_estimate("ip").alias("ips_estimate"))


def traffic_late_events_report(spark: SparkSession, data_dir: str,
                               delay_seconds: int = 15) -> DataFrame:
    """Messages whose event time is below the watermark at their arrival.

    The watermark at a message is the greatest event time among messages
    arriving strictly before it (by broker time, partition, offset), minus
    the delay.  That running maximum over the whole arrival order is taken
    in parallel slices of the arrival order (see ``running_max_before``).
    """
    e = (parse_traffic(messages(spark, data_dir), keep=["kafka_timestamp"])
         .filter(F.col("event_timestamp").isNotNull())
         .select("kafka_partition", "kafka_offset", "kafka_timestamp", "host", "event_timestamp"))
    seen = running_max_before(e, ["kafka_timestamp", "kafka_partition", "kafka_offset"],
                              "event_timestamp", "_seen")
    watermark = F.col("_seen") - F.expr(f"INTERVAL {int(delay_seconds)} SECONDS")
    late = seen.withColumn("watermark", watermark).filter(F.col("event_timestamp") < F.col("watermark"))
    return late.select("kafka_partition", "kafka_offset", "host", "event_timestamp", "watermark",
                       seconds_between(F.col("event_timestamp"), F.col("watermark"))
                       .alias("lateness_seconds"))


# IP lookup ------------------------------------------------------------------------------------

LOCATION_SCHEMA = flat_schema(
    "ip STRING, country_code STRING, region_name STRING, city_name STRING")


def service_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the geolocation service has answered so far for IPs that ``ip_locations`` lacks."""
    answers = read_parquet_or_none(spark, work_path(spark, data_dir, "ip_answers"), LOCATION_SCHEMA)
    if answers is None:
        return spark.createDataFrame([], LOCATION_SCHEMA)
    known = load(spark, data_dir, "ip_locations").select("ip")
    return answers.dropDuplicates(["ip"]).join(known, "ip", "left_anti")


def location_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """``ip_locations`` with the IPs that the geolocation service has placed since."""
    placed = service_answers(spark, data_dir).where(F.col("country_code") != "-")
    return load(spark, data_dir, "ip_locations").select(*LOCATION_SCHEMA.names).unionByName(placed)


def ips_to_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct visitor IPs without a location or an answer of the service, with message count and first arrival."""
    p = parse_traffic(messages(spark, data_dir), keep=["kafka_timestamp"]) \
        .filter(F.col("ip").isNotNull())
    per_ip = p.groupBy("ip").agg(F.count(F.lit(1)).alias("messages"),
                                 F.min("kafka_timestamp").alias("first_seen"))
    known = load(spark, data_dir, "ip_locations").select("ip")
    return per_ip.join(known.union(service_answers(spark, data_dir).select("ip")), "ip", "left_anti")


#: Gives country_code ("-" for an IP that cannot be placed), region_name and city_name; {} if it got no answer.
Resolver = Callable[[str], dict]


# Resolvers run inside Python tasks.  They are built as closures so they are
# shipped by value and do not need this package installed on the workers.

def http_resolver(url_template: str, timeout: float = 5.0) -> Resolver:
    """Resolver calling ``url_template.format(ip=...)``; any failure gives no answer."""

    def resolve(ip: str) -> dict:
        import json
        import urllib.request

        try:
            with urllib.request.urlopen(url_template.format(ip=ip), timeout=timeout) as reply:
                if reply.status != 200:
                    return {}
                body = json.loads(reply.read().decode("utf-8"))
        except Exception:
            return {}
        return {"country_code": body.get("country_code") or "-",
                "region_name": body.get("region_name", ""),
                "city_name": body.get("city_name", "")}

    return resolve


def default_resolver() -> Resolver:
    """The configured service (``TIDEMARK_GEO_URL`` with an ``{ip}`` field), else one that has no answers."""
    template = os.environ.get("TIDEMARK_GEO_URL")
    if template:
        return http_resolver(template)
    return lambda ip: {}


def resolve_keys(keys: DataFrame, key: str, resolver: Resolver) -> DataFrame:
    """Call ``resolver`` once per distinct key, in parallel over Arrow batches."""
    columns = list(LOCATION_SCHEMA.names)

    def answer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for value in batch[key]:
                reply = resolver(value)
                rows.append({"ip": value, "country_code": reply.get("country_code"),
                             "region_name": reply.get("region_name"),
                             "city_name": reply.get("city_name")})
            yield pd.DataFrame(rows, columns=columns)

    return keys.select(F.col(key)).distinct().mapInPandas(answer, LOCATION_SCHEMA)


def register_lookup(spark: SparkSession, name: str, resolver: Resolver | None = None) -> None:
    """Make ``name(ip)`` callable from SQL, returning the location JSON for an IP.

    Vectorized over Arrow batches; each distinct IP in a batch is resolved
    once.  Prefer ``resolve_keys`` plus a join for large inputs: it resolves
    each IP once for the whole table.
    """
    import json

    from pyspark.sql.functions import pandas_udf

    resolve = resolver or default_resolver()

    @pandas_udf("string")
    def lookup(ips: pd.Series) -> pd.Series:
        answers = {}
        for ip in ips.dropna().unique():
            reply = resolve(ip)
            if (reply.get("country_code") or "-") == "-":  # the service cannot place it
                continue
            answers[ip] = json.dumps({"country": reply.get("country_code") or "",
                                      "state": reply.get("region_name") or "",
                                      "city": reply.get("city_name") or ""})
        return ips.map(lambda ip: answers.get(ip, "{}") if ip is not None else "{}")

    spark.udf.register(name, lookup)


def ip_geolocation_resolve(spark: SparkSession, data_dir: str,
                           resolver: Resolver | None = None) -> DataFrame:
    """Ask the service for the IPs the lookup lacks, keep its answers, and write the extended lookup table.

    An IP that was answered is never asked for again, in this run or a later
    one.  One whose call failed appears here with country ``-`` and is asked
    for again next time.
    """
    new_ips = ips_to_resolve(spark, data_dir).select("ip")
    replies = materialize(spark, resolve_keys(new_ips, "ip", resolver or default_resolver()), data_dir, "ip_replies")
    answered = F.col("country_code").isNotNull()
    replies.where(answered).write.mode("append").parquet(work_path(spark, data_dir, "ip_answers"))
    failed = replies.where(~answered).select("ip", F.lit("-").alias("country_code"), F.lit("").alias("region_name"),
                                             F.lit("").alias("city_name"))
    lookup = load(spark, data_dir, "ip_locations").select(*LOCATION_SCHEMA.names) \
        .unionByName(service_answers(spark, data_dir)).unionByName(failed)
    return materialize(spark, lookup, data_dir, "ip_locations_resolved")


# Reference SQL (DuckDB, over views named after the raw tables) -----------------------------

_PARSED = """
WITH p AS (
  SELECT kafka_partition, kafka_offset, kafka_timestamp,
         json_extract_string(value, '$.url') AS url,
         json_extract_string(value, '$.referrer') AS referrer,
         json_extract_string(value, '$.user_agent') AS user_agent,
         json_extract_string(value, '$.host') AS host,
         json_extract_string(value, '$.ip') AS ip,
         json_extract_string(value, '$.headers') AS headers,
         json_extract_string(value, '$.event_time') AS event_time,
         CASE WHEN regexp_full_match(json_extract_string(value, '$.event_time'),
                                     '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}Z')
              THEN try_strptime(json_extract_string(value, '$.event_time'), '%Y-%m-%dT%H:%M:%S.%gZ')
         END AS event_timestamp
  FROM traffic_messages
  WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT')"""

TRAFFIC_PARSE_SQL = _PARSED + """
SELECT kafka_partition, kafka_offset, url, referrer, user_agent, host, ip, headers, event_time,
       event_timestamp
FROM p
"""

IPS_TO_RESOLVE_SQL = _PARSED + """
SELECT ip, count(*) AS messages, min(kafka_timestamp) AT TIME ZONE 'UTC' AS first_seen FROM p
WHERE ip IS NOT NULL AND ip NOT IN (SELECT ip FROM ip_locations) GROUP BY ip
"""

_SESSIONS = _PARSED + """,
e AS (SELECT ip, host, event_timestamp AS ts FROM p
      WHERE event_timestamp IS NOT NULL AND ip IS NOT NULL AND host IS NOT NULL),
f AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > INTERVAL 5 MINUTE
                     THEN 1 ELSE 0 END AS new
      FROM e WINDOW w AS (PARTITION BY ip, host ORDER BY ts)),
g AS (SELECT *, sum(new) OVER (PARTITION BY ip, host ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid
      FROM f),
sessions AS (SELECT min(ts) AS session_start, max(ts) + INTERVAL 5 MINUTE AS session_end, ip, host,
                    count(*) AS event_count
             FROM g GROUP BY ip, host, sid)"""

TRAFFIC_SESSIONS_STREAM_SQL = _SESSIONS + "\nSELECT * FROM sessions\n"

HOST_SESSION_METRICS_STREAM_SQL = _SESSIONS + """
SELECT host, count(*) AS sessions,
       CAST(round(CAST(sum(event_count) AS DECIMAL(38, 6)) / count(*), 2) AS DECIMAL(10, 2))
         AS avg_events_per_session
FROM sessions GROUP BY host
"""

HOST_PATTERN_SESSION_AVERAGE_SQL = _SESSIONS + """
SELECT host, avg(event_count) AS avg_events_per_session FROM sessions
WHERE contains(host, 'fernquill.io') GROUP BY host
"""

COMPARE_HOSTS_SESSIONS_SQL = _SESSIONS + """,
per_host AS (SELECT host, avg(event_count) AS avg_events_per_session, count(*) AS total_sessions,
                    max(epoch_us(session_end) - epoch_us(session_start)) / 1e6 AS longest_session_seconds
             FROM sessions GROUP BY host)
SELECT * FROM per_host
WHERE host IN (SELECT host FROM per_host ORDER BY total_sessions DESC, host ASC LIMIT 3)
"""

COUNTRY_HOST_SESSIONS_SQL = _SESSIONS + """
SELECT l.country_code, s.host, count(*) AS sessions, sum(s.event_count)::BIGINT AS events
FROM sessions s LEFT JOIN ip_locations l USING (ip) GROUP BY l.country_code, s.host
"""

TRAFFIC_LATE_EVENTS_REPORT_SQL = _PARSED + """,
e AS (SELECT * FROM p WHERE event_timestamp IS NOT NULL),
w AS (SELECT *, max(event_timestamp) OVER (ORDER BY kafka_timestamp, kafka_partition, kafka_offset
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                - INTERVAL 15 SECOND AS watermark
      FROM e)
SELECT kafka_partition, kafka_offset, host, event_timestamp, watermark,
       (epoch_us(watermark) - epoch_us(event_timestamp)) / 1e6 AS lateness_seconds
FROM w WHERE event_timestamp < watermark
"""

TRAFFIC_GEO_ENRICHMENT_STREAM_SQL = _PARSED + """
SELECT p.kafka_partition, p.kafka_offset, p.ip, p.event_timestamp, p.referrer, p.host, p.url,
       CASE WHEN l.ip IS NOT NULL
            THEN json_object('country', coalesce(l.country_code, ''), 'state', coalesce(l.region_name, ''),
                             'city', coalesce(l.city_name, ''))::VARCHAR
            ELSE '{}' END AS geodata
FROM p LEFT JOIN ip_locations l ON l.ip = p.ip
"""

PROCESSED_EVENTS_TOPIC_EXPORT_SQL = _PARSED + """
SELECT p.kafka_partition AS source_partition, p.kafka_offset AS source_offset,
       json_object('ip', p.ip,
                   'event_timestamp', strftime(p.event_timestamp, '%Y-%m-%dT%H:%M:%S.%g'),
                   'referrer', p.referrer, 'host', p.host, 'url', p.url,
                   'geodata', CASE WHEN l.ip IS NOT NULL
                                   THEN json_object('country', coalesce(l.country_code, ''),
                                                    'state', coalesce(l.region_name, ''),
                                                    'city', coalesce(l.city_name, ''))::VARCHAR
                                   ELSE '{}' END)::VARCHAR AS value
FROM p LEFT JOIN ip_locations l ON l.ip = p.ip
"""

SESSION_BOUNCE_RATE_SQL = _SESSIONS + """
SELECT host, count(*) AS sessions, count(*) FILTER (WHERE event_count = 1) AS bounced,
       (count(*) FILTER (WHERE event_count = 1))::DOUBLE / count(*) AS bounce_rate
FROM sessions GROUP BY host
"""

SESSION_PAGE_FLOW_SQL = _PARSED + """,
e AS (SELECT ip, host, event_timestamp AS ts, split_part(url, '?', 1) AS page FROM p
      WHERE event_timestamp IS NOT NULL AND ip IS NOT NULL AND host IS NOT NULL),
f AS (SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY ip, host ORDER BY ts) <= INTERVAL 5 MINUTE
                     THEN 0 ELSE 1 END AS new FROM e),
g AS (SELECT *, sum(new) OVER (PARTITION BY ip, host ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM f),
d AS (SELECT DISTINCT ip, host, sid, ts, page FROM g WHERE page IS NOT NULL),
n AS (SELECT ip, host, sid, page, lag(page) OVER w AS before, lead(page) OVER w AS after
      FROM d WINDOW w AS (PARTITION BY ip, host, sid ORDER BY ts, page)),
s AS (SELECT ip, host, sid, before AS from_page, page AS to_page FROM n
      UNION ALL SELECT ip, host, sid, page, NULL FROM n WHERE after IS NULL)
SELECT host, from_page, to_page, count(*) AS steps, count(DISTINCT (ip, sid)) AS sessions
FROM s GROUP BY host, from_page, to_page
"""

TRAFFIC_HEALTH_STREAM_SQL = _PARSED + """,
m AS (SELECT t.kafka_timestamp, p.kafka_offset IS NOT NULL AS decodable, p.event_timestamp,
             epoch_us(t.kafka_timestamp::TIMESTAMP) - epoch_us(p.event_timestamp) AS delay
      FROM traffic_messages t LEFT JOIN p USING (kafka_partition, kafka_offset))
SELECT date_trunc('hour', kafka_timestamp::TIMESTAMP) AS hour, count(*) AS messages,
       count(*) FILTER (WHERE NOT decodable) AS undecodable,
       count(*) FILTER (WHERE decodable AND event_timestamp IS NULL) AS no_event_time,
       count(*) FILTER (WHERE delay > 15000000) AS delayed, max(delay) / 1000000.0 AS max_delay_seconds
FROM m GROUP BY 1
"""
