"""Who the visitors are and where they came from: reports that follow one user or device through its hits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.asof import known_as_of
from tidemark.plans.common import load, materialize
from tidemark.plans.web import EVENT_COLUMNS


def anonymous_hits_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct hit, anonymous ones with the user who was signed in on the device, written as a table.

    That is the user of the device's latest signed-in hit by then, or else of its first one.  ``identity``
    says which: signed_in, earlier_hit, later_hit or unknown.
    """
    hits = load(spark, data_dir, "web_events").select(*EVENT_COLUMNS)
    user, device = F.col("user_id"), F.col("device_id")
    anonymous = user.isNull() & device.isNotNull()
    signed_in = hits.where(user.isNotNull() & device.isNotNull())
    found = known_as_of(hits.where(anonymous).distinct().drop("user_id"), signed_in, "device_id", "event_time", "user_id")
    identity = F.when(F.col("before").isNotNull(), "earlier_hit").when(F.col("first").isNotNull(), "later_hit").otherwise("unknown")
    named = found.select("*", F.coalesce("before", "first").alias("user_id"), identity.alias("identity"))
    others = hits.where(~anonymous).distinct().withColumn("identity", F.when(user.isNotNull(), "signed_in").otherwise("unknown"))
    return materialize(spark, others.unionByName(named.select(*EVENT_COLUMNS, "identity")), data_dir, "web_events_identified")


def goal_conversion_sources(spark: SparkSession, data_dir: str, goal: str = "/signup") -> DataFrame:
    """For each referring site, the users who reached ``goal`` after coming from it first, and last.

    A user converts at the earliest hit on the goal.  Referrals from the visited host itself do not count.
    """
    hits = load(spark, data_dir, "web_events").where(F.col("user_id").isNotNull())
    converted = hits.where(F.substring_index("url", "?", 1) == goal).groupBy("user_id").agg(F.min("event_time").alias("conversion"))
    source = F.lower(F.regexp_extract("referrer", "://([^/?#]*)", 1))
    referrals = hits.select("user_id", "event_time", source.alias("source"), F.lower("host").alias("own")) \
        .where("source != '' and source != own")
    time = F.unix_micros("event_time")
    ends = referrals.join(converted, "user_id").where("event_time <= conversion").groupBy("user_id").agg(
        F.min_by("source", F.struct(time, "source")).alias("earliest"), F.min_by("source", F.struct(-time, "source")).alias("latest"))
    count = lambda column, first, last: F.struct(F.col(column).alias("source"), F.lit(first).alias("first"), F.lit(last).alias("last"))
    users = converted.join(ends, "user_id", "left").select(F.inline(F.array(count("earliest", 1, 0), count("latest", 0, 1))))
    return users.groupBy("source").agg(F.sum("first").alias("first_conversions"), F.sum("last").alias("last_conversions"))


# Reference SQL (DuckDB, over views named after the raw tables) -----------------------------

ANONYMOUS_HITS_IDENTITY_SQL = """
WITH h AS (SELECT DISTINCT url, referrer, user_id, device_id, host, event_time FROM web_events),
s AS (SELECT device_id, event_time, min(user_id) AS known FROM h WHERE user_id IS NOT NULL AND device_id IS NOT NULL GROUP BY ALL),
f AS (SELECT device_id, arg_min(known, event_time) AS first FROM s GROUP BY device_id),
a AS (SELECT h.*, s.known FROM h ASOF LEFT JOIN s ON h.device_id = s.device_id AND h.event_time >= s.event_time)
SELECT url, referrer, coalesce(user_id, known, first) AS user_id, a.device_id, host, event_time,
       CASE WHEN user_id IS NOT NULL THEN 'signed_in' WHEN known IS NOT NULL THEN 'earlier_hit'
            WHEN first IS NOT NULL THEN 'later_hit' ELSE 'unknown' END AS identity
FROM a LEFT JOIN f ON f.device_id = a.device_id
"""

GOAL_CONVERSION_SOURCES_SQL = """
WITH h AS (SELECT *, lower(regexp_extract(referrer, '://([^/?#]*)', 1)) AS source FROM web_events WHERE user_id IS NOT NULL),
c AS (SELECT user_id, min(event_time) AS conversion FROM h WHERE split_part(url, '?', 1) = '/signup' GROUP BY user_id),
r AS (SELECT user_id, source, row_number() OVER (PARTITION BY user_id ORDER BY event_time, source) AS early,
             row_number() OVER (PARTITION BY user_id ORDER BY event_time DESC, source) AS late
      FROM h JOIN c USING (user_id) WHERE source <> '' AND source <> lower(host) AND event_time <= conversion),
u AS (SELECT e.source, 1 AS first, 0 AS last FROM c LEFT JOIN r e ON e.user_id = c.user_id AND early = 1
      UNION ALL SELECT l.source, 0, 1 FROM c LEFT JOIN r l ON l.user_id = c.user_id AND late = 1)
SELECT source, CAST(sum(first) AS BIGINT) AS first_conversions, CAST(sum(last) AS BIGINT) AS last_conversions
FROM u GROUP BY source
"""
