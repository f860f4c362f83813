"""Sessionization: sessions of events per key separated by an inactivity gap.

An event more than ``gap`` after the previous one of its key starts a new
session; one at most ``gap`` after joins it (Spark merges session windows
that touch).  A session ends at its last event plus the gap.  The same
``sessionize`` serves a batch DataFrame and a stream: Spark plans session
windows in batch as a sort within the key's partition followed by a merge,
so memory stays flat however many events a key has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import epoch_hour, seconds_between

SESSION_COLUMNS = ["session_start", "session_end", "ip", "host", "event_count"]


def sessionize(events: DataFrame, keys: list[str], time: str, gap: str = "5 minutes") -> DataFrame:
    """One row per session: session_start, session_end (last event + gap), keys, event_count."""
    grouped = events.groupBy(F.session_window(time, gap).alias("_s"), *keys)
    out = grouped.agg(F.count(F.lit(1)).alias("event_count"))
    return out.select(F.col("_s.start").alias("session_start"), F.col("_s.end").alias("session_end"),
                      *keys, "event_count")


def sessionize_split(events: DataFrame, keys: list[str], time: str, gap: str = "5 minutes",
                     bucket: str = "1 hour") -> DataFrame:
    """Batch sessionization that stays parallel when one key holds most events.

    A single session window per key puts all of a key's events in one task;
    a crawler hitting one host from one address can hold a third of the
    table.  Here events are first sessionized per key *and* time bucket, so
    a hot key's events spread over as many tasks as it has buckets.  Partial
    sessions that meet across a bucket edge (the next starts no later than
    the previous one's end, i.e. within the gap) are then merged per key:
    that second pass sees at most one row per session plus one per bucket,
    not one per event.  The result equals ``sessionize``.
    """
    partial = (events.groupBy(*keys, F.date_trunc(_trunc_unit(bucket), time).alias("_bucket"),
                              F.session_window(time, gap).alias("_s"))
               .agg(F.count(F.lit(1)).alias("event_count"))
               .select(F.col("_s.start").alias("session_start"), F.col("_s.end").alias("session_end"), *keys, "event_count"))
    return merge_sessions(partial, keys)


def merge_sessions(partial: DataFrame, keys: list[str]) -> DataFrame:
    """Sessions from parts of them: parts of a key that meet or overlap become one."""
    w = Window.partitionBy(*keys).orderBy("session_start")
    reach = F.max("session_end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    flagged = partial.withColumn("_new", F.when(reach.isNull() | (F.col("session_start") > reach), 1)
                                 .otherwise(0))
    grouped = flagged.withColumn("_sid", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    merged = grouped.groupBy(*keys, "_sid").agg(F.min("session_start").alias("session_start"),
                                               F.max("session_end").alias("session_end"),
                                               F.sum("event_count").alias("event_count"))
    return merged.select("session_start", "session_end", *keys, "event_count")


def in_sessions(events: DataFrame, sessions: DataFrame, keys: list[str], time: str) -> DataFrame:
    """``events`` with the session_start of the session each belongs to, and its ``hour``.

    A session meets its events hour by hour, so a busy key is spread over its hours.  An hour holds
    few sessions of a key, and exactly one covers an event.
    """
    hours = sessions.select(*keys, "session_start", "session_end",
                            F.explode(F.sequence(epoch_hour("session_start"), epoch_hour("session_end"))).alias("hour"))
    within = (F.col("session_start") <= F.col(time)) & (F.col(time) < F.col("session_end"))
    return events.withColumn("hour", epoch_hour(time)).join(hours, [*keys, "hour"]).where(within).drop("session_end")


def session_steps(visits: DataFrame, keys: list[str], time: str, page: str) -> DataFrame:
    """Rows (keys, session_start, from_page, to_page): every move between pages, the entry and the exit included.

    ``visits`` has session_start and hour (see ``in_sessions``) and no NULL page.  Visits equal in time and
    page count once.  Moves within an hour come from that hour's rows alone; those from one hour to the next,
    the entry and the exit need only the first and last page of each hour.
    """
    session = [*keys, "session_start"]
    order = F.struct(F.col(time), F.col(page))
    visits = visits.select(*session, "hour", time, page).distinct()
    following = F.lead(page).over(Window.partitionBy(*session, "hour").orderBy(time, page))
    moves = visits.select(*session, F.col(page).alias("from_page"), following.alias("to_page")).where("to_page is not null")
    edges = visits.groupBy(*session, "hour").agg(F.min(order)[page].alias("first_page"), F.max(order)[page].alias("last_page"))
    by_hour = Window.partitionBy(*session).orderBy("hour")
    step = lambda source, target: F.struct(source.alias("from_page"), target.alias("to_page"))
    arrival = step(F.lag("last_page").over(by_hour), F.col("first_page"))
    leaving = F.when(F.lead("hour").over(by_hour).isNull(), step(F.col("last_page"), F.lit(None).cast("string")))
    return moves.unionByName(edges.select(*session, F.array_compact(F.array(arrival, leaving)).alias("_steps"))
                             .select(*session, F.inline("_steps")))


def _trunc_unit(bucket: str) -> str:
    units = {"1 minute": "minute", "1 hour": "hour", "1 day": "day"}
    if bucket not in units:
        raise ValueError(f"bucket must be one of {sorted(units)}")
    return units[bucket]


def session_seconds() -> F.Column:
    """Session length in seconds, the trailing gap included."""
    return seconds_between(F.col("session_start"), F.col("session_end"))
