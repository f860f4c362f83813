"""Web-traffic jobs over tracked page hits: dedup, quality, host and user reports.

The tracker delivers a fifth of hits two to four times as identical rows.
Host reports count a hit once per distinct (url, referrer, user_id, host,
event_time); an event's day is the UTC date of its time.  Hosts are compared
exactly as stored.  One host carries a tenth of all rows, so every report
aggregates before it shuffles on the host (partial aggregation) and no
report sorts a host's raw rows in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.columns import utc_day, week_start
from tidemark.functions.schema import flat_schema
from tidemark.operators.activity_map import COUNTS, map_backfill, map_step
from tidemark.operators.patterns import state_label, top_k_per_group
from tidemark.operators.reduced import LONGS, monthly_arrays, reduced_step
from tidemark.operators.roll import (period_marks, period_range, read_partition, read_state,
                                     run_roll, scalar)
from tidemark.plans.common import load, materialize, quarantine
from tidemark.session import work_path
from tidemark.sources.catalog import write_snapshot

HIT_KEY = ["url", "referrer", "user_id", "host", "event_time"]
EVENT_COLUMNS = ["url", "referrer", "user_id", "device_id", "host", "event_time"]


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "web_events")


def utc_midnight(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def events_between(spark: SparkSession, data_dir: str, first: dt.date | None = None,
                   last: dt.date | None = None) -> DataFrame:
    """Raw hits whose UTC day lies in ``[first, last]`` (either end open when None).

    The bounds are plain comparisons on event_time, so they reach the
    parquet scan as pushed filters (row groups outside the range are
    skipped).  Filtering before deduplication is exact: event_time is part
    of the dedup key, so copies of a hit always share its day.
    """
    e = events(spark, data_dir)
    if first is not None:
        e = e.filter(F.col("event_time") >= F.lit(utc_midnight(first)))
    if last is not None:
        e = e.filter(F.col("event_time") < F.lit(utc_midnight(last + dt.timedelta(days=1))))
    return e


def unique_hits(spark: SparkSession, data_dir: str, *extra: str, first: dt.date | None = None,
                last: dt.date | None = None) -> DataFrame:
    """Deduplicated hits with their UTC ``day``; ``extra`` columns come from any copy."""
    e = events_between(spark, data_dir, first, last)
    if extra:
        hits = e.groupBy(*HIT_KEY).agg(*[F.min(x).alias(x) for x in extra])
    else:
        hits = e.select(*HIT_KEY).dropDuplicates()
    return hits.withColumn("day", utc_day("event_time"))


def daily_host_hits(spark: SparkSession, data_dir: str, first: dt.date | None = None,
                    last: dt.date | None = None) -> DataFrame:
    """Deduplicated hits and distinct signed-in visitors per host and day."""
    return unique_hits(spark, data_dir, first=first, last=last).groupBy("host", "day").agg(
        F.count(F.lit(1)).alias("hits"), F.countDistinct("user_id").alias("visitors"))


def last_event_day(spark: SparkSession, data_dir: str):
    """The latest UTC event day in the table (a scalar)."""
    return scalar(events(spark, data_dir), F.max(utc_day("event_time")))


def _day_bounds(spark: SparkSession, data_dir: str) -> tuple[dt.date, dt.date]:
    row = events(spark, data_dir).agg(F.min(utc_day("event_time")).alias("lo"),
                                      F.max(utc_day("event_time")).alias("hi")).first()
    return row["lo"], row["hi"]


# Dedup and quality ----------------------------------------------------------------------------

def web_events_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct hit row once, unchanged, written as the deduplicated table."""
    return materialize(spark, events(spark, data_dir).dropDuplicates(), data_dir,
                       "web_events_deduped")


def web_events_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily quality report of raw hits; rows with unknown devices go to quarantine.

    Rows are first grouped by all six columns (so copies collapse to one row
    with a copy count), which makes the distinct-hit count a plain count and
    shrinks the device lookup to one row per distinct hit.
    """
    e = events(spark, data_dir)
    copies = e.groupBy(*EVENT_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    known = load(spark, data_dir, "devices").select("device_id").distinct() \
        .withColumn("_known", F.lit(True))
    flagged = copies.join(known, "device_id", "left")
    unknown = F.col("device_id").isNotNull() & F.col("_known").isNull()
    flagged = flagged.withColumn("_unknown", unknown).withColumn("day", utc_day("event_time"))
    # Quarantine the raw rows (copies included) of unknown devices: an
    # anti-join against the device ids, without the six-column grouping.
    quarantine(spark, e.filter(F.col("device_id").isNotNull()).join(known.drop("_known"), "device_id",
                                                                   "left_anti").select(*EVENT_COLUMNS),
               data_dir, "web_events_unknown_device")
    n = F.col("_copies")

    def rows_where(cond: Column) -> Column:
        return F.sum(F.when(cond, n).otherwise(0)).cast("bigint")

    report = flagged.groupBy("day").agg(
        F.sum(n).cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_hits"),
        rows_where(F.col("user_id").isNull()).alias("null_user"),
        rows_where(F.col("device_id").isNull()).alias("null_device"),
        rows_where(F.col("_unknown")).alias("unknown_device"),
        rows_where(F.col("host") != F.lower("host")).alias("non_lowercase_host"))
    return materialize(spark, report, data_dir, "web_events_quality")


# Host reports -------------------------------------------------------------------------------

def distinct_estimate(col: str, lg_k: int = 14) -> Column:
    """Estimated number of distinct non-NULL values, from a mergeable HLL sketch.

    The sketch keeps exact hash lists while a group is small, so small
    counts come out exact (0 when there are no values), and switches to
    ``2^lg_k`` registers as it grows: memory per group stays bounded and the
    relative standard error is about ``1.04 / sqrt(2^lg_k)`` (0.8% at 14).
    Sketches are merged during partial aggregation, before the shuffle.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).cast("bigint")


def host_daily_unique_visitors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct signed-in visitors per host and day, from bounded-size sketches."""
    e = events(spark, data_dir).select("host", "user_id", utc_day("event_time").alias("day"))
    return e.groupBy("host", "day").agg(distinct_estimate("user_id").alias("visitors_estimate"))


def page_goal_conversion(spark: SparkSession, data_dir: str, goal: str = "/signup") -> DataFrame:
    """For each page, the signed-in visitors who later reach ``goal``, and their share.

    A user converts on a page if their last hit on the goal comes after their first on the page, so
    hits are reduced to one row per user and page before anything is joined.
    """
    page = F.substring_index("url", "?", 1)
    hits = load(spark, data_dir, "web_events").where(F.col("user_id").isNotNull()).select("user_id", page.alias("page"), "event_time")
    first = hits.where(F.col("page") != goal).groupBy("user_id", "page").agg(F.min("event_time").alias("first"))
    last = hits.where(F.col("page") == goal).groupBy("user_id").agg(F.max("event_time").alias("last"))
    pages = first.join(last, "user_id", "left").groupBy("page").agg(
        F.count(F.lit(1)).alias("visitors"), F.count(F.when(F.col("last") > F.col("first"), 1)).alias("converted"))
    return pages.withColumn("conversion_rate", F.col("converted") / F.col("visitors"))


def host_top_referrers(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` referrers bringing the most deduplicated hits to each host."""
    counts = (unique_hits(spark, data_dir).filter(F.col("referrer").isNotNull())
              .groupBy("host", "referrer").agg(F.count(F.lit(1)).alias("hits")))
    top = top_k_per_group(counts, ["host"], [F.desc("hits"), F.asc("referrer")], k)
    return top.select("host", F.col("rank").cast("int"), "referrer", "hits")


def host_best_7_day_hits(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Per host, the most deduplicated hits in any ``days`` consecutive calendar days.

    Only windows ending on an active day need checking: a window ending on
    an idle day never beats the one ending on the last active day before it.
    The window is a range frame over the day number, on at most one row per
    host and day.
    """
    daily = daily_host_hits(spark, data_dir).withColumn("_n", F.unix_date("day"))
    w = Window.partitionBy("host").orderBy("_n").rangeBetween(1 - days, 0)
    sums = daily.withColumn("_sum", F.sum("hits").over(w))
    best = sums.groupBy("host").agg(F.min_by(F.struct(F.col("_sum"), F.col("day")),
                                             F.struct(-F.col("_sum"), F.col("day"))).alias("_b"))
    return best.select("host", F.col("_b._sum").cast("bigint").alias("best_7_day_hits"),
                       F.col("_b.day").alias("window_end"))


def host_browser_grouping_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated hits and distinct users by (host, browser), host, browser and overall.

    One Expand and one aggregation produce all four levels.
    """
    hits = unique_hits(spark, data_dir, "device_id")
    devices = load(spark, data_dir, "devices").select("device_id", "browser_type") \
        .dropDuplicates(["device_id"])
    rows = hits.join(devices, "device_id", "left").select("host", "browser_type", "user_id")
    report = rows.groupingSets([["host", "browser_type"], ["host"], ["browser_type"], []],
                               "host", "browser_type").agg(
        F.count(F.lit(1)).alias("hits"), F.countDistinct("user_id").alias("users"),
        F.grouping("host").alias("_gh"), F.grouping("browser_type").alias("_gb"))
    gh, gb = F.col("_gh") == 0, F.col("_gb") == 0
    level = (F.when(gh & gb, "host_browser").when(gh, "host").when(gb, "browser")
              .otherwise("overall"))
    return report.select(level.alias("level"), "host", "browser_type", "hits", "users")


def host_hourly_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated hits and distinct signed-in visitors per host and UTC hour.

    Shows each host's traffic peaks at a finer grain than the daily facts,
    for sizing streaming jobs and spotting bursts.
    """
    hits = unique_hits(spark, data_dir).withColumn(
        "hour", F.timestamp_seconds(F.floor(F.unix_seconds("event_time") / 3600) * 3600))
    return hits.groupBy("host", "hour").agg(F.count(F.lit(1)).alias("hits"),
                                             F.countDistinct("user_id").alias("visitors"))


# Monthly reduced fact -------------------------------------------------------------------------

REDUCED_SCHEMA = T.StructType([T.StructField("host", T.StringType()),
                               T.StructField("hit_array", LONGS),
                               T.StructField("unique_visitors", LONGS),
                               T.StructField("month", T.DateType())])
REDUCED_METRICS = {"hit_array": "hits", "unique_visitors": "visitors"}


def reduced_backfill(daily: DataFrame, slots: DataFrame) -> DataFrame:
    """Monthly arrays per host from daily (host, day, hits, visitors) rows.

    ``slots`` gives each month's number of slots; it has one row per month,
    bounded by the time span rather than the data size, so it is broadcast.
    """
    joined = daily.withColumn("month", F.trunc("day", "month")).join(F.broadcast(slots), "month")
    out = monthly_arrays(joined, ["host", "_slots"], REDUCED_METRICS, F.col("_slots"))
    return out.select("host", "month", "hit_array", "unique_visitors")


def _month_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slots per month: up to the month's last day with any event in the table."""
    days = events(spark, data_dir).select(utc_day("event_time").alias("day"))
    return days.groupBy(F.trunc("day", "month").alias("month")).agg(
        F.dayofmonth(F.max("day")).alias("_slots"))


def host_activity_reduced_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly reduced fact for every host and month, written by month."""
    out = reduced_backfill(daily_host_hits(spark, data_dir), _month_slots(spark, data_dir))
    return materialize(spark, out, data_dir, "host_activity_reduced", partition_by=["month"])


def host_activity_reduced_step(spark: SparkSession, data_dir: str, day: dt.date | None = None) -> DataFrame:
    """Set day ``day``'s slot (default: the last event day) of each host's monthly arrays.

    The state for the previous day of the month is built first (none on the
    1st); the step joins it with the day's hits and replaces the month's
    partition of the target table.
    """
    if day is None:
        day = last_event_day(spark, data_dir)
    month = day.replace(day=1)
    previous = None
    if day.day > 1:
        before = daily_host_hits(spark, data_dir, month, day - dt.timedelta(days=1))
        slots = before.sparkSession.createDataFrame([(month, day.day - 1)], "month date, _slots int")
        prev_path = work_path(spark, data_dir, "host_activity_reduced_step_previous")
        write_snapshot(reduced_backfill(before, slots).select(*REDUCED_SCHEMA.names), prev_path, "month")
        previous = read_partition(spark, prev_path, "month", month, REDUCED_SCHEMA)
    today = daily_host_hits(spark, data_dir, day, day).select(
        "host", *[F.col(src).alias(out) for out, src in REDUCED_METRICS.items()])
    step = reduced_step(previous, today, ["host"], list(REDUCED_METRICS), day)
    target = work_path(spark, data_dir, "host_activity_reduced_daily")
    write_snapshot(step.select(*REDUCED_SCHEMA.names), target, "month")
    return read_partition(spark, target, "month", month, REDUCED_SCHEMA).select(
        "host", "month", "hit_array", "unique_visitors")


def host_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals read back from the monthly arrays: hits, active days, peak day, mean visitors."""
    r = reduced_backfill(daily_host_hits(spark, data_dir), _month_slots(spark, data_dir))
    hits = F.col("hit_array")
    active = F.filter(F.arrays_zip(hits.alias("h"), F.col("unique_visitors").alias("u")),
                      lambda z: z["h"] > 0)
    peak_pos = F.array_position(hits, F.array_max(hits))
    return r.select(
        "host", "month",
        F.aggregate(hits, F.lit(0).cast("bigint"), lambda a, x: a + x).alias("total_hits"),
        F.size(active).cast("bigint").alias("active_days"),
        F.date_add("month", (peak_pos - 1).cast("int")).alias("peak_day"),
        (F.aggregate(active, F.lit(0).cast("bigint"), lambda a, z: a + z["u"])
         / F.size(active)).alias("avg_daily_visitors"))


# Cumulative host maps -------------------------------------------------------------------------

HOSTS_SCHEMA = T.StructType([T.StructField("host", T.StringType()),
                             T.StructField("host_activity_datelist", COUNTS),
                             T.StructField("date", T.DateType())])


def _daily_counts(spark: SparkSession, data_dir: str, first: dt.date | None = None,
                  last: dt.date | None = None) -> DataFrame:
    hits = unique_hits(spark, data_dir, first=first, last=last)
    return hits.groupBy("host", "day").agg(F.count(F.lit(1)).alias("hits"))


def hosts_cumulated_backfill(spark: SparkSession, data_dir: str,
                             end: dt.date | None = None) -> DataFrame:
    """Each host's day-to-hits map for every day up to ``end``, written by date."""
    if end is None:
        end = last_event_day(spark, data_dir)
    daily = _daily_counts(spark, data_dir, last=end)
    rows = map_backfill(daily, ["host"], F.lit(end))
    return materialize(spark, rows.select("host", "date", "host_activity_datelist"), data_dir,
                       "hosts_cumulated", partition_by=["date"])


def hosts_cumulated_step(spark: SparkSession, data_dir: str, day: dt.date | None = None) -> DataFrame:
    """Day ``day``'s maps from yesterday's partition and the day's deduplicated hits."""
    if day is None:
        day = last_event_day(spark, data_dir)
    yesterday = day - dt.timedelta(days=1)
    state = work_path(spark, data_dir, "hosts_cumulated_state")
    prev = map_backfill(_daily_counts(spark, data_dir, last=yesterday), ["host"],
                        F.lit(yesterday), start=F.lit(yesterday))
    write_snapshot(prev.select(*HOSTS_SCHEMA.names), state, "date")
    prev = read_partition(spark, state, "date", yesterday, HOSTS_SCHEMA)
    step = map_step(prev, _daily_counts(spark, data_dir, day, day), ["host"], day)
    write_snapshot(step.select(*HOSTS_SCHEMA.names), state, "date")
    return read_partition(spark, state, "date", day, HOSTS_SCHEMA).select(
        "host", "date", "host_activity_datelist")


def hosts_cumulated_daily_roll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the daily map step from the first to the last event day, resumably.

    The hits are counted once, into a table with a partition for each day;
    a step reads its own.  Days whose counts changed since the last run are
    rolled again, with all days after them.
    """
    daily = materialize(spark, _daily_counts(spark, data_dir), data_dir, "host_daily_counts",
                        partition_by=["day"])
    days = period_range(*_day_bounds(spark, data_dir))
    marks = period_marks(daily, "day", days)
    empty = spark.createDataFrame([], HOSTS_SCHEMA)

    def step(day, prev):
        return map_step(prev if prev is not None else empty, daily.where(F.col("day") == F.lit(day)),
                        ["host"], day)

    table = work_path(spark, data_dir, "hosts_cumulated_rolled")
    run_roll(spark, days, step, table_path=table, progress_path=table + "_progress",
             period_col="date", schema=HOSTS_SCHEMA, marks=marks)
    return read_state(spark, table, HOSTS_SCHEMA, marks.values()).select("host", "date", "host_activity_datelist")


# Users ----------------------------------------------------------------------------------------

def _user_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per signed-in user, the sorted distinct active days (a fixed time span per user)."""
    e = events(spark, data_dir).filter(F.col("user_id").isNotNull())
    return e.groupBy("user_id").agg(
        F.array_sort(F.collect_set(utc_day("event_time"))).alias("_days"))


def user_daily_state_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth accounting: each user-day from first activity to the last event day, labelled."""
    bound = events(spark, data_dir).agg(F.max(utc_day("event_time")).alias("_end"))
    users = _user_days(spark, data_dir).crossJoin(F.broadcast(bound))
    first = F.element_at("_days", 1)
    rows = users.withColumn("day", F.explode(F.sequence(first, F.col("_end"))))
    d = F.col("day")
    active = F.array_contains("_days", d)
    return rows.select("user_id", "day", active.alias("is_active"),
                       state_label(d == first, F.array_contains("_days", F.date_sub(d, 1)), active)
                       .alias("state"))


_STREAK = flat_schema(
    "prev DATE, cur_start DATE, cur_len BIGINT, best_start DATE, best_len BIGINT")


def _longest_run(days: Column) -> Column:
    """Fold a sorted array of distinct dates into its longest run of consecutive days."""
    init = F.struct(F.lit(None).cast("date").alias("prev"), F.lit(None).cast("date").alias("cur_start"),
                    F.lit(0).cast("bigint").alias("cur_len"),
                    F.lit(None).cast("date").alias("best_start"),
                    F.lit(0).cast("bigint").alias("best_len"))

    def merge(acc, d):
        cont = acc["prev"].isNotNull() & (F.datediff(d, acc["prev"]) == 1)
        cur_len = F.when(cont, acc["cur_len"] + 1).otherwise(F.lit(1).cast("bigint"))
        cur_start = F.when(cont, acc["cur_start"]).otherwise(d)
        better = cur_len > acc["best_len"]
        return F.struct(d.alias("prev"), cur_start.alias("cur_start"), cur_len.alias("cur_len"),
                        F.when(better, cur_start).otherwise(acc["best_start"]).alias("best_start"),
                        F.when(better, cur_len).otherwise(acc["best_len"]).alias("best_len"))

    return F.aggregate(days, init, merge)


def user_longest_active_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per signed-in user, the longest run of consecutive active days and when it started."""
    users = _user_days(spark, data_dir).withColumn("_run", _longest_run(F.col("_days")))
    return users.select("user_id", F.col("_run.best_len").alias("longest_streak"),
                        F.col("_run.best_start").alias("streak_start"),
                        F.size("_days").cast("bigint").alias("active_days"))


def user_weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each first-week cohort active k weeks later, for every week up to the last."""
    e = events(spark, data_dir)
    weeks = (e.filter(F.col("user_id").isNotNull())
             .select("user_id", week_start(utc_day("event_time")).alias("week")).distinct())
    cohorts = weeks.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    activity = (weeks.join(cohorts, "user_id")
                .groupBy("cohort_week",
                         (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"))
                .agg(F.count(F.lit(1)).alias("active_users")))
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_users"))
    last_week = e.agg(week_start(F.max(utc_day("event_time"))).alias("_last"))
    grid = (sizes.crossJoin(F.broadcast(last_week))
            .withColumn("week_offset", F.explode(F.sequence(
                F.lit(0), (F.datediff("_last", "cohort_week") / 7).cast("int")))))
    # Both sides have one row per (cohort, week): bounded by the squared number of weeks.
    out = grid.join(activity, ["cohort_week", "week_offset"], "left")
    active = F.coalesce("active_users", F.lit(0)).cast("bigint")
    return out.select("cohort_week", F.col("week_offset").cast("int"), "cohort_users",
                      active.alias("active_users"),
                      (active / F.col("cohort_users")).alias("retention"))


# Reference SQL (DuckDB, over views named after the raw tables) -----------------------------

_DAY = "CAST(event_time AT TIME ZONE 'UTC' AS DATE)"
_HITS = f"""
WITH h AS (SELECT DISTINCT url, referrer, user_id, host, event_time, {_DAY} AS day FROM web_events)"""

WEB_EVENTS_DEDUPE_SQL = """
SELECT DISTINCT url, referrer, user_id, device_id, host, event_time AT TIME ZONE 'UTC' AS event_time
FROM web_events
"""

WEB_EVENTS_VALIDATION_SQL = f"""
WITH e AS (SELECT *, {_DAY} AS day FROM web_events),
dd AS (SELECT day, count(*) AS distinct_hits
       FROM (SELECT DISTINCT url, referrer, user_id, device_id, host, event_time, day FROM e)
       GROUP BY day),
base AS (SELECT day, count(*) AS rows,
                count(*) FILTER (WHERE user_id IS NULL) AS null_user,
                count(*) FILTER (WHERE device_id IS NULL) AS null_device,
                count(*) FILTER (WHERE device_id IS NOT NULL
                                   AND device_id NOT IN (SELECT device_id FROM devices)) AS unknown_device,
                count(*) FILTER (WHERE host <> lower(host)) AS non_lowercase_host
         FROM e GROUP BY day)
SELECT base.day, rows, distinct_hits, null_user, null_device, unknown_device, non_lowercase_host
FROM base JOIN dd USING (day)
"""

HOST_TOP_REFERRERS_SQL = _HITS + """,
c AS (SELECT host, referrer, count(*) AS hits FROM h WHERE referrer IS NOT NULL GROUP BY host, referrer),
r AS (SELECT host, CAST(row_number() OVER (PARTITION BY host ORDER BY hits DESC, referrer ASC) AS INT) AS rank,
             referrer, hits FROM c)
SELECT * FROM r WHERE rank <= 5
"""

HOST_BEST_7_DAY_HITS_SQL = _HITS + """,
d AS (SELECT host, day, count(*) AS hits FROM h GROUP BY host, day),
b AS (SELECT host, min(day) AS lo, max(day) AS hi FROM d GROUP BY host),
g AS (SELECT host, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM b),
w AS (SELECT g.host, g.day,
             (SELECT coalesce(sum(d.hits), 0) FROM d
              WHERE d.host = g.host AND d.day BETWEEN g.day - 6 AND g.day) AS s FROM g)
SELECT host, max(s)::BIGINT AS best_7_day_hits, first(day ORDER BY s DESC, day ASC) AS window_end
FROM w GROUP BY host
"""

HOST_BROWSER_GROUPING_SETS_SQL = """
WITH h AS (SELECT url, referrer, user_id, host, event_time, min(device_id) AS device_id
           FROM web_events GROUP BY url, referrer, user_id, host, event_time),
dv AS (SELECT DISTINCT ON (device_id) device_id, browser_type FROM devices),
r AS (SELECT h.host, dv.browser_type, h.user_id FROM h LEFT JOIN dv USING (device_id))
SELECT CASE WHEN grouping(host) = 0 AND grouping(browser_type) = 0 THEN 'host_browser'
            WHEN grouping(host) = 0 THEN 'host' WHEN grouping(browser_type) = 0 THEN 'browser'
            ELSE 'overall' END AS level,
       host, browser_type, count(*) AS hits, count(DISTINCT user_id) AS users
FROM r GROUP BY GROUPING SETS ((host, browser_type), (host), (browser_type), ())
"""

_REDUCED = _HITS + """,
d AS (SELECT host, day, count(*) AS hits, count(DISTINCT user_id) AS visitors FROM h GROUP BY host, day),
ms AS (SELECT CAST(date_trunc('month', day) AS DATE) AS month, max(day) AS last_day
       FROM (SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day FROM web_events) GROUP BY 1),
hm AS (SELECT DISTINCT host, CAST(date_trunc('month', day) AS DATE) AS month FROM d),
grid AS (SELECT hm.host, hm.month,
                CAST(unnest(generate_series(hm.month, ms.last_day, INTERVAL 1 DAY)) AS DATE) AS day
         FROM hm JOIN ms USING (month)),
reduced AS (
  SELECT grid.host, grid.month,
         list(coalesce(d.hits, 0)::BIGINT ORDER BY grid.day) AS hit_array,
         list(coalesce(d.visitors, 0)::BIGINT ORDER BY grid.day) AS unique_visitors
  FROM grid LEFT JOIN d ON d.host = grid.host AND d.day = grid.day
  GROUP BY grid.host, grid.month)"""

HOST_ACTIVITY_REDUCED_BACKFILL_SQL = _REDUCED + "\nSELECT * FROM reduced\n"

HOST_ACTIVITY_REDUCED_STEP_SQL = _REDUCED + """
SELECT * FROM reduced
WHERE month = (SELECT CAST(date_trunc('month', max(CAST(event_time AT TIME ZONE 'UTC' AS DATE))) AS DATE)
               FROM web_events)
"""

HOST_MONTHLY_TOTALS_SQL = _HITS + """,
d AS (SELECT host, day, count(*) AS hits, count(DISTINCT user_id) AS visitors FROM h GROUP BY host, day)
SELECT host, CAST(date_trunc('month', day) AS DATE) AS month, sum(hits)::BIGINT AS total_hits,
       count(*) AS active_days, first(day ORDER BY hits DESC, day ASC) AS peak_day,
       avg(visitors) AS avg_daily_visitors
FROM d GROUP BY host, CAST(date_trunc('month', day) AS DATE)
"""

_USER_DAYS = f"""
WITH e AS (SELECT DISTINCT user_id, {_DAY} AS day FROM web_events WHERE user_id IS NOT NULL)"""

USER_DAILY_STATE_CHANGES_SQL = _USER_DAYS + f""",
f AS (SELECT user_id, min(day) AS first FROM e GROUP BY user_id),
g AS (SELECT user_id,
             CAST(unnest(generate_series(first, (SELECT max({_DAY}) FROM web_events), INTERVAL 1 DAY))
                  AS DATE) AS day
      FROM f),
a AS (SELECT g.user_id, g.day, e.day IS NOT NULL AS is_active FROM g LEFT JOIN e USING (user_id, day))
SELECT user_id, day, is_active,
       CASE WHEN lag(is_active) OVER w IS NULL THEN 'New'
            WHEN lag(is_active) OVER w AND NOT is_active THEN 'Retired'
            WHEN NOT lag(is_active) OVER w AND is_active THEN 'Returned from Retirement'
            WHEN lag(is_active) OVER w AND is_active THEN 'Continued Playing'
            ELSE 'Stayed Retired' END AS state
FROM a WINDOW w AS (PARTITION BY user_id ORDER BY day)
"""

USER_LONGEST_ACTIVE_STREAK_SQL = _USER_DAYS + """,
i AS (SELECT user_id, day, day - CAST(row_number() OVER (PARTITION BY user_id ORDER BY day) AS INT) AS grp
      FROM e),
r AS (SELECT user_id, min(day) AS start, count(*) AS len FROM i GROUP BY user_id, grp),
n AS (SELECT user_id, count(*) AS active_days FROM e GROUP BY user_id)
SELECT r.user_id, max(len) AS longest_streak, first(start ORDER BY len DESC, start ASC) AS streak_start,
       any_value(n.active_days) AS active_days
FROM r JOIN n USING (user_id) GROUP BY r.user_id
"""

USER_WEEKLY_RETENTION_SQL = f"""
WITH e AS (SELECT DISTINCT user_id, CAST(date_trunc('week', {_DAY}) AS DATE) AS week
           FROM web_events WHERE user_id IS NOT NULL),
c AS (SELECT user_id, min(week) AS cohort_week FROM e GROUP BY user_id),
lw AS (SELECT CAST(date_trunc('week', max({_DAY})) AS DATE) AS w FROM web_events),
sz AS (SELECT cohort_week, count(*) AS cohort_users FROM c GROUP BY cohort_week),
g AS (SELECT cohort_week, cohort_users,
             unnest(generate_series(0, CAST(((SELECT w FROM lw) - cohort_week) / 7 AS BIGINT))) AS week_offset
      FROM sz),
act AS (SELECT c.cohort_week, CAST((e.week - c.cohort_week) / 7 AS BIGINT) AS week_offset,
               count(DISTINCT e.user_id) AS active_users
        FROM e JOIN c USING (user_id) GROUP BY 1, 2)
SELECT g.cohort_week, CAST(g.week_offset AS INT) AS week_offset, g.cohort_users,
       coalesce(act.active_users, 0) AS active_users,
       coalesce(act.active_users, 0)::DOUBLE / g.cohort_users AS retention
FROM g LEFT JOIN act USING (cohort_week, week_offset)
"""

HOST_HOURLY_HITS_SQL = _HITS + """
SELECT host, time_bucket(INTERVAL 1 HOUR, timezone('UTC', event_time)) AS hour, count(*) AS hits,
       count(DISTINCT user_id) AS visitors
FROM h GROUP BY 1, 2
"""

_HOST_MAPS = _HITS + f""",
d AS (SELECT host, day, count(*) AS hits FROM h GROUP BY host, day),
b AS (SELECT host, min(day) AS first FROM d GROUP BY host),
g AS (SELECT host, CAST(unnest(generate_series(first, (SELECT max({_DAY}) FROM web_events),
                                               INTERVAL 1 DAY)) AS DATE) AS date FROM b),
maps AS (
  SELECT g.host, g.date,
         map_from_entries(list(struct_pack(k := strftime(d.day, '%Y-%m-%d'), v := d.hits::BIGINT)
                               ORDER BY d.day)) AS host_activity_datelist
  FROM g JOIN d ON d.host = g.host AND d.day <= g.date GROUP BY g.host, g.date)"""

HOSTS_CUMULATED_BACKFILL_SQL = _HOST_MAPS + "\nSELECT * FROM maps\n"
HOSTS_CUMULATED_DAILY_ROLL_SQL = HOSTS_CUMULATED_BACKFILL_SQL
HOSTS_CUMULATED_STEP_SQL = _HOST_MAPS + f"""
SELECT * FROM maps WHERE date = (SELECT max({_DAY}) FROM web_events)
"""


PAGE_GOAL_CONVERSION_SQL = """
WITH h AS (SELECT user_id, split_part(url, '?', 1) AS page, event_time FROM web_events WHERE user_id IS NOT NULL),
v AS (SELECT DISTINCT page, user_id FROM h WHERE page <> '/signup'),
c AS (SELECT DISTINCT p.page, p.user_id
      FROM (SELECT page, user_id, min(event_time) AS first FROM h GROUP BY ALL) p
      JOIN h g ON g.user_id = p.user_id AND g.page = '/signup' AND g.event_time > p.first)
SELECT v.page, count(*) AS visitors, count(c.user_id) AS converted, count(c.user_id)::DOUBLE / count(*) AS conversion_rate
FROM v LEFT JOIN c ON c.page = v.page AND c.user_id = v.user_id GROUP BY v.page
"""
