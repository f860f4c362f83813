"""Device activity jobs: per (user, device, browser) date lists and 32-day bit masks.

Hits join ``devices`` on device_id (a device listed twice counts once; hits
with a NULL or unknown device drop out).  The entity is the tuple
(user_id, device_id, browser_type) with NULL matching NULL.  Before the join
the hits are reduced to distinct (user, device, day) triples, so repeated
deliveries never reach the shuffle of the join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.bits import active_within, mask_bits, shift_left
from tidemark.functions.columns import utc_day
from tidemark.operators.datelist import DATES, datelist_backfill, datelist_step
from tidemark.operators.roll import period_marks, period_range, read_partition, read_state, run_roll
from tidemark.operators.validation import check_constraints, require
from tidemark.plans.common import load, materialize
from tidemark.plans.web import _day_bounds, events_between, last_event_day
from tidemark.session import work_path
from tidemark.sources.catalog import write_snapshot

KEYS = ["user_id", "device_id", "browser_type"]
STATE_SCHEMA = T.StructType([T.StructField("user_id", T.LongType()),
                             T.StructField("device_id", T.LongType()),
                             T.StructField("browser_type", T.StringType()),
                             T.StructField("device_activity_datelist", DATES),
                             T.StructField("date", T.DateType())])
OUTPUT = ["user_id", "device_id", "browser_type", "date", "device_activity_datelist"]


def device_days(spark: SparkSession, data_dir: str, first: dt.date | None = None,
                last: dt.date | None = None) -> DataFrame:
    """Distinct (user_id, device_id, browser_type, day) activity of known devices."""
    hits = (events_between(spark, data_dir, first, last).filter(F.col("device_id").isNotNull())
            .select("user_id", "device_id", utc_day("event_time").alias("day")).distinct())
    devices = load(spark, data_dir, "devices").select("device_id", "browser_type") \
        .dropDuplicates(["device_id"])
    return hits.join(devices, "device_id", "inner").select(*KEYS, "day")


def user_devices_cumulated_backfill(spark: SparkSession, data_dir: str,
                                    end: dt.date | None = None) -> DataFrame:
    """Every key's cumulative date list for every day up to ``end``, checked and then written by date."""
    if end is None:
        end = last_event_day(spark, data_dir)
    rows = datelist_backfill(device_days(spark, data_dir, last=end), KEYS, F.lit(end))
    require(check_constraints(rows.select(*KEYS, "date"), keys=[*KEYS, "date"]), "user_devices_cumulated")
    return materialize(spark, rows.select(*OUTPUT), data_dir, "user_devices_cumulated", partition_by=["date"])


def user_devices_cumulated_step(spark: SparkSession, data_dir: str,
                                day: dt.date | None = None) -> DataFrame:
    """Day ``day``'s lists from yesterday's partition and the day's activity."""
    if day is None:
        day = last_event_day(spark, data_dir)
    yesterday = day - dt.timedelta(days=1)
    state = work_path(spark, data_dir, "user_devices_state")
    prev = datelist_backfill(device_days(spark, data_dir, last=yesterday), KEYS,
                             F.lit(yesterday), start=F.lit(yesterday))
    write_snapshot(prev.select(*STATE_SCHEMA.names), state, "date")
    prev = read_partition(spark, state, "date", yesterday, STATE_SCHEMA)
    step = datelist_step(prev, device_days(spark, data_dir, day, day), KEYS, day)
    write_snapshot(step.select(*STATE_SCHEMA.names), state, "date")
    return read_partition(spark, state, "date", day, STATE_SCHEMA).select(*OUTPUT)


def user_devices_daily_roll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the daily date-list step for every event day, resumably.

    Activity is reduced once, into a table with a partition for each day; a
    step reads its own.  Days whose activity changed since the last run are
    rolled again, with all days after them.
    """
    activity = materialize(spark, device_days(spark, data_dir), data_dir, "device_days",
                           partition_by=["day"])
    days = period_range(*_day_bounds(spark, data_dir))
    marks = period_marks(activity, "day", days)
    empty = spark.createDataFrame([], STATE_SCHEMA)

    def step(day, prev):
        return datelist_step(prev if prev is not None else empty,
                             activity.where(F.col("day") == F.lit(day)), KEYS, day)

    table = work_path(spark, data_dir, "user_devices_rolled")
    run_roll(spark, days, step, table_path=table, progress_path=table + "_progress",
             period_col="date", schema=STATE_SCHEMA, marks=marks)
    return read_state(spark, table, STATE_SCHEMA, marks.values()).select(*OUTPUT)


def device_masks(spark: SparkSession, data_dir: str, day: dt.date, width: int = 32) -> DataFrame:
    """Per device active up to ``day``: its last ``width`` days as a bit mask.

    Equal to OR-ing the masks of the device's date lists as of ``day``, but
    computed in one aggregation over the activity rows: each active day
    within range contributes its bit, older days contribute 0 (so devices
    idle for the whole range still appear, with mask 0).
    """
    d = F.lit(day)
    active = device_days(spark, data_dir, last=day)
    age = F.datediff(d, F.col("day"))
    bit = F.when(age < width, shift_left(F.lit(width - 1) - age)) \
        .otherwise(F.lit(0).cast("bigint"))
    return active.groupBy("device_id").agg(F.bit_or(bit).alias("datelist_int"))


def device_datelist_int(spark: SparkSession, data_dir: str, day: dt.date | None = None) -> DataFrame:
    """Each device's last 32 days of activity as an integer and a 32-character bit string."""
    if day is None:
        day = last_event_day(spark, data_dir)
    masks = device_masks(spark, data_dir, day)
    return masks.select("device_id", "datelist_int",
                        mask_bits(F.col("datelist_int")).alias("datelist_bits"))


def device_activity_windows(spark: SparkSession, data_dir: str, day: dt.date | None = None) -> DataFrame:
    """Daily, weekly (7-day) and monthly (28-day) active devices as of ``day``, from the masks."""
    if day is None:
        day = last_event_day(spark, data_dir)
    m = F.col("datelist_int")

    def count_active(days: int):
        return F.count(F.when(active_within(m, days), 1)).cast("bigint")

    return device_masks(spark, data_dir, day).agg(
        F.lit(day).alias("as_of"), count_active(1).alias("daily_active"),
        count_active(7).alias("weekly_active"), count_active(28).alias("monthly_active"))


def device_browser_daily_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct active devices and signed-in users per day and browser."""
    rows = device_days(spark, data_dir)
    return rows.groupBy("day", "browser_type").agg(
        F.countDistinct("device_id").alias("active_devices"),
        F.countDistinct("user_id").alias("active_users"))


# Reference SQL (DuckDB, over views named after the raw tables) -----------------------------

_DAY = "CAST(e.event_time AT TIME ZONE 'UTC' AS DATE)"
_ACTIVE = f"""
WITH dv AS (SELECT DISTINCT ON (device_id) device_id, browser_type FROM devices),
a AS (SELECT DISTINCT e.user_id, e.device_id, dv.browser_type, {_DAY} AS day
      FROM web_events e JOIN dv USING (device_id)),
last AS (SELECT max(CAST(event_time AT TIME ZONE 'UTC' AS DATE)) AS d FROM web_events)"""

DEVICE_BROWSER_DAILY_ACTIVE_SQL = f"""
WITH dv AS (SELECT DISTINCT ON (device_id) device_id, browser_type FROM devices)
SELECT {_DAY} AS day, dv.browser_type, count(DISTINCT e.device_id) AS active_devices,
       count(DISTINCT e.user_id) AS active_users
FROM web_events e JOIN dv USING (device_id) GROUP BY 1, 2
"""

_DATELISTS = _ACTIVE + """,
k AS (SELECT user_id, device_id, browser_type, min(day) AS first FROM a GROUP BY ALL),
grid AS (SELECT user_id, device_id, browser_type,
                CAST(unnest(generate_series(first, (SELECT d FROM last), INTERVAL 1 DAY)) AS DATE) AS date
         FROM k),
lists AS (
  SELECT grid.user_id, grid.device_id, grid.browser_type, grid.date,
         list(a.day ORDER BY a.day) AS device_activity_datelist
  FROM grid JOIN a ON a.user_id IS NOT DISTINCT FROM grid.user_id AND a.device_id = grid.device_id
                  AND a.browser_type IS NOT DISTINCT FROM grid.browser_type AND a.day <= grid.date
  GROUP BY grid.user_id, grid.device_id, grid.browser_type, grid.date)"""

USER_DEVICES_CUMULATED_BACKFILL_SQL = _DATELISTS + "\nSELECT * FROM lists\n"
USER_DEVICES_DAILY_ROLL_SQL = USER_DEVICES_CUMULATED_BACKFILL_SQL
USER_DEVICES_CUMULATED_STEP_SQL = _DATELISTS + "\nSELECT * FROM lists WHERE date = (SELECT d FROM last)\n"

_MASKS = _ACTIVE + """,
m AS (SELECT device_id,
             bit_or(CASE WHEN (SELECT d FROM last) - day < 32
                         THEN CAST(1 AS BIGINT) << CAST(31 - ((SELECT d FROM last) - day) AS INT)
                         ELSE CAST(0 AS BIGINT) END) AS datelist_int
      FROM a WHERE day <= (SELECT d FROM last) GROUP BY device_id)"""

DEVICE_DATELIST_INT_SQL = _MASKS + """
SELECT device_id, datelist_int,
       lpad(CASE WHEN datelist_int = 0 THEN '0' ELSE bin(datelist_int) END, 32, '0') AS datelist_bits
FROM m
"""

DEVICE_ACTIVITY_WINDOWS_SQL = _MASKS + """
SELECT (SELECT d FROM last) AS as_of,
       count(*) FILTER (WHERE datelist_int & 2147483648 <> 0) AS daily_active,
       count(*) FILTER (WHERE datelist_int & 4261412864 <> 0) AS weekly_active,
       count(*) FILTER (WHERE datelist_int & 4294967280 <> 0) AS monthly_active
FROM m
"""
