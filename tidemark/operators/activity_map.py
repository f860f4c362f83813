"""Cumulative day-to-count maps: for each entity and day, its counts on all active days so far."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

COUNTS = T.MapType(T.StringType(), T.LongType())
DAY_FORMAT = "yyyy-MM-dd"


def map_backfill(daily: DataFrame, keys: list[str], end: Column, *, start: Column | None = None,
                 day: str = "day", value: str = "hits",
                 map_col: str = "host_activity_datelist", date_col: str = "date") -> DataFrame:
    """One row per key and date from its first active day to ``end``.

    ``daily`` holds one row per (keys..., day) with the day's ``value``.  The
    map holds every active day up to the row's date, as ``yyyy-MM-dd``.
    ``start`` emits only dates from ``start`` on, with the same content.
    """
    per_key = daily.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct(F.col(day).alias("d"), F.col(value).alias("n"))))
         .alias("_days"))
    first = F.element_at("_days", 1)["d"]
    lo = first if start is None else F.greatest(first, start)
    dates = F.when(lo <= end, F.sequence(lo, end)).otherwise(F.array().cast(T.ArrayType(T.DateType())))
    rows = per_key.withColumn(date_col, F.explode(dates))
    d = F.col(date_col)
    upto = F.filter("_days", lambda e: e["d"] <= d)
    entries = F.transform(upto, lambda e: F.struct(F.date_format(e["d"], DAY_FORMAT).alias("k"),
                                                   e["n"].cast("bigint").alias("v")))
    return rows.select(*keys, d, F.map_from_entries(entries).cast(COUNTS).alias(map_col))


def map_step(previous: DataFrame, today: DataFrame, keys: list[str], day, *, value: str = "hits",
             map_col: str = "host_activity_datelist", date_col: str = "date") -> DataFrame:
    """Advance day-to-count maps by one day.

    The result is yesterday's map with an entry for ``day`` when the key is
    active that day; an entry already present for ``day`` is replaced, so a
    rerun gives the same map.  Idle keys keep their map.
    """
    d = F.lit(day).cast("date")
    key_text = F.date_format(d, DAY_FORMAT)
    prev = previous.select(*keys, F.col(map_col).alias("_prev"))
    new = today.select(*keys, F.col(value).cast("bigint").alias("_n"))
    j = prev.join(new, keys, "full")
    empty = F.create_map().cast(COUNTS)
    kept = F.map_filter(F.coalesce("_prev", empty), lambda k, v: k != key_text)
    added = F.when(F.col("_n").isNotNull(), F.create_map(key_text, F.col("_n"))).otherwise(empty)
    return j.select(*keys, d.alias(date_col), F.map_concat(kept, added).cast(COUNTS).alias(map_col))
