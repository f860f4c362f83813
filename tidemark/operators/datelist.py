"""Cumulative date lists: for each entity and day, every day it was active so far.

Keys may contain NULLs; a NULL key part matches another NULL, as the
entities are identified by the whole tuple.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DATES = T.ArrayType(T.DateType())


def datelist_backfill(active: DataFrame, keys: list[str], end: Column, *,
                      start: Column | None = None, day: str = "day",
                      list_col: str = "device_activity_datelist", date_col: str = "date") -> DataFrame:
    """One row per key and date from the key's first active day to ``end``.

    ``active`` holds (keys..., day) activity rows, repeats allowed.  The
    distinct days of a key are collected once (partially, before the
    shuffle) into a sorted array; each key row then fans out over its dates
    and keeps the days up to each date.  ``start`` emits only dates from
    ``start`` on, with the same content.
    """
    per_key = active.groupBy(*keys).agg(F.array_sort(F.collect_set(day)).alias("_days"))
    first = F.element_at("_days", 1)
    lo = first if start is None else F.greatest(first, start)
    dates = F.when(lo <= end, F.sequence(lo, end)).otherwise(F.array().cast(DATES))
    rows = per_key.withColumn(date_col, F.explode(dates))
    d = F.col(date_col)
    return rows.select(*keys, d, F.filter("_days", lambda x: x <= d).alias(list_col))


def null_safe_full_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Full outer join on ``keys`` where NULL matches NULL; key columns coalesced."""
    lk = left.select(*[F.col(k).alias(f"_l_{k}") for k in keys],
                     *[c for c in left.columns if c not in keys], F.lit(True).alias("_l_present"))
    rk = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                      *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b,
                  [F.col(f"_l_{k}").eqNullSafe(F.col(f"_r_{k}")) for k in keys])
    j = lk.join(rk, cond, "full")
    in_left = F.col("_l_present").isNotNull()
    coalesced = [F.when(in_left, F.col(f"_l_{k}")).otherwise(F.col(f"_r_{k}")).alias(k)
                 for k in keys]
    rest = [c for c in j.columns if not c.startswith("_l_") and not c.startswith("_r_")]
    return j.select(*coalesced, *rest)


def datelist_step(previous: DataFrame, active_today: DataFrame, keys: list[str], day,
                  *, list_col: str = "device_activity_datelist",
                  date_col: str = "date") -> DataFrame:
    """Advance date lists by one day.

    ``previous`` holds yesterday's (keys..., list); ``active_today`` the keys
    active on ``day`` (repeats allowed).  Keys active today get the day
    appended; idle keys carry their list forward; new keys start a list.
    """
    d = F.lit(day).cast("date")
    prev = previous.select(*keys, F.col(list_col).alias("_prev"))
    today = active_today.select(*keys).distinct().withColumn("_today", F.lit(True))
    j = null_safe_full_join(prev, today, keys)
    empty = F.array().cast(DATES)
    appended = F.concat(F.coalesce("_prev", empty),
                        F.when(F.col("_today").isNotNull(), F.array(d)).otherwise(empty))
    return j.select(*keys, d.alias(date_col), appended.alias(list_col))
