"""Monthly reduced facts: one row per entity and month, one array slot per day.

Slot ``i`` holds day ``i`` of the month, so a month of daily metrics is a
single row per entity; totals, peaks and averages are array expressions on
that row instead of scans over daily rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.columns import month_start

LONGS = T.ArrayType(T.LongType())


def monthly_arrays(daily: DataFrame, keys: list[str], metrics: dict[str, str], slots: Column,
                   *, day: str = "day", month_col: str = "month") -> DataFrame:
    """Pack daily metrics into per-month arrays with ``slots`` slots (0 for idle days).

    ``daily`` has one row per (keys..., day); ``metrics`` maps each array
    column to its source column.  ``slots`` may refer to ``month_col``.
    """
    entries = F.struct(F.dayofmonth(day).alias("dom"),
                       F.struct(*[F.col(src).cast("bigint").alias(out)
                                  for out, src in metrics.items()]).alias("v"))
    per_month = (daily.withColumn(month_col, month_start(day))
                 .groupBy(*keys, month_col)
                 .agg(F.map_from_entries(F.collect_list(entries)).alias("_by_day")))
    def slot_values(out: str) -> Column:
        return F.transform(F.sequence(F.lit(1), slots),
                           lambda i: F.coalesce(F.element_at("_by_day", i)[out],
                                                F.lit(0).cast("bigint"))).alias(out)

    arrays = [slot_values(out) for out in metrics]
    return per_month.select(*keys, month_col, *arrays)


def fit(arr: Column, n: Column) -> Column:
    """The first ``n`` slots of an array, padded with zeros when it is shorter."""
    head = F.slice(F.coalesce(arr, F.array().cast(LONGS)), 1, n)
    pad = F.array_repeat(F.lit(0).cast("bigint"), n - F.size(head))
    return F.concat(head, pad)


def reduced_step(previous: DataFrame | None, today: DataFrame, keys: list[str], metrics: list[str],
                 day, *, month_col: str = "month") -> DataFrame:
    """Set day ``day``'s slot of each key's monthly arrays.

    Slots before the day come from ``previous`` (padded with zeros for keys
    first seen this month); the day's slot is the day's value, 0 when idle.
    A rerun replaces the slot instead of appending another.
    """
    d = F.lit(day).cast("date")
    n_before = F.dayofmonth(d) - 1
    new = today.select(*keys, *[F.col(m).cast("bigint").alias(f"_t_{m}") for m in metrics])
    if previous is None:
        j = new
        prev_cols = {m: F.lit(None).cast(LONGS) for m in metrics}
    else:
        prev = previous.select(*keys, *[F.col(m).alias(f"_p_{m}") for m in metrics])
        j = prev.join(new, keys, "full")
        prev_cols = {m: F.col(f"_p_{m}") for m in metrics}
    out = [F.concat(fit(prev_cols[m], n_before),
                    F.array(F.coalesce(F.col(f"_t_{m}"), F.lit(0).cast("bigint")))).alias(m)
           for m in metrics]
    return j.select(*keys, month_start(d).alias(month_col), *out)
