"""Cumulative dimensions: each period's row carries the entity's whole history.

Two ways to build the same table:

* ``backfill`` builds every period at once.  Items are aggregated once per
  entity into a sorted array (a single shuffle on the entity key, with
  partial aggregation), then each entity row fans out to one row per period
  with ``explode(sequence(first, end))`` and keeps the items up to that
  period with ``filter``.  No self-join, no cross join with a period series.
* ``step`` rolls one period forward: the previous snapshot full-joined with
  the period's new items.

An entity's item array must fit in one row; that is inherent to the model.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def end_bound(df: DataFrame, col: str, alias: str = "_end") -> DataFrame:
    """A one-row frame with the greatest value of ``col`` (safe to broadcast)."""
    return df.agg(F.max(col).alias(alias))


def expand_periods(df: DataFrame, first: str, end: Column, out: str) -> DataFrame:
    """One row per input row and period from ``first`` to ``end`` (none if end < first)."""
    periods = F.when(F.col(first) <= end, F.sequence(F.col(first), end)).otherwise(F.array())
    return df.withColumn(out, F.explode(periods))


def items_up_to(items: Column, period: Column, field: str) -> Column:
    """The items of a sorted array whose ``field`` is at most ``period``."""
    return F.filter(items, lambda it: it[field] <= period)


def append_items(previous: Column, new: Column, element_type) -> Column:
    """Previous array followed by new items; either side may be missing."""
    empty = F.array().cast(element_type)
    return F.concat(F.coalesce(previous, empty), F.coalesce(new, empty))
