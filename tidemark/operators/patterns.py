"""Analytical patterns: state changes, top-k with ties, rolling sums and streaks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import checkpointed

# Growth-accounting labels for (previous, current) activity.
STATE_NEW = "New"
STATE_RETIRED = "Retired"
STATE_RETURNED = "Returned from Retirement"
STATE_CONTINUED = "Continued Playing"
STATE_STAYED_RETIRED = "Stayed Retired"
STATE_UNKNOWN = "Unknown"


def state_label(is_first: Column, previous: Column, current: Column) -> Column:
    """Label a period by how activity changed from the previous period."""
    return (F.when(is_first, STATE_NEW)
             .when(previous & ~current, STATE_RETIRED)
             .when(~previous & current, STATE_RETURNED)
             .when(previous & current, STATE_CONTINUED)
             .when(~previous & ~current, STATE_STAYED_RETIRED)
             .otherwise(STATE_UNKNOWN))


def state_changes(df: DataFrame, keys: list[str], order: str, active: str,
                  out: str = "state") -> DataFrame:
    """Label each row by (previous row's activity, this row's activity) per key.

    The first row of a key is ``New`` whatever its activity.  Partitioned by
    the key, so it never runs as a single global window.
    """
    w = Window.partitionBy(*keys).orderBy(order)
    first = F.lag(F.lit(1)).over(w).isNull()
    return df.withColumn(out, state_label(first, F.lag(active).over(w), F.col(active)))


def top_with_ties(df: DataFrame, value: str) -> DataFrame:
    """Rows whose ``value`` equals the greatest value, ties all included.

    The maximum is a one-row aggregate (partial aggregation on every task),
    broadcast back to filter: no global sort and no single-task window.
    """
    best = df.agg(F.max(value).alias("_best"))
    return (df.join(F.broadcast(best), F.col(value) == F.col("_best"), "inner")
              .drop("_best"))


def top_with_ties_per_group(df: DataFrame, group: list[str], value: str) -> DataFrame:
    """Per group, the rows whose ``value`` equals the group's greatest value.

    The per-group maxima are computed with a partially aggregated groupBy and
    joined back on (group, value), so a group with very many rows is never
    sorted in one task.
    """
    best = (df.groupBy(*group).agg(F.max(value).alias("_best"))
              .select(*[F.col(g).alias(f"_g_{g}") for g in group], "_best"))
    cond = [F.col(g).eqNullSafe(F.col(f"_g_{g}")) for g in group] + [F.col(value) == F.col("_best")]
    out = df.join(best, cond, "inner")
    return out.select(*df.columns)


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order`` (a total order), numbered 1..k.

    Spark plans this with a partial window-group limit before the shuffle, so
    each task sends at most ``k`` rows per group: a hot group cannot pile its
    rows onto one reducer.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
              .filter(F.col(rank_col) <= k))


def ordered_positions(df: DataFrame, keys: list[str], order: list[str], value: str) -> DataFrame:
    """Add each row's 1-based position within its key and the key's running sum of ``value``.

    A window partitioned by the key would sort each key's rows in one task,
    which breaks down when a few keys hold most rows.  Instead the rows are
    range-partitioned on (keys, order), so a big key spans many tasks; each
    task numbers and sums its own slice of each key, and the slices are
    stitched together with per-(key, slice) offsets from a small aggregate
    whose size is bounded by the number of keys plus the number of slices.
    The sliced rows are checkpointed, since range boundaries are sampled anew
    whenever the slicing is planned again.
    """
    sliced = checkpointed(df.repartitionByRange(*keys, *order).withColumn("_slice", F.spark_partition_id()))
    local = Window.partitionBy(*keys, "_slice").orderBy(*order)
    running = local.rowsBetween(Window.unboundedPreceding, 0)
    rows = (sliced.withColumn("_pos", F.row_number().over(local))
                  .withColumn("_sum", F.sum(value).over(running)))
    totals = rows.groupBy(*keys, "_slice").agg(F.count(F.lit(1)).alias("_n"),
                                               F.sum(value).alias("_s"))
    before = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_slice",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_n_before"),
                            F.coalesce(F.sum("_s").over(before), F.lit(0)).alias("_s_before"))
    joined = rows.join(offsets, [*keys, "_slice"])
    return joined.select(*df.columns,
                         (F.col("_pos") + F.col("_n_before")).alias("position"),
                         (F.col("_sum") + F.col("_s_before")).alias("running_sum"))


def running_max_before(df: DataFrame, order: list[str], value: str, out: str) -> DataFrame:
    """Add ``out``: the greatest ``value`` over all rows strictly before each row in ``order``.

    ``order`` must be a total order.  A running maximum over a whole table
    is a single-task window if written directly; here the rows are
    range-partitioned on ``order`` into slices, each slice takes its own
    running maximum, and the maxima of all earlier slices come from a
    running maximum over one row per slice (bounded by the number of
    partitions, so broadcast).
    """
    sliced = checkpointed(df.repartitionByRange(*order).withColumn("_slice", F.spark_partition_id()))
    local = Window.partitionBy("_slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    rows = sliced.withColumn("_local", F.max(value).over(local))
    per_slice = rows.groupBy("_slice").agg(F.max(value).alias("_slice_max"))
    earlier = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    prior = per_slice.select("_slice", F.max("_slice_max").over(earlier).alias("_prior"))
    joined = rows.join(F.broadcast(prior), "_slice")
    return joined.select(*df.columns, F.greatest("_local", "_prior").alias(out))


def best_rolling_sum(df: DataFrame, keys: list[str], order: list[str], value: str, n: int,
                     out: str) -> DataFrame:
    """Per key, the greatest sum of ``value`` over any ``n`` consecutive rows.

    Opening windows shorter than ``n`` count.  With positions and running
    sums per key (see ``ordered_positions``), the window ending at position
    ``p`` sums to ``running(p) - running(p - n)``; the earlier running sum
    comes from an equi-join on (key, position), so no step sorts a whole
    key in one task.
    """
    pos = ordered_positions(df.select(*keys, *order, value), keys, order, value)
    earlier = pos.select(*keys, (F.col("position") + n).alias("position"),
                         F.col("running_sum").alias("_earlier"))
    windows = pos.join(earlier, [*keys, "position"], "left")
    total = F.col("running_sum") - F.coalesce(F.col("_earlier"), F.lit(0))
    return windows.groupBy(*keys).agg(F.max(total).cast("bigint").alias(out))


def longest_streak(df: DataFrame, keys: list[str], order: list[str], condition: Column,
                   out: str = "longest_streak", consecutive: bool = True) -> DataFrame:
    """Per key, the longest run of consecutive rows meeting ``condition``.

    Rows where ``condition`` is NULL are skipped: they neither extend nor end
    a run; a key whose rows are all skipped gets 0.  A row where it is false
    ends the current run.  ``consecutive=False`` counts all qualifying rows
    instead.

    Each run is numbered by the count of run-ending rows up to it, a running
    sum taken with ``ordered_positions`` so that no key is sorted in one
    task; run lengths are then a plain (partially aggregated) count per
    (key, run number).
    """
    if not consecutive:
        # Every qualifying row counted, as a running total that never resets would.
        return df.groupBy(*keys).agg(F.count(F.when(condition, 1)).cast("bigint").alias(out))
    decided = (df.withColumn("_ok", condition).filter(F.col("_ok").isNotNull())
                 .withColumn("_ends", F.when(F.col("_ok"), 0).otherwise(1)))
    runs = ordered_positions(decided.select(*keys, *order, "_ok", "_ends"), keys, order, "_ends")
    per_run = runs.groupBy(*keys, "running_sum").agg(F.count(F.when(F.col("_ok"), 1)).alias("_len"))
    best = per_run.groupBy(*keys).agg(F.max("_len").alias("_best"))
    everyone = df.select(*keys).distinct()
    return (everyone.join(best, keys, "left")
            .select(*keys, F.coalesce(F.col("_best"), F.lit(0)).cast("bigint").alias(out)))

