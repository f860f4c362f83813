"""Type-2 slowly changing dimensions: versions of tracked attributes over periods."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _same(left: list[Column], right: list[Column]) -> Column:
    """All pairs equal, NULL equal to NULL."""
    return reduce(lambda a, b: a & b, [a.eqNullSafe(b) for a, b in zip(left, right)])


def scd2_backfill(snapshots: DataFrame, keys: list[str], tracked: list[str], period: str, *,
                  as_of=None, start: str = "start_year", end: str = "end_year",
                  stamp: str = "current_year") -> DataFrame:
    """Collapse runs of equal tracked values into versions.

    Per key, consecutive snapshot rows whose tracked values are equal (NULL
    equal to NULL) form one version ``[start, end]``; a return to an earlier
    value after a change opens a new version.  Every version is stamped with
    ``as_of`` (default: the latest period in the input).

    One shuffle on ``keys``: the change flag and run number are window
    functions over the key's periods, and the following aggregation reuses
    that partitioning.
    """
    snaps = snapshots if as_of is None else snapshots.filter(F.col(period) <= F.lit(as_of))
    w = Window.partitionBy(*keys).orderBy(period)
    prev_same = _same([F.col(t) for t in tracked], [F.lag(t).over(w) for t in tracked])
    first = F.lag(F.lit(1)).over(w).isNull()
    changed = (first | ~prev_same).cast("int")
    runs = (snaps.select(*keys, *tracked, period)
            .withColumn("_changed", changed)
            .withColumn("_run", F.sum("_changed").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    versions = runs.groupBy(*keys, "_run", *tracked).agg(F.min(period).alias(start),
                                                        F.max(period).alias(end))
    if as_of is None:
        # One-row bound, so the broadcast is proven small.
        bound = snaps.agg(F.max(period).alias("_as_of"))
        versions = versions.crossJoin(F.broadcast(bound)).withColumn(stamp, F.col("_as_of"))
    else:
        versions = versions.withColumn(stamp, F.lit(as_of))
    return versions.select(*keys, *tracked, start, end, F.col(stamp).cast("int").alias(stamp))


def scd2_step(history: DataFrame, snapshot: DataFrame, keys: list[str], tracked: list[str],
              period_value: int, *, start: str = "start_year", end: str = "end_year",
              stamp: str = "current_year") -> DataFrame:
    """Advance a type-2 history by one period.

    Each key's open version is its latest.  Closed versions pass through.
    When the period's values equal the open version's, the open version is
    extended to this period; when they differ, it stays as it was and a new
    one-period version opens.  Keys new in the snapshot get one version; keys
    absent from it keep their open version unextended.  All rows are
    stamped with the period.

    The latest-version flag is a window over ``keys`` and the join with the
    snapshot is on the same keys, so the history is shuffled once.
    """
    y = F.lit(period_value)
    latest = F.max(start).over(Window.partitionBy(*keys))
    hist = history.select(*keys, *tracked, start, end).withColumn("_latest", latest)
    closed = hist.filter(F.col(start) != F.col("_latest")).drop("_latest")
    open_ = hist.filter(F.col(start) == F.col("_latest")).drop("_latest")

    o = open_.select(*keys, *[F.col(t).alias(f"_o_{t}") for t in tracked],
                     F.col(start).alias("_o_start"), F.col(end).alias("_o_end"))
    s = snapshot.select(*keys, *[F.col(t).alias(f"_s_{t}") for t in tracked],
                        F.lit(True).alias("_in_snap"))
    j = o.join(s, keys, "full")
    in_open = F.col("_o_start").isNotNull()
    in_snap = F.col("_in_snap").isNotNull()
    same = _same([F.col(f"_o_{t}") for t in tracked], [F.col(f"_s_{t}") for t in tracked])

    def version(prefix: str, s_col: Column, e_col: Column) -> Column:
        fields = [F.col(k).alias(k) for k in keys]
        fields += [F.col(f"{prefix}{t}").alias(t) for t in tracked]
        return F.struct(*fields, s_col.cast("int").alias(start), e_col.cast("int").alias(end))

    kept = F.when(in_open, version("_o_", F.col("_o_start"),
                                   F.when(in_snap & same, y).otherwise(F.col("_o_end"))))
    opened = F.when(in_snap & (~in_open | ~same), version("_s_", y, y))
    advanced = j.select(F.inline(F.array_compact(F.array(kept, opened))))
    return (closed.unionByName(advanced)
            .withColumn(stamp, y.cast("int"))
            .select(*keys, *tracked, start, end, stamp))
