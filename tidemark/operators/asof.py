"""As-of lookup: the value that was known for a key at the time of each row."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import epoch_hour


def known_as_of(rows: DataFrame, known: DataFrame, key: str, time: str, value: str) -> DataFrame:
    """``rows`` with ``before``, the key's latest ``value`` in ``known`` at or before the row's time, and ``first``, its earliest.

    Both are NULL where ``known`` has nothing to give; of several values at one time the smallest counts.
    Rows and known values are merged in time order within each hour of a key, and one row for each hour
    carries what was known before it, so a key that holds much of the table is not sorted in one task.
    """
    columns = [c for c in rows.columns if c not in (key, time)]
    marks = known.groupBy(key, time).agg(F.min(value).alias("_value"))
    merged = rows.select(key, time, F.struct(*columns).alias("_row")).unionByName(marks, allowMissingColumns=True) \
        .withColumn("_hour", epoch_hour(time))
    in_order = Window.partitionBy(key, "_hour").orderBy(time, F.col("_row").isNotNull()) \
        .rowsBetween(Window.unboundedPreceding, 0)
    within = merged.withColumn("_within", F.last("_value", ignorenulls=True).over(in_order)).where(F.col("_row").isNotNull())

    given = F.when(F.col("_value").isNotNull(), F.col(time))
    hours = merged.groupBy(key, "_hour").agg(F.max_by("_value", given).alias("_last"), F.min_by("_value", given).alias("_first"))
    by_hour = Window.partitionBy(key).orderBy("_hour")
    earlier, whole = (by_hour.rowsBetween(Window.unboundedPreceding, end) for end in (-1, Window.unboundedFollowing))
    carried = hours.select(key, "_hour", F.last("_last", ignorenulls=True).over(earlier).alias("_carried"),
                           F.first("_first", ignorenulls=True).over(whole).alias("first"))
    return within.join(carried, [key, "_hour"]).select(
        key, time, "_row.*", F.coalesce("_within", "_carried").alias("before"), "first")
