"""Column profiles: what a loaded table holds, column by column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _text(value: Column, kind: str) -> Column:
    return F.date_format(value, "yyyy-MM-dd HH:mm:ss.SSSSSS") if kind == "timestamp" else value.cast("string")


def column_profile(df: DataFrame) -> DataFrame:
    """Rows (column_name, rows, nulls, distinct_values, least, greatest), one for each column of plain values.

    One pass finds counts and extremes.  A second turns each row into one row per column and
    removes repeated values before the shuffle, so all columns are counted at once.
    Times are written in the session's time zone; extremes are NULL where a column has no values.
    """
    kinds = dict(df.dtypes)
    each = lambda make: F.explode(F.array(*(make(k, name) for k, name in enumerate(df.columns))))
    totals = df.agg(F.count(F.lit(1)).alias("rows"), *(
        make(f"`{name}`").alias(f"{label}{k}") for k, name in enumerate(df.columns)
        for label, make in (("n", F.count), ("least", F.min), ("greatest", F.max))))
    ranges = totals.select("rows", each(lambda k, name: F.struct(
        F.lit(name).alias("column_name"), (F.col("rows") - F.col(f"n{k}")).alias("nulls"),
        _text(F.col(f"least{k}"), kinds[name]).alias("least"), _text(F.col(f"greatest{k}"), kinds[name]).alias("greatest"))).alias("c"))
    values = df.select(each(lambda k, name: F.struct(
        F.lit(name).alias("column_name"), _text(F.col(f"`{name}`"), kinds[name]).alias("value"))).alias("v")).select("v.*").distinct()
    distinct = values.groupBy("column_name").agg(F.count("value").alias("distinct_values"))
    return ranges.select("rows", "c.*").join(distinct, "column_name", "left").select(
        "column_name", "rows", "nulls", F.coalesce("distinct_values", F.lit(0)).alias("distinct_values"), "least", "greatest")
