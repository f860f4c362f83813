"""Deduplication: one row per key, NULL keys matching each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def deduplicate(df: DataFrame, keys: list[str] | None = None,
                order_by: list[Column] | None = None) -> DataFrame:
    """Keep one row per ``keys`` (all columns when None).

    Without ``order_by`` any copy is kept (right when repeated rows are
    identical); the shuffle is an aggregation on the keys, partially applied
    before it.  With ``order_by`` the first row in that order is kept, which
    Spark plans as a window with a group limit of one.
    """
    if order_by is None:
        return df.dropDuplicates(keys) if keys else df.dropDuplicates()
    w = Window.partitionBy(*(keys or df.columns)).orderBy(*order_by)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")
