"""Resumable period-by-period rolls over a partitioned state table.

A roll applies a one-period step for each period in order; each step reads
only the partition the previous step wrote and replaces only its own
partition.  Reading the written partition back also cuts the lineage, so the
plan of step N never contains steps 1..N-1.

Every state row carries the mark of what it was computed from: a digest of
the inputs of all periods up to its own (``period_marks``).  Rows and mark
appear together when the period's write commits, so a restart resumes at the
first period that is missing or whose inputs, or those of any period before
it, have changed since.  A period whose step produced no rows is recorded in
a small table instead.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from tidemark.sources.catalog import read_parquet_or_none, write_snapshot

MARK = T.StructType([T.StructField("_inputs", T.StringType())])


def _key(period) -> str:
    return period.isoformat() if isinstance(period, (dt.date, dt.datetime)) else str(period)


def period_marks(inputs: DataFrame, period_col: str, periods: Sequence) -> dict[str, str]:
    """For each period, a digest of the input rows of all periods up to it.

    One aggregation over ``inputs``; the driver gets a count and a checksum
    for each period.
    """
    checksum = F.sum(F.xxhash64(*inputs.columns).cast("decimal(38,0)"))
    own = {_key(r[0]): (r[1], r[2]) for r in
           inputs.groupBy(period_col).agg(F.count(F.lit(1)), checksum).collect()}
    marks, mark = {}, ""
    for period in map(_key, periods):
        mark = hashlib.sha256(f"{mark} {period} {own.get(period)}".encode()).hexdigest()
        marks[period] = mark
    return marks


def completed_marks(spark: SparkSession, progress_path: str, table_path: str) -> set[str]:
    """Marks of the periods done: those of committed state rows and of recorded empty periods."""
    written = (read_parquet_or_none(spark, path, MARK) for path in (progress_path, table_path))
    # One mark per period: bounded by the roll's length.
    return {r[0] for table in written if table is not None
            for r in table.select(*MARK.names).distinct().collect()}


def read_partition(spark: SparkSession, table_path: str, period_col: str, period,
                   schema: T.StructType) -> DataFrame:
    """Read exactly one period's partition (no listing of the other partitions).

    A period whose step produced no rows has no partition folder; it reads
    as an empty frame with the table's schema.
    """
    try:
        return (spark.read.schema(schema).option("basePath", table_path)
                .parquet(f"{table_path}/{period_col}={_key(period)}"))
    except AnalysisException:
        return spark.createDataFrame([], schema)


def run_roll(spark: SparkSession, periods: Sequence, step: Callable[[object, DataFrame | None], DataFrame],
             *, table_path: str, progress_path: str, period_col: str, schema: T.StructType,
             marks: Mapping[str, str] | None = None) -> list:
    """Apply ``step(period, previous_state)`` for each period, writing each before the next.

    ``schema`` is the state table's schema, partition column included.
    ``marks`` comes from ``period_marks``; without it a period once done is
    never computed again.  Returns the periods computed in this run (empty
    when all were done).
    """
    marks = marks or {_key(p): _key(p) for p in periods}
    marked = T.StructType(schema.fields + MARK.fields)

    def state_of(period) -> DataFrame:
        rows = read_partition(spark, table_path, period_col, period, marked)
        return rows.where(F.col("_inputs") == marks[_key(period)]).select(*schema.names)

    done = completed_marks(spark, progress_path, table_path)
    start = next((i for i, p in enumerate(periods) if marks[_key(p)] not in done), len(periods))
    for i in range(start, len(periods)):
        period = periods[i]
        mark = marks[_key(period)]
        state = step(period, state_of(periods[i - 1]) if i > 0 else None)
        write_snapshot(state.select(*schema.names, F.lit(mark).alias("_inputs")), table_path, period_col)
        if state_of(period).isEmpty():
            spark.createDataFrame([(mark,)], MARK).coalesce(1).write.mode("append").parquet(progress_path)
    return list(periods[start:])


def read_state(spark: SparkSession, table_path: str, schema: T.StructType,
               marks: Iterable[str] | None = None) -> DataFrame:
    """The rows of a state table; with ``marks``, only those computed from the inputs they stand for."""
    if marks is None:
        return spark.read.schema(schema).parquet(table_path)
    rows = spark.read.schema(T.StructType(schema.fields + MARK.fields)).parquet(table_path)
    return rows.where(F.col("_inputs").isin(*marks)).select(*schema.names)


def period_range(first, last, step=1) -> list:
    """Inclusive list of integer periods or dates from ``first`` to ``last``."""
    if isinstance(first, dt.date):
        return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    return list(range(first, last + 1, step))


def scalar(df: DataFrame, expr) -> object:
    """One aggregate value of a DataFrame, e.g. the first or last period of a roll."""
    return df.agg(expr.alias("_v")).first()["_v"]
