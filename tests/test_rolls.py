"""Resumable rolls: a stop mid-way resumes at the first missing period with the same result."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.roll import completed_marks, read_state, run_roll

SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("total", T.LongType()),
                       T.StructField("period", T.IntegerType())])


def test_roll_resumes_after_a_stop(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    calls = []
    fail_at = {3}

    def step(p, prev):
        calls.append(p)
        if p in fail_at:
            fail_at.clear()
            raise RuntimeError("stopped")
        start = prev.select("k", "total") if prev is not None else spark.createDataFrame([("a", 0)], "k string, total bigint")
        return start.select("k", (F.col("total") + p).alias("total"), F.lit(p).cast("int").alias("period"))

    kw = dict(table_path=f"{base}/t", progress_path=f"{base}/p", period_col="period", schema=SCHEMA)
    with pytest.raises(RuntimeError):
        run_roll(spark, [1, 2, 3, 4], step, **kw)
    assert completed_marks(spark, f"{base}/p", f"{base}/t") == {"1", "2"}
    ran = run_roll(spark, [1, 2, 3, 4], step, **kw)
    assert ran == [3, 4] and calls == [1, 2, 3, 3, 4]
    got = sorted((r.period, r.total) for r in read_state(spark, f"{base}/t", SCHEMA).collect())
    assert got == [(1, 1), (2, 3), (3, 6), (4, 10)]
    # A further run finds everything done and changes nothing.
    assert run_roll(spark, [1, 2, 3, 4], step, **kw) == []


def test_roll_survives_an_empty_period(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def step(p, prev):
        rows = [] if p == 2 else [("a", p)]
        carried = prev.count() if prev is not None else 0
        return spark.createDataFrame([(k, v + carried, p) for k, v in rows], SCHEMA)

    kw = dict(table_path=f"{base}/t", progress_path=f"{base}/p", period_col="period", schema=SCHEMA)
    assert run_roll(spark, [1, 2, 3], step, **kw) == [1, 2, 3]
    got = sorted((r.period, r.total) for r in read_state(spark, f"{base}/t", SCHEMA).collect())
    assert got == [(1, 1), (3, 3)]
    # The empty period is recorded, so a rerun finds nothing left to do.
    assert run_roll(spark, [1, 2, 3], step, **kw) == []
