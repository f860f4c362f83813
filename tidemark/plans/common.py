"""Plumbing shared by the jobs: loading inputs and materializing outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import work_path
from tidemark.sources.catalog import rebalanced
from tidemark.sources.tables import read_source


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Raw table ``name`` under ``data_dir``, with its declared schema."""
    return read_source(spark, data_dir, name)


def materialize(spark: SparkSession, df: DataFrame, data_dir: str, name: str, *,
                partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as table ``name`` in the work folder and return it read back.

    The returned frame scans the written files, so whatever runs on it next
    does not recompute (or re-plan) the job that produced it.
    """
    path = work_path(spark, data_dir, name)
    if partition_by:
        writer = (rebalanced(df, partition_by).write.mode("overwrite")
                  .option("partitionOverwriteMode", "static").partitionBy(*partition_by))
    else:
        writer = df.write.mode("overwrite")
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def quarantine(spark: SparkSession, df: DataFrame, data_dir: str, name: str) -> DataFrame:
    """Write violation or reject rows to the quarantine table ``name``; return them."""
    return materialize(spark, df, data_dir, f"quarantine/{name}")
