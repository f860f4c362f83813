"""Session helpers: building a session and locating the shared work folder.

Jobs that write intermediate state (yearly or daily rolls, quarantine tables,
stream checkpoints) write under one shared folder.  On a cluster that folder
is the one the cluster names in ``spark.checkpoint.dir``; it must be on
storage every executor can reach.  Only when the setting is absent, as in a
bare local session, do we fall back to a folder under the SQL warehouse.
"""

from __future__ import annotations

import hashlib
import os
import re

from pyspark.sql import DataFrame, SparkSession

#: Written state lives in a folder of this name.  Raise it when a job's stored
#: rows change in form or meaning, so that no roll or stream goes on from old ones.
STATE_VERSION = "v3"


def build_session(app: str = "tidemark", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Build (or get) a session with the settings the jobs are tuned for.

    AQE stays on so joins without a proven size bound can still become
    broadcasts at run time and skewed shuffle partitions get split.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        # Session-window state lives in RocksDB on local disk, not on the heap,
        # so a large number of open sessions does not pressure executor memory.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder for written state, from ``spark.checkpoint.dir``."""
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_tidemark"
    return root.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed now, written to the shared checkpoint folder and cut from its lineage.

    Whatever reads the result sees the same rows in the same partitions, also
    after an executor is lost.
    """
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(f"{shared_root(df.sparkSession)}/checkpoints")
    return df.checkpoint()


def dataset_tag(data_dir: str) -> str:
    """A short, stable name for an input folder, used to keep state apart."""
    norm = os.path.abspath(data_dir.rstrip("/")) if "://" not in data_dir else data_dir.rstrip("/")
    base = re.sub(r"[^A-Za-z0-9]+", "_", os.path.basename(norm)).strip("_").lower() or "data"
    digest = hashlib.sha1(norm.encode("utf-8")).hexdigest()[:10]
    return f"{base}_{digest}"


def work_path(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """Path of a named piece of state for jobs over ``data_dir``."""
    return "/".join([shared_root(spark), "tidemark", STATE_VERSION, dataset_tag(data_dir), *parts])


def database_name(data_dir: str) -> str:
    """Catalog database holding the typed tables built from ``data_dir``."""
    return f"tidemark_{dataset_tag(data_dir)}"
