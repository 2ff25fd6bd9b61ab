"""Session helpers: scratch folders under the cluster's checkpoint directory.

Streaming checkpoints, file topics and lineage-cutting tables must live on
storage every executor can reach. The cluster names that place in
``spark.checkpoint.dir``; this module only reads it. A cluster session without
the setting is refused, because a machine-local temporary folder would not
survive the loss of an executor. Only a ``local`` master, where driver and
executor are one process, gets a temporary folder of its own.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for this session."""
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        root = spark.sparkContext.getConf().get(CHECKPOINT_DIR_KEY, None)
    if not root and re.match(r"local(\[|$)", spark.sparkContext.master):
        root = tempfile.mkdtemp(prefix="busflow-run-")
        spark.conf.set(CHECKPOINT_DIR_KEY, root)
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set; point it at shared storage "
            "(HDFS, S3, ...) before running jobs that keep state")
    return root.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for one run of a job (topics, checkpoints, tables)."""
    return f"{checkpoint_root(spark)}/busflow/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Register the configured folder as the RDD checkpoint directory too."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    This cuts lineage in a way that survives lost executors, and gives every
    later use the same rows.
    """
    folder = run_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def run_together(spark: SparkSession, *actions: Callable) -> list:
    """Run actions that don't depend on each other at the same time, so that short jobs don't wait in line.

    All of them end before this returns or raises the first error.
    """
    with ThreadPoolExecutor(max(1, len(actions))) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(action)) for action in actions]
    return [r.result() for r in running]


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``busflow`` importable in Python workers (pandas UDFs run there).

    Zips the installed package once per SparkContext and adds it with
    ``addPyFile``; a cluster deployment may instead install the package on
    every node or pass it with ``--py-files``.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    if id(sc) in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="busflow-pkg-")
    archive = os.path.join(out_dir, "busflow.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    path = os.path.join(root, name)
                    zf.write(path, os.path.relpath(path, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(id(sc))


def scratch_database(spark: SparkSession, name: str) -> tuple[str, str]:
    """Create a fresh catalog database whose tables live under a new run folder.

    Returns ``(database, folder)``; the caller creates its tables under ``folder``.
    """
    folder = run_dir(spark, name)
    database = f"{name}_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{folder}/_db'")
    return database, folder


def ship_to_workers() -> None:
    """``ship_package`` for the active session, if any (called where Python UDFs are built)."""
    spark = SparkSession.getActiveSession()
    if spark is not None:
        ship_package(spark)
