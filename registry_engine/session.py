"""Session helpers: table loading and the shared folder jobs write to.

Jobs that materialise output (ingest, exports, reduced tables, streaming
state) write below the cluster's shared checkpoint folder, read from the
session (``spark.checkpoint.dir``).  Only a local-mode session without that
setting gets a fresh private folder, as tests need.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, table: str) -> str:
    """Path of one stored table below a snapshot folder."""
    return os.path.join(data_dir, f"{table}.parquet")


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one stored table of a snapshot folder."""
    return spark.read.parquet(table_path(data_dir, table))


def _context(spark: SparkSession):
    """The session's SparkContext, or None where the session has no local handle to it."""
    try:
        return spark.sparkContext
    except Exception:  # remote sessions expose no SparkContext
        return None


def _is_local(spark: SparkSession) -> bool:
    sc = _context(spark)
    master = sc.master if sc is not None else spark.conf.get("spark.master", "")
    return master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, set for local sessions that lack one."""
    sc = _context(spark)
    current = (sc.getCheckpointDir() if sc is not None else None) or spark.conf.get(
        "spark.checkpoint.dir", None)
    if current:
        if sc is not None and sc.getCheckpointDir() is None:
            sc.setCheckpointDir(current)
        return current.removeprefix("file:")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder on shared storage for this job")
    local = tempfile.mkdtemp(prefix="registry-run-")
    if sc is not None:
        sc.setCheckpointDir(local)
        return sc.getCheckpointDir().removeprefix("file:")
    spark.conf.set("spark.checkpoint.dir", local)
    return local


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unique output folder below the shared folder, for one run of a job."""
    path = os.path.join(shared_dir(spark), "registry_engine", f"{label}-{uuid.uuid4().hex[:12]}")
    return path
