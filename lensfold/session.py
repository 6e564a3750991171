"""Session helpers: where jobs keep durable intermediate results.

Jobs that write tables, checkpoints or stream progress put them under the
folder the cluster names in ``spark.checkpoint.dir``; that folder must be on
shared storage so any executor can read what another one wrote.  Only a
local-mode session with no such setting gets a private folder, created
once per session.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs of this session."""
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if folder:
        return folder
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(for example on HDFS or object storage) before running jobs "
                "that write intermediate tables"
            )
        folder = tempfile.mkdtemp(prefix="lensfold-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def job_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one job run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def read_table(spark: SparkSession, folder: str, name: str):
    """Read the Parquet table ``name`` stored in ``folder``: the file or
    folder ``<name>.parquet``, or a folder of parts ``<name>/``."""
    base = f"{folder.rstrip('/')}/{name}"
    try:
        return spark.read.parquet(f"{base}.parquet")
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.read.parquet(base)


def stored_table(spark: SparkSession, path: str):
    """The Parquet table at ``path``, or None if nothing was written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def stable(df):
    """Materialize ``df`` in the checkpoint folder and cut its lineage.

    Used before multi-pass work (fits, iterative solvers): later passes read
    the checkpointed files instead of recomputing the input, and a lost
    executor costs only the files it held in flight.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def ship_library(spark: SparkSession) -> None:
    """Make this package importable on every executor of a cluster.

    The library's vectorized UDFs are plain module functions, so executors
    import them by name; this zips the installed package once and hands it
    to ``addPyFile``, which Spark distributes to each node.
    """
    import os
    import zipfile

    import lensfold

    pkg = os.path.dirname(os.path.abspath(lensfold.__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="lensfold-lib-"), "lensfold.zip")
    with zipfile.ZipFile(target, "w") as zf:
        for folder, _, files in os.walk(pkg):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    spark.sparkContext.addPyFile(target)
