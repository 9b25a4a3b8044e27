"""Location of the job's own output folders.

Outputs that jobs write for themselves (entity targets of a run, quarantine tables, state
tables, stream checkpoints) live under the session's checkpoint folder, which a cluster
points at shared storage. Only a local session without one gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; a new temporary one only for a local session."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
    folder = tempfile.mkdtemp(prefix="entityforge-")
    sc.setCheckpointDir(folder)
    return (sc.getCheckpointDir() or folder).rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of a job, under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/entityforge/{name}/{uuid.uuid4().hex}"


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new folder and return it from there, so nothing is computed again."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
