"""Where jobs keep their intermediate and output tables.

On a cluster the shared folder is the one the session names in ``spark.checkpoint.dir``; jobs
read it from the session and never pick a machine-local folder themselves. Only when the
setting is absent (a local session, as in tests) is a fresh local folder created and set.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


#: Tables are written once and read a few times, so small files are worth the time to pack them.
COMPRESSION = "zstd"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; sets a fresh local one only when none is configured."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="starmart-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def shared_root(spark: SparkSession) -> str:
    """The shared folder jobs write under: the configured ``spark.checkpoint.dir``."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    return ensure_checkpoint_dir(spark).rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A folder no other run uses, under the shared root."""
    return f"{shared_root(spark)}/starmart/{label}-{uuid.uuid4().hex[:12]}"


def written_once(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a new folder under the shared root and read back.

    It fixes rows that must not be computed again, as a checkpoint does, but in compressed columns.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path, compression=COMPRESSION)
    return df.sparkSession.read.schema(df.schema).parquet(path)
