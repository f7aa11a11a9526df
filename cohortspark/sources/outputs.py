"""Where jobs write their stage outputs, and idempotent writers.

Jobs write every stage to a shared folder so a rerun replaces the previous
outputs and later stages read a materialized table instead of recomputing a
long lineage (which also bounds the work lost when executors die). The folder
is the cluster's ``spark.checkpoint.dir``; only a local session without one
gets a fresh scratch folder, as tests do.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def output_root(spark: SparkSession) -> str:
    """The shared folder for job outputs and checkpoints of this session."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cohortspark-"))
        root = sc.getCheckpointDir()
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def job_dir(spark: SparkSession, job: str, root: str = "") -> str:
    """A stable folder for a job on the input folder ``root``; a rerun on the same input overwrites it."""
    source = hashlib.sha256(root.rstrip("/").encode()).hexdigest()[:12]
    return f"{output_root(spark)}/cohortspark/{source}/{job}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Overwrite ``path`` with ``df`` as Parquet and return the stored table."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def stored(spark: SparkSession, path: str) -> bool:
    """Whether a table was written at ``path``; faults other than its absence are raised."""
    try:
        spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise
    return True


def publish(df: DataFrame, name: str, materialize: bool = False, path: str | None = None) -> DataFrame:
    """Expose ``df`` to SQL under ``name``, replacing any earlier view.

    With ``materialize`` the rows are first written to ``path`` (or a folder
    under the job output root) so the view reads stored data.
    """
    if materialize:
        target = path or job_dir(df.sparkSession, f"published/{name}")
        df = write_table(df, target)
    df.createOrReplaceTempView(name)
    return df
