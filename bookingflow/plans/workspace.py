"""Where jobs without an explicit output path write their tables.

Tables go under the shared folder the cluster names in ``spark.checkpoint.dir``, never a
machine-local folder. Only a local-mode session without that setting gets a fresh
temporary folder, as tests use.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if d:
        return d.rstrip("/")
    if spark.sparkContext.master.startswith("local") and not spark.sparkContext.master.startswith("local-cluster"):
        d = tempfile.mkdtemp(prefix="bookingflow-")
        spark.sparkContext.setCheckpointDir(d)
        return d
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of one job; nothing else writes there."""
    return f"{shared_dir(spark)}/bookingflow-runs/{name}-{uuid.uuid4().hex[:12]}"


def written_path(df: DataFrame, name: str) -> str:
    """Writes ``df`` to a fresh run folder and returns its path."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return path


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table in a fresh run folder, read back. It is computed once, its lineage
    ends there, and a lost executor takes none of it along."""
    return df.sparkSession.read.schema(df.schema).parquet(written_path(df, name))
