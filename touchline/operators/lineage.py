"""Scratch space and lineage cuts on the cluster's shared checkpoint folder.

Iterative jobs cut their lineage by writing a table into the folder named
by ``spark.checkpoint.dir``, which must be a shared file system on a
cluster.  The folder is read from the session; a caller (such as a test)
that runs without one must set it first.
"""

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession

_WRITTEN: set[str] = set()


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unused path under the session's checkpoint folder."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder before running this job"
        )
    return posixpath.join(root.rstrip("/"), "touchline", f"{purpose}-{uuid.uuid4().hex}")


def cut_lineage(df: DataFrame, spark: SparkSession, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh scratch path and read it back.

    The returned DataFrame has a one-step plan, so iterative jobs keep
    their plans and retries small and survive lost executors.
    """
    return scratch_table(df, spark, purpose)[0]


def scratch_table(df: DataFrame, spark: SparkSession, purpose: str) -> tuple[DataFrame, str]:
    """As ``cut_lineage``, with the path, for large tables that are dropped after use."""
    path = scratch_dir(spark, purpose)
    df.write.parquet(path)
    _WRITTEN.add(path)
    return spark.read.parquet(path), path


def drop_scratch_table(spark: SparkSession, path: str) -> None:
    """Delete a table that ``scratch_table`` wrote in this process."""
    if path not in _WRITTEN:
        raise ValueError(f"not a scratch table of this process: {path}")
    _WRITTEN.remove(path)
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)
