"""Shared storage for lineage cuts, stream checkpoints and written tables.

Everything this library writes on its own account goes below the folder the
cluster names in ``spark.checkpoint.dir`` (a shared file system such as HDFS
or an object store), never below a machine-local temporary folder, so a
lost executor or a restarted driver finds it again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class CheckpointDirMissing(RuntimeError):
    pass


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from the SparkContext (``setCheckpointDir``) or from the
    ``spark.checkpoint.dir`` setting; raises if neither is set.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir()
    if not d:
        d = sc.getConf().get("spark.checkpoint.dir", None)
        if d:
            sc.setCheckpointDir(d)
            d = sc.getCheckpointDir()
    if not d:
        raise CheckpointDirMissing("set spark.checkpoint.dir to a folder on shared storage")
    return d.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of a job below the checkpoint root."""
    return f"{checkpoint_root(spark)}/pgfleet/{name}-{uuid.uuid4().hex}"


def cut_lineage(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and return it.

    A reliable checkpoint survives the loss of the executors that computed
    it, unlike a local checkpoint or a cache.
    """
    checkpoint_root(spark)
    return df.checkpoint(eager=True)


def stored_copy(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """``df`` written below the shared checkpoint folder and read back.

    Unlike a checkpoint, files have a known size, by which Spark decides
    whether a join can broadcast them.
    """
    folder = run_folder(spark, name)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def small(df: DataFrame, rows: int = 2_000_000) -> DataFrame:
    """``df`` marked for a broadcast join if it has few, narrow rows; unchanged beyond that."""
    return F.broadcast(df) if df.count() <= rows else df
