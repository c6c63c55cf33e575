"""Written intermediate tables and distributed numbering."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pgfleet.sources.storage import run_folder, small

__all__ = ["discard", "numbered", "small", "stored"]

_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    The files outlive the executors that computed them, and later steps read
    only the columns they need.
    """
    path = run_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def discard(table: DataFrame) -> None:
    """Delete the files that ``stored`` wrote for ``table``, once its successor is written and nothing reads it."""
    spark, path = table.sparkSession, _folders.pop(table)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def numbered(df: DataFrame, order: str, position: str, within: str | None = None) -> DataFrame:
    """``df`` with a gapless ``position`` from 0 in ``order``, per ``within`` if given.

    Rows are dealt out by ranges of ``order``, counted per range, and numbered
    inside their range; no task sees all rows.
    """
    keys = [within] if within else []
    ranged = stored(df.repartitionByRange(F.col(order)).withColumn("_range", F.spark_partition_id()), "ranges")
    counts = ranged.groupBy(*keys, "_range").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(*keys, "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    rank = F.row_number().over(Window.partitionBy(*keys, "_range").orderBy(order))
    return (
        ranged.withColumn("_rank", rank)
        .join(starts, [*keys, "_range"])
        .withColumn(position, F.col("_start") + F.col("_rank") - 1)
        .drop("_range", "_start", "_rank")
    )
