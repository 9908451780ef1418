"""Writing result tables: partition-wise upserts and appends.

Plain Parquet has no transactions, so an upsert rewrites only the partitions
that new rows touch: it reads their current rows, keeps the newest row per key,
cuts the lineage with a reliable checkpoint (the job reads and overwrites the
same folder), and overwrites exactly those partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketframe.operators.common import latest_by, null_safe_join
from marketframe.session import ensure_checkpoint_dir


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a partitioned table written by this module, with its full schema."""
    return spark.read.schema(schema).option("basePath", path).parquet(path)


def upsert_partitions(
    spark: SparkSession,
    new: DataFrame,
    path: str,
    keys: Sequence[str],
    partition_cols: Sequence[str],
    order: Sequence[str] = (),
) -> None:
    """Merge ``new`` into the table at ``path``: of the rows with the same key one stays.

    That is the one with the greatest ``order``, whenever it was merged; on a
    tie, or without ``order``, new rows replace stored ones.  Partition columns
    must be functions of the key, so one key lives in one partition.
    Untouched partitions are left as they are.
    """
    ensure_checkpoint_dir(spark)
    keys, partition_cols = list(keys), list(partition_cols)
    columns = new.columns
    if path_exists(spark, path):
        stored = read_partitioned(spark, path, new.schema)
        current = null_safe_join(stored, new, partition_cols, "left_semi")
        both = current.withColumn("__src", F.lit(0)).unionByName(new.withColumn("__src", F.lit(1)))
        merged = latest_by(both, keys, [*order, "__src"]).select(*columns)
        merged = merged.checkpoint(eager=True)
    else:
        merged = new
    (merged.hint("rebalance", *partition_cols).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*partition_cols).parquet(path))


def append_new(spark: SparkSession, new: DataFrame, path: str, keys: Sequence[str]) -> DataFrame:
    """Append the rows of ``new`` whose key is not stored yet; returns the rows appended."""
    ensure_checkpoint_dir(spark)
    if path_exists(spark, path):
        stored = spark.read.schema(new.schema).parquet(path)
        fresh = null_safe_join(new, stored, list(keys), "left_anti").checkpoint(eager=True)
    else:
        fresh = new.checkpoint(eager=True)
    fresh.write.mode("append").parquet(path)
    return fresh
