"""Stored tables: a large partition is written by several tasks and merges keep every row."""

from pyspark.sql import functions as F

from marketframe.session import scratch_path
from marketframe.sources.store import upsert_partitions


def test_large_partition_has_several_writers(spark):
    setting = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "64k")
    try:
        path = scratch_path(spark, "one-day")
        rows = spark.range(0, 200_000, numPartitions=8).select("id", F.xxhash64("id").alias("value"), F.lit(1).alias("day"))
        upsert_partitions(spark, rows, path, ["id"], ["day"])
        stored = spark.read.parquet(path)
        assert stored.select(F.input_file_name()).distinct().count() > 1
        upsert_partitions(spark, rows.where("id < 10").withColumn("value", F.lit(0).cast("long")), path, ["id"], ["day"])
        stored = spark.read.parquet(path)
        assert stored.count() == 200_000 and stored.where("value = 0").count() == 10
    finally:
        spark.conf.set(setting, before)
