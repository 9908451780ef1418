from marketframe.operators.common import sequential_index
from pyspark.sql import functions as F
import math


def test_numbers_have_no_gaps_over_many_partitions(spark, tmp_path):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "100")
    try:
        rows = spark.range(0, 400_000, 1, 16).select(F.xxhash64("id").alias("k"))
        sequential_index(rows, ["k"], name="n", start=1).write.parquet(str(tmp_path / "out"))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    out = spark.read.parquet(str(tmp_path / "out"))
    assert tuple(out.agg(F.count("n"), F.countDistinct("n"), F.min("n"), F.max("n")).first()) == (400_000, 400_000, 1, 400_000)
