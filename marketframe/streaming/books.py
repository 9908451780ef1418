"""Order books kept current from the depth stream.

Beside the levels stand a log of all deltas by hour and a snapshot of each book
side at the end of every hour.  A trigger continues each side from the last
snapshot before its earliest new delta, so it reads the current hour, or the
hours since a late delta, but never a book's whole day.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketframe.operators.book import SIDE_KEYS, STATE_SCHEMA, book_states, top_levels
from marketframe.operators.common import latest_by, null_safe_join
from marketframe.sources.store import path_exists, read_partitioned, upsert_partitions
from marketframe.sources.tables import SCHEMAS
from marketframe.streaming.sinks import replace_groups, run_until_done

DELTA_SCHEMA = T.StructType([*SCHEMAS["depth"], T.StructField("day", T.DateType()), T.StructField("hour_no", T.IntegerType())])


def revise_books(deltas: DataFrame, table: str, levels: int) -> None:
    """Bring the books stored at ``table`` up to date with new ``deltas``; repeated and late ones may be among them."""
    spark = deltas.sparkSession
    new = deltas.select(*SCHEMAS["depth"].names, F.to_date("ts").alias("day"), F.hour("ts").alias("hour_no"))
    touched = new.groupBy(*SIDE_KEYS).agg(F.min("hour_no").alias("first_hour")).checkpoint(eager=True)
    days = touched.groupBy("day").agg(F.min("first_hour").alias("hour")).collect()  # a row per day, so few
    if not days:
        return
    new.write.mode("append").partitionBy("day", "hour_no").parquet(f"{table}-deltas")
    recent = reduce(or_, [(F.col("day") == F.lit(d.day)) & (F.col("hour_no") >= d.hour) for d in days])
    log = read_partitioned(spark, f"{table}-deltas", DELTA_SCHEMA).where(recent)
    keyed = touched.select(*[F.col(k).alias(f"__{k}") for k in SIDE_KEYS], "first_hour")
    same_side = [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in SIDE_KEYS]
    log = log.join(keyed, same_side).where("hour_no >= first_hour").select(*SCHEMAS["depth"].names)

    start = None
    if path_exists(spark, f"{table}-snapshots"):
        snapshots = (read_partitioned(spark, f"{table}-snapshots", STATE_SCHEMA).where(F.col("day").isin([d.day for d in days]))
                     .join(keyed, same_side).where(F.hour("hour") < F.col("first_hour")).select(*STATE_SCHEMA.names))
        start = latest_by(snapshots, SIDE_KEYS, ["hour"])
    states = book_states(log, start).checkpoint(eager=True)
    upsert_partitions(spark, states, f"{table}-snapshots", [*SIDE_KEYS, "hour"], ["day"])
    now = latest_by(states, SIDE_KEYS, ["hour"])
    # A side that has become empty keeps one row with level -1, which replaces the levels it had.
    empty = now.where(F.size("book") == 0).select(*SIDE_KEYS, F.lit(-1).alias("level"))
    replace_groups(spark, top_levels(now, levels).unionByName(empty, allowMissingColumns=True), table, SIDE_KEYS, ["day"])


def read_books(spark, table: str) -> DataFrame:
    """The stored levels of all books."""
    return spark.read.parquet(table).where("level >= 0").select("con_id", "venue", "day", "side", "level", "price", "size")


def run_stream_order_book(depth: DataFrame, table: str, checkpoint: str, levels: int = 5) -> None:
    """Keep the top ``levels`` of every (con_id, venue, day) book current, however late a delta comes."""
    def revise(batch: DataFrame, _batch_id: int) -> None:
        revise_books(batch, table, levels)

    run_until_done(depth.writeStream.foreachBatch(revise).option("checkpointLocation", checkpoint))
