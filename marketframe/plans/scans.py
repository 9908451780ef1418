"""Stored market scans: every day's ranks, and live ranks of the last day.

Trades are logged by day beside their daily figures.  New trades, however
late, bring only their own days' figures up to date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketframe.operators.common import null_safe_join
from marketframe.operators.market_scans import SCANS, Universe, daily_market, day_scores, last_day_ranks, rank_days
from marketframe.session import scratch_path
from marketframe.sources.store import read_partitioned, upsert_partitions
from marketframe.sources.tables import SCHEMAS, Tables, stream_table, table_path
from marketframe.streaming.sinks import logged_rows, run_until_done

_KEYS = [T.StructField("con_id", T.LongType()), T.StructField("day", T.DateType())]
DAILY_SCHEMA = T.StructType([_KEYS[0], T.StructField("volume", T.DecimalType(29, 8)), T.StructField("close", T.DecimalType(18, 8)),
                             T.StructField("last", T.StructType([SCHEMAS["trades"][c] for c in ("ts", "seq")])), _KEYS[1]])
RANK_SCHEMA = T.StructType([T.StructField("rank", T.IntegerType()), _KEYS[0], T.StructField("score", T.DoubleType()),
                            T.StructField("avg_volume", T.DoubleType()), T.StructField("option_volume", T.DecimalType(29, 8)),
                            T.StructField("market_cap", T.DoubleType()), _KEYS[1], T.StructField("scan", T.StringType())])


def merge_trades(trades: DataFrame, path: str) -> DataFrame:
    """Bring the daily figures at ``path`` up to date; returns the (con_id, day) pairs that ``trades`` touch."""
    new = trades.select("con_id", "ts", "seq", "price", "size", F.to_date("ts").alias("day"))
    touched = new.select("con_id", "day").distinct().checkpoint(eager=True)
    rows = null_safe_join(logged_rows(new, f"{path}-trades", "day"), touched, ["con_id", "day"], "left_semi")
    upsert_partitions(trades.sparkSession, daily_market(rows).select(*DAILY_SCHEMA.names), path, ["con_id", "day"], ["day"])
    return touched


def update_market_scans(trades: DataFrame, instruments: DataFrame, documents: DataFrame, account_values: DataFrame, path: str,
                        k: int = 10, universe: Universe = Universe()) -> None:
    """Add ``trades`` to the scans stored at ``path`` and rank again every day whose scores they change.

    A trade changes its own day, and later days that compare with it: up to
    twenty days with volume of its instrument.  Ranks are stored by day and scan.
    """
    touched = merge_trades(trades, f"{path}-daily")
    scores = day_scores(read_partitioned(trades.sparkSession, f"{path}-daily", DAILY_SCHEMA))
    changed = touched.withColumnRenamed("day", "touched").join(scores.select("con_id", "day", F.coalesce("since", "day").alias("since")), "con_id")
    days = [r.day for r in changed.where("touched BETWEEN since AND day").select("day").distinct().collect()]
    if not days:
        return
    ranks = rank_days(scores.where(F.col("day").isin(days)), instruments, documents, account_values, k, universe)
    # A rank 0 stands for each ranked day and scan, so that one without instruments replaces its earlier ranks too.
    done = ranks.sparkSession.createDataFrame([(day, scan, 0) for day in days for scan in SCANS], "day date, scan string, rank int")
    (ranks.unionByName(done, allowMissingColumns=True).select(*RANK_SCHEMA.names).repartition("day", "scan")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "scan").parquet(path))


def read_market_scans(spark: SparkSession, path: str) -> DataFrame:
    """The stored ranks of all days."""
    return read_partitioned(spark, path, RANK_SCHEMA).where("rank > 0").select(
        "day", "scan", "rank", "con_id", "score", "avg_volume", "option_volume", "market_cap")


def market_scan_build_job(spark: SparkSession, root: str) -> DataFrame:
    """The ten most active, busiest and best-gaining stocks of every day."""
    t, path = Tables(spark, root), scratch_path(spark, "market_scans")
    update_market_scans(t.trades, t.instruments, t.stored_documents, t.account_values, path, 10, Universe(sec_type="STK"))
    return read_market_scans(spark, path)


def run_stream_scans(trades: DataFrame, instruments: DataFrame, path: str, checkpoint: str, k: int = 10) -> None:
    """Keep four scans of the last day at ``path`` ranked as trades arrive."""
    def rerank(batch: DataFrame, _batch_id: int) -> None:
        merge_trades(batch, f"{path}-daily")
        daily = read_partitioned(batch.sparkSession, f"{path}-daily", DAILY_SCHEMA)
        day = daily.agg(F.max("day")).first()[0]
        if day is not None:
            last_day_ranks(daily, instruments, day, k).write.mode("overwrite").parquet(path)

    run_until_done(trades.writeStream.foreachBatch(rerank).option("checkpointLocation", checkpoint))


def stream_scans_job(spark: SparkSession, root: str) -> DataFrame:
    """Volume, gain, put-call and combination ranks of the last day, kept current from the trade stream."""
    path = scratch_path(spark, "stream_scans")
    run_stream_scans(stream_table(spark, table_path(root, "trades"), "trades"), Tables(spark, root).instruments, path, f"{path}-checkpoint")
    return spark.read.parquet(path)
