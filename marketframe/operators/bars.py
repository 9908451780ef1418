"""Bars from ticks, coarser bars from finer ones, and per-price volume.

Open and close are the first and last tick by (ts, seq); ts is event time,
so late rows still sort by when they happened.  Bars carry the notional
(sum of price x size) next to the volume, so weighted prices stay exact when
bars are resampled.  All of it is grouped aggregation: Spark aggregates each
input partition before the shuffle, and a bucket key spreads a heavily
traded instrument over many groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.functions.exprs import bucket_start
from marketframe.operators.common import distinct_by

BAR_COLUMNS = ["con_id", "bar_start", "open", "high", "low", "close", "volume", "notional", "wap", "trade_count"]


def _wap(notional: str = "notional", volume: str = "volume"):
    return F.when(F.col(volume) != 0, F.col(notional).cast("double") / F.col(volume).cast("double"))


def make_bars(trades: DataFrame, bar_size: str) -> DataFrame:
    """Trade bars of ``bar_size`` (epoch-aligned UTC) per instrument.

    Replayed trades (same seq) count once; trades without a size are left
    out; trades flagged unreported are included.
    """
    t = distinct_by(trades.where(F.col("size").isNotNull()).select("con_id", "ts", "seq", "price", "size"), "seq")
    t = t.withColumn("bar_start", bucket_start(F.col("ts"), bar_size))
    order = F.struct("ts", "seq")
    bars = t.groupBy("con_id", "bar_start").agg(
        F.min_by("price", order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order).alias("close"),
        F.sum("size").cast("decimal(29,8)").alias("volume"),
        F.sum(F.col("price") * F.col("size")).cast("decimal(38,16)").alias("notional"),
        F.count(F.lit(1)).alias("trade_count"))
    return bars.withColumn("wap", _wap()).select(*BAR_COLUMNS)


def sort_bars(bars: DataFrame, keys=("con_id",)) -> DataFrame:
    """Each instrument's bars together and in time order: hash-partitioned on the keys,
    sorted inside each partition (no global sort)."""
    return bars.repartition(*keys).sortWithinPartitions(*keys, "bar_start")


def resample_bars(bars: DataFrame, bar_size: str) -> DataFrame:
    """Coarser bars from finer ones: first open, last close, extremes, sums.

    The result equals ``make_bars`` at the coarser size because finer bars
    never straddle a coarser boundary.
    """
    b = bars.withColumn("__start", bucket_start(F.col("bar_start"), bar_size))
    out = b.groupBy("con_id", F.col("__start").alias("bar_start")).agg(
        F.min_by("open", "bar_start").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "bar_start").alias("close"),
        F.sum("volume").cast("decimal(29,8)").alias("volume"),
        F.sum("notional").cast("decimal(38,16)").alias("notional"),
        F.sum("trade_count").cast("long").alias("trade_count"))
    return out.withColumn("wap", _wap()).select(*BAR_COLUMNS)


def midpoint_bars(quotes: DataFrame, bar_size: str) -> DataFrame:
    """Bars of quote midpoints (bid + ask) / 2; one-sided quotes are left out."""
    q = quotes.where(F.col("bid").isNotNull() & F.col("ask").isNotNull())
    q = distinct_by(q.select("con_id", "ts", "seq", "bid", "ask"), "seq")
    q = q.withColumn("mid", ((F.col("bid") + F.col("ask")) / 2).cast("decimal(19,9)"))
    q = q.withColumn("bar_start", bucket_start(F.col("ts"), bar_size))
    order = F.struct("ts", "seq")
    return q.groupBy("con_id", "bar_start").agg(
        F.min_by("mid", order).alias("open"),
        F.max("mid").alias("high"),
        F.min("mid").alias("low"),
        F.max_by("mid", order).alias("close"),
        F.count(F.lit(1)).alias("n"))


def head_timestamps(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Earliest recorded time per instrument: TRADES from trades, BID_ASK from quotes."""
    t = trades.groupBy("con_id").agg(F.min("ts").alias("head_ts")).withColumn("basis", F.lit("TRADES"))
    q = quotes.groupBy("con_id").agg(F.min("ts").alias("head_ts")).withColumn("basis", F.lit("BID_ASK"))
    return t.unionByName(q).select("con_id", "basis", "head_ts")


def price_histogram(trades: DataFrame, end, period_days: int) -> DataFrame:
    """Traded size and trade count at each price over [end - period, end)."""
    end_col = F.lit(end).cast("timestamp")
    start_col = end_col - F.expr(f"INTERVAL {int(period_days)} DAY")
    t = trades.where((F.col("ts") >= start_col) & (F.col("ts") < end_col) & F.col("size").isNotNull())
    t = distinct_by(t.select("con_id", "seq", "price", "size"), "seq")
    return t.groupBy("con_id", "price").agg(
        F.sum("size").cast("decimal(29,8)").alias("size"), F.count(F.lit(1)).alias("n_trades"))
