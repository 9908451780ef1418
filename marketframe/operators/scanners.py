"""Market scanners over recorded trades: a daily metric per instrument, then
a global top-k.  Daily metrics are grouped aggregates; comparisons with
earlier days use windows over the small per-instrument daily table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from marketframe.functions.exprs import right_code
from marketframe.operators.common import distinct_by, first_by, top_k


def _day_bounds(day):
    start = F.lit(day).cast("date").cast("timestamp")
    return start, start + F.expr("INTERVAL 1 DAY")


def on_day(day):
    """Predicate ts within the UTC day (literal bounds, pushed to the scan)."""
    lo, hi = _day_bounds(day)
    return (F.col("ts") >= lo) & (F.col("ts") < hi)


def up_to_day(day):
    """Predicate ts before the end of the UTC day."""
    return F.col("ts") < _day_bounds(day)[1]


def daily_volume(trades: DataFrame) -> DataFrame:
    """Sum of size per (con_id, UTC day) over distinct trades with a size."""
    t = distinct_by(trades.where(F.col("size").isNotNull()).select("con_id", "ts", "seq", "size"), "seq")
    return t.groupBy("con_id", F.to_date("ts").alias("day")).agg(F.sum("size").cast("decimal(29,8)").alias("volume"))


def daily_close(trades: DataFrame) -> DataFrame:
    """Last trade price by (ts, seq) per (con_id, UTC day)."""
    t = trades.select("con_id", "ts", "seq", "price")
    return t.groupBy("con_id", F.to_date("ts").alias("day")).agg(F.max_by("price", F.struct("ts", "seq")).alias("close"))


def scan_most_active(trades: DataFrame, day, k: int) -> DataFrame:
    """Instruments ranked by traded volume on ``day``."""
    v = daily_volume(trades.where(on_day(day)))
    return top_k(v, k, [F.desc("volume"), F.asc("con_id")]).select("rank", "con_id", "volume")


def scan_hot_volume(trades: DataFrame, day, k: int, n: int = 20) -> DataFrame:
    """Instruments ranked by volume on ``day`` over the mean of their previous n trading days."""
    d = F.lit(day).cast("date")
    v = daily_volume(trades.where(up_to_day(day)))
    w = Window.partitionBy("con_id").orderBy("day").rowsBetween(-n, -1)
    s = v.select("con_id", "day", "volume", F.sum("volume").over(w).alias("__sum"), F.count("volume").over(w).alias("__cnt"))
    s = s.where(F.col("day") == d)
    score = F.when((F.col("__cnt") > 0) & (F.col("__sum") != 0),
                   F.col("volume").cast("double") * F.col("__cnt").cast("double") / F.col("__sum").cast("double"))
    s = s.withColumn("score", score).where(F.col("score").isNotNull())
    return top_k(s, k, [F.desc("score"), F.asc("con_id")]).select("rank", "con_id", "score", "volume")


def scan_top_gainers(trades: DataFrame, day, k: int) -> DataFrame:
    """Instruments ranked by close on ``day`` over their previous trading day's close."""
    d = F.lit(day).cast("date")
    c = daily_close(trades.where(up_to_day(day)))
    w = Window.partitionBy("con_id").orderBy("day")
    c = c.withColumn("__prev", F.lag("close").over(w)).where(F.col("day") == d)
    score = F.when(F.col("__prev") != 0, F.col("close").cast("double") / F.col("__prev").cast("double") - 1)
    c = c.withColumn("score", score).where(F.col("score").isNotNull())
    return top_k(c, k, [F.desc("score"), F.asc("con_id")]).select("rank", "con_id", "score", "close")


def scan_put_call_ratio(trades: DataFrame, instruments: DataFrame, day, k: int) -> DataFrame:
    """Underlyings ranked by put volume over call volume of their options on ``day``."""
    opts = first_by(instruments.where(F.col("sec_type") == "OPT").select("con_id", "exchange", "symbol", "right", "underlying_id"),
                    ["con_id"], ["exchange", "symbol"])
    opts = opts.select("con_id", "underlying_id", right_code(F.col("right")).alias("r")).where(
        F.col("r").isNotNull() & F.col("underlying_id").isNotNull())
    t = distinct_by(trades.where(on_day(day)).select("con_id", "seq", "size"), "seq")
    j = t.join(opts, "con_id")
    agg = j.groupBy("underlying_id").agg(
        F.coalesce(F.sum(F.when(F.col("r") == "P", F.col("size"))), F.lit(0)).cast("decimal(29,8)").alias("put_volume"),
        F.coalesce(F.sum(F.when(F.col("r") == "C", F.col("size"))), F.lit(0)).cast("decimal(29,8)").alias("call_volume"))
    agg = agg.withColumn("ratio", F.when(F.col("call_volume") != 0,
                                         F.col("put_volume").cast("double") / F.col("call_volume").cast("double")))
    agg = agg.where(F.col("ratio").isNotNull())
    return top_k(agg, k, [F.desc("ratio"), F.asc("underlying_id")]).select("rank", "underlying_id", "ratio", "put_volume", "call_volume")


def scan_latest_combos(trades: DataFrame, instruments: DataFrame, k: int, underlying_id=None) -> DataFrame:
    """The k most recently traded multi-leg instruments, optionally only those on one underlying."""
    bags = instruments.where(F.col("sec_type") == "BAG").select("con_id", "legs")
    if underlying_id is not None:
        legs = bags.select("con_id", F.explode("legs").alias("leg")).select("con_id", F.col("leg.con_id").alias("leg_id"))
        unders = instruments.select(F.col("con_id").alias("leg_id"), "underlying_id")
        on_u = (legs.join(unders, "leg_id", "left")
                .where((F.col("underlying_id") == underlying_id) | (F.col("leg_id") == underlying_id))
                .select("con_id").distinct())
        ids = on_u
    else:
        ids = bags.select("con_id").distinct()
    t = trades.select("con_id", "ts", "seq", "price").join(ids, "con_id", "left_semi")
    last = t.groupBy("con_id").agg(F.max(F.struct("ts", "seq", "price")).alias("m"))
    last = last.select("con_id", F.col("m.ts").alias("last_ts"), F.col("m.seq").alias("__seq"), F.col("m.price").alias("last_price"))
    return top_k(last, k, [F.desc("last_ts"), F.desc("__seq")]).select("rank", "con_id", "last_ts", "last_price")
