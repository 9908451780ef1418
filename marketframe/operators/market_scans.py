"""Market scans over daily figures: every day's ranks at once, over a universe known as of each day.

Scans compare a day with the instrument's earlier days.  They therefore start
from one row per instrument and day (``daily_market``), which is small beside
the trades and is all that has to be kept to rank again when trades come late.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window

from marketframe.functions.exprs import right_code
from marketframe.operators.asof import asof_join
from marketframe.operators.common import distinct_by, first_by, top_k

#: Scans of single instruments and the column that each ranks by.
SCANS = {"MOST_ACTIVE": "active", "HOT_BY_VOLUME": "hot", "TOP_PERC_GAIN": "gain"}
RANK_COLUMNS = ["day", "scan", "rank", "con_id", "score", "avg_volume", "option_volume", "market_cap"]


@dataclass(frozen=True)
class Universe:
    """Which instruments a scan ranks; what is None admits all.

    ``sec_type`` and ``exchange`` (the primary exchange) must meet in one row
    of the master.  The other values are bounds to exceed; an instrument for
    which the figure is unknown does not pass.
    """

    sec_type: str | None = None
    exchange: str | None = None
    avg_volume: float | None = None
    option_volume: float | None = None
    market_cap: float | None = None


def daily_market(trades: DataFrame) -> DataFrame:
    """Volume (NULL without any size), close and last trade per instrument and UTC day; a repeated ``seq`` counts once."""
    t = distinct_by(trades.select("con_id", "ts", "seq", "price", "size"), "seq")
    order = F.struct("ts", "seq")
    return t.groupBy("con_id", F.to_date("ts").alias("day")).agg(
        F.sum("size").cast("decimal(29,8)").alias("volume"), F.max_by("price", order).alias("close"), F.max(order).alias("last"))


def day_scores(daily: DataFrame, n: int = 20) -> DataFrame:
    """``daily`` with each scan's score, the average volume of the ``n`` days with volume before, and ``since``.

    ``since`` is the earliest day that a row's scores depend on.
    """
    history = Window.partitionBy("con_id")
    nth = F.count("volume").over(history.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    d = daily.withColumn("nth", nth)  # days with volume so far: the n before are found by number, whatever lies between
    before, upto = history.orderBy("nth").rangeBetween(-n, -1), history.orderBy("nth").rangeBetween(-n, 0)
    d = d.select("*", F.sum("volume").over(before).cast("double").alias("sum"), F.count("volume").over(before).alias("count"),
                 F.min("day").over(upto).alias("oldest"), F.lag(F.struct("day", "close")).over(history.orderBy("day")).alias("previous"))
    volume, close = F.col("volume").cast("double"), F.col("previous.close")
    return d.select(*daily.columns, F.when(F.col("volume").isNotNull() & (F.col("count") > 0), F.col("sum") / F.col("count")).alias("avg_volume"),
                    volume.alias("active"), F.when(F.col("sum") != 0, volume * F.col("count") / F.col("sum")).alias("hot"),
                    F.when(close != 0, F.col("close").cast("double") / close.cast("double") - 1).alias("gain"),
                    F.least("oldest", F.col("previous.day")).alias("since"))


def market_caps(days: DataFrame, instruments: DataFrame, documents: DataFrame, account_values: DataFrame) -> DataFrame:
    """``days`` (con_id, day, close) with ``market_cap`` in US dollars, from the newest report and exchange rate before the day's end."""
    report = F.from_xml("content", T.StructType([T.StructField("SharesOut", T.StringType()), T.StructField("_broken", T.StringType())]),
                        {"columnNameOfCorruptRecord": "_broken"})
    shares = (documents.where(F.col("kind") == "ReportSnapshot").select("con_id", "ts", report.alias("r")).where("r._broken IS NULL")
              .select("con_id", "ts", F.col("r.SharesOut").try_cast("double").alias("shares")).where("shares IS NOT NULL")
              .groupBy("con_id", "ts").agg(F.max("shares").alias("shares")))
    rates = distinct_by(account_values.where(F.col("tag") == "ExchangeRate"), "seq").select(
        "currency", "ts", "seq", F.col("value").try_cast("double").alias("rate")).where("rate IS NOT NULL AND currency IS NOT NULL")
    currency = instruments.groupBy("con_id").agg(F.min("currency").alias("currency"))
    at_end = days.join(currency, "con_id", "left").withColumn("end", F.expr("timestamp(day) + INTERVAL 1 DAY - INTERVAL 1 MICROSECOND"))
    with_shares = asof_join(at_end, shares, ["con_id"], left_ts="end", right_seq=None, right_cols=["shares"], prefix="report_")
    rated = asof_join(with_shares, rates, ["currency"], left_ts="end", right_cols=["rate"], prefix="fx_")
    return rated.select(*days.columns, (F.col("close").cast("double") * F.col("report_shares") * F.col("fx_rate")).alias("market_cap"))


def rank_days(scores: DataFrame, instruments: DataFrame, documents: DataFrame, account_values: DataFrame, k: int,
              universe: Universe = Universe()) -> DataFrame:
    """The best ``k`` instruments of every day in ``scores`` by each scan, with the figures that the universe looks at."""
    options = instruments.where(F.col("sec_type") == "OPT").select("con_id", "underlying_id").distinct()
    by_underlying = (scores.select("con_id", "day", "volume").join(options, "con_id")
                     .groupBy(F.col("underlying_id").alias("con_id"), "day").agg(F.sum("volume").cast("decimal(29,8)").alias("option_volume")))
    passing = scores
    if universe.sec_type is not None or universe.exchange is not None:
        rows = instruments
        for column, wanted in (("sec_type", universe.sec_type), ("primary_exchange", universe.exchange)):
            rows = rows if wanted is None else rows.where(F.col(column) == wanted)
        passing = passing.join(rows.select("con_id"), "con_id", "left_semi")
    if universe.avg_volume is not None:
        passing = passing.where(F.col("avg_volume") > universe.avg_volume)
    passing = (passing.join(by_underlying, ["con_id", "day"], "left")
               .withColumn("option_volume", F.coalesce("option_volume", F.lit(0).cast("decimal(29,8)"))))
    if universe.option_volume is not None:
        passing = passing.where(F.col("option_volume") > universe.option_volume)
    passing = market_caps(passing, instruments, documents, account_values)
    if universe.market_cap is not None:
        passing = passing.where(F.col("market_cap") > universe.market_cap)
    scored = passing.select("*", F.explode(F.array(*[F.struct(F.lit(scan).alias("scan"), F.col(score).alias("score"))
                                                      for scan, score in SCANS.items()])).alias("s")).select("*", "s.*").where("score IS NOT NULL")
    place = F.row_number().over(Window.partitionBy("day", "scan").orderBy(F.desc("score"), "con_id"))
    return scored.withColumn("rank", place).where(F.col("rank") <= k).select(*RANK_COLUMNS)


def last_day_ranks(daily: DataFrame, instruments: DataFrame, day, k: int) -> DataFrame:
    """Volume, gain and put-call ranks of ``day`` and the latest combinations: ``scan``, ``rank``, ``id``, ``score``."""
    today = day_scores(daily.where(F.col("day") <= F.lit(day))).where(F.col("day") == F.lit(day))

    def best(rows: DataFrame, scan: str, order: list) -> DataFrame:
        return top_k(rows, k, order).select(F.lit(scan).alias("scan"), "rank", "id", "score")

    by_score = [F.desc("score"), F.asc("id")]
    ranks = [best(today.select(F.col("con_id").alias("id"), F.col(SCANS[scan]).alias("score")).where("score IS NOT NULL"), scan, by_score)
             for scan in ("HOT_BY_VOLUME", "TOP_PERC_GAIN")]
    options = first_by(instruments.where(F.col("sec_type") == "OPT").select("con_id", "exchange", "symbol", "right", "underlying_id"),
                       ["con_id"], ["exchange", "symbol"]).select("con_id", F.col("underlying_id").alias("id"), right_code(F.col("right")).alias("side"))
    sides = today.join(options.where("id IS NOT NULL"), "con_id").groupBy("id").agg(
        *[F.sum(F.when(F.col("side") == s, F.col("volume"))).cast("decimal(29,8)").cast("double").alias(s) for s in ("P", "C")])
    ratio = F.when(F.col("C") != 0, F.coalesce("P", F.lit(0.0)) / F.col("C"))
    ranks.append(best(sides.select("id", ratio.alias("score")).where("score IS NOT NULL"), "HIGH_OPT_VOLUME_PUT_CALL_RATIO", by_score))
    combos = daily.join(instruments.where(F.col("sec_type") == "BAG").select("con_id"), "con_id", "left_semi")
    latest = combos.groupBy(F.col("con_id").alias("id")).agg(F.max("last").alias("last"), F.lit(None).cast("double").alias("score"))
    ranks.append(best(latest, "COMBO_LATEST_TRADE", [F.desc("last")]))
    return ranks[0].unionByName(ranks[1]).unionByName(ranks[2]).unionByName(ranks[3])
