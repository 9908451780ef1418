"""News headlines and articles: one archive row per article and ranked
headline queries per instrument."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from marketframe.functions.exprs import strip
from marketframe.operators.asof import asof_join, running_totals
from marketframe.operators.common import distinct_by


def news_archive(news: DataFrame) -> DataFrame:
    """One row per article: fields of its earliest row (on equal times the row with a body wins),
    the sorted instruments it is tagged to, and whether it is a bulletin (no instrument at all)."""
    first = F.min_by(F.struct("provider", "ts", "headline", "article_type", "article_text"),
                     F.struct("ts", F.col("article_text").isNull(), "provider", "headline"))
    agg = news.groupBy("article_id").agg(
        first.alias("f"),
        F.sort_array(F.collect_set("con_id")).alias("con_ids"),
        (F.count("con_id") == 0).alias("bulletin"))
    return agg.select("article_id", F.col("f.provider").alias("provider"), F.col("f.ts").alias("ts"),
                      strip(F.col("f.headline")).alias("headline"), F.col("f.article_type").alias("article_type"),
                      F.col("f.article_text").alias("article_text"), "con_ids", "bulletin")


def historical_news(news: DataFrame, con_ids: Sequence[int] | None = None, providers: Sequence[str] | None = None,
                    start=None, end=None, k: int = 10, with_body: bool = False) -> DataFrame:
    """Per instrument, the k newest headlines in [start, end) from the given providers, with has_more.

    ``None`` for a list means no restriction.  One row per (con_id,
    article_id), from its earliest row.
    """
    n = news.where(F.col("con_id").isNotNull())
    if con_ids is not None:
        n = n.where(F.col("con_id").isin(list(con_ids)))
    if providers is not None:
        n = n.where(F.col("provider").isin(list(providers)))
    if start is not None:
        n = n.where(F.col("ts") >= F.lit(start).cast("timestamp"))
    if end is not None:
        n = n.where(F.col("ts") < F.lit(end).cast("timestamp"))
    one = n.groupBy("con_id", "article_id").agg(
        F.min_by(F.struct("ts", "provider", "headline", "article_text"),
                 F.struct("ts", F.col("article_text").isNull(), "provider", "headline")).alias("f"))
    one = one.select("con_id", "article_id", "f.*")
    w = Window.partitionBy("con_id").orderBy(F.desc("ts"), F.asc("article_id"))
    counts = one.groupBy("con_id").agg(F.count(F.lit(1)).alias("__n"))
    newest = one.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= k)
    counted = newest.join(counts, "con_id")
    body = F.col("article_text") if with_body else F.lit(None).cast("string")
    return counted.select(
        "con_id", "article_id", "ts", "provider", "headline", (F.col("__n") > k).alias("has_more"), body.alias("body"))


def news_reactions(news: DataFrame, trades: DataFrame, horizon_seconds: int = 3600) -> DataFrame:
    """Price move and traded volume of each tagged instrument within ``horizon_seconds`` after an article.

    Trades carry running totals, so both ends of an article's window are
    lookups of one trade each, however many trades lie between them.
    """
    tagged = news.where(F.col("con_id").isNotNull()).groupBy("article_id", "con_id").agg(F.min("ts").alias("ts"))
    end = F.col("ts") + F.expr(f"INTERVAL {int(horizon_seconds)} SECOND")
    points = tagged.select("article_id", "con_id", "ts", F.explode(F.array(
        F.struct(F.lit(False).alias("is_end"), F.col("ts").alias("at")), F.struct(F.lit(True).alias("is_end"), end.alias("at")))).alias("p"))
    points = points.select("article_id", "con_id", "ts", "p.is_end", "p.at")
    t = distinct_by(trades.where(F.col("con_id").isNotNull()).select("con_id", "ts", "seq", "price", "size"), "seq")
    t = running_totals(t.withColumn("size", F.coalesce("size", F.lit(0))).withColumn("one", F.lit(1)), ["con_id"], ["ts", "seq"],
                       {"sum_size": "size", "sum_trades": "one"})
    found = asof_join(points, t, ["con_id"], left_ts="at", right_cols=["price", "sum_size", "sum_trades"], prefix="t_")
    side = lambda is_end, name: F.max(F.when(F.col("is_end") == is_end, F.col(name)))
    both = found.groupBy("article_id", "con_id", "ts").agg(
        side(False, "t_price").alias("before"), side(True, "t_price").alias("last"), side(True, "t_ts").alias("last_ts"),
        *[(F.coalesce(side(True, c), F.lit(0)) - F.coalesce(side(False, c), F.lit(0))).alias(c) for c in ("t_sum_size", "t_sum_trades")])
    both = both.withColumn("after", F.when(F.col("last_ts") > F.col("ts"), F.col("last")))
    move = F.when(F.col("before") != 0, F.col("after").cast("double") / F.col("before").cast("double") - 1)
    return both.select("article_id", "con_id", "ts", "before", "after", move.alias("move"),
                       F.col("t_sum_size").cast("decimal(29,8)").alias("volume"), F.col("t_sum_trades").cast("long").alias("n_trades"))
