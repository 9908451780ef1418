"""Jobs over news and order-book depth."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.operators import book
from marketframe.operators import news as ops
from marketframe.plans.params import max_ts
from marketframe.session import scratch_path
from marketframe.sources.store import read_partitioned, upsert_partitions
from marketframe.sources.tables import Tables

NEWS_K = 5
#: Number of article buckets the news archive is partitioned into.
ARTICLE_BUCKETS = 16


def historical_news_job(spark: SparkSession, root: str) -> DataFrame:
    """The five newest headlines of every instrument, with bodies and a has_more flag."""
    return ops.historical_news(Tables(spark, root).news, k=NEWS_K, with_body=True)


HISTORICAL_NEWS_SQL = f"""
WITH one AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY con_id, article_id
                                              ORDER BY ts, article_text IS NULL, provider, headline) AS rn
                 FROM news WHERE con_id IS NOT NULL) WHERE rn = 1),
r AS (SELECT *, row_number() OVER (PARTITION BY con_id ORDER BY ts DESC, article_id) AS k,
             count(*) OVER (PARTITION BY con_id) AS n FROM one)
SELECT con_id, article_id, ts, provider, headline, n > {NEWS_K} AS has_more, article_text AS body FROM r WHERE k <= {NEWS_K}
"""


def store_news_archive(spark: SparkSession, news: DataFrame, path: str) -> DataFrame:
    """Merge one row per article into the archive by article_id; a rerun adds no duplicates."""
    rows = ops.news_archive(news).withColumn("id_bucket", F.pmod(F.xxhash64("article_id"), F.lit(ARTICLE_BUCKETS)))
    upsert_partitions(spark, rows, path, ["article_id"], ["id_bucket"])
    return read_partitioned(spark, path, rows.schema).drop("id_bucket")


def news_archive_load_job(spark: SparkSession, root: str) -> DataFrame:
    """Every article once, stored into a fresh archive folder and read back."""
    return store_news_archive(spark, Tables(spark, root).news, scratch_path(spark, "news_archive"))


NEWS_ARCHIVE_LOAD_SQL = r"""
WITH f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY article_id ORDER BY ts, article_text IS NULL, provider, headline) AS rn
                          FROM news) WHERE rn = 1),
c AS (SELECT article_id, list_sort(list_distinct(list(con_id))) AS con_ids, count(con_id) = 0 AS bulletin FROM news GROUP BY article_id)
SELECT f.article_id, f.provider, f.ts, regexp_replace(f.headline, '^\s+|\s+$', '', 'g') AS headline, f.article_type, f.article_text,
       c.con_ids, c.bulletin
FROM f JOIN c USING (article_id)
"""

BOOK_LEVELS = 5


def order_book_job(spark: SparkSession, root: str) -> DataFrame:
    """Five levels per side of every book just after the last recorded delta, stored with each book's skipped deltas."""
    depth, path = Tables(spark, root).depth, scratch_path(spark, "order_book")
    as_of = max_ts(depth) + dt.timedelta(microseconds=1)
    for name, table in book.order_book(depth, BOOK_LEVELS, as_of).items():
        table.write.parquet(f"{path}/{name}")
    return spark.read.parquet(f"{path}/levels")


def news_reactions_job(spark: SparkSession, root: str) -> DataFrame:
    """Price move and volume of every tagged instrument in the hour after each article."""
    t = Tables(spark, root)
    return ops.news_reactions(t.news, t.trades)


NEWS_REACTIONS_SQL = """
WITH n AS (SELECT article_id, con_id, min(ts) AS ts FROM news WHERE con_id IS NOT NULL GROUP BY ALL),
t AS (SELECT DISTINCT ON (seq) con_id, ts AS traded, seq, price, size FROM trades),
b AS (SELECT article_id, con_id, arg_max(price, (traded, seq)) AS before FROM n JOIN t USING (con_id) WHERE traded <= ts GROUP BY ALL),
a AS (SELECT article_id, con_id, arg_max(price, (traded, seq)) AS after, sum(size) AS volume, count(*) AS n_trades
      FROM n JOIN t USING (con_id) WHERE traded > ts AND traded <= ts + INTERVAL 1 HOUR GROUP BY ALL)
SELECT article_id, con_id, ts, before, after, CASE WHEN before <> 0 THEN after::DOUBLE / before::DOUBLE - 1 END AS move,
       coalesce(volume, 0)::DECIMAL(29,8) AS volume, coalesce(n_trades, 0)::BIGINT AS n_trades
FROM n LEFT JOIN b USING (article_id, con_id) LEFT JOIN a USING (article_id, con_id)
"""
