"""Stored results that later work starts from: requests for missing history, account histories,
listings to review and advisors' allocations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketframe.operators.accounts import account_history
from marketframe.operators.allocation import allocate_blocks
from marketframe.operators.catalog import reconcile_listings
from marketframe.operators.loading import history_gaps
from marketframe.plans.catalog import store_catalog
from marketframe.plans.loading import DAILY_BAR_LOAD_SQL, store_daily_bars
from marketframe.plans.params import last_day, max_ts
from marketframe.session import scratch_path
from marketframe.sources.store import path_exists, read_partitioned
from marketframe.sources.tables import SCHEMAS, Tables


def history_update_build_job(spark: SparkSession, root: str) -> DataFrame:
    """Requests that fill the gaps in all saved daily bars up to the day of the last answer, stored for the next load."""
    t, path = Tables(spark, root), scratch_path(spark, "history_update")
    bars = store_daily_bars(spark, t.bar_requests, t.bar_responses, t.load_ledger, f"{path}/warehouse", max_ts(t.bar_responses, "received_at"))["bars"]
    history_gaps(bars.where(F.col("bar_size") == "1 day"), last_day(t.bar_responses, "received_at")).write.parquet(f"{path}/requests")
    return spark.read.parquet(f"{path}/requests")


HISTORY_UPDATE_BUILD_SQL = f"""
WITH bars AS (SELECT DISTINCT con_id, basis, bar_start::DATE AS day FROM ({DAILY_BAR_LOAD_SQL}) WHERE bar_size = '1 day'),
as_of AS (SELECT max(received_at)::DATE AS d FROM bar_responses),
days AS (SELECT con_id, basis, unnest(generate_series(min(day)::TIMESTAMP, (SELECT d FROM as_of)::TIMESTAMP - INTERVAL 1 DAY, INTERVAL 1 DAY))::DATE AS day
         FROM bars GROUP BY con_id, basis),
marked AS (SELECT con_id, basis, day, bars.day IS NULL AS missing,
                  count(bars.day) OVER (PARTITION BY con_id, basis ORDER BY day) AS island
           FROM days LEFT JOIN bars USING (con_id, basis, day) WHERE isodow(day) < 6),
gaps AS (SELECT con_id, basis, min(day) AS first_day, max(day) AS last_day, count(*) AS n_days FROM marked WHERE missing GROUP BY con_id, basis, island)
SELECT row_number() OVER (ORDER BY con_id, basis, first_day)::BIGINT AS req_id, con_id, basis, first_day, last_day, n_days::BIGINT AS n_days,
       (last_day + 1)::TIMESTAMP AT TIME ZONE 'UTC' AS end_ts, (last_day - first_day + 1)::VARCHAR || ' D' AS duration
FROM gaps
"""

HISTORY_SCHEMA = T.StructType([*[T.StructField(n, T.StringType()) for n in ("account", "tag")], T.StructField("value", T.DecimalType(38, 8)),
                               T.StructField("change", T.DecimalType(38, 8)), T.StructField("n_unconverted", T.LongType()),
                               T.StructField("day", T.DateType())])


def update_account_history(messages: DataFrame, path: str) -> DataFrame:
    """Log new account ``messages`` and rewrite the days of the history at ``path`` that they change; returns the history.

    A late message changes its day and the silent ones after it.  Which days
    differ is told by one checksum a day, so all others stay as they are.
    """
    spark = messages.sparkSession
    messages.withColumn("day", F.to_date("ts")).write.mode("append").partitionBy("day").parquet(f"{path}-messages")
    log = read_partitioned(spark, f"{path}-messages", T.StructType([*SCHEMAS["account_values"], HISTORY_SCHEMA["day"]])).drop("day")
    history = account_history(log).select(*HISTORY_SCHEMA.names).checkpoint(eager=True)
    checksum = lambda df: df.groupBy("day").agg(F.sum(F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in HISTORY_SCHEMA.names])
                                                      .cast("decimal(38,0)")).alias("sum"))
    changed = checksum(history)
    if path_exists(spark, path):
        stored = checksum(read_partitioned(spark, path, HISTORY_SCHEMA)).withColumnRenamed("sum", "before")
        changed = changed.join(stored, "day", "left").where(~F.col("sum").eqNullSafe(F.col("before")))
    (history.join(changed.select("day"), "day", "left_semi").hint("rebalance", "day").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path))
    return read_partitioned(spark, path, HISTORY_SCHEMA).select("account", "tag", "day", "value", "change", "n_unconverted")


def account_history_build_job(spark: SparkSession, root: str) -> DataFrame:
    """Every account's values in US dollars day by day, stored by day."""
    return update_account_history(Tables(spark, root).account_values, scratch_path(spark, "account_history"))


ACCOUNT_HISTORY_BUILD_SQL = """
WITH m AS (SELECT DISTINCT ON (seq) *, ts::DATE AS day, try_cast(value AS DECIMAL(20,8)) AS amount FROM account_values),
n AS (SELECT * FROM m WHERE amount IS NOT NULL),
days AS (SELECT unnest(generate_series(min(ts)::DATE::TIMESTAMP, max(ts)::DATE::TIMESTAMP, INTERVAL 1 DAY))::DATE AS day FROM account_values),
amounts AS (SELECT d.day, account, tag, model, currency, arg_max(amount, (ts, seq)) AS amount
            FROM days d JOIN n ON n.day <= d.day WHERE tag <> 'ExchangeRate' GROUP BY ALL),
rates AS (SELECT d.day, currency, arg_max(amount, (ts, seq)) AS rate
          FROM days d JOIN n ON n.day <= d.day WHERE tag = 'ExchangeRate' AND currency IS NOT NULL GROUP BY ALL),
v AS (SELECT account, tag, day, round(sum(amount * rate::DECIMAL(17,10)), 8)::DECIMAL(38,8) AS value,
             count(*) FILTER (WHERE rate IS NULL) AS n_unconverted
      FROM amounts LEFT JOIN rates USING (day, currency) GROUP BY ALL)
SELECT account, tag, day, value, (value - lag(value) OVER (PARTITION BY account, tag ORDER BY day))::DECIMAL(38,8) AS change,
       n_unconverted::BIGINT AS n_unconverted
FROM v
"""


def listing_reconcile_build_job(spark: SparkSession, root: str) -> DataFrame:
    """The catalogue against the instrument master, stored by state, so new instruments and conflicts lie apart."""
    t, path = Tables(spark, root), scratch_path(spark, "listing_reconcile")
    catalog = store_catalog(spark, t.catalog_pages, f"{path}/catalog")["catalog"]
    reconcile_listings(catalog, t.instruments).write.partitionBy("state").parquet(f"{path}/states")
    return spark.read.parquet(f"{path}/states").select("con_id", "state", "n_listings", "listed_symbols", "master_symbols")


def advisor_allocation_build_job(spark: SparkSession, root: str) -> DataFrame:
    """Each account's share of every block order; orders that can't be split are stored beside them with the reason."""
    t, path = Tables(spark, root), scratch_path(spark, "advisor_allocation")
    for name, table in allocate_blocks(t.order_terms, t.order_log, t.executions, t.stored_documents).items():
        table.write.parquet(f"{path}/{name}")
    return spark.read.parquet(f"{path}/shares")
