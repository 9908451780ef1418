"""Jobs over recorded ticks: bars, lookbacks, tick views, prevailing quotes,
spreads, price grids, sessions, local times and snapshots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.operators import bars as bar_ops
from marketframe.operators import ticks as tick_ops
from marketframe.plans.params import day_after_last, max_ts
from marketframe.session import scratch_path
from marketframe.sources.store import read_partitioned
from marketframe.sources.tables import Tables

TICK_BAR_SIZE = "1 minute"


def store_tick_bars(spark: SparkSession, trades: DataFrame, bar_size: str, path: str, days=None) -> DataFrame:
    """Write trade bars below ``path`` by bar size and UTC day; returns the stored table.

    With ``days`` only those days are rebuilt, from all their trades, and
    dynamic partition overwrite replaces exactly those day folders, so late
    trades for a stored day rewrite that day only.
    """
    t = trades
    if days is not None:
        t = t.where(F.to_date("ts").isin(list(days)))
    bars = bar_ops.make_bars(t, bar_size)
    out = bars.withColumn("bar_size", F.lit(bar_size)).withColumn("day", F.to_date("bar_start"))
    (out.hint("rebalance", "bar_size", "day").sortWithinPartitions("con_id", "bar_start")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bar_size", "day").parquet(path))
    return read_partitioned(spark, path, out.schema)


def tick_bar_build_job(spark: SparkSession, root: str) -> DataFrame:
    """One-minute trade bars of all recorded trades, stored by bar size and day."""
    t = Tables(spark, root)
    stored = store_tick_bars(spark, t.trades, TICK_BAR_SIZE, scratch_path(spark, "tick_bars"))
    return stored.where(F.col("bar_size") == TICK_BAR_SIZE).select(*bar_ops.BAR_COLUMNS)


def _bars_sql(seconds: int) -> str:
    return f"""
WITH t AS (SELECT DISTINCT ON (seq) * FROM trades WHERE size IS NOT NULL),
b AS (SELECT con_id, to_timestamp((epoch_us(ts) - epoch_us(ts) % {seconds * 1_000_000}) / 1e6) AS bar_start, ts, seq, price, size FROM t)
SELECT con_id, bar_start, first(price ORDER BY ts, seq) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY ts, seq) AS close, sum(size)::DECIMAL(29,8) AS volume,
       sum(price * size)::DECIMAL(38,16) AS notional,
       CASE WHEN sum(size) <> 0 THEN sum(price * size)::DOUBLE / sum(size)::DOUBLE END AS wap,
       count(*)::BIGINT AS trade_count
FROM b GROUP BY con_id, bar_start
"""


TICK_BAR_BUILD_SQL = _bars_sql(60)


def resample_bars_job(spark: SparkSession, root: str) -> DataFrame:
    """Daily bars resampled from one-minute trade bars."""
    t = Tables(spark, root)
    return bar_ops.resample_bars(bar_ops.make_bars(t.trades, TICK_BAR_SIZE), "1 day")


RESAMPLE_BARS_SQL = _bars_sql(86400)


def midpoint_bars_job(spark: SparkSession, root: str) -> DataFrame:
    """Hourly bars of quote midpoints."""
    return bar_ops.midpoint_bars(Tables(spark, root).quotes, "1 hour")


MIDPOINT_BARS_SQL = """
WITH q AS (SELECT DISTINCT ON (seq) * FROM quotes WHERE bid IS NOT NULL AND ask IS NOT NULL),
m AS (SELECT con_id, to_timestamp((epoch_us(ts) - epoch_us(ts) % 3600000000) / 1e6) AS bar_start, ts, seq,
             ((bid + ask) * 0.5)::DECIMAL(19,9) AS mid FROM q)
SELECT con_id, bar_start, first(mid ORDER BY ts, seq) AS open, max(mid) AS high, min(mid) AS low,
       last(mid ORDER BY ts, seq) AS close, count(*)::BIGINT AS n
FROM m GROUP BY con_id, bar_start
"""


def head_timestamps_job(spark: SparkSession, root: str) -> DataFrame:
    """Earliest recorded trade and quote per instrument."""
    t = Tables(spark, root)
    return bar_ops.head_timestamps(t.trades, t.quotes)


HEAD_TIMESTAMPS_SQL = """
SELECT con_id, 'TRADES' AS basis, min(ts) AS head_ts FROM trades GROUP BY con_id
UNION ALL
SELECT con_id, 'BID_ASK' AS basis, min(ts) AS head_ts FROM quotes GROUP BY con_id
"""

HISTOGRAM_DAYS = 7


def price_histogram_job(spark: SparkSession, root: str) -> DataFrame:
    """Traded size by price over the last seven days of trading."""
    t = Tables(spark, root)
    return bar_ops.price_histogram(t.trades, day_after_last(t.trades), HISTOGRAM_DAYS)


PRICE_HISTOGRAM_SQL = f"""
WITH e AS (SELECT (max(ts)::DATE + 1)::TIMESTAMPTZ AS hi FROM trades),
t AS (SELECT DISTINCT ON (seq) * FROM trades, e
      WHERE ts >= e.hi - INTERVAL {HISTOGRAM_DAYS} DAY AND ts < e.hi AND size IS NOT NULL)
SELECT con_id, price, sum(size)::DECIMAL(29,8) AS size, count(*)::BIGINT AS n_trades FROM t GROUP BY con_id, price
"""

HISTORY_DURATION = "1 W"


def history_window_job(spark: SparkSession, root: str) -> DataFrame:
    """Trades of the week up to the latest trade (open-ended lookback from the latest trade time)."""
    t = Tables(spark, root)
    return tick_ops.history_window(t.trades, HISTORY_DURATION, end=None, as_of=max_ts(t.trades))


HISTORY_WINDOW_SQL = """
SELECT DISTINCT ON (seq) con_id, ts, seq, price, size FROM trades
WHERE ts >= (SELECT max(ts) FROM trades) - INTERVAL 7 DAY
"""


def select_ticks_job(spark: SparkSession, root: str) -> DataFrame:
    """The Last view: reported trades with their flags."""
    t = Tables(spark, root)
    return tick_ops.select_ticks(t.trades, t.quotes, "Last")


SELECT_TICKS_SQL = """
SELECT DISTINCT ON (seq) con_id, ts, seq, price::DECIMAL(19,9) AS price, size, NULL::DECIMAL(18,8) AS bid,
       NULL::DECIMAL(18,8) AS ask, NULL::DECIMAL(19,8) AS bid_size, NULL::DECIMAL(19,8) AS ask_size, past_limit, unreported
FROM trades WHERE NOT unreported
"""

PREVAILING_TOLERANCE = 300


def prevailing_quotes_job(spark: SparkSession, root: str) -> DataFrame:
    """Every trade with the quote standing at its time (quotes up to five minutes old)."""
    t = Tables(spark, root)
    return tick_ops.prevailing_quotes(t.trades, t.quotes, PREVAILING_TOLERANCE)


def _asof_sql(tolerance_us: int) -> str:
    return f"""
WITH t AS (SELECT DISTINCT ON (seq) con_id, ts, seq, price, size FROM trades),
q AS (SELECT DISTINCT ON (seq) con_id, ts, seq, bid, ask FROM quotes),
u AS (
  SELECT con_id, ts, 1 AS side, seq, price, size, NULL::STRUCT(q_seq BIGINT, q_ts TIMESTAMPTZ, bid DECIMAL(18,8), ask DECIMAL(18,8)) AS qs FROM t
  UNION ALL
  SELECT con_id, ts, 0 AS side, seq, NULL, NULL, struct_pack(q_seq := seq, q_ts := ts, bid := bid, ask := ask) FROM q),
f AS (
  SELECT *, last_value(qs IGNORE NULLS) OVER (PARTITION BY con_id ORDER BY ts, side, seq
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS m
  FROM u),
a AS (
  SELECT seq, con_id, ts, price, size,
         CASE WHEN epoch_us(ts) - epoch_us(m.q_ts) <= {tolerance_us} THEN m END AS m
  FROM f WHERE side = 1)
"""


PREVAILING_QUOTES_SQL = _asof_sql(PREVAILING_TOLERANCE * 1_000_000) + """
SELECT seq, con_id, ts, price, m.q_seq AS quote_seq, m.q_ts AS quote_ts, m.bid AS bid, m.ask AS ask FROM a
"""


def effective_spreads_job(spark: SparkSession, root: str) -> DataFrame:
    """Daily effective and quoted spreads of every instrument (quotes up to 60 s old)."""
    t = Tables(spark, root)
    return tick_ops.effective_spreads(t.trades, t.quotes, 60)


EFFECTIVE_SPREADS_SQL = _asof_sql(60_000_000) + """
, k AS (
  SELECT con_id, ts::DATE AS day, size::DOUBLE AS s, price::DOUBLE AS p, m.bid::DOUBLE AS b, m.ask::DOUBLE AS x
  FROM a WHERE m.bid IS NOT NULL AND m.ask IS NOT NULL AND m.ask >= m.bid AND m.bid + m.ask > 0 AND size IS NOT NULL)
SELECT con_id, day, count(*)::BIGINT AS n,
       round(sum(s * (2.0 * abs(p - (b + x) / 2) / ((b + x) / 2) * 10000)) / sum(s), 6) AS effective_bps,
       round(sum(s * ((x - b) / ((b + x) / 2) * 10000)) / sum(s), 6) AS quoted_bps
FROM k GROUP BY con_id, day
"""


def check_price_increments_job(spark: SparkSession, root: str) -> DataFrame:
    """Trade prices checked against the default increment bands."""
    return tick_ops.check_price_increments(Tables(spark, root).trades)


CHECK_PRICE_INCREMENTS_SQL = """
WITH t AS (SELECT DISTINCT ON (seq) seq, con_id, price FROM trades),
b AS (
  SELECT *, CASE WHEN price >= 1 THEN 1 WHEN price >= 0 THEN 0 END::DECIMAL(18,8) AS edge,
            CASE WHEN price >= 1 THEN 0.01 WHEN price >= 0 THEN 0.0001 END::DECIMAL(18,8) AS increment
  FROM t),
n AS (SELECT *, CAST((price - edge) * 100000000 AS HUGEINT) AS num, CAST(increment * 100000000 AS HUGEINT) AS den FROM b)
SELECT seq, con_id, price, increment, num % den = 0 AS on_grid,
       (edge + ((2 * num + den) // (2 * den)) * increment)::DECIMAL(18,8) AS rounded
FROM n
"""


def regular_hours_ticks_job(spark: SparkSession, root: str) -> DataFrame:
    """Trades inside their exchange's regular session, with the local trading date."""
    t = Tables(spark, root)
    return tick_ops.regular_hours_ticks(t.trades, t.instruments)


REGULAR_HOURS_TICKS_SQL = """
WITH z AS (SELECT con_id, first(time_zone ORDER BY exchange, symbol) AS zone FROM instruments
           WHERE time_zone IS NOT NULL GROUP BY con_id),
t AS (SELECT DISTINCT ON (seq) seq, con_id, ts FROM trades),
l AS (SELECT t.*, timezone(z.zone, t.ts) AS lt FROM t JOIN z USING (con_id))
SELECT seq, con_id, ts, lt::DATE AS trading_date FROM l
WHERE isodow(lt) BETWEEN 1 AND 5 AND lt::TIME >= TIME '09:30:00' AND lt::TIME < TIME '16:00:00'
"""


def localize_times_job(spark: SparkSession, root: str) -> DataFrame:
    """Trade times as wall-clock times of each instrument's zone."""
    t = Tables(spark, root)
    return tick_ops.localize_times(t.trades, t.instruments)


LOCALIZE_TIMES_SQL = """
WITH z AS (SELECT con_id, min(time_zone) AS zone FROM instruments WHERE time_zone IS NOT NULL GROUP BY con_id),
t AS (SELECT DISTINCT ON (seq) seq, con_id, ts FROM trades)
SELECT t.seq, t.con_id, t.ts, z.zone, CASE WHEN z.zone IS NOT NULL THEN timezone(z.zone, t.ts) END AS local_ts
FROM t LEFT JOIN z USING (con_id)
"""

TICKS_N = 5


def historical_ticks_job(spark: SparkSession, root: str) -> DataFrame:
    """The last five trades per instrument before the latest trade time."""
    t = Tables(spark, root)
    return tick_ops.historical_ticks(t.trades, TICKS_N, end=max_ts(t.trades))


HISTORICAL_TICKS_SQL = f"""
WITH t AS (SELECT DISTINCT ON (seq) con_id, ts, seq, price, size FROM trades WHERE ts < (SELECT max(ts) FROM trades)),
r AS (SELECT *, row_number() OVER (PARTITION BY con_id ORDER BY ts DESC, seq DESC) AS rn FROM t)
SELECT con_id, (row_number() OVER (PARTITION BY con_id ORDER BY ts, seq))::INTEGER AS rank_no, ts, seq, price, size
FROM r WHERE rn <= {TICKS_N}
"""


def quote_snapshot_job(spark: SparkSession, root: str) -> DataFrame:
    """Live snapshot of every quote and trade field at the latest quote time."""
    t = Tables(spark, root)
    return tick_ops.quote_snapshot(t.quotes, t.trades, max_ts(t.quotes), 0)


QUOTE_SNAPSHOT_SQL = """
WITH c AS (SELECT max(ts) AS cut FROM quotes),
v AS (
  SELECT con_id, ts, seq, 'bid' AS field, bid::DECIMAL(19,8) AS value FROM quotes UNION ALL
  SELECT con_id, ts, seq, 'ask', ask::DECIMAL(19,8) FROM quotes UNION ALL
  SELECT con_id, ts, seq, 'bid_size', bid_size FROM quotes UNION ALL
  SELECT con_id, ts, seq, 'ask_size', ask_size FROM quotes UNION ALL
  SELECT con_id, ts, seq, 'last', price::DECIMAL(19,8) FROM trades UNION ALL
  SELECT con_id, ts, seq, 'last_size', size FROM trades),
r AS (SELECT *, row_number() OVER (PARTITION BY con_id, field ORDER BY ts DESC, seq DESC) AS rn
      FROM v, c WHERE value IS NOT NULL AND ts <= c.cut)
SELECT con_id, field, value, ts FROM r WHERE rn = 1
"""


def combo_quotes_job(spark: SparkSession, root: str) -> DataFrame:
    """Bid and ask of every multi-leg instrument at the latest quote time."""
    t = Tables(spark, root)
    return tick_ops.combo_quotes(t.instruments, t.quotes, max_ts(t.quotes))


COMBO_QUOTES_SQL = """
WITH bags AS (SELECT con_id, first(legs ORDER BY exchange) AS legs FROM instruments WHERE sec_type = 'BAG' GROUP BY con_id),
lq AS (SELECT con_id, bid, ask FROM (
         SELECT *, row_number() OVER (PARTITION BY con_id ORDER BY ts DESC, seq DESC) AS rn FROM quotes
         WHERE ts <= (SELECT max(ts) FROM quotes)) WHERE rn = 1),
legs AS (SELECT con_id, unnest(legs) AS leg FROM bags),
terms AS (
  SELECT l.con_id,
         CASE WHEN upper(l.leg.action) = 'BUY' THEN l.leg.ratio * q.bid ELSE -l.leg.ratio * q.ask END AS bt,
         CASE WHEN upper(l.leg.action) = 'BUY' THEN l.leg.ratio * q.ask ELSE -l.leg.ratio * q.bid END AS a_term
  FROM legs l LEFT JOIN lq q ON q.con_id = l.leg.con_id),
agg AS (SELECT con_id, count(*) AS n, count(*) FILTER (WHERE bt IS NULL) AS nb, count(*) FILTER (WHERE a_term IS NULL) AS na,
               sum(bt) AS b, sum(a_term) AS a FROM terms GROUP BY con_id)
SELECT g.con_id, coalesce(len(g.legs), 0)::INTEGER AS n_legs,
       CASE WHEN a.nb = 0 AND a.n > 0 THEN a.b END::DECIMAL(28,8) AS bid,
       CASE WHEN a.na = 0 AND a.n > 0 THEN a.a END::DECIMAL(28,8) AS ask
FROM bags g LEFT JOIN agg a USING (con_id)
"""


def historical_quotes_job(spark: SparkSession, root: str) -> DataFrame:
    """The last five midpoints per instrument before the latest quote time."""
    t = Tables(spark, root)
    return tick_ops.historical_quotes(t.quotes, "MIDPOINT", TICKS_N, end=max_ts(t.quotes))


HISTORICAL_QUOTES_SQL = f"""
WITH q AS (SELECT DISTINCT ON (seq) con_id, ts, seq, ((bid + ask)::DECIMAL(20,9) * 0.5)::DECIMAL(19,9) AS midpoint FROM quotes
           WHERE ts < (SELECT max(ts) FROM quotes) AND bid IS NOT NULL AND ask IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY con_id ORDER BY ts DESC, seq DESC) AS rn FROM q)
SELECT con_id, (row_number() OVER (PARTITION BY con_id ORDER BY ts, seq))::INTEGER AS rank_no, ts, seq, NULL AS bid, NULL AS ask,
       NULL AS bid_size, NULL AS ask_size, midpoint
FROM r WHERE rn <= {TICKS_N}
"""


def frozen_snapshot_job(spark: SparkSession, root: str) -> DataFrame:
    """Every quote and trade field as its exchange last closed, seen from the latest quote time."""
    t = Tables(spark, root)
    return tick_ops.frozen_snapshot(t.quotes, t.trades, t.instruments, t.exchange_hours, max_ts(t.quotes))


FROZEN_SNAPSHOT_SQL = """
WITH now AS (SELECT max(ts) AS t FROM quotes),
days AS (SELECT unnest(generate_series((SELECT t::DATE FROM now) - INTERVAL 200 DAY, (SELECT t::DATE FROM now) + INTERVAL 1 DAY, INTERVAL 1 DAY))::DATE AS day),
held AS (SELECT exchange, (day + opens::TIME) AT TIME ZONE time_zone AS a,
                (day + closes::TIME + CASE WHEN closes <= opens THEN INTERVAL 1 DAY ELSE INTERVAL 0 DAY END) AT TIME ZONE time_zone AS b
         FROM exchange_hours, days WHERE isodow(day) = weekday AND NOT coalesce(list_contains(holidays, day), false)),
shut AS (SELECT exchange, max(b) FILTER (WHERE b <= t) AS cut FROM held, now GROUP BY exchange HAVING NOT bool_or(a <= t AND b > t)),
home AS (SELECT con_id, min(primary_exchange) AS exchange FROM instruments GROUP BY con_id),
cuts AS (SELECT con_id, cut FROM home JOIN shut USING (exchange) WHERE cut IS NOT NULL),
f AS (SELECT con_id, ts, seq, unnest(['bid', 'ask', 'bid_size', 'ask_size']) AS field,
             unnest([bid::DECIMAL(19,8), ask::DECIMAL(19,8), bid_size, ask_size]) AS value FROM quotes
      UNION ALL SELECT con_id, ts, seq, unnest(['last', 'last_size']), unnest([price::DECIMAL(19,8), size]) FROM trades)
SELECT con_id, field, arg_max(value, (ts, seq)) AS value, max(ts) AS ts, any_value(cut) IS NOT NULL AS frozen
FROM f LEFT JOIN cuts USING (con_id), now WHERE value IS NOT NULL AND ts <= coalesce(cut, t) GROUP BY con_id, field
"""
