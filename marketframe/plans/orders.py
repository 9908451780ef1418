"""Jobs over orders, status events and executions: order state, checks,
brackets, groups, fills, positions, profit and execution quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.operators import accounts as acct
from marketframe.operators import conditions
from marketframe.operators import execution as ex
from marketframe.operators import orders as ops
from marketframe.plans.params import max_ts
from marketframe.session import scratch_path
from marketframe.sources.store import read_partitioned, upsert_partitions
from marketframe.sources.tables import Tables

#: Number of perm_id buckets the order table is partitioned into.
ORDER_BUCKETS = 16


def latest_orders_job(spark: SparkSession, root: str) -> DataFrame:
    """Latest status of every order, with an open flag."""
    return ops.latest_orders(Tables(spark, root).order_events)


LATEST_ORDERS_SQL = """
SELECT perm_id, order_id, ts, status, filled, remaining, avg_fill_price,
       status IN ('PendingSubmit', 'PreSubmitted', 'Submitted') AS open
FROM (SELECT *, row_number() OVER (PARTITION BY perm_id ORDER BY ts DESC, seq DESC) AS rn FROM order_events) WHERE rn = 1
"""


def validate_orders_job(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct recorded order with its faults."""
    return ops.validate_orders(Tables(spark, root).order_log)


VALIDATE_ORDERS_SQL = """
WITH r AS (SELECT DISTINCT * FROM order_log),
ids AS (SELECT DISTINCT order_id FROM order_log)
SELECT order_id, perm_id, ts, order_type, list_sort(list_filter([
  CASE WHEN order_type IN ('LMT', 'STP LMT', 'LOC', 'LIT', 'TRAIL LIMIT') AND limit_price IS NULL THEN 'no_limit' END,
  CASE WHEN order_type IN ('STP', 'STP LMT', 'MIT', 'LIT') AND aux_price IS NULL THEN 'no_trigger' END,
  CASE WHEN quantity IS NULL AND cash_qty IS NULL THEN 'no_quantity' END,
  CASE WHEN upper(regexp_replace(action, '^\\s+|\\s+$', '', 'g')) NOT IN ('BUY', 'SELL', 'SSHORT')
         OR upper(regexp_replace(action, '^\\s+|\\s+$', '', 'g')) <> action THEN 'bad_action' END,
  CASE WHEN parent_id <> 0 AND parent_id NOT IN (SELECT order_id FROM ids) THEN 'orphan' END], lambda x: x IS NOT NULL)) AS faults
FROM r
"""

BRACKET_PROFIT = 0.25
BRACKET_STOP = 0.1


def expand_brackets_job(spark: SparkSession, root: str) -> DataFrame:
    """Brackets for every parentless limit order: take profit 25 %, stop 10 % away."""
    return ops.expand_brackets(Tables(spark, root).order_log, BRACKET_PROFIT, BRACKET_STOP)


EXPAND_BRACKETS_SQL = """
WITH i AS (
  SELECT *, upper(regexp_replace(action, '^\\s+|\\s+$', '', 'g')) AS act FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ts DESC, quantity DESC NULLS LAST, limit_price DESC NULLS LAST) AS rn
    FROM order_log WHERE order_type = 'LMT' AND parent_id = 0) WHERE rn = 1),
b AS (SELECT * FROM i WHERE act IN ('BUY', 'SELL', 'SSHORT'))
SELECT order_id, 0::BIGINT AS parent_id, act AS action, 'LMT' AS order_type, limit_price::DECIMAL(28,8) AS price, quantity, false AS transmit FROM b
UNION ALL
SELECT order_id + 1, order_id, CASE WHEN act = 'BUY' THEN 'SELL' ELSE 'BUY' END, 'LMT',
       (CASE WHEN act = 'BUY' THEN limit_price * 1.25 ELSE limit_price * 0.75 END)::DECIMAL(28,8), quantity, false FROM b
UNION ALL
SELECT order_id + 2, order_id, CASE WHEN act = 'BUY' THEN 'SELL' ELSE 'BUY' END, 'STP',
       (CASE WHEN act = 'BUY' THEN limit_price * 0.9 ELSE limit_price * 1.1 END)::DECIMAL(28,8), quantity, true FROM b
"""


def derive_child_orders_job(spark: SparkSession, root: str) -> DataFrame:
    """Adjustable stops and USD hedges attached to every working parent limit order."""
    return ops.derive_child_orders(Tables(spark, root).order_log, hedge_currency="USD")


def tag_order_groups_job(spark: SparkSession, root: str) -> DataFrame:
    """One-cancels-all groups with their members and fills."""
    t = Tables(spark, root)
    return ops.tag_order_groups(t.order_log, t.order_events)


_LATEST_ORDER_ROWS = """
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY perm_id ORDER BY ts DESC, quantity DESC NULLS LAST,
                                            limit_price DESC NULLS LAST) AS rn FROM order_log) WHERE rn = 1
"""

TAG_ORDER_GROUPS_SQL = f"""
WITH o AS ({_LATEST_ORDER_ROWS}),
s AS ({LATEST_ORDERS_SQL})
SELECT o.oca_group, max(o.oca_type) AS oca_type, count(*)::BIGINT AS n_members, list_sort(list(o.perm_id)) AS members,
       count(*) FILTER (WHERE s.status = 'Filled')::BIGINT AS n_filled
FROM o LEFT JOIN s USING (perm_id) WHERE o.oca_group IS NOT NULL GROUP BY o.oca_group
"""


def fills_with_commissions_job(spark: SparkSession, root: str) -> DataFrame:
    """Every execution once, with its fee."""
    return ops.fills_with_commissions(Tables(spark, root).executions)


_DISTINCT_FILLS = """
SELECT e.* EXCLUDE (commission, commission_currency), f.commission, f.commission_currency FROM
  (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY exec_id ORDER BY seq) AS rn FROM executions) WHERE rn = 1) e
  LEFT JOIN (SELECT exec_id, commission, commission_currency FROM (
      SELECT *, row_number() OVER (PARTITION BY exec_id ORDER BY seq) AS rn FROM executions WHERE commission IS NOT NULL) WHERE rn = 1) f
  USING (exec_id)
"""

FILLS_WITH_COMMISSIONS_SQL = f"""
SELECT exec_id, order_id, account, con_id, ts, side, quantity, price, commission, commission_currency FROM ({_DISTINCT_FILLS})
"""


def store_order_history(spark: SparkSession, t: Tables, path: str) -> dict[str, DataFrame]:
    """Merge the current record of every order into the order table by perm_id; report unknown events."""
    built = ops.order_history(t.order_log, t.order_events, t.executions)
    orders = built["orders"].withColumn("id_bucket", F.pmod(F.col("perm_id"), F.lit(ORDER_BUCKETS)))
    upsert_partitions(spark, orders, f"{path}/orders", ["perm_id"], ["id_bucket"])
    built["unknown_events"].write.mode("overwrite").parquet(f"{path}/unknown_events")
    stored = read_partitioned(spark, f"{path}/orders", orders.schema).drop("id_bucket")
    return {"orders": stored, "unknown_events": spark.read.parquet(f"{path}/unknown_events")}


def order_history_build_job(spark: SparkSession, root: str) -> DataFrame:
    """Current record of every order, stored into a fresh folder and read back."""
    return store_order_history(spark, Tables(spark, root), scratch_path(spark, "orders"))["orders"]


ORDER_HISTORY_BUILD_SQL = f"""
WITH o AS ({_LATEST_ORDER_ROWS}),
s AS ({LATEST_ORDERS_SQL}),
f AS (SELECT perm_id, count(*) AS n_fills, sum(quantity) AS fill_qty, sum(quantity * price) AS notional,
             CASE WHEN count(*) FILTER (WHERE commission IS NULL) = 0 THEN sum(commission) END AS commission
      FROM ({_DISTINCT_FILLS}) GROUP BY perm_id)
SELECT o.perm_id, o.order_id, o.account, o.con_id, upper(regexp_replace(o.action, '^\\s+|\\s+$', '', 'g')) AS action, o.order_type,
       o.quantity, s.status, s.filled, s.remaining, coalesce(f.n_fills, 0)::BIGINT AS n_fills, f.fill_qty::DECIMAL(19,8) AS fill_qty,
       CASE WHEN f.fill_qty <> 0 THEN f.notional::DOUBLE / f.fill_qty::DOUBLE END AS avg_price,
       f.commission::DECIMAL(18,8) AS commission, coalesce(s.status IN ('PendingSubmit', 'PreSubmitted', 'Submitted'), false) AS open
FROM o LEFT JOIN s USING (perm_id) LEFT JOIN f USING (perm_id)
"""


def positions_job(spark: SparkSession, root: str) -> DataFrame:
    """Positions, average cost and realized profit of every account, model and instrument."""
    return acct.positions(Tables(spark, root).executions)


def daily_pnl_job(spark: SparkSession, root: str) -> DataFrame:
    """Daily profit of every position."""
    t = Tables(spark, root)
    return acct.daily_pnl(t.executions, t.trades, t.instruments)


def value_portfolio_job(spark: SparkSession, root: str) -> DataFrame:
    """Every open position marked at the latest execution time."""
    t = Tables(spark, root)
    return acct.value_portfolio(t.executions, t.quotes, t.instruments, max_ts(t.executions))


def execution_benchmarks_job(spark: SparkSession, root: str) -> DataFrame:
    """Slippage of every filled order against arrival, VWAP, TWAP and close."""
    t = Tables(spark, root)
    return ex.execution_benchmarks(t.order_log, t.executions, t.trades, t.quotes)


def participation_rates_job(spark: SparkSession, root: str) -> DataFrame:
    """Market share of every filled algorithmic order against its volume cap."""
    t = Tables(spark, root)
    return ex.participation_rates(t.order_log, t.executions, t.trades)


def trailing_breaches_job(spark: SparkSession, root: str) -> DataFrame:
    """Trailing-stop levels and first breaches of every trailing order."""
    t = Tables(spark, root)
    return ex.trailing_breaches(t.order_log, t.trades)


def peg_deviation_job(spark: SparkSession, root: str) -> DataFrame:
    """Distance of every pegged or relative order's fills from their peg."""
    t = Tables(spark, root)
    return ex.peg_deviation(t.executions, t.order_log, t.quotes)


def reference_peg_deviation_job(spark: SparkSession, root: str) -> DataFrame:
    """Distance of every fill of an order pegged to another instrument from its implied price."""
    t = Tables(spark, root)
    return ex.reference_peg_deviation(t.executions, t.order_terms, t.order_log, t.instruments, t.quotes)


def store_activations(spark: SparkSession, t: Tables, path: str) -> DataFrame:
    """Merge the activation time of every order with conditions into the table at ``path`` by order_id."""
    active = conditions.conditional_orders(t.order_terms, t.order_log, t.trades, t.executions)
    active = active.withColumn("id_bucket", F.pmod(F.col("order_id"), F.lit(ORDER_BUCKETS)))
    upsert_partitions(spark, active, path, ["order_id"], ["id_bucket"])
    return read_partitioned(spark, path, active.schema).drop("id_bucket")


def conditional_order_build_job(spark: SparkSession, root: str) -> DataFrame:
    """When each conditional order's chain of conditions first held, replayed over all trades and fills."""
    return store_activations(spark, Tables(spark, root), scratch_path(spark, "activations"))
