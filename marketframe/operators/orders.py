"""Recorded orders, status events and executions: current state per order,
checks, brackets, child orders, one-cancels-all groups and fills with fees."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.functions.exprs import strip
from marketframe.operators.common import latest_by

#: Statuses of an order that is still working.
OPEN_STATUSES = ("PendingSubmit", "PreSubmitted", "Submitted")
#: Order types that need a limit price, and those that need a trigger (aux) price.
NEEDS_LIMIT = ("LMT", "STP LMT", "LOC", "LIT", "TRAIL LIMIT")
NEEDS_TRIGGER = ("STP", "STP LMT", "MIT", "LIT")
#: Valid order actions.
ACTIONS = ("BUY", "SELL", "SSHORT")


def clean_action(col: Column) -> Column:
    return F.upper(strip(col))


def latest_order_rows(order_log: DataFrame, key: str = "perm_id") -> DataFrame:
    """The latest order_log row per ``key`` by ts (ties: larger quantity, then limit price)."""
    return latest_by(order_log, [key], ["ts", "quantity", "limit_price"])


def latest_orders(order_events: DataFrame) -> DataFrame:
    """The last status record per perm_id by (ts, seq), with an open flag."""
    last = latest_by(order_events.select("perm_id", "order_id", "ts", "seq", "status", "filled", "remaining", "avg_fill_price"),
                     ["perm_id"], ["ts", "seq"])
    return last.select("perm_id", "order_id", "ts", "status", "filled", "remaining", "avg_fill_price",
                       F.col("status").isin(*OPEN_STATUSES).alias("open"))


def _hashable(order_log: DataFrame) -> DataFrame:
    """Map columns as sorted entry arrays, so whole rows can be compared and deduplicated."""
    return order_log.select(*[F.array_sort(F.map_entries(F.col(c))).alias(c) if c in ("algo_params", "attributes") else F.col(c)
                              for c in order_log.columns])


def validate_orders(order_log: DataFrame) -> DataFrame:
    """Every distinct order_log row with its sorted fault codes.

    no_limit, no_trigger, no_quantity, bad_action (not BUY/SELL/SSHORT after
    trimming and upper-casing, or written differently) and orphan (a parent
    id that no row carries as order_id).
    """
    rows = _hashable(order_log).distinct()
    ids = order_log.select(F.col("order_id").alias("parent_id")).distinct().withColumn("__known", F.lit(True))
    j = rows.join(ids, "parent_id", "left")
    ot = F.col("order_type")
    act = clean_action(F.col("action"))
    faults = F.array_compact(F.array(
        F.when(ot.isin(*NEEDS_LIMIT) & F.col("limit_price").isNull(), F.lit("no_limit")),
        F.when(ot.isin(*NEEDS_TRIGGER) & F.col("aux_price").isNull(), F.lit("no_trigger")),
        F.when(F.col("quantity").isNull() & F.col("cash_qty").isNull(), F.lit("no_quantity")),
        F.when(~act.isin(*ACTIONS) | (act != F.col("action")), F.lit("bad_action")),
        F.when((F.col("parent_id") != 0) & F.col("__known").isNull(), F.lit("orphan"))))
    return j.select("order_id", "perm_id", "ts", "order_type", F.array_sort(faults).alias("faults"))


def expand_brackets(order_log: DataFrame, profit: float, stop: float) -> DataFrame:
    """Three orders per entry intent: the limit parent, an opposite take-profit limit and an opposite stop.

    Intents are LMT rows without a parent (latest row per order_id) whose
    action is BUY, SELL or SSHORT (a sell).  Offsets are fractions of the limit price; only
    the stop transmits, so the bracket goes out as one.
    """
    intents = latest_order_rows(order_log.where((F.col("order_type") == "LMT") & (F.col("parent_id") == 0)), "order_id")
    intents = intents.withColumn("__act", clean_action(F.col("action"))).where(F.col("__act").isin(*ACTIONS))
    buy = F.col("__act") == "BUY"
    opposite = F.when(buy, F.lit("SELL")).otherwise(F.lit("BUY"))
    lim = F.col("limit_price")
    p_up = F.lit(Decimal(str(1 + profit)))
    p_dn = F.lit(Decimal(str(1 - profit)))
    s_dn = F.lit(Decimal(str(1 - stop)))
    s_up = F.lit(Decimal(str(1 + stop)))
    px = "decimal(28,8)"
    legs = F.array(
        F.struct(F.col("order_id").alias("order_id"), F.lit(0).cast("bigint").alias("parent_id"), F.col("__act").alias("action"),
                 F.lit("LMT").alias("order_type"), lim.cast(px).alias("price"), F.lit(False).alias("transmit")),
        F.struct((F.col("order_id") + 1).alias("order_id"), F.col("order_id").alias("parent_id"), opposite.alias("action"),
                 F.lit("LMT").alias("order_type"), F.when(buy, lim * p_up).otherwise(lim * p_dn).cast(px).alias("price"),
                 F.lit(False).alias("transmit")),
        F.struct((F.col("order_id") + 2).alias("order_id"), F.col("order_id").alias("parent_id"), opposite.alias("action"),
                 F.lit("STP").alias("order_type"), F.when(buy, lim * s_dn).otherwise(lim * s_up).cast(px).alias("price"),
                 F.lit(True).alias("transmit")))
    out = intents.select(F.explode(legs).alias("o"), "quantity")
    return out.select("o.order_id", "o.parent_id", "o.action", "o.order_type", "o.price", "quantity", "o.transmit")


def derive_child_orders(order_log: DataFrame, *, stop: float = 0.05, trigger: float = 0.02, adjusted_type: str = "STP LMT",
                        adjusted_stop: float = 0.01, hedge_currency: str | None = None, id_offset: int = 1_000_000_000) -> DataFrame:
    """Child orders attached to each working parent (latest row per order_id, no parent of its own).

    * an adjustable stop: opposite side, STP at ``stop`` below (buy) or above
      (sell) the parent's limit price; once the price moves ``trigger`` in
      the parent's favour it becomes ``adjusted_type`` at ``adjusted_stop``
      from the parent price;
    * with ``hedge_currency``, a zero-quantity FX hedge (MKT, same side).
    Child ids are the parent id plus ``id_offset`` (plus one more for the hedge).
    """
    parents = latest_order_rows(order_log.where(F.col("parent_id") == 0), "order_id")
    parents = parents.withColumn("__act", clean_action(F.col("action"))).where(
        F.col("__act").isin("BUY", "SELL") & F.col("limit_price").isNotNull())
    buy = F.col("__act") == "BUY"
    lim = F.col("limit_price").cast("decimal(28,8)")
    sign = F.when(buy, F.lit(1)).otherwise(F.lit(-1))

    def frac(x: float) -> Column:
        return F.lit(Decimal(str(x)))

    px = "decimal(28,8)"
    stop_row = F.struct(
        (F.col("order_id") + id_offset).alias("order_id"), F.col("order_id").alias("parent_id"),
        F.when(buy, F.lit("SELL")).otherwise(F.lit("BUY")).alias("action"), F.lit("STP").alias("order_type"),
        F.col("quantity").alias("quantity"), (lim - sign * lim * frac(stop)).cast(px).alias("aux_price"),
        (lim + sign * lim * frac(trigger)).cast(px).alias("trigger_price"), F.lit(adjusted_type).alias("adjusted_order_type"),
        (lim - sign * lim * frac(adjusted_stop)).cast(px).alias("adjusted_stop_price"),
        F.lit(None).cast("string").alias("hedge_type"), F.lit(None).cast("string").alias("hedge_currency"),
        F.lit(True).alias("transmit"))
    children = [stop_row]
    if hedge_currency:
        children.append(F.struct(
            (F.col("order_id") + id_offset + 1).alias("order_id"), F.col("order_id").alias("parent_id"),
            F.col("__act").alias("action"), F.lit("MKT").alias("order_type"), F.lit(Decimal(0)).cast("decimal(19,8)").alias("quantity"),
            F.lit(None).cast(px).alias("aux_price"), F.lit(None).cast(px).alias("trigger_price"),
            F.lit(None).cast("string").alias("adjusted_order_type"), F.lit(None).cast(px).alias("adjusted_stop_price"),
            F.lit("F").alias("hedge_type"), F.lit(hedge_currency).alias("hedge_currency"), F.lit(True).alias("transmit")))
    return parents.select(F.explode(F.array(*children)).alias("c")).select("c.*")


def tag_order_groups(order_log: DataFrame, order_events: DataFrame) -> DataFrame:
    """One-cancels-all groups: type, members and how many members filled."""
    orders = latest_order_rows(order_log).where(F.col("oca_group").isNotNull()).select("perm_id", "oca_group", "oca_type")
    status = latest_orders(order_events).select("perm_id", "status")
    j = orders.join(status, "perm_id", "left")
    return j.groupBy("oca_group").agg(
        F.max("oca_type").alias("oca_type"), F.count(F.lit(1)).alias("n_members"),
        F.sort_array(F.collect_list("perm_id")).alias("members"),
        F.count_if(F.col("status") == "Filled").alias("n_filled"))


def distinct_fills(executions: DataFrame) -> DataFrame:
    """One row per exec_id (the first by seq); the fee is the first one reported."""
    fee = F.min_by(F.struct("commission", "commission_currency"), F.when(F.col("commission").isNotNull(), F.col("seq")))
    others = [c for c in executions.columns if c not in ("exec_id", "commission", "commission_currency")]
    agg = executions.groupBy("exec_id").agg(F.min_by(F.struct(*others), "seq").alias("r"), fee.alias("f"))
    return agg.select("exec_id", *[F.col("r")[c].alias(c) for c in others],
                      F.col("f.commission").alias("commission"), F.col("f.commission_currency").alias("commission_currency"))


def fills_with_commissions(executions: DataFrame, account: str | None = None, con_id: int | None = None,
                           side: str | None = None, since=None) -> DataFrame:
    """Executions meeting the given filters, one per exec_id, with their fee (NULL if never reported)."""
    e = executions
    if account is not None:
        e = e.where(F.col("account") == account)
    if con_id is not None:
        e = e.where(F.col("con_id") == con_id)
    if side is not None:
        e = e.where(F.col("side") == side)
    if since is not None:
        e = e.where(F.col("ts") >= F.lit(since).cast("timestamp"))
    return distinct_fills(e).select("exec_id", "order_id", "account", "con_id", "ts", "side", "quantity", "price",
                                    "commission", "commission_currency")


def order_history(order_log: DataFrame, order_events: DataFrame, executions: DataFrame) -> dict[str, DataFrame]:
    """One current record per perm_id of order_log: order fields, latest status and fill totals.

    Also returns the status events whose perm_id order_log does not know.
    """
    orders = latest_order_rows(order_log).select("perm_id", "order_id", "account", "con_id", "action", "order_type", "quantity")
    status = latest_orders(order_events).select("perm_id", "status", "filled", "remaining")
    fills = distinct_fills(executions).groupBy("perm_id").agg(
        F.count(F.lit(1)).alias("n_fills"), F.sum("quantity").alias("fill_qty"),
        F.sum(F.col("quantity") * F.col("price")).alias("__notional"),
        F.when(F.count_if(F.col("commission").isNull()) == 0, F.sum("commission")).alias("commission"))
    j = orders.join(status, "perm_id", "left").join(fills, "perm_id", "left")
    out = j.select(
        "perm_id", "order_id", "account", "con_id", clean_action(F.col("action")).alias("action"), "order_type", "quantity",
        "status", "filled", "remaining", F.coalesce("n_fills", F.lit(0)).cast("bigint").alias("n_fills"),
        F.col("fill_qty").cast("decimal(19,8)").alias("fill_qty"),
        F.when(F.col("fill_qty") != 0, F.col("__notional").cast("double") / F.col("fill_qty").cast("double")).alias("avg_price"),
        F.col("commission").cast("decimal(18,8)").alias("commission"),
        F.coalesce(F.col("status").isin(*OPEN_STATUSES), F.lit(False)).alias("open"))
    unknown = order_events.join(order_log.select("perm_id").distinct(), "perm_id", "left_anti")
    return {"orders": out, "unknown_events": unknown}
