"""Execution quality of recorded orders: slippage against benchmarks, market
participation, trailing-stop breaches and distance from pegged prices.

Sums over an order's time window come from running totals of the
instrument's trades, read at both ends of the window with as-of lookups, so
no order is ever joined with all the trades of its window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from marketframe.functions.exprs import bucket_id, right_code, side_sign
from marketframe.llm.groups import stored
from marketframe.operators.asof import BUCKET_SECONDS, asof_join, running_totals, with_next_time
from marketframe.operators.common import distinct_by
from marketframe.operators.orders import clean_action, distinct_fills, latest_order_rows


def trade_totals(trades: DataFrame, *, prices: bool = True) -> DataFrame:
    """Distinct trades with running totals per instrument in (ts, seq) order: volume, notional and
    the time-weighted price integral up to each trade.  A trade without a size has volume 0.

    The totals are stored, as every lookup in them would otherwise shuffle all trades anew.
    Without ``prices`` they hold the volume only."""
    t = distinct_by(trades.select("con_id", "ts", "seq", "price", F.coalesce("size", F.lit(0).cast(trades.schema["size"].dataType)).alias("size")), "seq")
    # Joins drop missing keys from one side only; dropped here, both sides can share one shuffle.
    t = t.withColumn("bucket", bucket_id(F.col("ts"), BUCKET_SECONDS)).where("con_id IS NOT NULL AND bucket IS NOT NULL")
    if not prices:
        t = running_totals(t.drop("price"), ["con_id"], ["ts", "seq"], {"cum_vol": "size"}, bucket="bucket", last_per_ts=True)
        return stored(t.drop("bucket", "size"), "trade-volumes")
    t = with_next_time(t, ["con_id"], bucket="bucket")
    stood = (F.unix_micros(F.coalesce("next_ts", "ts")) - F.unix_micros("ts")).cast("double") / 1e6
    t = t.withColumn("__pv", F.col("price") * F.col("size")).withColumn("__tw", F.col("price").cast("double") * stood)
    t = running_totals(t, ["con_id"], ["ts", "seq"], {"cum_vol": "size", "cum_pv": "__pv", "cum_tw": "__tw"}, bucket="bucket")
    return stored(t.drop("bucket", "size", "__pv", "__tw"), "trade-totals")


def window_sums(windows: DataFrame, totals: DataFrame) -> DataFrame:
    """For distinct rows with (con_id, w_start, w_end): volume, notional and time-weighted price over
    trades with w_start <= ts <= w_end; only the volume if ``totals`` hold no prices."""
    cols = [c for c in ("ts", "price", "next_ts", "cum_vol", "cum_pv", "cum_tw") if c in totals.columns]
    # Both ends of a window are looked up at once: its last trade, and the last one before it.
    ends = windows.withColumn("__last", F.explode(F.array(F.lit(True), F.lit(False)))).withColumn(
        "__at", F.when(F.col("__last"), F.col("w_end")).otherwise(F.col("w_start") - F.expr("INTERVAL 1 MICROSECOND")))
    found = asof_join(ends, totals, ["con_id"], left_ts="__at", right_cols=cols, prefix="t_")
    hit = F.struct(*[F.col(f"t_{c}").alias(c) for c in cols])
    both = found.groupBy(*windows.columns).agg(F.max(F.when(F.col("__last"), hit)).alias("e"), F.max(F.when(~F.col("__last"), hit)).alias("s"))
    both = both.select(*windows.columns, *[F.col(f"{end}.{c}").alias(f"{end}_{c}") for end in ("e", "s") for c in cols])
    has = F.col("e_ts").isNotNull() & (F.col("e_ts") >= F.col("w_start"))
    zero = F.lit(0)
    vol = F.col("e_cum_vol") - F.coalesce(F.col("s_cum_vol"), zero)
    volume = F.when(has, vol).otherwise(F.lit(0)).cast("decimal(29,8)").alias("mkt_volume")
    if "price" not in cols:
        return both.select(*windows.columns, volume)
    first_ts = F.coalesce(F.col("s_next_ts"), F.col("__con_first"))
    firsts = totals.groupBy("con_id").agg(F.min("ts").alias("__con_first"))
    both = both.join(firsts, "con_id", "left")
    pv = F.col("e_cum_pv") - F.coalesce(F.col("s_cum_pv"), zero)
    stood_last = (F.unix_micros(F.coalesce("e_next_ts", "e_ts")) - F.unix_micros("e_ts")).cast("double") / 1e6
    to_end = (F.unix_micros("w_end") - F.unix_micros("e_ts")).cast("double") / 1e6
    tw = (F.col("e_cum_tw") - F.coalesce(F.col("s_cum_tw"), F.lit(0.0))
          - F.col("e_price").cast("double") * stood_last + F.col("e_price").cast("double") * to_end)
    span = (F.unix_micros("w_end") - F.unix_micros(first_ts)).cast("double") / 1e6
    out = both.select(*windows.columns, volume,
                      F.when(has, pv).alias("mkt_notional"),
                      F.when(has & (span > 0), tw / span).alias("twap"))
    return out


def _slip(side: F.Column, avg: F.Column, bench: F.Column) -> F.Column:
    return F.when(bench.isNotNull() & (bench != 0), side * (avg - bench) / bench * 10000)


def execution_benchmarks(order_log: DataFrame, executions: DataFrame, trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Slippage in basis points of each order's average fill against arrival, VWAP, TWAP and close."""
    fills = distinct_fills(executions)
    per = fills.groupBy("perm_id").agg(
        F.min_by("con_id", "ts").alias("con_id"), F.min_by("side", "ts").alias("side"),
        F.sum("quantity").alias("__q"), F.sum(F.col("quantity") * F.col("price")).alias("__qp"),
        F.min("ts").alias("__first_fill"), F.max("ts").alias("w_end"))
    starts = order_log.groupBy("perm_id").agg(F.min("ts").alias("__order_ts"))
    per = per.join(starts, "perm_id", "left").withColumn("w_start", F.coalesce("__order_ts", "__first_fill"))
    per = per.withColumn("avg_price", F.when(F.col("__q") != 0, F.col("__qp").cast("double") / F.col("__q").cast("double")))
    q = distinct_by(quotes.select("con_id", "ts", "seq", "bid", "ask"), "seq")
    arr = asof_join(per.select("perm_id", "con_id", "w_start"), q, ["con_id"], left_ts="w_start", right_cols=["bid", "ask"], prefix="q_")
    arr = arr.select("perm_id", ((F.col("q_bid").cast("double") + F.col("q_ask").cast("double")) / 2).alias("arrival"))
    sums = window_sums(per.select("perm_id", "con_id", "w_start", "w_end"), trade_totals(trades))
    sums = sums.select("perm_id", F.when(F.col("mkt_volume") != 0, F.col("mkt_notional").cast("double") / F.col("mkt_volume").cast("double")).alias("vwap"),
                       "twap")
    closes = trades.groupBy("con_id", F.to_date("ts").alias("__day")).agg(F.max_by("price", F.struct("ts", "seq")).cast("double").alias("close"))
    j = (per.withColumn("__day", F.to_date("w_end")).join(arr, "perm_id", "left").join(sums, "perm_id", "left")
         .join(closes, ["con_id", "__day"], "left"))
    side = side_sign(F.col("side")).cast("double")
    avg = F.col("avg_price")
    return j.select("perm_id", "con_id", "avg_price",
                    _slip(side, avg, F.col("arrival")).alias("arrival_bps"), _slip(side, avg, F.col("vwap")).alias("vwap_bps"),
                    _slip(side, avg, F.col("twap")).alias("twap_bps"), _slip(side, avg, F.col("close")).alias("close_bps"))


def participation_rates(order_log: DataFrame, executions: DataFrame, trades: DataFrame) -> DataFrame:
    """Each algorithmic order's filled quantity over market volume from its first order time to its last fill."""
    orders = latest_order_rows(order_log).where(F.col("algo").isNotNull()).select("perm_id", "con_id", "algo", "algo_params")
    starts = order_log.groupBy("perm_id").agg(F.min("ts").alias("w_start"))
    fills = distinct_fills(executions).groupBy("perm_id").agg(F.sum("quantity").cast("decimal(29,8)").alias("own"),
                                                                 F.max("ts").alias("w_end"))
    per = orders.join(starts, "perm_id").join(fills, "perm_id")
    sums = window_sums(per.select("perm_id", "con_id", "w_start", "w_end"), trade_totals(trades, prices=False)).select("perm_id", "mkt_volume")
    j = per.join(sums, "perm_id", "left")
    rate = F.when(F.col("market") != 0, F.col("own").cast("double") / F.col("market").cast("double"))
    cap = F.try_element_at(F.col("algo_params"), F.lit("maxPctVol")).try_cast("double")
    j = j.withColumn("market", F.coalesce("mkt_volume", F.lit(0)).cast("decimal(29,8)"))
    return j.select("perm_id", "algo", "own", "market", rate.alias("rate"), cap.alias("cap"), (rate > cap).alias("over_cap"))


def _suspects(periods: DataFrame, keys: list[str], start: str) -> DataFrame:
    """Of each order's periods, those in which its stop may be crossed for the first time.

    ``periods`` holds the order (``_stop_level``), the period's ``best`` price,
    which the stop follows, its ``worst`` price and ``known``, the best price
    before the first period.  ``known`` of the result is that before each period.

    If the worst price crosses even the stop that stood when the period began,
    the order is stopped in it at the latest, and later periods don't matter.
    If it doesn't cross the stop that the period's own best price gives, the
    period holds no crossing.
    """
    order = Window.partitionBy(*keys).orderBy(start)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.when(F.col("sell"), F.greatest("known", F.max("best").over(before))).otherwise(F.least("known", F.min("best").over(before)))
    p = periods.withColumn("known", earlier)
    p = p.withColumn("certain", F.coalesce(_crosses("worst", _stop_level(F.col("known"))), F.lit(False)))
    p = p.withColumn("over", F.coalesce(F.max("certain").over(before), F.lit(False)))
    return p.where(~F.col("over") & _crosses("worst", _stop_level(_better(F.col("known"), F.col("best"))))).drop("certain", "over")


def _better(a, b):
    return F.when(F.col("sell"), F.greatest(a, b)).otherwise(F.least(a, b))


def _stop_level(best):
    """The stop after the price has been at ``best``: a trail below it for a sell, above it for a buy, but never looser than the initial stop."""
    share = F.when(F.col("sell"), 1 - F.col("pct") / 100).otherwise(1 + F.col("pct") / 100)
    amount = F.when(F.col("sell"), best - F.col("amt")).otherwise(best + F.col("amt"))
    return _better(F.when(F.col("pct").isNotNull(), (best * share).cast("decimal(28,8)")).otherwise(amount.cast("decimal(28,8)")), F.col("init"))


def _crosses(price: str, level):
    return F.when(F.col("sell"), F.col(price) <= level).otherwise(F.col(price) >= level)


def trailing_breaches(order_log: DataFrame, trades: DataFrame) -> DataFrame:
    """Trailing-stop level of each TRAIL order over the trades after it, and the first trade that crosses it.

    Sell: level = max(initial stop, running high - trail); a trade at or
    below the level breaches.  Buy is the mirror with the running low.  The
    trail is ``trailingPercent`` of the running extreme when given, else the
    aux price as an amount.

    An order doesn't meet every trade after it.  It meets its instrument's
    daily highs and lows, then the hourly ones of the days in which a crossing
    is possible, and trades only in such hours.
    """
    o = latest_order_rows(order_log).where(F.col("order_type") == "TRAIL")
    o = o.select("perm_id", "con_id", F.col("ts").alias("o_ts"), (clean_action(F.col("action")) != "BUY").alias("sell"),
                 F.try_element_at(F.col("attributes"), F.lit("trailingPercent")).try_cast("double").alias("pct"), F.col("aux_price").alias("amt"),
                 F.try_element_at(F.col("attributes"), F.lit("trailStopPrice")).try_cast("decimal(18,8)").alias("init"))
    o = o.where(F.col("pct").isNotNull() | F.col("amt").isNotNull()).withColumns({
        "o_hour": F.date_trunc("hour", "o_ts"), "o_day": F.date_trunc("day", "o_ts")})
    t = (distinct_by(trades.select("con_id", "ts", "seq", "price"), "seq")
         .withColumns({"hour": F.date_trunc("hour", "ts"), "day": F.date_trunc("day", "ts")}))
    hours = t.groupBy("con_id", "day", "hour").agg(F.max("price").alias("high"), F.min("price").alias("low"))
    days = hours.groupBy("con_id", "day").agg(F.max("high").alias("high"), F.min("low").alias("low"))

    def priced(rows: DataFrame, period: str) -> DataFrame:
        high, low = F.col("high"), F.col("low")
        return rows.select("perm_id", *[c for c in o.columns if c != "perm_id"], "day", F.col(period).alias("start"),
                           F.when(F.col("sell"), high).otherwise(low).alias("best"), F.when(F.col("sell"), low).otherwise(high).alias("worst"))

    # The order's own hour counts from the order on, the rest of its day by hours, later days as a whole.
    own = o.join(t.withColumnRenamed("con_id", "t_con"), (F.col("con_id") == F.col("t_con")) & (F.col("hour") == F.col("o_hour")) & (F.col("ts") >= F.col("o_ts")))
    own = own.groupBy(*o.columns, "day", "hour").agg(F.max("price").alias("high"), F.min("price").alias("low"))
    first_day = o.join(hours, "con_id").where((F.col("day") == F.col("o_day")) & (F.col("hour") > F.col("o_hour")))
    later = o.join(days, "con_id").where(F.col("day") > F.col("o_day"))
    none = F.lit(None).cast(trades.schema["price"].dataType)
    periods = priced(own, "hour").unionByName(priced(first_day, "hour")).withColumn("whole_day", F.lit(False)).unionByName(
        priced(later, "day").withColumn("whole_day", F.lit(True)))
    found = _suspects(periods.withColumn("known", none), ["perm_id"], "start")
    inside = found.where("whole_day").drop("start", "best", "worst").join(hours, ["con_id", "day"])
    known = inside.select("perm_id", "hour", "known")
    by_hour = _suspects(priced(inside, "hour").join(known.withColumnRenamed("hour", "start"), ["perm_id", "start"]), ["perm_id", "day"], "start")
    columns = ["con_id", "perm_id", F.col("start").alias("hour"), "o_ts", "sell", "pct", "amt", "init", "known"]
    opened = found.where("NOT whole_day").select(*columns).unionByName(by_hour.select(*columns))

    j = opened.join(t.drop("day"), ["con_id", "hour"]).where("ts >= o_ts")
    w = Window.partitionBy("perm_id", "hour").orderBy("ts", "seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = F.when(F.col("sell"), F.max("price").over(w)).otherwise(F.min("price").over(w))
    j = j.withColumn("level", _stop_level(_better(F.col("known"), running)))
    breaches = j.where(_crosses("price", F.col("level"))).groupBy("perm_id").agg(
        F.min_by(F.struct("seq", "ts", "level"), F.struct("ts", "seq")).alias("b"))
    return o.select("perm_id").join(breaches, "perm_id", "left").select(
        "perm_id", F.col("b.seq").alias("breach_seq"), F.col("b.ts").alias("breach_ts"), F.col("b.level").cast("decimal(28,8)").alias("level"))


#: Order types whose working price follows the quote.
PEGGED_TYPES = ("PEG MKT", "REL", "PASSV REL", "PEG MID", "MIDPRICE", "PEG BEST")


def peg_deviation(executions: DataFrame, order_log: DataFrame, quotes: DataFrame) -> DataFrame:
    """Each fill of a pegged or relative order against the price its peg implied from the prevailing quote.

    Offsets are the order's aux price (0 when absent); a limit price caps a
    buy and floors a sell.  PEG MKT: buy ask - offset, sell bid + offset.
    REL: buy bid + offset, sell ask - offset.  PASSV REL: buy bid - offset,
    sell ask + offset.  PEG MID, MIDPRICE, PEG BEST: midpoint -/+ offset.
    deviation_bps is positive when the fill is worse for the order than the peg.
    """
    orders = latest_order_rows(order_log).where(F.col("order_type").isin(*PEGGED_TYPES)).select(
        "perm_id", "order_type", F.coalesce(F.col("aux_price"), F.lit(0)).cast("double").alias("offset"),
        F.col("limit_price").cast("double").alias("lim"))
    fills = distinct_fills(executions).select("exec_id", "perm_id", "con_id", "ts", "side", "price").join(orders, "perm_id")
    q = distinct_by(quotes.select("con_id", "ts", "seq", "bid", "ask"), "seq")
    j = asof_join(fills, q, ["con_id"], right_cols=["bid", "ask"], prefix="q_")
    buy = side_sign(F.col("side")) == 1
    bid, ask = F.col("q_bid").cast("double"), F.col("q_ask").cast("double")
    mid, off, ot = (bid + ask) / 2, F.col("offset"), F.col("order_type")
    peg = (F.when(ot == "PEG MKT", F.when(buy, ask - off).otherwise(bid + off))
           .when(ot == "REL", F.when(buy, bid + off).otherwise(ask - off))
           .when(ot == "PASSV REL", F.when(buy, bid - off).otherwise(ask + off))
           .otherwise(F.when(buy, mid - off).otherwise(mid + off)))
    capped = (F.when(F.col("lim").isNull(), peg)
              .when(buy, F.least(peg, F.col("lim"))).otherwise(F.greatest(peg, F.col("lim"))))
    j = j.withColumn("peg_price", capped)
    px = F.col("price").cast("double")
    sign = side_sign(F.col("side")).cast("double")
    return j.select("exec_id", "perm_id", "con_id", "ts", "order_type", "side", "price", "peg_price",
                    (px - F.col("peg_price")).alias("deviation"),
                    F.when(F.col("peg_price") != 0, sign * (px - F.col("peg_price")) / F.col("peg_price") * 10000).alias("deviation_bps"))


def reference_peg_deviation(executions: DataFrame, order_terms: DataFrame, order_log: DataFrame, instruments: DataFrame,
                            quotes: DataFrame) -> DataFrame:
    """Each fill of an order pegged to another instrument's price, against the price that the peg implied.

    The change of the reference is its midpoint at the fill less the stated
    reference price, or less the midpoint when the order was first recorded.
    PEG STK moves the starting price by delta times that change (against it for
    puts) and rounds to cents in the order's favour; PEG BENCH moves it by a
    fixed amount for every whole step of the change.  What lacks an input is NULL.
    """
    terms = distinct_by(order_terms.where(F.col("peg_kind").isNotNull()), "order_id")
    mids = distinct_by(quotes.where(F.col("bid").isNotNull() & F.col("ask").isNotNull() & F.col("con_id").isNotNull()), "seq").select(
        F.col("con_id").alias("reference_id"), "ts", "seq", ((F.col("bid") + F.col("ask")) / 2).cast("decimal(19,9)").alias("mid"))
    placed = terms.join(order_log.groupBy("order_id").agg(F.min("ts").alias("placed_at")), "order_id", "left")
    terms = asof_join(placed, mids, ["reference_id"], left_ts="placed_at", right_cols=["mid"], prefix="placed_")
    puts = instruments.where(right_code(F.col("right")) == "P").select("con_id", F.lit(True).alias("is_put")).distinct()
    fills = (distinct_fills(executions).select("exec_id", "order_id", "con_id", "ts", "side", "price").join(terms, "order_id")
             .join(puts, "con_id", "left"))
    j = asof_join(fills, mids, ["reference_id"], right_cols=["mid"], prefix="reference_")
    mid = F.col("reference_mid")
    j = j.withColumn("change", (mid - F.coalesce("reference_price", "placed_mid")).cast("decimal(18,9)"))
    by_delta = F.col("starting_price") + F.when(F.col("is_put"), -F.col("delta")).otherwise(F.col("delta")) * F.col("change")
    sign = side_sign(F.col("side"))
    by_delta = F.when(sign == 1, F.floor(by_delta, F.lit(2))).when(sign == -1, F.ceil(by_delta, F.lit(2)))
    steps = F.expr("change div nullif(reference_change, 0)")
    moved = F.col("change_amount") * F.when(F.col("decrease"), -steps).otherwise(steps)
    implied = (F.when(F.col("peg_kind") == "PEG STK", by_delta.cast("decimal(28,8)"))
               .when(F.col("peg_kind") == "PEG BENCH", (F.col("starting_price") + moved).cast("decimal(28,8)")))
    inside = F.coalesce(mid >= F.col("range_low"), F.lit(True)) & F.coalesce(mid <= F.col("range_high"), F.lit(True))
    return j.withColumn("implied", implied).select(
        "exec_id", "order_id", F.col("peg_kind").alias("kind"), "reference_mid", "implied",
        (F.col("price") - F.col("implied")).cast("decimal(28,8)").alias("deviation"), F.when(mid.isNotNull(), inside).alias("in_range"))
