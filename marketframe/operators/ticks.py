"""Views of recorded ticks: lookbacks, tick kinds, prevailing quotes, local
times, sessions, price grids, snapshots and spreads."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from marketframe.functions.exprs import duration_interval
from marketframe.operators.asof import asof_join
from marketframe.operators.common import distinct_by, first_by, latest_by


def history_window(trades: DataFrame, duration: str, end=None, as_of=None) -> DataFrame:
    """Distinct trades with ts in [end - duration, end).

    Without ``end`` there is no upper bound and the lookback is measured
    from ``as_of``.  Years and months are calendar units.  The bounds are
    literals, so the range predicate reaches the Parquet scan.
    """
    anchor = end if end is not None else as_of
    if anchor is None:
        raise ValueError("history_window needs end or as_of")
    upper = F.lit(anchor).cast("timestamp")
    cond = F.col("ts") >= upper - duration_interval(duration)
    if end is not None:
        cond = cond & (F.col("ts") < upper)
    t = trades.where(cond).select("con_id", "ts", "seq", "price", "size")
    return distinct_by(t, "seq")


#: Tick kinds a caller can ask for.
TICK_KINDS = ("Last", "AllLast", "BidAsk", "MidPoint")


def select_ticks(trades: DataFrame, quotes: DataFrame, kind: str) -> DataFrame:
    """The Last, AllLast, BidAsk or MidPoint view; columns a kind does not use are NULL.

    A quote is past its limit if either side is.
    """
    if kind not in TICK_KINDS:
        raise ValueError(f"kind must be one of {TICK_KINDS}")
    none = {
        "price": "decimal(19,9)", "size": "decimal(19,8)", "bid": "decimal(18,8)", "ask": "decimal(18,8)",
        "bid_size": "decimal(19,8)", "ask_size": "decimal(19,8)", "past_limit": "boolean", "unreported": "boolean"}
    if kind in ("Last", "AllLast"):
        t = trades if kind == "AllLast" else trades.where(~F.col("unreported"))
        t = distinct_by(t, "seq")
        cols = {"price": F.col("price").cast("decimal(19,9)"), "size": F.col("size"),
                "past_limit": F.col("past_limit"), "unreported": F.col("unreported")}
    elif kind == "BidAsk":
        t = distinct_by(quotes, "seq")
        cols = {"bid": F.col("bid"), "ask": F.col("ask"), "bid_size": F.col("bid_size"), "ask_size": F.col("ask_size"),
                "past_limit": F.col("bid_past_low") | F.col("ask_past_high")}
    else:
        t = distinct_by(quotes.where(F.col("bid").isNotNull() & F.col("ask").isNotNull()), "seq")
        cols = {"price": ((F.col("bid") + F.col("ask")) / 2).cast("decimal(19,9)")}
    return t.select("con_id", "ts", "seq", *[
        (cols[name] if name in cols else F.lit(None)).cast(dtype).alias(name) for name, dtype in none.items()])


def prevailing_quotes(trades: DataFrame, quotes: DataFrame, tolerance_seconds: float | None) -> DataFrame:
    """Each distinct trade with the latest quote of its instrument at or before it.

    On equal times the quote counts; a quote older than the tolerance is not
    used.  Quote repeats count once.
    """
    t = distinct_by(trades.select("con_id", "ts", "seq", "price"), "seq")
    q = distinct_by(quotes.select("con_id", "ts", "seq", "bid", "ask"), "seq")
    j = asof_join(t, q, ["con_id"], right_cols=["bid", "ask"], prefix="quote_", tolerance_seconds=tolerance_seconds)
    return j.select("seq", "con_id", "ts", "price", "quote_seq", "quote_ts", F.col("quote_bid").alias("bid"),
                    F.col("quote_ask").alias("ask"))


def effective_spreads(trades: DataFrame, quotes: DataFrame, tolerance_seconds: float = 60) -> DataFrame:
    """Per instrument and UTC day: size-weighted effective and quoted spreads in basis points (NULL if all sizes are 0)."""
    t = distinct_by(trades.select("con_id", "ts", "seq", "price", "size"), "seq")
    q = distinct_by(quotes.select("con_id", "ts", "seq", "bid", "ask"), "seq")
    j = asof_join(t, q, ["con_id"], right_cols=["bid", "ask"], prefix="q_", tolerance_seconds=tolerance_seconds)
    ok = (F.col("q_bid").isNotNull() & F.col("q_ask").isNotNull() & (F.col("q_ask") >= F.col("q_bid"))
          & ((F.col("q_bid") + F.col("q_ask")) > 0) & F.col("size").isNotNull())
    j = j.where(ok)
    mid = (F.col("q_bid").cast("double") + F.col("q_ask").cast("double")) / 2
    size = F.col("size").cast("double")
    eff = F.lit(2.0) * F.abs(F.col("price").cast("double") - mid) / mid * 10000
    quoted = (F.col("q_ask").cast("double") - F.col("q_bid").cast("double")) / mid * 10000
    out = j.groupBy("con_id", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(size * eff).alias("__e"), F.sum(size * quoted).alias("__q"), F.sum(size).alias("__s"))
    return out.select("con_id", "day", "n",
                      F.round(F.try_divide("__e", "__s"), 6).alias("effective_bps"),
                      F.round(F.try_divide("__q", "__s"), 6).alias("quoted_bps"))


#: Default price-increment bands as (low edge, increment).
DEFAULT_BANDS = ((Decimal("0"), Decimal("0.0001")), (Decimal("1"), Decimal("0.01")))


def check_price_increments(trades: DataFrame, bands: Sequence[tuple] = DEFAULT_BANDS) -> DataFrame:
    """Flag prices off their band's grid and round them onto it (halves up).

    The band is the one with the greatest low edge at or below the price.
    Bands are a short parameter list, so they become one CASE expression.
    """
    t = distinct_by(trades.select("seq", "con_id", "price"), "seq")
    edge = F.lit(None).cast("decimal(18,8)")
    inc = F.lit(None).cast("decimal(18,8)")
    for low, step in sorted(bands, key=lambda b: Decimal(str(b[0]))):
        hit = F.col("price") >= F.lit(Decimal(str(low))).cast("decimal(18,8)")
        edge = F.when(hit, F.lit(Decimal(str(low))).cast("decimal(18,8)")).otherwise(edge)
        inc = F.when(hit, F.lit(Decimal(str(step))).cast("decimal(18,8)")).otherwise(inc)
    t = t.withColumn("__edge", edge).withColumn("increment", inc)
    steps = (F.col("price") - F.col("__edge")) / F.col("increment")
    on_grid = steps == F.floor(steps)
    rounded = (F.col("__edge") + F.floor(steps + F.lit(Decimal("0.5"))) * F.col("increment")).cast("decimal(18,8)")
    return t.select("seq", "con_id", "price", "increment", on_grid.alias("on_grid"), rounded.alias("rounded"))


def instrument_zones(instruments: DataFrame, rule: str = "first") -> DataFrame:
    """One time zone per instrument.

    ``first``: the first non-NULL zone by (exchange, symbol); ``min``: the
    smallest non-NULL zone.
    """
    z = instruments.where(F.col("time_zone").isNotNull())
    if rule == "min":
        return z.groupBy("con_id").agg(F.min("time_zone").alias("zone"))
    return z.groupBy("con_id").agg(F.min_by("time_zone", F.struct("exchange", "symbol")).alias("zone"))


def localize_times(trades: DataFrame, instruments: DataFrame) -> DataFrame:
    """Each distinct trade's wall-clock time in its instrument's zone (NULL zone, NULL time)."""
    t = distinct_by(trades.select("seq", "con_id", "ts"), "seq")
    z = instrument_zones(instruments, "min")
    j = t.join(z, "con_id", "left")
    local = F.from_utc_timestamp(F.col("ts"), F.col("zone")).cast("timestamp_ntz")
    return j.select("seq", "con_id", "ts", "zone", F.when(F.col("zone").isNotNull(), local).alias("local_ts"))


def regular_hours_ticks(trades: DataFrame, instruments: DataFrame, open_s: int = 9 * 3600 + 1800,
                        close_s: int = 16 * 3600) -> DataFrame:
    """Distinct trades inside 09:30-16:00 local time, Monday to Friday, with the local trading date."""
    t = distinct_by(trades.select("seq", "con_id", "ts"), "seq")
    z = instrument_zones(instruments, "first")
    j = t.join(z, "con_id")
    local = F.from_utc_timestamp(F.col("ts"), F.col("zone"))
    secs = F.hour(local) * 3600 + F.minute(local) * 60 + F.second(local)
    weekday = F.dayofweek(local)
    inside = (secs >= open_s) & (secs < close_s) & weekday.between(2, 6)
    return j.where(inside).select("seq", "con_id", "ts", F.to_date(local).alias("trading_date"))


def _first_or_last(ticks: DataFrame, n: int, start, end) -> DataFrame:
    """Per instrument the first n distinct ticks from ``start`` or the last n before ``end``, numbered in time order."""
    if (start is None) == (end is None):
        raise ValueError("give exactly one of start and end")
    forward = Window.partitionBy("con_id").orderBy("ts", "seq")
    if start is not None:
        t = distinct_by(ticks.where(F.col("ts") >= F.lit(start).cast("timestamp")), "seq")
        return t.withColumn("rank_no", F.row_number().over(forward)).where(F.col("rank_no") <= n)
    t = distinct_by(ticks.where(F.col("ts") < F.lit(end).cast("timestamp")), "seq")
    backward = Window.partitionBy("con_id").orderBy(F.desc("ts"), F.desc("seq"))
    last = t.withColumn("__r", F.row_number().over(backward)).where(F.col("__r") <= n)
    return last.withColumn("rank_no", F.row_number().over(forward))


def historical_ticks(trades: DataFrame, n: int, start=None, end=None) -> DataFrame:
    """Per instrument the first n trades from ``start`` or the last n before ``end``."""
    t = _first_or_last(trades.select("con_id", "ts", "seq", "price", "size"), n, start, end)
    return t.select("con_id", "rank_no", "ts", "seq", "price", "size")


def midpoint():
    """Half the sum of bid and ask, exact; NULL for one-sided quotes."""
    return ((F.col("bid") + F.col("ask")) / 2).cast("decimal(19,9)").alias("midpoint")


def historical_quotes(quotes: DataFrame, kind: str, n: int, start=None, end=None) -> DataFrame:
    """Per instrument the first n quotes from ``start`` or the last n before ``end``.

    ``kind`` BID_ASK gives both sides as recorded, one-sided quotes included;
    MIDPOINT gives midpoints only, of the quotes that have both sides.
    """
    sides = ["bid", "ask", "bid_size", "ask_size"]
    q = quotes.select("con_id", "ts", "seq", *sides)
    if kind == "BID_ASK":
        values = [*sides, F.lit(None).cast("decimal(19,9)").alias("midpoint")]
    elif kind == "MIDPOINT":
        q = q.where(F.col("bid").isNotNull() & F.col("ask").isNotNull())
        values = [*[F.lit(None).cast(q.schema[c].dataType).alias(c) for c in sides], midpoint()]
    else:
        raise ValueError(f"kind must be BID_ASK or MIDPOINT, not {kind}")
    return _first_or_last(q, n, start, end).select("con_id", "rank_no", "ts", "seq", *values)


#: Snapshot fields and the tick column each is read from.
QUOTE_FIELDS = (("bid", "quotes", "bid"), ("ask", "quotes", "ask"), ("bid_size", "quotes", "bid_size"),
                ("ask_size", "quotes", "ask_size"), ("last", "trades", "price"), ("last_size", "trades", "size"))


def _latest_fields(quotes: DataFrame, trades: DataFrame) -> DataFrame:
    """The latest non-NULL value per (instrument, field) of the given ticks."""
    parts = []
    for source, df in (("quotes", quotes), ("trades", trades)):
        fields = [(f, c) for f, s, c in QUOTE_FIELDS if s == source]
        rows = df.select(
            "con_id", "ts", "seq",
            F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(c).cast("decimal(19,8)").alias("value")) for f, c in fields])).alias("fv"))
        parts.append(rows.select("con_id", "ts", "seq", F.col("fv.field").alias("field"), F.col("fv.value").alias("value")))
    both = parts[0].unionByName(parts[1]).where(F.col("value").isNotNull())
    best = both.groupBy("con_id", "field").agg(F.max_by(F.struct("value", "ts"), F.struct("ts", "seq")).alias("v"))
    return best.select("con_id", "field", F.col("v.value").alias("value"), F.col("v.ts").alias("ts"))


def _delayed(as_of, delay_seconds: int):
    return F.lit(as_of).cast("timestamp") - F.expr(f"INTERVAL {int(delay_seconds)} SECOND")


def quote_snapshot(quotes: DataFrame, trades: DataFrame, as_of, delay_seconds: int = 0) -> DataFrame:
    """Latest non-NULL value per (instrument, field) at ``as_of - delay``."""
    known = F.col("ts") <= _delayed(as_of, delay_seconds)
    return _latest_fields(quotes.where(known), trades.where(known))


def last_closes(exchange_hours: DataFrame, at) -> DataFrame:
    """Exchanges that are closed at the time ``at``: ``exchange`` and ``closed_at``, the end of their latest session.

    A weekday's sessions are laid out for one week more than the exchange has
    holidays, so one that took place is always among them.
    """
    day = F.to_date(F.from_utc_timestamp(at, F.col("time_zone")))
    ahead = F.next_day(day, "MON")  # the Monday after the local day
    latest = F.date_add(ahead, F.col("weekday") - 1)
    weeks = F.coalesce(F.size("holidays"), F.lit(0)) + 3
    days = exchange_hours.withColumn("back", F.explode(F.sequence(F.lit(0), weeks))).withColumn("day", F.date_add(latest, -7 * F.col("back")))
    held = days.where(~F.coalesce(F.array_contains("holidays", F.col("day")), F.lit(False)))
    local = lambda date, clock: F.to_utc_timestamp(F.to_timestamp(F.concat_ws(" ", date.cast("string"), clock), "yyyy-MM-dd HH:mm"), F.col("time_zone"))
    sessions = held.select("exchange", local(F.col("day"), F.col("opens")).alias("start"),
                           local(F.date_add("day", F.when(F.col("closes") <= F.col("opens"), 1).otherwise(0)), F.col("closes")).alias("end"))
    return (sessions.groupBy("exchange").agg(F.max(F.when(F.col("end") <= at, F.col("end"))).alias("closed_at"),
                                             F.max((F.col("start") <= at) & (F.col("end") > at)).alias("open"))
            .where(~F.col("open") & F.col("closed_at").isNotNull()).select("exchange", "closed_at"))


def frozen_snapshot(quotes: DataFrame, trades: DataFrame, instruments: DataFrame, exchange_hours: DataFrame, as_of,
                    delay_seconds: int = 0) -> DataFrame:
    """``quote_snapshot`` in which instruments of closed exchanges show their values at the last close.

    An instrument's exchange is its least primary exchange; without one, or
    without hours for it, the snapshot is live.
    """
    at = _delayed(as_of, delay_seconds)
    homes = instruments.groupBy("con_id").agg(F.min("primary_exchange").alias("exchange"))
    closed = homes.join(last_closes(exchange_hours, at), "exchange").select("con_id", "closed_at")
    known = lambda ticks: (ticks.where(F.col("ts") <= at).join(closed, "con_id", "left")
                           .where(F.col("closed_at").isNull() | (F.col("ts") <= F.col("closed_at"))))
    fields = _latest_fields(known(quotes), known(trades))
    return fields.join(closed, "con_id", "left").select("con_id", "field", "value", "ts", F.col("closed_at").isNotNull().alias("frozen"))


def latest_quotes(quotes: DataFrame, as_of, two_sided: bool = False) -> DataFrame:
    """Each instrument's latest quote by (ts, seq) at or before ``as_of``."""
    q = quotes.where(F.col("ts") <= F.lit(as_of).cast("timestamp"))
    if two_sided:
        q = q.where(F.col("bid").isNotNull() & F.col("ask").isNotNull())
    return latest_by(q.select("con_id", "ts", "seq", "bid", "ask"), ["con_id"], ["ts", "seq"])


def latest_trades(trades: DataFrame, as_of) -> DataFrame:
    """Each instrument's latest trade by (ts, seq) at or before ``as_of``."""
    t = trades.where(F.col("ts") <= F.lit(as_of).cast("timestamp"))
    return latest_by(t.select("con_id", "ts", "seq", "price"), ["con_id"], ["ts", "seq"])


def combo_quotes(instruments: DataFrame, quotes: DataFrame, as_of) -> DataFrame:
    """Bid and ask of every multi-leg instrument from its legs' latest quotes.

    bid = sum(ratio x bid of BUY legs) - sum(ratio x ask of SELL legs); ask is
    the mirror.  A leg without a quote, or without the side it needs, makes
    the value NULL.
    """
    bags = first_by(instruments.where(F.col("sec_type") == "BAG").select("con_id", "exchange", "legs"),
                    ["con_id"], ["exchange"])
    legs = bags.select("con_id", F.size("legs").cast("int").alias("n_legs"), F.explode("legs").alias("leg"))
    legs = legs.select("con_id", "n_legs", F.col("leg.con_id").alias("leg_id"), F.col("leg.ratio").alias("ratio"),
                       F.upper(F.col("leg.action")).alias("action"))
    last = latest_quotes(quotes, as_of).select(F.col("con_id").alias("leg_id"), "bid", "ask")
    j = legs.join(last, "leg_id", "left")
    buy = F.col("action") == "BUY"
    bid_term = F.when(buy, F.col("ratio") * F.col("bid")).otherwise(-F.col("ratio") * F.col("ask"))
    ask_term = F.when(buy, F.col("ratio") * F.col("ask")).otherwise(-F.col("ratio") * F.col("bid"))
    agg = j.groupBy("con_id", "n_legs").agg(
        F.sum(bid_term).alias("__bid"), F.sum(ask_term).alias("__ask"),
        F.count_if(bid_term.isNull()).alias("__nb"), F.count_if(ask_term.isNull()).alias("__na"),
        F.count(F.lit(1)).alias("__legs"))
    full = bags.select("con_id", F.coalesce(F.size("legs"), F.lit(0)).cast("int").alias("n_legs")).join(
        agg.drop("n_legs"), "con_id", "left")
    return full.select(
        "con_id", "n_legs",
        F.when((F.col("__nb") == 0) & (F.col("__legs") > 0), F.col("__bid")).cast("decimal(28,8)").alias("bid"),
        F.when((F.col("__na") == 0) & (F.col("__legs") > 0), F.col("__ask")).cast("decimal(28,8)").alias("ask"))
