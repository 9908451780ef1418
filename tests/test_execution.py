"""Window sums from running totals against a direct computation on made-up trades."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql.types import DecimalType
from marketframe.operators.execution import reference_peg_deviation, trade_totals, window_sums
from marketframe.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 3, 2, 9, tzinfo=dt.timezone.utc)


def frame(spark, table, rows):
    """Rows of a stored table; columns that a row leaves out are NULL."""
    schema = SCHEMAS[table]
    number = lambda field, v: Decimal(str(v)) if isinstance(field.dataType, DecimalType) and v is not None else v
    return spark.createDataFrame([tuple(number(f, row.get(f.name)) for f in schema) for row in rows], schema)


def _direct(trades, con, start, end):
    sel = sorted({t[2]: t for t in trades if t[0] == con}.values(), key=lambda t: (t[1], t[2]))
    inside = [t for t in sel if start <= t[1] <= end]
    if not inside:
        return Decimal(0), None, None
    vol = sum(t[4] or 0 for t in inside)
    pv = sum(t[3] * (t[4] or 0) for t in inside)
    tw = 0.0
    for t in inside:
        later = [u for u in sel if (u[1], u[2]) > (t[1], t[2])]
        nxt = later[0][1] if later else t[1]
        stop = min(nxt, end) if later else t[1]
        if later and nxt > end:
            stop = end
        if not later:
            stop = end
        tw += float(t[3]) * (stop - t[1]).total_seconds()
    span = (end - inside[0][1]).total_seconds()
    return vol, (float(pv) / float(vol) if vol else None), (tw / span if span > 0 else None)


def test_window_sums_match_direct(spark):
    rng = random.Random(3)
    trades = []
    for seq in range(300):
        con = rng.choice([1, 1, 1, 2])
        size = None if seq % 37 == 0 else Decimal(rng.randint(1, 9))
        trades.append((con, T0 + dt.timedelta(seconds=rng.randint(0, 4 * 3600)), seq, Decimal(rng.randint(100, 120)), size,
                       "X", None, False, False))
    trades.append(trades[10])  # a replayed copy
    windows = []
    for i in range(25):
        s = T0 + dt.timedelta(seconds=rng.randint(-600, 4 * 3600))
        windows.append((i, rng.choice([1, 2, 3]), s, s + dt.timedelta(seconds=rng.randint(0, 7200))))
    tdf = spark.createDataFrame(trades, SCHEMAS["trades"])
    wdf = spark.createDataFrame(windows, "w_id long, con_id long, w_start timestamp, w_end timestamp")
    got = {r.w_id: r for r in window_sums(wdf, trade_totals(tdf)).collect()}
    volumes = trade_totals(tdf, prices=False)
    assert set(volumes.columns) == {"con_id", "ts", "seq", "cum_vol"}
    assert {r.w_id: r.mkt_volume for r in window_sums(wdf, volumes).collect()} == {w_id: r.mkt_volume for w_id, r in got.items()}
    for w_id, con, s, e in windows:
        vol, vwap, twap = _direct(trades, con, s, e)
        r = got[w_id]
        assert r.mkt_volume == vol
        if vwap is None:
            assert r.mkt_notional is None
        else:
            assert abs(float(r.mkt_notional) / float(r.mkt_volume) - vwap) < 1e-9
        assert (r.twap is None) == (twap is None)
        if twap is not None:
            assert abs(r.twap - twap) < 1e-6


def test_windows_are_looked_up_in_stored_totals_once(spark):
    trades = spark.createDataFrame([(1, T0, 1, Decimal(5), Decimal(2), "X", None, False, False)], SCHEMAS["trades"])
    windows = spark.createDataFrame([(1, 1, T0, T0)], "w_id long, con_id long, w_start timestamp, w_end timestamp")
    totals = trade_totals(trades)
    assert shuffles(totals) == 0
    assert shuffles(window_sums(windows, totals)) <= 8


def shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def _direct_breach(order, trades):
    """First trade at or after the order whose price crosses the trailing level, walked trade by trade."""
    perm, con, ts, action, pct, amt, init = order
    sell = action.strip().upper() != "BUY"
    ext, out = None, (None, None)
    for con_t, t_ts, seq, price in sorted({t[2]: t for t in trades}.values(), key=lambda t: (t[1], t[2])):
        if con_t != con or t_ts < ts:
            continue
        ext = price if ext is None else (max(ext, price) if sell else min(ext, price))
        if pct is not None:
            raw = ext * (1 - Decimal(str(pct)) / 100) if sell else ext * (1 + Decimal(str(pct)) / 100)
        else:
            raw = ext - amt if sell else ext + amt
        level = raw if init is None else (max(raw, init) if sell else min(raw, init))
        if (price <= level) if sell else (price >= level):
            return seq, level
    return out


def test_trailing_breaches_match_direct_walk(spark):
    from marketframe.operators.execution import trailing_breaches

    rnd = random.Random(3)
    trades = []
    seq = 0
    for con in (1, 2):
        px = Decimal(100)
        ts = T0
        for _ in range(400):
            seq += 1
            ts = ts + dt.timedelta(minutes=rnd.choice([1, 3, 9, 20]))
            px = max(Decimal(1), px + Decimal(rnd.randint(-60, 60)) / 100)
            trades.append((con, ts, seq, px))
    trades.append(trades[10])  # a replayed copy of one trade
    orders = [  # perm_id, con_id, ts, action, trailing percent, trail amount, initial stop
        (1, 1, T0 + dt.timedelta(hours=1), "SELL", 2.0, None, None),
        (2, 1, T0 + dt.timedelta(hours=2), " buy", None, Decimal("1.5"), None),
        (3, 2, T0, "SELL", None, Decimal("0.8"), Decimal("99.5")),
        (4, 2, T0 + dt.timedelta(hours=30), "BUY", 1.0, None, Decimal("1000")),
        (5, 1, T0 + dt.timedelta(days=30), "SELL", 1.0, None, None),  # no trade after it
    ]
    log = []
    for perm, con, ts, action, pct, amt, init in orders:
        attrs = {}
        if pct is not None:
            attrs["trailingPercent"] = str(pct)
        if init is not None:
            attrs["trailStopPrice"] = str(init)
        log.append((perm, perm, 0, "A", con, ts, action, "TRAIL", Decimal(10), None, None, amt, "DAY", None, None, True, None, None, attrs))
    got = {r.perm_id: (r.breach_seq, r.level) for r in trailing_breaches(
        spark.createDataFrame(log, SCHEMAS["order_log"]),
        spark.createDataFrame([(c, t, s, p, Decimal(1), "X", None, False, False) for c, t, s, p in trades], SCHEMAS["trades"])).collect()}
    assert set(got) == {o[0] for o in orders}
    assert sum(v[0] is not None for v in got.values()) >= 2 and got[5] == (None, None)
    for o in orders:
        seq_want, level_want = _direct_breach(o, trades)
        seq_got, level_got = got[o[0]]
        assert seq_got == seq_want
        if level_want is not None:
            assert abs(level_got - level_want) < Decimal("1e-6")


def test_reference_pegs_by_hand(spark):
    """Option pegs move by delta and round in the order's favour; benchmark pegs move in whole steps."""
    ts = lambda minute: T0 + dt.timedelta(minutes=minute)
    terms = frame(spark, "order_terms", [
        dict(order_id=1, peg_kind="PEG STK", starting_price=5, delta=".333", reference_id=9, reference_price=100, range_low=90, range_high=101),
        dict(order_id=2, peg_kind="PEG BENCH", starting_price=50, reference_id=9, change_amount=".5", reference_change=-2, decrease=True),
        dict(order_id=3, peg_kind="PEG BENCH", starting_price=50, reference_id=9, change_amount=1, reference_change=0),
        dict(order_id=4)])
    fills = frame(spark, "executions", [
        dict(exec_id=name, order_id=order, perm_id=order, con_id=con, ts=ts(30), seq=i, side=side, quantity=1, price=5) for i, (name, order, con, side) in
        enumerate([("call bought", 1, 7, "BOT"), ("put sold", 1, 8, "SLD"), ("steps", 2, 7, "BOT"), ("no step", 3, 7, "BOT"), ("no peg", 4, 7, "BOT")])])
    log = frame(spark, "order_log", [dict(order_id=i, perm_id=i, ts=ts(5)) for i in (1, 2, 3, 4)])
    instruments = frame(spark, "instruments", [dict(con_id=7, right="C"), dict(con_id=8, right="PUT")])
    quotes = frame(spark, "quotes", [dict(con_id=9, ts=ts(1), seq=1, bid=97, ask=99), dict(con_id=9, ts=ts(20), seq=2, bid=102, ask=104),
                                     dict(con_id=9, ts=ts(25), seq=3, bid=500)])
    got = {r.exec_id: r for r in reference_peg_deviation(fills, terms, log, instruments, quotes).collect()}
    assert set(got) == {"call bought", "put sold", "steps", "no step"}
    assert float(got["call bought"].implied) == 5.99  # 5 + 0.333 * 3, down to the cent
    assert float(got["put sold"].implied) == 4.01  # 5 - 0.333 * 3 = 4.001, up to the cent
    assert float(got["steps"].implied) == 51  # 98 to 103 is -2 whole steps of -2
    assert got["no step"].implied is None and got["no step"].in_range
    assert not got["call bought"].in_range and float(got["call bought"].deviation) == -0.99
