"""Operators on a few made-up rows, with results worked out by hand."""

import datetime as dt
import tempfile
from decimal import Decimal as D

import pytest

from marketframe.operators import execution, orders, ticks
from marketframe.operators.bars import sort_bars
from marketframe.operators.catalog import union_listings
from marketframe.sources import files
from marketframe.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 3, 2, 14, tzinfo=dt.timezone.utc)
DAY, MINUTE = dt.timedelta(days=1), dt.timedelta(minutes=1)


def rows(spark, table, *values):
    return spark.createDataFrame([tuple(v.get(n) for n in SCHEMAS[table].names) for v in values], SCHEMAS[table])


def fill(i, side, size, price, at, **more):
    return dict(exec_id=f"e{i}", seq=i, account="A", con_id=1, side=side, quantity=D(size), price=D(price), ts=at, perm_id=i, **more)


@pytest.fixture(scope="module")
def fills(spark):
    """Bought 10 at 100; next day another model bought 10 at 110 and 4 of the first were sold at 120."""
    return rows(spark, "executions", fill(1, "BOT", 10, 100, T0), fill(2, "BOT", 10, 110, T0 + DAY, model="m"), fill(3, "SLD", 4, 120, T0 + DAY),
                dict(fill(3, "SLD", 4, 120, T0 + DAY), seq=9))


@pytest.fixture(scope="module")
def master(spark):
    return rows(spark, "instruments", dict(con_id=1, exchange="X", multiplier=D(2), symbol="AB", description="A, B\"C", sec_type="STK", issuer_id="e1"))


def test_fills_are_measured_against_their_peg(spark):
    order = lambda i, kind, offset, limit=None: dict(perm_id=i, order_id=i, ts=T0 - DAY, action="BUY", order_type=kind, aux_price=D(offset), limit_price=limit)
    log = rows(spark, "order_log", order(1, "REL", "0.5"), order(2, "PEG MID", 0, D("100.5")), order(3, "PEG MKT", 1), order(4, "LMT", 0))
    quotes = rows(spark, "quotes", dict(con_id=1, seq=1, ts=T0, bid=D(100), ask=D(102)))
    bought = rows(spark, "executions", *[fill(i, "BOT", 1, 101, T0) for i in range(1, 5)], )
    got = {r.perm_id: (r.peg_price, r.deviation) for r in execution.peg_deviation(bought, log, quotes).collect()}
    # Bid 100 + 0.5; the midpoint 101 capped at the limit 100.5; ask 102 - 1.
    assert got == {1: (100.5, 0.5), 2: (100.5, 0.5), 3: (101.0, 0.0)}


def test_working_parents_get_stops_and_hedges(spark):
    order = lambda i, **more: {**dict(order_id=i, perm_id=i, parent_id=0, ts=T0, action=" buy", order_type="LMT", quantity=D(7), limit_price=D(100)), **more}
    log = rows(spark, "order_log", order(1), order(2, action="SELL"), order(3, parent_id=1), order(4, limit_price=None))
    got = orders.derive_child_orders(log, hedge_currency="EUR").orderBy("order_id", "parent_id").collect()
    assert [(r.parent_id, r.action, r.order_type, r.quantity, r.aux_price, r.trigger_price, r.adjusted_stop_price, r.hedge_currency) for r in got] == [
        (1, "SELL", "STP", D(7), D(95), D(102), D(99), None), (1, "BUY", "MKT", D(0), None, None, None, "EUR"),
        (2, "BUY", "STP", D(7), D(105), D(98), D(101), None), (2, "SELL", "MKT", D(0), None, None, None, "EUR")]


def test_search_hits_come_back_from_their_files(spark, master):
    hits = spark.createDataFrame([("ab", 1, 1, ["FUT", "OPT"]), ("c", 1, 1, [])], "pattern string, rank int, con_id long, derivative_types array<string>")
    path = tempfile.mkdtemp(prefix="run-") + "/hits"
    files.write_search_hits(hits, master, path)
    got = sorted((r.pattern, r.con_id, r.symbol, r.derivative_types, r.description) for r in files.read_search_hits(spark, path).collect())
    assert got == [("ab", 1, "AB", ["FUT", "OPT"], "A, B\"C"), ("c", 1, "AB", [], "A, B\"C")]


def test_quotes_show_their_flags(spark):
    quotes = rows(spark, "quotes", dict(con_id=1, seq=1, ts=T0, bid=D(1), ask=D(2), bid_past_low=False, ask_past_high=True))
    got = ticks.select_ticks(rows(spark, "trades"), quotes, "BidAsk").first()
    assert (got.bid, got.ask, got.past_limit, got.unreported, got.price) == (D(1), D(2), True, None, None)


def test_bars_in_time_order_and_listings_together(spark):
    bars = spark.createDataFrame([(c, d) for d in (3, 1, 2) for c in (1, 2)], "con_id int, bar_start int")
    got = [r.bar_start for r in sort_bars(bars).collect() if r.con_id == 1]
    assert got == [1, 2, 3]
    both = union_listings(spark.createDataFrame([(1, "a")], "x int, y string"), spark.createDataFrame([(1,)], "x int"))
    assert sorted(map(tuple, both.collect()), key=str) == [(1, "a"), (1, None)]
