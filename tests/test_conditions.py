"""Conditional orders on made-up trades and fills, against a walk over all moments."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from marketframe.operators.conditions import clock_changes, conditional_orders, market_changes
from marketframe.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
US = dt.timedelta(microseconds=1)


def holds(c, t, placed, trades, fills):
    """Whether one condition is true at ``t``."""
    kind, con_id, threshold, at, is_more, _ = c
    if kind == "time":
        return t >= at if is_more else t <= at
    if kind == "execution":
        return any(f[0] == con_id and placed <= f[1] <= t for f in fills)
    seen = sorted(x for x in trades if x[0] == con_id and x[1] <= t)
    if not seen or kind != "price" and seen[-1][1].date() != t.date():
        return False
    value = seen[-1][3]
    if kind == "volume":
        value = sum(x[4] or 0 for x in seen if x[1].date() == t.date())
    if kind == "percent_change":
        earlier = [x for x in seen if x[1].date() < t.date()]
        if not earlier:
            return False
        threshold = (100 + threshold) * earlier[-1][3] / 100
    return value >= threshold if is_more else value <= threshold


def first_moment(conditions, placed, trades, fills):
    moments = {placed, *[x[1] for x in trades + fills], *[c[3] for c in conditions if c[3]]}
    for t in sorted(m for m in moments if m >= placed):
        truth = holds(conditions[0], t, placed, trades, fills)
        for before, c in zip(conditions, conditions[1:]):
            now = holds(c, t, placed, trades, fills)
            truth = truth and now if before[5] else truth or now
        if truth:
            return t


@pytest.mark.parametrize("seed", [1, 2])
def test_orders_become_active_at_the_first_moment(spark, seed):
    rng = random.Random(seed)
    when = lambda: T0 + dt.timedelta(hours=rng.randrange(24 * 6), minutes=rng.choice([0, 0, 30]))  # midnights and equal times included
    trades = [(rng.choice([1, 2, 3]), when(), seq, Decimal(rng.randrange(95, 106)), rng.choice([None, Decimal(rng.randrange(9))])) for seq in range(260)]
    fills = [(rng.choice([1, 2, 4]), when(), seq) for seq in range(12)]
    terms, log, want = [], [], {}
    for order_id in range(150):
        chain = []
        for _ in range(rng.choice([1, 1, 2, 3])):
            kind, is_more = rng.choice(["price", "volume", "percent_change", "time", "execution"]), rng.random() < 0.5
            threshold = {"price": rng.randrange(93, 108), "volume": rng.randrange(40), "percent_change": rng.randrange(-7, 8)}.get(kind)
            chain.append((kind, None if kind == "time" else rng.choice([1, 2, 3, 4]), None if threshold is None else Decimal(threshold),
                          when() if kind == "time" else None, None if kind == "execution" else is_more, rng.random() < 0.6))
        placed = when() + rng.choice([0, 1]) * US
        terms.append(tuple({"order_id": order_id, "conditions": chain}.get(n) for n in SCHEMAS["order_terms"].names))
        log += [tuple({"order_id": order_id, "ts": t}.get(n) for n in SCHEMAS["order_log"].names) for t in (placed, placed + dt.timedelta(days=1))]
        want[order_id] = (placed, first_moment(chain, placed, trades, fills))
    terms.append(tuple({"order_id": 999, "conditions": []}.get(n) for n in SCHEMAS["order_terms"].names))
    got = conditional_orders(
        spark.createDataFrame(terms, SCHEMAS["order_terms"]), spark.createDataFrame(log, SCHEMAS["order_log"]),
        spark.createDataFrame([(*t, None, None, False, False) for t in trades + trades[:20]], SCHEMAS["trades"]),
        spark.createDataFrame([tuple({"exec_id": str(f[2]), "con_id": f[0], "ts": f[1], "seq": f[2]}.get(n) for n in SCHEMAS["executions"].names)
                               for f in fills], SCHEMAS["executions"]))
    aware = lambda t: t and t.replace(tzinfo=dt.timezone.utc)
    assert {r.order_id: (aware(r.placed_at), aware(r.active_at)) for r in got.collect()} == want
    assert len({t for _, t in want.values()}) > 20


def test_orders_on_a_busy_instrument_look_at_few_single_trades(spark):
    """Every trade crosses all thresholds, but each order needs only the first minutes after it was placed."""
    n_trades, n_orders = 3000, 40
    trades = spark.createDataFrame([(1, T0 + dt.timedelta(seconds=20 * i), i, Decimal(90 + 20 * (i % 2)), Decimal(1)) for i in range(n_trades)],
                                   "con_id long, ts timestamp, seq long, price decimal(18,8), size decimal(18,8)")
    rules = spark.createDataFrame(
        [(i, T0 + dt.timedelta(minutes=10 * i), 0, "price", 1, Decimal(100), None, True, None) for i in range(n_orders)],
        "rule_id long, placed_at timestamp, position int, kind string, con_id long, threshold decimal(18,8), at timestamp, is_more boolean, and_next boolean")
    placed = rules.selectExpr("rule_id", "placed_at", "position AS last", "map(0, false) AS and_next")
    changes = market_changes(rules, trades, clock_changes(rules), placed, ["ts", "seq"])
    assert changes.count() < 0.1 * n_trades * n_orders
