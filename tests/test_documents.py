"""Documents, dimensions, account summaries and chained conditions on small made-up inputs."""

import datetime as dt
from decimal import Decimal

from marketframe.operators import documents as d
from marketframe.operators.conditions import first_triggers
from marketframe.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 3, 2, 10, tzinfo=dt.timezone.utc)

# Allocation documents below are made up for the test.
GROUPS_OLD = "<ListOfGroups><Group><name>G</name><ListOfAccts><String>A1</String></ListOfAccts><defaultMethod>Equal</defaultMethod></Group></ListOfGroups>"
GROUPS_NEW = ("<ListOfGroups><Group><name>G</name><ListOfAccts><String>A1</String><String>A2</String></ListOfAccts>"
              "<defaultMethod>AvailableEquity</defaultMethod></Group></ListOfGroups>")
PROFILES = ("<ListOfAllocationProfiles><AllocationProfile><name>P</name><type>1</type><ListOfAllocations>"
            "<Allocation><acct>A1</acct><amount>60.0</amount></Allocation><Allocation><acct>A2</acct><amount>40.0</amount></Allocation>"
            "</ListOfAllocations></AllocationProfile></ListOfAllocationProfiles>")


def test_allocations_newest_document_wins(spark):
    docs = spark.createDataFrame([("groups", T0, GROUPS_OLD), ("groups", T0 + dt.timedelta(1), GROUPS_NEW), ("profiles", T0, PROFILES)],
                                 "kind string, ts timestamp, xml string")
    rows = sorted(tuple(r) for r in d.load_allocations(docs).collect())
    assert rows == [("G", "AvailableEquity", "A1", None), ("G", "AvailableEquity", "A2", None),
                    ("P", "percent", "A1", 60.0), ("P", "percent", "A2", 40.0)]


def test_calendar_routes_codes(spark):
    cal = spark.createDataFrame([(1, T0, '{"event_type":"Earnings","date":"20260310","description":"Q1"}'),
                                 (1, T0, '{"event_type":"Dividend","date":"20260401","description":"x"}'),
                                 (2, T0, '{"event_type":"Earnings","date":"20260311","description":"Q1"}')],
                                "con_id long, ts timestamp, payload string")
    watch = spark.createDataFrame([(1,)], "con_id long")
    ev = d.filter_calendar(cal, watch, dt.date(2026, 3, 1), dt.date(2026, 3, 31)).collect()
    assert [(r.con_id, r.event_type, r.event_date) for r in ev] == [(1, "Earnings", dt.date(2026, 3, 10))]
    req = spark.createDataFrame([(1, "SMART"), (2, "SMART")], "con_id long, exchange string")
    routes = spark.createDataFrame([(2, 20, "NYSE")], "con_id long, target_id long, exchange string")
    got = sorted(tuple(r) for r in d.route_to_underlying(req, routes).collect())
    assert got == [(1, "SMART", False), (20, "NYSE", True)]
    dim = spark.createDataFrame([("N", "New York"), ("Q", "Nasdaq")], "code string, name string")
    codes = spark.createDataFrame([("N",), ("Z",)], "venue string")
    assert sorted((r.venue, r.venue_name) for r in d.enrich_codes(codes, "venue", dim).collect()) == [("N", "New York"), ("Z", None)]


def test_call_counts_with_zeros(spark):
    log = spark.createDataFrame([("c1", 1, "in", "tickPrice", 7), ("c1", 2, "in", "tickPrice", 7), ("c1", 3, "in", "error", 7)],
                                "client string, seq long, direction string, method string, req_id long")
    got = {(r.client, r.method): r.n for r in d.call_counts(log, ["tickPrice", "tickSize"]).collect()}
    assert got == {("c1", "tickPrice"): 2, ("c1", "tickSize"): 0, ("c1", "error"): 1}


def test_first_triggers_left_fold(spark):
    trades = spark.createDataFrame([(1, T0 + dt.timedelta(minutes=i), i, Decimal(p), Decimal(10), "X", None, False, False)
                                    for i, p in enumerate([100, 103, 106, 104, 107])], SCHEMAS["trades"])
    cond = spark.createDataFrame([
        (1, 0, "price", 1, 0.0, None, True, False), (1, 1, "price", 1, 1000.0, None, True, True), (1, 2, "price", 1, 0.0, None, False, False),
        (2, 0, "price", 1, 105.0, None, True, True), (2, 1, "time", None, None, T0 + dt.timedelta(minutes=3), True, False),
        (3, 0, "volume", 1, 30.0, None, True, False)],
        "rule_id long, position int, kind string, con_id long, threshold double, at timestamp, is_more boolean, and_next boolean")
    got = {r.rule_id: (r.trigger_ts, r.trigger_seq) for r in first_triggers(cond, trades).collect()}
    assert got[1] == (None, None)
    naive = T0.replace(tzinfo=None)
    assert got[2] == (naive + dt.timedelta(minutes=3), None)
    assert got[3] == (naive + dt.timedelta(minutes=2), 2)


def test_first_triggers_day_volume_across_hours(spark):
    # Made-up trades: one instrument over two UTC days, several per hour, one with no size.
    import random
    rnd = random.Random(7)
    rows, seq = [], 0
    for day in range(2):
        for k in range(40):
            seq += 1
            ts = T0 + dt.timedelta(days=day, minutes=rnd.randrange(0, 300))
            size = None if seq == 5 else Decimal(rnd.randrange(0, 20))
            rows.append((1, ts, seq, Decimal(100), size, "X", None, False, False))
    trades = spark.createDataFrame(rows, SCHEMAS["trades"])
    thresholds = [1.0, 50.0, 150.0, 300.0, 390.0, 10_000.0]
    cond = spark.createDataFrame([(i, 0, "volume", 1, th, None, True, False) for i, th in enumerate(thresholds)],
                                 "rule_id long, position int, kind string, con_id long, threshold double, at timestamp, is_more boolean, and_next boolean")
    got = {r.rule_id: r.trigger_seq for r in first_triggers(cond, trades).collect()}
    walk, vol, day = [], 0, None
    for r in sorted(rows, key=lambda r: (r[1], r[2])):
        if r[1].date() != day:
            day, vol = r[1].date(), 0
        vol += int(r[4] or 0)
        walk.append((vol, r[2]))
    for i, th in enumerate(thresholds):
        assert got[i] == next((s for v, s in walk if v >= th), None)
