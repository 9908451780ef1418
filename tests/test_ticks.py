"""Frozen snapshots on hand-written exchange hours and quotes."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from marketframe.operators.ticks import frozen_snapshot, last_closes
from marketframe.sources.tables import SCHEMAS

UTC = dt.timezone.utc
HOLIDAYS = [dt.date(2026, 3, 6)]  # a Friday
HOURS = [("DAY", day, "09:30", "16:00", "America/New_York", HOLIDAYS) for day in range(1, 6)]
HOURS += [("NIGHT", 1, "22:00", "04:00", "UTC", None)]


def closes(spark, at):
    hours = spark.createDataFrame(HOURS, SCHEMAS["exchange_hours"])
    return {r.exchange: r.closed_at.astimezone(UTC) for r in last_closes(hours, F.lit(at).cast("timestamp")).collect()}


def test_last_closes(spark):
    # Sunday: Friday was a holiday, so Thursday's close counts; the Monday night session ended on Tuesday.
    assert closes(spark, dt.datetime(2026, 3, 8, 12, tzinfo=UTC)) == {
        "DAY": dt.datetime(2026, 3, 5, 21, tzinfo=UTC), "NIGHT": dt.datetime(2026, 3, 3, 4, tzinfo=UTC)}
    # Tuesday at 03:00 the night session is open; by then New York has summer time.
    assert closes(spark, dt.datetime(2026, 3, 10, 3, tzinfo=UTC)) == {"DAY": dt.datetime(2026, 3, 9, 20, tzinfo=UTC)}


def test_closed_exchanges_show_their_close(spark):
    at = dt.datetime(2026, 3, 8, 12, tzinfo=UTC)
    names = SCHEMAS["quotes"].names
    quote = lambda **row: tuple(row.get(name) for name in names)
    quotes = spark.createDataFrame(
        [quote(con_id=con, ts=ts, seq=seq, bid=Decimal(bid)) for con in (1, 2) for ts, seq, bid in
         ((dt.datetime(2026, 3, 5, 20, tzinfo=UTC), con * 10, 5), (dt.datetime(2026, 3, 5, 22, tzinfo=UTC), con * 10 + 1, 6))], SCHEMAS["quotes"])
    homes = spark.createDataFrame([(1, "DAY"), (2, None)], "con_id long, primary_exchange string")
    hours = spark.createDataFrame(HOURS, SCHEMAS["exchange_hours"])
    trades = spark.createDataFrame([], SCHEMAS["trades"])
    got = {r.con_id: (int(r.value), r.frozen) for r in frozen_snapshot(quotes, trades, homes, hours, at).collect()}
    assert got == {1: (5, True), 2: (6, False)}
