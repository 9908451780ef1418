"""Bar answers and news that arrive in any order, against their batch results; all rows are made up."""

import datetime as dt
import random
import tempfile
from decimal import Decimal
from marketframe.operators.instruments import resolve_instruments
from marketframe.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def rows(spark, table, *values):
    return spark.createDataFrame([tuple(v.get(n) for n in SCHEMAS[table].names) for v in values], SCHEMAS[table])


def test_open_descriptions_name_every_instrument(spark):
    instruments = rows(spark, "instruments", dict(con_id=1, symbol=" ab", exchange="X"), dict(con_id=1, symbol="ab", exchange="Y"), dict(con_id=2, symbol="C", exchange="Y"))
    fields = {"con_id": None, "symbol": None, "sec_type": None, "currency": None, "exchange": None, "local_symbol": None, "sec_id": None,
              "issuer_id": None, "expiry": None, "strike": None, "right": None}
    spec = lambda i, **given: (i, *{**fields, **given}.values())
    specs = spark.createDataFrame([spec(1), spec(2, exchange="SMART"), spec(3, symbol="AB", exchange="SMART"), spec(4, exchange="Y"), spec(5, con_id=9)],
                                  "spec_id long, con_id long, symbol string, sec_type string, currency string, exchange string, local_symbol string,"
                                  " sec_id string, issuer_id string, expiry string, strike decimal(18,8), right string")
    got = sorted(map(tuple, resolve_instruments(specs, instruments).collect()), key=str)
    assert got == [(1, 1, 2), (1, 2, 2), (2, 1, 2), (2, 2, 2), (3, 1, 1), (4, 1, 2), (4, 2, 2), (5, None, 0)]


def test_a_day_of_trades_without_size_has_no_spread(spark):
    from marketframe.operators.ticks import effective_spreads

    trades = rows(spark, "trades", dict(con_id=1, ts=T0, seq=1, price=Decimal(10), size=Decimal(0)))
    quotes = rows(spark, "quotes", dict(con_id=1, ts=T0, seq=1, bid=Decimal(9), ask=Decimal(11)))
    assert [tuple(r)[2:] for r in effective_spreads(trades, quotes).collect()] == [(1, None, None)]
