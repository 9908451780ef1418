"""Exposure, risk, valuation, journal and statistics on rows made up for the tests."""

import datetime as dt
import math
import random
import tempfile
from decimal import Decimal as D

import pytest

from marketframe.operators.companies import company_valuation
from marketframe.operators.exposure import account_exposure, account_risk
from marketframe.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 3, 2, 15, tzinfo=dt.timezone.utc)  # a Monday, 10:00 in New York
DAY, MINUTE = dt.timedelta(days=1), dt.timedelta(minutes=1)


def rows(spark, table, *values):
    return spark.createDataFrame([tuple(v.get(n) for n in SCHEMAS[table].names) for v in values], SCHEMAS[table])


def fill(i, side, size, price, at, **more):
    return {**dict(exec_id=f"e{i}", seq=i, account="A", con_id=1, side=side, quantity=D(size), price=D(price), ts=at), **more}


def trade(i, con_id, price, at, size=1):
    return dict(con_id=con_id, seq=i, price=D(price), size=None if size is None else D(size), ts=at)


def test_options_count_for_their_underlying_and_unknown_prices_are_counted(spark):
    master = rows(spark, "instruments", dict(con_id=1, sec_type="STK", exchange="X", symbol="S", currency="EUR"),
                  dict(con_id=2, sec_type="OPT", exchange="X", symbol="S", currency="EUR", underlying_id=1, strike=D(100), right="C", multiplier=D(100),
                       expiry=(T0 + 365 * DAY).strftime("%Y%m%d")),
                  dict(con_id=3, sec_type="STK", exchange="X", symbol="T", currency="GBP"))
    fills = rows(spark, "executions", fill(1, "SLD", 10, 100, T0), fill(2, "BOT", 1, 9, T0, con_id=2), fill(3, "BOT", 5, 7, T0, con_id=3),
                 fill(4, "BOT", 4, 100, T0, model="m"), fill(5, "BOT", 99, 100, T0 + 2 * DAY))
    trades = rows(spark, "trades", trade(1, 1, 100, T0), trade(2, 3, 7, T0), trade(3, 1, 500, T0 + 2 * DAY))
    rate = lambda seq, value: dict(account="B", tag="ExchangeRate", currency="EUR", value=value, ts=T0, seq=seq)
    values = rows(spark, "account_values", rate(1, "3"), rate(2, "2"), rate(3, "n/a"))
    got = {r.underlying_id: r for r in account_exposure(fills, master, trades, values, T0 + DAY).collect()}
    years = 1 - (DAY + 15 * 60 * MINUTE) / (365 * DAY)
    delta = 0.5 * (1 + math.erf((0.05 + 0.02) * years / (0.2 * math.sqrt(years)) / math.sqrt(2)))
    assert got[1].net == pytest.approx(2 * (-600 + 100 * 100 * delta), abs=1e-3) and got[1].gross == pytest.approx(2 * (600 + 100 * 100 * delta), abs=1e-3)
    assert tuple(got[1])[4:] == (2, 0) and tuple(got[3]) == ("A", 3, None, None, 1, 1) and len(got) == 2


def test_losses_are_those_of_past_days(spark):
    closes = {1: [100, 110, 99, 99, 50], 2: [10, None, 11, 11, 11]}
    trades = rows(spark, "trades", *[trade(10 * c + i, c, p, T0 + i * DAY) for c, prices in closes.items() for i, p in enumerate(prices) if p])
    held = spark.createDataFrame([("A", 1, 1000.0), ("A", 2, -100.0), ("B", 9, 5.0), ("C", 1, None)], "account string, underlying_id long, net double")
    got = {r.account: tuple(r)[1:] for r in account_risk(held, trades, T0 + 4 * DAY, percent=50).collect()}
    # Returns of 1: +10 %, -10 %, 0; of 2: +10 % on the second of these days.  Losses of A: -100, 110, 0.
    assert got["A"] == pytest.approx((3, 0.0, 55.0, 110.0)) and got["B"] == (3, 0.0, 0.0, 0.0) and got["C"] == (3, None, None, None)
    assert account_risk(held, trades, T0, percent=50).where("n_days <> 0 OR worst_loss IS NOT NULL").count() == 0


def test_companies_keep_figures_that_newer_reports_lack(spark):
    report = lambda kind, day, content, con_id=1: dict(kind=kind, ts=T0 + day * DAY, seq=day, con_id=con_id, content=content)
    eps = lambda *quarters: "<FinancialSummary>" + "".join(f'<EPS asofDate="{d}" period="{p}">{v}</EPS>' for d, p, v in quarters) + "</FinancialSummary>"
    year = [("2025-03-31", "3M", "1"), ("2025-06-30", "3M", "2"), ("2025-06-30", "3M", "50"), ("2025-09-30", "3M", "-1"), ("2025-12-31", "3M", "0.5"),
            ("2025-12-31", "12M", "9"), ("2024-12-31", "3M", "70"), ("2026-01-31", "3M", "")]
    documents = rows(spark, "stored_documents",
                     report("ReportSnapshot", 1, "<ReportSnapshot><Name> Old Mill </Name><Employees>7</Employees><SharesOut>100</SharesOut></ReportSnapshot>"),
                     report("ReportSnapshot", 2, "<ReportSnapshot><Name>New Mill</Name><Employees>many</Employees><SharesOut></SharesOut></ReportSnapshot>"),
                     report("ReportSnapshot", 3, "<ReportSnapshot><Name>Broken"), report("ReportSnapshot", 9, "<ReportSnapshot><Name>Later</Name></ReportSnapshot>"),
                     report("ReportsFinSummary", 1, eps(*year)), report("ReportsFinSummary", 2, eps(*year[:3])),
                     report("ReportRatios", 1, '<ReportRatios><Ratio FieldName="YIELD">2.5</Ratio><Ratio FieldName="PRICE2BK"></Ratio></ReportRatios>'),
                     report("ReportSnapshot", 1, "", con_id=2))
    got = company_valuation(documents, rows(spark, "trades", trade(1, 1, 20, T0)), T0 + 5 * DAY)
    assert [tuple(r) for r in got["companies"].collect()] == [(1, "New Mill", 7, 100, D(20), 2000.0, D("2.5"), 8.0, None, 2.5)]
    assert sorted((r.con_id, r.seq) for r in got["unreadable"].collect()) == [(1, 3), (2, 1)]
