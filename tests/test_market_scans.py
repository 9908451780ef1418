"""Stored and live market scans on made-up trades, against the scans of single days."""

import datetime as dt
import random
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketframe.operators import scanners
from marketframe.operators.market_scans import Universe, daily_market, last_day_ranks
from marketframe.plans.scans import read_market_scans, run_stream_scans, update_market_scans
from marketframe.sources.tables import SCHEMAS, stream_table

T0 = dt.datetime(2026, 3, 2, 14, tzinfo=dt.timezone.utc)


def rows(spark, table, *values):
    names = SCHEMAS[table].names
    return spark.createDataFrame([tuple(v.get(n) for n in names) for v in values], SCHEMAS[table])


@pytest.fixture(scope="module")
def master(spark):
    return rows(spark, "instruments",
                *[dict(con_id=i, sec_type="STK", primary_exchange="XA" if i < 4 else "XB", exchange="XA", symbol=f"S{i}", currency="EUR") for i in range(1, 7)],
                dict(con_id=1, sec_type="STK", primary_exchange="XB", exchange="XB", symbol="S1", currency="USD"),
                *[dict(con_id=10 + i, sec_type="OPT", exchange="XA", symbol="S1", right=r, underlying_id=i // 2 + 1) for i, r in enumerate("CPCP")],
                *[dict(con_id=20 + i, sec_type="BAG", exchange="XA", symbol="B") for i in range(2)])


def trade(rng, seq, days=30):
    return dict(con_id=rng.choice([1, 2, 3, 4, 5, 6, 10, 11, 12, 13, 20, 21]), seq=seq, ts=T0 + dt.timedelta(hours=rng.randrange(24 * days)),
                price=Decimal(rng.randrange(90, 110)), size=rng.choice([None, Decimal(1), Decimal(rng.randrange(100))]))


def listed(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_every_day_is_ranked_as_alone_however_late_trades_come(spark, master):
    rng = random.Random(4)
    trades = [trade(rng, i) for i in range(400)]
    rng.shuffle(trades)
    none = [rows(spark, "stored_documents"), rows(spark, "account_values")]
    path = tempfile.mkdtemp(prefix="run-") + "/scans"
    for part in (trades[:300], trades[300:305], trades[250:]):  # the last repeats some
        update_market_scans(rows(spark, "trades", *part), master, *none, path, k=4)
    everything = rows(spark, "trades", *trades)
    got = read_market_scans(spark, path)
    for day in (dt.date(2026, 3, 3), dt.date(2026, 3, 20), dt.date(2026, 3, 30)):
        for scan, alone in (("MOST_ACTIVE", scanners.scan_most_active(everything, day, 4).withColumn("score", F.col("volume").cast("double"))),
                            ("HOT_BY_VOLUME", scanners.scan_hot_volume(everything, day, 4)),
                            ("TOP_PERC_GAIN", scanners.scan_top_gainers(everything, day, 4))):
            found = got.where((F.col("day") == day) & (F.col("scan") == scan)).select("rank", "con_id", "score")
            assert listed(found, "rank") == listed(alone.select("rank", "con_id", "score"), "rank")


def test_universe_is_known_as_of_each_day(spark, master):
    day = dt.timedelta(days=1)
    trades = [dict(con_id=c, seq=10 * c + d, ts=T0 + d * day, price=Decimal(10), size=Decimal(c * (d + 1))) for c in (1, 2, 4, 10) for d in range(3)]
    report = lambda con_id, at, xml: dict(kind="ReportSnapshot", con_id=con_id, ts=at, seq=1, content=xml)
    shares = "<ReportSnapshot><SharesOut>{}</SharesOut></ReportSnapshot>"
    documents = rows(spark, "stored_documents", report(1, T0 + day, shares.format(100)), report(1, T0 + 2 * day, shares.format(500)[:-3]),
                     report(2, T0, shares.format(7)), report(2, T0, shares.format(9)), report(2, T0 + day, shares.format("")))
    rate = lambda at, seq, value: dict(account="A", tag="ExchangeRate", currency="EUR", ts=at, seq=seq, value=value)
    values = rows(spark, "account_values", rate(T0, 1, "2"), rate(T0 + 2 * day, 2, "3"), rate(T0 + 2 * day, 3, "n/a"))
    path = tempfile.mkdtemp(prefix="run-") + "/scans"
    update_market_scans(rows(spark, "trades", *trades), master, documents, values, path, 5, Universe(exchange="XA", market_cap=150))
    got = read_market_scans(spark, path).where("scan = 'MOST_ACTIVE'").select("day", "rank", "con_id", "market_cap", "option_volume", "avg_volume")
    date = lambda d: (T0 + d * day).date()
    # Instrument 4 has another exchange; 1 has no report on the first day, and its broken one is never read.
    assert listed(got, "day", "rank") == [
        (date(0), 1, 2, 180.0, Decimal(0), None),
        (date(1), 1, 2, 180.0, Decimal(0), 2.0), (date(1), 2, 1, 2000.0, Decimal(20), 1.0),
        (date(2), 1, 2, 270.0, Decimal(0), 3.0), (date(2), 2, 1, 3000.0, Decimal(30), 1.5)]
    # A late trade lifts no bound, but a higher one now leaves a day without ranks.
    update_market_scans(rows(spark, "trades", dict(trades[0], seq=999)), master, documents, values, path, 5, Universe(market_cap=10_000))
    assert read_market_scans(spark, path).count() == 0


def test_live_scans_equal_those_of_the_last_day(spark, master):
    rng = random.Random(9)
    trades = [trade(rng, i, days=5) for i in range(300)]
    work = tempfile.mkdtemp(prefix="run-")
    for part in (trades[200:], trades[:210]):
        rows(spark, "trades", *part).coalesce(1).write.mode("append").parquet(f"{work}/in")
        run_stream_scans(stream_table(spark, f"{work}/in", "trades"), master, f"{work}/scans", f"{work}/cp", k=3)
    everything, day = rows(spark, "trades", *trades), dt.date(2026, 3, 7)
    assert spark.read.parquet(f"{work}/scans").count() and everything.agg(F.max(F.to_date("ts"))).first()[0] == day
    alone = [("HOT_BY_VOLUME", scanners.scan_hot_volume(everything, day, 3), "con_id", "score"),
             ("TOP_PERC_GAIN", scanners.scan_top_gainers(everything, day, 3), "con_id", "score"),
             ("HIGH_OPT_VOLUME_PUT_CALL_RATIO", scanners.scan_put_call_ratio(everything, master, day, 3), "underlying_id", "ratio"),
             ("COMBO_LATEST_TRADE", scanners.scan_latest_combos(everything, master, 3).withColumn("none", F.lit(None)), "con_id", "none")]
    for scan, ranked, key, score in alone:
        found = spark.read.parquet(f"{work}/scans").where(F.col("scan") == scan).select("rank", "id", "score")
        assert listed(found, "rank") == listed(ranked.select("rank", key, score), "rank"), scan
    assert last_day_ranks(daily_market(everything.limit(0)), master, day, 3).count() == 0
