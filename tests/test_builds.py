"""Stored builds on small rows made up for the tests."""

import datetime as dt
import random
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F
from marketframe.operators.catalog import reconcile_listings
from marketframe.plans.builds import update_account_history
from marketframe.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 3, 2, 12, tzinfo=dt.timezone.utc)  # a Monday


def rows(spark, table, *values):
    return spark.createDataFrame([tuple(v.get(n) for n in SCHEMAS[table].names) for v in values], SCHEMAS[table])


def test_listings_and_master_are_compared_by_symbol_and_currency(spark):
    catalog = spark.createDataFrame(
        [("stk", "EU", "X", 1, " ab", "EUR"), ("stk", "EU", "X", 1, "AB", "EUR"), ("etf", "EU", "X", 1, "AB", None), ("stk", "EU", "X", 2, "C", None),
         ("stk", "EU", "X", 3, "D", "USD"), ("stk", "EU", "X", 0, "E", "USD"), ("stk", "EU", "X", None, "F", "USD")],
        "product string, region string, exchange string, con_id long, broker_symbol string, currency string")
    master = rows(spark, "instruments", dict(con_id=1, symbol="Ab ", currency="EUR"), dict(con_id=1, symbol="Q", currency="EUR"),
                  dict(con_id=2, symbol="C"), dict(con_id=4, symbol="G", currency="USD"))
    assert sorted(map(tuple, reconcile_listings(catalog, master).collect())) == [
        (1, "matched", 2, ["AB"], ["AB", "Q"]), (2, "conflict", 1, ["C"], ["C"]), (3, "new", 1, ["D"], []), (4, "unlisted", 0, [], ["G"])]


def test_late_messages_rewrite_the_days_that_they_change(spark):
    message = lambda seq, day, value, **more: {**dict(account="A", tag="Cash", currency="EUR", seq=seq, value=value, ts=T0 + dt.timedelta(days=day)), **more}
    rate = lambda seq, day, value: message(seq, day, value, account="B", tag="ExchangeRate")
    path = tempfile.mkdtemp(prefix="run-") + "/history"
    first = [message(1, 0, "10"), rate(2, 1, "2"), message(3, 3, "n/a"), message(4, 3, "7", currency=None), message(5, 4, "TRUST", tag="Type")]
    update_account_history(rows(spark, "account_values", *first), path)
    files = lambda: {r.day: r.f for r in spark.read.parquet(path).select("day", F.input_file_name().alias("f")).distinct().collect()}
    before = files()
    got = update_account_history(rows(spark, "account_values", message(6, 2, "30"), first[0]), path)
    values = [(r.value and int(r.value), r.change and int(r.change), r.n_unconverted) for r in got.orderBy("day").collect()]
    assert values == [(None, None, 1), (20, None, 0), (60, 40, 0), (60, 0, 1), (60, 0, 1)]
    after = files()
    assert [before[d] == after[d] for d in sorted(before)] == [True, True, False, False, False]
