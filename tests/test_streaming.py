"""Streaming jobs on made-up trades spread over files: restart from the
checkpoint, and equality with the batch operators."""

import datetime as dt
import tempfile
from decimal import Decimal

from marketframe.operators import bars
from marketframe.sources.store import upsert_partitions
from marketframe.streaming import positions

T0 = dt.datetime(2026, 3, 2, 14, tzinfo=dt.timezone.utc)


def _trades(start_seq, n, offset_s):
    rows = []
    for i in range(n):
        seq = start_seq + i
        rows.append((1 + seq % 3, T0 + dt.timedelta(seconds=offset_s + i * 2), seq, Decimal(100 + seq % 7), Decimal(1 + seq % 4),
                     "X", None, False, seq % 10 == 0))
    return rows


def test_bars_received_later_win_in_any_order_of_merging(spark):
    schema = "key long, part string, price long, received_at long, seq long"
    first, second = [(1, "p", 100, 5, 1)], [(1, "p", 101, 9, 2)]
    for order in ((first, second), (second, first)):
        path = tempfile.mkdtemp(prefix="run-") + "/bars"
        for rows in order:
            upsert_partitions(spark, spark.createDataFrame(rows, schema), path, ["key"], ["part"], ["received_at", "seq"])
        assert [r.price for r in spark.read.parquet(path).collect()] == [101]
