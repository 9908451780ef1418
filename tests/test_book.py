"""Order-book replay: the worked case, and Spark against a direct replay on made-up deltas."""

import datetime as dt
import random
import tempfile
from decimal import Decimal

from marketframe.operators.book import apply_delta, order_book
from marketframe.sources.tables import SCHEMAS, stream_table
from marketframe.streaming.books import read_books, run_stream_order_book


def replay_depth(operations, positions, prices, sizes):
    """The book after all deltas, and how many were skipped."""
    book = []
    applied = [apply_delta(book, *delta) for delta in zip(operations, positions, zip(prices, sizes))]
    return book, applied.count(False)


def test_worked_case():
    book, skipped = replay_depth(["insert", "insert", "update", "delete"], [0, 0, 1, 0],
                                 [Decimal(10), Decimal(11), Decimal(9), None], [1, 1, 1, None])
    assert book == [(Decimal(9), 1)] and skipped == 0


def test_skips_outside():
    book, skipped = replay_depth(["insert", "update", "delete", "insert"], [1, 0, 0, 0], [1, 2, 3, 4], [1, 1, 1, 1])
    assert book == [(4, 1)] and skipped == 3


def test_spark_matches_direct_replay(spark):
    rng = random.Random(7)
    t0 = dt.datetime(2026, 3, 3, 9, tzinfo=dt.timezone.utc)
    rows, seq = [], 0
    for con in (1, 2):
        for venue in (None, "V1"):
            for side in ("bid", "ask"):
                for i in range(40):
                    seq += 1
                    op = rng.choice(["insert", "insert", "update", "delete"])
                    rows.append((con, t0 + dt.timedelta(seconds=rng.randint(0, 3600)), seq, venue, rng.randint(0, 4), op, side,
                                 Decimal(rng.randint(90, 110)), Decimal(rng.randint(1, 9))))
    rows.append(rows[5])  # an exact repeat of one delta
    df = spark.createDataFrame(rows, SCHEMAS["depth"])
    as_of = t0 + dt.timedelta(seconds=3000)
    got = {(r.con_id, r.venue, r.side, r.level): (r.price, r.size) for r in order_book(df, 3, as_of)["levels"].collect()}
    want = {}
    for con in (1, 2):
        for venue in (None, "V1"):
            for side in ("bid", "ask"):
                sel = sorted({r[2]: r for r in rows if r[0] == con and r[3] == venue and r[6] == side and r[1] < as_of}.values(),
                             key=lambda r: (r[1], r[2]))
                book, _ = replay_depth([r[5] for r in sel], [r[4] for r in sel], [r[7] for r in sel], [r[8] for r in sel])
                for i, (px, sz) in enumerate(book[:3]):
                    want[(con, venue, side, i)] = (px, sz)
    assert got == want


def test_stream_counts_late_deltas_and_equals_the_batch_book(spark):
    rng = random.Random(11)
    t0 = dt.datetime(2026, 3, 3, 9, tzinfo=dt.timezone.utc)
    rows = [(rng.choice([1, 2]), t0 + dt.timedelta(minutes=rng.randrange(2 * 1440)), seq, rng.choice([None, "V"]), rng.randint(0, 3),
             rng.choice(["insert", "insert", "insert", "update", "delete", "delete"]), rng.choice(["bid", "ask"]), Decimal(rng.randint(90, 110)), Decimal(1))
            for seq in range(500)]
    arrived, work = rows[:], tempfile.mkdtemp(prefix="run-")
    rng.shuffle(arrived)
    for part in (arrived[:300], arrived[300:304], arrived[250:]):  # a trigger each; deltas come a day late, some twice
        spark.createDataFrame(part, SCHEMAS["depth"]).coalesce(1).write.mode("append").parquet(f"{work}/in")
        run_stream_order_book(stream_table(spark, f"{work}/in", "depth"), f"{work}/books", f"{work}/cp", 3)
    got = {}
    for r in read_books(spark, f"{work}/books").orderBy("level").collect():
        got.setdefault((r.con_id, r.venue, r.day, r.side), []).append((r.price, r.size))
    want, skipped = {}, 0
    for key in {(r[0], r[3], r[1].date(), r[6]) for r in rows}:
        own = sorted((r for r in rows if (r[0], r[3], r[1].date(), r[6]) == key), key=lambda r: r[1:3])
        book, missed = replay_depth(*zip(*[(r[5], r[4], r[7], r[8]) for r in own]))
        if book:
            want[key] = book[:3]
        if key[2] == dt.date(2026, 3, 4):
            skipped += missed
    assert got == want
    counts = order_book(spark.createDataFrame(rows, SCHEMAS["depth"]), 3, dt.datetime(2026, 3, 4, 23, 59, 59, tzinfo=dt.timezone.utc))["skipped"]
    assert sum(r.skipped for r in counts.collect()) == skipped
