"""Order books rebuilt from recorded depth deltas.

A book is one (instrument, venue, UTC day) and starts empty each day; a NULL
venue is the consolidated feed.  Deltas are positional: insert at p shifts
the levels at p and below down, update replaces level p, delete removes p
and shifts the rest up.  A delta that points outside the book is skipped and
counted.  Applying positional deltas is order-dependent state, so Spark
partitions and sorts the deltas by book side and time, and a small function
applies them as they stream by: a task holds one book side, not its deltas.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window
from pyspark.sql import types as T

from marketframe.operators.common import distinct_by, latest_by

SIDE_KEYS = ["con_id", "venue", "day", "side"]
_LEVEL = T.StructType([T.StructField("price", T.DecimalType(18, 8)), T.StructField("size", T.DecimalType(19, 8))])
#: A book side at the end of an hour: all its levels from the top, and the day's deltas skipped so far.
STATE_SCHEMA = T.StructType([
    T.StructField("con_id", T.LongType()), T.StructField("venue", T.StringType()), T.StructField("side", T.StringType()),
    T.StructField("hour", T.TimestampType()), T.StructField("book", T.ArrayType(_LEVEL)), T.StructField("skipped", T.LongType()),
    T.StructField("day", T.DateType())])


def apply_delta(book: list, operation: str | None, position: int | None, level: object) -> bool:
    """Change ``book`` by one delta; false if it points outside the book."""
    operation = (operation or "").lower()
    if position is None or not 0 <= position < len(book) + (operation == "insert"):
        return False
    if operation == "insert":
        book.insert(position, level)
    elif operation == "update":
        book[position] = level
    elif operation == "delete":
        del book[position]
    return operation in ("insert", "update", "delete")


def book_states(depth: DataFrame, start: DataFrame | None = None) -> DataFrame:
    """Every book side at the end of each hour in which it has deltas (``STATE_SCHEMA``).

    ``start`` holds sides (``SIDE_KEYS``, ``book``, ``skipped``) to continue
    from; the others start empty.  A repeated ``seq`` counts once.
    """
    deltas = distinct_by(depth, "seq").select("con_id", "venue", F.to_date("ts").alias("day"), "side", F.date_trunc("hour", "ts").alias("hour"),
                                              "ts", "seq", "operation", "position", F.struct("price", "size").cast(_LEVEL).alias("level"))
    rows = deltas.select("*", F.lit(None).cast(T.ArrayType(_LEVEL)).alias("book"), F.lit(None).cast("long").alias("skipped"))
    if start is not None:
        rows = rows.unionByName(start.select(*SIDE_KEYS, "book", "skipped"), allowMissingColumns=True)
    columns = [*SIDE_KEYS, "hour", "operation", "position", "level", "book", "skipped"]

    def replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        side = hour = None
        book, skipped, out = [], 0, []

        def state() -> dict:
            con_id, venue, day, name = side
            return {"con_id": con_id, "venue": venue, "side": name, "hour": hour, "book": list(book), "skipped": skipped, "day": day}

        for batch in batches:
            schema = pa.schema([pa.field(f, batch.schema.field(f).type) for f in STATE_SCHEMA.names])
            for *own, at, operation, position, level, given, missed in zip(*(batch.column(c).to_pylist() for c in columns)):
                if own != side or at != hour:
                    if hour is not None:
                        out.append(state())
                    if own != side:
                        book, skipped = [], 0
                    side, hour = own, at
                if at is None:  # the row to continue from comes first
                    book, skipped = list(given), missed
                else:
                    skipped += not apply_delta(book, operation, position, level)
            if len(out) > 1000:
                yield pa.RecordBatch.from_pylist(out, schema=schema)
                out = []
        if side is not None:
            yield pa.RecordBatch.from_pylist([*out, *([state()] if hour is not None else [])], schema=schema)

    return (rows.repartition(*SIDE_KEYS).sortWithinPartitions(*SIDE_KEYS, F.col("ts").asc_nulls_first(), "seq").select(*columns)
            .mapInArrow(replay, STATE_SCHEMA))


def top_levels(states: DataFrame, levels: int) -> DataFrame:
    """The first ``levels`` levels of each book side, one per row, from 0."""
    return (states.select(*SIDE_KEYS, F.posexplode(F.slice("book", 1, levels)).alias("level", "l"))
            .select(*SIDE_KEYS, "level", "l.price", "l.size"))


def order_book(depth: DataFrame, levels: int, as_of, merged: bool = False) -> dict[str, DataFrame]:
    """Books at ``as_of``: deltas of as_of's UTC day with ts < as_of.

    Returns the levels (per venue, or merged over venues by price) and the
    skipped-delta count per book.
    """
    as_of_ts = F.lit(as_of).cast("timestamp")
    day_start = F.date_trunc("day", as_of_ts)
    states = latest_by(book_states(depth.where((F.col("ts") >= day_start) & (F.col("ts") < as_of_ts))), SIDE_KEYS, ["hour"])
    skipped = states.groupBy("con_id", "venue", "day").agg(F.sum("skipped").alias("skipped"))
    if not merged:
        return {"levels": top_levels(states, levels).select("con_id", "venue", "side", "level", "price", "size"), "skipped": skipped}
    rows = top_levels(states, levels)
    by_price = rows.groupBy("con_id", "side", "price").agg(F.sum("size").cast("decimal(19,8)").alias("size"))
    w = Window.partitionBy("con_id", "side").orderBy(
        F.when(F.lower(F.col("side")) == "bid", -F.col("price")).otherwise(F.col("price")))
    m = by_price.withColumn("level", (F.row_number().over(w) - 1).cast("int")).where(F.col("level") < levels)
    return {"levels": m.select("con_id", F.lit(None).cast("string").alias("venue"), "side", "level", "price", "size"),
            "skipped": skipped}
