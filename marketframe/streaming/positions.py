"""Positions and their profit kept current from fills and trades.

Average cost depends on the order of all fills of a position, and fills can
come late.  So that a trigger doesn't read a position's whole history, three
tables stand beside the result:

* ``-fills``: all fills as they came, by day;
* ``-days``: each position's state at the end of every day with fills;
* the positions themselves, with their state before the last such day.

A fill of the last day or later continues from the state before that day and
replays that day alone.  Only a fill of an earlier day makes the job look up
the state before it and replay the days since.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window

from marketframe.operators.accounts import POSITION_KEYS, STATE_FIELDS, multipliers, position_history
from marketframe.operators.common import latest_by, null_safe_join
from marketframe.operators.orders import distinct_fills
from marketframe.sources.store import path_exists, read_partitioned, upsert_partitions
from marketframe.sources.tables import SCHEMAS
from marketframe.streaming.sinks import run_until_done

STATE = [f.name for f in STATE_FIELDS]
_KEY_FIELDS = [SCHEMAS["executions"][k] for k in POSITION_KEYS]
_BUCKET = T.StructField("key_bucket", T.IntegerType())
DAY_SCHEMA = T.StructType([*_KEY_FIELDS, *STATE_FIELDS, T.StructField("day", T.DateType())])
POSITION_SCHEMA = T.StructType([*_KEY_FIELDS, *STATE_FIELDS, T.StructField("last_day", T.DateType()),
                                T.StructField("before", T.StructType(STATE_FIELDS)), _BUCKET])
MARK_SCHEMA = T.StructType([*[SCHEMAS["trades"][c] for c in ("con_id", "ts", "seq")], T.StructField("mark", T.DecimalType(18, 8)), _BUCKET])


def _bucket(buckets: int):
    """Positions, marks and profits of one instrument share a bucket, the part of a table that is rewritten."""
    return F.pmod(F.xxhash64("con_id"), F.lit(buckets)).cast("int").alias("key_bucket")


def _on(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Join in which NULL equals NULL; the keys of ``left`` stay."""
    other = right.withColumnsRenamed({k: f"__{k}" for k in keys})
    return left.join(other, reduce(and_, [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys]), how).drop(*[f"__{k}" for k in keys])


def _stored(like: DataFrame, path: str, schema: T.StructType) -> DataFrame:
    spark = like.sparkSession
    return read_partitioned(spark, path, schema) if path_exists(spark, path) else spark.createDataFrame([], schema)


def revise_positions(fills: DataFrame, table: str, buckets: int = 16) -> None:
    """Bring the positions stored at ``table`` up to date with new ``fills``; repeated and late ones may be among them.

    Copies of an execution share its time, so they lie in the same day's log.
    """
    spark = fills.sparkSession
    new = fills.withColumn("day", F.to_date("ts"))
    touched = new.groupBy(*POSITION_KEYS).agg(F.min("day").alias("first_day")).select("*", _bucket(buckets)).checkpoint(eager=True)
    first = touched.agg(F.min("first_day")).first()[0]
    if first is None:
        return
    new.write.mode("append").partitionBy("day").parquet(f"{table}-fills")

    current = null_safe_join(_stored(fills, table, POSITION_SCHEMA), touched, ["key_bucket"], "left_semi").drop("key_bucket")
    start = _on(touched, current, POSITION_KEYS, "left")
    now = F.struct(*STATE)
    start = start.select(*POSITION_KEYS, "first_day", (F.col("first_day") < F.col("last_day")).alias("late"),
                         F.when(F.col("first_day") > F.col("last_day"), now).otherwise(F.col("before")).alias("start"))
    late = start.where("late").select(*POSITION_KEYS, "first_day")
    if not late.isEmpty():
        days = _on(late, _stored(fills, f"{table}-days", DAY_SCHEMA), POSITION_KEYS, "left").where("day < first_day")
        found = latest_by(days.select(*POSITION_KEYS, "day", now.alias("start")), POSITION_KEYS, ["day"]).drop("day")
        looked_up = _on(late, found, POSITION_KEYS, "left").select(*POSITION_KEYS, "first_day", "start")
        start = start.where("late IS NOT TRUE").select(*looked_up.columns).unionByName(looked_up)
    start = start.select(*POSITION_KEYS, "first_day", "start").checkpoint(eager=True)

    log = read_partitioned(spark, f"{table}-fills", new.schema).where(F.col("day") >= F.lit(first))
    again = _on(distinct_fills(log), start.drop("start"), POSITION_KEYS, "inner").where("day >= first_day")
    columns = [*POSITION_KEYS, "ts", "seq", "side", "quantity", "price"]
    # What a position starts from is one fill before the first: its quantity at its average cost.
    opened = start.where("start.quantity <> 0").select(
        *POSITION_KEYS, (F.col("first_day").cast("timestamp") - F.expr("INTERVAL 1 MICROSECOND")).alias("ts"), F.lit(0).cast("long").alias("seq"),
        F.when(F.col("start.quantity") > 0, "BOT").otherwise("SLD").alias("side"), F.abs("start.quantity").alias("quantity"),
        F.col("start.avg_cost").alias("price"))
    history = position_history(again.withColumn("price", F.col("price").cast("double")).select(*columns).unionByName(opened),
                               POSITION_KEYS, grain="hour").withColumn("day", F.to_date("ts"))
    ends = latest_by(history, [*POSITION_KEYS, "day"], ["ts", "seq"]).drop("ts", "seq")
    ends = (_on(ends, start, POSITION_KEYS, "inner").where("day >= first_day")
            .withColumn("realized", F.col("realized") + F.coalesce("start.realized", F.lit(0.0))))
    order = Window.partitionBy(*POSITION_KEYS).orderBy("day")
    ends = ends.withColumn("before", F.coalesce(F.lag(now).over(order), F.col("start"))).checkpoint(eager=True)
    upsert_partitions(spark, ends.select(*DAY_SCHEMA.names), f"{table}-days", [*POSITION_KEYS, "day"], ["day"])
    last = latest_by(ends.withColumn("last_day", F.col("day")), POSITION_KEYS, ["day"])
    upsert_partitions(spark, last.select("*", _bucket(buckets)).select(*POSITION_SCHEMA.names), table, POSITION_KEYS, ["key_bucket"])


def run_stream_accounts(executions: DataFrame, table: str, checkpoint: str, buckets: int = 16) -> None:
    """Keep quantity, average cost and realized profit of every position current; late fills take their place in (ts, seq) order."""
    def revise(batch: DataFrame, _batch_id: int) -> None:
        revise_positions(batch, table, buckets)

    run_until_done(executions.writeStream.foreachBatch(revise).option("checkpointLocation", checkpoint))


def run_stream_profit(executions: DataFrame, trades: DataFrame, instruments: DataFrame, table: str, checkpoint: str,
                      buckets: int = 16) -> None:
    """Keep every position's value and profit at ``table`` current, by fills and trades alike.

    A trigger values the positions of the instruments that it has fills or
    trades for.  An instrument's mark is its latest trade price by (ts, seq);
    what comes late or again changes nothing.
    """
    factor = multipliers(instruments)
    both = (executions.withColumn("is_fill", F.lit(True))
            .unionByName(trades.withColumn("is_fill", F.lit(False)), allowMissingColumns=True))

    def revise(batch: DataFrame, _batch_id: int) -> None:
        spark = batch.sparkSession
        revise_positions(batch.where("is_fill").select(*executions.columns), f"{table}-positions", buckets)
        prices = latest_by(batch.where("NOT is_fill").select("con_id", "ts", "seq", F.col("price").alias("mark")), ["con_id"], ["ts", "seq"])
        upsert_partitions(spark, prices.select("*", _bucket(buckets)), f"{table}-marks", ["con_id"], ["key_bucket"], ["ts", "seq"])

        changed = batch.select("con_id").distinct().select("con_id", _bucket(buckets))
        held = null_safe_join(_stored(batch, f"{table}-positions", POSITION_SCHEMA), changed, ["key_bucket", "con_id"], "left_semi")
        marks = null_safe_join(_stored(batch, f"{table}-marks", MARK_SCHEMA), changed, ["key_bucket", "con_id"], "left_semi")
        valued = held.join(marks.select("con_id", "mark"), "con_id", "left").join(factor, "con_id", "left")
        size = F.col("quantity").cast("double") * F.coalesce("mult", F.lit(1.0))
        mark = F.col("mark").cast("double")
        profit = valued.select(*POSITION_KEYS, "quantity", "avg_cost", "mark", (size * mark).alias("value"),
                               F.when(F.col("quantity") == 0, 0.0).otherwise(size * (mark - F.col("avg_cost"))).alias("unrealized"),
                               "realized", "key_bucket")
        upsert_partitions(spark, profit, table, POSITION_KEYS, ["key_bucket"])

    run_until_done(both.writeStream.foreachBatch(revise).option("checkpointLocation", checkpoint))
