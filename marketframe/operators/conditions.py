"""Chained order conditions evaluated over recorded trades and fills.

A rule is a list of conditions joined left to right by AND / OR (no
precedence; the connector of the last condition is ignored).  ``is_more`` asks
for at least the threshold, otherwise at most.  Kinds:

* ``price``: the instrument's last trade price;
* ``percent_change`` (or ``percent``): that price against the last one of its previous trading day;
* ``volume``: its traded size of the UTC day so far;
* ``time``: the clock against ``at``;
* ``execution``: the instrument was filled since the rule was placed.

Volume and percent conditions need a trade on the day.  A condition that lacks
a value is false.

Only moments at which a whole chain may come to hold matter.  Each condition
meets its instrument's daily ranges of price and volume.  A day that crosses its
threshold is opened only if the chain may hold on it, given what is known of the
other conditions, and did not surely hold before.  The same goes for the hours of
open days and the minutes of open hours, so few single trades are looked at,
however many orders watch a busy instrument.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from marketframe.operators.asof import asof_join, running_totals, with_next_time
from marketframe.llm.groups import stored
from marketframe.operators.common import distinct_by

#: A condition's ``truth`` from a moment on; NULL while it changes inside the period that starts at ``open``.
CHANGE = ["rule_id", "position", "ts", "seq", "truth", "open"]
PERIODS = ["day", "hour", "minute"]
CONDITION = ["rule_id", "position", "kind", "is_more", "limit", "con_id"]


def _ranges(ticks: DataFrame, period: list[str]) -> DataFrame:
    """Lowest, highest, first and last values of each instrument's periods.

    ``day_trades`` numbers the trades of a day.  Ordered by (ts, seq) instead, all
    trades of a task would be sorted in memory before they are aggregated.
    """
    return ticks.groupBy("con_id", *period).agg(
        F.min("price").alias("p_low"), F.max("price").alias("p_high"), F.min("day_volume").alias("v_low"), F.max("day_volume").alias("v_high"),
        F.struct(F.min("ts").alias("ts"), F.min_by("seq", "day_trades").alias("seq")).alias("first"),
        F.struct(F.max("ts").alias("ts"), F.max_by("seq", "day_trades").alias("seq")).alias("last"),
        F.max_by("price", "day_trades").alias("close"), F.max_by("day_volume", "day_trades").alias("v_close"))


def _holds(low: Column, high: Column) -> Column:
    """Whether the condition holds for all values from ``low`` to ``high``; NULL if it depends."""
    limit = F.col("limit")
    return (F.when(limit.isNull(), False)
            .when(F.col("is_more"), F.when(low >= limit, True).when(high < limit, False))
            .otherwise(F.when(high <= limit, True).when(low > limit, False)))


def _value(price: str, volume: str) -> Column:
    """What the condition looks at: prices in hundredths, as percentages are."""
    return F.when(F.col("kind") == "volume", F.col(volume).cast("decimal(38,16)")).otherwise((F.col(price) * 100).cast("decimal(38,16)"))


def _truths(periods: DataFrame) -> DataFrame:
    """Each condition's ``truth`` in its period (NULL if it changes) and ``after`` the period's last trade."""
    end = _value("close", "v_close")
    return periods.withColumns({"truth": _holds(_value("p_low", "v_low"), _value("p_high", "v_high")), "after": _holds(end, end)})


def _change(at: str, truth: Column, period: Column | None = None) -> list[Column | str]:
    opened = F.lit(None).cast("timestamp") if period is None else period
    return ["rule_id", "position", F.col(f"{at}.ts").alias("ts"), F.col(f"{at}.seq").alias("seq"), truth.alias("truth"), opened.alias("open")]


def market_changes(conditions: DataFrame, trades: DataFrame, others: DataFrame, rules: DataFrame, moment: Sequence[str]) -> DataFrame:
    """``others`` and when price, percent and volume conditions hold or stop to hold (``CHANGE``).

    Where a condition's truth can't make its rule's chain hold for the first time, it may be given as false.
    Repeats of the present truth may be among the rows.
    """
    t = distinct_by(trades.select("con_id", "ts", "seq", "price", F.coalesce("size", F.lit(0)).alias("size")), "seq")
    t = stored(t.withColumn("day", F.date_trunc("day", "ts")), "watched-trades")
    t = running_totals(t, ["con_id", "day"], ["ts", "seq"], {"day_volume": "size", "day_trades": F.lit(1)}, last_per_ts="seq" not in moment)
    ticks = stored(t.withColumns({period: F.date_trunc(period, "ts") for period in PERIODS[1:]}).drop("size"), "day-volumes")
    order = Window.partitionBy("con_id").orderBy("day")
    days = _ranges(ticks, ["day"]).select("*", F.lag("close").over(order).alias("previous"), F.lead("first.ts").over(order).alias("next"))

    c = conditions.withColumn("threshold", F.col("threshold").cast("decimal(18,8)"))
    # A rule needs the days from its placement on, and the last one before that.
    rows = c.join(days, "con_id").where(F.col("next").isNull() | (F.to_date("next") >= F.to_date("placed_at")))
    limit = (F.when(F.col("kind") == "volume", F.col("threshold").cast("decimal(38,16)"))
             .when(F.col("kind") == "price", (F.col("threshold") * 100).cast("decimal(38,16)"))
             .otherwise(((F.col("threshold") + 100) * F.col("previous")).cast("decimal(38,16)")))
    rows = stored(_truths(rows.withColumn("limit", limit)).select(*CONDITION, "day", "first", "last", "next", "truth", "after"), "condition-days")
    midnight = F.date_add("day", 1).cast("timestamp")
    over = rows.where((F.col("kind") != "price") & F.coalesce("truth", F.lit(True)) & (F.col("next").isNull() | (F.col("next") > midnight)))
    changes = others.unionByName(over.withColumn("end", F.struct(midnight.alias("ts"), F.lit(None).cast("long").alias("seq")))
                                 .select(*_change("end", F.lit(False))))
    for period, finer in zip(PERIODS, [*PERIODS[1:], None]):
        changes = changes.unionByName(rows.where("truth IS NOT NULL").select(*_change("first", F.col("truth"))))
        crossed = rows.where("truth IS NULL")
        after = crossed.select(*_change("last", F.col("after")))
        states = replay(changes.unionByName(crossed.select(*_change("first", F.col("truth"), F.col(period)))).unionByName(after), rules, moment)
        needed = stored(open_periods(states, moment).withColumnRenamed("open", period), "open-periods")
        key = ["rule_id", "position", period]
        closed = crossed.join(needed, key, "left_anti")
        changes = (changes.unionByName(closed.select(*_change("first", F.lit(False))))
                   .unionByName(closed.select(*_change("last", F.col("after")))))
        inside = crossed.join(needed, key, "left_semi").select(*CONDITION, period)
        if finer:
            # The finer ranges of all other periods would only fill memory.
            opened = ticks.join(inside.select("con_id", period).distinct(), ["con_id", period], "left_semi")
            rows = stored(_truths(inside.join(_ranges(opened, [period, finer]), ["con_id", period]))
                          .select(*CONDITION, finer, "first", "last", "truth", "after"), f"condition-{finer}s")
    value = _value("price", "day_volume")
    single = inside.join(ticks, ["con_id", period]).withColumn("at", F.struct("ts", "seq"))
    return changes.unionByName(single.select(*_change("at", _holds(value, value))))


def clock_changes(conditions: DataFrame) -> DataFrame:
    """When time conditions change: at their time, or right after it for those that hold up to it."""
    c = conditions.where(F.col("kind") == "time")
    none, whole = F.lit(None).cast("long").alias("seq"), F.lit(None).cast("timestamp").alias("open")
    after = F.when(F.col("is_more"), F.col("at")).otherwise(F.col("at") + F.expr("INTERVAL 1 MICROSECOND"))
    return (c.select("rule_id", "position", after.alias("ts"), none, F.col("is_more").alias("truth"), whole)
            .unionByName(c.where(~F.col("is_more")).select("rule_id", "position", F.lit("0001-01-01").cast("timestamp").alias("ts"), none, F.lit(True).alias("truth"), whole)))


def fill_changes(conditions: DataFrame, executions: DataFrame) -> DataFrame:
    """The first fill of each execution condition's instrument at or after its rule's placement."""
    fills = executions.groupBy("con_id", "ts").agg(F.min("seq").alias("seq"))
    firsts = fills.groupBy("con_id").agg(F.min("ts").alias("first"))
    c = conditions.where(F.col("kind") == "execution").withColumn("before", F.col("placed_at") - F.expr("INTERVAL 1 MICROSECOND"))
    found = asof_join(c, with_next_time(fills, ["con_id"]), ["con_id"], left_ts="before", right_cols=["next_ts"], prefix="fill_")
    first = F.when(F.col("fill_ts").isNull(), F.col("first")).otherwise(F.col("fill_next_ts"))
    return (found.join(firsts, "con_id").select("rule_id", "position", first.alias("ts"), F.lit(None).cast("long").alias("seq"), F.lit(True).alias("truth"),
                                                F.lit(None).cast("timestamp").alias("open"))
            .where("ts IS NOT NULL"))


def replay(changes: DataFrame, rules: DataFrame, moment: Sequence[str]) -> DataFrame:
    """Each rule's moments from ``placed_at`` on: whether its chain ``may`` and whether it must (``sure``) hold, and the ``open`` periods.

    ``open`` lists, by position, the start of the period in which the condition changes at that moment.
    """
    placed = rules.select("rule_id", F.lit(-1).alias("position"), F.col("placed_at").alias("ts"), F.lit(None).cast("long").alias("seq"),
                          F.lit(None).cast("boolean").alias("truth"), F.lit(None).cast("timestamp").alias("open"))
    upto = (Window.partitionBy("rule_id").orderBy(*[F.col(m).asc_nulls_first() for m in moment])
            .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    n = rules.agg(F.max("last")).first()[0] or 0
    state = lambda p: F.last(F.when(F.col("position") == p, F.struct("truth", "open")), ignorenulls=True).over(upto)
    states = changes.unionByName(placed).select("rule_id", "ts", "seq", *[state(p).alias(f"is_{p}") for p in range(n + 1)]).join(rules, "rule_id")

    def chain(unknown) -> Column:
        holds = lambda p: F.coalesce(F.col(f"is_{p}.truth"), unknown(p))
        whole = holds(0)
        for p in range(1, n + 1):
            joined = F.when(F.col("and_next")[p - 1], whole & holds(p)).otherwise(whole | holds(p))
            whole = F.when(F.col("last") >= p, joined).otherwise(whole)
        return whole

    return states.where("ts >= placed_at").select(
        "rule_id", "ts", "seq", chain(lambda p: F.col(f"is_{p}.open").isNotNull()).alias("may"), chain(lambda p: F.lit(False)).alias("sure"),
        F.array(*[F.col(f"is_{p}.open") for p in range(n + 1)]).alias("open"))


def open_periods(states: DataFrame, moment: Sequence[str]) -> DataFrame:
    """``rule_id``, ``position`` and ``open``: the periods inside which a chain may come to hold before it surely does."""
    at = F.struct(*moment)
    ends = states.withColumn("end", F.min(F.when(F.col("sure"), at)).over(Window.partitionBy("rule_id")))
    return (ends.where(F.col("may") & (F.col("end").isNull() | (at < F.col("end"))))
            .select("rule_id", F.posexplode("open").alias("position", "open")).where("open IS NOT NULL").distinct())


def first_moments(conditions: DataFrame, trades: DataFrame, executions: DataFrame | None, moment: Sequence[str]) -> DataFrame:
    """The first time (``ts``, ``seq``) from ``placed_at`` on at which each rule's chain holds; rules that never do are left out.

    ``conditions``: rule_id, placed_at, position (0..), kind, con_id, threshold, at, is_more, and_next.
    Changes that agree in the columns ``moment`` happen at once.
    """
    changes = clock_changes(conditions)
    if executions is not None:
        changes = changes.unionByName(fill_changes(conditions, executions))
    rules = conditions.groupBy("rule_id").agg(F.min("placed_at").alias("placed_at"), F.max("position").alias("last"),
                                              F.map_from_entries(F.collect_list(F.struct("position", F.coalesce("and_next", F.lit(False))))).alias("and_next"))
    changes, rules = stored(changes, "clock-and-fill-changes"), stored(rules, "rules")
    changes = market_changes(on_market(conditions), trades, changes, rules, moment)
    hits = replay(changes, rules, moment).where("sure").groupBy("rule_id").agg(F.min(F.struct("ts", "seq")).alias("h"))
    return hits.select("rule_id", "h.ts", "h.seq")


def on_market(conditions: DataFrame) -> DataFrame:
    return conditions.where(~F.col("kind").isin("time", "execution"))


def watched(trades: DataFrame, conditions: DataFrame) -> DataFrame:
    """The trades of instruments that a condition looks at."""
    return trades.join(on_market(conditions).select("con_id").distinct(), "con_id", "left_semi")


def first_triggers(conditions: DataFrame, trades: DataFrame, executions: DataFrame | None = None) -> DataFrame:
    """First time each rule's chain of conditions holds, trade by trade.

    ``conditions``: rule_id, position (0..), kind, con_id, threshold, at,
    is_more, and_next, all watched from the first recorded trade on.  Returns
    rule_id, trigger_ts, trigger_seq (NULL when the rule never holds in the
    data; no ``trigger_seq`` when the clock or a fill made it hold).
    """
    start = trades.agg(F.min("ts")).first()[0]
    placed = conditions.withColumn("placed_at", F.lit(start).cast("timestamp"))
    hits = first_moments(placed, watched(trades, conditions), executions, ["ts", "seq"])
    return (conditions.select("rule_id").distinct().join(hits, "rule_id", "left")
            .select("rule_id", F.col("ts").alias("trigger_ts"), F.col("seq").alias("trigger_seq")))


def conditional_orders(order_terms: DataFrame, order_log: DataFrame, trades: DataFrame, executions: DataFrame) -> DataFrame:
    """When each order with conditions was placed, and when its whole chain first held (``active_at``, NULL if never).

    Trades and fills of one time count together.
    """
    placed = order_log.groupBy("order_id").agg(F.min("ts").alias("placed_at"))
    orders = distinct_by(order_terms.where(F.size("conditions") > 0), "order_id").select("order_id", "conditions").join(placed, "order_id", "left")
    rules = orders.select(F.col("order_id").alias("rule_id"), "placed_at", F.posexplode("conditions").alias("position", "c")).select(
        "rule_id", "placed_at", "position", "c.*")
    hits = first_moments(rules.where("placed_at IS NOT NULL"), watched(trades, rules), executions, ["ts"])
    return orders.join(hits, F.col("order_id") == F.col("rule_id"), "left").select("order_id", "placed_at", F.col("ts").alias("active_at"))
