"""What accounts hold in US dollars by underlying, and what past price moves would have cost them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from marketframe.operators.accounts import positions
from marketframe.operators.common import distinct_by
from marketframe.operators.options import value_option_chains
from marketframe.operators.scanners import daily_close
from marketframe.operators.ticks import latest_trades
from marketframe.session import ensure_checkpoint_dir


def dollar_rates(account_values: DataFrame, as_of) -> DataFrame:
    """US dollars per unit of each ``currency`` (``rate``): the latest number reported up to ``as_of`` by any account."""
    rates = distinct_by(account_values.where((F.col("tag") == "ExchangeRate") & F.col("currency").isNotNull()
                                             & (F.col("ts") <= F.lit(as_of).cast("timestamp"))), "seq")
    rates = rates.withColumn("rate", F.col("value").try_cast("decimal(38,18)").cast("double")).where("rate IS NOT NULL")
    return rates.groupBy("currency").agg(F.max_by("rate", F.struct("ts", "seq")).alias("rate"))


def account_exposure(executions: DataFrame, instruments: DataFrame, trades: DataFrame, account_values: DataFrame, as_of,
                     rate: float = 0.05, dividend_yield: float = 0.0, volatility: float = 0.2) -> DataFrame:
    """Net and gross exposure of every account to each underlying at ``as_of``, in US dollars.

    An option counts for its underlying, weighted by its delta; everything else
    counts for itself.  A position whose price, delta or currency rate is
    unknown adds nothing but is counted in ``n_unpriced``; if that holds for
    all of them, ``net`` and ``gross`` are NULL.
    """
    held = (positions(executions, as_of).groupBy("account", "con_id").agg(F.sum("quantity").cast("decimal(29,8)").alias("quantity"))
            .where("quantity <> 0"))
    master = instruments.groupBy("con_id").agg(
        F.min_by(F.struct("sec_type", "underlying_id", "multiplier"), F.struct("exchange", "symbol")).alias("i"),
        F.min("currency").alias("currency")).select("con_id", "i.*", "currency")
    options = value_option_chains(instruments, trades, as_of, rate, dividend_yield, volatility).select("con_id", "spot", "delta")
    last = latest_trades(trades, as_of).select("con_id", F.col("price").cast("double").alias("price"))
    is_option = F.coalesce(F.col("sec_type") == "OPT", F.lit(False))
    priced = (held.join(master, "con_id", "left").join(options, "con_id", "left").join(last, "con_id", "left")
              .join(dollar_rates(account_values, as_of), "currency", "left"))
    unit = F.when(is_option, F.col("delta") * F.col("spot")).otherwise(F.col("price"))
    value = F.col("quantity").cast("double") * F.coalesce(F.col("multiplier").cast("double"), F.lit(1.0)) * unit * F.col("rate")
    return (priced.select("account", F.when(is_option, F.col("underlying_id")).otherwise(F.col("con_id")).alias("underlying_id"), value.alias("value"))
            .groupBy("account", "underlying_id").agg(
                F.sum("value").alias("net"), F.sum(F.abs("value")).alias("gross"), F.count(F.lit(1)).alias("n_positions"),
                F.count_if(F.col("value").isNull()).alias("n_unpriced")))


def account_risk(exposures: DataFrame, trades: DataFrame, as_of, percent: int = 10) -> DataFrame:
    """Losses that each account's ``exposures`` would have made on the price moves of the UTC days before ``as_of``.

    ``value_at_risk`` is the least of the worst ``percent`` of all days' losses
    and ``expected_shortfall`` their mean; gains are negative losses.  The days
    are those on which any instrument has a return from its trading day
    before.  An account keeps one loss per day, so its list stays small.
    """
    if not 1 <= percent <= 100:
        raise ValueError("percent must lie between 1 and 100")
    ensure_checkpoint_dir(trades.sparkSession)
    today = F.lit(as_of).cast("timestamp").cast("date").cast("timestamp")
    before = F.lag("close").over(Window.partitionBy("con_id").orderBy("day"))
    returns = (daily_close(trades.where(F.col("ts") < today)).withColumn("before", before).where("before <> 0 AND close IS NOT NULL")
               .select(F.col("con_id").alias("underlying_id"), "day", (F.col("close").cast("double") / F.col("before").cast("double") - 1).alias("move"))
               .checkpoint(eager=True))
    n_days = returns.agg(F.count_distinct("day")).first()[0]
    worst = -(-percent * n_days // 100)
    losses = (exposures.where("net IS NOT NULL").join(returns, "underlying_id").groupBy("account", "day")
              .agg((F.lit(0.0) - F.sum(F.col("net") * F.col("move"))).alias("loss"))
              .groupBy("account").agg(F.collect_list("loss").alias("losses")))
    accounts = exposures.groupBy("account").agg(F.count("net").alias("n_priced"))
    known = F.coalesce("losses", F.array().cast("array<double>"))
    # Days on which none of an account's underlyings moved are losses of 0.
    ranked = F.sort_array(F.concat(known, F.array_repeat(F.lit(0.0), F.lit(n_days) - F.size(known))), asc=False)
    tail = F.when((F.col("n_priced") > 0) & F.lit(n_days > 0), F.slice(ranked, 1, max(worst, 1)))
    total = F.aggregate("tail", F.lit(0.0), lambda total, loss: total + loss)
    return (accounts.join(losses, "account", "left").select("account", F.lit(n_days).cast("long").alias("n_days"), tail.alias("tail"))
            .select("account", "n_days", F.try_element_at("tail", F.lit(-1)).alias("value_at_risk"),
                    (total / max(worst, 1)).alias("expected_shortfall"), F.try_element_at("tail", F.lit(1)).alias("worst_loss")))
