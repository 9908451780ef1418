"""The instrument master: typing and checking it, option chains, futures
series, symbol search and lookups by partial description."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from marketframe.functions.exprs import parse_expiry, strip, valid_yyyymm, valid_yyyymmdd
from marketframe.operators.common import first_by, top_k

#: Security types that are options-like and need expiry, strike, right and multiplier.
OPTION_TYPES = ("OPT", "FOP", "WAR")


def _fault(cond: Column, code: str) -> Column:
    return F.when(cond, F.lit(code))


def _row_key(df: DataFrame) -> Column:
    """A content key of a whole row (distinct rows get distinct keys)."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in df.columns])), 256)


def validate_instruments(instruments: DataFrame) -> DataFrame:
    """Every distinct instrument row with its sorted fault codes (empty when clean).

    Faults: missing_field, padded_symbol, bad_expiry, bad_right,
    duplicate_id (another distinct row has the con_id) and unknown_leg (a
    leg names a con_id the table does not hold).
    """
    rows = instruments.distinct()
    rows = rows.withColumn("__key", _row_key(instruments))
    st = F.col("sec_type")
    missing = (F.col("currency").isNull() | F.col("exchange").isNull()
               | (st.isin(*OPTION_TYPES) & (F.col("expiry").isNull() | F.col("strike").isNull()
                                            | F.col("right").isNull() | F.col("multiplier").isNull()))
               | ((st == "FUT") & F.col("expiry").isNull() & F.col("contract_month").isNull())
               | ((st == "BAG") & F.col("legs").isNull()))
    padded = F.col("symbol") != strip(F.col("symbol"))
    bad_expiry = F.col("expiry").isNotNull() & valid_yyyymmdd(F.col("expiry")).isNull() & valid_yyyymm(F.col("expiry")).isNull()
    bad_right = F.col("right").isNotNull() & ~F.col("right").isin("C", "P")
    per_id = rows.groupBy("con_id").agg(F.count(F.lit(1)).alias("__n"))
    known = instruments.select(F.col("con_id").alias("leg_id")).distinct()
    legs = rows.select("__key", F.explode("legs").alias("leg")).select("__key", F.col("leg.con_id").alias("leg_id"))
    unknown = legs.join(known, "leg_id", "left_anti").select("__key").distinct().withColumn("__unknown", F.lit(True))
    j = rows.join(per_id, "con_id").join(unknown, "__key", "left")
    faults = F.array_compact(F.array(
        _fault(missing, "missing_field"), _fault(padded, "padded_symbol"), _fault(bad_expiry, "bad_expiry"),
        _fault(bad_right, "bad_right"), _fault(F.col("__n") > 1, "duplicate_id"),
        _fault(F.coalesce(F.col("__unknown"), F.lit(False)), "unknown_leg")))
    return j.withColumn("faults", F.array_sort(faults)).withColumn("expiry_date", valid_yyyymmdd(F.col("expiry"))).drop("__key", "__n", "__unknown")


def option_chains(instruments: DataFrame) -> DataFrame:
    """Sorted distinct expiries and strikes per (underlying, exchange, trading class, multiplier)."""
    o = instruments.where(F.col("sec_type").isin("OPT", "FOP") & F.col("underlying_id").isNotNull()
                          & F.col("strike").isNotNull())
    o = o.withColumn("__exp", valid_yyyymmdd(F.col("expiry"))).where(F.col("__exp").isNotNull())
    return o.groupBy("underlying_id", "exchange", "trading_class", "multiplier").agg(
        F.sort_array(F.collect_set("__exp")).alias("expirations"),
        F.sort_array(F.collect_set("strike")).alias("strikes"))


def one_per_id(instruments: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One instrument row per con_id: the first by exchange (then symbol)."""
    cols = list(dict.fromkeys(["con_id", "exchange", "symbol", *columns]))
    return first_by(instruments.select(*cols), ["con_id"], ["exchange", "symbol"])


def continuous_futures(instruments: DataFrame, trades: DataFrame) -> DataFrame:
    """Front-contract daily closes per underlying, unadjusted.

    The front contract of a day is the future of that underlying with the
    nearest expiry on or after the day that has a close that day (ties: the
    smaller con_id).  A yyyyMM expiry means the last day of that month.
    """
    fut = one_per_id(instruments.where(F.col("sec_type") == "FUT"), ["underlying_id", "expiry"])
    fut = fut.select("con_id", "underlying_id", parse_expiry(F.col("expiry")).alias("exp_date")).where(
        F.col("underlying_id").isNotNull() & F.col("exp_date").isNotNull())
    t = trades.select("con_id", "ts", "seq", "price").join(fut.select("con_id"), "con_id", "left_semi")
    closes = t.groupBy("con_id", F.to_date("ts").alias("day")).agg(F.max_by("price", F.struct("ts", "seq")).alias("close"))
    c = closes.join(fut, "con_id").where(F.col("exp_date") >= F.col("day"))
    best = c.groupBy("underlying_id", "day").agg(
        F.min_by(F.struct("con_id", "close"), F.struct("exp_date", "con_id")).alias("f"))
    return best.select("underlying_id", "day", F.col("f.con_id").alias("front_con_id"), F.col("f.close").alias("close"))


def _prefixes(col: Column) -> Column:
    """All non-empty prefixes of a text, as an array."""
    return F.transform(F.sequence(F.lit(1), F.greatest(F.length(col), F.lit(1))), lambda n: F.substring(col, 1, n))


def search_symbols(instruments: DataFrame, patterns: Sequence[str], k: int) -> DataFrame:
    """Ranked matches per pattern: tier 1 exact symbol, 2 symbol prefix, 3 word of
    description prefix, 4 issuer prefix; case-insensitive after trimming.

    Each instrument's prefixes are exploded and equi-joined to the patterns,
    so no pattern is compared with every instrument.
    """
    spark = instruments.sparkSession
    pats = spark.createDataFrame([(p,) for p in patterns], "pattern string").select(
        "pattern", F.lower(strip(F.col("pattern"))).alias("key")).where(F.col("key") != "")
    base = instruments.select("con_id", F.lower(strip(F.col("symbol"))).alias("sym"), "description", "issuer_id")
    sym = base.select("con_id", "sym", F.explode(_prefixes(F.col("sym"))).alias("key")).where(F.col("key") != "")
    sym = sym.select("con_id", "key", F.when(F.col("key") == F.col("sym"), 1).otherwise(2).alias("tier"))
    words = base.select("con_id", F.explode(F.split(F.lower(strip(F.coalesce("description", F.lit("")))), r"\s+")).alias("w"))
    words = words.where(F.col("w") != "").select("con_id", F.explode(_prefixes(F.col("w"))).alias("key"), F.lit(3).alias("tier"))
    iss = base.where(F.col("issuer_id").isNotNull()).select(
        "con_id", F.explode(_prefixes(F.lower(strip(F.col("issuer_id"))))).alias("key"), F.lit(4).alias("tier"))
    cands = sym.unionByName(words).unionByName(iss)
    hits = cands.join(F.broadcast(pats), "key").groupBy("pattern", "con_id").agg(F.min("tier").alias("tier"))
    w = Window.partitionBy("pattern").orderBy("tier", "con_id")
    ranked = hits.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    deriv = (instruments.where(F.col("underlying_id").isNotNull())
             .groupBy(F.col("underlying_id").alias("con_id")).agg(F.sort_array(F.collect_set("sec_type")).alias("derivative_types")))
    out = ranked.join(deriv, "con_id", "left")
    return out.select("pattern", F.col("rank").cast("int"), "con_id", F.col("tier").cast("int"),
                      F.coalesce("derivative_types", F.array().cast("array<string>")).alias("derivative_types"))


#: Fields of a partial instrument description, in the order routes try them as join keys.
SPEC_FIELDS = ("con_id", "sec_id", "issuer_id", "local_symbol", "symbol", "sec_type", "currency", "exchange",
               "expiry", "strike", "right")
ROUTE_FIELDS = ("con_id", "sec_id", "issuer_id", "local_symbol", "symbol", "sec_type", "currency", "expiry", "strike", "right", "exchange")


def _norm(field: str, col: Column) -> Column:
    return F.upper(strip(col)) if field == "symbol" else col


def resolve_instruments(specs: DataFrame, instruments: DataFrame) -> DataFrame:
    """All distinct instruments matching each partial description.

    A spec joins the instruments on the first field it sets, in the order
    of ``ROUTE_FIELDS`` (one equi-join per route); its other set fields are checked after the join.
    Unset fields match anything and exchange SMART matches any exchange, so a
    spec that sets nothing else names every instrument.  An unmatched spec
    keeps one row with a NULL con_id and n_matches 0.
    """
    inst = instruments.select(*SPEC_FIELDS)
    specs = specs.withColumn("exchange", F.when(F.col("exchange") != "SMART", F.col("exchange")))
    # Specs without any condition meet the master slice by slice, so that their rows come from many tasks.
    n_slices = 64
    empty = specs.where(F.coalesce(*[F.col(f).cast("string") for f in SPEC_FIELDS]).isNull())
    matches = (empty.select("spec_id", F.explode(F.sequence(F.lit(0), F.lit(n_slices - 1))).alias("slice"))
               .join(inst.select("con_id", F.pmod(F.hash("con_id"), F.lit(n_slices)).alias("slice")), "slice").select("spec_id", "con_id"))
    for i, route in enumerate(ROUTE_FIELDS):
        earlier_unset = F.lit(True)
        for prev in ROUTE_FIELDS[:i]:
            earlier_unset = earlier_unset & F.col(prev).isNull()
        part = specs.where(earlier_unset & F.col(route).isNotNull())
        s = part.select("spec_id", *[F.col(f).alias(f"s_{f}") for f in SPEC_FIELDS])
        cond = _norm(route, F.col(f"s_{route}")) == _norm(route, F.col(route))
        j = s.join(inst, cond)
        for f in SPEC_FIELDS:
            if f == route:
                continue
            sv, iv = F.col(f"s_{f}"), F.col(f)
            j = j.where(sv.isNull() | (_norm(f, sv) == _norm(f, iv)))
        matches = matches.unionByName(j.select("spec_id", "con_id"))
    matches = matches.distinct()
    counts = matches.groupBy("spec_id").agg(F.count(F.lit(1)).alias("n_matches"))
    found = matches.join(counts, "spec_id")
    missing = (specs.select("spec_id").distinct().join(counts, "spec_id", "left_anti")
               .select("spec_id", F.lit(None).cast("bigint").alias("con_id"), F.lit(0).cast("bigint").alias("n_matches")))
    return found.select("spec_id", "con_id", F.col("n_matches").cast("bigint")).unionByName(missing)
