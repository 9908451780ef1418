"""Documents the broker sends as text: allocation XML, company reports and
corporate-event calendars.  Each keeps the newest document per key with
``max_by`` and parses it with ``from_xml`` / ``from_json`` under a declared
schema, then flattens the nested lists with ``explode``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

GROUPS_SCHEMA = T.StructType([T.StructField("Group", T.ArrayType(T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("ListOfAccts", T.StructType([T.StructField("String", T.ArrayType(T.StringType()))])),
    T.StructField("defaultMethod", T.StringType()),
])))])

PROFILES_SCHEMA = T.StructType([T.StructField("AllocationProfile", T.ArrayType(T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("ListOfAllocations", T.StructType([T.StructField("Allocation", T.ArrayType(T.StructType([
        T.StructField("acct", T.StringType()), T.StructField("amount", T.StringType())])))])),
])))])

#: Allocation-profile type codes and the methods they stand for.
PROFILE_METHODS = {"1": "percent", "2": "ratio", "3": "shares"}


def load_allocations(docs: DataFrame) -> DataFrame:
    """Allocation groups and profiles as (name, method, account, amount) rows.

    ``docs``: kind ('groups' or 'profiles'), ts, xml.  The newest document of
    each kind replaces the earlier ones.  Group members get no amount.
    """
    newest = docs.groupBy("kind").agg(F.max_by("xml", "ts").alias("xml"))
    groups = newest.where(F.col("kind") == "groups").select(
        F.explode(F.from_xml("xml", GROUPS_SCHEMA)["Group"]).alias("g"))
    groups = groups.select(F.col("g.name").alias("name"), F.col("g.defaultMethod").alias("method"),
                           F.explode(F.col("g.ListOfAccts.String")).alias("account"),
                           F.lit(None).cast("double").alias("amount"))
    profiles = newest.where(F.col("kind") == "profiles").select(
        F.explode(F.from_xml("xml", PROFILES_SCHEMA)["AllocationProfile"]).alias("p"))
    method = F.lit(None).cast("string")
    for code, name in PROFILE_METHODS.items():
        method = F.when(F.col("p.type") == code, F.lit(name)).otherwise(method)
    profiles = profiles.select(F.col("p.name").alias("name"), method.alias("method"),
                               F.explode(F.col("p.ListOfAllocations.Allocation")).alias("a"))
    profiles = profiles.select("name", "method", F.col("a.acct").alias("account"), F.col("a.amount").try_cast("double").alias("amount"))
    return groups.unionByName(profiles)


#: Company report types a caller can ask for.
REPORT_TYPES = ("ReportSnapshot", "ReportsFinSummary", "ReportRatios", "ReportsFinStatements", "RESC", "CalendarReport")


def load_reports(reports: DataFrame, report_type: str, schema: T.StructType, fmt: str = "xml") -> DataFrame:
    """The latest report of one type per instrument, parsed with the caller's schema into typed columns.

    ``reports``: con_id, ts, report_type, payload.
    """
    r = reports.where(F.col("report_type") == report_type)
    latest = r.groupBy("con_id").agg(F.max_by("payload", "ts").alias("payload"), F.max("ts").alias("ts"))
    parsed = F.from_xml("payload", schema) if fmt == "xml" else F.from_json("payload", schema)
    return latest.select("con_id", "ts", parsed.alias("r")).select("con_id", "ts", "r.*")


CALENDAR_EVENT = T.StructType([T.StructField("event_type", T.StringType()), T.StructField("date", T.StringType()),
                               T.StructField("description", T.StringType())])


def filter_calendar(calendar: DataFrame, con_ids: DataFrame, start, end, limit: int | None = None) -> DataFrame:
    """Corporate events of the listed instruments with dates in [start, end), earliest first.

    ``calendar``: con_id, ts, payload (a JSON object with event_type, date as
    yyyyMMdd, description).  ``con_ids`` is a list of instruments (a
    watchlist, a portfolio or competitors) joined as a semi-join.  ``limit``
    keeps the first events per instrument.
    """
    from pyspark.sql import Window

    ev = calendar.join(con_ids.select("con_id").distinct(), "con_id", "left_semi")
    ev = ev.select("con_id", "ts", F.from_json("payload", CALENDAR_EVENT).alias("e"))
    ev = ev.select("con_id", "ts", "e.event_type", F.try_to_timestamp(F.col("e.date"), F.lit("yyyyMMdd")).cast("date").alias("event_date"),
                   "e.description")
    ev = ev.where((F.col("event_date") >= F.lit(start).cast("date")) & (F.col("event_date") < F.lit(end).cast("date")))
    if limit is not None:
        w = Window.partitionBy("con_id").orderBy("event_date", "event_type")
        ev = ev.withColumn("__r", F.row_number().over(w)).where(F.col("__r") <= limit).drop("__r")
    return ev


def enrich_codes(df: DataFrame, column: str, dimension: DataFrame, name: str | None = None) -> DataFrame:
    """Decode a code column through a dimension (code, name): exchange letters, venues,
    providers, account families, fee tiers.  Unknown codes keep a NULL name."""
    out = name or f"{column}_name"
    dim = dimension.select(F.col("code").alias("__code"), F.col("name").alias(out)).dropDuplicates(["__code"])
    return df.join(dim, df[column] == dim["__code"], "left").drop("__code")


def route_to_underlying(requests: DataFrame, routes: DataFrame) -> DataFrame:
    """Redirect requests for routed instruments (contracts for difference) to the target instrument and exchange.

    ``routes``: con_id, target_id, exchange.  Requests without a route keep
    their instrument and exchange; ``routed`` says which were redirected.
    """
    r = routes.select(F.col("con_id").alias("__src"), F.col("target_id").alias("__tgt"), F.col("exchange").alias("__ex"))
    j = requests.join(r, requests["con_id"] == r["__src"], "left")
    return (j.withColumn("routed", F.col("__tgt").isNotNull())
            .withColumn("con_id", F.coalesce("__tgt", "con_id"))
            .withColumn("exchange", F.coalesce("__ex", "exchange"))
            .drop("__src", "__tgt", "__ex"))


def call_counts(api_log: DataFrame, methods: Sequence[str]) -> DataFrame:
    """Calls per client and callback method, zeros included for known methods never called.

    ``api_log``: client, seq, direction, method, req_id.
    """
    if not methods:
        raise ValueError("give the callback methods to count")
    spark = api_log.sparkSession
    known = spark.createDataFrame([(m,) for m in methods], "method string")
    clients = api_log.select("client").distinct()
    grid = clients.select("client", F.explode(F.array(*[F.lit(m) for m in methods])).alias("method"))
    counts = api_log.groupBy("client", "method").agg(F.count(F.lit(1)).alias("n"))
    return (grid.join(counts, ["client", "method"], "left").unionByName(counts.join(known, "method", "left_anti").select("client", "method", "n"))
            .select("client", "method", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))
