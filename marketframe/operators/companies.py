"""Company figures from stored reports, combined with market prices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketframe.functions.exprs import blank_to_null, strip
from marketframe.operators.ticks import latest_trades

_TEXT = T.StringType()
#: The elements of all three report kinds that are read here; a kind has only its own.
REPORT_SCHEMA = T.StructType([
    *[T.StructField(name, _TEXT) for name in ("Name", "Employees", "SharesOut")],
    T.StructField("Ratio", T.ArrayType(T.StructType([T.StructField("_FieldName", _TEXT), T.StructField("_VALUE", _TEXT)]))),
    T.StructField("EPS", T.ArrayType(T.StructType([T.StructField(name, _TEXT) for name in ("_asofDate", "_period", "_VALUE")]))),
    T.StructField("_broken", _TEXT)])
REPORT_KINDS = ("ReportSnapshot", "ReportRatios", "ReportsFinSummary")


def read_reports(documents: DataFrame, as_of=None) -> DataFrame:
    """Company reports up to ``as_of``: ``con_id``, ``kind``, ``ts``, ``seq``, the parsed ``report`` and whether it is ``readable``."""
    reports = documents.where(F.col("kind").isin(*REPORT_KINDS) & F.col("con_id").isNotNull())
    if as_of is not None:
        reports = reports.where(F.col("ts") <= F.lit(as_of).cast("timestamp"))
    parsed = F.from_xml("content", REPORT_SCHEMA, {"columnNameOfCorruptRecord": "_broken"})
    blank = F.coalesce(F.trim("content") == "", F.lit(True))
    return (reports.withColumn("report", parsed)
            .select("con_id", "kind", "ts", "seq", "report", (~blank & F.col("report").isNotNull() & F.col("report._broken").isNull()).alias("readable")))


def yearly_earnings(quarters: Column) -> Column:
    """Earnings per share of the four latest quarters, NULL with fewer; of equal dates the first entry counts."""
    typed = F.transform(quarters, lambda q, i: F.struct(q["_asofDate"].try_cast("date").alias("date"), (-i).alias("place"),
                                                        q["_VALUE"].try_cast("decimal(18,8)").alias("eps"), q["_period"].alias("period")))
    usable = F.filter(typed, lambda q: (q["period"] == "3M") & q["date"].isNotNull() & q["eps"].isNotNull())
    newest_first = F.sort_array(usable, asc=False)
    by_date = F.aggregate(newest_first, F.slice(newest_first, 1, 0), lambda kept, q: F.when(
        (F.size(kept) > 0) & (F.try_element_at(kept, F.lit(-1))["date"] == q["date"]), kept).otherwise(F.concat(kept, F.array(q))))
    total = F.aggregate(F.slice(by_date, 1, 4), F.lit(0).cast("decimal(18,8)"), lambda s, q: (s + q["eps"]).cast("decimal(18,8)"))
    return F.when(F.size(by_date) >= 4, total)


def company_valuation(documents: DataFrame, trades: DataFrame, as_of) -> dict[str, DataFrame]:
    """``companies``: size, price, market value, earnings and ratios of every company with a readable report at ``as_of``;
    ``unreadable``: the reports that could not be read.

    Each figure comes from the newest readable report that states it, so a
    newer report that is broken or leaves it out hides nothing.
    """
    reports = read_reports(documents, as_of)
    number = lambda text, kind: text.try_cast("decimal(38,10)").try_cast(kind)
    ratio = lambda name: F.try_element_at(F.filter(F.transform(F.filter(F.col("report.Ratio"), lambda r: r["_FieldName"] == name),
                                                               lambda r: number(r["_VALUE"], "double")), lambda v: v.isNotNull()), F.lit(1))
    figures = {"name": ("ReportSnapshot", blank_to_null(strip(F.col("report.Name")))),
               "employees": ("ReportSnapshot", number(F.col("report.Employees"), "long")),
               "shares_out": ("ReportSnapshot", number(F.col("report.SharesOut"), "long")),
               "eps": ("ReportsFinSummary", yearly_earnings(F.col("report.EPS"))),
               "price_to_book": ("ReportRatios", ratio("PRICE2BK")),
               "dividend_yield": ("ReportRatios", ratio("YIELD"))}
    stated = reports.where("readable").select("con_id", "ts", "seq", *[F.when(F.col("kind") == kind, value).alias(name)
                                                                       for name, (kind, value) in figures.items()])
    newest = stated.groupBy("con_id").agg(*[F.max_by(name, F.when(F.col(name).isNotNull(), F.struct("ts", "seq"))).alias(name) for name in figures])
    priced = newest.join(latest_trades(trades, as_of).select("con_id", "price"), "con_id", "left")
    price = F.col("price").cast("double")
    companies = priced.select("con_id", "name", "employees", "shares_out", "price", (price * F.col("shares_out")).alias("market_cap"), "eps",
                              F.try_divide(price, F.col("eps").cast("double")).alias("price_earnings"), "price_to_book", "dividend_yield")
    return {"companies": companies, "unreadable": reports.where("NOT readable").select("con_id", "kind", "ts", "seq").distinct()}
