"""Scalar column expressions: text cleanup, time buckets, intervals, URL parts."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Text the listing site shows in place of a missing value.
MISSING_MARKER = "Missing Data From the Website"

_WS = r"^\s+|\s+$"


def strip(col: Column | str) -> Column:
    """White space removed at both ends (tabs and newlines too, unlike ``trim``)."""
    return F.regexp_replace(F.col(col) if isinstance(col, str) else col, _WS, "")


def blank_to_null(col: Column) -> Column:
    return F.when(strip(col) == "", F.lit(None)).otherwise(col)


def url_param(url: Column, name: str) -> Column:
    """Value of a query-string parameter, NULL when absent."""
    value = F.regexp_extract(url, rf"[?&]{re.escape(name)}=([^&#]*)", 1)
    return F.when(value == "", F.lit(None)).otherwise(value)


def set_url_param(url: Column, name: str, value: Column) -> Column:
    """The URL with parameter ``name`` set to ``value`` (replaced or appended)."""
    pattern = rf"([?&]){re.escape(name)}=[^&#]*"
    has = url.rlike(pattern)
    replaced = F.regexp_replace(url, pattern, F.concat(F.lit("$1"), F.lit(f"{name}="), value.cast("string")))
    sep = F.when(url.contains("?"), F.lit("&")).otherwise(F.lit("?"))
    appended = F.concat(url, sep, F.lit(f"{name}="), value.cast("string"))
    return F.when(has, replaced).otherwise(appended)


_UNIT_SECONDS = {
    "sec": 1, "secs": 1, "second": 1, "seconds": 1, "s": 1,
    "min": 60, "mins": 60, "minute": 60, "minutes": 60,
    "hour": 3600, "hours": 3600, "h": 3600,
    "day": 86400, "days": 86400, "d": 86400,
}


def bar_seconds(bar_size: str) -> int | None:
    """Length in seconds of a fixed bar size such as '5 seconds', '1 min', '1 hour', '1 day'.

    Returns None for calendar sizes ('1 week' and '1 month' follow the calendar).
    """
    parts = bar_size.strip().lower().split()
    if len(parts) == 1:
        parts = ["1", parts[0]]
    n, unit = int(parts[0]), parts[1]
    if unit in ("week", "weeks", "w", "month", "months", "mo"):
        return None
    if unit not in _UNIT_SECONDS:
        raise ValueError(f"unknown bar size {bar_size!r}")
    return n * _UNIT_SECONDS[unit]


def epoch_bucket(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` that holds ``ts`` (UTC)."""
    micros = F.unix_micros(ts)
    width = F.lit(seconds * 1_000_000).cast("long")
    return F.timestamp_micros(micros - F.pmod(micros, width))


def bucket_start(ts: Column, bar_size: str) -> Column:
    """Bar start for a bar size: epoch-aligned for fixed sizes, calendar for weeks and months."""
    seconds = bar_seconds(bar_size)
    if seconds is not None:
        return epoch_bucket(ts, seconds)
    unit = bar_size.strip().lower().split()[-1]
    if unit.startswith("w"):
        return F.date_trunc("week", ts)
    return F.date_trunc("month", ts)


def bucket_id(ts: Column, seconds: int) -> Column:
    """Integer bucket number of ``ts`` for partitioning ordered work by time."""
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000)).cast("long")


_DURATION = re.compile(r"^\s*(\d+)\s*([SDWMY])\s*$", re.IGNORECASE)


def duration_interval(duration: str) -> Column:
    """A request duration such as '30 Y', '6 M', '1 W', '10 D' or '60 S' as an interval.

    Years and months are calendar units.
    """
    m = _DURATION.match(duration)
    if not m:
        raise ValueError(f"unknown duration {duration!r}")
    n, unit = int(m.group(1)), m.group(2).upper()
    sql_unit = {"S": "SECOND", "D": "DAY", "W": "WEEK", "M": "MONTH", "Y": "YEAR"}[unit]
    if sql_unit == "WEEK":
        return F.expr(f"INTERVAL {7 * n} DAY")
    return F.expr(f"INTERVAL {n} {sql_unit}")


def side_sign(side: Column) -> Column:
    """+1 for a buy (BOT/BUY), -1 for a sell (SLD/SELL/SSHORT)."""
    s = F.upper(strip(side))
    return (F.when(s.isin("BOT", "BUY"), F.lit(1))
            .when(s.isin("SLD", "SELL", "SSHORT"), F.lit(-1)))


def valid_yyyymmdd(text: Column) -> Column:
    """The date of an exact yyyyMMdd text, else NULL."""
    return F.when(text.rlike(r"^\d{8}$"), F.try_to_timestamp(text, F.lit("yyyyMMdd")).cast("date"))


def valid_yyyymm(text: Column) -> Column:
    """The first day of an exact yyyyMM month, else NULL."""
    return F.when(text.rlike(r"^\d{6}$"), F.try_to_timestamp(text, F.lit("yyyyMM")).cast("date"))


def parse_expiry(text: Column) -> Column:
    """Expiry as a date: a yyyyMMdd day, or the last day of a yyyyMM month."""
    return F.coalesce(valid_yyyymmdd(text), F.last_day(valid_yyyymm(text)))


def right_code(right: Column) -> Column:
    """Option right as C or P (C/CALL, P/PUT); NULL otherwise."""
    r = F.upper(strip(right))
    return F.when(r.isin("C", "CALL"), F.lit("C")).when(r.isin("P", "PUT"), F.lit("P"))
