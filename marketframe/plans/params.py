"""Default parameters that follow the data: the latest time or day in a table.

Each is one scalar aggregate, so only a single value reaches the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def max_ts(df: DataFrame, col: str = "ts") -> dt.datetime | None:
    return df.agg(F.max(col)).first()[0]


def min_ts(df: DataFrame, col: str = "ts") -> dt.datetime | None:
    return df.agg(F.min(col)).first()[0]


def last_day(df: DataFrame, col: str = "ts") -> dt.date | None:
    return df.agg(F.max(F.to_date(col))).first()[0]


def day_after_last(df: DataFrame, col: str = "ts") -> dt.datetime | None:
    """Midnight UTC after the latest day in ``col``."""
    d = last_day(df, col)
    return None if d is None else dt.datetime.combine(d + dt.timedelta(days=1), dt.time(), dt.timezone.utc)


def most_common(df: DataFrame, col: str):
    """The most frequent non-NULL value of ``col`` (ties: the smallest)."""
    row = (df.where(F.col(col).isNotNull()).groupBy(col).count()
           .orderBy(F.desc("count"), F.asc(col)).first())
    return None if row is None else row[0]
