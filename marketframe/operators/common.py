"""Building blocks shared by many operators.

* ``distinct_by``: drop replayed copies of a row by its identifying key.
* ``latest_by`` / ``first_by``: one row per key chosen by an ordering, as an
  aggregate (map-side partial aggregation keeps hot keys cheap).
* ``sequential_index``: consecutive row numbers over a global order without
  pulling all rows into one task.
* ``top_k``: global ranking of the best k rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from marketframe.session import scratch_path


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def distinct_by(df: DataFrame, *keys: str) -> DataFrame:
    """One row per key; rows that share the key are copies of each other."""
    return df.dropDuplicates(list(keys))


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], *, earliest: bool = False) -> DataFrame:
    """The row with the greatest (or least) ``order`` per ``keys``, all columns kept.

    Written as ``max_by`` over a struct of the row so Spark aggregates
    partially before the shuffle; a key that holds a large share of the rows
    costs one partial row per input partition.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    row = F.struct(*[F.col(c) for c in others])
    order_key = F.struct(*_cols(order))
    pick = F.min_by(row, order_key) if earliest else F.max_by(row, order_key)
    return df.groupBy(*keys).agg(pick.alias("__row")).select(*keys, *[F.col("__row")[c].alias(c) for c in others])


def first_by(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """The row with the least ``order`` per ``keys``."""
    return latest_by(df, keys, order, earliest=True)


def sequential_index(df: DataFrame, order: Sequence[str], name: str = "row_no", start: int = 0) -> DataFrame:
    """Number rows ``start, start+1, ...`` in the global order ``order``.

    Rows are range-partitioned on the order, numbered inside each partition,
    and shifted by the row counts of the preceding partitions.  The numbered
    partitions are stored first: planned twice, their sampled bounds could
    differ between the rows and the counts.  The offset table has one row per
    partition, so broadcasting it is always safe.
    """
    order_cols = [F.col(c).asc_nulls_first() for c in order]
    ranged = df.repartitionByRange(*order_cols).withColumn("__pid", F.spark_partition_id())
    local = ranged.withColumn(
        "__local", F.row_number().over(Window.partitionBy("__pid").orderBy(*order_cols)))
    path = scratch_path(df.sparkSession, "numbered")
    local.write.parquet(path)
    local = df.sparkSession.read.schema(local.schema).parquet(path)
    counts = local.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.withColumn(
        "__offset",
        F.coalesce(F.sum("__n").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return (local.join(F.broadcast(offsets.select("__pid", "__offset")), "__pid")
            .withColumn(name, (F.col("__offset") + F.col("__local") - 1 + F.lit(start)).cast("long"))
            .drop("__pid", "__local", "__offset"))


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    """Semi or anti join on ``keys`` in which NULL equals NULL."""
    other = right.select(*[F.col(k).alias(f"__{k}") for k in keys]).distinct()
    return left.join(other, reduce(and_, [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys]), how)


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_name: str = "rank") -> DataFrame:
    """The best ``k`` rows by ``order`` with a rank from 1.

    ``orderBy().limit()`` plans a distributed top-k (each partition keeps its
    own best k), so only k rows per partition reach the final task.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))
