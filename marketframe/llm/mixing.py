"""Mix sources to target weights by repeating or leaving out documents.

Tokens (words) are summed per source, each source gets a target size, and a
document is emitted ``floor(rate)`` times plus one Bernoulli copy whose
probability is the fraction of ``rate = target / source size``.

The Bernoulli draws of a source are not independent: documents of like size
share one hash-seeded offset and are drawn at even steps.  Every document keeps
exactly the stated probability, but the words taken stay within about one
document of the target even for a source of a few documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from marketframe.session import scratch_path

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str | Column) -> Column:
    """Words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[int] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """One row per source: ``source``, ``source_size``, ``n_docs``, ``target``.

    Sources in code point order (null last) take the weights in turn and share
    the total size.  No target exceeds ``max_repeats`` times its source; the
    excess goes to the other sources by weight.  In the order of the level at
    which a source reaches its limit, the limited sources come first, so one
    running sum finds the final level.  The windows hold one row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
    in_order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = (totals
                .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                   (in_order % len(weights) + 1).cast("int")))
                .withColumn("limit", max_repeats * F.col("source_size").cast("double"))
                .withColumn("full_at", F.col("limit") / F.col("weight")))
    everything = Window.partitionBy()
    before = Window.orderBy("full_at", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    leveled = weighted.withColumn("level", level)
    final = F.min(F.when(F.col("full_at") >= F.col("level"), F.struct("full_at", "source", "level"))).over(everything)
    return (leveled.withColumn("final", final["level"])
            .select("source", "source_size", "n_docs",
                    F.when(F.col("full_at") <= F.col("final"), F.col("limit"))
                    .otherwise(F.col("weight") * F.col("final")).alias("target")))


def mix_sources(docs: DataFrame, weights: Sequence[int] = (1, 2, 3), max_repeats: int = 3, seed: int = 17,
                group_docs: int = 500) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``copies``, the times that the mix takes a row.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; columns named like the
    new ones are replaced.  Null texts have size 0, the null source is a source
    like any other, equal rows are drawn like different ones, and a source
    without words gives 0 copies.  Reruns over the same rows agree.

    A source's rows are drawn in groups of about ``group_docs`` dealt by hash,
    so a source that holds most of the corpus spreads over many tasks.
    """
    spark = docs.sparkSession
    own = [c for c in docs.columns if c not in ("size", "source_size", "target", "copies")]
    sized = docs.select(*own).withColumn("size", word_count("text"))
    path = scratch_path(spark, "source-targets")
    source_targets(sized.select("source", "size"), weights, max_repeats).coalesce(1).write.parquet(path)
    # Read back, its size is known: Spark broadcasts it if it is below the broadcast threshold.
    targets = spark.read.parquet(path).withColumnRenamed("source", "__source")
    rate = F.least(F.lit(float(max_repeats)), F.col("target") / F.greatest("source_size", F.lit(1)))
    joined = (sized.join(targets, F.col("source").eqNullSafe(F.col("__source")))
              .withColumn("__rate", rate)
              .withColumn("__order", F.xxhash64(F.lit(seed), "doc_id", "text"))
              .withColumn("__group", F.pmod("__order", F.ceil(F.col("n_docs") / group_docs))))
    rank = F.row_number().over(Window.partitionBy("source", "__group").orderBy(F.desc("size"), "__order"))
    offset = F.pmod(F.xxhash64(F.lit(seed), "source", "__group"), F.lit(1 << 20)) / (1 << 20)
    part = F.col("__rate") - F.floor("__rate")
    extra = F.floor(offset + part * F.col("__rank")) - F.floor(offset + part * (F.col("__rank") - 1))
    copies = F.least(F.lit(max_repeats), F.floor("__rate") + extra).cast("int")
    return joined.withColumn("__rank", rank).withColumn("copies", copies).select(
        *own, "size", "source_size", "target", "copies")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as its source's rate asks, with the columns of ``docs``."""
    mixed = mix_sources(docs, **options)
    return (mixed.filter("copies > 0").withColumn("__copy", F.explode(F.sequence(F.lit(1), "copies")))
            .select(*docs.columns))
