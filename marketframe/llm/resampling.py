"""Importance resampling: draw the documents that read most like a target text.

Every run of up to ``max_words`` words is a feature, hashed into a fixed number
of buckets.  A bucket's gain says how much more frequent its features are in
the target than in the corpus; a document's weight is the mean gain of its
features.  Gumbel noise, seeded by the document's id, turns "the highest
scores" into a draw without replacement with probabilities that follow the
weights.

The counting and the weighing run on whole columns: Arrow lower-cases and
splits the texts and numbers their different words, runs of words are pairs of
such numbers, and only different runs are hashed.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from marketframe.llm.arrowtext import slices
from marketframe.llm.groups import stored

#: What separates words: all of ASCII but digits and small letters.
SEPARATOR = r"[\x00-/:-`{-\x7f]+"
PIECE_BYTES = 8_000_000


def feature_buckets(column: pa.Array, max_words: int, buckets: int) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """The words of each text, and for runs of 1, 2, ... words their buckets and the texts they lie in.

    A run's bucket is the CRC-32 of its words joined by one space, modulo ``buckets``.
    """
    # Lower case comes first: of a slice that was cast before, Arrow lower-cases the wrong bytes.
    lowered = pc.fill_null(pc.ascii_lower(column), "").cast(pa.large_string())
    lists = pc.split_pattern_regex(lowered, SEPARATOR)
    flat, text = pc.list_flatten(lists), pc.list_parent_indices(lists).to_numpy()
    solid = pc.greater(pc.binary_length(flat), 0)
    coded = flat.filter(solid).dictionary_encode()
    text, word = text[solid.to_numpy(zero_copy_only=False)], coded.indices.to_numpy()
    names = coded.dictionary.cast(pa.large_binary()).to_pylist()
    checksums = np.fromiter(map(zlib.crc32, names), np.int64, len(names))
    found = [(checksums[word] % buckets, text)]
    start, run = np.arange(len(word)), word.astype(np.int64)  # where each run starts, and its number
    for size in range(2, max_words + 1):
        fits = start + size - 1 < len(word)
        start, run = start[fits], run[fits]
        same = text[start] == text[start + size - 1]
        start, run = start[same], run[same]
        pairs, number = np.unique(run * max(len(names), 1) + word[start + size - 1], return_inverse=True)
        checksums = np.fromiter((zlib.crc32(b" " + names[p % len(names)], checksums[p // len(names)]) for p in pairs.tolist()),
                                np.int64, len(pairs))
        run = number
        found.append((checksums[run] % buckets, text[start]))
    return np.bincount(text, minlength=len(column)), found


def bucket_counts(texts: DataFrame, max_words: int, buckets: int) -> np.ndarray:
    """How many features of the column ``text`` fall into each bucket; every task sends one row a bucket at most."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for piece in slices(batch, "text", PIECE_BYTES):
                for bucket, _ in feature_buckets(piece.column("text"), max_words, buckets)[1]:
                    total += np.bincount(bucket, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used], pa.int64())], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for row in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in ``target`` to its share in ``source``, one added to all counts."""
    s_all, t_all = float(source.sum() + len(source)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all)))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, max_words: int) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight``, the floored mean gain of a document's features (none: 0)."""
    buckets = len(gains)
    schema = pa.schema([(name, pa.int64()) for name in ("doc_id", "n_words", "n_features", "weight")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "text", PIECE_BYTES):
                n_words, found = feature_buckets(piece.column("text"), max_words, buckets)
                n, total = np.zeros(len(n_words), np.int64), np.zeros(len(n_words), np.int64)
                for bucket, text in found:  # texts lie one after another, so a text's gains are one run of sums
                    upto = np.concatenate([[0], np.cumsum(gains[bucket])])
                    at = np.searchsorted(text, np.arange(len(n_words) + 1))
                    n, total = n + np.diff(at), total + np.diff(upto[at])
                yield pa.RecordBatch.from_arrays([piece.column("doc_id").cast(pa.int64()), pa.array(n_words, pa.int64()), pa.array(n),
                                                  pa.array(total // np.maximum(n, 1))], schema=schema)

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_words long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, max_words: int = 1, buckets: int = 10_000, percent: int = 10,
             min_words: int = 20, seed: int = 2024) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` for every row of ``docs``.

    ``percent`` per cent of the rows with ``min_words`` words or more are drawn
    and ranked from 1 by score, ties by ``doc_id``; all others have no rank.
    Both tables need ``text``, ``docs`` also ``doc_id``; other columns are
    ignored.  Null and empty texts have no features and weight 0.  A null
    ``doc_id`` draws like an empty one, repeated rows are ranked one by one.
    Without target texts all gains tend to favour rare words; without documents
    the result is empty.

    Scores are whole numbers from a range of some ten thousand, whatever the
    input's size.  So ranks need no global sort: the counts of higher scores
    come from a small table, and only rows of equal score are put in order.
    """
    gains = bucket_gains(bucket_counts(docs, max_words, buckets), bucket_counts(target, max_words, buckets))
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    scored = stored(weigh(docs, gains, max_words).withColumn("score", F.col("weight") + noise), "scores")

    able = F.col("n_words") >= min_words
    levels = scored.filter(able).groupBy("score").agg(F.count(F.lit(1)).alias("n"))
    above = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    levels = levels.select("score", F.coalesce(F.sum("n").over(above), F.lit(0)).alias("above"),
                           F.expr(f"{int(percent)} * sum(n) OVER () DIV 100").alias("drawn")).filter("above < drawn")
    level = Window.partitionBy("score").orderBy(F.col("doc_id").asc_nulls_first(), "n_features")
    ranked = (scored.filter(able).join(levels, "score")
              .withColumn("rank", F.col("above") + F.row_number().over(level)))
    columns = ["doc_id", "n_features", "weight", "score"]
    rest = scored.filter(~able).select(*columns, F.lit(None).cast("long").alias("rank")).unionByName(
        scored.filter(able).join(levels, "score", "left_anti").select(*columns, F.lit(None).cast("long").alias("rank")))
    return ranked.select(*columns, F.when(F.col("rank") <= F.col("drawn"), F.col("rank")).alias("rank")).unionByName(rest)
