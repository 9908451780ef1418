"""Toxicity scores by non-negative positive-unlabelled learning.

Confirmed toxic texts are known, clean ones are not: all other texts are
unlabelled.  A linear classifier over hashed character n-grams is trained on
the risk estimate

    prior * risk(toxic as toxic) + max(0, risk(unlabelled as clean) - prior * risk(toxic as clean))

which corrects for the toxic texts among the unlabelled ones by the class prior
and never lets the clean part fall below zero, so it doesn't overfit.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.llm.arrowtext import mix, slices
from marketframe.llm.language import grams, held_out, letters

BUCKETS = 1 << 18


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The different n-gram buckets of every text, and the n + 1 offsets of the texts; null is an empty text."""
    codes, offsets = letters(column)
    text = np.repeat(np.arange(len(offsets) - 1, dtype=np.uint64), np.diff(offsets))
    found = np.unique(text << np.uint64(18) | mix(grams(codes)) >> np.uint64(46))
    return (found & np.uint64(BUCKETS - 1)).astype(np.int32), np.searchsorted(found >> np.uint64(18), np.arange(len(offsets)))


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each run of ``values``, 0 for an empty one."""
    total = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return total[offsets[1:]] - total[offsets[:-1]]


@dataclass
class Classifier:
    weights: np.ndarray
    bias: float

    def score(self, found: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The probability of toxicity for each run of buckets."""
        return 1 / (1 + np.exp(-np.clip(sums(self.weights[found], offsets) + self.bias, -30, 30)))


def train_nnpu(toxic: tuple[np.ndarray, np.ndarray], unlabelled: tuple[np.ndarray, np.ndarray], prior: float,
               steps: int = 300, rate: float = 0.05, decay: float = 1e-4, min_texts: int = 5, min_lift: float = 3.0) -> Classifier:
    """Gradient descent (Adam) on the non-negative risk with logistic loss.

    Only buckets that ``min_texts`` toxic texts hold, ``min_lift`` times as
    often as unlabelled ones, get a weight: all others can't speak for toxicity.
    Without toxic texts every score is 0.
    """
    n_toxic, n_free = len(toxic[1]) - 1, len(unlabelled[1]) - 1
    if not n_toxic or not n_free:
        return Classifier(np.zeros(BUCKETS, np.float32), -30.0)
    in_toxic, in_free = np.bincount(toxic[0], minlength=BUCKETS), np.bincount(unlabelled[0], minlength=BUCKETS)
    used = np.flatnonzero((in_toxic >= min(min_texts, n_toxic)) & (in_toxic / n_toxic > min_lift * in_free / n_free))
    place = np.full(BUCKETS, -1)
    place[used] = np.arange(len(used))

    def narrow(found: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        at = place[found]
        bounds = np.concatenate([[0], np.cumsum(at >= 0)])[offsets]
        return at[at >= 0], bounds, np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))

    (xp, op, rp), (xu, ou, ru) = narrow(*toxic), narrow(*unlabelled)
    w, b = np.zeros(len(used)), np.log(prior / (1 - prior))
    first, second = np.zeros(len(used) + 1), np.zeros(len(used) + 1)
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -30, 30)))
    for step in range(1, steps + 1):
        zp, zu = sums(w[xp], op) + b, sums(w[xu], ou) + b
        clean = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean()
        as_toxic, p_clean, u_clean = (sigmoid(zp) - 1) / n_toxic * prior, sigmoid(zp) / n_toxic * prior, sigmoid(zu) / n_free
        if clean >= 0:
            gp, gu = as_toxic - p_clean, u_clean
        else:  # step back from the overfitted part alone
            gp, gu = p_clean, -u_clean
        slope = np.append(np.bincount(xp, gp[rp], len(used)) + np.bincount(xu, gu[ru], len(used)) + decay * w, gp.sum() + gu.sum())
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope ** 2
        move = rate * first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
        w, b = w - move[:-1], b - move[-1]
    weights = np.zeros(BUCKETS, np.float32)
    weights[used] = w
    return Classifier(weights, float(b))


def _sampled_features(docs: DataFrame, ids: DataFrame, rows: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of ``rows`` documents at most, chosen from ``ids`` by hash.

    Only ids are sorted; the chosen ones, ``rows`` at most, are broadcast to the texts.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "text", 1_000_000):
                found, offsets = features(piece.column("text"))
                yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(found))], ["found"])

    chosen = ids.distinct().orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id").limit(rows)
    texts = docs.join(F.broadcast(chosen), "doc_id", "left_semi").select("text")
    lists = texts.mapInArrow(read, "found array<int>").limit(rows).toArrow().column("found").combine_chunks()
    lengths = np.diff(lists.offsets.to_numpy()) if len(lists) else np.zeros(0, int)
    return lists.flatten().to_numpy(), np.concatenate([[0], np.cumsum(lengths)])


def train(docs: DataFrame, labels: DataFrame, max_toxic: int = 3000, max_unlabelled: int = 6000) -> Classifier:
    """Fit a classifier on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic``).

    ``max_toxic`` and ``max_unlabelled`` bound the texts that it learns from.
    The class prior is the toxic share of all labels; labels of clean texts
    serve for nothing else.
    """
    known = labels.filter("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    n, toxic = known.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    ids = docs.select("doc_id")
    confirmed = ids.join(known.filter("toxic = 1"), "doc_id", "left_semi")
    prior = min(max(toxic / max(n, 1), 0.001), 0.999)
    return train_nnpu(_sampled_features(docs, confirmed, max_toxic, 1), _sampled_features(docs, ids, max_unlabelled, 2), prior)


def score_toxicity(docs: DataFrame, classifier: Classifier, threshold: float = 0.3) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on) in place of ``text``.

    Null and empty texts get the score of a text without any known sign;
    columns of the new names are replaced; equal texts get equal scores.
    """
    own = [c for c in docs.columns if c not in ("text", "score", "predicted")]
    shared = docs.sparkSession.sparkContext.broadcast(classifier)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "text", 1_000_000):
                scores = shared.value.score(*features(piece.column("text")))
                yield pa.RecordBatch.from_arrays([*map(piece.column, own), pa.array(scores),
                                                  pa.array((scores >= threshold).astype(np.int32))],
                                                 names=[*own, "score", "predicted"])

    schema = docs.select(*own).schema.add("score", "double").add("predicted", "integer")
    return docs.select(*own, "text").mapInArrow(score, schema)


def assess(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Learn from three quarters of the documents and score all."""
    marked = docs.select("doc_id", "text").withColumn("held_out", held_out("doc_id", 4, 2))
    own = labels.filter(~held_out("doc_id", 4, 2))
    return score_toxicity(marked, train(marked.filter("not held_out"), own))
