"""Near-duplicate documents by DartMinHash signatures.

A document is a set of word runs, each weighed by how often the text has it.  Hashed darts are thrown at the
region of each element, as wide as its weight; the darts are the same for that
element in every document.  Of the darts that hit, the earliest per coordinate
makes the signature, so two documents agree in a coordinate with a probability
equal to their weighted Jaccard similarity.  Throwing stops at a rank where all
coordinates are filled, so the cost is about one step per element plus
``k log k`` darts, not ``k`` steps per element.

Documents that agree in a whole band of coordinates are candidates; their
similarity is then computed from the elements themselves: from an even sample
if that is clear enough, else from all of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from marketframe.llm.arrowtext import GOLDEN, hashes, mix, slices, windows, words
from marketframe.llm.groups import connected_groups, stored

BANDS, ROWS = 16, 4
#: Buckets of so many texts at most are compared pair by pair at once.
ALL_PAIRS = 40


def _uniform(x: np.ndarray) -> np.ndarray:
    return ((x >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)


def dart_signatures(elements: np.ndarray, weights: np.ndarray, offsets: np.ndarray, k: int = BANDS * ROWS) -> np.ndarray:
    """One row of ``k`` dart numbers per set; ``offsets`` are the sets' n + 1 bounds in ``elements``.

    An element of weight w owns w regions of width 1 (the last one narrower).
    A region's darts come at exponential steps from its own hash, each with a
    coordinate and a height; a dart above the weight misses.  Empty sets get
    zeros.
    """
    n = len(offsets) - 1
    signature = np.zeros((n, k), np.uint64)
    layers = np.ceil(weights).astype(np.int64)
    element = np.repeat(np.arange(len(elements)), layers)
    layer = np.arange(len(element)) - np.repeat(np.cumsum(layers) - layers, layers)
    seeds = mix(elements[element] + (layer + 1).astype(np.uint64) * GOLDEN)
    width = weights[element] - layer
    owner = np.repeat(np.arange(n), np.diff(offsets))[element]
    total = np.bincount(owner, np.minimum(width, 1), n)
    darts = k * (np.log(k) + 5)
    open_sets = total > 0
    while open_sets.any():
        limit = np.where(open_sets, darts / np.maximum(total, 1e-9), 0)
        alive = np.flatnonzero(open_sets[owner])
        rank, step, hits = np.zeros(len(alive)), 0, []
        while len(alive):
            step += 1
            dart = mix(seeds[alive] + np.array([step], np.uint64) * np.uint64(0xD1B54A32D192ED03))
            rank = rank - np.log(_uniform(dart))
            inside = rank < limit[owner[alive]]
            alive, rank, dart = alive[inside], rank[inside], dart[inside]
            extra = mix(dart)
            hit = _uniform(mix(extra)) <= width[alive]
            hits.append((owner[alive][hit] * k + (extra[hit] % np.uint64(k)).astype(np.int64), rank[hit], dart[hit]))
        cell, rank, dart = (np.concatenate(x) for x in zip(*hits))
        order = np.lexsort((rank, cell))
        first = order[np.flatnonzero(np.diff(cell[order], prepend=-1))]
        signature.reshape(-1)[cell[first]] = dart[first]
        filled = np.bincount(cell[first] // k, minlength=n)
        open_sets &= filled < k
        darts *= 2
    return signature


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different runs of ``size`` lower-case words of every text: hashes, counts and the texts' n + 1 offsets."""
    flat, offsets = words(pc.utf8_lower(column))
    runs, text = windows(hashes(flat), offsets, size)
    order = np.lexsort((runs, text))
    runs, text = runs[order], text[order]
    new = np.flatnonzero((np.diff(runs, prepend=np.uint64(0)) != 0) | (np.diff(text, prepend=-1) != 0))
    return runs[new], np.diff(np.append(new, len(runs))), np.searchsorted(text[new], np.arange(len(offsets)))


def run_numbers(runs: np.ndarray, counts: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """For every text the numbers that stand for its runs, ascending.

    A run that a text has n times gives n numbers, the same in every text, so
    the plain similarity of these sets is the weighted one of the runs.
    """
    run = np.repeat(np.arange(len(runs)), counts)
    nth = np.arange(len(run)) - np.repeat(np.cumsum(counts) - counts, counts)
    short = (mix(runs[run] + nth.astype(np.uint64) * GOLDEN) >> np.uint64(32)).astype(np.uint32).view(np.int32)
    bounds = np.concatenate([[0], np.cumsum(counts)])[offsets]
    return [np.unique(short[a:b]) for a, b in zip(bounds, bounds[1:])]


def sketch(docs: DataFrame, size: int = 5, kept: int = 512) -> DataFrame:
    """``text_key``, ``doc_id``, band ``keys``, ``size`` and ``sample`` for every row of ``docs`` (``doc_id``, ``text``).

    ``sample`` holds the ``kept`` smallest numbers of the text's runs: all of
    them for most texts, an even sample of the whole text for longer ones.
    ``size`` counts them all.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "text", 2_000_000):
                runs, counts, offsets = shingle_sets(piece.column("text"), size)
                signature = dart_signatures(runs, counts.astype(float), offsets)
                keys = np.zeros((len(signature), BANDS), np.uint64)
                for row in range(ROWS):
                    keys = mix(keys * GOLDEN + signature[:, row::ROWS] + np.arange(1, BANDS + 1, dtype=np.uint64))
                numbers = run_numbers(runs, counts, offsets)
                yield pa.RecordBatch.from_arrays([
                    piece.column("text_key"), piece.column("doc_id"),
                    pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1) * BANDS, pa.int32()), pa.array(keys.reshape(-1).view(np.int64))),
                    pa.array([len(x) for x in numbers], pa.int32()), pa.array([x[:kept] for x in numbers], pa.list_(pa.int32()))],
                    ["text_key", "doc_id", "keys", "size", "sample"])

    return (docs.select(text_key().alias("text_key"), "doc_id", "text")
            .mapInArrow(read, "text_key long, doc_id long, keys array<long>, size int, sample array<int>"))


def whole_sets(docs: DataFrame, wanted: DataFrame, size: int = 5, max_sent: int = 1_000_000) -> DataFrame:
    """``text_key`` and ``numbers``, all numbers of the text's runs, for the texts in ``wanted`` (``text_key``, no key twice).

    Up to ``max_sent`` keys are sent to all tasks, so other texts are dropped
    where they are read.  More keys are joined by a shuffle, with the same result.
    """
    if wanted.count() <= max_sent:
        wanted = F.broadcast(wanted)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "text", 2_000_000):
                numbers = run_numbers(*shingle_sets(piece.column("text"), size))
                yield pa.RecordBatch.from_arrays([piece.column("text_key"), pa.array(numbers, pa.list_(pa.int32()))], ["text_key", "numbers"])

    texts = docs.select(text_key().alias("text_key"), "text").join(wanted, "text_key", "left_semi").dropDuplicates(["text_key"])
    return texts.mapInArrow(read, "text_key long, numbers array<int>")


def text_key():
    """Equal for equal texts; null counts as empty."""
    return F.xxhash64(F.coalesce("text", F.lit("")))


def similarity(a: np.ndarray, b: np.ndarray, kept: int = 512) -> float:
    """Jaccard similarity of two sets of hashes from their ``kept`` smallest ones; exact for smaller sets."""
    if len(a) >= kept or len(b) >= kept:
        limit = min(x[-1] for x in (a, b) if len(x) >= kept)
        a, b = a[a <= limit], b[b <= limit]
    common = len(np.intersect1d(a, b, assume_unique=True))
    return common / max(len(a) + len(b) - common, 1)


def shared_buckets(texts: DataFrame) -> DataFrame:
    """``key``, ``text_key``, ``size`` and ``n``, the texts with that key, for all ``keys`` that several of ``texts`` have."""
    rows = texts.select("text_key", "size", F.explode("keys").alias("key"))
    return stored(rows.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("key"))).filter("n > 1"), "buckets")


def candidate_pairs(buckets: DataFrame, min_ratio: float, all_pairs_up_to: int = ALL_PAIRS, hubs: int = 2) -> DataFrame:
    """Pairs ``a``, ``b`` of text keys that share a bucket and whose sizes have a ratio of ``min_ratio`` or more.

    Small buckets give all their pairs.  In a large bucket every text is first
    paired with the ``hubs`` texts that share the most buckets with others:
    copies of one original differ more from each other than from it, so this
    connects most of them by few pairs.  ``pairs_across_groups`` then
    compares all texts of a large bucket that are still apart.
    """
    small, large = buckets.filter(F.col("n") <= all_pairs_up_to), buckets.filter(F.col("n") > all_pairs_up_to)
    alike = F.least("size", "other_size") >= min_ratio * F.greatest("size", "other_size") - 1e-6
    near = (small.select("key", F.col("text_key").alias("a"), "size")
            .join(small.select("key", F.col("text_key").alias("b"), F.col("size").alias("other_size")), "key")
            .filter("a < b").filter(alike).select("a", "b"))
    known = large.join(large.groupBy("text_key").agg(F.sum("n").alias("popularity")), "text_key")
    rank = F.row_number().over(Window.partitionBy("key").orderBy(F.desc("popularity"), "text_key"))
    centres = known.withColumn("rank", rank).filter(F.col("rank") <= hubs).select(
        "key", F.col("text_key").alias("hub"), F.col("size").alias("other_size"))
    far = large.join(centres, "key").filter("text_key <> hub").filter(alike).select(
        F.least("text_key", "hub").alias("a"), F.greatest("text_key", "hub").alias("b"))
    return near.union(far).distinct()


def pairs_across_groups(buckets: DataFrame, groups: DataFrame, sets: Callable[[DataFrame], DataFrame], compare: Callable[[pa.Table, pa.Table], pa.Table],
                        schema: str, all_pairs_up_to: int = ALL_PAIRS, block: int = 500, unit: int = 512) -> DataFrame:
    """What ``compare`` finds among all pairs of a large bucket whose texts are not in one of ``groups`` (``node``, ``root``) yet.

    The texts outside a bucket's largest group meet all texts of the bucket, in
    blocks of about ``block`` texts a side, so no task holds a whole bucket; a
    text counts once for every ``unit`` of its size.  ``compare`` gets both
    sides with ``text_key``, ``root`` and the columns that ``sets`` returns for
    a table of text keys.  A bucket of one group is done: no link in it can
    change a group.
    """
    placed = (buckets.filter(F.col("n") > all_pairs_up_to).select("key", "text_key", F.greatest(F.lit(1.0), F.col("size") / unit).alias("weight"))
              .join(groups.withColumnRenamed("node", "text_key"), "text_key", "left").withColumn("root", F.coalesce("root", "text_key")))
    counts = placed.groupBy("key", "root").agg(F.sum("weight").alias("n"))
    n_blocks = lambda n: F.greatest(F.lit(1), F.ceil(n / block))
    split = counts.groupBy("key").agg(F.max_by("root", F.struct("n", "root")).alias("main"), F.sum("n").alias("n"), F.max("n").alias("largest"),
                                      F.count(F.lit(1)).alias("groups")).filter("groups > 1").select(
        "key", "main", n_blocks(F.col("n")).alias("blocks"), n_blocks(F.col("n") - F.col("largest")).alias("outer_blocks"))
    apart = stored(placed.join(split, "key").drop("weight"), "texts-apart")
    found = sets(apart.select("text_key").distinct())
    open_texts = apart.join(found, "text_key")
    own = ["text_key", "root", *(c for c in found.columns if c != "text_key")]
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    block_of = lambda n: F.pmod(F.xxhash64("text_key"), F.col(n))
    outer = open_texts.filter("root <> main").select("key", block_of("outer_blocks").alias("i"), each("blocks").alias("j"), F.lit(True).alias("outer"), *own)
    inner = open_texts.select("key", each("outer_blocks").alias("i"), block_of("blocks").alias("j"), F.lit(False).alias("outer"), *own)

    def meet(rows: pa.Table) -> pa.Table:
        return compare(rows.filter(pc.field("outer")), rows.filter(~pc.field("outer")))

    return outer.union(inner).groupBy("key", "i", "j").applyInArrow(meet, schema)


def similarities(left: list[np.ndarray], right: list[np.ndarray], kept: int | None = None) -> np.ndarray:
    """``similarity`` of every set on the left with every set on the right, exact unless they are samples of ``kept`` numbers."""
    def flat(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        return np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(x) for x in sets])

    (a, row), (b, column) = flat(left), flat(right)
    shared = np.intersect1d(a, b)
    common = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, len(shared), 4096):
        part = shared[start:start + 4096]
        sides = []
        for numbers, owner, n in ((a, row, len(left)), (b, column, len(right))):
            at = np.minimum(np.searchsorted(part, numbers), len(part) - 1)
            held = part[at] == numbers
            side = np.zeros((n, len(part)), np.float32)
            side[owner[held], at[held]] = 1
            sides.append(side)
        common += sides[0] @ sides[1].T
    last = [np.array([x[-1] if kept and len(x) >= kept else np.iinfo(np.int32).max for x in sets], np.int32) for sets in (left, right)]
    sizes = (np.array([np.searchsorted(x, last[1], "right") for x in left]) + np.array([np.searchsorted(x, last[0], "right") for x in right]).T)
    return common / np.maximum(sizes - common, 1)


def joining_pairs(roots_a: np.ndarray, roots_b: np.ndarray) -> np.ndarray:
    """Places of the links that connect further groups; the others can't change a group."""
    above: dict[int, int] = {}

    def top(node: int) -> int:
        while node in above:
            above[node] = above.get(above[node], above[node])
            node = above[node]
        return node

    chosen = []
    for i, (a, b) in enumerate(zip(roots_a.tolist(), roots_b.tolist())):
        x, y = top(a), top(b)
        if x != y:
            chosen.append(i)
            above[max(x, y)] = min(x, y)
    return np.array(chosen, np.int64)


def near_duplicates(docs: DataFrame, min_similarity: float = 0.8, size: int = 5, kept: int = 512, margin: float = 0.08) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``class_id``, ``class_size``, ``text_key``, ``class_key``.

    A class holds documents connected by links of ``min_similarity`` or more
    over runs of ``size`` words, weighed by how often a text has them;
    ``class_id`` is its least ``doc_id`` (null only if it has no other).
    Equal texts are always of one class (null equals an empty
    text); texts without words have no links, and texts shorter than ``size``
    words are compared whole.

    Texts of more than ``kept`` runs are first compared by a sample of that
    size.  Pairs within ``margin`` of ``min_similarity``, over four standard
    errors, are then settled on all their runs.  Texts of large buckets that
    are still apart are compared on all their runs at once, so only links
    leave the tasks, however many texts are nearly similar.
    """
    members = stored(sketch(docs, size, kept), "sketches")
    texts = members.filter("size > 0").select("text_key", "size", "keys").dropDuplicates(["text_key"])
    buckets = shared_buckets(texts)
    samples = members.select("text_key", "sample").dropDuplicates(["text_key"])

    def estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = batch.column("left"), batch.column("right")
            found = np.array([similarity(left[i].values.to_numpy(), right[i].values.to_numpy(), kept) for i in range(len(left))])
            whole = np.maximum(pc.list_value_length(left).to_numpy(), pc.list_value_length(right).to_numpy()) < kept
            unclear = ~whole & (np.abs(found - min_similarity) <= margin)
            rows = batch.select(["a", "b"])
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(unclear, pa.bool_())], ["a", "b", "unclear"]).filter(
                pa.array(unclear | (found >= min_similarity), pa.bool_()))

    def whole(wanted: DataFrame) -> DataFrame:
        some = stored(members.select("text_key", "sample").join(wanted, "text_key", "left_semi").dropDuplicates(["text_key"]), "samples-apart")
        short = some.filter(F.size("sample") < kept).select("text_key", F.col("sample").alias("numbers"))
        return short.union(whole_sets(docs, some.filter(F.size("sample") >= kept).select("text_key"), size))

    def compare(outer: pa.Table, inner: pa.Table) -> pa.Table:
        (keys_a, roots_a), (keys_b, roots_b) = ([side.column(c).to_numpy() for c in ("text_key", "root")] for side in (outer, inner))
        left, right = ([x.values.to_numpy() for x in side.column("numbers")] for side in (outer, inner))
        found = similarities(left, right) if left and right else np.zeros((len(left), len(right)))
        i, j = np.nonzero((found >= min_similarity) & (roots_a[:, None] != roots_b))
        chosen = joining_pairs(roots_a[i], roots_b[j])
        i, j = i[chosen], j[chosen]
        return pa.table({"a": np.minimum(keys_a[i], keys_b[j]), "b": np.maximum(keys_a[i], keys_b[j])})

    def beside(pairs: DataFrame, sets: DataFrame, column: str) -> DataFrame:
        return (pairs.join(sets.select(F.col("text_key").alias("a"), F.col(column).alias("left")), "a")
                .join(sets.select(F.col("text_key").alias("b"), F.col(column).alias("right")), "b").select("a", "b", "left", "right"))

    def verified(close: DataFrame) -> DataFrame:
        unclear = close.filter("unclear").select("a", "b").distinct()
        wanted = stored(unclear.select(F.explode(F.array("a", "b")).alias("text_key")).distinct(), "unclear-texts")
        sets = stored(whole_sets(docs, wanted, size), "whole-sets")
        common = F.size(F.array_intersect("left", "right"))
        settled = beside(unclear, sets, "numbers").filter(
            common / (F.size("left") + F.size("right") - common) >= min_similarity)
        return close.filter("not unclear").select("a", "b").union(settled.select("a", "b"))

    close = beside(candidate_pairs(buckets, min_similarity), samples, "sample").mapInArrow(estimate, "a long, b long, unclear boolean")
    groups = connected_groups(verified(stored(close, "close-pairs")))
    further = stored(pairs_across_groups(buckets, groups, whole, compare, "a long, b long"), "further-pairs")
    if not further.isEmpty():
        groups = connected_groups(groups.select(F.col("node").alias("a"), F.col("root").alias("b")).union(further))
    placed = (members.select("doc_id", "text_key").join(groups.withColumnRenamed("node", "text_key"), "text_key", "left")
              .select("doc_id", "text_key", F.coalesce("root", "text_key").alias("root")))
    classes = placed.groupBy("root").agg(F.min("doc_id").alias("class_id"), F.count(F.lit(1)).alias("class_size"))
    return placed.join(classes, "root").select("doc_id", "class_id", "class_size", "text_key", F.col("root").alias("class_key"))


def without_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one row of each class: that of the least ``doc_id`` (null last), then of the least text key."""
    winner = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key"))
    winners = near_duplicates(docs, **options).groupBy("class_key").agg(winner.alias("w")).select(
        F.col("w.text_key").alias("__text"), F.col("w.doc_id").alias("__doc"))
    keyed = docs.withColumn("__key", text_key())
    return (keyed.join(winners, F.col("__key").eqNullSafe(F.col("__text")) & F.col("doc_id").eqNullSafe(F.col("__doc")), "left_semi")
            .dropDuplicates(["__key", "doc_id"]).drop("__key"))
