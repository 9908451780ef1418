"""Language identification by character language models.

Each language gets an interpolated Kneser-Ney model over four characters,
counted over all training texts.  A text goes to the language whose model gives
the lowest cross-entropy per character.  A text that even the best model finds
far less likely than that language's own texts is rejected.

The models lie in sorted arrays of n-gram hashes (16 bits of every character),
one array per order for all languages, with one column of log probabilities per
language, so a text's characters are looked up once for all languages.
"""

from __future__ import annotations

import contextlib
import functools
import os
import tempfile
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.llm.arrowtext import slices
from marketframe.llm.groups import stored

ORDER = 4
BLANK = 32
#: The log probability of a letter that no text has.
FLOOR = -float(np.log(1 << 16))


@functools.cache
def _fold() -> np.ndarray:
    """Lower-case letter for each letter of the first 65,536 code points, a blank for everything else."""
    return np.array([ord(chr(c).lower()[0]) if chr(c).isalpha() else BLANK for c in range(1 << 16)], np.uint32)


def letters(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as letters with single blanks between words, and the n + 1 offsets of the texts.

    Each text starts with a blank.  Letters beyond 65,536 keep their lower 16 bits.
    """
    texts = pc.fill_null(column, "").to_pylist()
    codes = np.frombuffer("".join(" " + t for t in texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    offsets = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])]).astype(np.int64)
    folded = _fold()[codes & 0xFFFF]
    if len(high := np.flatnonzero(codes > 0xFFFF)):
        folded[high] = [c & 0xFFFF if chr(c).isalpha() else BLANK for c in codes[high].tolist()]
    keep = folded != BLANK
    keep[1:] |= folded[:-1] != BLANK
    keep[offsets[:-1]] = True
    return folded[keep].astype(np.uint64), np.concatenate([[0], np.cumsum(keep)])[offsets]


def grams(codes: np.ndarray, order: int = ORDER) -> np.ndarray:
    """The hash of the ``order`` characters that end at each position; before the first one there are blanks."""
    value = np.zeros(len(codes), np.uint64)
    for back in range(order - 1, -1, -1):
        shifted = np.concatenate([np.full(min(back, len(codes)), BLANK, np.uint64), codes[:len(codes) - back]])
        value = value << np.uint64(16) | shifted
    return value


def count_grams(docs: DataFrame) -> DataFrame:
    """``lang``, ``gram``, ``n`` over all rows of ``docs`` (``text``, ``lang``); counted in each task first."""
    schema = pa.schema([("lang", pa.string()), ("gram", pa.int64()), ("n", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "text"):
                for lang in pc.unique(piece.column("lang")).to_pylist():
                    codes, offsets = letters(piece.filter(pc.equal(piece.column("lang"), lang)).column("text"))
                    found, n = np.unique(np.delete(grams(codes), offsets[:-1]), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found), pa.string()),
                                                      pa.array(found.view(np.int64)), pa.array(n)], schema=schema)

    return (docs.select("text", "lang").filter("lang is not null and text is not null")
            .mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")))


@functools.cache
def _mapped(hashes: str, values: str, weights: str, sizes: tuple[int, ...], n_langs: int) -> dict[int, tuple[np.ndarray, ...]]:
    """The arrays of each order, mapped from this machine's copies of the files."""
    whole = [np.asarray(np.memmap(SparkFiles.get(name), dtype, "r")).reshape(shape) for name, dtype, shape in
             ((hashes, np.uint64, -1), (values, np.float32, (-1, n_langs)), (weights, np.float32, (-1, n_langs)))]
    ends = np.cumsum(sizes)
    return {order: tuple(part[end - size:end] for part in whole) for order, (end, size) in enumerate(zip(ends, sizes), 1)}


@dataclass
class Models:
    """Log probabilities of all languages, in three files that Spark copies to every machine.

    ``tables[k]`` holds (hashes, log probabilities, log back-off weights) of the
    grams of order k.  The files are mapped, not loaded, so the models may be
    larger than a worker's memory.
    """

    langs: list[str]
    files: tuple[str, ...]
    sizes: tuple[int, ...]
    mean: np.ndarray
    deviation: np.ndarray

    @property
    def tables(self) -> dict[int, tuple[np.ndarray, ...]]:
        return _mapped(*self.files, self.sizes, len(self.langs))

    def log_probability(self, gram: np.ndarray, order: int = ORDER) -> np.ndarray:
        """One row per gram, one column per language."""
        if order == 0:
            return np.full((len(gram), len(self.langs)), FLOOR, np.float32)
        mask = np.uint64((1 << 16 * order) - 1)
        known, values, _ = self.tables[order]
        part = gram & mask
        at = np.minimum(np.searchsorted(known, part), len(known) - 1)
        result = values[at]
        if len(missing := np.flatnonzero(known[at] != part)):
            result[missing] = self.log_probability(gram[missing], order - 1) + self.back_off(part[missing] >> np.uint64(16), order)
        return result

    def back_off(self, context: np.ndarray, order: int) -> np.ndarray:
        """What an unseen gram of ``order`` pays for its context; nothing if the context is unseen as well."""
        if order == 1:
            return np.zeros((len(context), len(self.langs)), np.float32)
        known, _, weights = self.tables[order - 1]
        at = np.minimum(np.searchsorted(known, context), len(known) - 1)
        return np.where((known[at] == context)[:, None], weights[at], np.float32(0))


def kneser_ney(counted: DataFrame, langs: list[str], discount: float = 0.75) -> dict[int, DataFrame]:
    """Interpolated Kneser-Ney models from the counts of ``ORDER``-grams (``lang``, ``gram``, ``n``): a table per order.

    Lower orders count in how many different contexts a gram continues, not how
    often it occurs.  For the language at place k a table has the count ``n<k>``,
    the log probability ``p<k>``, the log back-off weight ``w<k>`` of the gram as
    a context, and ``u<k>``, the log probability if one occurrence of the gram had
    not been learned.  A gram that only another language has gets its backed-off
    probability, so one lookup serves all languages.
    """
    each = range(len(langs))
    counts = {ORDER: stored(counted.groupBy("gram").agg(
        *[F.sum(F.when(F.col("lang") == lang, F.col("n")).otherwise(0)).alias(f"n{k}") for k, lang in enumerate(langs)]), "gram-counts")}
    for order in range(ORDER - 1, 0, -1):
        shorter = F.col("gram").bitwiseAND(F.lit((1 << 16 * order) - 1))
        counts[order] = stored(counts[order + 1].groupBy(shorter.alias("gram")).agg(
            *[F.count_if(F.col(f"n{k}") > 0).alias(f"n{k}") for k in each]), "gram-counts")

    def contexts(order: int) -> DataFrame:
        return counts[order].groupBy(F.shiftrightunsigned("gram", 16).alias("context")).agg(
            *[F.sum(f"n{k}").alias(f"total{k}") for k in each], *[F.count_if(F.col(f"n{k}") > 0).alias(f"kinds{k}") for k in each])

    tables: dict[int, DataFrame] = {}
    for order in range(1, ORDER + 1):
        rows = counts[order].withColumn("context", F.shiftrightunsigned("gram", 16)).join(contexts(order), "context")
        if order == 1:
            rows = rows.select("*", *[F.lit(FLOOR).alias(f"{c}{k}") for c in ("lower", "lower_u") for k in each])
        else:
            lower = tables[order - 1].select(F.col("gram").alias("shorter"), *[F.col(f"p{k}").alias(f"lower{k}") for k in each],
                                             *[F.col(f"u{k}").alias(f"lower_u{k}") for k in each])
            rows = rows.withColumn("shorter", F.col("gram").bitwiseAND(F.lit((1 << 16 * (order - 1)) - 1))).join(lower, "shorter")
        columns = []
        for k in each:
            n, total, kinds, lower, lower_u = (F.col(f"{c}{k}") for c in ("n", "total", "kinds", "lower", "lower_u"))
            spread = discount * kinds * F.exp(lower)
            columns += [
                n, F.when(n > 0, F.log((F.greatest(n - discount, F.lit(0.0)) + spread) / total))
                .when(total > 0, lower + F.log(discount * kinds / total)).otherwise(lower).alias(f"p{k}"),
                F.when(n > 1, F.log((n - 1 - discount + spread) / (total - 1)))
                .when((n == 1) & (total > 1), lower_u + F.log(discount * (kinds - 1) / (total - 1))).when(n == 1, lower_u).alias(f"u{k}")]
        rows = rows.select("gram", *columns)
        if order < ORDER:
            weights = contexts(order + 1).select(F.col("context").alias("gram"), *[
                F.when(F.col(f"total{k}") > 0, F.log(discount * F.col(f"kinds{k}") / F.col(f"total{k}"))).alias(f"w{k}") for k in each])
            rows = rows.join(weights, "gram", "left").fillna(0.0, [f"w{k}" for k in each])
        else:
            rows = rows.select("*", *[F.lit(0.0).alias(f"w{k}") for k in each])
        tables[order] = stored(rows, "gram-probabilities")
    return tables


def shared_files(tables: dict[int, DataFrame], n_langs: int) -> tuple[str, ...]:
    """Write hashes, log probabilities and weights in ascending order to one file each, and have Spark copy them to all machines.

    The rows pass through the driver in pieces, so its memory doesn't limit them.
    """
    names = [[f"{c}{k}" for k in range(n_langs)] for c in "pw"]
    # With the top bit turned over, signed numbers sort as the unsigned hashes do.
    place = F.col("gram").bitwiseXOR(F.lit(-(1 << 63)))
    rows = functools.reduce(DataFrame.union, [table.select(F.lit(order).alias("level"), place.alias("place"), "gram", *names[0], *names[1])
                                              for order, table in tables.items()])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                packed = [batch.column("gram").to_numpy().tobytes(), *[
                    np.stack([batch.column(c).to_numpy() for c in own], 1).astype(np.float32).tobytes() for own in names]]
                yield pa.RecordBatch.from_arrays([batch.column("level")[:1], batch.column("place")[:1], *[pa.array([p], pa.binary()) for p in packed]],
                                                 ["level", "place", "hashes", "values", "weights"])

    pieces = stored(rows.orderBy("level", "place").mapInArrow(
        pack, "level int, place long, hashes binary, values binary, weights binary"), "gram-arrays")
    folder, mark = os.path.realpath(tempfile.mkdtemp(prefix="run-")), uuid.uuid4().hex[:12]
    files = tuple(f"{part}-{mark}" for part in ("hashes", "values", "weights"))
    with contextlib.ExitStack() as stack:
        outputs = [stack.enter_context(open(os.path.join(folder, name), "wb")) for name in files]
        for piece in pieces.orderBy("level", "place").toLocalIterator():
            for output, data in zip(outputs, piece[2:]):
                output.write(data)
    for name in files:
        pieces.sparkSession.sparkContext.addFile(os.path.join(folder, name))
    return files


def train(docs: DataFrame) -> Models:
    """Models of all languages in ``docs`` (``text``, ``lang``), with every gram of every row.

    Mean and deviation are those of the learned texts' cost per character, each
    character taken as if it had not been learned: texts that the models have
    never seen cost more than learned ones, most of all in languages of many letters.
    """
    counted = stored(count_grams(docs), "gram-counts")
    langs = sorted(row.lang for row in counted.select("lang").distinct().collect())
    if not langs:
        return Models([], (), (), np.zeros(0), np.zeros(0))
    tables = kneser_ney(counted, langs)
    sums = tables[ORDER].agg(*[F.sum(F.col(f"n{k}") * F.pow(f"u{k}", F.lit(power))) / F.sum(f"n{k}") for power in (1, 2) for k in range(len(langs))]).first()
    first, second = np.array(sums, float).reshape(2, -1)
    return Models(langs, shared_files(tables, len(langs)), tuple(tables[order].count() for order in tables),
                  -first, np.sqrt(np.maximum(second - first ** 2, 0)))


def identify(docs: DataFrame, models: Models, slack: float = 1.0, sigmas: float = 6.0) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (0 to 1), ``cross_entropy`` and ``rejected``.

    ``score`` is the best language's share of the likelihood.  A text is
    rejected if its cross-entropy exceeds its language's mean by ``slack`` nats
    plus ``sigmas`` deviations of a mean over as many characters.  Texts without
    a letter, null and empty ones included, and all texts if no language was
    learned, are ``und`` with score 0 and rejected.  Other columns stay as they
    are; equal rows get equal results.
    """
    new = pa.schema([("lang_pred", pa.string()), ("score", pa.float64()), ("cross_entropy", pa.float64()), ("rejected", pa.bool_())])
    own = [c for c in docs.columns if c not in new.names]
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.langs, "und"], object)
        for batch in batches:
            for piece in slices(batch, "text", 1_000_000):
                codes, offsets = letters(piece.column("text"))
                n = np.diff(offsets) - 1
                if model.langs:
                    logs = model.log_probability(grams(codes)).astype(np.float64)
                    logs[offsets[:-1]] = 0
                    sums = np.add.reduceat(logs, offsets[:-1])
                    best = sums.argmax(1)
                    share = 1 / np.exp(sums - sums.max(1, keepdims=True)).sum(1)
                    entropy = -sums.max(1) / np.maximum(n, 1)
                    far = entropy > model.mean[best] + slack + sigmas * model.deviation[best] / np.sqrt(np.maximum(n, 1))
                else:
                    best, share, entropy, far = np.zeros(len(n), int), np.zeros(len(n)), np.zeros(len(n)), np.ones(len(n), bool)
                empty = (n == 0) | (not model.langs)
                columns = [pa.array(np.where(empty, names[-1], names[best]), pa.string()), pa.array(np.where(empty, 0.0, share)),
                           pa.array(entropy, mask=empty), pa.array(far | empty)]
                yield pa.RecordBatch.from_arrays([*map(piece.column, own), *columns], names=[*own, *new.names])

    schema = docs.select(*own).schema.add("lang_pred", "string").add("score", "double").add("cross_entropy", "double").add(
        "rejected", "boolean")
    return docs.select(*own).mapInArrow(score, schema)


def held_out(doc_id: str | Column, parts: int, part: int) -> Column:
    """Whether a document belongs to the part of the corpus that models may not learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts == part, F.lit(False))


def identify_languages(docs: DataFrame) -> DataFrame:
    """Learn from four fifths of the labelled ``docs`` and identify the language of all."""
    marked = docs.withColumn("held_out", held_out("doc_id", 5, 0))
    return identify(marked, train(marked.filter("not held_out")))
