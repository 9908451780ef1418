"""Find benchmark questions in documents, also with other numbers, names or units.

Texts become templates: numbers, names and units turn into typed placeholders.
Windows of the templates are joined by hash.  A copied question with changed
values keeps its template, and its slots must be consistent: wherever the
question has the same value, the document must have one value too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.llm.arrowtext import slices, windows, words
from marketframe.llm.near_duplicates import text_key

NUMBER = re.compile(r"[+-]?[$€£]?\d[\d.,:/]*%?")
#: Units of measure, time and money as they follow a number.
UNITS = frozenset("""mm cm m km in ft yd mi inch inches foot feet yard yards mile miles meter meters metre metres kilometers
    kilometres mg g kg t oz lb lbs gram grams kilogram kilograms ounce ounces pound pounds ton tons tonnes ml cl l liter liters
    litre litres gallon gallons cup cups s sec second seconds min minute minutes h hr hour hours day days week weeks month
    months year years mph kph k c f degrees percent dollar dollars cent cents euro euros usd eur w kw v a hz khz mhz ghz j kj
    cal kcal pa kpa bar""".split())
PUNCTUATION = ".,;:!?\"'()[]{}«»“”„‘’…*"
NUMBER_SLOT, UNIT_SLOT, NAME_SLOT = np.uint64(1), np.uint64(2), np.uint64(3)
SCHEMA = "key long, id long, position int, window long, n_windows int, slots array<long>"


@dataclass
class Template:
    """A column of texts as template words; ``values`` has what stands in the slots."""

    codes: np.ndarray
    values: np.ndarray
    slot: np.ndarray
    offsets: np.ndarray


def template(column: pa.Array) -> Template:
    """Typed placeholders for numbers, units after a number, and names (capitalised inside a sentence)."""
    flat, offsets = words(column)
    coded = flat.dictionary_encode()
    kinds, hashed, ends = [], [], []
    for word in coded.dictionary.to_pylist():
        core = word.strip(PUNCTUATION)
        number = bool(NUMBER.fullmatch(core))
        kinds.append(1 if number else 2 if core.lower() in UNITS else 3 if len(core) > 1 and core.istitle() else 0)
        hashed.append(xxhash.xxh3_64_intdigest(core.lower()))
        ends.append(word.rstrip("\"')»”’")[-1:] in (".", "!", "?", ":", "…", "|"))
    index = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    take = lambda values, kind: np.array(values, kind)[index] if len(index) else np.zeros(0, kind)
    kind, values, end = take(kinds, np.int8), take(hashed, np.uint64), take(ends, bool)
    first = np.zeros(len(index) + 1, bool)
    first[offsets] = True
    first = first[:-1]
    before = lambda flags: np.concatenate([[False], flags[:-1]])[:len(flags)] & ~first
    number = kind == 1
    unit = (kind == 2) & before(number)
    name = (kind == 3) & before(~end)
    codes = np.select([number, unit, name], [NUMBER_SLOT, UNIT_SLOT, NAME_SLOT], values)
    return Template(codes, values, number | unit | name, offsets)


def template_windows(texts: DataFrame, size: int, only: np.ndarray | None = None) -> DataFrame:
    """The windows of ``size`` template words of ``texts`` (``key``, ``id``, ``text``), with the values in their slots.

    A window with fewer than half its words outside slots says too little and is
    left out.  ``only`` holds sorted window hashes, all others are left out too.
    """
    wanted = texts.sparkSession.sparkContext.broadcast(only)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "text", 2_000_000):
                t = template(piece.column("text"))
                hashed, text = windows(t.codes, t.offsets, size)
                counts = np.bincount(text, minlength=piece.num_rows)
                position = np.arange(len(text)) - (np.cumsum(counts) - counts)[text]
                start = t.offsets[:-1][text] + position
                end = np.minimum(start + size, t.offsets[1:][text])
                slots = np.concatenate([[0], np.cumsum(t.slot)])
                good = 2 * (slots[end] - slots[start]) <= end - start
                full = np.bincount(text[good], minlength=piece.num_rows)
                if (known := wanted.value) is not None:
                    good &= known[np.minimum(np.searchsorted(known, hashed), len(known) - 1)] == hashed if len(known) else False
                at = np.flatnonzero(good)
                values = [t.values[a:b][t.slot[a:b]].view(np.int64) for a, b in zip(start[at], end[at])]
                owner = pa.array(text[at])
                yield pa.RecordBatch.from_arrays([piece.column("key").take(owner), piece.column("id").take(owner),
                                                  pa.array(position[at], pa.int32()), pa.array(hashed[at].view(np.int64)),
                                                  pa.array(full[text[at]], pa.int32()), pa.array(values, pa.list_(pa.int64()))],
                                                 ["key", "id", "position", "window", "n_windows", "slots"])

    return texts.mapInArrow(read, SCHEMA)


def find_leaks(docs: DataFrame, benchmark: DataFrame, size: int = 8, min_coverage: float = 0.4,
               max_sent: int = 2_000_000) -> DataFrame:
    """Documents that hold a benchmark item: ``doc_id``, ``item_id``, ``coverage``, ``n_windows``, ``n_changed``, ``text_key``.

    ``coverage`` is the share of the item's windows found in passages whose
    slots are consistent, ``n_changed`` the number of slot values that differ
    from the item's.  Items of fewer than ``size`` words are found only as whole
    documents; null and empty texts match nothing; equal rows are reported once.

    Up to ``max_sent`` different window hashes of the benchmark are sent to all
    tasks, so other windows are dropped where they are read.  A larger benchmark
    is joined without that filter, with the same result.
    """
    items = template_windows(benchmark.select(F.xxhash64("item_id", "text").alias("key"), F.col("item_id").alias("id"), "text"), size)
    hashes = items.select("window").distinct()
    known = None
    if hashes.count() <= max_sent:
        known = np.sort(hashes.toArrow().column("window").to_numpy().view(np.uint64))
    found = template_windows(docs.select(text_key().alias("key"), F.col("doc_id").alias("id"), "text"), size, known)
    pairs = (found.select("window", F.col("key").alias("text_key"), F.col("id").alias("doc_id"), "position", F.col("slots").alias("there"))
             .join(items.select("window", F.col("key").alias("item_key"), F.col("id").alias("item_id"),
                                F.col("position").alias("item_position"), "n_windows", "slots"), "window")
             .withColumn("shift", F.col("position") - F.col("item_position")))
    keys = ["text_key", "doc_id", "item_key", "item_id", "n_windows"]
    # A passage is a run of windows at one shift; its slots map each value of the item to one value of the document.
    passage = pairs.groupBy(*keys, "shift").agg(
        F.collect_set("item_position").alias("positions"),
        F.array_distinct(F.flatten(F.collect_set(F.arrays_zip("slots", "there")))).alias("mapped"))
    consistent = F.size(F.array_distinct(F.col("mapped.slots"))) == F.size("mapped")
    changed = F.size(F.filter("mapped", lambda m: m["slots"] != m["there"]))
    return (passage.filter(consistent).withColumn("changed", changed).groupBy(*keys)
            .agg(F.size(F.array_distinct(F.flatten(F.collect_list("positions")))).alias("hit"), F.min("changed").alias("n_changed"))
            .withColumn("coverage", F.col("hit") / F.col("n_windows")).filter(F.col("coverage") >= min_coverage)
            .select("doc_id", "item_id", "coverage", F.col("hit").alias("n_windows"), "n_changed", "text_key").distinct())


def without_leaks(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``docs`` without those that hold a benchmark item."""
    leaked = find_leaks(docs, benchmark, **options).select(F.col("text_key").alias("__leaked")).distinct()
    return docs.join(leaked, text_key() == F.col("__leaked"), "left_anti")
