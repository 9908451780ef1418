"""Repeated lines across documents, also with small edits.

Lines are normalised (lower case, one sign for all digits, no punctuation).
The words of a line are dealt into parts by their hashes, and each part gets a
64-bit SimHash, so a changed word touches two parts at most.  Lines that agree
in one part, short ones in two of five, are candidates.  These are verified by
edit similarity, and of every connected group of lines one occurrence stays.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.llm.arrowtext import GOLDEN, hashes, mix, slices, text_bytes, words
from marketframe.llm.groups import connected_groups, stored
from marketframe.llm.near_duplicates import candidate_pairs, pairs_across_groups, shared_buckets, text_key

FOREIGN_DIGITS = re.compile(r"[^\D\x00-\x7f]+")
FOREIGN_MARKS = re.compile(r"[^\w\x00-\x7f]+")
ZEROS = re.compile(b"00+")
#: ASCII digits become 0, all but letters and line feeds a blank; other bytes stay.
PLAIN = bytes(48 if 48 <= c < 58 else c if c >= 128 or c == 10 or chr(c).isalpha() else 32 for c in range(256))
#: The eight bits of a byte, each in a byte of its own, as one number.
SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).view(np.uint64).reshape(-1)
#: Lines of fewer characters are short.  The parts of longer ones have about ``PART`` characters; the first ``KEYED`` of them give keys.
SHORT, PART, KEYED = 100, 28, 8
#: The pairs of a short line's five parts.
PAIRS = list(combinations(range(5), 2))


def normal_lines(text: str) -> list[bytes]:
    """The lines of a text in lower case, with 0 for every number and single blanks between words."""
    text = text.lower()
    if not text.isascii():
        text = FOREIGN_MARKS.sub(" ", FOREIGN_DIGITS.sub("0", text))
    plain = ZEROS.sub(b"0", text.encode().translate(PLAIN))
    return [b" ".join(line.split()) for line in plain.split(b"\n")]


def simhashes(lines: pa.Array | tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """A SimHash for every line (or its words' hashes and their n + 1 bounds): each bit is the majority over the hashes of its words.

    Eight counters of one byte share a number, so running sums over all words
    give the counts of every line of up to 255 words; longer lines are counted
    one by one.
    """
    if isinstance(lines, tuple):
        hashed, offsets = lines
    else:
        flat, offsets = words(lines)
        hashed = hashes(flat)
    own = hashed.view(np.uint8).reshape(-1, 8)
    n_words = np.diff(offsets)
    ones = np.empty((len(n_words), 8, 8), np.uint8)
    for i in range(8):
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(SPREAD[own[:, i]], dtype=np.uint64)])
        ones[:, i] = (total[offsets[1:]] - total[offsets[:-1]]).view(np.uint8).reshape(-1, 8)
    found = np.packbits(ones.reshape(-1, 64) > np.minimum(n_words // 2, 255).astype(np.uint8)[:, None], axis=1)
    for line in np.flatnonzero(n_words > 255):
        found[line] = np.packbits(2 * np.unpackbits(own[offsets[line]:offsets[line + 1]], axis=1).sum(axis=0, dtype=np.int64) > n_words[line])
    return found.view(np.uint64).reshape(-1)


def part_keys(lines: pa.Array, min_similarity: float) -> pa.ListArray:
    """The keys of every line; similar lines have one in common unless words of nearly all their parts differ.

    Lines of one level have equally many parts.  A line takes part in its own
    level and in those of longer lines that may be similar to it.  Parts of a
    few letters give no key, as too many lines have them.  A word counts once in its
    part, or a frequent one would outvote the others.
    """
    flat, offsets = words(lines)
    hashed, letters = hashes(flat), pc.utf8_length(flat).to_numpy(zero_copy_only=False)
    dealt = mix(hashed)
    owner = np.repeat(np.arange(len(lines)), np.diff(offsets))
    length = np.maximum(pc.utf8_length(lines).to_numpy(zero_copy_only=False), 1)
    first, last = (np.maximum(np.floor(2 * np.log2(n / SHORT)) + 1, 0).astype(np.int64) for n in (length, length / min_similarity + 1e-6))
    owners, keys = [], []
    for step in range(int((last - first).max(initial=0)) + 1):
        level = first + step
        n_parts = np.where(level == 0, 5, np.round(SHORT / PART * 2 ** (level / 2 - 0.25))).astype(np.uint64)
        part = (dealt % n_parts[owner]).astype(np.int64)
        used = np.flatnonzero((part < KEYED) & (level <= last)[owner])
        used = used[np.lexsort((hashed[used], owner[used] * KEYED + part[used]))]
        cell = owner[used] * KEYED + part[used]
        new = (np.diff(cell, prepend=-1) != 0) | (np.diff(hashed[used], prepend=np.uint64(0)) != 0)
        used, cell = used[new], cell[new]
        bounds = np.concatenate([[0], np.cumsum(np.bincount(cell, minlength=len(lines) * KEYED))])
        own = simhashes((hashed[used], bounds)).reshape(-1, KEYED)
        size = np.bincount(cell, letters[used], len(lines) * KEYED).reshape(-1, KEYED)
        short, long = (np.flatnonzero((level <= last) & (is_short == (level == 0))) for is_short in (True, False))
        for i, (a, b) in enumerate(PAIRS):
            rows = short[size[short, a] + size[short, b] >= np.minimum(8, length[short] / 4)]
            owners.append(rows)
            keys.append(mix(mix(own[rows, a]) + own[rows, b] + np.uint64(i)))
        for a in range(KEYED):
            rows = long[size[long, a] >= 12]
            owners.append(rows)
            keys.append(mix(own[rows, a] + (level[rows] * KEYED + a + len(PAIRS)).astype(np.uint64) * GOLDEN))
    owners, keys = np.concatenate(owners), np.concatenate(keys)
    bounds = np.concatenate([[0], np.cumsum(np.bincount(owners, minlength=len(lines)))])
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(keys[np.argsort(owners, kind="stable")].view(np.int64)))


def letter_counts(lines: pa.Array) -> np.ndarray:
    """How often each line has the letters of 32 classes, 255 at most: one row of bytes per line."""
    data, offsets = text_bytes(lines)
    line = np.repeat(np.arange(len(lines)), np.diff(offsets))
    first = data & 0xC0 != 0x80  # the first byte of a character stands for it
    return np.minimum(np.bincount(line[first] * 32 + (data[first] & 31), minlength=len(lines) * 32), 255).astype(np.uint8).reshape(-1, 32)


def line_table(docs: DataFrame, min_words: int, min_similarity: float) -> DataFrame:
    """``doc_id``, ``text_key``, ``line_no``, ``line_key``, ``line`` (normalised), ``keys`` and ``letters`` (counts) of lines of ``min_words`` or more."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "text"):
                rows = [(owner, number, line) for owner, text in enumerate(piece.column("text").to_pylist())
                        for number, line in enumerate(normal_lines(text or "")) if line.count(b" ") + 1 >= min_words]
                if not rows:
                    continue
                owners, numbers, lines = zip(*rows)
                column = pa.array(lines, pa.binary()).cast(pa.string())
                line_keys = np.fromiter(map(xxhash.xxh3_64_intdigest, lines), np.uint64, len(lines)).view(np.int64)
                letters = pa.Array.from_buffers(pa.binary(), len(lines), [None, pa.py_buffer(np.arange(0, 32 * len(lines) + 1, 32, np.int32)),
                                                                          pa.py_buffer(letter_counts(column))])
                yield pa.RecordBatch.from_arrays([
                    piece.column("doc_id").take(pa.array(owners)), piece.column("text_key").take(pa.array(owners)),
                    pa.array(numbers, pa.int32()), pa.array(line_keys), column, part_keys(column, min_similarity), letters],
                    ["doc_id", "text_key", "line_no", "line_key", "line", "keys", "letters"])

    return docs.select("doc_id", text_key().alias("text_key"), "text").mapInArrow(
        read, "doc_id long, text_key long, line_no int, line_key long, line string, keys array<long>, letters binary")


def surplus(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The letters that one line has more of than the other, from the rows of their ``letter_counts``."""
    difference = left - right
    return np.maximum(np.maximum(difference, 0).sum(axis=1), np.maximum(-difference, 0).sum(axis=1))


def plausible_pairs(pairs: DataFrame, lines: DataFrame, min_similarity: float) -> DataFrame:
    """``pairs`` without those whose letter counts alone rule out ``min_similarity``.

    An edit changes the count of one letter at most on either side, so the
    surplus of letters is never above the edit distance and no similar pair is lost.
    """
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (np.frombuffer(b"".join(batch.column(side).to_pylist()), np.uint8).reshape(-1, 32).astype(np.int16)
                           for side in ("left", "right"))
            allowed = (1 - min_similarity) * batch.column("longest").to_numpy() + 1e-6
            yield batch.select(["a", "b"]).filter(pa.array(surplus(left, right) <= allowed))

    own = lines.select("line_key", "letters", F.length("line").alias("n")).dropDuplicates(["line_key"])
    both = (pairs.join(own.select(F.col("line_key").alias("a"), F.col("letters").alias("left"), F.col("n").alias("n_left")), "a")
            .join(own.select(F.col("line_key").alias("b"), F.col("letters").alias("right"), F.col("n").alias("n_right")), "b"))
    return both.select("a", "b", "left", "right", F.greatest("n_left", "n_right").alias("longest")).mapInArrow(check, "a long, b long")


def surplus_runs(left: str, right: str, size: int = 5) -> int:
    """At least so many runs of ``size`` characters has one line that the other lacks; an edit changes ``size`` runs at most."""
    bits = np.uint64(64 - max(len(left), len(right)).bit_length() - 2)
    counts = []
    for line in (left, right):
        codes = np.frombuffer(line.encode("utf-32-le"), np.uint32).astype(np.uint64)
        runs = np.zeros(max(len(codes) - size + 1, 0), np.uint64)
        for i in range(size):
            runs = (runs + codes[i:i + len(runs)]) * GOLDEN
        counts.append(np.bincount((runs >> bits).astype(np.int64), minlength=1 << 64 - int(bits)))
    difference = counts[0] - counts[1]
    return int(max(difference[difference > 0].sum(), -difference[difference < 0].sum()))


def replaced_letters(left: str, right: str) -> float:
    """At most so many edits lie between two lines of equally many words; infinite for others."""
    a, b = left.split(" "), right.split(" ")
    return sum(max(len(x), len(y)) for x, y in zip(a, b) if x != y) if len(a) == len(b) else float("inf")


def line_groups(lines: DataFrame, min_similarity: float) -> DataFrame:
    """``node`` and ``root`` for line keys connected by lines that share a key and have an edit similarity of ``min_similarity`` or more."""
    buckets = shared_buckets(lines.select(F.col("line_key").alias("text_key"), F.length("line").alias("size"), "keys").dropDuplicates(["text_key"]))

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = list(zip(*(batch.column(c).to_pylist() for c in ("left", "right", "allowed"))))
            sure = [replaced_letters(left, right) <= allowed for left, right, allowed in lines]
            may = [known or surplus_runs(left, right) <= 5 * allowed for known, (left, right, allowed) in zip(sure, lines)]
            yield batch.append_column("sure", pa.array(sure, pa.bool_())).filter(pa.array(may, pa.bool_()))

    def verified(pairs: DataFrame) -> DataFrame:
        needed = pairs.select(F.explode(F.array("a", "b")).alias("line_key")).distinct()
        texts = stored(lines.select("line_key", "line").join(needed, "line_key", "left_semi").dropDuplicates(["line_key"]), "line-texts")
        both = (pairs.join(texts.select(F.col("line_key").alias("a"), F.col("line").alias("left")), "a")
                .join(texts.select(F.col("line_key").alias("b"), F.col("line").alias("right")), "b"))
        allowed = F.expr(f"cast({1 - min_similarity:.6f} * greatest(length(left), length(right)) as int)").alias("allowed")
        close = both.select("a", "b", "left", "right", allowed).mapInArrow(check, "a long, b long, left string, right string, allowed int, sure boolean")
        # Most copies differ little, and a narrow search finds that much faster in long lines.
        return close.filter("sure or levenshtein(left, right, allowed div 16) >= 0 or levenshtein(left, right, allowed) >= 0").select("a", "b")

    def compare(outer: pa.Table, inner: pa.Table) -> pa.Table:
        (keys_a, roots_a, sizes_a), (keys_b, roots_b, sizes_b) = (
            [side.column(c).to_numpy() for c in ("text_key", "root", "size")] for side in (outer, inner))
        left, right = (np.frombuffer(b"".join(side.column("letters").to_pylist()), np.uint8).reshape(-1, 32).astype(np.int16) for side in (outer, inner))
        found = [np.zeros((2, 0), np.int64)]
        for i in range(len(left)):
            near = np.flatnonzero((roots_b != roots_a[i]) & (np.minimum(sizes_b, sizes_a[i]) >= min_similarity * np.maximum(sizes_b, sizes_a[i]) - 1e-6))
            ok = near[surplus(left[i], right[near]) <= (1 - min_similarity) * np.maximum(sizes_b[near], sizes_a[i]) + 1e-6]
            found.append(np.stack([np.minimum(keys_a[i], keys_b[ok]), np.maximum(keys_a[i], keys_b[ok])]))
        a, b = np.concatenate(found, axis=1)
        return pa.table({"a": a, "b": b})

    pairs = stored(plausible_pairs(candidate_pairs(buckets, min_similarity), lines, min_similarity), "line-pairs")
    groups = connected_groups(verified(pairs))
    letters = lines.select(F.col("line_key").alias("text_key"), "letters", F.length("line").alias("size")).dropDuplicates(["text_key"])
    further = stored(pairs_across_groups(buckets, groups, lambda wanted: letters.join(wanted, "text_key", "left_semi"), compare, "a long, b long").distinct(), "further-line-pairs")
    if further.isEmpty():
        return groups
    return connected_groups(groups.select(F.col("node").alias("a"), F.col("root").alias("b")).union(verified(further)))


def repeated_lines(docs: DataFrame, min_similarity: float = 0.9, min_words: int = 5) -> DataFrame:
    """Documents with lines to remove: ``doc_id``, ``text_key`` and ``removed``, the line numbers from 0.

    Of each group the occurrence of the least ``doc_id``, text key and line
    number stays.  Lines of fewer than ``min_words`` words are never repeats;
    null texts have no lines; equal rows lose the same lines.
    """
    lines = stored(line_table(docs, min_words, min_similarity), "lines")
    groups = line_groups(lines, min_similarity).withColumnRenamed("node", "line_key")
    place = F.struct("doc_id", "text_key", "line_no")
    grouped = lines.select("doc_id", "text_key", "line_no", "line_key").join(groups, "line_key", "left").withColumn(
        "root", F.coalesce("root", "line_key"))
    kept = grouped.groupBy("root").agg(F.min(place).alias("kept"), F.max(place).alias("last")).filter("kept <> last").drop("last")
    return (grouped.join(kept, "root").filter(~place.eqNullSafe(F.col("kept")))
            .groupBy("doc_id", "text_key").agg(F.array_sort(F.collect_set("line_no")).alias("removed")))


def without_repeated_lines(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with the repeated lines taken out of ``text``."""
    found = repeated_lines(docs, **options).select(F.col("doc_id").alias("__doc"), F.col("text_key").alias("__key"), "removed")
    joined = docs.withColumn("__own", text_key()).join(
        found, F.col("doc_id").eqNullSafe(F.col("__doc")) & (F.col("__own") == F.col("__key")), "left")
    left = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("removed", i))
    return joined.withColumn("text", F.when(F.col("removed").isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))).select(*docs.columns)
