"""Token ids in a compressed, randomly readable file format.

Texts become token ids, each document followed by an end id.  The ids are cut
into blocks of whole documents, and every block is compressed by Re-Pair: the
most frequent pairs of neighbouring symbols are replaced by new symbols, again
and again.  A block is one row of a Parquet dataset:

``part``, ``block``    place in the order of the corpus
``doc_ids``            the documents, in order
``doc_symbols``        n + 1 offsets of the documents in ``symbols``
``n_tokens``           ids of the block
``rules``              uint32 pairs; rule ``i`` is what symbol ``first_rule + i`` stands for
``rule_lengths``       uint32 ids that each rule expands to
``first_rule``         symbols below this number are token ids
``symbols``            the compressed ids, uint16 if all fit, else uint32 (``symbol_bytes``)

The expansion lengths lead from a position among the ids to its symbol, so a
document or any range of ids is read without expanding what precedes it.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from marketframe.llm.arrowtext import slices, text_bytes
from marketframe.session import scratch_path

BLOCKS = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
                    ("doc_symbols", pa.list_(pa.int32())), ("n_tokens", pa.int64()), ("rules", pa.binary()),
                    ("rule_lengths", pa.binary()), ("first_rule", pa.int32()), ("symbol_bytes", pa.int32()),
                    ("symbols", pa.binary())])
BLOCKS_DDL = ("part int, block int, doc_ids array<long>, doc_symbols array<int>, n_tokens long, rules binary,"
              " rule_lengths binary, first_rule int, symbol_bytes int, symbols binary")

_BYTES = np.arange(256)
_ASCII_SOLID = (_BYTES > 32) & (_BYTES < 127)
_ASCII_LETTER = np.isin(_BYTES | 32, np.arange(97, 123)) & (_BYTES < 128)
#: What a character is (1 printable, 2 letter), and what must stand before it for a cut.
_KIND = (_ASCII_SOLID + 2 * _ASCII_LETTER).astype(np.uint8)
_CUT_AFTER = (np.isin(_BYTES, list(b" \n")) + 2 * np.isin(_BYTES, list(b".,;:!?*&%$#)"))).astype(np.uint8)


def safe_cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Offsets that cut texts where a byte-level BPE vocabulary never merges.

    Such vocabularies split a text into words first, and a blank belongs to the
    word after it.  It is safe to cut before white space that follows a
    printable character, after a single line feed, and between a letter and a
    punctuation mark.  Only ASCII and Latin-1 letters are judged; other
    characters just make longer pieces.
    """
    kind = _KIND[data]
    latin = np.flatnonzero(data[:-1] == 0xC3) + 1
    kind[latin] = np.where((data[latin] != 0x97) & (data[latin] != 0xB7), 3, 1)
    cut = np.ones(len(data) + 1, bool)
    cut[:1] = not len(data)
    np.not_equal(kind[:-1] & _CUT_AFTER[data[1:]], 0, out=cut[1:-1])
    feed = np.flatnonzero(data[1:-1] == 10) + 1
    cut[feed + 1] |= (kind[feed - 1] & 1 > 0) & (_ASCII_SOLID[data[feed + 1]] | (data[feed + 1] == 0xC3))
    cut[offsets] = True
    return np.flatnonzero(cut)


class CachedEncoder:
    """Encodes columns of text, each different piece once as long as the cache of about ``max_bytes`` holds it."""

    def __init__(self, tokenizer_file: str, max_bytes: int = 60_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.max_bytes = max_bytes
        self.forget()

    def forget(self) -> None:
        self.pieces = pa.array([], pa.large_string())
        self.ids, self.lengths = np.empty(0, np.uint32), np.empty(0, np.int64)

    def learn(self, pieces: pa.Array) -> None:
        """Encode ``pieces`` and add them to the known ones; a few thousand at a time, so that few objects are alive."""
        ids, lengths = [self.ids], [self.lengths]
        for start in range(0, len(pieces), 4096):
            some = pieces.slice(start, 4096).to_numpy(zero_copy_only=False).tolist()
            found = [e.ids for e in self.tokenizer.encode_batch_fast(some, add_special_tokens=False)]
            lengths.append(np.fromiter(map(len, found), np.int64, len(found)))
            ids.append(np.fromiter(chain.from_iterable(found), np.uint32, int(lengths[-1].sum())))
        self.ids, self.lengths = np.concatenate(ids), np.concatenate(lengths)
        self.pieces = pa.concat_arrays([self.pieces, pieces])

    def encode(self, column: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each with ``end_id`` after it, and the n + 1 offsets of the texts."""
        data, offsets = text_bytes(column)
        cuts = safe_cuts(data, offsets)
        pieces = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts.astype(np.int64)),
                                                  pa.py_buffer(np.ascontiguousarray(data))).dictionary_encode()
        if self.pieces.nbytes + self.ids.nbytes + self.lengths.nbytes > self.max_bytes:
            self.forget()
        place = pc.index_in(pieces.dictionary, value_set=self.pieces)
        new, known = place.is_null().to_numpy(zero_copy_only=False), len(self.pieces)
        place = pc.fill_null(place, 0).to_numpy().astype(np.int64)
        if new.any():
            self.learn(pieces.dictionary.filter(pa.array(new)))
            place[new] = known + np.arange(np.count_nonzero(new))
        ids, at = gather(self.ids, self.lengths, place[pieces.indices.to_numpy(zero_copy_only=False)])
        ends = at[np.searchsorted(cuts, offsets)]
        return np.insert(ids, ends[1:], end_id), ends + np.arange(len(ends))


def gather(values: np.ndarray, lengths: np.ndarray, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of ``values`` (of the given lengths, one after another) in the order ``index``, with their offsets."""
    starts = np.cumsum(lengths) - lengths
    taken = lengths[index]
    at = np.concatenate([[0], np.cumsum(taken)]).astype(np.int64)
    return values[np.arange(at[-1]) + np.repeat(starts[index] - at[:-1], taken)], at


def re_pair(ids: np.ndarray, ends: np.ndarray, first_rule: int, min_count: int = 16) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compress ``ids`` by rules until no pair occurs ``min_count`` times; returns the symbols, the rules (n x 2) and the documents' offsets.

    ``ends`` are the documents' n + 1 offsets; no pair spans two documents.  A
    round replaces the most frequent pairs that cannot overlap one another: no
    symbol is the left part of one and the right part of another.

    Pairs are first counted by a short hash, so only those that may be frequent
    are sorted.  A pair that is rare stays rare; each round therefore looks only
    at pairs that may have been frequent before it or hold one of its new symbols.
    """
    symbols, rules = ids.astype(np.uint32), []
    last = np.zeros(len(symbols), bool)
    last[ends[1:][np.diff(ends) > 0] - 1] = True
    watched = ~last
    while True:
        at = np.flatnonzero(watched & ~last)
        left, right = symbols[at], symbols[at + 1]
        short = (left * np.uint32(0x9E3779B1) + right * np.uint32(0x85EBCA77) >> np.uint32(14)).astype(np.int64)
        some = (np.bincount(short) >= min_count)[short] if len(at) else np.zeros(0, bool)
        some = np.flatnonzero(some)
        at, left, right = at.take(some), left.take(some), right.take(some)
        pairs = left.astype(np.uint64) << np.uint64(32) | right
        found, counts = np.unique(pairs, return_counts=True)
        often = np.flatnonzero(counts >= min_count)
        lefts, rights, chosen = set(), set(), []
        for pair in found[often[np.argsort(-counts[often], kind="stable")]].tolist():
            a, b = pair >> 32, pair & 0xFFFFFFFF
            if a in rights or b in lefts or a == b and (a in lefts or b in rights):
                continue
            lefts.add(a)
            rights.add(b)
            if a == b:  # keeps this symbol out of all other pairs of the round
                rights.add(a)
            chosen.append(pair)
        if not chosen:
            break
        order = np.sort(np.array(chosen, np.uint64))
        is_left, is_right = np.zeros(first_rule + len(rules), bool), np.zeros(first_rule + len(rules), bool)
        is_left[list(lefts)], is_right[list(rights)] = True, True
        watched = np.zeros(len(symbols), bool)
        watched[at] = True
        may = np.flatnonzero(is_left[left] & is_right[right])
        at, pairs = at.take(may), pairs.take(may)
        place = np.minimum(np.searchsorted(order, pairs), len(order) - 1)
        hit = order[place] == pairs
        at, place = at[hit], place[hit]
        run = np.flatnonzero(np.concatenate([[True], np.diff(at) != 1]))  # x x x x: every other pair counts
        even = (np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))) % 2 == 0
        at, place = at[even], place[even]
        symbols[at] = first_rule + len(rules) + place
        last[at] = last[at + 1]
        watched[at] = watched[at[at > 0] - 1] = True
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        keep = np.flatnonzero(keep)
        symbols, last, watched = symbols.take(keep), last.take(keep), watched.take(keep)
        rules.extend((int(p) >> 32, int(p) & 0xFFFFFFFF) for p in order)
    offsets = np.concatenate([[0], np.flatnonzero(last) + 1])
    full = np.concatenate([[0], np.cumsum(np.diff(ends) > 0)])
    return symbols, np.array(rules, np.uint32).reshape(-1, 2), offsets[full]


def rule_lengths(rules: np.ndarray, first_rule: int) -> np.ndarray:
    """The number of ids that each rule expands to; a rule only uses symbols before its own."""
    lengths: list[int] = []
    for left, right in rules.tolist():
        lengths.append((1 if left < first_rule else lengths[left - first_rule])
                       + (1 if right < first_rule else lengths[right - first_rule]))
    return np.array(lengths, np.uint32)


def expand(symbols: np.ndarray, rules: np.ndarray, first_rule: int) -> np.ndarray:
    """The ids that ``symbols`` stand for."""
    symbols = symbols.astype(np.uint32)
    while len(at := np.flatnonzero(symbols >= first_rule)):
        pair = rules[symbols[at] - first_rule]
        symbols[at] = pair[:, 0]
        symbols = np.insert(symbols, at + 1, pair[:, 1])
    return symbols


def unpack(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols, rules and rule lengths of a stored block."""
    return (np.frombuffer(row["symbols"], np.uint16 if row["symbol_bytes"] == 2 else np.uint32),
            np.frombuffer(row["rules"], np.uint32).reshape(-1, 2), np.frombuffer(row["rule_lengths"], np.uint32))


def read_ids(row: dict, start: int, end: int) -> np.ndarray:
    """Ids ``start`` to ``end`` of a stored block; only the symbols that cover them are expanded."""
    symbols, rules, lengths = unpack(row)
    first = row["first_rule"]
    sizes = np.ones(len(symbols), np.int64)
    ruled = symbols >= first
    sizes[ruled] = lengths[symbols[ruled] - first]
    upto = np.cumsum(sizes)
    a, b = np.searchsorted(upto, start, "right"), np.searchsorted(upto, end, "left") + 1
    skip = start - (upto[a - 1] if a else 0)
    return expand(symbols[a:b], rules, first)[skip:skip + max(0, end - start)]


def store_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0, block_tokens: int = 1_000_000) -> None:
    """Write the ids of ``docs`` (``doc_id``, ``text``) to ``path`` in ascending order of ``doc_id``, null first.

    Null and empty texts hold the end id alone.  Rows that share a ``doc_id``
    stay apart, ordered by text hash.  Blocks hold whole documents, about
    ``block_tokens`` ids each, so a task's memory doesn't grow with its rows.
    ``tokenizer_file`` must exist on every machine.
    """
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_file)
        vocabulary = encoder.tokenizer.get_vocab_size(with_added_tokens=True)
        part, number = TaskContext.get().partitionId(), 0
        held: list[tuple[np.ndarray, np.ndarray, list]] = []

        def block() -> pa.RecordBatch:
            ids = np.concatenate([h[0] for h in held])
            sizes = np.concatenate([np.diff(h[1]) for h in held])
            symbols, rules, at = re_pair(ids, np.concatenate([[0], np.cumsum(sizes)]), vocabulary)
            small = vocabulary + len(rules) <= 1 << 16
            return pa.RecordBatch.from_pylist([{
                "part": part, "block": number, "doc_ids": [i for h in held for i in h[2]], "doc_symbols": at.tolist(),
                "n_tokens": len(ids), "rules": rules.tobytes(), "rule_lengths": rule_lengths(rules, vocabulary).tobytes(),
                "first_rule": vocabulary, "symbol_bytes": 2 if small else 4,
                "symbols": symbols.astype(np.uint16 if small else np.uint32).tobytes()}], schema=BLOCKS)

        for batch in batches:
            for piece in slices(batch, "text", 8 * block_tokens):
                ids, at = encoder.encode(piece.column("text"), end_id)
                doc_ids = piece.column("doc_id").to_pylist()
                cuts = np.flatnonzero(np.diff(at[:-1] // (block_tokens // 4), prepend=-1, append=-1))
                for first, end in zip(cuts, cuts[1:]):  # quarters of blocks
                    held.append((ids[at[first]:at[end]], at[first:end + 1] - at[first], doc_ids[first:end]))
                    if sum(len(h[0]) for h in held) >= block_tokens:
                        yield block()
                        held.clear()
                        number += 1
        if held:
            yield block()

    order = ["doc_id", F.xxhash64("text")]
    (docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInArrow(blocks, BLOCKS_DDL).write.parquet(path))


_encoders: dict[str, CachedEncoder] = {}


def _encoder(tokenizer_file: str) -> CachedEncoder:
    """One encoder per worker process, kept from task to task."""
    if tokenizer_file not in _encoders:
        _encoders[tokenizer_file] = CachedEncoder(tokenizer_file)
    return _encoders[tokenizer_file]


def stored_documents(stored: DataFrame) -> DataFrame:
    """One row per document of a stored dataset: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32``.

    ``start`` counts the ids of all documents before it, ``ids_crc32`` is the
    checksum of its ids as little-endian unsigned 32-bit integers.
    """
    schema = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("doc_id", pa.int64()), ("start", pa.int64()),
                        ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                symbols, rules, lengths = unpack(row)
                sizes = np.concatenate([np.ones(row["first_rule"], np.int64), lengths])[symbols]
                at = np.concatenate([[0], np.cumsum(sizes)])[row["doc_symbols"]]
                ids = expand(symbols, rules, row["first_rule"]).astype("<u4")
                n = len(row["doc_ids"])
                yield pa.RecordBatch.from_arrays([pa.array([row["part"]] * n, pa.int32()), pa.array([row["block"]] * n, pa.int32()),
                                                  pa.array(row["doc_ids"], pa.int64()), pa.array(at[:-1]), pa.array(np.diff(at)),
                                                  pa.array([zlib.crc32(ids[a:b]) for a, b in zip(at, at[1:])], pa.int64())],
                                                 schema=schema)

    sizes = stored.select("part", "block", "n_tokens")
    before = lambda window: F.coalesce(F.sum("n_tokens").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # One row per written file, then one row per block.
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("n_tokens")).select(
        "part", before(Window.orderBy("part")).alias("part_start"))
    blocks = sizes.select("part", "block", before(Window.partitionBy("part").orderBy("block")).alias("block_start"))
    return (stored.mapInArrow(read, "part int, block int, doc_id long, start long, n_tokens long, ids_crc32 long")
            .join(blocks.join(parts, "part"), ["part", "block"])
            .select("doc_id", (F.col("start") + F.col("block_start") + F.col("part_start")).alias("start"),
                    "n_tokens", "ids_crc32"))


def tokenize_documents(docs: DataFrame, tokenizer_file: str, path: str | None = None) -> DataFrame:
    """Store the ids of ``docs`` and describe each document as read back from the files."""
    path = path or scratch_path(docs.sparkSession, "token-ids")
    store_tokens(docs, path, tokenizer_file)
    return stored_documents(docs.sparkSession.read.parquet(path))
