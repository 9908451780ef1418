"""Line-first cleaning: drop failing lines, then documents that lose too much text.

Each line is held against three rules; lines that fail are removed, and a
document whose failing lines hold more than a share of its text is rejected.
Two document-wide checks (too few words, mostly repeated phrases) come first.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOLS = re.compile(r"[#*$%&|<>]")
MARKS = re.compile(r"[^\w\s]|_")
SEPARATORS = re.compile(r"\s(?:[|»›>·•]|::)\s")
#: Words of links and buttons that menus consist of.
MENU_WORDS = frozenset("""home menu login logout register search next previous prev back top share tweet print email
    contact about help sitemap faq rss subscribe skip navigation more""".split())
#: Phrases that notices and licence lines repeat word for word across sites.
BOILERPLATE = ("all rights reserved", "copyright ©", "copyright (c)", "terms of use", "terms of service", "privacy policy",
               "cookie policy", "cookie settings", "we use cookies", "enable javascript", "licensed under", "released under the",
               "subscribe to our newsletter", "powered by")

SCHEMA = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
          " base_failed boolean, kept boolean, n_lines long, n_bad_lines long, lost_share double, clean_text string")


def line_fault(line: str, max_marks: float = 0.2) -> str | None:
    """The rule that a line breaks: ``punctuation``, ``navigation``, ``boilerplate``, or None.

    A line breaks the punctuation rule if more than ``max_marks`` of its
    characters other than white space are punctuation or symbols, or if 30 or
    more words stand without any.  Navigation is a line of short cells between
    separators, or of nothing but menu words.  Blank lines break no rule.
    """
    words = WORD.findall(line)
    if not words:
        return None
    marks = len(MARKS.findall(line))
    if len(words) > 1 and marks > max_marks * sum(map(len, words)) or len(words) >= 30 and not marks:
        return "punctuation"
    cells = SEPARATORS.split(line)
    if len(cells) > 3 and len(words) <= 4 * len(cells) or all(w.strip(".,:|>»").lower() in MENU_WORDS for w in words):
        return "navigation"
    if len(words) <= 40:
        lower = line.lower()
        if any(phrase in lower for phrase in BOILERPLATE):
            return "boilerplate"
    return None


def repeated_words(words: list[str], size: int = 3) -> int:
    """Words that lie in a run of ``size`` words found twice or more, the first one included."""
    runs = list(zip(*(words[i:] for i in range(size))))
    found = Counter(runs)
    if len(found) == len(runs):
        return 0
    total, counted = 0, 0  # counted: end of the words that are counted already
    for i, run in enumerate(runs):
        if found[run] > 1:
            total += i + size - max(i, counted)
            counted = i + size
    return total


def judge(text: str | None, max_lost: float = 0.5) -> tuple:
    """All columns of the result after ``doc_id`` for one whole text; null is an empty text."""
    text = text or ""
    words, lines = WORD.findall(text), text.split("\n")
    solid = [line for line in lines if WORD.search(line)]
    repeats = repeated_words(words)
    failed = len(words) < 50 or 100 * repeats > 50 * len(words)
    bad = [line_fault(line) is not None for line in lines]
    chars = sum(map(len, words))
    lost = sum(len(w) for line, b in zip(lines, bad) if b for w in WORD.findall(line)) / max(chars, 1)
    return (len(words), chars, len(SYMBOLS.findall(text)), len(solid) - len(set(solid)), repeats, failed,
            not failed and lost <= max_lost, len(solid), sum(bad), lost,
            "\n".join(line for line, b in zip(lines, bad) if not b))


def clean_lines(docs: DataFrame, max_lost: float = 0.5) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): its figures, the verdict ``kept`` and ``clean_text``.

    Null and empty texts fail for having too few words; a null ``doc_id`` stays
    null; equal rows give equal results.  Rows are judged alone, in the task
    that reads them.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    result = docs.sparkSession.createDataFrame([], SCHEMA).schema
    arrow = to_arrow_schema(result)

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                rows = [(i, *judge(t, max_lost)) for i, t in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist())]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), arrow)], schema=arrow)

    return docs.select("doc_id", "text").mapInArrow(judged, result)
