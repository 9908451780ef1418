"""Stored HTML pages as element rows.

One ``mapInPandas`` pass parses each page with the standard library's
``html.parser`` and emits one row per element:

    url, elem_no, tag, cls, parent_no, parent_tag, child_no, type_no,
    ancestors, text, href

``elem_no`` is the document order, ``child_no`` the position among the
parent's child elements and ``type_no`` among the siblings with the same tag
(both from 1).  ``ancestors`` lists the enclosing elements' numbers, so
"first anchor inside X" is a join on (url, ancestor).  ``text`` is the text
content with ``<br>`` as a newline; it is left out for container tags whose
text nobody reads.  Everything else is DataFrame code in the operators.
"""

from __future__ import annotations

import html as _html
import re
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

ELEMENT_SCHEMA = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("elem_no", T.IntegerType()),
    T.StructField("tag", T.StringType()),
    T.StructField("cls", T.ArrayType(T.StringType())),
    T.StructField("parent_no", T.IntegerType()),
    T.StructField("parent_tag", T.StringType()),
    T.StructField("child_no", T.IntegerType()),
    T.StructField("type_no", T.IntegerType()),
    T.StructField("ancestors", T.ArrayType(T.IntegerType())),
    T.StructField("text", T.StringType()),
    T.StructField("href", T.StringType()),
])

#: Elements that never hold content.
VOID_TAGS = frozenset({"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"})

#: Containers whose text content is not emitted (it would repeat the page).
NO_TEXT_TAGS = frozenset({"html", "head", "body", "table", "thead", "tbody", "tfoot", "tr", "ul", "ol", "div"})


_HREF = re.compile(r"""\bhref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_REF = re.compile(r"&(?:#[0-9]+|#[xX][0-9a-fA-F]+|[A-Za-z][A-Za-z0-9]*);")


def _raw_href(start_tag: str | None) -> str | None:
    """The href of a start tag, decoding only character references closed by ';'.

    A bare ``&name`` inside a URL (``...&region=...``) is a parameter
    separator, not an entity, so it stays as written.
    """
    if not start_tag:
        return None
    m = _HREF.search(start_tag)
    if not m:
        return None
    value = next(g for g in m.groups() if g is not None)
    return _REF.sub(lambda r: _html.unescape(r.group(0)), value)


class _ElementCollector(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.parts: list[str] = []
        self.stack: list[dict] = []
        self.rows: list[dict] = []
        self.children: dict[int, dict] = {-1: {"n": 0}}

    def _open(self, tag: str, attrs) -> dict:
        a = dict(attrs)
        parent = self.stack[-1] if self.stack else None
        pkey = parent["elem_no"] if parent else -1
        counts = self.children.setdefault(pkey, {"n": 0})
        counts["n"] += 1
        counts[tag] = counts.get(tag, 0) + 1
        el = {
            "elem_no": len(self.rows), "tag": tag,
            "cls": (a.get("class") or "").split() or None,
            "parent_no": parent["elem_no"] if parent else None,
            "parent_tag": parent["tag"] if parent else None,
            "child_no": counts["n"], "type_no": counts[tag],
            "ancestors": [s["elem_no"] for s in self.stack],
            "text": None, "href": _raw_href(self.get_starttag_text()) if "href" in a else None,
            "_start": len(self.parts),
        }
        self.rows.append(el)
        return el

    def handle_starttag(self, tag, attrs):
        el = self._open(tag, attrs)
        if tag == "br":
            self.parts.append("\n")
        if tag not in VOID_TAGS:
            self.stack.append(el)

    def handle_startendtag(self, tag, attrs):
        self._open(tag, attrs)
        if tag == "br":
            self.parts.append("\n")

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i]["tag"] == tag:
                for el in self.stack[i:]:
                    self._close(el)
                del self.stack[i:]
                return

    def handle_data(self, data):
        self.parts.append(data)

    def _close(self, el: dict) -> None:
        if el["tag"] not in NO_TEXT_TAGS:
            el["text"] = "".join(self.parts[el["_start"]:])

    def finish(self) -> list[dict]:
        self.close()
        for el in self.stack:
            self._close(el)
        self.stack = []
        for el in self.rows:
            el.pop("_start", None)
        return self.rows


def parse_elements(url: str, html: str) -> list[dict]:
    """Element rows of one page (empty for empty text)."""
    if not html:
        return []
    collector = _ElementCollector()
    collector.feed(html)
    rows = collector.finish()
    for r in rows:
        r["url"] = url
    return rows


def _parse_batches(batches):
    cols = [f.name for f in ELEMENT_SCHEMA.fields]
    for batch in batches:
        rows: list[dict] = []
        for url, html in zip(batch["url"], batch["html"]):
            rows.extend(parse_elements(url, html))
        if rows:
            yield pd.DataFrame(rows, columns=cols)


def html_elements(pages: DataFrame) -> DataFrame:
    """Element rows of every (url, html) page; the parse runs in the Python workers, page by page."""
    return pages.select("url", "html").mapInPandas(_parse_batches, ELEMENT_SCHEMA)
