"""Main text of web pages by template deduction over the pages of a host.

A token is an element at its place in the page, or a text at its place.  Tokens
of a host with the same occurrence vector (the number of times that each page
has them) form an equivalence class.  Classes found once on each page make the
template; what lies inside its elements and isn't template text itself fills
slots.  The main text is what fills the innermost template container that holds
most of the host's text, and whatever else on the page is more than a label: an
article may have its title, lead or second half in containers of their own.

Vectors are compared by two random sums over their pages, so Spark adds them up
like counts and no task sees all pages of a host.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.llm.groups import stored

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data dfn em font i img ins del kbd label mark q s samp small span
    strike strong sub sup time tt u var wbr""".split())
#: Elements that end at the next one of these, when their own end tag is missing.
CLOSED_BY = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"),
             "option": ("option",)}
CONTAINERS = frozenset("html body main article section div td".split())
#: Elements and words in class or id that mark what is not the article.
CHROME_TAGS = frozenset("""head title script style noscript template nav footer aside form button select textarea iframe svg dialog
    menu object""".split())
CHROME_WORDS = frozenset("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies
    footer header login menu modal nav navbar navigation newsletter notice notices pagination popup promo related respond search
    share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split())


class Blocks(HTMLParser):
    """Splits a page into blocks: the path of the enclosing element, whether it lies in page furniture, and the text."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.stack: list[tuple[str, str, bool]] = [("", "", False)]
        self.held: list[str] = []
        self.blocks: list[tuple[str, bool, str]] = []
        self.elements: Counter[str] = Counter()

    def flush(self) -> None:
        if text := " ".join("".join(self.held).split()):
            _, path, chrome = next(e for e in reversed(self.stack) if e[0] not in INLINE)
            self.blocks.append((path, chrome, text))
        self.held = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.held.append(" ")
        if tag in INLINE or tag in VOID:
            if tag not in VOID:
                self.stack.append((tag, *self.stack[-1][1:]))
            return
        self.flush()
        self.close_before(("p",) if tag not in ("html", "body", "head") else ())
        self.close_before(CLOSED_BY.get(tag, ()))
        marks = [w for name, value in attrs if name in ("class", "id") for w in (value or "").lower().split()]
        _, above, chrome = self.stack[-1]
        words = {part for mark in marks for part in re.split(r"[-_\d]+", mark)}
        site_header = tag == "header" and not re.search(r"/(?:article|main)\b", above)
        path = f"{above}/{tag}" + "".join(f".{m}" for m in sorted(marks)[:2] if not re.search(r"\d", m))
        self.stack.append((tag, path, chrome or tag in CHROME_TAGS or site_header or tag != "body" and bool(words & CHROME_WORDS)))
        self.elements[path] += 1

    def close_before(self, tags: tuple[str, ...]) -> None:
        """End the innermost open element of ``tags``, but none outside the enclosing container, list or table."""
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i][0] in tags:
                del self.stack[i:]
                return
            if self.stack[i][0] in CONTAINERS - {"td"} or self.stack[i][0] in ("ul", "ol", "dl", "table"):
                return

    def handle_endtag(self, tag: str) -> None:
        if tag in VOID:
            return
        if tag not in INLINE:
            self.flush()
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i][0] == tag:
                del self.stack[i:]
                return

    def handle_data(self, data: str) -> None:
        self.held.append(data)


def parse(html: str | None) -> Blocks:
    """The blocks of a page; null is an empty page."""
    page = Blocks()
    page.feed(html or "")
    page.close()
    page.flush()
    return page


def text_token(path: str, text: str) -> str:
    return f"{path}#{xxhash.xxh3_64_hexdigest(text)}"


def content_token(page: Blocks) -> str:
    """Equal for pages that show the same text, whatever their address and furniture."""
    return "=" + xxhash.xxh3_64_hexdigest("\n".join(text for _, chrome, text in page.blocks if not chrome))


def host(url):
    """The host of a URL in lower case; pages without one are taken together."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^\s*(?:[A-Za-z][\w+.-]*:)?//([^/?#]*)", 1), F.lit("")))


TOKENS = "host string, token string, pages long, n long, chars long, one long, two long"


def page_tokens(pages: DataFrame) -> DataFrame:
    """Occurrence vectors of each host's tokens: pages, occurrences, characters inside, and the two sums."""
    names = [f.split()[0] for f in TOKENS.split(", ")]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[tuple[str, str], list[int]] = {}
            for where, url, html in zip(*(batch.column(c).to_pylist() for c in ("host", "url", "html"))):
                page = parse(html)
                seen, chars = Counter({"": 1} | page.elements), Counter()
                for path, chrome, text in page.blocks:
                    if not chrome:
                        seen[text_token(path, text)] += 1
                        parts = path.split("/")
                        for depth in range(1, len(parts) + 1):
                            chars["/".join(parts[:depth])] += len(text)
                seen[content_token(page)] = 1
                key = xxhash.xxh3_64_intdigest(f"{url}\n{html}")
                for token, n in seen.items():
                    sums = found.setdefault((where, token), [0] * 5)
                    for i, value in enumerate((1, n, chars[token], n * (key >> 33), n * (key & 0x7FFFFFFF))):
                        sums[i] += value
            if found:
                hosts, tokens = zip(*found)
                yield pa.RecordBatch.from_arrays([pa.array(hosts), pa.array(tokens), *map(pa.array, zip(*found.values()))], names)

    return (pages.select(host("url").alias("host"), "url", "html").mapInArrow(count, TOKENS)
            .groupBy("host", "token").agg(*[F.sum(c).alias(c) for c in names[2:]]))


def templates(tokens: DataFrame, min_pages: int = 5, min_share: float = 0.5) -> DataFrame:
    """One row per host: ``main``, the path of the main container, and ``fixed``, its texts that all pages share.

    A template element occurs once on each page that has it, and on
    ``min_share`` of the host's pages.  Text is fixed if it is in the class of
    the page itself, on ``min_pages`` pages of different content or more: copies
    of one article share all their text, but that is no template.
    """
    content = F.col("token").startswith("=")
    page = lambda column, name: F.max(F.when(~content, F.col(column))).alias(name)
    whole = tokens.filter((F.col("token") == "") | content).groupBy("host").agg(
        page("pages", "all"), page("chars", "all_chars"), page("one", "all_one"), page("two", "all_two"), F.count_if(content).alias("contents"))
    joined = tokens.filter((F.col("token") != "") & ~content).join(whole, "host")
    is_text = F.col("token").contains("#")
    last = F.regexp_extract("token", r"/([\w:-]+)[^/]*$", 1)
    container = (~is_text & last.isin(*CONTAINERS) & (F.col("n") == F.col("pages")) & (F.col("pages") >= min_share * F.col("all"))
                 & (F.col("chars") > 0.5 * F.col("all_chars")))
    fixed = is_text & (F.col("one") == F.col("all_one")) & (F.col("two") == F.col("all_two")) & (F.col("contents") >= min_pages)
    return joined.filter(container | fixed).groupBy("host").agg(
        F.max_by(F.when(container, F.col("token")), F.when(container, F.struct(F.length("token"), "token"))).alias("main"),
        F.collect_set(F.when(fixed, F.col("token"))).alias("fixed"))


def is_label(path: str, text: str) -> bool:
    """A few words that stand bare in a container, neither a sentence nor in an element for a heading, paragraph, item or cell."""
    tag = path.rsplit("/", 1)[-1].split(".")[0]
    return tag in CONTAINERS - {"td"} and len(text) < 60 and not re.search(r"[.!?…。！？][\"'”’»)]*$", text)


def main_text(html: str | None, main: str | None, fixed: frozenset[str]) -> str:
    """The blocks that fill the template's main container and those outside that are no labels.

    If the main container lies in an ``article``, all of that counts as inside.
    Without such a container the page gives all but its furniture.
    """
    page = parse(html)
    blocks = [(path, text) for path, chrome, text in page.blocks if not chrome and text_token(path, text) not in fixed]
    if main and main in page.elements:
        article = re.match(r".*?/article(?![\w:-])[^/]*", main)
        inside = article[0] if article else main
        blocks = [(path, text) for path, text in blocks if f"{path}/".startswith(f"{inside}/") or not is_label(path, text)]
    return "\n\n".join(text for _, text in blocks)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` for every row of ``pages`` (``page_id``, ``url``, ``html``).

    Null and empty html give an empty text.  Hosts of few pages have a template
    too, but no fixed texts.  Equal rows give equal results.
    """
    # Written first, so its size is known and Spark broadcasts it only below the broadcast threshold.
    known = stored(templates(stored(page_tokens(pages), "page-tokens")), "templates")
    joined = pages.select("page_id", "url", "html", host("url").alias("host")).join(known, "host", "left")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = [main_text(html, main, frozenset(fixed or ())) for html, main, fixed in
                         zip(*(part.column(c).to_pylist() for c in ("html", "main", "fixed")))]
                yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string()),
                                                  pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    return joined.mapInArrow(extract, "page_id long, url string, text string, n_chars long")
