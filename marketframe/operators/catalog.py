"""The instrument catalogue, read from stored pages of a broker's listing site.

Product pages list regions, region pages list exchanges by country, and
exchange pages carry a website link, product tabs, pagination and the symbol
table.  Pages are parsed once into element rows (``functions.html``); every
extractor below is DataFrame code over those rows, and following a link is a
join on URL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from marketframe.functions.exprs import MISSING_MARKER, set_url_param, strip, url_param
from marketframe.functions.html import html_elements
from marketframe.operators.common import first_by, latest_by

#: Text on exchange pages whose symbol table comes after an order-types table.
ORDER_TYPES_MARKER = "Order Types - Click to Expand"


def latest_pages(pages: DataFrame) -> DataFrame:
    """The latest successful (HTTP 200) fetch of every url."""
    ok = pages.where(F.col("http_status") == 200).select("url", "fetched_at", "html")
    return latest_by(ok, ["url"], ["fetched_at"])


def page_elements(pages: DataFrame) -> DataFrame:
    """Element rows of the latest successful fetch of every url."""
    return html_elements(latest_pages(pages))


def _has_class(name: str) -> Column:
    return F.coalesce(F.array_contains(F.col("cls"), name), F.lit(False))


def _first_with_class(elements: DataFrame, tag: str, cls: str, alias: str) -> DataFrame:
    """Per page, the number of the first ``tag`` element with class ``cls``."""
    return (elements.where((F.col("tag") == tag) & _has_class(cls))
            .groupBy("url").agg(F.min("elem_no").alias(alias)))


def first_anchor(elements: DataFrame) -> DataFrame:
    """Per (url, enclosing element): the first anchor inside it, with its text and href."""
    a = elements.where(F.col("tag") == "a").select(
        F.col("url").alias("a_url"), F.explode("ancestors").alias("container"), "elem_no", "text", "href")
    return a.groupBy("a_url", "container").agg(
        F.min_by(F.struct(F.col("text").alias("a_text"), F.col("href").alias("a_href")), "elem_no").alias("a"))


def with_first_anchor(df: DataFrame, anchors: DataFrame, container: str = "elem_no") -> DataFrame:
    """``df`` with column ``a`` (a_text, a_href): the first anchor inside its element ``container``."""
    cond = (F.col("url") == F.col("a_url")) & (F.col(container) == F.col("container"))
    return df.join(anchors, cond, "left").drop("a_url", "container")


def extract_regions(elements: DataFrame) -> DataFrame:
    """One row per li of each page's first ``ul.subtabsmenu``: item number, region text, first link."""
    menu = _first_with_class(elements, "ul", "subtabsmenu", "menu_no")
    li = (elements.where(F.col("tag") == "li").join(menu, "url")
          .where(F.col("parent_no") == F.col("menu_no")))
    anchors = first_anchor(elements)
    j = with_first_anchor(li, anchors)
    return j.select("url", F.col("type_no").alias("item_no"), strip(F.col("text")).alias("region"),
                    F.col("a.a_href").alias("link"))


def extract_exchanges(elements: DataFrame) -> DataFrame:
    """Exchange rows of region pages, the country carried down rows that omit it.

    Region pages are the pages without a product-tab selector (those are
    exchange pages, whose symbol tables also have four cells per row).  A
    ``tbody tr`` with four cells starts a country (the last line of cell 1,
    an empty value meaning Global); one with three cells continues the
    country of the nearest earlier four-cell row on the page.
    """
    rows = (elements.where((F.col("tag") == "tr") & (F.col("parent_tag") == "tbody"))
            .join(exchange_pages(elements), "url", "left_anti")
            .select("url", F.col("elem_no").alias("tr_no")))
    tds = elements.where((F.col("tag") == "td") & (F.col("parent_tag") == "tr"))
    anchors = first_anchor(elements)
    cells = with_first_anchor(tds, anchors)
    grouped = cells.groupBy("url", F.col("parent_no").alias("tr_no")).agg(
        F.sort_array(F.collect_list(F.struct("type_no", "text", F.col("a.a_text").alias("a_text"),
                                             F.col("a.a_href").alias("a_href")))).alias("cells"))
    grouped = grouped.join(rows, ["url", "tr_no"]).withColumn("n", F.size("cells")).where(F.col("n").isin(3, 4))
    w = Window.partitionBy("url").orderBy("tr_no")
    four = F.col("n") == 4
    last_line = strip(F.element_at(F.split(F.col("cells")[0]["text"], "\n"), -1))
    start_country = F.when(four, F.when(last_line == "", F.lit("Global")).otherwise(last_line))
    ex = F.when(four, F.col("cells")[1]).otherwise(F.col("cells")[0])
    prod = F.when(four, F.col("cells")[2]).otherwise(F.col("cells")[1])
    hours = F.when(four, F.col("cells")[3]).otherwise(F.col("cells")[2])
    out = grouped.select(
        "url", F.row_number().over(w).cast("int").alias("row_no"), start_country.alias("__start"),
        ex["a_text"].alias("exchange"), ex["a_href"].alias("exchange_link"),
        strip(prod["text"]).alias("products"), strip(hours["text"]).alias("hours"))
    carry = Window.partitionBy("url").orderBy("row_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return out.select("url", "row_no", F.last("__start", ignorenulls=True).over(carry).alias("country"),
                      "exchange", "exchange_link", "products", "hours")


def exchange_pages(elements: DataFrame) -> DataFrame:
    """Pages that hold a ``div.btn-selectors`` (exchange pages), with that div's number."""
    return _first_with_class(elements, "div", "btn-selectors", "sel_no")


def _missing(col: Column) -> Column:
    return F.when(strip(col) == MISSING_MARKER, F.lit(None)).otherwise(col)


def extract_websites(elements: DataFrame) -> DataFrame:
    """Each exchange page's website: first link in its first ``div.table-responsive``."""
    pages = exchange_pages(elements)
    box = _first_with_class(elements, "div", "table-responsive", "box_no")
    anchors = first_anchor(elements)
    j = with_first_anchor(pages.join(box, "url", "left"), anchors, "box_no")
    return j.select("url", _missing(F.col("a.a_href")).alias("website"))


def extract_tabs(elements: DataFrame) -> DataFrame:
    """Product tabs of each exchange page; ``#`` links to the page itself.

    A page whose selector has no non-blank anchor gives one placeholder row.
    """
    pages = exchange_pages(elements)
    a = (elements.where((F.col("tag") == "a") & (strip(F.coalesce(F.col("text"), F.lit(""))) != ""))
         .join(pages, "url").where(F.col("parent_no") == F.col("sel_no")))
    w = Window.partitionBy("url").orderBy("elem_no")
    tabs = a.select("url", F.row_number().over(w).cast("int").alias("tab_no"), strip(F.col("text")).alias("tab"),
                    F.when(F.col("href") == "#", F.col("url")).otherwise(F.col("href")).alias("tab_link"))
    empty = pages.join(tabs.select("url").distinct(), "url", "left_anti").select(
        "url", F.lit(1).alias("tab_no"), F.lit(None).cast("string").alias("tab"), F.col("url").alias("tab_link"))
    return tabs.unionByName(empty)


def extract_pagination(elements: DataFrame) -> DataFrame:
    """First page link and page count of each exchange page (its own url and 1 without a list)."""
    return pagination_of(exchange_pages(elements).select("url"), elements)


def pagination_of(pages: DataFrame, elements: DataFrame) -> DataFrame:
    """First page link and page count of the given pages (``url``)."""
    ul = _first_with_class(elements, "ul", "pagination", "ul_no")
    li = elements.where(F.col("tag") == "li").join(ul, "url").where(F.col("parent_no") == F.col("ul_no"))
    anchors = first_anchor(elements)
    li = with_first_anchor(li, anchors)
    items = li.groupBy("url").agg(
        F.sort_array(F.collect_list(F.struct("type_no", "text", F.col("a.a_href").alias("href")))).alias("items"))
    j = pages.join(ul, "url", "left").join(items, "url", "left")
    has = F.col("ul_no").isNotNull()
    second = F.try_element_at(F.col("items"), F.lit(2))
    before_last = F.when(F.size("items") >= 2, F.element_at(F.col("items"), -2))
    return j.select(
        "url",
        F.when(has, second["href"]).otherwise(F.col("url")).alias("first_page_link"),
        F.when(has, strip(before_last["text"]).try_cast("int")).otherwise(F.lit(1)).alias("n_pages"))


def extract_symbols(elements: DataFrame, pages: DataFrame) -> DataFrame:
    """Symbol rows of listing pages: every four cells of the listing tbody make one row.

    The listing is the third tbody when the page says "Order Types - Click
    to Expand", else the second.  Cell text is kept as it is.
    """
    flags = latest_pages(pages).select("url", F.col("html").contains(ORDER_TYPES_MARKER).alias("__ot"))
    tb = elements.where(F.col("tag") == "tbody").select(
        "url", "elem_no", F.row_number().over(Window.partitionBy("url").orderBy("elem_no")).alias("__k"))
    chosen = (tb.join(flags, "url").where(F.col("__k") == F.when(F.col("__ot"), 3).otherwise(2))
              .select("url", F.col("elem_no").alias("tbody_no")))
    tds = (elements.where(F.col("tag") == "td").select("url", "elem_no", "text", F.explode("ancestors").alias("anc"))
           .join(chosen, "url").where(F.col("anc") == F.col("tbody_no")))
    tds = tds.withColumn("__i", F.row_number().over(Window.partitionBy("url").orderBy("elem_no")) - 1)
    anchors = first_anchor(elements)
    tds = with_first_anchor(tds, anchors)
    field = F.col("__i") % 4

    def cell(k: int) -> Column:
        return F.max(F.when(field == k, F.col("text"))).alias(f"__c{k}")

    rows = tds.groupBy("url", F.floor(F.col("__i") / 4).alias("__g")).agg(
        cell(0), cell(1), cell(2), cell(3), F.max(F.when(field == 1, F.col("a.a_href"))).alias("link"))
    con_id = F.regexp_replace(url_param(F.col("link"), "conid"), " ", "").try_cast("bigint")
    return rows.select(
        "url", (F.col("__g") + 1).cast("int").alias("row_no"), F.col("__c0").alias("broker_symbol"),
        F.col("__c1").alias("description"), "link", con_id.alias("con_id"), F.col("__c2").alias("symbol"),
        F.col("__c3").alias("currency"))


def clean_listings(symbols: DataFrame) -> DataFrame:
    """Missing-data markers and con_id 0 become NULL; rows without a symbol are dropped."""
    text_cols = ["broker_symbol", "description", "symbol", "currency"]
    out = symbols.select("url", "row_no", *[_missing(F.col(c)).alias(c) for c in text_cols],
                         F.when(F.col("con_id") != 0, F.col("con_id")).alias("con_id"))
    out = out.where(F.col("broker_symbol").isNotNull() & (strip(F.col("broker_symbol")) != ""))
    return out.select("url", "row_no", "broker_symbol", "description", "con_id", "symbol", "currency")


def list_products(regions: DataFrame) -> DataFrame:
    """Distinct (product code, region) pairs of the product pages."""
    return regions.select(url_param(F.col("url"), "p").alias("product"), "region").distinct()


def page_urls(pagination: DataFrame) -> DataFrame:
    """Every page URL of every paginated listing: page k is the first link with ``page=k``."""
    n = F.coalesce(F.col("n_pages"), F.lit(1))
    pages = pagination.select(
        F.col("url").alias("source_url"), "first_page_link",
        F.when(n > 1, F.sequence(F.lit(1), n)).otherwise(F.array(F.lit(1))).alias("__ks"), (n > 1).alias("__multi"))
    pages = pages.select("source_url", "first_page_link", "__multi", F.explode("__ks").alias("page_no"))
    return pages.select(
        "source_url", F.col("page_no").cast("int"),
        F.when(F.col("__multi"), set_url_param(F.col("first_page_link"), "page", F.col("page_no")))
        .otherwise(F.col("first_page_link")).alias("page_url"))


def expand_page_urls(pagination: DataFrame, pages: DataFrame) -> DataFrame:
    """All page URLs a full crawl needs and whether each is stored with a successful fetch."""
    urls = page_urls(pagination).dropDuplicates(["source_url", "page_no"])
    stored = pages.where(F.col("http_status") == 200).select(F.col("url").alias("page_url")).distinct()
    return (urls.join(stored.withColumn("stored", F.lit(True)), "page_url", "left")
            .select("source_url", "page_no", "page_url", F.coalesce("stored", F.lit(False)).alias("stored")))


def pending_pages(tabs: DataFrame, pages: DataFrame) -> DataFrame:
    """Tab links not yet fetched successfully (exact comparison), with the page that lists them."""
    done = pages.where(F.col("http_status") == 200).select(F.col("url").alias("tab_link")).distinct()
    todo = tabs.where(F.col("tab_link").isNotNull()).join(done, "tab_link", "left_anti")
    return todo.groupBy("tab_link").agg(F.min("url").alias("source_url"))


def union_listings(*parts: DataFrame) -> DataFrame:
    """Concatenate listing results of several pages or products; duplicates stay."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


CATALOG_COLUMNS = ["product", "region", "country", "exchange", "tab", "page_no", "row_no", "broker_symbol", "description",
                   "link", "con_id", "symbol", "currency"]


def build_catalog(elements: DataFrame, pages: DataFrame) -> dict[str, DataFrame]:
    """Walk product -> region -> exchange -> tab -> listing pages into one wide catalogue.

    Each link is followed by an equi-join on URL, so a link that was never
    fetched simply gives no rows.  Of an exchange's tabs with equal names the
    first counts.  Returns the catalogue and the listing pages that were
    fetched but hold no listing table.
    """
    regions = extract_regions(elements).select(
        url_param(F.col("url"), "p").alias("product"), "region", F.col("link").alias("region_url"))
    exchanges = regions.join(extract_exchanges(elements).select(
        F.col("url").alias("region_url"), "country", "exchange", F.col("exchange_link").alias("exchange_url"), "products", "hours"), "region_url")
    named = first_by(extract_tabs(elements), ["url", "tab"], ["tab_no"]).select(F.col("url").alias("exchange_url"), "tab", "tab_link")
    fetched = latest_pages(pages).select("url")
    pagination = pagination_of(fetched, elements)
    listing_pages = page_urls(pagination).withColumnRenamed("source_url", "tab_link")
    symbols = extract_symbols(elements, pages).withColumnRenamed("url", "page_url")
    walk = exchanges.join(named, "exchange_url").join(listing_pages, "tab_link")
    catalog = walk.join(symbols, "page_url").select(*CATALOG_COLUMNS)
    empty = (walk.join(fetched.withColumnRenamed("url", "page_url"), "page_url")
             .join(symbols.select("page_url").distinct(), "page_url", "left_anti")
             .select("product", "region", "country", "exchange", "tab", "page_no", "page_url"))
    products = regions.select("product", "region", F.col("region_url").alias("link"))
    sites = extract_websites(elements).withColumnRenamed("url", "exchange_url")
    exchange_level = (exchanges.join(sites, "exchange_url", "left")
                      .select("product", "region", "country", "exchange", F.col("exchange_url").alias("exchange_link"),
                              "products", "hours", "website").dropDuplicates())
    tabs = (exchanges.join(named, "exchange_url").join(pagination.withColumnRenamed("url", "tab_link"), "tab_link", "left")
            .select("product", "region", "country", "exchange", "tab", "tab_link", "first_page_link", "n_pages"))
    return {"catalog": catalog, "pages_without_listing": empty, "products": products, "exchanges": exchange_level, "tabs": tabs}


def reconcile_listings(catalog: DataFrame, instruments: DataFrame) -> DataFrame:
    """Compare the catalogue with the instrument master, one row per con_id of either.

    ``state``: 'new' (only listed), 'unlisted' (only in the master), 'matched'
    (a listing and a master row agree in symbol and currency) or 'conflict'.
    Symbols are compared trimmed and without regard to case; a NULL agrees
    with nothing.
    """
    place = F.struct("product", "region", "exchange")
    symbol = lambda column: F.upper(strip(F.col(column))).alias("symbol")
    listed = catalog.where(F.col("con_id") != 0).select("con_id", symbol("broker_symbol"), "currency", place.alias("place"), F.lit(True).alias("listed"))
    known = instruments.where("con_id IS NOT NULL").select("con_id", symbol("symbol"), "currency", F.lit(False).alias("listed"))
    rows = listed.unionByName(known, allowMissingColumns=True).distinct()
    # Agreement is a symbol and currency of one con_id that occur on both sides.
    pairs = rows.groupBy("con_id", "symbol", "currency").agg(
        F.collect_set("place").alias("places"), F.bool_or("listed").alias("listed"), F.bool_or(~F.col("listed")).alias("known"))
    both = F.col("listed") & F.col("known") & F.col("symbol").isNotNull() & F.col("currency").isNotNull()
    names = lambda side: F.sort_array(F.collect_set(F.when(F.col(side), F.col("symbol"))))
    found = pairs.groupBy("con_id").agg(
        F.bool_or("listed").alias("listed"), F.bool_or("known").alias("known"), F.bool_or(both).alias("agree"),
        F.size(F.array_distinct(F.flatten(F.collect_list("places")))).cast("long").alias("n_listings"),
        names("listed").alias("listed_symbols"), names("known").alias("master_symbols"))
    state = F.when(~F.col("known"), "new").when(~F.col("listed"), "unlisted").when(F.col("agree"), "matched").otherwise("conflict")
    return found.select("con_id", state.alias("state"), "n_listings", "listed_symbols", "master_symbols")
