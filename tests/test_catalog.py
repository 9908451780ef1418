"""Catalogue extraction on small hand-written pages (made up for the tests)."""

import datetime as dt

from pyspark.sql import functions as F

from marketframe.operators import catalog as c
from marketframe.sources.tables import SCHEMAS

BASE = "https://catalog.test"
T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def _pages(spark, rows):
    data = [(u, T0 + dt.timedelta(seconds=i), s, h) for i, (u, s, h) in enumerate(rows)]
    return spark.createDataFrame(data, SCHEMAS["catalog_pages"])


PRODUCT = (f'<html><body><ul class="subtabsmenu"><li><a href="{BASE}/products?p=stk&region=north">North</a></li>'
           f'<li> South </li></ul><ul class="subtabsmenu"><li>Other</li></ul></body></html>')
REGION = ("<html><body><table><tbody>"
          f'<tr><td>Zone<br> Northland </td><td><a href="{BASE}/exchange?e=A">A</a></td><td>Stocks</td><td> 9-5 </td></tr>'
          f'<tr><td><a href="{BASE}/exchange?e=B">B</a></td><td>ETFs</td><td>10-4</td></tr>'
          f'<tr><td>Southland</td><td><a href="{BASE}/exchange?e=C">C</a></td><td>Bonds</td><td>8-3</td></tr>'
          f'<tr><td>x<br></td><td><a href="{BASE}/exchange?e=D">D</a></td><td>Bonds</td><td>8-3</td></tr>'
          "</tbody></table></body></html>")


def _exchange_page(rows, order_types=False, pages=None, website=True):
    site = f'<div class="table-responsive"><a href="https://www.site.test">site</a></div>' if website else \
        '<div class="table-responsive">Missing Data From the Website</div>'
    tabs = '<div class="btn-selectors"><a href="#">Stocks</a> <a href=""> </a><a href="/x?t=etf">ETFs</a></div>'
    pre = "<table><tbody><tr><td>details</td></tr></tbody></table>"
    if order_types:
        pre += "<table><tbody><tr><td>Order Types - Click to Expand</td></tr></tbody></table>"
    body = "".join(rows)
    pag = ""
    if pages:
        items = "".join(f'<li><a href="{BASE}/exchange?e=A&page={k}">{k}</a></li>' for k in range(1, pages + 1))
        pag = f'<ul class="pagination"><li>prev</li>{items}<li>next</li></ul>'
    return f"<html><body>{site}{tabs}{pre}<table><tbody>{body}</tbody></table>{pag}</body></html>"


SYM_ROWS = ['<tr><td>AAA</td><td><a href="/c?conid=12">Alpha Co </a></td><td>AAA</td><td>USD</td></tr>',
            '<tr><td>BBB</td><td><a href="/c">Beta</a></td><td>BBB</td><td>EUR</td></tr>',
            '<tr><td>CCC</td><td>Gamma</td><td>CCC</td><td>Missing Data From the Website</td></tr>',
            '<tr><td> </td><td><a href="/c?conid=0">Zero</a></td><td>Z</td><td>USD</td></tr>']


def test_regions_and_products(spark):
    pages = _pages(spark, [(f"{BASE}/products?p=stk", 200, PRODUCT)])
    el = c.page_elements(pages)
    rows = [tuple(r) for r in c.extract_regions(el).orderBy("item_no").collect()]
    assert rows == [(f"{BASE}/products?p=stk", 1, "North", f"{BASE}/products?p=stk&region=north"),
                    (f"{BASE}/products?p=stk", 2, "South", None)]
    assert sorted(tuple(r) for r in c.list_products(c.extract_regions(el)).collect()) == [("stk", "North"), ("stk", "South")]


def test_exchanges_carry_country(spark):
    pages = _pages(spark, [(f"{BASE}/r", 200, REGION)])
    rows = c.extract_exchanges(c.page_elements(pages)).orderBy("row_no").collect()
    assert [(r.row_no, r.country, r.exchange, r.products, r.hours) for r in rows] == [
        (1, "Northland", "A", "Stocks", "9-5"), (2, "Northland", "B", "ETFs", "10-4"),
        (3, "Southland", "C", "Bonds", "8-3"), (4, "Global", "D", "Bonds", "8-3")]


def test_symbols_tabs_pagination_websites(spark):
    url_a, url_b = f"{BASE}/exchange?e=A", f"{BASE}/exchange?e=B"
    pages = _pages(spark, [
        (url_a, 503, ""),
        (url_a, 200, _exchange_page(SYM_ROWS, pages=12)),
        (url_b, 200, _exchange_page(SYM_ROWS[:2], order_types=True, website=False)),
    ])
    el = c.page_elements(pages)
    sym = c.extract_symbols(el, pages).where(F.col("url") == url_a).orderBy("row_no").collect()
    assert [(r.row_no, r.broker_symbol, r.description, r.con_id, r.link) for r in sym] == [
        (1, "AAA", "Alpha Co ", 12, "/c?conid=12"), (2, "BBB", "Beta", None, "/c"),
        (3, "CCC", "Gamma", None, None), (4, " ", "Zero", 0, "/c?conid=0")]
    b_rows = c.extract_symbols(el, pages).where(F.col("url") == url_b).count()
    assert b_rows == 2
    clean = c.clean_listings(c.extract_symbols(el, pages)).where(F.col("url") == url_a).orderBy("row_no").collect()
    assert [(r.row_no, r.currency, r.con_id) for r in clean] == [(1, "USD", 12), (2, "EUR", None), (3, None, None)]
    tabs = c.extract_tabs(el).where(F.col("url") == url_a).orderBy("tab_no").collect()
    assert [(r.tab_no, r.tab, r.tab_link) for r in tabs] == [(1, "Stocks", url_a), (2, "ETFs", "/x?t=etf")]
    pag = {r.url: (r.first_page_link, r.n_pages) for r in c.extract_pagination(el).collect()}
    assert pag == {url_a: (f"{BASE}/exchange?e=A&page=1", 12), url_b: (url_b, 1)}
    urls = c.expand_page_urls(c.extract_pagination(el), pages).collect()
    a_urls = sorted((r.page_no, r.page_url) for r in urls if r.source_url == url_a)
    assert len(a_urls) == 12 and a_urls[11] == (12, f"{BASE}/exchange?e=A&page=12")
    assert [(r.page_no, r.page_url, r.stored) for r in urls if r.source_url == url_b] == [(1, url_b, True)]
    sites = {r.url: r.website for r in c.extract_websites(el).collect()}
    assert sites == {url_a: "https://www.site.test", url_b: None}
    pend = sorted(tuple(r) for r in c.pending_pages(c.extract_tabs(el), pages).collect())
    assert pend == [("/x?t=etf", url_a)]


def test_catalog_walk(spark):
    ex_a = f"{BASE}/exchange?e=A"
    pages = _pages(spark, [
        (f"{BASE}/products?p=stk", 200, PRODUCT),
        (f"{BASE}/products?p=stk&region=north", 200, REGION),
        (ex_a, 200, _exchange_page(SYM_ROWS[:2], pages=2)),
        (f"{ex_a}&page=1", 200, _exchange_page(SYM_ROWS[:2], pages=2)),
        (f"{ex_a}&page=2", 200, _exchange_page(SYM_ROWS[2:], pages=2)),
        (f"{BASE}/exchange?e=B", 200, "<html><body><div class='btn-selectors'></div></body></html>"),
    ])
    out = c.build_catalog(c.page_elements(pages), pages)
    rows = out["catalog"].orderBy("exchange", "page_no", "row_no").collect()
    assert [(r.product, r.region, r.country, r.exchange, r.page_no, r.row_no, r.broker_symbol) for r in rows] == [
        ("stk", "North", "Northland", "A", 1, 1, "AAA"), ("stk", "North", "Northland", "A", 1, 2, "BBB"),
        ("stk", "North", "Northland", "A", 2, 1, "CCC"), ("stk", "North", "Northland", "A", 2, 2, " ")]
    empty = [(r.exchange, r.page_no) for r in out["pages_without_listing"].collect()]
    assert empty == [("B", 1)]


def test_every_tab_brings_its_own_pages(spark):
    ex, etf, bonds = f"{BASE}/exchange?e=A", f"{BASE}/tab?t=etf", f"{BASE}/tab?t=bonds"
    symbols = lambda *names: "<table><tbody></tbody></table><table><tbody>" + "".join(f"<tr><td>{n}</td><td>x</td><td>{n}</td><td>USD</td></tr>" for n in names) + "</tbody></table>"
    count = f'<ul class="pagination"><li>prev</li><li><a href="{etf}&page=1">1</a></li><li>2</li><li>next</li></ul>'
    selector = (f'<div class="btn-selectors"><a href="#">Stocks</a><a href="{etf}">ETFs</a><a href="{bonds}">ETFs</a>'
                f'<a href="{BASE}/never">Funds</a></div>')
    pages = _pages(spark, [(f"{BASE}/products?p=stk", 200, PRODUCT), (f"{BASE}/products?p=stk&region=north", 200, REGION),
                           (ex, 200, selector + symbols("S1")), (etf, 200, symbols("E1") + count), (f"{etf}&page=1", 200, symbols("E1")),
                           (f"{etf}&page=2", 200, symbols("E2", "E3")), (bonds, 200, symbols("B1"))])
    rows = c.build_catalog(c.page_elements(pages), pages)["catalog"].where("exchange = 'A'").select("tab", "page_no", "row_no", "broker_symbol")
    assert sorted(tuple(r) for r in rows.collect()) == [("ETFs", 1, 1, "E1"), ("ETFs", 2, 1, "E2"), ("ETFs", 2, 2, "E3"), ("Stocks", 1, 1, "S1")]


def test_store_levels_and_read_back(spark, tmp_path):
    from marketframe.plans.catalog import list_exchanges, list_symbols, store_catalog

    ex_a = f"{BASE}/exchange?e=A"
    pages = _pages(spark, [
        (f"{BASE}/products?p=stk", 200, PRODUCT),
        (f"{BASE}/products?p=stk&region=north", 200, REGION),
        (ex_a, 200, _exchange_page(SYM_ROWS[:2])),
    ])
    path = str(tmp_path / "catalog")
    out = store_catalog(spark, pages, path)
    assert out["catalog"].count() == 2
    ex = sorted((r.exchange, r.country, r.website) for r in list_exchanges(spark, path, "stk", "North").collect())
    assert ex[0] == ("A", "Northland", "https://www.site.test") and len(ex) == 4
    assert list_symbols(spark, path, "stk", "North", "A").count() == 2
    assert spark.read.parquet(f"{path}/tabs").where("exchange = 'A'").count() == 2


def test_list_exchanges_reads_back_one_pair(spark, data_dir):
    """The stored exchanges of the first (product, region) pair equal the exchanges the walk builds for it."""
    import os

    from marketframe.plans.catalog import list_exchanges_job
    from marketframe.sources.tables import Tables

    root = os.path.join(data_dir, "sf0.01")
    pages = Tables(spark, root).catalog_pages
    built = c.build_catalog(c.page_elements(pages), pages)
    first = built["catalog"].agg(F.min(F.struct("product", "region"))).first()[0]
    want = built["exchanges"].where((F.col("product") == first["product"]) & (F.col("region") == first["region"]))
    cols = ["country", "exchange", "exchange_link", "products", "hours", "website"]
    got = list_exchanges_job(spark, root)
    assert got.count() > 0
    assert sorted(map(tuple, got.select(*cols).collect()), key=str) == sorted(map(tuple, want.select(*cols).collect()), key=str)
