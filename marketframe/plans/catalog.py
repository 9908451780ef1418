"""Jobs of the catalogue: extract regions, exchanges, tabs, pagination and
symbols from stored listing pages, walk them into one wide catalogue, store
it by product and region, and read it back by exchange."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.operators import catalog as ops
from marketframe.session import scratch_path
from marketframe.sources.store import path_exists, read_partitioned
from marketframe.sources.tables import Tables


def _elements(spark: SparkSession, root: str):
    """Element rows, parsed once for all that read them, and the pages."""
    pages = Tables(spark, root).catalog_pages
    return ops.page_elements(pages).checkpoint(eager=True), pages


def extract_regions_job(spark: SparkSession, root: str) -> DataFrame:
    """Regions offered by every stored product page."""
    return ops.extract_regions(_elements(spark, root)[0])


def extract_exchanges_job(spark: SparkSession, root: str) -> DataFrame:
    """Exchanges and their countries from every stored region page."""
    return ops.extract_exchanges(_elements(spark, root)[0])


def extract_websites_job(spark: SparkSession, root: str) -> DataFrame:
    """Official website link of every stored exchange page."""
    return ops.extract_websites(_elements(spark, root)[0])


def extract_tabs_job(spark: SparkSession, root: str) -> DataFrame:
    """Product tabs of every stored exchange page."""
    return ops.extract_tabs(_elements(spark, root)[0])


def extract_pagination_job(spark: SparkSession, root: str) -> DataFrame:
    """First page link and page count of every stored exchange page."""
    return ops.extract_pagination(_elements(spark, root)[0])


def extract_symbols_job(spark: SparkSession, root: str) -> DataFrame:
    """Symbol rows of every stored listing page."""
    el, pages = _elements(spark, root)
    return ops.extract_symbols(el, pages)


def clean_listings_job(spark: SparkSession, root: str) -> DataFrame:
    """Extracted symbol rows with missing-data markers as NULL and symbol-less rows dropped."""
    el, pages = _elements(spark, root)
    return ops.clean_listings(ops.extract_symbols(el, pages))


def list_products_job(spark: SparkSession, root: str) -> DataFrame:
    """Product and region pairs of the stored catalogue site."""
    return ops.list_products(ops.extract_regions(_elements(spark, root)[0]))


def expand_page_urls_job(spark: SparkSession, root: str) -> DataFrame:
    """Every listing page URL a full crawl needs, and whether it is stored."""
    el, pages = _elements(spark, root)
    return ops.expand_page_urls(ops.extract_pagination(el), pages)


def pending_pages_job(spark: SparkSession, root: str) -> DataFrame:
    """Exchange tabs whose page has not been fetched successfully yet."""
    el, pages = _elements(spark, root)
    return ops.pending_pages(ops.extract_tabs(el), pages)


#: Catalogue levels, the partition keys each is stored under, and their sort order.
LEVELS = {
    "products": (["product", "region"], ["product", "region"]),
    "exchanges": (["product", "region"], ["country", "exchange"]),
    "tabs": (["product", "region", "country", "exchange"], ["tab"]),
    "listings": (["product", "region"], ["exchange", "tab", "page_no", "row_no"]),
}


def write_catalog(df: DataFrame, level: str, path: str) -> None:
    """Store one catalogue level below ``path/level`` partitioned by its keys.

    Dynamic partition overwrite replaces only the key folders present in
    ``df``; an empty level writes nothing.
    """
    keys, order = LEVELS[level]
    if df.isEmpty():
        return
    (df.hint("rebalance", *keys).sortWithinPartitions(*keys, *order).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*keys).parquet(f"{path}/{level}"))


def store_catalog(spark: SparkSession, pages: DataFrame, path: str) -> dict[str, DataFrame]:
    """Build the catalogue from stored pages and write its four levels by their keys.

    Pages are parsed once; the element rows are checkpointed because all
    extractors read them.  Dynamic partition overwrite replaces only the key
    folders this run rebuilt.  Listing pages that were fetched but hold no
    listing table go to a report next to the catalogue.
    """
    elements = ops.page_elements(pages).checkpoint(eager=True)
    built = ops.build_catalog(elements, pages)
    for level in ("products", "exchanges", "tabs"):
        write_catalog(built[level], level, path)
    write_catalog(built["catalog"], "listings", path)
    built["pages_without_listing"].write.mode("overwrite").parquet(f"{path}/pages_without_listing")
    if path_exists(spark, f"{path}/listings"):
        catalog = read_partitioned(spark, f"{path}/listings", built["catalog"].schema)
    else:
        catalog = spark.createDataFrame([], built["catalog"].schema)
    return {"catalog": catalog.select(*ops.CATALOG_COLUMNS),
            "pages_without_listing": spark.read.parquet(f"{path}/pages_without_listing")}


def catalog_build_job(spark: SparkSession, root: str) -> DataFrame:
    """The whole catalogue, stored into a fresh folder and read back."""
    return store_catalog(spark, Tables(spark, root).catalog_pages, scratch_path(spark, "catalog"))["catalog"]


def list_exchanges(spark: SparkSession, catalog_path: str, product: str, region: str) -> DataFrame:
    """The exchanges of one (product, region) pair from a stored catalogue, partition-pruned."""
    ex = spark.read.parquet(f"{catalog_path}/exchanges")
    return (ex.where((F.col("product") == product) & (F.col("region") == region))
            .select("country", "exchange", "exchange_link", "products", "hours", "website"))


def list_symbols(spark: SparkSession, catalog_path: str, product: str, region: str, exchange: str) -> DataFrame:
    """One exchange's symbols from a stored catalogue: partition-pruned on (product, region)."""
    listings = spark.read.parquet(f"{catalog_path}/listings")
    return (listings.where((F.col("product") == product) & (F.col("region") == region) & (F.col("exchange") == exchange))
            .select("page_no", "row_no", "broker_symbol", "description", "con_id", "symbol", "currency"))


def list_exchange_symbols_job(spark: SparkSession, root: str) -> DataFrame:
    """Symbols of the first exchange (by product, region, exchange) of a freshly built catalogue."""
    path = scratch_path(spark, "catalog")
    stored = store_catalog(spark, Tables(spark, root).catalog_pages, path)["catalog"]
    first = stored.agg(F.min(F.struct("product", "region", "exchange"))).first()[0]
    if first is None:
        return list_symbols(spark, path, "", "", "")
    return list_symbols(spark, path, first["product"], first["region"], first["exchange"])


def list_exchanges_job(spark: SparkSession, root: str) -> DataFrame:
    """Exchanges of the first (product, region) pair of a freshly built catalogue, read back partition-pruned."""
    path = scratch_path(spark, "catalog")
    stored = store_catalog(spark, Tables(spark, root).catalog_pages, path)["catalog"]
    first = stored.agg(F.min(F.struct("product", "region"))).first()[0]
    if first is None or not path_exists(spark, f"{path}/exchanges"):
        return spark.createDataFrame([], "country string, exchange string, exchange_link string, products string, "
                                         "hours string, website string")
    return list_exchanges(spark, path, first["product"], first["region"])
