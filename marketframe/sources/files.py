"""CSV import and export: bar files per instrument, flat search hits, packed
contract dumps, and whole folder trees whose keys live in folder names."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.csv
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketframe.sources.store import path_exists

BAR_FILE_KEYS = ["con_id", "bar_size", "basis"]
BAR_FILE_COLUMNS = ["date", "open", "high", "low", "close", "volume", "wap", "trade_count"]


def _bar_date(bar_size: F.Column, start: F.Column) -> F.Column:
    daily = F.lower(bar_size).rlike("day|week|month")
    return F.when(daily, F.date_format(start, "yyyyMMdd")).otherwise(F.date_format(start, "yyyyMMdd  HH:mm:ss"))


def _runs(batch: pa.RecordBatch, keys: Sequence[str]) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """The stretches of rows that agree in ``keys``, with their key."""
    codes = np.array([batch.column(k).dictionary_encode("encode").indices.to_numpy() for k in keys])
    starts = np.flatnonzero(np.append(True, np.any(codes[:, 1:] != codes[:, :-1], axis=0))) if batch.num_rows else []
    for start, end in zip(starts, [*starts[1:], batch.num_rows]):
        yield tuple(batch.column(k)[start].as_py() for k in keys), batch.slice(start, end - start)


def write_bar_files(bars: DataFrame, path: str) -> None:
    """One date-ordered CSV per (con_id, bar_size, basis): ``bar_size=.../basis=.../con_id=....csv`` below ``path``.

    All rows of a key go to one task (``repartition`` on the keys), which
    sorts them by bar start and writes them as that key's only file.  Spark's
    own writer makes a folder for every key and moves each file afterwards,
    which takes longer than writing it; here a file is written once, in place.
    A repeated task writes the same files again.  ``path`` must not exist yet:
    an export never replaces or deletes existing files.
    """
    if path_exists(bars.sparkSession, path):
        raise FileExistsError(path)
    rows = bars.select(*BAR_FILE_KEYS, "bar_start", _bar_date(F.col("bar_size"), F.col("bar_start")).alias("date"),
                       *[F.col(c).cast("string").alias(c) for c in BAR_FILE_COLUMNS if c != "date"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, top = pyarrow.fs.FileSystem.from_uri(path)
        plain = pyarrow.csv.WriteOptions(include_header=False, quoting_style="none")
        current = out = None
        folders, n_files = set(), 0
        for batch in batches:
            for key, run in _runs(batch, BAR_FILE_KEYS):
                if key != current:
                    if out:
                        out.close()
                    con_id, bar_size, basis = (quote("__HIVE_DEFAULT_PARTITION__" if k is None else str(k), safe=" ") for k in key)
                    folder = f"{top}/bar_size={bar_size}/basis={basis}"
                    if folder not in folders:
                        store.create_dir(folder)
                        folders.add(folder)
                    current, out, n_files = key, store.open_output_stream(f"{folder}/con_id={con_id}.csv"), n_files + 1
                    out.write((",".join(BAR_FILE_COLUMNS) + "\n").encode())
                pyarrow.csv.write_csv(run.select(BAR_FILE_COLUMNS), out, plain)
        if out:
            out.close()
        yield pa.RecordBatch.from_arrays([pa.array([n_files], pa.int64())], ["n_files"])

    (rows.repartition(*BAR_FILE_KEYS).sortWithinPartitions(*BAR_FILE_KEYS, "bar_start").drop("bar_start")
     .mapInArrow(write, "n_files long").write.format("noop").mode("overwrite").save())


def import_csv_tree(spark: SparkSession, root: str, path_regex: str, keys: Sequence[str], columns: Sequence[str],
                    glob: str = "*.csv") -> DataFrame:
    """Load every CSV below ``root`` and recover keys from the file path.

    ``path_regex`` has one group per name in ``keys``; it is matched against
    the decoded file path.  Cells are read as text (nothing is inferred).
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    df = (spark.read.schema(schema).option("header", True).option("recursiveFileLookup", True)
          .option("pathGlobFilter", glob).option("escape", '"').csv(root))
    path = F.expr("url_decode(_metadata.file_path)")
    return df.select(*[F.regexp_extract(path, path_regex, i + 1).alias(k) for i, k in enumerate(keys)],
                     path.alias("file_path"), *columns)


def read_bar_files(spark: SparkSession, root: str) -> DataFrame:
    """Bars back from a tree written by ``write_bar_files``, typed, with the file each row came from."""
    raw = import_csv_tree(spark, root, r"bar_size=([^/]*)/basis=([^/]*)/con_id=([^/]*)\.csv$", ["bar_size", "basis", "con_id"], BAR_FILE_COLUMNS)
    raw = raw.withColumns({k: F.url_decode(k) for k in ("bar_size", "basis")})
    d = F.col("date")
    start = F.when(d.rlike(r"^\d{8}$"), F.try_to_timestamp(d, F.lit("yyyyMMdd"))).otherwise(
        F.try_to_timestamp(F.regexp_replace(d, " +", " "), F.lit("yyyyMMdd HH:mm:ss")))
    return raw.select(F.col("con_id").cast("bigint").alias("con_id"), "bar_size", "basis", "file_path",
                      start.alias("bar_start"), *[F.col(c).try_cast("decimal(18,8)").alias(c) for c in ("open", "high", "low", "close")],
                      F.col("volume").try_cast("decimal(29,8)").alias("volume"), F.col("wap").try_cast("double").alias("wap"),
                      F.col("trade_count").try_cast("bigint").alias("trade_count"))


def bar_file_report(spark: SparkSession, root: str) -> DataFrame:
    """One row per written bar file: its keys, row count and first and last bar start."""
    back = read_bar_files(spark, root)
    return back.groupBy(*BAR_FILE_KEYS).agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("bar_start").alias("first_start"), F.max("bar_start").alias("last_start"),
        F.count_distinct("file_path").alias("n_files"))


SEARCH_HIT_COLUMNS = ["conId", "symbol", "secType", "primaryExchange", "currency", "derivSecTypes", "description", "issuerId"]


def write_search_hits(hits: DataFrame, instruments: DataFrame, path: str) -> None:
    """Search hits as flat eight-column CSV, one folder per pattern; every derivative type is preceded
    by a space.  ``path`` must not exist yet."""
    from marketframe.operators.common import first_by

    inst = first_by(instruments.select("con_id", "exchange", "symbol", "sec_type", "primary_exchange", "currency",
                                       "description", "issuer_id"), ["con_id"], ["exchange", "symbol"])
    j = hits.join(inst, "con_id", "left")
    deriv = F.array_join(F.transform(F.col("derivative_types"), lambda x: F.concat(F.lit(" "), x)), "")
    out = j.select("pattern", "rank", F.col("con_id").alias("conId"), "symbol", F.col("sec_type").alias("secType"),
                   F.col("primary_exchange").alias("primaryExchange"), "currency", deriv.alias("derivSecTypes"),
                   "description", F.col("issuer_id").alias("issuerId"))
    (out.repartition("pattern").sortWithinPartitions("pattern", "rank").drop("rank")
     .write.mode("errorifexists").partitionBy("pattern").option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def read_search_hits(spark: SparkSession, path: str) -> DataFrame:
    """Search-hit CSVs back, the derivative types split into an array."""
    raw = import_csv_tree(spark, path, r"pattern=([^/]*)/", ["pattern"], SEARCH_HIT_COLUMNS)
    types = F.filter(F.split(F.coalesce(F.col("derivSecTypes"), F.lit("")), " "), lambda x: x != "")
    return raw.select("pattern", F.col("conId").cast("bigint").alias("con_id"), "symbol", F.col("secType").alias("sec_type"),
                      F.col("primaryExchange").alias("primary_exchange"), "currency", types.alias("derivative_types"),
                      "description", F.col("issuerId").alias("issuer_id"))


def import_contract_dump(spark: SparkSession, path: str) -> DataFrame:
    """Search dumps whose second cell packs 17 comma-separated contract fields.

    Positions: 1 id, 2 symbol, 3 type, 9 primary exchange, 10 currency, 16
    description (which may itself hold commas), 17 issuer id followed by
    ``combo:``.  An id of -1 means none.
    """
    schema = T.StructType([T.StructField("idx", T.StringType()), T.StructField("packed", T.StringType())])
    raw = spark.read.schema(schema).option("header", True).option("escape", '"').option("recursiveFileLookup", True).csv(path)
    f = F.split(F.col("packed"), ",")
    n = F.size(f)
    last = F.element_at(f, -1)
    cid = F.element_at(f, 1).try_cast("bigint")
    return raw.select(
        F.col("idx").try_cast("int").alias("row_no"),
        F.when(cid != -1, cid).alias("con_id"), F.element_at(f, 2).alias("symbol"), F.element_at(f, 3).alias("sec_type"),
        F.element_at(f, 9).alias("primary_exchange"), F.element_at(f, 10).alias("currency"),
        F.array_join(F.slice(f, 16, n - 16), ",").alias("description"),
        F.regexp_replace(last, "combo:.*$", "").alias("issuer_id"))


def write_contract_dump(instruments: DataFrame, path: str) -> None:
    """Instruments in the packed dump layout (the inverse of ``import_contract_dump``); ``path`` must not exist yet."""
    from marketframe.operators.common import sequential_index

    fields = [F.col("con_id").cast("string"), F.col("symbol"), F.col("sec_type"), F.lit(""), F.lit("0"), F.lit(""), F.lit(""),
              F.lit(""), F.col("primary_exchange"), F.col("currency"), F.lit(""), F.lit(""), F.lit("False"), F.lit(""), F.lit(""),
              F.col("description"), F.concat(F.coalesce(F.col("issuer_id"), F.lit("")), F.lit("combo:"))]
    packed = F.concat_ws(",", *[F.coalesce(x, F.lit("")) for x in fields])
    rows = sequential_index(instruments, ["con_id", "exchange", "symbol"], name="idx")
    (rows.select(F.col("idx").cast("string").alias("idx"), packed.alias("packed")).write.mode("errorifexists")
     .option("header", True).option("escape", '"').option("quoteAll", True).csv(path))
