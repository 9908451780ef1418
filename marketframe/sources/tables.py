"""Declared schemas of the stored market-data tables and their readers.

Tables are Parquet, one folder or file per table below a root folder.  Every
reader passes the declared schema, so nothing is inferred and streaming
readers get the same types as batch readers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PX = T.DecimalType(18, 8)
QTY = T.DecimalType(19, 8)


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


LEG = T.StructType([
    T.StructField("con_id", T.LongType()),
    T.StructField("ratio", T.IntegerType()),
    T.StructField("action", T.StringType()),
    T.StructField("exchange", T.StringType()),
])

S = T.StringType()
L = T.LongType()
TS = T.TimestampType()
B = T.BooleanType()
I = T.IntegerType()
STRMAP = T.MapType(S, S)

CONDITION = T.StructType([
    T.StructField("kind", S), T.StructField("con_id", L), T.StructField("threshold", PX), T.StructField("at", TS),
    T.StructField("is_more", B), T.StructField("and_next", B),
])

SCHEMAS: dict[str, T.StructType] = {
    "catalog_pages": _schema(("url", S), ("fetched_at", TS), ("http_status", I), ("html", S)),
    "instruments": _schema(
        ("con_id", L), ("symbol", S), ("sec_type", S), ("currency", S), ("exchange", S),
        ("primary_exchange", S), ("local_symbol", S), ("trading_class", S), ("expiry", S),
        ("contract_month", S), ("strike", PX), ("right", S), ("multiplier", PX), ("sec_id_type", S),
        ("sec_id", S), ("issuer_id", S), ("description", S), ("time_zone", S), ("underlying_id", L),
        ("legs", T.ArrayType(LEG))),
    "trades": _schema(
        ("con_id", L), ("ts", TS), ("seq", L), ("price", PX), ("size", QTY), ("exchange", S),
        ("conditions", S), ("past_limit", B), ("unreported", B)),
    "quotes": _schema(
        ("con_id", L), ("ts", TS), ("seq", L), ("bid", PX), ("ask", PX), ("bid_size", QTY),
        ("ask_size", QTY), ("bid_past_low", B), ("ask_past_high", B)),
    "depth": _schema(
        ("con_id", L), ("ts", TS), ("seq", L), ("venue", S), ("position", I), ("operation", S),
        ("side", S), ("price", PX), ("size", QTY)),
    "bar_requests": _schema(
        ("run_id", S), ("req_id", L), ("con_id", L), ("broker_symbol", S), ("currency", S),
        ("exchange", S), ("sec_type", S), ("country", S), ("end_ts", TS), ("duration", S),
        ("bar_size", S), ("basis", S), ("regular_hours", B), ("sent_at", TS)),
    "bar_responses": _schema(
        ("run_id", S), ("req_id", L), ("seq", L), ("received_at", TS), ("kind", S), ("date", S),
        ("open", S), ("high", S), ("low", S), ("close", S), ("volume", S), ("wap", S),
        ("trade_count", S), ("error_code", I), ("error_text", S)),
    "load_ledger": _schema(
        ("run_id", S), ("req_id", L), ("updated_at", TS), ("country", S), ("exchange", S),
        ("sec_type", S), ("broker_symbol", S), ("currency", S), ("n_rows", L)),
    "order_log": _schema(
        ("order_id", L), ("perm_id", L), ("parent_id", L), ("account", S), ("con_id", L), ("ts", TS),
        ("action", S), ("order_type", S), ("quantity", QTY), ("cash_qty", PX), ("limit_price", PX),
        ("aux_price", PX), ("tif", S), ("oca_group", S), ("oca_type", I), ("transmit", B),
        ("algo", S), ("algo_params", STRMAP), ("attributes", STRMAP)),
    "order_events": _schema(
        ("perm_id", L), ("order_id", L), ("ts", TS), ("seq", L), ("status", S), ("filled", QTY),
        ("remaining", QTY), ("avg_fill_price", PX), ("last_fill_price", PX), ("why_held", S)),
    "executions": _schema(
        ("exec_id", S), ("order_id", L), ("perm_id", L), ("account", S), ("model", S), ("con_id", L),
        ("ts", TS), ("seq", L), ("side", S), ("quantity", QTY), ("price", PX), ("exchange", S),
        ("commission", PX), ("commission_currency", S)),
    "news": _schema(
        ("con_id", L), ("ts", TS), ("provider", S), ("article_id", S), ("headline", S), ("extra", S),
        ("article_type", I), ("article_text", S)),
    "order_terms": _schema(
        ("order_id", L), ("peg_kind", S), ("starting_price", PX), ("delta", PX), ("reference_id", L),
        ("reference_price", PX), ("change_amount", PX), ("reference_change", PX), ("decrease", B),
        ("range_low", PX), ("range_high", PX), ("group", S), ("percent", PX), ("conditions", T.ArrayType(CONDITION))),
    "account_values": _schema(
        ("account", S), ("model", S), ("ts", TS), ("seq", L), ("tag", S), ("value", S), ("currency", S)),
    "stored_documents": _schema(
        ("kind", S), ("ts", TS), ("seq", L), ("con_id", L), ("path", S), ("content", S)),
    "exchange_hours": _schema(
        ("exchange", S), ("weekday", I), ("opens", S), ("closes", S), ("time_zone", S), ("holidays", T.ArrayType(T.DateType()))),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of one stored table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def stream_table(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one table's Parquet rows: a folder that receives new files, or a single file.

    The file source watches folders, so a single stored file is read as its
    folder filtered to that file name.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, path):
        folder, _, file_name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", file_name).parquet(folder)
    return reader.parquet(path)


class Tables:
    """Lazy access to the tables below one root folder: ``Tables(spark, root).trades``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
