"""Jobs that write CSV files for people and tools outside Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.operators import instruments as inst_ops
from marketframe.operators import loading
from marketframe.plans.instruments import SEARCH_K, SEARCH_PATTERNS
from marketframe.plans.loading import DAILY_BAR_LOAD_SQL
from marketframe.plans.params import max_ts
from marketframe.session import scratch_path
from marketframe.sources import files
from marketframe.sources.tables import Tables


def export_bar_files_job(spark: SparkSession, root: str) -> DataFrame:
    """Loaded bars written as one CSV per instrument, bar size and basis; one report row per file."""
    t = Tables(spark, root)
    bars = loading.daily_bar_load(t.bar_requests, t.bar_responses, max_ts(t.bar_responses, "received_at"))["bars"]
    path = scratch_path(spark, "bar_files")
    files.write_bar_files(bars, path)
    return files.bar_file_report(spark, path).drop("n_files")


EXPORT_BAR_FILES_SQL = f"""
SELECT con_id, bar_size, basis, count(*)::BIGINT AS n_rows, min(bar_start) AS first_start, max(bar_start) AS last_start
FROM ({DAILY_BAR_LOAD_SQL}) GROUP BY con_id, bar_size, basis
"""


def export_search_hits_job(spark: SparkSession, root: str) -> DataFrame:
    """Symbol-search matches written as flat CSV per pattern and read back."""
    t = Tables(spark, root)
    hits = inst_ops.search_symbols(t.instruments, SEARCH_PATTERNS, SEARCH_K)
    path = scratch_path(spark, "search_hits")
    files.write_search_hits(hits, t.instruments, path)
    return files.read_search_hits(spark, path)
