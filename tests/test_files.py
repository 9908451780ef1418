"""Bar files written and read back, on made-up bars."""

import glob
import os

import pytest

from marketframe.sources import files

BARS = """con_id long, bar_size string, basis string, bar_start timestamp, open decimal(18,8), high decimal(18,8), low decimal(18,8),
    close decimal(18,8), volume decimal(29,8), wap double, trade_count long"""


def test_bar_files_need_no_folder_for_each_instrument(spark, tmp_path):
    rows = spark.range(600).selectExpr(
        "id % 50 AS con_id", "if(id % 2 = 0, '1 day', '5+ mins/x') AS bar_size", "'TRADES' AS basis",
        "timestamp'2026-03-01' + make_interval(0, 0, 0, cast(700 - id AS int)) AS bar_start", *[f"cast(id AS decimal(18,8)) AS {c}" for c in ("open", "high", "low", "close")],
        "cast(NULL AS decimal(29,8)) AS volume", "cast(id AS double) AS wap", "id AS trade_count")
    path = f"{tmp_path}/bar files"
    files.write_bar_files(rows, path)
    written = glob.glob(f"{path}/**/*.csv", recursive=True)
    assert len(written) == 50 and len({os.path.dirname(f) for f in written}) == 2
    with open(written[0]) as f:
        head, *lines = f.read().splitlines()
    assert head == "date,open,high,low,close,volume,wap,trade_count"
    assert len(lines) == 12 and lines == sorted(lines)
    back = files.read_bar_files(spark, path).drop("file_path")
    assert sorted(back.collect()) == sorted(rows.select(*back.columns).collect())
    with pytest.raises(FileExistsError):
        files.write_bar_files(rows, path)
