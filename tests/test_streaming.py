"""Streaming jobs equal their batch counterparts once every file has arrived, across restarts."""

from __future__ import annotations

import os
import tempfile
from carekpi.schema import RAW_MOVEMENT_SCHEMA
from carekpi.streaming.workbooks import land_workbooks
from carekpi.sources.workbooks import read_workbooks
from tests.compare import assert_same_rows
from tests.test_workbooks import made_up_workbooks


def _arrive(spark, landing, rows):
    spark.createDataFrame(rows, RAW_MOVEMENT_SCHEMA).coalesce(1).write.mode("append").parquet(landing)


def _split(rows):
    # March first, then January and February: late rows change which month is previous.
    march = [r for r in rows if r[2].month == 3]
    rest = [r for r in rows if r[2].month != 3]
    return [march[:3], march[3:], rest]


def test_workbook_stream_lands_each_file_once(spark):
    files, cells = made_up_workbooks(spark)
    arrivals = tempfile.mkdtemp(prefix="inbox-") + "/files"
    root = tempfile.mkdtemp(prefix="landed-")
    files.where("file_id = 1").write.mode("append").parquet(arrivals)
    land_workbooks(spark, arrivals, cells, f"{root}/landed", f"{root}/ckpt")
    # File 2 arrives, and file 1 is delivered again: it must not land twice.
    files.where("file_id = 2").write.mode("append").parquet(arrivals)
    files.where("file_id = 1").write.mode("append").parquet(arrivals)
    files.where("file_id = 3").write.mode("append").parquet(arrivals)
    landed = land_workbooks(spark, arrivals, cells, f"{root}/landed", f"{root}/ckpt")
    expected = read_workbooks(files, cells)
    assert_same_rows(landed, expected.columns, expected.collect())


def test_waiting_workbooks_land_together(spark):
    files, cells = made_up_workbooks(spark)
    root = tempfile.mkdtemp(prefix="together-")
    for number in (1, 2, 3):
        files.where(f"file_id = {number}").coalesce(1).write.mode("append").parquet(f"{root}/files")
    landed = land_workbooks(spark, f"{root}/files", cells, f"{root}/landed", f"{root}/ckpt")
    assert [name for name in os.listdir(f"{root}/landed") if name.startswith("batch=")] == ["batch=0"]
    expected = read_workbooks(files, cells)
    assert_same_rows(landed, expected.columns, expected.collect())
