"""Workbook landing jobs: decode inbox workbooks into the raw movement table and audit them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carekpi.session import scratch_path
from carekpi.sources.tables import workbook_cells, workbook_files
from carekpi.sources.workbooks import read_workbooks, sheet_audit


def write_landing_table(rows: DataFrame, path: str, mode: str = "append") -> None:
    """Append decoded raw rows to the landing table (Parquet)."""
    rows.write.mode(mode).parquet(path)


def workbook_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode sheet base of every inbox workbook and land the rows in a fresh raw table."""
    path = scratch_path(spark, "workbook_landing")
    write_landing_table(
        read_workbooks(workbook_files(spark, tables_dir), workbook_cells(spark, tables_dir)), path, "overwrite"
    )
    return spark.read.parquet(path)


def workbook_sheet_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sheet_audit(workbook_files(spark, tables_dir), workbook_cells(spark, tables_dir))
