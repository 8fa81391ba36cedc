"""Jobs that are stopped between two writes and run again, and tables that are replaced."""

from __future__ import annotations

import tempfile
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from carekpi.operators import aggregates, audits
from carekpi.operators.cleaning import clean_fact
from carekpi.plans import incremental
from carekpi.plans.exports import CsvLoadError, export_csv, import_csv, read_csv_lines
from carekpi.plans.loads import load_clean_fact_table, read_fact_table, write_fact_table
from carekpi.schema import FACT_SCHEMA, RAW_MOVEMENT_SCHEMA
from carekpi.sources.csv_lines import parse_fact_lines
from carekpi.streaming import workbooks
from tests.edge_rows import EDGE_ROWS


def folder() -> str:
    return tempfile.mkdtemp(prefix="restart-")


def same(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.fixture
def dynamic(spark):
    """The overwrite mode that the library's own sessions have."""
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    yield
    spark.conf.unset("spark.sql.sources.partitionOverwriteMode")


def test_upsert_stopped_before_the_rebuild_keeps_the_batch(spark, monkeypatch):
    root = folder()
    rows = spark.createDataFrame(EDGE_ROWS, RAW_MOVEMENT_SCHEMA)

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(incremental, "write_fact_table", stop)
        with pytest.raises(RuntimeError):
            incremental.refresh_months(rows, f"{root}/landed", f"{root}/fact")
    for _ in range(2):  # the second time changes nothing
        incremental.refresh_months(rows, f"{root}/landed", f"{root}/fact")
        assert same(read_fact_table(spark, f"{root}/fact"), clean_fact(rows))


def test_landing_batch_that_runs_again_keeps_its_rows(spark, sf0001):
    root = folder()
    spark.read.parquet(f"{sf0001}/workbook_files.parquet").coalesce(1).write.parquet(f"{root}/arrivals")
    cells = spark.read.parquet(f"{sf0001}/workbook_cells.parquet")
    landed = workbooks.land_workbooks(spark, f"{root}/arrivals", cells, f"{root}/landed", f"{root}/checkpoint")
    before = landed.count()
    # Without its commit log the stream runs batch 0 again, as after a stop between write and commit.
    again = workbooks.land_workbooks(spark, f"{root}/arrivals", cells, f"{root}/landed", f"{root}/other_checkpoint")
    assert before > 0 and again.count() == before


def test_overwrite_replaces_all_months(spark, dynamic):
    path = folder() + "/fact"
    fact = clean_fact(spark.createDataFrame(EDGE_ROWS, RAW_MOVEMENT_SCHEMA))
    write_fact_table(fact, path)
    write_fact_table(fact.where("year_month = '2024-03'"), path)
    assert {r.year_month for r in read_fact_table(spark, path).collect()} == {"2024-03"}
    bad = spark.createDataFrame([("f", 1, "h"), ("f", 2, "no,fact,line")], "file_name string, line_no long, line string")
    with pytest.raises(CsvLoadError):
        import_csv(bad, path)
    assert read_fact_table(spark, path).isEmpty()


def test_load_report_counts_every_row_once(spark):
    rows = spark.createDataFrame(EDGE_ROWS, RAW_MOVEMENT_SCHEMA)
    stored, report = load_clean_fact_table(spark, rows, folder() + "/fact")
    assert report.rows_read == len(EDGE_ROWS) == report.rows_dropped + report.rows_kept
    assert report.rows_kept == report.stored_rows == stored.count()


def fact_row(product: str, revenue: str = "1.00", region: str = "SUL") -> tuple:
    return (date(2024, 1, 1), 2024, 1, "2024-01", "COLETIVO", "V", "C", "PR", region, product, 1, Decimal(revenue), Decimal("0.10"), 0, 0)


def test_exported_text_with_line_breaks_stays_one_record(spark):
    fact = spark.createDataFrame([fact_row("A\nB"), fact_row("A\rB"), fact_row('"A",\r\nB')], FACT_SCHEMA)
    path = folder() + "/csv"
    export_csv(fact, path)
    lines = read_csv_lines(spark, path)
    assert lines.count() == 3
    assert same(parse_fact_lines(lines, null_rejected=False).select(*FACT_SCHEMA.names), fact)


def test_large_totals_reconcile_to_the_cent(spark):
    fact = spark.createDataFrame([fact_row(p, "9999999999999.37", r) for p in "AB" for r in "XYZ" for _ in range(5)], FACT_SCHEMA)
    grain = aggregates.product_monthly_kpis(fact, exact=True)
    broken = grain.withColumn("total_revenue", F.expr("total_revenue + 0.01"))
    assert audits.grain_reconciliation(fact, {"product": grain}).first().consistent is True
    assert audits.grain_reconciliation(fact, {"product": broken}).first().consistent is False
