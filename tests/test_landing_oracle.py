"""Workbook decoding and the sheet audit equal their reference SQL, on regular and odd tables."""

from __future__ import annotations

import os

import pytest

from carekpi.plans import landing, landing_sql
from tests.compare import assert_same_rows, duck_rows
from tests.conftest import data_root

SCALES = [s for s in ("sf0.01", "odd") if os.path.isdir(os.path.join(data_root(), s))]
JOBS = [(landing.workbook_ingest, landing_sql.WORKBOOK_INGEST_SQL),
        (landing.workbook_sheet_audit, landing_sql.WORKBOOK_SHEET_AUDIT_SQL)]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job,reference", JOBS, ids=[j[0].__name__ for j in JOBS])
def test_landing_matches_reference_sql(spark, scale, job, reference):
    folder = os.path.join(data_root(), scale)
    cols, rows = duck_rows(reference, folder, tables=("workbook_files", "workbook_cells"))
    assert_same_rows(job(spark, folder), cols, rows)
