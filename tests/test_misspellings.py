"""Misspelt names: as a comparison of all names finds them, and made-up names one by one."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from carekpi.operators.misspellings import misspelt_names
from carekpi.plans import analyses
from carekpi.plans.analyses_sql import MISSPELT_NAMES_SQL
from tests.compare import assert_same_rows, duck_rows
from tests.conftest import sf_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, folder):
    if not os.path.exists(sf_dir(folder)):
        pytest.skip("no such tables")
    cols, rows = duck_rows(MISSPELT_NAMES_SQL, sf_dir(folder))
    assert_same_rows(analyses.misspelt_names(spark, sf_dir(folder)), cols, rows)


def test_made_up_names(spark):
    counts = {
        ("SP", "SÃO PAULO", None): 200, ("SP", "SAO  PAULO", None): 3, ("SP", "SAO PAOLO", None): 20, ("SP", "SAO PAOLA", None): 1,
        ("RJ", "SAO PAULO", None): 1, (None, "RECIFE", None): 10, (None, "RECIF", None): 1, (None, "RECI", None): 1,
        ("BA", None, "PLANO OURO 10"): 50, ("BA", None, "PLANO OURO 11"): 1, ("BA", None, "PLANO OURA 10"): 5, ("BA", None, "PLAN OUR 10"): 1,
    }
    rows = spark.createDataFrame([(*k, n) for k, n in counts.items()], "state string, city string, product string, n int")
    fact = rows.withColumn("n", F.explode(F.sequence(F.lit(1), "n")))
    found = {(r.name, r.state): (r.rows, r.suggested_name, r.distance) for r in misspelt_names(fact).collect()}
    assert found == {
        ("SAO  PAULO", "SP"): (3, "SÃO PAULO", 0), ("SAO PAOLO", "SP"): (20, "SÃO PAULO", 1), ("SAO PAOLA", "SP"): (1, "SAO PAOLO", 1),
        ("RECIF", None): (1, "RECIFE", 1), ("PLANO OURA 10", None): (5, "PLANO OURO 10", 1), ("PLAN OUR 10", None): (1, "PLANO OURO 10", 2),
    }
