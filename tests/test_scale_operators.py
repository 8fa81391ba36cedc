"""Operators built to survive a hot key, checked against brute force on skewed, made-up data."""

from __future__ import annotations

import os
import random
import tempfile

import numpy as np
from pyspark.sql import functions as F

from carekpi.operators.quantiles import exact_group_quantiles
from carekpi.plans.incremental import refresh_months
from carekpi.plans.loads import read_fact_table
from carekpi.operators.cleaning import clean_fact
from tests.edge_rows import EDGE_ROWS, edge_movements
from carekpi.schema import RAW_MOVEMENT_SCHEMA


def skewed_rows(n=3000, seed=7):
    """Invented (plan, cost) pairs: one plan holds most rows, many repeats, some null costs and null plans."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        plan = "HOT" if i % 3 else rnd.choice(["A", "B", "C", None])
        cost = None if i % 97 == 0 else float(rnd.choice([0, 10, 10, 20, 35.5, rnd.randint(0, 500)]))
        rows.append((plan, cost))
    return rows


def test_exact_group_quantiles_match_numpy(spark):
    rows = skewed_rows()
    df = spark.createDataFrame(rows, "product string, cost double").repartition(5)
    got = {r["product"]: r for r in exact_group_quantiles(df, "product", "cost", [0.25, 0.5, 0.75], ["q1", "q2", "q3"], 6).collect()}
    groups: dict = {}
    for plan, cost in rows:
        if cost is not None:
            groups.setdefault(plan, []).append(cost)
    assert set(got) == set(groups)
    for plan, values in groups.items():
        arr = np.array(values)
        assert got[plan]["n"] == len(values)
        for name, p in (("q1", 0.25), ("q2", 0.5), ("q3", 0.75)):
            assert abs(got[plan][name] - np.quantile(arr, p)) < 1e-9


def _month_files(path):
    out = {}
    for root, _, files in os.walk(path):
        for f in files:
            if f.endswith(".parquet"):
                p = os.path.join(root, f)
                out[p] = os.path.getmtime(p)
    return out


def test_month_upsert_rebuilds_only_touched_months_and_is_idempotent(spark):
    root = tempfile.mkdtemp(prefix="upsert-")
    landed, fact_path = f"{root}/landed", f"{root}/fact"
    early = [r for r in EDGE_ROWS if r[2].month <= 2]
    late = [("landing/2024-04/late.xlsx",) + r[1:] for r in EDGE_ROWS if r[2].month > 2]
    late[0] = late[0][:2] + (EDGE_ROWS[0][2],) + late[0][3:]  # a late row for January
    first = spark.createDataFrame(early, RAW_MOVEMENT_SCHEMA)
    second = spark.createDataFrame(late, RAW_MOVEMENT_SCHEMA)
    assert sorted(refresh_months(first, landed, fact_path)) == ["2024-01", "2024-02"]
    feb_files = {p: t for p, t in _month_files(fact_path).items() if "2024-02" in p}
    touched = refresh_months(second, landed, fact_path)
    assert sorted(touched) == ["2024-01", "2024-03"]
    assert {p: t for p, t in _month_files(fact_path).items() if "2024-02" in p} == feb_files
    assert refresh_months(second, landed, fact_path) == []
    stored = read_fact_table(spark, fact_path)
    expected = clean_fact(spark.createDataFrame(early + late, RAW_MOVEMENT_SCHEMA))
    assert stored.exceptAll(expected).count() == 0 and expected.exceptAll(stored).count() == 0


def test_clean_fact_is_independent_of_input_partitioning(spark):
    a = clean_fact(edge_movements(spark)).groupBy("product").agg(F.sum("cost").alias("c")).collect()
    b = clean_fact(edge_movements(spark).repartition(5)).groupBy("product").agg(F.sum("cost").alias("c")).collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)
