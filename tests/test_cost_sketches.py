"""Quartiles from monthly sketches against the ranks of all costs."""

from __future__ import annotations

import bisect
import random
import tempfile

from carekpi.operators import cost_sketches as sketched

# Invented costs: one plan holds most rows, one has few, and a name is missing.
DRAW = random.Random(11)
MONTHS = [f"{year}-{month:02d}" for year in (2023, 2024, 2025) for month in range(1, 13)]
ROWS = [(DRAW.choice(["HOT"] * 8 + ["SMALL", None]), m, round(DRAW.lognormvariate(3 + i / 30, 1), 2)) for i, m in enumerate(MONTHS) for _ in range(900)]
ODD = [("HOT", None, 5.0), ("HOT", "2025-03", None), ("OLD", "2024-02", 0.0), ("NEW", "2025-12", 7.0)]
SCHEMA = "product string, year_month string, cost double"


def costs(plan, first, last):
    return sorted(c for p, m, c in ROWS + ODD if p == plan and m and first <= m <= last and c is not None)


def assert_close_ranks(row, values, prefix=""):
    assert row[f"{prefix}n"] == len(values)
    for name, share in sketched.QUARTILES.items():
        x = row[prefix + name]
        low, high = bisect.bisect_left(values, x), bisect.bisect_right(values, x)
        assert x in values and low - 0.01 * len(values) - 1 <= share * len(values) <= high + 0.01 * len(values) + 1


def test_quartiles_of_any_range_of_months(spark):
    sketches = sketched.cost_sketches(spark.createDataFrame(ROWS + ODD, SCHEMA).repartition(6)).cache()
    for first, last in (("2023-01", "2025-12"), ("2024-11", "2025-02"), ("2025-12", "2025-12")):
        found = {r["product"]: r for r in sketched.cost_quartiles_between(sketches, first, last).collect()}
        assert set(found) == {p for p in ("HOT", "SMALL", "OLD", "NEW", None) if costs(p, first, last)}
        for plan, row in found.items():
            assert_close_ranks(row, costs(plan, first, last))


def test_years_are_compared_and_months_replaced(spark):
    path = tempfile.mkdtemp(prefix="sketches-") + "/stored"
    fact = spark.createDataFrame(ROWS + ODD, SCHEMA)
    wrong = fact.where("year_month <= '2025-06'").selectExpr("product", "year_month", "cost + 1000 AS cost")
    sketched.store_cost_sketches(wrong, path)
    sketched.store_cost_sketches(fact.where("year_month <= '2025-06'"), path)
    sketched.store_cost_sketches(fact.where("year_month > '2025-06'"), path)
    found = {r["product"]: r for r in sketched.yearly_cost_quartiles(sketched.read_cost_sketches(spark, path)).collect()}
    assert set(found) == {"HOT", "SMALL", None, "OLD", "NEW"}
    for plan in ("HOT", "SMALL", None):
        row = found[plan]
        assert_close_ranks(row, costs(plan, "2025-01", "2025-12"))
        assert_close_ranks(row, costs(plan, "2024-01", "2024-12"), "previous_")
        assert abs(row.median_change_pct - (row["median"] / row.previous_median - 1) * 100) < 1e-9
    assert found["OLD"].n is None and found["OLD"].previous_median == 0 and found["OLD"].median_change_pct is None
    assert found["NEW"]["median"] == 7 and found["NEW"].previous_n is None


def test_empty_fact(spark):
    none = sketched.cost_sketches(spark.createDataFrame([], SCHEMA))
    assert sketched.yearly_cost_quartiles(none).isEmpty()
