"""Diagnostic, audit, formatting and storage jobs equal their reference SQL in DuckDB."""

from __future__ import annotations

import math

import pytest

from carekpi.operators import aggregates
from carekpi.plans import analyses, loads
from carekpi.plans import analyses_sql as sql
from carekpi.plans.analyses import cost_quartiles_approx, plan_city_footprint_approx
from carekpi.plans.incremental import month_partition_upsert
from tests.compare import duck_rows


def test_grain_reconciliation_is_consistent(spark, sf001):
    rows = analyses.grain_reconciliation(spark, sf001).collect()
    assert rows and all(r.consistent for r in rows)


@pytest.mark.parametrize("grain", ["kpi_detail", "product_monthly_kpis", "region_monthly_kpis", "contract_monthly_kpis"])
def test_grain_reconciliation_notices_a_broken_grain(spark, sf0001, monkeypatch, grain):
    """Each of the four grains in turn loses its rows with the most lives."""
    whole = getattr(aggregates, grain)
    monkeypatch.setattr(aggregates, grain, lambda fact, **options: whole(fact, **options).where("total_lives < 1000"))
    assert analyses.grain_reconciliation(spark, sf0001).where("NOT consistent").count() > 0


def test_cost_quartiles_approx_rank_bounds(spark, sf001):
    """Each approximate quartile is one of the plan's costs, within 0.01 n of the exact rank."""
    _, exact = duck_rows(
        sql.CLEAN_FACT_SQL.replace("SELECT * FROM fact", "SELECT product, CAST(cost AS DOUBLE) FROM fact WHERE cost IS NOT NULL"),
        sf001,
    )
    by_product: dict = {}
    for product, cost in exact:
        by_product.setdefault(product, []).append(cost)
    for r in cost_quartiles_approx(spark, sf001).collect():
        costs = sorted(by_product[r["product"]])
        n = len(costs)
        assert r["n"] == n
        for p, v in ((0.25, r["q1"]), (0.5, r["median"]), (0.75, r["q3"])):
            target = math.ceil(p * n)
            lo, hi = costs.index(v) + 1, n - costs[::-1].index(v)
            assert v in costs and lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_plan_city_footprint_within_five_percent(spark, sf001):
    cols, rows = duck_rows(sql.PLAN_CITY_FOOTPRINT_EXACT_SQL, sf001)
    exact = {(r[0], r[1]): r[2] for r in rows}
    got = {(r[0], r[1]): r[2] for r in plan_city_footprint_approx(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        if n < 10:
            assert got[k] == n
        else:
            assert abs(got[k] - n) <= 0.05 * n


def test_cost_outliers_approx_between_exact_fences(spark, sf001):
    """Outlier counts from approximate quartiles lie between those of slightly wider and narrower exact fences."""
    from pyspark.sql import functions as F

    from carekpi.operators.quantiles import exact_group_quantiles
    from carekpi.plans.portfolio import load_clean_fact

    fact = load_clean_fact(spark, sf001)
    q = exact_group_quantiles(fact, "product", "cost", [0.24, 0.26, 0.74, 0.76], ["p24", "p26", "p74", "p76"])
    fences = q.select(
        F.col("product").alias("_p"),
        (F.col("p76") + 1.5 * (F.col("p76") - F.col("p24"))).alias("wide"),
        (F.col("p74") + 1.5 * (F.col("p74") - F.col("p26"))).alias("narrow"),
    )
    counted = fact.join(fences, fact["product"].eqNullSafe(fences["_p"])).groupBy("_p").agg(
        F.count_if(F.col("cost").cast("double") > F.col("wide")).alias("few"),
        F.count_if(F.col("cost").cast("double") > F.col("narrow")).alias("many"),
    )
    bounds = {r["_p"]: (r["few"], r["many"]) for r in counted.collect()}
    got = analyses.cost_outliers_approx(spark, sf001).collect()
    assert got and {r["product"] for r in got} == set(bounds)
    for r in got:
        few, many = bounds[r["product"]]
        assert few <= r["outlier_rows"] <= many
