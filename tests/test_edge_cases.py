"""Operators on the made-up edge-case table give the hand-computed results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from carekpi.operators import aggregates, reports, trends
from carekpi.operators.cleaning import clean_fact, cleaning_audit
from carekpi.plans.dashboard import headline_cards
from tests.edge_rows import edge_movements


@pytest.fixture(scope="module")
def fact(spark):
    return clean_fact(edge_movements(spark)).cache()


@pytest.fixture(scope="module")
def product_months(fact):
    return aggregates.product_monthly_kpis(fact).cache()


def pairs(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_cleaning_keeps_eleven_rows_and_normalises_text(spark, fact):
    assert fact.count() == 11
    audit = cleaning_audit(edge_movements(spark)).first()
    assert (audit.rows_read, audit.rows_dropped, audit.rows_kept) == (13, 2, 11)
    first = fact.where(F.col("period_date") == "2024-01-01").where(F.col("lives") == 60).first()
    assert (first.contract_type, first.city, first.product, first.state) == ("COLETIVO", "SÃO PAULO", "ALFA", "SP")
    nulls = fact.where(F.col("product").isNull()).first()
    assert nulls.revenue is None and nulls.city is None and nulls.year_month == "2024-03"


def test_monthly_kpis(fact):
    rows = {r.year_month: r for r in aggregates.monthly_kpis(fact).collect()}
    assert sorted(rows) == ["2024-01", "2024-02", "2024-03"]
    jan, feb, mar = rows["2024-01"], rows["2024-02"], rows["2024-03"]
    assert (jan.total_lives, jan.total_revenue, jan.total_cost, jan.total_users) == (110, 11000.0, 8500.0, 42)
    assert round(jan.loss_ratio_pct, 2) == 77.27 and round(jan.margin_pct, 2) == 22.73
    assert round(jan.utilization_rate, 4) == 0.3818
    assert (feb.total_lives, feb.total_revenue, feb.total_cost, feb.total_users) == (120, 12500.0, 11500.0, 60)
    assert feb.loss_ratio_pct == pytest.approx(92.0)
    assert (mar.total_lives, mar.total_revenue, mar.total_cost, mar.total_users) == (232, 13800.0, 16650.0, 68)
    assert round(mar.loss_ratio_pct, 2) == 120.65 and round(mar.utilization_rate, 4) == 0.2931


def test_low_volume_and_deficit_slices(fact):
    detail = aggregates.kpi_detail(fact)
    low = pairs(reports.low_volume_slices(detail), "product", "year_month", "total_lives")
    assert low == [("GAMA", "2024-02", 0), ("BETA", "2024-01", 10), ("BETA", "2024-03", 29)]
    deficit = pairs(reports.deficit_slices(detail), "product", "year_month", "loss_ratio_pct")
    assert deficit == [("BETA", "2024-03", 290.0), ("ALFA", "2024-01", 125.0)]


def test_cost_increases_and_growth(product_months):
    inc = reports.cost_increases(trends.cost_per_life_change(product_months))
    assert pairs(inc, "product", "year_month", "cost_change_pct") == [("BETA", "2024-03", 100.0), ("ALFA", "2024-02", 18.8)]
    growth = reports.growth_high_loss(trends.lives_change(product_months))
    assert pairs(growth, "product", "year_month", "lives_growth_pct") == [
        ("BETA", "2024-03", 190.0),
        ("ALFA", "2024-02", 20.0),
        ("GAMA", "2024-03", None),
    ]


def test_latest_month_reports(fact, product_months):
    assert pairs(reports.top_products_by_loss(fact), "product", "loss_ratio_pct") == [
        ("ALFA", 100.0),
        ("GAMA", 95.0),
        ("ZETA", -50.0),
    ]
    ranking = reports.product_ranking(fact)
    assert pairs(reports.deficit_products(ranking), "product") == [("BETA",)]
    assert pairs(reports.low_volume_products(ranking), "product", "total_lives") == [
        ("DELTA", 5),
        (None, 8),
        ("BETA", 29),
    ]
    assert pairs(reports.top_cost_alerts(product_months), "product", "year_month") == [("ALFA", "2024-02")]
    assert pairs(reports.top_growth_alerts(product_months), "product", "year_month") == [
        ("BETA", "2024-03"),
        ("ALFA", "2024-02"),
    ]


def test_low_volume_products_limit_applies(fact):
    ranking = reports.product_ranking(fact)
    assert pairs(reports.low_volume_products(ranking, k=2), "product") == [("DELTA",), (None,)]
    assert pairs(reports.top_products_by_loss(fact, k=1), "product") == [("ALFA",)]


def test_month_gap_and_persistent_deficit(product_months):
    gaps = pairs(trends.month_gap_report(product_months), "product", "missing_month")
    assert gaps == [("BETA", "2024-02")]
    runs = trends.persistent_deficit(product_months, min_lives=0, min_run=1).collect()
    assert {(r.product, r.first_month, r.months) for r in runs} == {("BETA", "2024-03", 1)}


def test_headline_cards(fact):
    cards = headline_cards(fact).orderBy("position").collect()
    assert [c.label for c in cards] == [
        "Vidas", "Receita total", "Custo total", "Sinistralidade", "Margem operacional", "Frequencia",
    ]
    assert [c.value for c in cards] == ["232", "R$ 13.800,00", "R$ 16.650,00", "120,7%", "-20,7%", "0.293"]
    assert "2024-03" in cards[0].hint


def test_cost_per_user_trend_factors_cost_per_life(product_months):
    rows = {(r.product, r.year_month): r for r in trends.cost_per_user_trend(product_months).collect()}
    feb = rows[("ALFA", "2024-02")]
    assert feb.cost_per_user == pytest.approx(11400 / 60) and feb.utilization_rate == pytest.approx(0.5)
    assert feb.cost_per_user * feb.utilization_rate == pytest.approx(feb.cost_per_life)
    # January ALFA: cost 8000 over 40 users; utilisation 40 / 100.
    assert feb.cost_per_user_change_pct == pytest.approx((190 / 200 - 1) * 100)
    assert feb.utilization_change_pct == pytest.approx((0.5 / 0.4 - 1) * 100)
    assert rows[("GAMA", "2024-02")].cost_per_user is None
