"""The dashboard JSON document and the loss-ratio forecast, checked against brute force."""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
import pytest

from carekpi.operators import aggregates
from carekpi.operators.cleaning import clean_fact
from carekpi.operators.trends import cost_trend_slope, loss_ratio_forecast
from carekpi.plans.dashboard import dashboard_report_json
from tests.edge_rows import edge_movements


@pytest.fixture(scope="module")
def fact(spark):
    return clean_fact(edge_movements(spark)).cache()


def test_report_json_holds_every_dataset_in_order(fact):
    doc = json.loads(dashboard_report_json(fact, "edge.xlsx").first().document)
    assert list(doc) == [
        "latest_month", "source", "cards", "monthly", "product_ranking", "region_ranking", "contract_snapshot",
        "deficit_products", "low_volume_products", "top_cost_alerts", "top_growth_alerts",
    ]
    assert doc["latest_month"] == "2024-03" and doc["source"] == "edge.xlsx"
    assert [c["position"] for c in doc["cards"]] == [1, 2, 3, 4, 5, 6]
    assert [m["year_month"] for m in doc["monthly"]] == ["2024-01", "2024-02", "2024-03"]
    assert [p["product"] for p in doc["deficit_products"]] == ["BETA"]
    assert [p["product"] for p in doc["low_volume_products"]] == ["DELTA", None, "BETA"]
    losses = [p["loss_ratio_pct"] for p in doc["product_ranking"]]
    assert losses == sorted(losses, reverse=True)


def test_forecast_matches_pandas(fact):
    pm = aggregates.product_monthly_kpis(fact)
    got = {r["product"]: r for r in loss_ratio_forecast(pm, half_life_months=3.0, min_months=1).collect()}
    df = pm.toPandas()
    df = df[df.year_month.notna()]
    df["mi"] = df.year_month.str[:4].astype(int) * 12 + df.year_month.str[5:7].astype(int) - 1
    for product, g in df.groupby(df["product"].fillna("<null>")):
        key = None if product == "<null>" else product
        last = g.mi.max()
        w = 0.5 ** ((last - g.mi) / 3.0)
        rev = (w * g.total_revenue.fillna(0)).where(g.total_revenue.notna()).sum(min_count=1)
        cost = (w * g.total_cost.fillna(0)).where(g.total_cost.notna()).sum(min_count=1)
        expected = None if pd.isna(rev) or rev == 0 or pd.isna(cost) else cost / rev * 100
        row = got[key]
        assert row["months_used"] == len(g)
        if expected is None:
            assert row["forecast_loss_ratio_pct"] is None
        else:
            assert row["forecast_loss_ratio_pct"] == pytest.approx(expected)
    assert got["BETA"]["forecast_month"] == "2024-04" and got["BETA"]["last_month"] == "2024-03"


def test_cost_trend_is_the_least_squares_line(spark):
    costs = {"rising": [10.0, 12.5, 11.0, 19.0], "flat": [7.0, 7.0, 7.0], "short": [1.0, 2.0]}
    months = ["2023-11", "2024-01", "2024-02", "2024-06"]
    rows = [(p, m, y) for p, ys in costs.items() for m, y in zip(months, ys)]
    rows += [("short", "2024-07", None), ("short", None, 5.0)]
    series = spark.createDataFrame(rows, "product string, year_month string, cost_per_life double")
    got = {r["product"]: r for r in cost_trend_slope(series).collect()}
    assert set(got) == {"rising", "flat"}
    x = np.array([int(m[:4]) * 12 + int(m[5:]) for m in months], float)
    y = np.array(costs["rising"])
    slope = np.cov(x, y, bias=True)[0, 1] / x.var()
    intercept = y.mean() - slope * x.mean()
    r2 = 1 - ((y - intercept - slope * x) ** 2).sum() / ((y - y.mean()) ** 2).sum()
    assert (got["rising"].slope, got["rising"].intercept, got["rising"].r2) == pytest.approx((slope, intercept, r2))
    assert (got["rising"].months, got["flat"].slope, got["flat"].r2) == (4, 0.0, None)


def test_backtest_matches_forecast_on_truncated_history(spark, fact):
    from pyspark.sql import functions as F

    from carekpi.operators.trends import forecast_backtest

    pm = aggregates.product_monthly_kpis(fact)
    got = {r["product"]: r for r in forecast_backtest(pm, min_months=1).collect()}
    # ALFA has January, February and March: February and March are tested.
    alfa = pm.where(F.col("product") == "ALFA").orderBy("year_month").collect()
    errors = []
    for i in (1, 2):
        history = pm.where((F.col("product") == "ALFA") & (F.col("year_month") < alfa[i].year_month))
        forecast = loss_ratio_forecast(history, min_months=1).first().forecast_loss_ratio_pct
        errors.append(abs(forecast - alfa[i].loss_ratio_pct))
    assert got["ALFA"]["months_tested"] == 2
    assert got["ALFA"]["mae_forecast"] == pytest.approx(sum(errors) / 2)
    naive = (abs(alfa[1].loss_ratio_pct - alfa[0].loss_ratio_pct) + abs(alfa[2].loss_ratio_pct - alfa[1].loss_ratio_pct)) / 2
    assert got["ALFA"]["mae_naive"] == pytest.approx(naive)
