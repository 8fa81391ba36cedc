"""Physical plans: no Python evaluation, top-k without a full sort, pruning at the scan."""

from __future__ import annotations

import os
import tempfile

import pytest
from carekpi.operators.lookups import bounded_broadcast
from carekpi.plans import analyses, dashboard, portfolio


def plan_text(df) -> str:
    """The formatted physical plan, as ``DataFrame.explain("formatted")`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


JOBS = [
    portfolio.monthly_kpis, portfolio.kpi_detail, portfolio.indicator_report, portfolio.cost_per_life_change,
    portfolio.top_cost_alerts, portfolio.top_growth_alerts, portfolio.product_ranking, portfolio.moving_loss_ratio,
    portfolio.persistent_deficit, portfolio.dashboard_grain_cube, analyses.contract_mix, analyses.growth_by_region,
    analyses.text_variant_audit, analyses.plan_city_footprint_approx, dashboard.headline_cards_job,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_evaluation(spark, sf0001, job):
    text = plan_text(job(spark, sf0001))
    assert "EvalPython" not in text and "PythonUDF" not in text


@pytest.mark.parametrize(
    "job", [portfolio.top_cost_alerts, portfolio.top_growth_alerts, portfolio.low_volume_products, portfolio.top_products_by_loss]
)
def test_top_k_reports_do_not_sort_everything(spark, sf0001, job):
    assert "TakeOrderedAndProject" in plan_text(job(spark, sf0001))


def test_cleaning_reads_only_needed_columns(spark, sf0001):
    df = portfolio.monthly_kpis(spark, sf0001)
    schema = [line for line in plan_text(df).splitlines() if line.startswith("ReadSchema:")]
    assert schema and "CIDADE" not in schema[0] and "PRODUTO" not in schema[0] and "source_file" not in schema[0]


def test_dashboard_document_reads_the_movements_once(spark, sf0001):
    text = plan_text(dashboard.dashboard_report_json(portfolio.load_clean_fact(spark, sf0001), "movements"))
    assert "Scan parquet" not in text and "Scan ExistingRDD" in text  # all sections come from the stored sums


def test_lookup_tables_are_broadcast_by_their_size_in_bytes(spark):
    lookup = spark.range(10).selectExpr("id", "repeat('x', 1000) AS name")
    rows = spark.range(100)
    assert "ResolvedHint" in bounded_broadcast(lookup)._jdf.queryExecution().analyzed().toString()
    assert "ResolvedHint" not in bounded_broadcast(lookup, max_bytes=10_000)._jdf.queryExecution().analyzed().toString()
    assert rows.join(bounded_broadcast(lookup, max_bytes=10_000), "id").count() == 10
