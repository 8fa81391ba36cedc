"""Every portfolio job equals its reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import pytest

from carekpi.plans import portfolio
from carekpi.plans import portfolio_sql as sql
from tests.compare import assert_same_rows, duck_rows

CASES = [
    (portfolio.aggregate_kpis, sql.AGGREGATE_KPIS_SQL),
    (portfolio.row_kpis, sql.ROW_KPIS_SQL),
    (portfolio.kpi_detail, sql.KPI_DETAIL_SQL),
    (portfolio.region_summary, sql.REGION_SUMMARY_SQL),
    (portfolio.contract_summary, sql.CONTRACT_SUMMARY_SQL),
    (portfolio.monthly_kpis, sql.MONTHLY_KPIS_SQL),
    (portfolio.product_monthly_kpis, sql.PRODUCT_MONTHLY_KPIS_SQL),
    (portfolio.region_monthly_kpis, sql.REGION_MONTHLY_KPIS_SQL),
    (portfolio.contract_monthly_kpis, sql.CONTRACT_MONTHLY_KPIS_SQL),
    (portfolio.loss_ratio_by_product, sql.LOSS_RATIO_BY_PRODUCT_SQL),
    (portfolio.monthly_trend, sql.MONTHLY_TREND_SQL),
    (portfolio.fill_missing_kpis, sql.FILL_MISSING_KPIS_SQL),
    (portfolio.round_report, sql.ROUND_REPORT_SQL),
    (portfolio.dashboard_grain_cube, sql.DASHBOARD_GRAIN_CUBE_SQL),
    (portfolio.latest_month, sql.LATEST_MONTH_SQL),
    (portfolio.latest_month_rows, sql.LATEST_MONTH_ROWS_SQL),
    (portfolio.indicator_report, sql.INDICATOR_REPORT_SQL),
    (portfolio.low_volume_slices, sql.LOW_VOLUME_SLICES_SQL),
    (portfolio.deficit_slices, sql.DEFICIT_SLICES_SQL),
    (portfolio.regional_comparison, sql.REGIONAL_COMPARISON_SQL),
    (portfolio.contract_comparison, sql.CONTRACT_COMPARISON_SQL),
    (portfolio.cost_per_life_change, sql.COST_PER_LIFE_CHANGE_SQL),
    (portfolio.lives_change, sql.LIVES_CHANGE_SQL),
    (portfolio.cost_increases, sql.COST_INCREASES_SQL),
    (portfolio.growth_high_loss, sql.GROWTH_HIGH_LOSS_SQL),
    (portfolio.product_ranking, sql.PRODUCT_RANKING_SQL),
    (portfolio.region_ranking, sql.REGION_RANKING_SQL),
    (portfolio.contract_snapshot, sql.CONTRACT_SNAPSHOT_SQL),
    (portfolio.deficit_products, sql.DEFICIT_PRODUCTS_SQL),
    (portfolio.low_volume_products, sql.LOW_VOLUME_PRODUCTS_SQL),
    (portfolio.top_products_by_loss, sql.TOP_PRODUCTS_BY_LOSS_SQL),
    (portfolio.top_cost_alerts, sql.TOP_COST_ALERTS_SQL),
    (portfolio.top_growth_alerts, sql.TOP_GROWTH_ALERTS_SQL),
    (portfolio.check_top_slices, sql.CHECK_TOP_SLICES_SQL),
    (portfolio.check_contract_sample, sql.CHECK_CONTRACT_SAMPLE_SQL),
    (portfolio.moving_loss_ratio, sql.MOVING_LOSS_RATIO_SQL),
    (portfolio.reliability_flag, sql.RELIABILITY_FLAG_SQL),
    (portfolio.persistent_deficit, sql.PERSISTENT_DEFICIT_SQL),
    (portfolio.month_gap_report, sql.MONTH_GAP_REPORT_SQL),
    (portfolio.cleaning_audit, sql.CLEANING_AUDIT_SQL),
]


@pytest.mark.parametrize("job,reference", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, sf001, job, reference):
    cols, rows = duck_rows(reference, sf001)
    assert_same_rows(job(spark, sf001), cols, rows)


ODD_CASES = [c for c in CASES if c[0].__name__ in {
    "kpi_detail", "monthly_kpis", "product_monthly_kpis", "cost_per_life_change", "lives_change", "product_ranking",
    "top_cost_alerts", "top_growth_alerts", "deficit_slices", "cleaning_audit", "latest_month_rows",
}]


@pytest.mark.parametrize("job,reference", ODD_CASES, ids=[c[0].__name__ for c in ODD_CASES])
def test_job_matches_reference_sql_on_odd_tables(spark, job, reference):
    import os

    from tests.conftest import data_root

    folder = os.path.join(data_root(), "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables")
    cols, rows = duck_rows(reference, folder)
    assert_same_rows(job(spark, folder), cols, rows)
