"""Portfolio KPI jobs over a folder of landed tables.

Each function takes ``(spark, tables_dir)``, reads the landed movement rows,
cleans them into the monthly fact (a narrow, shuffle-free projection fused
into the scan) and returns the requested result as a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carekpi.operators import aggregates, reports, snapshot, trends
from carekpi.operators.cleaning import clean_columns, clean_fact
from carekpi.sources.tables import plan_movements


def load_clean_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 15-column clean fact of all landed movement rows."""
    return clean_fact(plan_movements(spark, tables_dir))


def aggregate_kpis(spark: SparkSession, tables_dir: str, keys=("vertical", "state")) -> DataFrame:
    """Totals and KPIs for chosen keys (line of business and state by default)."""
    return aggregates.aggregate_kpis(load_clean_fact(spark, tables_dir), list(keys))


def row_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each fact row with its own five KPIs."""
    return aggregates.row_kpis(load_clean_fact(spark, tables_dir))


def _as_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as a temporary SQL view for ad hoc queries and return it."""
    df.createOrReplaceTempView(name)
    return df


def kpi_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detail view by month and full slice, also registered as view ``kpi_detail``."""
    return _as_view(aggregates.kpi_detail(load_clean_fact(spark, tables_dir)), "kpi_detail")


def region_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month and region summary, also registered as view ``region_summary``."""
    return _as_view(aggregates.region_summary(load_clean_fact(spark, tables_dir)), "region_summary")


def contract_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month and contract-type summary, also registered as view ``contract_summary``."""
    return _as_view(aggregates.contract_summary(load_clean_fact(spark, tables_dir)), "contract_summary")


def monthly_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregates.monthly_kpis(load_clean_fact(spark, tables_dir))


def product_monthly_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregates.product_monthly_kpis(load_clean_fact(spark, tables_dir))


def region_monthly_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregates.region_monthly_kpis(load_clean_fact(spark, tables_dir))


def contract_monthly_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregates.contract_monthly_kpis(load_clean_fact(spark, tables_dir))


def loss_ratio_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregates.loss_ratio_by_product(load_clean_fact(spark, tables_dir))


def monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregates.monthly_trend(aggregates.kpi_detail(load_clean_fact(spark, tables_dir)))


def fill_missing_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregates.fill_missing_kpis(product_monthly_kpis(spark, tables_dir))


def round_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.round_report(product_monthly_kpis(spark, tables_dir))


def dashboard_grain_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregates.dashboard_grain_cube(load_clean_fact(spark, tables_dir))


def latest_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshot.latest_month(load_clean_fact(spark, tables_dir))


def latest_month_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshot.latest_month_rows(load_clean_fact(spark, tables_dir))


def indicator_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.indicator_report(aggregates.kpi_detail(load_clean_fact(spark, tables_dir)))


def low_volume_slices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.low_volume_slices(aggregates.kpi_detail(load_clean_fact(spark, tables_dir)))


def deficit_slices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.deficit_slices(aggregates.kpi_detail(load_clean_fact(spark, tables_dir)))


def regional_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.regional_comparison(aggregates.region_summary(load_clean_fact(spark, tables_dir)))


def contract_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.contract_comparison(aggregates.contract_summary(load_clean_fact(spark, tables_dir)))


def cost_per_life_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.cost_per_life_change(product_monthly_kpis(spark, tables_dir))


def lives_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.lives_change(product_monthly_kpis(spark, tables_dir))


def cost_increases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.cost_increases(cost_per_life_change(spark, tables_dir))


def growth_high_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.growth_high_loss(lives_change(spark, tables_dir))


def product_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.product_ranking(load_clean_fact(spark, tables_dir))


def region_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.region_ranking(load_clean_fact(spark, tables_dir))


def contract_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.contract_snapshot(load_clean_fact(spark, tables_dir))


def deficit_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.deficit_products(product_ranking(spark, tables_dir))


def low_volume_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.low_volume_products(product_ranking(spark, tables_dir))


def top_products_by_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_products_by_loss(load_clean_fact(spark, tables_dir))


def top_cost_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_cost_alerts(product_monthly_kpis(spark, tables_dir))


def top_growth_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_growth_alerts(product_monthly_kpis(spark, tables_dir))


def check_top_slices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.check_top_slices(load_clean_fact(spark, tables_dir), aggregates.kpi_detail)


def check_contract_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.check_contract_sample(aggregates.contract_summary(load_clean_fact(spark, tables_dir)))


def moving_loss_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.moving_loss_ratio(product_monthly_kpis(spark, tables_dir))


def reliability_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.reliability_flag(product_monthly_kpis(spark, tables_dir))


def persistent_deficit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.persistent_deficit(product_monthly_kpis(spark, tables_dir))


def month_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.month_gap_report(product_monthly_kpis(spark, tables_dir))


def cost_trend_slope(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.cost_trend_slope(product_monthly_kpis(spark, tables_dir))


def cleaning_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    from carekpi.operators.cleaning import cleaning_audit as audit

    return audit(plan_movements(spark, tables_dir))


def typed_movements(spark: SparkSession, tables_dir: str, keep=("source_file", "source_row")) -> DataFrame:
    """Every landed row, typed and normalised, no-movement rows included and flagged (``_no_movement``)."""
    return clean_columns(plan_movements(spark, tables_dir), tuple(keep), flag=True)
