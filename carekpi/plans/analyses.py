"""Diagnostic and audit jobs over a folder of landed tables: (spark, tables_dir) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carekpi.operators import aggregates, audits, cost_sketches, diagnostics, level_shifts, loss_ratios, misspellings
from carekpi.plans.portfolio import load_clean_fact, typed_movements
from carekpi.session import scratch_path
from carekpi.sources.tables import plan_movements


def deficit_per_life(spark: SparkSession, tables_dir: str) -> DataFrame:
    fact = load_clean_fact(spark, tables_dir)
    return diagnostics.deficit_per_life(aggregates.product_monthly_kpis(fact))


def contract_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diagnostics.contract_mix(load_clean_fact(spark, tables_dir))


def regional_diagnosis(spark: SparkSession, tables_dir: str) -> DataFrame:
    fact = load_clean_fact(spark, tables_dir)
    return diagnostics.regional_diagnosis(aggregates.region_monthly_kpis(fact), aggregates.monthly_kpis(fact))


def growth_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diagnostics.growth_by_region(load_clean_fact(spark, tables_dir))


def cost_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diagnostics.cost_outliers(load_clean_fact(spark, tables_dir))


def cost_quartiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diagnostics.cost_quartiles_approx(load_clean_fact(spark, tables_dir))


def yearly_cost_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles of row cost per plan in the last twelve months and the twelve before, from stored monthly sketches."""
    path = scratch_path(spark, "cost_sketches")
    cost_sketches.store_cost_sketches(load_clean_fact(spark, tables_dir), path)
    return cost_sketches.yearly_cost_quartiles(cost_sketches.read_cost_sketches(spark, path))


def cost_outliers_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diagnostics.cost_outliers_approx(load_clean_fact(spark, tables_dir))


def plan_city_footprint_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diagnostics.plan_city_footprint_approx(load_clean_fact(spark, tables_dir))


def duplicate_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.duplicate_file_audit(plan_movements(spark, tables_dir))


def late_row_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    from carekpi.operators.cleaning import drop_no_movement

    return audits.late_row_report(drop_no_movement(typed_movements(spark, tables_dir, keep=("source_file",))))


def text_variant_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.text_variant_audit(plan_movements(spark, tables_dir))


def state_region_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.state_region_conflicts(load_clean_fact(spark, tables_dir))


def grain_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the dashboard's grains, as their own jobs compute them, add up to the fact in every month."""
    fact = load_clean_fact(spark, tables_dir)
    grains = {
        "detail": aggregates.kpi_detail(fact, exact=True),
        "product": aggregates.product_monthly_kpis(fact, exact=True),
        "region": aggregates.region_monthly_kpis(fact, exact=True),
        "contract": aggregates.contract_monthly_kpis(fact, exact=True),
    }
    return audits.grain_reconciliation(fact, grains)


def loss_ratio_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next month's loss ratio per plan (exponentially weighted ratio of sums)."""
    from carekpi.operators.trends import loss_ratio_forecast as forecast

    return forecast(aggregates.product_monthly_kpis(load_clean_fact(spark, tables_dir)))


def month_partition_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    from carekpi.plans.incremental import month_partition_upsert as upsert

    return upsert(spark, tables_dir)


def forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out accuracy of the loss-ratio forecast per plan, against the naive previous-month forecast."""
    from carekpi.operators.trends import forecast_backtest as backtest

    return backtest(aggregates.product_monthly_kpis(load_clean_fact(spark, tables_dir)))


def cost_per_user_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per plan and month: cost per using member and utilisation, with their month-over-month changes."""
    from carekpi.operators.trends import cost_per_user_trend as trend

    return trend(aggregates.product_monthly_kpis(load_clean_fact(spark, tables_dir)))


def plan_lives_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lives gained and lost per plan between consecutive observed months, by region and contract type."""
    return diagnostics.plan_lives_flow(load_clean_fact(spark, tables_dir))


def mix_adjusted_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group and individual contracts per month, compared over the same mix of regions and plans."""
    return diagnostics.mix_adjusted_contracts(load_clean_fact(spark, tables_dir))


def credible_loss_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loss ratio per plan, drawn towards the portfolio's where the plan has little data."""
    return loss_ratios.credible_loss_ratio(aggregates.product_monthly_kpis(load_clean_fact(spark, tables_dir)))


def loss_ratio_change_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each plan's monthly change in loss ratio, split into mix of members, price and cost of care."""
    return loss_ratios.loss_ratio_change_drivers(load_clean_fact(spark, tables_dir))


def deficit_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The broadest parts of the portfolio that lose money each month."""
    return loss_ratios.deficit_segments(load_clean_fact(spark, tables_dir))


def cost_level_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months in which a plan's cost per life moved to a new lasting level."""
    return level_shifts.cost_level_shifts(aggregates.product_monthly_kpis(load_clean_fact(spark, tables_dir)))


def misspelt_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Misspelt city and plan names with the usual name each stands for."""
    return misspellings.misspelt_names(load_clean_fact(spark, tables_dir))
