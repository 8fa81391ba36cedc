"""Dashboard datasets: formatted monthly figures, headline cards and the JSON document."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carekpi.functions.formatting import format_count, format_money, format_percent, format_rate
from carekpi.operators import aggregates, reports, snapshot
from carekpi.plans.portfolio import load_clean_fact, monthly_kpis
from carekpi.session import cut_lineage, scratch_path

CARD_LABELS = ("Vidas", "Receita total", "Custo total", "Sinistralidade", "Margem operacional", "Frequencia")


def format_money_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue and cost as Brazilian money text."""
    return monthly_kpis(spark, tables_dir).select(
        "year_month",
        format_money("total_revenue").alias("revenue_text"),
        format_money("total_cost").alias("cost_text"),
    )


def format_percent_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly loss ratio and margin as percentage text."""
    return monthly_kpis(spark, tables_dir).select(
        "year_month",
        format_percent("loss_ratio_pct").alias("loss_ratio_text"),
        format_percent("margin_pct").alias("margin_text"),
    )


def format_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly lives as whole-number text with dot grouping."""
    return monthly_kpis(spark, tables_dir).select("year_month", format_count("total_lives").alias("lives_text"))


def format_rate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly utilisation as text with three decimals."""
    return monthly_kpis(spark, tables_dir).select(
        "year_month", format_rate("utilization_rate").alias("utilization_text")
    )


def headline_cards(fact: DataFrame) -> DataFrame:
    """Six formatted figures of the latest month, zero-filled; one row per card."""
    latest = aggregates.fill_missing_kpis(aggregates.monthly_kpis(snapshot.latest_month_rows(fact)))
    month = F.col("year_month")
    cards = [
        (format_count("total_lives"), F.concat(F.lit("Covered lives in "), month)),
        (format_money("total_revenue"), F.lit("Premium income of the month")),
        (format_money("total_cost"), F.lit("Cost of care of the month")),
        (format_percent("loss_ratio_pct"), F.lit("Cost as a share of premium income")),
        (format_percent("margin_pct"), F.lit("Premium income left after the cost of care")),
        (format_rate("utilization_rate"), F.lit("Members who used the plan per covered life")),
    ]
    structs = [
        F.struct(
            F.lit(i + 1).cast("int").alias("position"),
            F.lit(label).alias("label"),
            value.alias("value"),
            hint.alias("hint"),
        )
        for i, (label, (value, hint)) in enumerate(zip(CARD_LABELS, cards))
    ]
    return latest.select(F.inline(F.array(*structs)))


def headline_cards_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return headline_cards(load_clean_fact(spark, tables_dir))


def _sort_key(col: str, descending: bool) -> list[Column]:
    """Non-null struct fields whose ascending order is the wanted order, nulls last."""
    c = F.col(col)
    value = -c if descending else c
    return [c.isNull().alias(f"_{col}_null"), value.alias(f"_{col}_key")]


def json_records(df: DataFrame, order: Sequence[tuple[str, bool]]) -> DataFrame:
    """One row holding ``df`` as a JSON array of records in the given order.

    The rows are gathered by a partial aggregate and sorted inside the array;
    use it for bounded datasets (top-k lists, a month series, one month's
    rankings).
    """
    keys = [k for col, desc in order for k in _sort_key(col, desc)]
    record = F.struct(*[F.col(c) for c in df.columns])
    items = df.select(F.struct(*keys, record.alias("_r")).alias("_i"))
    collected = items.agg(F.array_sort(F.collect_list("_i")).alias("_a"))
    return collected.select(
        F.to_json(F.transform("_a", lambda x: x["_r"]), {"ignoreNullFields": "false"}).alias("json")
    )


def json_scalar(value: Column) -> Column:
    """A single value as JSON text (a quoted, escaped string; ``null`` for null)."""
    return F.regexp_extract(F.to_json(F.array(value), {"ignoreNullFields": "false"}), r"^\[(.*)\]$", 1)


def dashboard_cells(fact: DataFrame) -> DataFrame:
    """The fact summed by month, plan, region and contract type, under its own column names, and stored.

    All figures of the dashboard are sums over these cells, so the fact is read once.
    """
    sums = [F.sum(c).alias(c) for c in ("lives", "revenue", "cost", "users", "procedures")]
    return cut_lineage(fact.groupBy("year_month", "product", "region", "contract_type").agg(*sums))


def dashboard_report_json(fact: DataFrame, source_name: str) -> DataFrame:
    """One row, one column ``document``: the whole dashboard payload as JSON."""
    fact = dashboard_cells(fact)
    product_months = aggregates.product_monthly_kpis(fact)
    ranking = reports.product_ranking(fact)
    latest = snapshot.latest_month(fact).select(json_scalar(F.col("latest_month")).alias("json"))
    source = latest.select(json_scalar(F.lit(source_name)).alias("json"))
    sections = [
        ("latest_month", latest),
        ("source", source),
        ("cards", json_records(headline_cards(fact), [("position", False)])),
        ("monthly", json_records(aggregates.fill_missing_kpis(aggregates.monthly_kpis(fact)), [("year_month", False)])),
        ("product_ranking", json_records(ranking, [("loss_ratio_pct", True), ("product", False)])),
        ("region_ranking", json_records(reports.region_ranking(fact), [("loss_ratio_pct", True), ("region", False)])),
        ("contract_snapshot", json_records(reports.contract_snapshot(fact), [("contract_type", False)])),
        ("deficit_products", json_records(reports.deficit_products(ranking), [("loss_ratio_pct", True), ("product", False)])),
        ("low_volume_products", json_records(
            reports.low_volume_products(ranking), [("total_lives", False), ("loss_ratio_pct", True), ("product", False)])),
        ("top_cost_alerts", json_records(
            reports.top_cost_alerts(product_months), [("cost_change_pct", True), ("product", False), ("year_month", False)])),
        ("top_growth_alerts", json_records(
            reports.top_growth_alerts(product_months), [("loss_ratio_pct", True), ("product", False), ("year_month", False)])),
    ]
    parts = None
    for i, (name, df) in enumerate(sections):
        part = df.select(F.lit(i).alias("_pos"), F.lit(name).alias("_name"), F.col("json"))
        parts = part if parts is None else parts.unionByName(part)
    members = F.transform(
        F.array_sort(F.collect_list(F.struct("_pos", "_name", "json"))),
        lambda x: F.concat(F.lit('"'), x["_name"], F.lit('":'), F.coalesce(x["json"], F.lit("null"))),
    )
    return parts.agg(F.concat(F.lit("{"), F.array_join(members, ","), F.lit("}")).alias("document"))


def dashboard_report_json_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the dashboard document as one UTF-8 JSON file and return it read back (column ``document``)."""
    path = scratch_path(spark, "dashboard_json")
    export_report_json(dashboard_report_json(load_clean_fact(spark, tables_dir), "plan_movements"), path)
    return spark.read.text(path, wholetext=True).withColumnRenamed("value", "document")


def export_report_json(document: DataFrame, path: str) -> None:
    """Write the one-row document as a single UTF-8 text file (non-ASCII kept)."""
    document.coalesce(1).write.mode("overwrite").text(path)
