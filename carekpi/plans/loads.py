"""Loading and storing the clean fact: month-partitioned table, views, audits and load checks."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carekpi.operators import aggregates, reports
from carekpi.operators.cleaning import clean_columns
from carekpi.plans.portfolio import load_clean_fact
from carekpi.schema import FACT_COLUMNS, FACT_SCHEMA
from carekpi.session import scratch_path
from carekpi.sources.tables import plan_movements

log = logging.getLogger(__name__)

# Rows of a month are sorted by these before writing, so Parquet min/max
# statistics let filters on them skip row groups.
LAYOUT_SORT = ("product", "region", "contract_type")


def clustered(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Range-partition rows on ``columns`` and a tie-breaker, and sort them.

    With the column that a table is partitioned by first, each task writes one
    or two folders, and neither a big month nor a hot plan lands in a single
    task: the tie-breaker splits runs of equal keys across ranges.
    """
    keys = [F.col(c).asc_nulls_last() for c in columns]
    tagged = rows.withColumn("_tie", F.xxhash64(F.spark_partition_id(), F.monotonically_increasing_id()))
    return tagged.repartitionByRange(*keys, F.col("_tie")).sortWithinPartitions(*keys).drop("_tie")


def clustered_by_month(fact: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Fact rows clustered by month, plan, region and contract type."""
    return clustered(fact.select(*(columns or FACT_COLUMNS)), ("year_month", *LAYOUT_SORT))


def write_fact_table(fact: DataFrame, path: str, mode: str = "overwrite", dynamic: bool = False) -> None:
    """Store the fact as Parquet partitioned by ``year_month``.

    ``overwrite`` replaces the whole table, or with ``dynamic`` only the months
    present in ``fact``; ``ignore`` creates it only if absent.
    """
    # Said every time, since sessions may have either as their default.
    kind = "dynamic" if dynamic else "static"
    clustered_by_month(fact).write.mode(mode).option("partitionOverwriteMode", kind).partitionBy("year_month").parquet(path)


def read_fact_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored fact back with its declared schema (``year_month`` stays text)."""
    return spark.read.schema(FACT_SCHEMA).parquet(path).select(*FACT_COLUMNS)


def register_views(fact: DataFrame) -> None:
    """(Re)create the three SQL views of the detail, regional and contract summaries."""
    aggregates.kpi_detail(fact).createOrReplaceTempView("kpi_detail")
    aggregates.region_summary(fact).createOrReplaceTempView("region_summary")
    aggregates.contract_summary(fact).createOrReplaceTempView("contract_summary")


@dataclass
class LoadReport:
    rows_read: int
    rows_dropped: int
    rows_kept: int
    stored_rows: int
    top_slices: list
    contract_sample: list


def load_clean_fact_table(spark: SparkSession, movements: DataFrame, path: str) -> tuple[DataFrame, LoadReport]:
    """Clean landed movements, replace the stored table, register views and run the load checks.

    The cleaning counts come from a pass of their own, which reads two columns: the write samples its input before it
    sorts it, so that counts taken on the way would hold rows twice.
    """
    typed = clean_columns(movements, flag=True)
    counts = typed.agg(F.count(F.lit(1)).alias("rows_read"), F.count_if(F.col("_no_movement")).alias("rows_dropped")).first()
    write_fact_table(typed.where(~F.col("_no_movement")).drop("_no_movement"), path)
    stored = read_fact_table(spark, path)
    register_views(stored)
    stored_rows = stored.count()
    top = reports.check_top_slices(stored, aggregates.kpi_detail).collect()
    sample = reports.check_contract_sample(aggregates.contract_summary(stored)).collect()
    report = LoadReport(
        rows_read=counts["rows_read"],
        rows_dropped=counts["rows_dropped"],
        rows_kept=counts["rows_read"] - counts["rows_dropped"],
        stored_rows=stored_rows,
        top_slices=[r.asDict() for r in top],
        contract_sample=[r.asDict() for r in sample],
    )
    log.info("clean fact load: %s", report)
    return stored, report


def clean_fact_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean all landed rows into a fresh month-partitioned table and return it read back."""
    stored, _ = load_clean_fact_table(spark, plan_movements(spark, tables_dir), scratch_path(spark, "clean_fact"))
    return stored


def stored_fact(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """The stored fact at path ``table``; without one, the clean fact is written to a fresh table first."""
    if table:
        return read_fact_table(spark, table)
    path = scratch_path(spark, "clean_fact")
    write_fact_table(load_clean_fact(spark, tables_dir), path)
    return read_fact_table(spark, path)


def loaded_row_count(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Row count of the stored fact table, read back from storage."""
    return stored_fact(spark, tables_dir, table).agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))


def check_first_months(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Portfolio loss ratio of the five earliest months of the stored table."""
    return reports.check_first_months(stored_fact(spark, tables_dir, table))
