"""Data-quality audits of the landed movements and the clean fact.

Every audit is a two-level aggregation (first to the distinct values, then
to the report grain), so map-side combining shrinks the data before any
shuffle and no group's members are ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carekpi.functions.text import normalize_text
from carekpi.schema import RAW_TEXT_COLUMNS


def duplicate_file_audit(movements: DataFrame) -> DataFrame:
    """Landed files whose sheet rows appear more than once (such as files landed twice)."""
    per_row = movements.groupBy("source_file", "source_row").agg(F.count(F.lit(1)).alias("_copies"))
    per_file = per_row.groupBy("source_file").agg(
        F.sum("_copies").cast("bigint").alias("rows"), F.count(F.lit(1)).cast("bigint").alias("distinct_rows")
    )
    return per_file.withColumn("repeated_rows", F.col("rows") - F.col("distinct_rows")).where(
        F.col("repeated_rows") > 0
    )


def file_month(source_file: str = "source_file"):
    """The ``yyyy-MM`` delivery month in a ``landing/yyyy-MM/...`` path, or null."""
    m = F.regexp_extract(F.col(source_file), r"landing/(\d{4}-\d{2})/", 1)
    return F.when(m != "", m)


def late_row_report(typed_with_source: DataFrame) -> DataFrame:
    """Kept rows whose accounting month precedes the month of the file that delivered them."""
    late = typed_with_source.withColumn("file_month", file_month()).where(
        F.col("year_month").isNotNull() & (F.col("year_month") < F.col("file_month"))
    )
    return late.groupBy("file_month", F.col("year_month").alias("period_month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.sum("lives").cast("bigint").alias("total_lives"),
        F.sum("revenue").cast("double").alias("total_revenue"),
        F.sum("cost").cast("double").alias("total_cost"),
    )


def text_variant_audit(movements: DataFrame) -> DataFrame:
    """Raw spellings that cleaning merges into one value, per raw text column."""
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw")) for c in RAW_TEXT_COLUMNS])
    )
    long = movements.select(pairs.alias("_p")).select("_p.column_name", "_p.raw").where(F.col("raw").isNotNull())
    per_spelling = long.groupBy("column_name", "raw").agg(F.count(F.lit(1)).alias("_rows"))
    per_value = per_spelling.withColumn("clean_value", normalize_text(F.col("raw"))).groupBy(
        "column_name", "clean_value"
    ).agg(F.count(F.lit(1)).cast("int").alias("spellings"), F.sum("_rows").cast("bigint").alias("rows"))
    return per_value.where(F.col("spellings") > 1)


def state_region_conflicts(fact: DataFrame) -> DataFrame:
    """States recorded under two or more regions, with the row count of each pair."""
    pairs = fact.where(F.col("state").isNotNull() & F.col("region").isNotNull()).groupBy("state", "region").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows")
    )
    per_state = Window.partitionBy("state")
    return pairs.withColumn("_regions", F.count(F.lit(1)).over(per_state)).where(F.col("_regions") >= 2).drop(
        "_regions"
    )


def grain_reconciliation(fact: DataFrame, grains: dict[str, DataFrame]) -> DataFrame:
    """Per month: the fact's totals, and whether every grain's rows add up to them.

    Money is compared in cents (as decimals); a null sum equals only a null sum.
    """
    cents = "decimal(38,2)"
    base = fact.groupBy("year_month").agg(
        F.sum("lives").cast("bigint").alias("total_lives"),
        F.sum("revenue").cast(cents).alias("_rev"),
        F.sum("cost").cast(cents).alias("_cost"),
    ).withColumn("grain", F.lit("fact"))
    parts = [base.select("grain", "year_month", "total_lives", "_rev", "_cost")]
    for name, df in grains.items():
        parts.append(
            df.groupBy("year_month").agg(
                F.sum("total_lives").cast("bigint").alias("total_lives"),
                F.sum(F.col("total_revenue").cast(cents)).cast(cents).alias("_rev"),
                F.sum(F.col("total_cost").cast(cents)).cast(cents).alias("_cost"),
            ).select(F.lit(name).alias("grain"), "year_month", "total_lives", "_rev", "_cost")
        )
    tall = parts[0]
    for p in parts[1:]:
        tall = tall.unionByName(p)

    def pick(grain: str, col: str):
        return F.max(F.when(F.col("grain") == grain, F.col(col)))

    aggs = []
    for g in ["fact", *grains]:
        aggs += [
            F.count_if(F.col("grain") == g).alias(f"{g}__n"),
            pick(g, "total_lives").alias(f"{g}__lives"),
            pick(g, "_rev").alias(f"{g}__rev"),
            pick(g, "_cost").alias(f"{g}__cost"),
        ]
    wide = tall.groupBy("year_month").agg(*aggs)
    checks = [
        (F.col(f"{g}__n") == 1)
        & F.col(f"{g}__lives").eqNullSafe(F.col("fact__lives"))
        & F.col(f"{g}__rev").eqNullSafe(F.col("fact__rev"))
        & F.col(f"{g}__cost").eqNullSafe(F.col("fact__cost"))
        for g in grains
    ]
    consistent = checks[0]
    for c in checks[1:]:
        consistent = consistent & c
    return wide.select(
        "year_month",
        F.col("fact__lives").alias("total_lives"),
        F.col("fact__rev").cast("double").alias("total_revenue"),
        F.col("fact__cost").cast("double").alias("total_cost"),
        consistent.alias("consistent"),
    )
