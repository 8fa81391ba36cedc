"""Incremental refresh of the stored fact by month partitions.

Newly landed movement files are cleaned and appended to a landed table kept
partitioned by accounting month.  Every month that the batch's kept rows
touch is then rebuilt from all rows landed so far for that month and written
with dynamic partition overwrite, so late rows rewrite their own (older)
month and untouched months' files are left as they are.  A batch whose files
were already landed adds nothing, so applying it again changes nothing.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carekpi.operators.cleaning import clean_columns
from carekpi.plans.loads import clustered_by_month, read_fact_table, write_fact_table
from carekpi.schema import FACT_COLUMNS, FACT_SCHEMA
from carekpi.session import cut_lineage, scratch_path
from carekpi.sources.tables import plan_movements

log = logging.getLogger(__name__)


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def month_filter(months: list, column: str = "year_month") -> Column:
    """Null-safe membership test over a bounded list of months."""
    values = [m for m in months if m is not None]
    cond = F.col(column).isin(values) if values else F.lit(False)
    if any(m is None for m in months):
        cond = cond | F.col(column).isNull()
    return cond


def landed_schema_columns() -> list[str]:
    return ["source_file", "source_row", *FACT_COLUMNS, "_no_movement"]


def refresh_months(raw_batch: DataFrame, landed_path: str, fact_path: str) -> list:
    """Land one batch of whole source files and rebuild the months its kept rows touch.

    The batch's rows go to a folder named after its files.  Its files count as landed only once the months are rebuilt:
    a batch that was stopped in between is done again in full, and replaces what it had written.  Returns the list of
    rebuilt months.
    """
    spark = raw_batch.sparkSession
    rows_path, done_path = f"{landed_path}/rows", f"{landed_path}/done"
    typed = clean_columns(raw_batch, keep=("source_file", "source_row"), flag=True)
    done = spark.read.schema("source_file string, batch string").parquet(done_path) if _path_exists(spark, done_path) else None
    if done is not None:
        typed = typed.join(done.select("source_file"), "source_file", "left_anti")
    batch = cut_lineage(typed.select(*landed_schema_columns()))
    files = batch.select("source_file").distinct()
    known = files.agg(F.count("*").alias("n"), F.sum(F.xxhash64("source_file").cast("decimal(38,0)")).alias("h")).first()
    if not known.n:
        return []
    name = f"{known.n}_{known.h}"
    touched = [r[0] for r in batch.where(~F.col("_no_movement")).select("year_month").distinct().collect()]
    clustered_by_month(batch, landed_schema_columns()).write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).partitionBy("year_month").parquet(f"{rows_path}/batch={name}")
    if touched:
        landed = spark.read.schema(T.StructType([*batch.schema.fields, T.StructField("batch", T.StringType())])).parquet(rows_path)
        whole = F.col("batch") == name
        if done is not None:
            whole = whole | F.col("batch").isin([r[0] for r in done.select("batch").distinct().collect()])
        rebuilt = landed.where(whole & month_filter(touched) & ~F.col("_no_movement")).select(
            *[F.col(f.name).cast(f.dataType) for f in FACT_SCHEMA.fields]
        )
        write_fact_table(rebuilt, fact_path, dynamic=True)
    files.coalesce(1).write.mode("overwrite").parquet(f"{done_path}/batch={name}")
    log.info("rebuilt months %s", sorted(touched, key=lambda m: (m is None, m)))
    return touched


def file_batches(movements: DataFrame, batches: int) -> list[DataFrame]:
    """Split landed movements into ``batches`` groups of whole source files."""
    bucket = F.pmod(F.xxhash64("source_file"), F.lit(batches))
    return [movements.where(bucket == i) for i in range(batches)]


def month_partition_upsert(spark: SparkSession, tables_dir: str, batches: int = 4) -> DataFrame:
    """Replay all landed files in batches of whole files, refreshing touched months each time."""
    root = scratch_path(spark, "month_upsert")
    landed, fact = f"{root}/landed", f"{root}/fact"
    for batch in file_batches(plan_movements(spark, tables_dir), batches):
        refresh_months(batch, landed, fact)
    return read_fact_table(spark, fact)
