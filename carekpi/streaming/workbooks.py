"""Continuous landing of inbox workbooks, each file exactly once.

Arriving workbook records (one row per file, as listed by the inbox scanner)
are read as a file stream; the streaming source's checkpointed log gives each
arrival to exactly one micro-batch.  ``foreachBatch`` decodes the batch's
workbooks from their cells and writes them to the batch's own folder of the
landed table with overwrite, so a batch replayed after a failure replaces its
own output instead of adding to it.  File ids landed by other batches are
skipped, so a re-delivered file is never landed twice.  Cells and landed rows are
read within the range of the batch's file ids only, which Parquet statistics serve.
A batch takes many workbooks at once: its joins and writes cost about the same for one as for hundreds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carekpi.plans.incremental import _path_exists
from carekpi.session import cut_lineage
from carekpi.sources.workbooks import read_workbooks

WORKBOOK_FILE_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("modified_at", T.TimestampNTZType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("date_1904", T.BooleanType()),
        T.StructField("sheet_names", T.ArrayType(T.StringType())),
    ]
)


def land_workbooks(
    spark: SparkSession,
    arrivals_dir: str,
    cells: DataFrame,
    landed_path: str,
    checkpoint: str,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Land every arrival available now, then stop; rerunning resumes where it stopped.

    Returns the landed table read back.
    """
    arrivals = (
        spark.readStream.schema(WORKBOOK_FILE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(arrivals_dir)
    )

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        files = cut_lineage(batch.dropDuplicates(["file_id"]))
        ends = files.agg(F.min("file_id").alias("first"), F.max("file_id").alias("last")).first()
        near = lambda column: F.col(column).between(ends["first"], ends["last"])
        if _path_exists(session, landed_path):
            # A replayed batch must not take its own earlier output for files that others landed.
            landed = session.read.schema("_file_id long, batch long").parquet(landed_path)
            done = landed.where((F.col("batch") != batch_id) & near("_file_id")).select("_file_id").distinct()
            files = cut_lineage(files.join(done, files["file_id"] == done["_file_id"], "left_anti"))
        decoded = read_workbooks(files, cells.where(near("file_id")).join(files.select("file_id"), "file_id", "left_semi"), keep_file_id=True)
        rows = decoded.withColumnRenamed("file_id", "_file_id")
        rows.write.mode("overwrite").parquet(f"{landed_path}/batch={batch_id}")

    query = (
        arrivals.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_landed(spark, landed_path)


def read_landed(spark: SparkSession, landed_path: str) -> DataFrame:
    cols = [
        "file_name", "row_num", "period_date", "contract_type", "vertical", "city", "state", "region", "product",
        "lives", "revenue", "cost", "users", "procedures",
    ]
    return spark.read.parquet(landed_path).select(*cols)
