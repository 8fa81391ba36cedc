"""CSV export of the clean fact, all-or-nothing bulk load, line-level conformance and round trip."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carekpi.plans.loads import read_fact_table, write_fact_table
from carekpi.plans.portfolio import load_clean_fact
from carekpi.schema import FACT_COLUMNS, FACT_SCHEMA, TEXT_LIMITS
from carekpi.session import cut_lineage, scratch_path, spread
from carekpi.sources.csv_lines import data_lines, parse_fact_fields, parse_fact_lines
from carekpi.sources.tables import export_lines

log = logging.getLogger(__name__)

# Writer options: header line, quotes only where needed with inner quotes
# doubled, nothing trimmed, null as an empty field, empty text as "".
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "escapeQuotes": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
    "lineSep": "\n",
}


# Files with quoted line breaks are read by one task each, so none should be large.
FILE_RECORDS = 1_000_000


class CsvLoadError(ValueError):
    """A bulk load found invalid lines and loaded nothing."""


def export_csv(fact: DataFrame, path: str) -> None:
    """Write the 15 fact columns in fixed order as CSV files of bounded size, one header line per file."""
    fact.select(*FACT_COLUMNS).write.mode("overwrite").option("maxRecordsPerFile", FILE_RECORDS).options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv_fields(spark: SparkSession, path: str) -> DataFrame:
    """The records of exported CSV files, header lines dropped: the 15 columns as text, unquoted.

    ``_fields`` is 0 for a record that does not have 15 fields.  Quoted line breaks stay in their field.
    """
    marker = "\uffff" * 2  # tells an empty text from a null while reading; no text holds these non-characters
    options = CSV_WRITE_OPTIONS | {"multiLine": "true", "emptyValue": marker, "columnNameOfCorruptRecord": "_broken"}
    schema = ", ".join(f"{c} string" for c in (*FACT_COLUMNS, "_broken"))
    texts = [F.when(F.col(c) == marker, "").otherwise(F.col(c)).alias(c) for c in FACT_COLUMNS]
    fields = F.when(F.col("_broken").isNull(), len(FACT_COLUMNS)).otherwise(0)
    return spark.read.schema(schema).options(**options).csv(path).select(*texts, fields.alias("_fields"))


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """The records of exported CSV files as they are written (column ``line``), header lines dropped."""
    return read_csv_fields(spark, path).select(F.to_csv(F.struct(*FACT_COLUMNS), CSV_WRITE_OPTIONS).alias("line"))


def csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the clean fact to fresh CSV files and return the data lines read back."""
    path = scratch_path(spark, "csv_export")
    export_csv(load_clean_fact(spark, tables_dir), path)
    return read_csv_lines(spark, path)


def conform_lines(lines: DataFrame) -> DataFrame:
    """Every data line with its verdict, reasons and (if accepted) typed values.

    Lines without a ``line_no``, as :func:`read_csv_lines` returns them, are all data.
    """
    return parse_fact_lines(data_lines(lines) if "line_no" in lines.columns else lines)


def load_checked(checked: DataFrame, target_path: str) -> DataFrame:
    """Load checked records into the fact table at ``target_path``, all or nothing.

    The target is first created empty.  Only if no record is invalid is the table written, so a failed load leaves it
    empty.  Records are checked once, stored, and then counted and written.  Raises :class:`CsvLoadError` on any invalid one.
    """
    spark = checked.sparkSession
    write_fact_table(spark.createDataFrame([], FACT_SCHEMA), target_path)
    checked = cut_lineage(checked.select("accepted", *FACT_COLUMNS))
    invalid = checked.where(~F.col("accepted")).count()
    if invalid:
        raise CsvLoadError(f"{invalid} invalid data lines; nothing loaded")
    write_fact_table(checked.select(*FACT_COLUMNS), target_path)
    loaded = read_fact_table(spark, target_path)
    log.info("bulk load: %d rows loaded", loaded.count())
    return loaded


def import_csv(lines: DataFrame, target_path: str) -> DataFrame:
    """Load export lines into the fact table at ``target_path``, all or nothing; see :func:`load_checked`."""
    return load_checked(conform_lines(lines), target_path)


def csv_bulk_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all export lines; on any invalid line the load fails and the (empty) table is returned."""
    target = scratch_path(spark, "csv_bulk_load")
    try:
        return import_csv(export_lines(spark, tables_dir), target)
    except CsvLoadError as err:
        log.warning("bulk load failed: %s", err)
        return read_fact_table(spark, target)


def conform_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check every export data line; accepted rows go to a fact table, rejected ones to quarantine."""
    root = scratch_path(spark, "conform_schema")
    checked = conform_lines(export_lines(spark, tables_dir))
    checked.write.mode("overwrite").parquet(f"{root}/checked")
    stored = spark.read.parquet(f"{root}/checked")
    write_fact_table(stored.where(F.col("accepted")).select(*FACT_COLUMNS), f"{root}/fact")
    stored.where(~F.col("accepted")).select("file_name", "line_no", "violations").write.mode("overwrite").parquet(
        f"{root}/quarantine"
    )
    return stored


def fits_fact_table() -> Column:
    """Whether a fact row has a period and texts within the lengths of the relational table."""
    fits = F.col("period_date").isNotNull()
    for name, limit in TEXT_LIMITS.items():
        fits = fits & F.coalesce(F.length(name) <= limit, F.lit(True))
    return fits


def csv_fact_transfer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carry the clean fact into the fact table through CSV files; rows that the table cannot hold go to quarantine."""
    root = scratch_path(spark, "csv_transfer")
    fact = cut_lineage(load_clean_fact(spark, tables_dir))  # cleaned once for both outputs
    export_csv(fact.where(fits_fact_table()), f"{root}/csv")
    fact.where(~fits_fact_table()).write.parquet(f"{root}/quarantine")
    exported = read_csv_fields(spark, f"{root}/csv")
    loaded = load_checked(parse_fact_fields(exported), f"{root}/fact")
    quarantined = spark.read.parquet(f"{root}/quarantine")
    log.info("exported %d, loaded %d, quarantined %d rows", exported.count(), loaded.count(), quarantined.count())
    return loaded


def csv_round_trip_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the clean fact, read it back by position, and compare the two as multisets."""
    fact = load_clean_fact(spark, tables_dir)
    path = scratch_path(spark, "csv_round_trip")
    export_csv(fact, path)
    # The export must be lossless for every fact row, including rows the
    # relational limits would refuse (no period, over-long text), so values are
    # parsed without those limits and compared exactly; only a line that does
    # not split into the 15 fields counts as unreadable.
    back = parse_fact_fields(read_csv_fields(spark, path), null_rejected=False).withColumn(
        "accepted", ~F.array_contains("violations", "field_count")
    )
    written = fact.select(*FACT_COLUMNS, F.lit(1).alias("_w"), F.lit(0).alias("_r"), F.lit(0).alias("_bad"))
    read = back.select(
        *FACT_COLUMNS, F.lit(0).alias("_w"), F.lit(1).alias("_r"), F.when(F.col("accepted"), 0).otherwise(1).alias("_bad")
    )
    # One grouping over both sides: every distinct row must occur equally often
    # on each side.  Nearly all rows differ, so they are spread before they are
    # grouped: a task then holds a bounded number, not those of a whole file.
    per_row = spread(written.unionByName(read), 2 * fact.count(), *FACT_COLUMNS).groupBy(*FACT_COLUMNS).agg(
        F.sum("_w").alias("_w"), F.sum("_r").alias("_r"), F.sum("_bad").alias("_bad")
    )
    return per_row.agg(
        F.coalesce(F.sum("_w"), F.lit(0)).cast("bigint").alias("rows_written"),
        F.coalesce(F.sum("_r"), F.lit(0)).cast("bigint").alias("rows_read"),
        (F.count_if((F.col("_w") != F.col("_r")) | (F.col("_bad") > 0)) == 0).alias("identical"),
    )
