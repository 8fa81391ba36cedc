"""CSV export, line-level conformance and the all-or-nothing bulk load (made-up lines)."""

from __future__ import annotations

import os
import re
import tempfile
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from carekpi.plans.exports import CsvLoadError, conform_lines, export_csv, import_csv, read_csv_fields, read_csv_lines
from carekpi.schema import FACT_SCHEMA
from carekpi.sources.csv_lines import HEADER, parse_fact_fields, parse_fact_lines, split_fields

LINES_SCHEMA = "file_name string, line_no bigint, line string"

GOOD = [
    '2024-01-01,2024,1,2024-01,COLETIVO,SAUDE,"SÃO PAULO, ""CENTRO""",SP,SUDESTE,ALFA,60,6000.00,3000.00,30,90',
    "2024-02-01,2024,2,2024-02,INDIVIDUAL,SAUDE,RECIFE,PE,NORDESTE,BETA,10,1000.005,,2,4\r",
]
BAD = [
    ",2024,1,2024-01,COLETIVO,SAUDE,X,SP,SUDESTE,ALFA,1,1.00,1.00,1,1",
    "2024-01-01,2024,1,2024-01,COLETIVO,SAUDE,X,SPX,SUDESTE,ALFA,1,1.00,1.00,1,1",
    "2024-01-01,2024,1,2024-01,COLETIVO,SAUDE,X,SP,SUDESTE,ALFA,1.5,1.00,1.00,1,1",
    "2024-01-01,2024,1,2024-01,COLETIVO,SAUDE,X,SP,SUDESTE,ALFA,1,10000000000000,1.00,1,1",
    "2024-01-01,2024,1,2024-01,COLETIVO,SAUDE,X,SP,SUDESTE,ALFA,1,1.00,1.00,1",
    "2024-13-01,2024,1,2024-01,COLETIVO,SAUDE,X,SPX,SUDESTE,ALFA,x,1.00,abc,1,1",
]


def _lines(spark, body):
    rows = [("exports/a.csv", 1, "﻿" + HEADER)] + [("exports/a.csv", i + 2, line) for i, line in enumerate(body)]
    return spark.createDataFrame(rows, LINES_SCHEMA)


def test_conform_lines_lists_reasons_in_order(spark):
    out = {r.line_no: r for r in conform_lines(_lines(spark, GOOD + BAD)).collect()}
    assert sorted(out) == list(range(2, 2 + len(GOOD) + len(BAD)))
    first, second = out[2], out[3]
    assert first.accepted and first.city == 'SÃO PAULO, "CENTRO"' and first.revenue == Decimal("6000.00")
    assert second.accepted and second.cost is None and second.revenue == Decimal("1000.01")
    assert second.period_date == date(2024, 2, 1) and second.procedures == 4
    reasons = [out[i].violations for i in range(4, 4 + len(BAD))]
    assert reasons == [["period_date"], ["text_length"], ["integer"], ["money"], ["field_count"],
                       ["period_date", "text_length", "integer", "money"]]
    assert all(out[i].lives is None and not out[i].accepted for i in range(4, 4 + len(BAD)))


def test_bulk_load_all_or_nothing(spark):
    target = os.path.join(tempfile.mkdtemp(prefix="bulk-"), "fact")
    with pytest.raises(CsvLoadError):
        import_csv(_lines(spark, GOOD + BAD[:1]), target)
    assert spark.read.schema(FACT_SCHEMA).parquet(target).count() == 0
    loaded = import_csv(_lines(spark, GOOD), target)
    assert loaded.count() == 2


def test_export_round_trip_keeps_awkward_text(spark):
    rows = [
        (date(2024, 1, 1), 2024, 1, "2024-01", "COLETIVO", "", 'A, "B"', "SP", "SUDESTE", "ÁGUA\tVIVA", 1,
         Decimal("-1.50"), None, 0, None),
        (None, None, None, None, None, None, None, None, None, None, None, None, None, None, None),
    ]
    fact = spark.createDataFrame(rows, FACT_SCHEMA)
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "out")
    export_csv(fact, path)
    lines = read_csv_lines(spark, path)
    text = sorted(r.line for r in lines.collect())
    assert text[0] == ",,,,,,,,,,,,,,"
    assert text[1] == '2024-01-01,2024,1,2024-01,COLETIVO,"","A, ""B""",SP,SUDESTE,ÁGUA\tVIVA,1,-1.50,,0,'
    for back in (parse_fact_lines(lines, null_rejected=False), parse_fact_fields(read_csv_fields(spark, path), null_rejected=False)):
        assert sorted(map(tuple, back.select(*FACT_SCHEMA.names).collect()), key=str) == sorted(map(tuple, fact.collect()), key=str)


def test_split_fields(spark):
    """Made-up lines with quotes in odd places, cut at every comma that an even number of quotes follows."""
    lines = ["", "a", "a,,b,", '"a,b",c', '"a ""x, y"" b",,"",c', 'a"b,c"d,e', 'a,"b,c', '",",",",\uffff', ",\uffff,"]
    split = spark.createDataFrame([(x,) for x in lines], "line string").select("line", split_fields(F.col("line")).alias("fields"))
    for line, fields in split.collect():
        assert fields == re.split(r',(?=(?:[^"]*"[^"]*")*[^"]*$)', line)


def test_records_with_missing_fields_are_noticed(spark):
    path = tempfile.mkdtemp(prefix="csv-")
    with open(f"{path}/a.csv", "w", encoding="utf-8") as file:
        file.write(f"{HEADER}\n{GOOD[0]}\n{BAD[4]}\n")
    assert sorted(tuple(r.violations) for r in parse_fact_fields(read_csv_fields(spark, path)).collect()) == [(), ("field_count",)]
