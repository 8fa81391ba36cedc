"""Parse and validate lines of the 15-column fact CSV exports, in the JVM.

Lines arrive as text (one row per physical line with its file and line
number).  Each data line is split on commas outside double quotes, fields are
unquoted (a doubled quote stands for one), and the typed fact columns are
checked against the relational schema.  Nothing leaves the JVM: splitting,
unquoting and validation are built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carekpi.schema import FACT_COLUMNS, TEXT_LIMITS

HEADER = ",".join(FACT_COLUMNS)

# A comma followed by an even number of quotes up to the end of the line lies
# outside any quoted field.  Finding it by this pattern reads the rest of the line at every comma.
_SEPARATOR = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'
_MARK = "\uffff"  # a code point that is no character, and so stands in no normal text
_INTEGER = r"^\s*[+-]?\d+\s*$"
_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
_ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"

VIOLATION_CODES = ("field_count", "period_date", "text_length", "integer", "money")

INT_COLUMNS = ("year", "month", "lives", "users", "procedures")
STRING_COLUMNS = ("year_month", "contract_type", "vertical", "city", "state", "region", "product")


def strip_line(line: Column) -> Column:
    """Drop a leading byte-order mark and a final carriage return."""
    return F.regexp_replace(F.regexp_replace(line, "^\ufeff", ""), "\r$", "")


def split_fields(line: Column) -> Column:
    """Array of raw field strings (quotes still on).

    A line with quotes is cut at these first, so that its length, not its number of commas, decides the work.
    """
    parts = F.split(line, '"', -1)
    outside = lambda part, i: F.when((F.size(parts) - 1 - i) % 2 == 0, F.replace(part, F.lit(","), F.lit(_MARK))).otherwise(part)
    marked = F.split(F.array_join(F.transform(parts, outside), '"'), _MARK, -1)
    return (
        F.when(~line.contains('"'), F.split(line, ",", -1))
        .when(~line.contains(_MARK), marked)
        .otherwise(F.split(line, _SEPARATOR, -1))
    )


def unquote_field(field: Column) -> Column:
    """Remove enclosing quotes and undouble inner ones; an empty unquoted field is null."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_replace(F.substring(field, 2, 1 << 30), '"$', "")
    return (
        F.when(quoted, F.regexp_replace(inner, '""', '"'))
        .when(field == "", F.lit(None).cast("string"))
        .otherwise(field)
    )


def _int_value(text: Column) -> tuple[Column, Column]:
    """(parsed int or null, violation flag) for an integer field."""
    trimmed = F.trim(text)
    value = trimmed.try_cast("int")
    bad = text.isNotNull() & (~text.rlike(_INTEGER) | value.isNull())
    return value, bad


def _money_value(text: Column) -> tuple[Column, Column]:
    """(decimal(15,2) rounded half away from zero, violation flag) for a money field."""
    exact = F.trim(text).try_cast("decimal(38,2)")
    fits = exact.isNotNull() & (F.abs(exact) < F.lit(10**13))
    bad = text.isNotNull() & (~text.rlike(_NUMBER) | ~fits)
    return F.when(fits, exact.cast("decimal(15,2)")), bad


def parse_fact_lines(lines: DataFrame, line_col: str = "line", null_rejected: bool = True) -> DataFrame:
    """Typed fact columns plus ``accepted`` and ``violations`` for each data line; see :func:`parse_fact_fields`."""
    with_fields = lines.withColumn("_raw", split_fields(strip_line(F.col(line_col)))).drop(line_col)
    texts = {name: unquote_field(F.get(F.col("_raw"), i)) for i, name in enumerate(FACT_COLUMNS)}
    fields = with_fields.select("*", *[text.alias(name) for name, text in texts.items()], F.size("_raw").alias("_fields"))
    return parse_fact_fields(fields.drop("_raw"), null_rejected)


def parse_fact_fields(fields: DataFrame, null_rejected: bool = True) -> DataFrame:
    """Typed fact columns plus ``accepted`` and ``violations`` for rows of unquoted texts in the fact columns.

    ``_fields`` tells how many fields a record had.  Violations are listed in a fixed order, each once; with
    ``field_count`` no other code is listed.  Rejected records carry null in every typed column unless
    ``null_rejected`` is false, in which case every value that parses is kept (used to check a round trip
    independently of the table limits).
    """
    raw = {name: F.col(name) for name in FACT_COLUMNS}
    n_fields = F.col("_fields")

    period_text = raw["period_date"]
    period = F.when(period_text.rlike(_ISO_DATE), F.try_to_date(period_text, "yyyy-MM-dd"))
    bad_period = period.isNull()

    too_long = F.lit(False)
    for name in STRING_COLUMNS:
        limit = TEXT_LIMITS.get(name, 50)
        too_long = too_long | F.coalesce(F.length(raw[name]) > limit, F.lit(False))

    ints, bad_int = {}, F.lit(False)
    for name in INT_COLUMNS:
        value, bad = _int_value(raw[name])
        ints[name] = value
        bad_int = bad_int | bad

    money, bad_money = {}, F.lit(False)
    for name in ("revenue", "cost"):
        value, bad = _money_value(raw[name])
        money[name] = value
        bad_money = bad_money | bad

    wrong_count = n_fields != len(FACT_COLUMNS)
    codes = F.when(wrong_count, F.array(F.lit("field_count"))).otherwise(
        F.filter(
            F.array(
                F.when(bad_period, F.lit("period_date")),
                F.when(too_long, F.lit("text_length")),
                F.when(bad_int, F.lit("integer")),
                F.when(bad_money, F.lit("money")),
            ),
            lambda x: x.isNotNull(),
        )
    )
    typed = {
        "period_date": period,
        "year": ints["year"],
        "month": ints["month"],
        "year_month": raw["year_month"],
        "contract_type": raw["contract_type"],
        "vertical": raw["vertical"],
        "city": raw["city"],
        "state": raw["state"],
        "region": raw["region"],
        "product": raw["product"],
        "lives": ints["lives"],
        "revenue": money["revenue"],
        "cost": money["cost"],
        "users": ints["users"],
        "procedures": ints["procedures"],
    }
    checked = fields.withColumn("violations", codes).withColumn("accepted", F.size("violations") == 0)
    keep = [c for c in fields.columns if c not in (*FACT_COLUMNS, "_fields")]
    return checked.select(
        *keep,
        "accepted",
        "violations",
        *[(F.when(F.col("accepted"), col) if null_rejected else col).alias(name) for name, col in typed.items()],
    )


def data_lines(export_lines: DataFrame) -> DataFrame:
    """Export lines without each file's header line (line 1)."""
    return export_lines.where(F.col("line_no") > 1)
