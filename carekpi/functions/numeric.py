"""Exact decimal rounding of doubles as JVM-side column expressions.

Spark's ``round`` and a cast to decimal round the *shortest printed form* of a
double, so ``2.675`` (stored as 2.67499999999999982...) becomes 2.68.  Report
rounding here follows the exact binary value instead: half away from zero on
the number the double really holds, never producing negative zero.

The product ``|x| * 10**n`` is computed error-free with Dekker's two-product
(plain IEEE multiplications and additions, which the JVM evaluates strictly),
so the half-way decision is exact.  Everything stays inside whole-stage codegen.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPLITTER = 134217729.0  # 2**27 + 1, Dekker's splitting constant
_INTEGRAL_FROM = 4503599627370496.0  # 2**52: from here on every double is whole


def _split_const(value: float) -> tuple[float, float]:
    t = _SPLITTER * value
    hi = t - (t - value)
    return hi, value - hi


def _scaled_parts(col: Column, places: int) -> tuple[Column, Column, Column]:
    """Return (|x|, p, e) with p + e == |x| * 10**places exactly.

    No guard is applied here: NaN and infinities flow through IEEE arithmetic
    and ``floor`` saturates, so callers guard once, outside, which keeps the
    expression small (it is copied wherever the optimizer pushes a filter).
    """
    scale = float(10**places)
    s_hi, s_lo = _split_const(scale)
    a = F.abs(col.cast("double"))
    p = a * F.lit(scale)
    t = a * F.lit(_SPLITTER)
    a_hi = t - (t - a)
    a_lo = a - a_hi
    e = (a_hi * F.lit(s_hi) - p) + a_lo * F.lit(s_hi)
    if s_lo:
        e = ((a_hi * F.lit(s_hi) - p) + a_hi * F.lit(s_lo) + a_lo * F.lit(s_hi)) + a_lo * F.lit(s_lo)
    return a, p, e


def _half_away_units(p: Column, e: Column) -> Column:
    """Round p + e (exact, non-negative) half away from zero to a whole number."""
    whole = F.floor(p).cast("double")
    to_half = (p - whole) - F.lit(0.5)
    return whole + F.when(to_half + e >= 0, F.lit(1.0)).otherwise(F.lit(0.0))


def round_half_away(col: Column, places: int) -> Column:
    """Round a double column half away from zero to ``places`` decimals.

    Null, NaN and infinities pass through as they are; the result is the
    double nearest to the rounded decimal, with negative zero made positive.
    """
    x = col.cast("double")
    scale = float(10**places)
    _, p, e = _scaled_parts(x, places)
    # NaN, infinities and values already whole at this scale pass through.
    passes = F.isnan(x) | (p >= F.lit(_INTEGRAL_FROM))
    rounded = F.signum(x) * (_half_away_units(p, e) / F.lit(scale)) + F.lit(0.0)
    return F.when(passes, x + F.lit(0.0)).otherwise(rounded)


def to_cents_decimal(col: Column, limit: float = 1e13) -> Column:
    """Convert a double amount to ``decimal(15,2)``, rounded half away from zero.

    NaN, null, infinities and amounts whose rounded magnitude reaches ``limit``
    become null.  The decimal is built from the integral number of cents, so no
    shortest-form conversion is involved.
    """
    x = col.cast("double")
    _, p, e = _scaled_parts(x, 2)
    cents = _half_away_units(p, e)
    max_cents = limit * 100
    ok = ~F.isnan(x) & (cents < F.lit(max_cents))
    signed = (F.signum(x) * F.least(cents, F.lit(max_cents))).cast("bigint")
    as_decimal = (signed.cast("decimal(17,0)") * F.lit(Decimal("0.01"))).cast("decimal(15,2)")
    return F.when(ok, as_decimal)


def rounds_to_zero_cents(raw: Column) -> Column:
    """True when a raw double amount converts to 0.00 (see :func:`to_cents_decimal`).

    The exact value of a double rounds half away from zero to 0.00 exactly when
    it lies below 0.005 in magnitude; every double below the double nearest to
    0.005 does, and that double itself lies just above 0.005.  So a plain
    comparison decides it without converting, which keeps a filter on it cheap
    when the optimizer pushes it below the conversion.  NaN and null never count.
    """
    x = raw.cast("double")
    return F.coalesce(~F.isnan(x) & (F.abs(x) < F.lit(0.005)), F.lit(False))


# SQL-text forms of the same expressions.  Building a large expression from
# Column objects costs one JVM round trip per node; parsing one SQL string
# costs one, which matters for short queries planned many times.


def _sql_lit(value: float) -> str:
    return f"CAST({value!r} AS DOUBLE)"


def _scaled_parts_sql(x: str, places: int) -> tuple[str, str]:
    scale = float(10**places)
    s_hi, s_lo = _split_const(scale)
    a = f"abs({x})"
    p = f"({a} * {_sql_lit(scale)})"
    t = f"({a} * {_sql_lit(_SPLITTER)})"
    a_hi = f"({t} - ({t} - {a}))"
    a_lo = f"({a} - {a_hi})"
    e = f"(({a_hi} * {_sql_lit(s_hi)} - {p}) + {a_lo} * {_sql_lit(s_hi)})"
    if s_lo:
        e = (f"((({a_hi} * {_sql_lit(s_hi)} - {p}) + {a_hi} * {_sql_lit(s_lo)} + {a_lo} * {_sql_lit(s_hi)})"
             f" + {a_lo} * {_sql_lit(s_lo)})")
    whole = f"CAST(floor({p}) AS DOUBLE)"
    units = f"({whole} + CASE WHEN (({p} - {whole}) - {_sql_lit(0.5)}) + {e} >= 0 THEN 1.0D ELSE 0.0D END)"
    return p, units


def round_half_away_sql(column: str, places: int) -> str:
    """Spark SQL text of :func:`round_half_away` for a column name."""
    x = f"CAST(`{column}` AS DOUBLE)"
    p, units = _scaled_parts_sql(x, places)
    return (
        f"CASE WHEN isnan({x}) OR {p} >= {_sql_lit(_INTEGRAL_FROM)} THEN {x} + 0.0D "
        f"ELSE signum({x}) * ({units} / {_sql_lit(float(10**places))}) + 0.0D END"
    )


def to_cents_decimal_sql(column: str, limit: float = 1e13) -> str:
    """Spark SQL text of :func:`to_cents_decimal` for a column name."""
    x = f"CAST(`{column}` AS DOUBLE)"
    _, units = _scaled_parts_sql(x, 2)
    max_cents = _sql_lit(limit * 100)
    signed = f"CAST(signum({x}) * least({units}, {max_cents}) AS BIGINT)"
    return (
        f"CASE WHEN NOT isnan({x}) AND {units} < {max_cents} "
        f"THEN CAST(CAST({signed} AS DECIMAL(17,0)) * 0.01BD AS DECIMAL(15,2)) END"
    )


def rounded_column(column: str, places: int) -> Column:
    """:func:`round_half_away` of a named column, built from one SQL string."""
    return F.expr(round_half_away_sql(column, places))


def cents_column(column: str, limit: float = 1e13) -> Column:
    """:func:`to_cents_decimal` of a named column, built from one SQL string."""
    return F.expr(to_cents_decimal_sql(column, limit))
