"""Small builders for DuckDB SQL text used by the reference SQL of each job.

The reference SQL restates what a job returns in plain SQL over the landed
tables, so tests can compare the Spark result with an independent engine.
These helpers spell out the parts that both engines must compute bit for bit:
Unicode white-space stripping and exact half-away-from-zero rounding.
"""

from __future__ import annotations

# Unicode White_Space characters plus the ASCII separators \x1c-\x1f, in RE2 syntax.
WHITESPACE_CLASS = (
    r"[\t\n\x{0b}\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]"
)

_SPLITTER = 134217729.0


def _d(value: float) -> str:
    return f"CAST({value!r} AS DOUBLE)"


def normalize_text(col: str) -> str:
    """Strip outer Unicode white space and upper-case."""
    return f"upper(regexp_replace({col}, '^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$', '', 'g'))"


def _split(value: float) -> tuple[float, float]:
    t = _SPLITTER * value
    hi = t - (t - value)
    return hi, value - hi


def _units(x: str, places: int) -> tuple[str, str]:
    """SQL for (|x| * 10**places, units rounded half away from zero), exact."""
    scale = float(10**places)
    s_hi, s_lo = _split(scale)
    a = f"abs({x})"
    p = f"({a} * {_d(scale)})"
    t = f"({a} * {_d(_SPLITTER)})"
    a_hi = f"({t} - ({t} - {a}))"
    a_lo = f"({a} - {a_hi})"
    e = f"((({a_hi} * {_d(s_hi)} - {p}) + {a_hi} * {_d(s_lo)} + {a_lo} * {_d(s_hi)}) + {a_lo} * {_d(s_lo)})"
    whole = f"floor({p})"
    units = f"({whole} + CASE WHEN (({p} - {whole}) - {_d(0.5)}) + {e} >= 0 THEN 1.0 ELSE 0.0 END)"
    return p, units


def round_half_away(col: str, places: int) -> str:
    """Exact half-away-from-zero rounding of a DOUBLE column reference."""
    x = f"CAST({col} AS DOUBLE)"
    p, units = _units(x, places)
    scale = _d(float(10**places))
    return (
        f"(CASE WHEN isnan({x}) OR {p} >= {_d(4503599627370496.0)} THEN {x} + {_d(0.0)} "
        f"ELSE sign({x}) * ({units} / {scale}) + {_d(0.0)} END)"
    )


def to_cents_decimal(col: str) -> str:
    """DOUBLE amount to DECIMAL(15,2), half away from zero; NaN and |x| >= 1e13 become NULL."""
    x = f"(CASE WHEN NOT isnan(CAST({col} AS DOUBLE)) AND abs(CAST({col} AS DOUBLE)) < 2e13 THEN CAST({col} AS DOUBLE) END)"
    _, units = _units(x, 2)
    return (
        f"(CASE WHEN {units} < 1e15 THEN "
        f"CAST(CAST(CAST(sign({x}) * {units} AS BIGINT) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(15,2)) END)"
    )


def ratio(num: str, den: str) -> str:
    """Double division, NULL on a zero or NULL denominator."""
    return f"(CAST({num} AS DOUBLE) / NULLIF(CAST({den} AS DOUBLE), 0))"


def kpis(lives="total_lives", revenue="total_revenue", cost="total_cost", users="total_users") -> str:
    """The five KPI select items."""
    return ", ".join(
        [
            f"{ratio(revenue, lives)} AS revenue_per_life",
            f"{ratio(cost, lives)} AS cost_per_life",
            f"{ratio(cost, revenue)} * 100.0 AS loss_ratio_pct",
            f"{ratio(f'(CAST({revenue} AS DOUBLE) - CAST({cost} AS DOUBLE))', revenue)} * 100.0 AS margin_pct",
            f"{ratio(users, lives)} AS utilization_rate",
        ]
    )


TOTALS = (
    "CAST(SUM(lives) AS BIGINT) AS total_lives, CAST(SUM(revenue) AS DOUBLE) AS total_revenue, "
    "CAST(SUM(cost) AS DOUBLE) AS total_cost, CAST(SUM(users) AS BIGINT) AS total_users, "
    "CAST(SUM(procedures) AS BIGINT) AS total_procedures"
)

MEASURES = (
    "total_lives, total_revenue, total_cost, total_users, total_procedures, "
    "revenue_per_life, cost_per_life, loss_ratio_pct, margin_pct, utilization_rate"
)
