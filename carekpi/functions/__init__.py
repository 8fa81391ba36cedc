"""Column-level building blocks: KPI ratios, exact rounding, text cleaning, formatting."""
from carekpi.functions.measures import KPI_COLUMNS, is_deficit, kpi_columns, safe_ratio
from carekpi.functions.numeric import round_half_away, rounds_to_zero_cents, to_cents_decimal
from carekpi.functions.text import normalize_text, strip_outer_whitespace

__all__ = [
    "KPI_COLUMNS",
    "is_deficit",
    "kpi_columns",
    "normalize_text",
    "round_half_away",
    "rounds_to_zero_cents",
    "safe_ratio",
    "strip_outer_whitespace",
    "to_cents_decimal",
]
