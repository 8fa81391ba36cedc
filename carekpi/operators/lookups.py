"""Joining large tables with lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carekpi.session import cut_lineage

BROADCAST_BYTES = 64 << 20
FIXED_BYTES = 24  # the most that a number, date or reference to text takes in a row


def bounded_broadcast(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Store a lookup table of plain columns, and mark it for broadcast if its rows take at most ``max_bytes``.

    A larger one joins by a shuffle, where adaptive execution splits skewed partitions.
    """
    stored = cut_lineage(df)
    texts = [F.coalesce(F.octet_length(name), F.lit(0)) for name, kind in stored.dtypes if kind in ("string", "binary")]
    row = sum(texts, F.lit(FIXED_BYTES * len(stored.columns)).cast("bigint"))
    return F.broadcast(stored) if (stored.agg(F.sum(row)).first()[0] or 0) <= max_bytes else stored
