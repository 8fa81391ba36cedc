"""Names that are written wrongly, and the usual name that each stands for.

Two names within two edits of each other have a text in common that is left when up to two characters are taken out of
each.  So every distinct name is listed under all texts that it can be shortened to, and only names listed under the same
text are compared: no name meets all others.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carekpi.session import cut_lineage

_SPACES = re.compile(r"\s+")


def compared_form(name: str) -> str:
    """The name without accents, with single spaces."""
    bare = "".join(c for c in unicodedata.normalize("NFD", name) if not unicodedata.category(c).startswith("M"))
    return _SPACES.sub(" ", bare)


def shortened(text: str, most: int) -> set[str]:
    """All texts left when up to ``most`` characters are taken out."""
    found = {text}
    for n in range(1, min(most, len(text)) + 1):
        for places in combinations(range(len(text)), n):
            found.add("".join(text[a + 1 : b] for a, b in zip((-1, *places), (*places, len(text)), strict=True)))
    return found


def _compared_forms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        forms = [compared_form(n) for n in batch.column("name").to_pylist()]
        digits = ["".join(c for c in f if c.isdigit()) for f in forms]
        columns = [*batch.columns, pa.array(forms, pa.string()), pa.array(digits, pa.string())]
        yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "form", "digits"])


def misspelt_names(fact: DataFrame, distance: int = 2, share: int = 5, times: int = 10) -> DataFrame:
    """City and plan names within ``distance`` edits of a name that has ``times`` as many rows.

    Cities are compared within their state, plans with all plans, without accents.  At most one character in ``share``
    of the misspelt name may differ, and digits must be the same: PLAN 1 is no misspelling of PLAN 2.
    """
    cities = fact.where("city IS NOT NULL").groupBy("state", F.col("city").alias("name")).agg(F.count("*").alias("rows"))
    plans = fact.where("product IS NOT NULL").groupBy(F.col("product").alias("name")).agg(F.count("*").alias("rows"))
    names = cities.select(F.lit("city").alias("column_name"), "state", "name", "rows").unionByName(
        plans.select(F.lit("product").alias("column_name"), F.lit(None).cast("string").alias("state"), "name", "rows")
    )
    names = cut_lineage(names.mapInArrow(_compared_forms, "column_name string, state string, name string, rows long, form string, digits string"))

    def listed(usual: bool) -> DataFrame:
        """Names under a hash of each of their shortened texts; one may be longer than the name it stands for."""

        def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in range(batch.num_rows):
                    form = batch.column("form")[row].as_py()
                    texts = shortened(form, min(distance, (len(form) + (distance if usual else 0)) // share))
                    one = pa.Table.from_batches([batch.slice(row, 1)]).take([0] * len(texts))
                    yield from one.append_column("text", pa.array(sorted(texts), pa.string())).to_batches()

        rows = names.where(F.col("rows") >= times) if usual else names
        keyed = rows.mapInArrow(shorten, "column_name string, state string, name string, rows long, form string, digits string, text string")
        return keyed.withColumn("key", F.xxhash64("column_name", "state", "digits", "text")).drop("text")

    other = listed(True).select("key", *[F.col(c).alias(f"_{c}") for c in names.columns])
    alike = (
        (F.col("column_name") == F.col("_column_name")) & F.col("state").eqNullSafe(F.col("_state")) & (F.col("digits") == F.col("_digits"))
        & (F.col("name") != F.col("_name")) & (F.col("_rows") >= times * F.col("rows"))
    )
    pairs = listed(False).join(other, "key").where(alike).withColumn("distance", F.levenshtein("form", "_form"))
    close = pairs.where((F.col("distance") <= distance) & (F.col("distance") * share <= F.char_length("form")))
    best = F.min(F.struct("distance", (-F.col("_rows")).alias("rows"), F.col("_name").alias("name")))
    return close.groupBy("column_name", "state", "name", "rows").agg(best.alias("_best")).select(
        "column_name", "state", "name", "rows", F.col("_best.name").alias("suggested_name"), F.col("_best.distance").cast("int").alias("distance")
    )
