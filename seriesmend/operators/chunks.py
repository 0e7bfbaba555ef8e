"""Numbering rows per attribute in reverse input order, and chunking them.

The attribute is the splitting field of an export (a pollutant, say). A few
attributes hold most rows, so a window per attribute would give one task a
third of the data. Positions come from the distributed global rank over
(attribute, input order descending) minus each attribute's first rank.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmend.operators.ranks import positions


def number_chunks(
    df: DataFrame, by: str, order_by: Sequence[str], size: int = 1000, pos: str = "pos", chunk: str = "chunk"
) -> DataFrame:
    """``pos`` = 0 for each attribute's last row in input order, 1 for the one
    before, ...; ``chunk = pos div size``."""
    if size < 1:
        raise ValueError("size must be >= 1")
    ranked = positions(df, [F.col(by), *[F.col(c).desc() for c in order_by]], out="_g")
    starts = ranked.groupBy(by).agg(F.min("_g").alias("_start"))
    out = ranked.join(starts, by).withColumn(pos, (F.col("_g") - F.col("_start")).cast("long"))
    return out.withColumn(chunk, F.floor(F.col(pos) / F.lit(size)).cast("int")).drop("_g", "_start")
