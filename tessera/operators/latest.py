"""Choosing one row per key: the latest version, or the exact distinct rows.

Both reduce with a hash aggregate that combines partially on the map side, so a key
that holds a third of all rows is still reduced in parallel before the shuffle
instead of landing whole in one task (a ``row_number`` window would do the latter).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per ``keys``: the row whose ``order`` struct is greatest.

    ``order`` lists the comparison components, most significant first; use
    :func:`tessera.functions.columns.nulls_smallest` for nullable parts. Rows that
    tie on every component must be identical for the result to be deterministic.
    """
    payload = [c for c in df.columns if c not in keys]
    agg = df.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in payload]), F.struct(*order)).alias("_row"))
    return agg.select(*keys, *[F.col("_row")[c].alias(c) for c in payload])
