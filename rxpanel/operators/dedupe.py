"""Keep one row per key, with an explicit order deciding which.

"Keep the first row" only means something once an order is stated, so every
function here demands one. Two forms:

* :func:`keep_max` - one ``groupBy`` taking the greatest row by a struct of
  (rank columns, then every other column). Aggregation is partial on the map
  side, so a key holding a third of all rows is reduced before the shuffle,
  and the choice is deterministic even when rank columns tie.
* :func:`keep_first` - ``row_number() = 1`` over a window, for orders that
  mix directions or null placement. Spark plans a partial window group limit
  before the shuffle, which also reduces hot keys early.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_max(df: DataFrame, keys: list[str], rank: list[Column],
             take: str = "max") -> DataFrame:
    """One row per ``keys``: the row with the greatest (or least) ``rank``.

    Ties on ``rank`` are broken by the remaining columns, so the kept row is
    always one input row, whole.
    """
    rest = [c for c in df.columns if c not in keys]
    rank_fields = [r.alias(f"_rank{i}") for i, r in enumerate(rank)]
    packed = F.struct(*rank_fields, *[F.col(c) for c in rest])
    agg = F.max(packed) if take == "max" else F.min(packed)
    return (df.groupBy(*keys).agg(agg.alias("_row"))
            .select(*keys, *[F.col("_row")[c].alias(c) for c in rest]))


def keep_first(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per ``keys``: the first by ``order``, remaining columns as tie-break."""
    rest = [F.col(c).asc_nulls_last() for c in df.columns if c not in keys]
    w = Window.partitionBy(*keys).orderBy(*order, *rest)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")
