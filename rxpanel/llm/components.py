"""Connected components of a graph whose edges stay distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxpanel.sources.files import write_checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node of ``edges`` (a, b) to its component's smallest node: (node, root).

    Every round first hangs each node's larger neighbours on its smallest one,
    then does the same with its smaller neighbours, until only stars are left.
    The number of rounds grows with the logarithm of a component's length. Each
    round is written below the checkpoint folder, so a lost executor repeats one
    round at most. Nodes without an edge to another node aren't returned.
    """
    def ordered(df: DataFrame) -> DataFrame:
        return df.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    current = write_checkpoint(ordered(edges), "component-edges")
    before, now = None, state(current)
    while now[0] and now != before:
        both = current.union(current.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        hung = ordered(both.join(least, "a").where("b > a").select("b", F.col("least").alias("a")))
        least = hung.groupBy("a").agg(F.min("b").alias("least"))
        hung = hung.join(least, "a").select("b", F.col("least").alias("a")).union(
            least.select("a", F.col("least").alias("b")))
        current = write_checkpoint(ordered(hung), "component-edges")
        before, now = now, state(current)
    return current.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        current.select("b", "b").distinct())
