"""Find misspelt words by an index of deletion variants.

Two words at most ``edits`` inserted, deleted or replaced letters apart share a
variant: both become it when at most that many of their letters are deleted. Words
thus meet their targets in an equality join, and the exact distance decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def deletion_variants(word: Column, edits: int) -> Column:
    """The word and all that is left of it after up to ``edits`` deletions."""
    def shorter(w: Column) -> Column:
        places = F.when(F.length(w) > 0, F.sequence(F.lit(1), F.length(w))).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda i: F.concat(F.substring(w, F.lit(1), i - 1), F.substring(w, i + 1, F.length(w))))

    found = last = F.array(word)
    for _ in range(edits):
        last = F.array_distinct(F.flatten(F.transform(last, shorter)))
        found = F.array_union(found, last)
    return found


def near_words(words: DataFrame, targets: DataFrame, edits: int) -> DataFrame:
    """Pairs (word, target, edits) of different words at most ``edits`` letters apart.

    ``words`` has distinct values of ``word``, ``targets`` those of ``target``. Words much
    shorter or longer than all targets are set aside before variants are made.
    """
    size = targets.agg(F.min(F.length("target")).alias("least"), F.max(F.length("target")).alias("most")).first()
    if size.least is None:
        return words.limit(0).select("word", F.lit("").alias("target"), F.lit(0).alias("edits"))
    alike = words.where(F.length("word").between(size.least - edits, size.most + edits))
    left = alike.select("word", F.explode(deletion_variants(F.col("word"), edits)).alias("variant"))
    right = targets.select("target", F.explode(deletion_variants(F.col("target"), edits)).alias("variant"))
    distance = F.levenshtein("word", "target")
    return (left.join(right, "variant").select("word", "target").distinct()
            .select("word", "target", distance.alias("edits")).where(F.col("edits").between(1, edits)))
