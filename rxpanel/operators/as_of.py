"""Join each row with what was known at its time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxpanel.operators.dedupe import keep_max


def join_as_of(rows: DataFrame, history: DataFrame, key: str, time: str) -> DataFrame:
    """Add the columns of ``history`` as of each row's time, the latest entry not after it.

    Both have ``key`` and ``time``; the entry's own time arrives as ``as_of``. Rows
    without an entry, a key or a time have nulls. A key's entries, one per distinct
    time, are looked up in an array, so ``time`` should be coarse (months, say). Rows
    of one key are never sorted or gathered: a key with very many rows can be split.
    """
    columns = [c for c in history.columns if c not in (key, time)]
    known = history.where(F.col(key).isNotNull() & F.col(time).isNotNull())
    entries = F.array_sort(F.collect_list(F.struct(F.col(time).alias("as_of"), *columns)))
    per_key = keep_max(known, [key, time], []).groupBy(key).agg(entries.alias("_entries"))
    usable = F.col(key).isNotNull() & F.col(time).isNotNull()
    # Rows without a key stay out of the join, where they would all meet in one task.
    found = rows.where(usable).join(per_key, key, "left")
    entry = F.try_element_at(F.filter("_entries", lambda e: e["as_of"] <= F.col(time)), F.lit(-1))
    joined = found.withColumn("_entry", entry).select(*rows.columns, "_entry.as_of", *[f"_entry.{c}" for c in columns])
    return joined.unionByName(rows.where(~usable), allowMissingColumns=True)
