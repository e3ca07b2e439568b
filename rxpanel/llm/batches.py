"""Shared helpers for operators that work through whole texts in Python workers."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rxpanel.sources.tables import table_location

# Characters handed to an operator at a time. A Spark batch may hold thousands
# of long texts; cutting it up bounds the memory of what is derived from them.
BATCH_CHARS = 4_000_000


def read_corpus_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One corpus table (``documents``, ``labels``, ...) below a base folder."""
    return spark.read.parquet(table_location(base, name))


def by_size(frames: Iterator[pd.DataFrame], column: str, limit: int = BATCH_CHARS) -> Iterator[pd.DataFrame]:
    """Cut frames into slices of about ``limit`` characters of ``column`` (one row at least)."""
    for frame in frames:
        if len(frame):
            part = frame[column].str.len().fillna(0).cumsum() // limit
            for _, rows in frame.groupby(part.to_numpy(), sort=False):
                yield rows


def map_texts(df: DataFrame, text: str, added: str,
              make: Callable[[], Callable[[list[str]], dict[str, list]]], batch_chars: int = BATCH_CHARS) -> DataFrame:
    """Append the columns of ``added`` (DDL), computed from the text column.

    ``make`` runs once per task and returns the function that maps a list of
    texts, of about ``batch_chars`` characters, to the new columns. Null texts arrive as empty ones. Columns of ``df``
    that carry the name of an added one are replaced.
    """
    new = StructType.fromDDL(added)
    kept = [f for f in df.schema.fields if f.name not in new.names]
    schema = StructType(kept + new.fields)
    source = df if text not in new.names else df.withColumn("_text", df[text])
    column = text if text not in new.names else "_text"

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        work = make()
        for rows in by_size(frames, column, batch_chars):
            made = work([t if isinstance(t, str) else "" for t in rows[column]])
            yield rows[[f.name for f in kept]].assign(
                **{name: pd.Series(made[name], index=rows.index, dtype=object) for name in new.names})

    names = [f.name for f in kept]
    return source.select(*names, *([column] if column not in names else [])).mapInPandas(run, schema)
