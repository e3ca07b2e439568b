"""Fill missing values inside a group: down (from earlier rows), then up."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fill_downup(df: DataFrame, partition: list[str], order: list[Column],
                columns: list[str] | tuple[str, ...]) -> DataFrame:
    """Each null takes the nearest earlier non-null value of its group, else
    the nearest later one. Non-null cells never change, so the fill is
    idempotent. Groups are bounded (one provider and drug), so the window
    sort stays small per key.
    """
    before = Window.partitionBy(*partition).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    after = Window.partitionBy(*partition).orderBy(*order).rowsBetween(
        Window.currentRow, Window.unboundedFollowing)
    filled = {c: F.coalesce(F.col(c), F.last(c, ignorenulls=True).over(before),
                            F.first(c, ignorenulls=True).over(after)) for c in columns}
    return df.withColumns(filled)
