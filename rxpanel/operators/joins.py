"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup (in rows) that is shipped whole to every task.
BROADCAST_ROW_LIMIT = 1_000_000


def broadcast_if_small(lookup: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``lookup`` for broadcast only after checking its size.

    The check counts at most ``max_rows + 1`` rows, so it is cheap even when
    the lookup turns out large; a large lookup is returned unmarked and the
    join falls back to a shuffle join that Spark plans by itself.
    """
    n = lookup.limit(max_rows + 1).count()
    return F.broadcast(lookup) if n <= max_rows else lookup
