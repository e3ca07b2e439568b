"""Source tables stored by provider, for all jobs that join or group by provider.

The tables keep all rows and values. Each lies in as many buckets of its provider
id, so tables joined on it meet bucket by bucket, without an exchange.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxpanel.sources.files import stored_once
from rxpanel.sources.tables import read_table

# The provider id and the year of each table.
PROVIDER_TABLES = {
    "partd_claims": ("prscrbr_npi", "year"),
    "npi_snapshots": ("npi", "year"),
    "op_payments": ("covered_recipient_npi", "file_year"),
}
COUNTS = {"partd_claims": "n_claims", "npi_snapshots": "n_snapshots", "op_payments": "n_payments"}


def stored_table(spark: SparkSession, base: str, name: str, spread: bool = False) -> DataFrame:
    """A source table by provider. ``spread`` reads it without its layout, so that a provider with very many rows is split."""
    return stored_once(spark, base, f"by_provider_{name}", lambda: read_table(spark, base, name), [name],
                       PROVIDER_TABLES[name][0], spread)


def provider_store(spark: SparkSession, base: str) -> DataFrame:
    """Rows of each stored table per provider, and the first and last year of any."""
    parts = []
    for name, (npi, year) in PROVIDER_TABLES.items():
        # One recipient can hold a large share of all payments; these are counted before they are exchanged.
        rows = stored_table(spark, base, name, spread=name == "op_payments")
        parts.append(rows.where(F.col(npi).isNotNull()).groupBy(F.col(npi).alias("npi")).agg(
            F.count(F.lit(1)).alias(COUNTS[name]), F.min(year).alias("first_year"), F.max(year).alias("last_year")))
    both = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return both.groupBy("npi").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in COUNTS.values()],
                                   F.min("first_year").alias("first_year"), F.max("last_year").alias("last_year"))
