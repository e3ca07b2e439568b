"""Provider-registry jobs: latest snapshot per year, checks, attribute history.

The registry is a monthly extract: each provider appears up to twelve times a
year. Jobs reduce it per (npi, year) with a map-side-combined aggregate
before any join, so the join with prescribing rows sees one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxpanel.functions.columns import parse_mdy
from rxpanel.operators.dedupe import keep_max
from rxpanel.plans.claims import EXTRACT_COLUMNS, glp1_extract
from rxpanel.sources.files import write_checkpoint
from rxpanel.sources.tables import NPI_SNAPSHOTS_SCHEMA, Tables

SNAPSHOT_COLUMNS = [f.name for f in NPI_SNAPSHOTS_SCHEMA.fields]
PROVIDER_COLUMNS = ["taxonomy_code", "classification", "pgender", "ploczip", "pcredential",
                    "enumeration_date"]
CLAIMS_WITH_PROVIDER_COLUMNS = EXTRACT_COLUMNS + PROVIDER_COLUMNS + ["prscrb_in_partd"]


def latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """One row per (npi, year): the row of the latest month (null month lowest).

    Among rows of that month the whole row with the greatest remaining
    values is kept, so every column comes from one input row.
    """
    month_rank = F.coalesce(F.col("month"), F.lit(-1))
    return keep_max(snapshots.select(*SNAPSHOT_COLUMNS), ["npi", "year"], [month_rank])


def attach_provider(extract: DataFrame, latest: DataFrame) -> DataFrame:
    """Left join prescribing rows with the provider-year's latest attributes."""
    slim = latest.select("npi", "year", *PROVIDER_COLUMNS)
    return (extract.join(slim, ["npi", "year"], "left")
            .withColumn("prscrb_in_partd", F.lit(1))
            .select(*CLAIMS_WITH_PROVIDER_COLUMNS))


def claims_with_provider_frame(tables: Tables) -> DataFrame:
    """Lazy GLP-1 prescribing rows with registry attributes (not stored)."""
    return attach_provider(glp1_extract(tables.partd_claims()), latest_snapshot(tables.npi_snapshots()))


# ---------------------------------------------------------------- jobs

def provider_latest_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Registry reduced to one row per provider and year, the latest month's."""
    return latest_snapshot(Tables(spark, base).npi_snapshots())


def claims_with_provider(spark: SparkSession, base: str) -> DataFrame:
    """GLP-1 prescribing rows with registry attributes, stored by year."""
    rows = claims_with_provider_frame(Tables(spark, base))
    return write_checkpoint(rows, "claims_with_provider", ["year"])


ZIP_OK = r"^[0-9]{5}([0-9]{4})?$"
ENUMERATION_DATE_OK = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"


def provider_snapshot_checks(spark: SparkSession, base: str) -> DataFrame:
    """Snapshot rows whose ZIP, gender, month or enumeration date is unusable.

    One row per input row and failed check, repeats kept, for quarantine.
    """
    snaps = Tables(spark, base).npi_snapshots()
    zip_ = F.col("ploczip")
    gender = F.col("pgender")
    month = F.col("month")
    enum = F.col("enumeration_date")
    enum_ok = enum.rlike(ENUMERATION_DATE_OK) & parse_mdy(enum).isNotNull()
    checks = [
        ("zip", ~F.coalesce(zip_.rlike(ZIP_OK), F.lit(False)), zip_),
        ("gender", ~F.coalesce(gender.isin("M", "F"), F.lit(False)), gender),
        ("month", ~F.coalesce(month.between(1, 12), F.lit(False)), month.cast("string")),
        ("enumeration_date", ~F.coalesce(enum_ok, F.lit(False)), enum),
    ]
    structs = [F.when(failed, F.struct(F.lit(name).alias("check"), raw.alias("raw_value")))
               for name, failed, raw in checks]
    failing = F.filter(F.array(*structs), lambda s: s.isNotNull())
    return (snaps.select("npi", "year", "month", F.explode(failing).alias("c"))
            .select("npi", "year", "month", "c.check", "c.raw_value"))


HISTORY_ATTRIBUTES = ["ploczip", "pcredential", "taxonomy_code"]


def attribute_history(snapshots: DataFrame) -> DataFrame:
    """Spans of unchanged (ZIP, credential, taxonomy) per provider.

    Snapshots are ordered by (year, month; a missing month, or one outside
    1-12, counts as the start of its year). Repeated (npi, year, month) rows are reduced to one
    first. A new span starts whenever any attribute differs from the
    previous snapshot (nulls compare equal). valid_to is the first day of the
    next span (exclusive), null for the current span.
    """
    period = (F.col("year") * 100 + F.when(F.col("month").between(1, 12), F.col("month")).otherwise(0)).alias("period")
    one = keep_max(snapshots.select("npi", period, *HISTORY_ATTRIBUTES), ["npi", "period"], [])
    w = Window.partitionBy("npi").orderBy("period")
    changed = F.lit(False)
    for c in HISTORY_ATTRIBUTES:
        changed = changed | ~F.col(c).eqNullSafe(F.lag(c).over(w))
    first = F.row_number().over(w) == 1
    spans = (one.withColumn("_new", F.when(first | changed, 1).otherwise(0))
             .withColumn("span", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    grouped = spans.groupBy("npi", "span", *HISTORY_ATTRIBUTES).agg(
        F.min("period").alias("_from"), F.max("period").alias("_last"),
        F.count(F.lit(1)).alias("n_snapshots"))

    def as_date(p):
        return F.make_date((p / 100).cast("int"), F.greatest(p % 100, F.lit(1)).cast("int"), F.lit(1))

    nxt = F.lead("_from").over(Window.partitionBy("npi").orderBy("_from"))
    return grouped.select(
        "npi", "span", *HISTORY_ATTRIBUTES,
        as_date(F.col("_from")).alias("valid_from"),
        as_date(nxt).alias("valid_to"),
        as_date(F.col("_last")).alias("last_seen"),
        "n_snapshots",
        nxt.isNull().alias("is_current"),
    )


def provider_attribute_history(spark: SparkSession, base: str) -> DataFrame:
    """Dated history of each provider's practice ZIP, credential and taxonomy."""
    return attribute_history(Tables(spark, base).npi_snapshots())
