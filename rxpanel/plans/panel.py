"""The balanced provider x year x generic panel and the analysis set.

Construction:

1. Prescribing rows with registry attributes (``claims_with_provider``),
   stored once per session: the grid and the join below both read them.
2. A grid: every provider from max(enumeration year, 2018) to 2023, crossed
   with every generic name seen, by an equi-join on buckets of names.
3. Left join of the prescribing rows onto the grid, attributes carried
   across years (down then up), missing days supply set to zero.
4. Left join of the payment labels by (npi, year, generic), keeping the
   five studied generics: the analysis set, stored as a checkpoint table.

Every step is keyed by provider, so all shuffles hash by npi and the panel
rows of one provider (at most years x drugs x brands) stay small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxpanel import constants as C
from rxpanel.functions.columns import enumeration_year, impute_suppressed
from rxpanel.operators.fill import fill_downup
from rxpanel.operators.joins import broadcast_if_small
from rxpanel.plans.claims import glp1_extract
from rxpanel.plans.payments import payment_labels_frame
from rxpanel.plans.providers import attach_provider, claims_with_provider_frame, latest_snapshot
from rxpanel.sources.files import stored_once
from rxpanel.sources.tables import Tables

# Generic names that share one bucket of the equi-join that builds the grid.
GRID_NAMES_PER_BUCKET = 10_000

PANEL_COLUMNS = ["npi", "year", "gnrc_name", "brnd_name", "tot_day_suply", "tot_benes",
                 "prscrb_in_partd", "prscrbr_type", "prscrbr_last_org_name",
                 "prscrbr_first_name", "prscrbr_city", "enumeration_date", "enu_year",
                 "pgender", "ploczip"]
ANALYSIS_COLUMNS = ["npi", "year", "gnrc_name", "brnd_name", "tot_day_suply", "tot_benes",
                    "prscrb_in_partd", "enumeration_date", "pgender", "ploczip",
                    "payment_encounter", "num_payments", "total_payment"]


def with_enu_year(rows: DataFrame) -> DataFrame:
    """Enumeration year of each prescribing row; missing gives the panel start."""
    return rows.withColumn("enu_year", F.coalesce(enumeration_year("enumeration_date"),
                                                  F.lit(float(C.PANEL_START))))


def provider_years(rows: DataFrame) -> DataFrame:
    """Distinct (npi, year) from each provider's start year through the panel end."""
    start = F.greatest(F.col("enu_year"), F.lit(float(C.PANEL_START)))
    pairs = rows.select("npi", "enu_year").distinct()
    # A year too large for an integer gives no years, like any start after the end.
    return (pairs.where(start <= C.PANEL_END)
            .select("npi", F.explode(F.sequence(start.try_cast("int"), F.lit(C.PANEL_END))).alias("year"))
            .distinct())


def provider_year_grid_frame(rows: DataFrame, names_per_bucket: int = GRID_NAMES_PER_BUCKET) -> DataFrame:
    """Exactly one row per (npi, year, generic name) of the balanced panel.

    The names are spread over buckets of about ``names_per_bucket``. Each
    provider-year is repeated once per bucket and equi-joined with the names
    of its bucket, so the grid needs no cross join for any number of names.
    """
    years = provider_years(rows)
    names = rows.select("gnrc_name").distinct()
    n_buckets = max(1, -(-names.count() // names_per_bucket))
    bucketed = names.withColumn("_b", F.pmod(F.xxhash64("gnrc_name"), F.lit(n_buckets)))
    buckets = F.sequence(F.lit(0), F.lit(n_buckets - 1)).cast("array<bigint>")
    spread = years.select("npi", "year", F.explode(buckets).alias("_b"))
    return spread.join(broadcast_if_small(bucketed), "_b").select("npi", "year", "gnrc_name")


def balanced_panel_frame(rows: DataFrame) -> DataFrame:
    """Grid left-joined with prescribing rows, attributes carried, zeros filled."""
    rows = with_enu_year(rows)
    grid = provider_year_grid_frame(rows)
    joined = grid.join(rows, ["npi", "year", "gnrc_name"], "left")
    order = [F.col("year").asc(), F.col("brnd_name").asc_nulls_last(),
             F.col("tot_day_suply").asc_nulls_last(), F.col("prscrbr_type").asc_nulls_last()]
    filled = fill_downup(joined, ["npi", "gnrc_name"], order, C.PANEL_FILL_COLUMNS)
    return filled.select(
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) if c == "tot_day_suply"
          else F.coalesce(F.col(c), F.lit(0)).alias(c) if c == "prscrb_in_partd"
          else F.col(c) for c in PANEL_COLUMNS])


def attach_payments(panel: DataFrame, labels: DataFrame) -> DataFrame:
    """Panel rows of the five studied generics with their payment encounter."""
    studied = panel.where(F.col("gnrc_name").isin(*C.STUDIED_GENERICS))
    lab = labels.select("npi", "year", "gnrc_name", "payment_encounter", "num_payments",
                        "total_payment")
    return (studied.join(lab, ["npi", "year", "gnrc_name"], "left")
            .withColumn("payment_encounter", F.coalesce("payment_encounter", F.lit(0)).cast("int"))
            .withColumn("prscrb_in_partd", F.col("prscrb_in_partd").cast("int")))


def analysis_frame(tables: Tables, rows: DataFrame | None = None) -> DataFrame:
    """The analysis set, lazily (with the balanced panel's columns kept).

    ``rows`` are the prescribing rows with provider attributes; pass a stored
    copy so the grid and the join read it instead of recomputing it twice.
    """
    rows = claims_with_provider_frame(tables) if rows is None else rows
    return attach_payments(balanced_panel_frame(rows), payment_labels_frame(tables))


CLAIMS = ["partd_claims"]
CLAIMS_AND_REGISTRY = [*CLAIMS, "npi_snapshots"]
ANALYSIS_TABLES = [*CLAIMS_AND_REGISTRY, "op_payments"]


def stored_extract(spark: SparkSession, base: str) -> DataFrame:
    """GLP-1 prescribing rows, stored by provider until the prescribing table changes.

    This is the only time that prescribing rows are exchanged: the tables built from
    it, and the windows and groupings over those, keep its layout.
    """
    return stored_once(spark, base, "glp1_extract_rows", lambda: glp1_extract(Tables(spark, base).partd_claims()), CLAIMS, "npi")


def stored_claims_with_provider(spark: SparkSession, base: str) -> DataFrame:
    """Prescribing rows with provider attributes, stored by provider.

    The balanced panel reads these rows twice (for the provider-year grid and
    for the join onto it), so they are computed and stored once.
    """
    return stored_once(spark, base, "claims_with_provider_rows", lambda: attach_provider(
        stored_extract(spark, base), latest_snapshot(Tables(spark, base).npi_snapshots())), CLAIMS_AND_REGISTRY, "npi", together=True)


def stored_analysis_set(spark: SparkSession, base: str) -> DataFrame:
    """The analysis set with the panel attributes, stored by provider."""
    return stored_once(spark, base, "analysis_set", lambda: analysis_frame(
        Tables(spark, base), stored_claims_with_provider(spark, base)), ANALYSIS_TABLES, "npi", together=True)


# ---------------------------------------------------------------- jobs

def provider_year_grid(spark: SparkSession, base: str) -> DataFrame:
    """Complete provider x year x generic grid of the panel."""
    rows = with_enu_year(stored_claims_with_provider(spark, base))
    return provider_year_grid_frame(rows)


def balanced_panel(spark: SparkSession, base: str) -> DataFrame:
    """Prescribing rows on the full grid, attributes carried across years."""
    return balanced_panel_frame(stored_claims_with_provider(spark, base))


def panel_with_payments(spark: SparkSession, base: str) -> DataFrame:
    """The analysis set: studied-generic panel rows with payment encounters."""
    return stored_analysis_set(spark, base).select(*ANALYSIS_COLUMNS)


def pay_indicator_by_npi(spark: SparkSession, base: str) -> DataFrame:
    """Each panel provider flagged paid if any of their rows has a payment."""
    a = stored_analysis_set(spark, base)
    paid = F.col("payment_encounter") == 1
    return a.groupBy("npi").agg(
        F.max("payment_encounter").cast("int").alias("pay_indicator"),
        F.count_distinct(F.when(paid, F.col("year"))).alias("paid_years"),
        F.count(F.lit(1)).alias("n_rows"))


def with_npi_indicator(a: DataFrame, keys: list[str] | None = None, out: str = "pay_indicator") -> DataFrame:
    """Add 1 when any row of the same ``keys`` (default: npi) has a payment."""
    keys = keys or ["npi"]
    return a.withColumn(out, F.max("payment_encounter").over(Window.partitionBy(*keys)).cast("int"))


def imputed_benes(a: DataFrame) -> DataFrame:
    return a.withColumn("tot_benes_na5", impute_suppressed("tot_benes", "prscrb_in_partd"))


def impute_suppressed_benes(spark: SparkSession, base: str) -> DataFrame:
    """Suppressed beneficiary counts replaced by 5 (prescribed) or 0 (not)."""
    a = imputed_benes(stored_analysis_set(spark, base))
    return a.select("npi", "year", "gnrc_name", "brnd_name", "tot_benes", "prscrb_in_partd",
                    "tot_benes_na5")


def drug_position() -> Column:
    """Position of the generic in the study's stacking order."""
    pos = F.lit(len(C.STUDIED_GENERICS))
    for i, g in reversed(list(enumerate(C.STUDIED_GENERICS))):
        pos = F.when(F.col("gnrc_name") == g, F.lit(i)).otherwise(pos)
    return pos


def latest_first() -> list[Column]:
    """Order of a provider's rows, latest first: greatest year, then the stacking
    order of the generic, then brand name ascending with nulls last."""
    return [(-F.col("year")).alias("y"), drug_position().alias("d"),
            F.col("brnd_name").isNull().alias("bn"), F.col("brnd_name").alias("b"),
            F.col("tot_day_suply").alias("s")]


def latest_rows(a: DataFrame) -> DataFrame:
    """Each provider's latest analysis row and paid flag, in one grouping.

    The flag (any payment encounter) is computed in the same aggregate.
    """
    rank = F.struct(
        *latest_first(), F.col("enumeration_date").alias("e"),
        F.col("pgender").alias("g"), F.col("year").alias("year"),
        F.col("gnrc_name").alias("gnrc_name"))
    return a.groupBy("npi").agg(
        F.min(rank).alias("_r"),
        F.max("payment_encounter").cast("int").alias("pay_indicator")).select(
        "npi", F.col("_r.year").alias("year"), F.col("_r.gnrc_name").alias("gnrc_name"),
        F.col("_r.e").alias("enumeration_date"), F.col("_r.g").alias("pgender"), "pay_indicator")


def years_of_practice_frame(a: DataFrame) -> DataFrame:
    latest = latest_rows(a)
    enu = enumeration_year("enumeration_date")
    return latest.select("npi", "year", "gnrc_name", enu.alias("enu_year"),
                         (F.col("year") - enu).alias("yrs_of_practice"), "pay_indicator")


def years_of_practice(spark: SparkSession, base: str) -> DataFrame:
    """Years of practice per provider from their latest panel row."""
    return years_of_practice_frame(stored_analysis_set(spark, base))


def payment_before_first_prescription(spark: SparkSession, base: str) -> DataFrame:
    """First payment year versus first prescribing year per provider and generic."""
    t = Tables(spark, base)
    rx = (glp1_extract(t.partd_claims(), distinct=False)
          .where(F.col("npi").isNotNull() & F.col("gnrc_name").isin(*C.GENERICS))
          .groupBy("npi", "gnrc_name").agg(F.min("year").alias("first_rx_year")))
    paid = (payment_labels_frame(t).where(F.col("npi").isNotNull())
            .groupBy("npi", "gnrc_name").agg(F.min("year").alias("first_paid_year")))
    both = rx.join(paid, ["npi", "gnrc_name"], "full")
    return both.select(
        "npi", "gnrc_name", "first_rx_year", "first_paid_year",
        F.when(F.col("first_rx_year").isNotNull() & F.col("first_paid_year").isNotNull(),
               F.col("first_paid_year") < F.col("first_rx_year")).alias("paid_first"))


def days_supply_around_first_payment(spark: SparkSession, base: str) -> DataFrame:
    """Days supply the year before and after each first payment for a generic.

    One grouping by (npi, generic) gives the first paid year and the yearly
    sums are taken from the provider's own rows, so nothing is joined.
    """
    a = stored_analysis_set(spark, base)
    per_year = a.groupBy("npi", "gnrc_name", "year").agg(
        F.sum("tot_day_suply").alias("days"),
        F.max("payment_encounter").alias("paid"))
    per = per_year.groupBy("npi", "gnrc_name").agg(
        F.min(F.when(F.col("paid") == 1, F.col("year"))).alias("first_paid_year"),
        F.collect_list(F.struct("year", "days")).alias("_years"))
    per = per.where(F.col("first_paid_year").isNotNull())

    def days_in(offset: int) -> Column:
        hit = F.filter("_years", lambda s: s["year"] == F.col("first_paid_year") + offset)
        return F.when(F.size(hit) > 0, hit[0]["days"])

    return per.select("npi", "gnrc_name", "first_paid_year",
                      days_in(-1).alias("days_before"), days_in(1).alias("days_after"),
                      (days_in(1) - days_in(-1)).alias("change"))


def prescriber_rows(spark: SparkSession, base: str) -> DataFrame:
    """Analysis rows where the provider prescribed (with the prescriber type)."""
    return stored_analysis_set(spark, base).where(F.col("prscrb_in_partd") == 1)


def paid_share_by_specialty_year(spark: SparkSession, base: str) -> DataFrame:
    """Share of GLP-1 prescribers with a related payment, by type and year."""
    per = prescriber_rows(spark, base).groupBy("prscrbr_type", "year", "npi").agg(
        F.max("payment_encounter").alias("paid"))
    return (per.groupBy("prscrbr_type", "year").agg(
        F.count("npi").alias("n_prescribers"),
        F.count_if(F.col("paid") == 1).alias("n_paid"))
        .withColumn("paid_share", F.col("n_paid") / F.col("n_prescribers")))


def prescriber_counts_by_pay_status_year(spark: SparkSession, base: str) -> DataFrame:
    """Prescribers per generic and year, split by payment that year for it."""
    rows = prescriber_rows(spark, base)
    per = rows.groupBy("gnrc_name", "year", "npi").agg(
        F.max("payment_encounter").cast("int").alias("paid"),
        F.sum("tot_day_suply").alias("days"))
    return per.groupBy("gnrc_name", "year", "paid").agg(
        F.count(F.lit(1)).alias("n_prescribers"),
        F.coalesce(F.sum("days"), F.lit(0.0)).alias("total_day_supply"))


def payment_amount_by_specialty_year(spark: SparkSession, base: str) -> DataFrame:
    """Paid GLP-1 prescribers and their yearly payment totals, by type and year.

    Each paid prescriber-year counts once per prescriber type it carries that
    year, with the recipient's payment total for the year; the median comes
    from a bounded quantile summary per group (relative rank error 1/10000).
    """
    rows = prescriber_rows(spark, base).where(F.col("payment_encounter") == 1)
    per = rows.groupBy("prscrbr_type", "year", "npi").agg(
        F.max("total_payment").alias("total_payment"))
    return per.groupBy("prscrbr_type", "year").agg(
        F.count(F.lit(1)).alias("n_paid_prescribers"),
        F.sum("total_payment").alias("total_amount"),
        F.percentile_approx("total_payment", 0.5, 10000).alias("median_amount"))
