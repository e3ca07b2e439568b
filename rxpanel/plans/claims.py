"""Prescribing (Part D) jobs: unify yearly files, extract GLP-1 rows, summaries.

The prescribing facts are the largest study input (hundreds of millions of
provider x drug x year rows). Every job here starts with a column-pruned scan
and reduces early: the GLP-1 filter runs before the duplicate removal (it
only reads columns that are part of the distinct key, so Catalyst may place
it on either side), and aggregates combine on the map side before shuffling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxpanel.functions.columns import (
    canonical_generic,
    is_glp1_generic,
    is_missing_text,
    lenient_double,
)
from rxpanel.session import scratch_path
from rxpanel.sources.files import read_yearly_rows, split_rejects, write_checkpoint
from rxpanel.sources.tables import PARTD_CLAIMS_SCHEMA, Tables

CLAIMS_COLUMNS = [f.name for f in PARTD_CLAIMS_SCHEMA.fields]
# Columns of a raw yearly file: everything except the year, which the file name gives.
RAW_CLAIMS_COLUMNS = [c for c in CLAIMS_COLUMNS if c != "year"]

EXTRACT_COLUMNS = ["npi", "year", "brnd_name", "gnrc_name", "prscrbr_type",
                   "prscrbr_last_org_name", "prscrbr_first_name", "prscrbr_city",
                   "tot_clms", "tot_day_suply", "tot_benes"]


# ---------------------------------------------------------------- building blocks

def glp1_extract(claims: DataFrame, extra: list[str] | None = None,
                 distinct: bool = True) -> DataFrame:
    """Distinct prescribing rows of the six GLP-1 generics, cleaned.

    gnrc_name becomes upper case with variant spellings replaced inside the
    text; the three measures become doubles (non-numbers are null); npi is
    the prescriber id. ``extra`` keeps further raw columns (e.g. the state).
    ``distinct=False`` skips the duplicate removal for callers whose result
    does not depend on repeats (distinct counts, sketches).
    """
    extra = extra or []
    kept = claims.where(is_glp1_generic("gnrc_name"))
    if distinct:
        kept = kept.distinct()
    return kept.select(
        F.col("prscrbr_npi").alias("npi"),
        "year",
        "brnd_name",
        canonical_generic("gnrc_name").alias("gnrc_name"),
        "prscrbr_type",
        "prscrbr_last_org_name",
        "prscrbr_first_name",
        "prscrbr_city",
        lenient_double("tot_clms").alias("tot_clms"),
        lenient_double("tot_day_suply").alias("tot_day_suply"),
        lenient_double("tot_benes").alias("tot_benes"),
        *extra,
    )


def unify_years(good_rows: DataFrame) -> DataFrame:
    """Rows of all years, exact repeats removed (rows of different years differ)."""
    return good_rows.select(*CLAIMS_COLUMNS).distinct()


# ---------------------------------------------------------------- jobs

def claims_year_union(spark: SparkSession, base: str) -> DataFrame:
    """All prescribing rows tagged by file year, identical repeats removed."""
    return unify_years(Tables(spark, base).partd_claims())


def ingest_yearly_claims(spark: SparkSession, paths_by_year: dict[int, str],
                         out: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Ingest raw yearly prescribing files into one table partitioned by year.

    Columns are found by their names in each file's header. Rows with missing
    trailing fields are kept (nulls); rows with more fields than the header or
    unparsable rows go to a quarantine table next to the unified one. The files
    are parsed once. Returns (unified table, quarantine table), both read back
    from storage.
    """
    target = out or scratch_path(spark, "claims_year_union")
    rows = read_yearly_rows(spark, paths_by_year, RAW_CLAIMS_COLUMNS)
    good, rejects = split_rejects(write_checkpoint(rows, "claims_arrived", path=f"{target}/arrived"))
    typed = good.withColumn("prscrbr_npi", F.col("prscrbr_npi").try_cast("bigint"))
    unified = write_checkpoint(unify_years(typed), "claims_year_union", ["year"], path=f"{target}/unified")
    return unified, rejects


def glp1_claims_extract(spark: SparkSession, base: str) -> DataFrame:
    """GLP-1 prescribing rows, cleaned, stored as a checkpoint table."""
    extract = glp1_extract(Tables(spark, base).partd_claims())
    return write_checkpoint(extract.select(*EXTRACT_COLUMNS), "glp1_claims_extract", ["year"])


def claims_bad_measures(spark: SparkSession, base: str) -> DataFrame:
    """Rows whose claim count or days supply is missing or not a number.

    One output row per input row and failing field; repeats are kept, so the
    quarantine keeps the multiplicity of the delivery.
    """
    claims = Tables(spark, base).partd_claims()
    checks = []
    for field in ("tot_clms", "tot_day_suply"):
        raw = F.col(field)
        problem = (F.when(is_missing_text(raw), F.lit("missing"))
                   .when(lenient_double(raw).isNull(), F.lit("not_number")))
        checks.append(F.struct(F.lit(field).alias("column"), problem.alias("problem"),
                               raw.alias("raw_value")))
    failing = F.filter(F.array(*checks), lambda s: s["problem"].isNotNull())
    return (claims.select("prscrbr_npi", "year", "brnd_name", "gnrc_name",
                          F.explode(failing).alias("c"))
            .select("prscrbr_npi", "year", "brnd_name", "gnrc_name",
                    "c.column", "c.problem", "c.raw_value"))


def summarise_by_generic_year(extract: DataFrame) -> DataFrame:
    return extract.groupBy("gnrc_name", "year").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("npi").alias("n_prescribers"),
        F.coalesce(F.sum("tot_clms"), F.lit(0.0)).alias("total_claims"),
        F.coalesce(F.sum("tot_day_suply"), F.lit(0.0)).alias("total_day_supply"),
    )


def claims_by_generic_year(spark: SparkSession, base: str) -> DataFrame:
    """GLP-1 prescribing per canonical generic and year."""
    return summarise_by_generic_year(glp1_extract(Tables(spark, base).partd_claims()))


def prescribers_by_state_generic_year(spark: SparkSession, base: str) -> DataFrame:
    """GLP-1 prescribers and days supply by prescriber state, generic and year."""
    extract = glp1_extract(Tables(spark, base).partd_claims(), extra=["prscrbr_state_abrvtn"])
    return extract.groupBy(F.col("prscrbr_state_abrvtn").alias("state"), "gnrc_name", "year").agg(
        F.count_distinct("npi").alias("n_prescribers"),
        F.coalesce(F.sum("tot_day_suply"), F.lit(0.0)).alias("total_day_supply"),
    )


def approx_distinct_prescribers_by_generic_year(spark: SparkSession, base: str) -> DataFrame:
    """Distinct GLP-1 prescribers per generic and year, estimated by sketch.

    A mergeable HyperLogLog sketch per group (2^14 buckets: about 0.8 %
    standard error) replaces the exact distinct count, so no shuffle of
    (group, npi) pairs is needed; small groups are counted exactly because
    the sketch keeps individual hashes until it fills.
    """
    extract = glp1_extract(Tables(spark, base).partd_claims(), distinct=False)
    return approx_distinct(extract, ["gnrc_name", "year"], "npi", "approx_prescribers")


def approx_distinct(df: DataFrame, keys: list[str], value: str, out: str,
                    lg_config_k: int = 14) -> DataFrame:
    """Sketch-based distinct count of ``value`` per ``keys``."""
    return (df.groupBy(*keys)
            .agg(F.hll_sketch_agg(F.col(value), lg_config_k).alias("_sketch"))
            .select(*keys, F.hll_sketch_estimate("_sketch").alias(out)))


def snapshot_join_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Share of GLP-1 prescribing rows that find a registry snapshot, per year."""
    t = Tables(spark, base)
    extract = glp1_extract(t.partd_claims()).select("npi", "year")
    seen = t.npi_snapshots().select("npi", "year").distinct().withColumn("_seen", F.lit(1))
    flagged = extract.join(seen, ["npi", "year"], "left")
    matched = F.col("_seen").isNotNull()
    return flagged.groupBy("year").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(matched, 1)).alias("n_matched"),
        F.count_distinct(F.when(~matched, F.col("npi"))).alias("n_npi_unmatched"),
    ).withColumn("match_share", F.col("n_matched") / F.col("n_rows"))


def recipient_name_mismatch(spark: SparkSession, base: str) -> DataFrame:
    """Recipients whose payment last names never equal their prescribing names.

    Names are compared trimmed and upper case. Each side is read once
    and reduced to one row per provider with its few distinct names, partly
    before the shuffle, so a recipient with very many payments costs little.
    """
    t = Tables(spark, base)
    def norm(c: str):
        return F.upper(F.trim(F.col(c)))

    def names(side: DataFrame, npi: str, name: str, out: str) -> DataFrame:
        return side.where(F.col(npi).isNotNull()).groupBy(F.col(npi).alias("npi")).agg(
            F.array_sort(F.collect_set(norm(name))).alias(out))

    paid = names(t.op_payments(), "covered_recipient_npi", "covered_recipient_last_name", "payment_names")
    prescribing = names(t.partd_claims(), "prscrbr_npi", "prscrbr_last_org_name", "claim_names")
    return paid.join(prescribing, "npi").where(~F.arrays_overlap("payment_names", "claim_names"))


def payments_npi_recovery(spark: SparkSession, base: str) -> DataFrame:
    """The prescriber behind each payment record without a provider id, by name.

    Names are compared trimmed and upper case; a missing name matches nothing.
    A record gets an id only when exactly one prescriber carries its name.
    """
    t = Tables(spark, base)

    def name(c: str) -> Column:
        return F.nullif(F.upper(F.trim(F.col(c))), F.lit(""))

    records = t.op_payments().where("covered_recipient_npi is null").select(
        "record_id", name("covered_recipient_first_name").alias("first"),
        name("covered_recipient_last_name").alias("last")).distinct()
    named = F.col("first").isNotNull() & F.col("last").isNotNull()
    people = (t.partd_claims().select(name("prscrbr_first_name").alias("first"), name("prscrbr_last_org_name").alias("last"),
                                      F.col("prscrbr_npi").alias("npi"))
              .where(named).distinct()
              .groupBy("first", "last").agg(F.count("npi").alias("n_candidates"), F.min("npi").alias("npi")))
    # Records without a name stay out of the join, where they would all share one key.
    found = records.where(named).join(people, ["first", "last"], "left").unionByName(
        records.where(~named), allowMissingColumns=True)
    n = F.coalesce("n_candidates", F.lit(0)).cast("bigint")
    return found.select("record_id", n.alias("n_candidates"), F.when(n == 1, F.col("npi")).alias("npi"))
