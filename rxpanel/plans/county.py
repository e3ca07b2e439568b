"""County context: area, health measures, ZIP-to-county, provider-ZIP panel.

County tables are bounded by the number of counties (a few thousand) times
the years, so they are joined to provider rows as broadcast lookups once
their size is checked; provider rows are never shuffled for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxpanel import constants as C
from rxpanel.functions.columns import zip5
from rxpanel.operators.joins import broadcast_if_small
from rxpanel.plans.panel import stored_analysis_set
from rxpanel.sources.files import stored_once, write_checkpoint
from rxpanel.sources.tables import Tables

MEASURE_COLUMNS = list(C.COUNTY_MEASURES.values())
CONTEXT_COLUMNS = ["zip", "year", "fips", "state", "county", "population", "pct_rural",
                   "pct_nh_white", "area_sqmi", *MEASURE_COLUMNS]
ZIP_PANEL_COLUMNS = ["npi", "year", "zip", "pay_indicator", "fips", "population", "area_sqmi",
                     "res_per_sqmi", "pct_rural", "pct_nh_white", *MEASURE_COLUMNS]


def area_sqmi(area: DataFrame) -> DataFrame:
    """County land area in square miles keyed by five-digit FIPS and year."""
    return area.select(F.concat("statefp", "countyfp").alias("fips"), "year", "name",
                       (F.col("aland") * F.lit(C.SQ_METRES_TO_SQ_MILES)).alias("area_sqmi"))


def measures_wide(measures: DataFrame) -> DataFrame:
    """One row per (state, county, year), one column per named health measure.

    Columns are chosen by label, never by position; repeated rows of one
    measure collapse into one value (the greatest). One grouping does both.
    """
    aggs = [F.max(F.when(F.col("measure") == label, F.col("data_value"))).alias(name)
            for label, name in C.COUNTY_MEASURES.items()]
    return (measures.groupBy(F.col("state_desc").alias("state"),
                             F.col("location_name").alias("county"), "year")
            .agg(*aggs))


def zip_county_choice(crosswalk: DataFrame, rankings: DataFrame) -> DataFrame:
    """Per (zip, year) the lowest ranked-county FIPS the crosswalk lists."""
    ranked = rankings.select(F.col("fips").alias("county_fips"), "year").distinct()
    candidates = crosswalk.join(broadcast_if_small(ranked), ["county_fips", "year"], "left_semi")
    return candidates.groupBy("zip", "year").agg(F.min("county_fips").alias("fips"))


def context_frame(tables: Tables) -> DataFrame:
    """County characteristics per (zip, year), years 2018-2022."""
    choice = zip_county_choice(tables.zip_county(), tables.county_rankings())
    ranks = tables.county_rankings().select("fips", "year", "state", "county", "population",
                                            "pct_rural", "pct_nh_white").distinct()
    area = area_sqmi(tables.county_area()).select("fips", "year", "area_sqmi")
    wide = measures_wide(tables.county_measures())
    ctx = (choice.join(broadcast_if_small(ranks), ["fips", "year"])
           .join(broadcast_if_small(area), ["fips", "year"], "left")
           .join(broadcast_if_small(wide), ["year", "state", "county"], "left"))
    return ctx.where(F.col("year").isin(*C.COUNTY_YEARS)).select(*CONTEXT_COLUMNS)


def provider_zip_rows(analysis: DataFrame) -> DataFrame:
    """One row per (npi, year, practice ZIP) with the payment flag of that key."""
    rows = analysis.select("npi", "year", zip5("ploczip").alias("zip"), "payment_encounter")
    return (rows.where(F.col("zip").isNotNull())
            .groupBy("npi", "year", "zip")
            .agg(F.max("payment_encounter").cast("int").alias("pay_indicator")))


def stored_context(spark: SparkSession, base: str) -> DataFrame:
    """County context per (zip, year), built once per session and stored.

    The context is keyed by ZIP and year, so its size follows the number of
    ZIP codes, not the data volume; storing it lets the broadcast size check
    and the joins read it without rebuilding the four-table join each time.
    """
    return stored_once(spark, base, "county_context_rows", lambda: context_frame(Tables(spark, base)),
                       ["zip_county", "county_rankings", "county_area", "county_measures"])


def provider_zip_panel_frame(spark: SparkSession, base: str) -> DataFrame:
    """Provider-ZIP-years with payment flag and county context."""
    zips = provider_zip_rows(stored_analysis_set(spark, base))
    ctx = broadcast_if_small(stored_context(spark, base))
    joined = zips.join(ctx, ["zip", "year"])
    density = F.when(F.col("area_sqmi") != 0, F.col("population") / F.col("area_sqmi"))
    return joined.withColumn("res_per_sqmi", density).select(*ZIP_PANEL_COLUMNS)


# ---------------------------------------------------------------- jobs

def county_area_sqmi(spark: SparkSession, base: str) -> DataFrame:
    """County land area in square miles per county and year."""
    return area_sqmi(Tables(spark, base).county_area())


def county_measures_wide(spark: SparkSession, base: str) -> DataFrame:
    """County health measures as four named columns per county and year."""
    return measures_wide(Tables(spark, base).county_measures())


def zip_to_county(spark: SparkSession, base: str) -> DataFrame:
    """Each ZIP and year assigned the lowest ranked county FIPS."""
    t = Tables(spark, base)
    return zip_county_choice(t.zip_county(), t.county_rankings())


def county_context(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """County context per ZIP and year, stored for reuse by later runs."""
    if out is None:
        return stored_context(spark, base)
    return write_checkpoint(context_frame(Tables(spark, base)), "county_context", path=out)


def provider_zip_panel(spark: SparkSession, base: str) -> DataFrame:
    """One row per provider, practice ZIP and year with payment flag and context."""
    return provider_zip_panel_frame(spark, base)


def county_paid_share(spark: SparkSession, base: str) -> DataFrame:
    """Share of panel providers with a GLP-1 payment per county and year."""
    panel = provider_zip_panel_frame(spark, base)
    per = panel.groupBy("fips", "year", "npi").agg(F.max("pay_indicator").alias("paid"))
    return (per.groupBy("fips", "year").agg(
        F.count(F.lit(1)).alias("n_providers"),
        F.sum(F.when(F.col("paid") == 1, 1).otherwise(0)).cast("bigint").alias("n_paid"))
        .withColumn("paid_share", F.col("n_paid") / F.col("n_providers")))


def zip_crosswalk_checks(spark: SparkSession, base: str) -> DataFrame:
    """Per ZIP and year: counties listed, residential ratio sum, and a flag."""
    cw = Tables(spark, base).zip_county()
    g = cw.groupBy("zip", "year").agg(F.count_distinct("county_fips").alias("n_counties"),
                                      F.sum("res_ratio").alias("res_ratio_sum"))
    off = F.abs(F.col("res_ratio_sum") - 1) > 0.001
    flag = (F.when(off, F.lit("ratio_off"))
            .when((F.col("n_counties") > 1) & ~off, F.lit("split"))
            .otherwise(F.lit("ok")))
    return g.withColumn("flag", flag)


def measure_duplicate_report(spark: SparkSession, base: str) -> DataFrame:
    """Health measures listed more than once per state, county, measure, year."""
    m = Tables(spark, base).county_measures()
    g = m.groupBy("state_desc", "location_name", "measure", "year").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("data_value").alias("n_values"))
    return g.where(F.col("n_rows") >= 2).withColumn("conflicting", F.col("n_values") > 1)


def county_context_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Provider-ZIP-years by why they keep or lose county context."""
    zips = provider_zip_rows(stored_analysis_set(spark, base)).select("npi", "year", "zip")
    t = Tables(spark, base)
    choice = broadcast_if_small(zip_county_choice(t.zip_county(), t.county_rankings())
                                .select("zip", "year", F.lit(True).alias("_known")))
    ctx = stored_context(spark, base)
    has_measures = broadcast_if_small(ctx.select(
        "zip", "year", F.greatest(*[F.col(c).isNotNull() for c in MEASURE_COLUMNS]).alias("_measured")))
    rows = zips.join(choice, ["zip", "year"], "left").join(has_measures, ["zip", "year"], "left")
    reason = (F.when(~F.col("year").isin(*C.COUNTY_YEARS), F.lit("year_outside"))
              .when(F.col("_known").isNull(), F.lit("zip_unknown"))
              .when(~F.coalesce(F.col("_measured"), F.lit(False)), F.lit("no_measures"))
              .otherwise(F.lit("ok")))
    return rows.groupBy("year", reason.alias("reason")).agg(F.count(F.lit(1)).alias("n_rows"))
