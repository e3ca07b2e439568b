"""The study's comparison tables: paid versus unpaid providers.

Table 1 compares days supply per panel row, Table 2 provider totals,
years of practice and gender, Table 3 county characteristics. Each batch of
Welch tests (per year, per drug, per prescriber type, per measure) is one
grouped aggregation over the stored analysis set.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxpanel import constants as C
from rxpanel.functions.columns import gender_binary
from rxpanel.operators.welch import STAT_COLUMNS, welch_test
from rxpanel.plans.claims import unify_years
from rxpanel.plans.county import provider_zip_panel_frame, provider_zip_rows
from rxpanel.plans.panel import (
    balanced_panel,
    imputed_benes,
    latest_rows,
    stored_analysis_set,
    stored_extract,
    with_npi_indicator,
    years_of_practice_frame,
)
from rxpanel.plans.payments import payment_labels_frame
from rxpanel.sources.tables import Tables

LABELLED_COLUMNS = ["label", "n_a", "n_b", "npi_a", "npi_b", "mean_a", "mean_b", "diff",
                    "t", "df", "p", "ci_low", "ci_high"]


def _labelled(tests: DataFrame, label) -> DataFrame:
    return tests.select(label.alias("label"), *LABELLED_COLUMNS[1:])


def with_every(rows: DataFrame, **values: Iterable) -> DataFrame:
    """``rows`` plus one row per combination of the given values, all else null.

    A grouping by those columns then has a group for every combination, also
    where the data has no rows for it. Nulls change no count, mean or sum.
    """
    keys = rows.sparkSession.range(1)
    for name, found in values.items():
        keys = keys.withColumn(name, F.explode(F.array(*map(F.lit, found))))
    return rows.unionByName(keys.drop("id"), allowMissingColumns=True)


# ---------------------------------------------------------------- Table 1

def table1_mean_days_overall(spark: SparkSession, base: str) -> DataFrame:
    """Mean days supply per panel row, paid versus unpaid providers."""
    a = with_npi_indicator(stored_analysis_set(spark, base))
    return a.groupBy("pay_indicator").agg(
        F.avg("tot_day_suply").alias("mean_days_supply"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("npi").alias("n_npi"))


def table1_mean_days_by_year(spark: SparkSession, base: str) -> DataFrame:
    """Mean days supply by year for providers paid or unpaid that year."""
    a = with_npi_indicator(stored_analysis_set(spark, base), ["npi", "year"])
    return a.groupBy("pay_indicator", "year").agg(
        F.avg("tot_day_suply").alias("mean_days_supply"),
        F.count(F.lit(1)).alias("n_rows"))


def table1_welch_overall(spark: SparkSession, base: str) -> DataFrame:
    """Welch test of days supply, paid versus unpaid, all years and drugs."""
    a = with_npi_indicator(stored_analysis_set(spark, base))
    return _labelled(welch_test(a, "tot_day_suply", "pay_indicator", entity="npi"),
                     F.lit("All years"))


def table1_welch_by_year(spark: SparkSession, base: str) -> DataFrame:
    """Welch test of days supply per year 2018-2022, paid that year or not."""
    a = with_npi_indicator(stored_analysis_set(spark, base), ["npi", "year"])
    a = a.where(F.col("year").between(C.COUNTY_YEARS[0], C.COUNTY_YEARS[-1]))
    tests = welch_test(with_every(a, year=C.COUNTY_YEARS), "tot_day_suply", "pay_indicator", by=["year"], entity="npi")
    return _labelled(tests, F.col("year").cast("string"))


def table1_welch_by_drug(spark: SparkSession, base: str) -> DataFrame:
    """Welch test of days supply per studied generic, paid for that generic or not."""
    a = with_npi_indicator(stored_analysis_set(spark, base), ["npi", "gnrc_name"])
    tests = welch_test(with_every(a, gnrc_name=C.STUDIED_GENERICS), "tot_day_suply", "pay_indicator",
                       by=["gnrc_name"], entity="npi")
    return _labelled(tests, F.col("gnrc_name"))


def days_supply_welch_by_specialty(spark: SparkSession, base: str) -> DataFrame:
    """Welch test of days supply within each prescriber type."""
    a = with_npi_indicator(stored_analysis_set(spark, base))
    tests = welch_test(a, "tot_day_suply", "pay_indicator", by=["prscrbr_type"], entity="npi")
    return _labelled(tests, F.col("prscrbr_type"))


# ---------------------------------------------------------------- Table 2

def table2_benes_welch(spark: SparkSession, base: str) -> DataFrame:
    """Total patients per provider, unpaid minus paid, Welch test."""
    a = imputed_benes(stored_analysis_set(spark, base))
    per = a.groupBy("npi").agg(F.sum("tot_benes_na5").alias("total_benes"),
                               F.max("payment_encounter").alias("pay_indicator"))
    return welch_test(per, "total_benes", "pay_indicator", a=0, b=1).select(*STAT_COLUMNS)


def table2_years_practice_welch(spark: SparkSession, base: str) -> DataFrame:
    """Years of practice, paid versus unpaid, Welch test."""
    yp = years_of_practice_frame(stored_analysis_set(spark, base))
    return welch_test(yp, "yrs_of_practice", "pay_indicator").select(*STAT_COLUMNS)


def welch_total_days_by_provider(spark: SparkSession, base: str) -> DataFrame:
    """Each provider's total days supply over the panel, paid versus unpaid, Welch test.

    Table 1 compares panel rows; this compares providers: one grouping by npi
    sums days supply over all years and drugs and takes the paid flag, then
    the test runs on those sums.
    """
    per = stored_analysis_set(spark, base).groupBy("npi").agg(
        F.sum("tot_day_suply").alias("total_days"),
        F.max("payment_encounter").alias("pay_indicator"))
    return welch_test(per, "total_days", "pay_indicator").select(*STAT_COLUMNS)


def _gender_rows(spark: SparkSession, base: str) -> DataFrame:
    latest = latest_rows(stored_analysis_set(spark, base))
    return (latest.select("npi", "pay_indicator", gender_binary("pgender").alias("gender_binary"))
            .where(F.col("gender_binary").isNotNull()))


def table2_male_share(spark: SparkSession, base: str) -> DataFrame:
    """Share of male providers among paid and unpaid providers."""
    g = _gender_rows(spark, base)
    return g.groupBy("pay_indicator").agg(
        F.count(F.lit(1)).alias("n_providers"),
        F.sum("gender_binary").cast("bigint").alias("n_male")).withColumn(
        "male_share", F.col("n_male") / F.col("n_providers"))


def table2_gender_welch(spark: SparkSession, base: str) -> DataFrame:
    """Male indicator, paid versus unpaid, Welch test."""
    return welch_test(_gender_rows(spark, base), "gender_binary", "pay_indicator").select(*STAT_COLUMNS)


# ---------------------------------------------------------------- Table 3

def _county_values(spark: SparkSession, base: str) -> DataFrame:
    """One row per provider-ZIP-year and county characteristic."""
    return provider_zip_panel_frame(spark, base).select("year", "pay_indicator", F.inline(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"))
        for m in C.COUNTY_TEST_MEASURES])))


def _county_tests(values: DataFrame, by: list[str]) -> DataFrame:
    return welch_test(values, "value", "pay_indicator", by=by).withColumnsRenamed(
        {"mean_a": "mean_paid", "mean_b": "mean_unpaid"})


def table3_county_welch(spark: SparkSession, base: str) -> DataFrame:
    """Seven county characteristics, paid versus unpaid provider-ZIP-years.

    The seven measures are unpivoted into (measure, value) rows, so all
    tests come from one grouping by measure.
    """
    return _county_tests(with_every(_county_values(spark, base), measure=C.COUNTY_TEST_MEASURES), ["measure"])


def county_context_welch_by_year(spark: SparkSession, base: str) -> DataFrame:
    """The tests of Table 3 for each year 2018-2022 on its own, 35 in all."""
    values = with_every(_county_values(spark, base), year=C.COUNTY_YEARS, measure=C.COUNTY_TEST_MEASURES)
    return _county_tests(values, ["year", "measure"])


# ---------------------------------------------------------------- all tables

def study_tables_report(spark: SparkSession, base: str) -> DataFrame:
    """Every paid-versus-unpaid comparison of Tables 1, 2 and 3, 21 rows.

    The difference is always paid minus unpaid. All tests read one stored
    analysis set, which later runs reuse until the input tables change.
    """
    paid_first = {"n_a": "n_paid", "n_b": "n_unpaid", "npi_a": "npi_paid", "npi_b": "npi_unpaid",
                  "mean_a": "mean_paid", "mean_b": "mean_unpaid"}
    unpaid_first = {"n_b": "n_paid", "n_a": "n_unpaid", "mean_b": "mean_paid", "mean_a": "mean_unpaid"}
    benes = table2_benes_welch(spark, base).withColumnsRenamed(unpaid_first).withColumns({
        "diff": -F.col("diff"), "t": -F.col("t"), "ci_low": -F.col("ci_high"), "ci_high": -F.col("ci_low")})
    parts = [
        (1, None, table1_welch_overall(spark, base)),
        (1, None, table1_welch_by_year(spark, base)),
        (1, None, table1_welch_by_drug(spark, base)),
        (2, "total_benes", benes),
        (2, "yrs_of_practice", table2_years_practice_welch(spark, base)),
        (2, "gender_binary", table2_gender_welch(spark, base)),
        (3, None, table3_county_welch(spark, base).withColumnRenamed("measure", "label")),
    ]
    rows = [tests.withColumnsRenamed(paid_first).withColumns(
        {"study_table": F.lit(table), "label": F.lit(label) if label else F.col("label")})
        for table, label, tests in parts]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), rows).select(
        "study_table", "label", "n_paid", "n_unpaid", "npi_paid", "npi_unpaid", "mean_paid", "mean_unpaid",
        "diff", "t", "df", "p", "ci_low", "ci_high")


def study_flow(spark: SparkSession, base: str) -> DataFrame:
    """Rows, providers and paid providers left at each stage of the study.

    A provider is paid when any payment of theirs, of any year, names a GLP-1
    brand. Each stage is reduced to one row per provider first, so the paid
    providers are joined once for all stages.
    """
    t = Tables(spark, base)
    analysis = stored_analysis_set(spark, base)
    stages = {
        "all prescribing": unify_years(t.partd_claims()).withColumnRenamed("prscrbr_npi", "npi"),
        "studied drugs": stored_extract(spark, base),
        "panel": balanced_panel(spark, base),
        "analysis set": analysis,
        "practice ZIP": provider_zip_rows(analysis),
        "county context": provider_zip_panel_frame(spark, base),
    }
    providers = reduce(DataFrame.unionByName, [
        rows.groupBy("npi").agg(F.count(F.lit(1)).alias("n")).withColumn("stage", F.lit(i))
        for i, rows in enumerate(stages.values(), start=1)])
    paid = payment_labels_frame(t).select("npi", F.lit(True).alias("paid")).distinct()
    names = F.array(*map(F.lit, stages))
    return (with_every(providers.join(paid, "npi", "left"), stage=range(1, len(stages) + 1))
            .groupBy("stage").agg(
                F.coalesce(F.sum("n"), F.lit(0)).alias("n_rows"),
                F.count("npi").alias("n_providers"),
                F.count(F.when(F.col("paid"), F.col("npi"))).alias("n_paid"))
            .select("stage", F.element_at(names, F.col("stage")).alias("stage_name"), "n_rows", "n_providers", "n_paid"))
