"""Checks of the study's inputs: years that have arrived, and addresses against the registry."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxpanel.functions.columns import zip5
from rxpanel.operators.joins import broadcast_if_small
from rxpanel.plans.county import zip_county_choice
from rxpanel.sources.tables import Tables

# Of each source: the column of its year, the first and last year the study needs, and what names a row within a year.
NEEDED = {
    "partd_claims": ("year", 2017, 2023, ["prscrbr_npi", "brnd_name", "gnrc_name"]),
    "npi_snapshots": ("year", 2017, 2024, ["npi", "month"]),
    "op_payments": ("file_year", 2018, 2023, ["record_id"]),
    "county_rankings": ("year", 2018, 2022, ["fips"]),
    "zip_county": ("year", 2018, 2022, ["zip", "county_fips"]),
    "county_area": ("year", 2018, 2022, ["statefp", "countyfp"]),
    "county_measures": ("year", 2018, 2022, ["state_desc", "location_name", "measure"]),
}


def study_inputs_check(spark: SparkSession, base: str) -> DataFrame:
    """Rows, distinct keys and status of every source and year that the study needs or that a table holds."""
    tables, parts, needed = Tables(spark, base), [], []
    for source, (year, first, last, key) in NEEDED.items():
        # One row per key first: repeats of a key are counted before anything is exchanged.
        keys = tables.read(source).groupBy(F.col(year).alias("year"), *key).agg(F.count(F.lit(1)).alias("n"))
        parts.append(keys.groupBy("year").agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_keys"))
                     .withColumn("source", F.lit(source)))
        needed += [(source, y, True) for y in range(first, last + 1)]
    found = reduce(DataFrame.unionByName, parts).unionByName(
        spark.createDataFrame(needed, "source string, year int, needed boolean"), allowMissingColumns=True)
    both = found.groupBy("source", "year").agg(
        F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"), F.coalesce(F.sum("n_keys"), F.lit(0)).alias("n_keys"),
        F.max("needed").alias("_needed"))
    status = (F.when(F.col("n_rows") == 0, "missing").when(F.col("_needed").isNull(), "unexpected")
              .when(F.col("n_keys") < F.col("n_rows"), "repeats").otherwise("ok"))
    return both.select("source", "year", "n_rows", "n_keys", status.alias("status"))


def payment_address_check(spark: SparkSession, base: str) -> DataFrame:
    """Payments by how the address on them relates to the recipient's practice ZIPs in the registry that year."""
    t = Tables(spark, base)
    county = broadcast_if_small(zip_county_choice(t.zip_county(), t.county_rankings()))
    addresses = t.op_addresses().groupBy("record_id").agg(zip5(F.min("recipient_zip_code")).alias("zip"))
    records = t.op_payments().groupBy("record_id").agg(
        F.min(F.struct("covered_recipient_npi", "file_year", "total_amount_usd")).alias("r")).select(
        "record_id", F.col("r.covered_recipient_npi").alias("npi"), F.col("r.file_year").alias("year"), F.col("r.total_amount_usd").alias("amount"))
    records = records.join(addresses, "record_id", "left").join(county, ["zip", "year"], "left")
    # Practice ZIPs of a provider-year are few, so each payment meets them in one row.
    practice = (t.npi_snapshots().select("npi", "year", zip5("ploczip").alias("zip")).where("npi is not null and zip is not null")
                .join(county, ["zip", "year"], "left").groupBy("npi", "year")
                .agg(F.collect_set("zip").alias("zips"), F.collect_set("fips").alias("counties")))
    known = records.where("npi is not null").join(practice, ["npi", "year"], "left").unionByName(
        records.where("npi is null"), allowMissingColumns=True)
    relation = (F.when(F.col("zip").isNull() | F.col("zips").isNull(), "unknown")
                .when(F.array_contains("zips", F.col("zip")), "same_zip")
                .when(F.col("fips").isNull() | (F.size("counties") == 0), "no_county")
                .when(F.array_contains("counties", F.col("fips")), "same_county").otherwise("other_county"))
    return known.groupBy(F.col("year").alias("file_year"), relation.alias("relation")).agg(
        F.count(F.lit(1)).alias("n_records"), F.count_distinct("npi").alias("n_recipients"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("total_amount"))
