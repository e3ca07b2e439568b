"""Readers of the study's input tables.

Each table is one Parquet dataset named after the table below a base folder
(``{base}/{name}.parquet``). Readers return lazy DataFrames; Catalyst prunes
the columns a job does not use and pushes its filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PARTD_CLAIMS_SCHEMA = T.StructType([
    T.StructField("prscrbr_npi", T.LongType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("prscrbr_type", T.StringType()),
    T.StructField("prscrbr_last_org_name", T.StringType()),
    T.StructField("prscrbr_first_name", T.StringType()),
    T.StructField("prscrbr_city", T.StringType()),
    T.StructField("prscrbr_state_abrvtn", T.StringType()),
    T.StructField("brnd_name", T.StringType()),
    T.StructField("gnrc_name", T.StringType()),
    T.StructField("tot_clms", T.StringType()),
    T.StructField("tot_day_suply", T.StringType()),
    T.StructField("tot_benes", T.StringType()),
])

NPI_SNAPSHOTS_SCHEMA = T.StructType([
    T.StructField("npi", T.LongType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("taxonomy_code", T.StringType()),
    T.StructField("grouping", T.StringType()),
    T.StructField("classification", T.StringType()),
    T.StructField("specialization", T.StringType()),
    T.StructField("pgender", T.StringType()),
    T.StructField("ploczip", T.StringType()),
    T.StructField("pcredential", T.StringType()),
    T.StructField("enumeration_date", T.StringType()),
])

OP_PAYMENTS_SCHEMA = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("covered_recipient_npi", T.LongType()),
    T.StructField("covered_recipient_first_name", T.StringType()),
    T.StructField("covered_recipient_last_name", T.StringType()),
    T.StructField("total_amount_usd", T.DoubleType()),
    T.StructField("date_of_payment", T.StringType()),
    T.StructField("nature_of_payment", T.StringType()),
    *[T.StructField(f"drug_name_{i}", T.StringType()) for i in range(1, 6)],
    *[T.StructField(f"ndc_{i}", T.StringType()) for i in range(1, 6)],
    T.StructField("program_year", T.IntegerType()),
    T.StructField("publication_date", T.DateType()),
    T.StructField("file_year", T.IntegerType()),
])

# A later delivery lists whole payment rows, with what happened to them.
OP_REFRESH_SCHEMA = T.StructType([
    *OP_PAYMENTS_SCHEMA.fields,
    T.StructField("delivery", T.IntegerType()),
    T.StructField("change_type", T.StringType()),
])

OP_ADDRESSES_SCHEMA = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("recipient_zip_code", T.StringType()),
    T.StructField("recipient_state", T.StringType()),
])

NDC_CODES_SCHEMA = T.StructType([
    T.StructField("ndc", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("brand_name", T.StringType()),
    T.StructField("rxcui", T.LongType()),
    T.StructField("label", T.StringType()),
    T.StructField("tty", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("start_yyyymm", T.IntegerType()),
    T.StructField("end_yyyymm", T.IntegerType()),
])

COUNTY_RANKINGS_SCHEMA = T.StructType([
    T.StructField("fips", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("county", T.StringType()),
    T.StructField("population", T.DoubleType()),
    T.StructField("pct_rural", T.DoubleType()),
    T.StructField("pct_nh_white", T.DoubleType()),
    T.StructField("year", T.IntegerType()),
])

ZIP_COUNTY_SCHEMA = T.StructType([
    T.StructField("zip", T.StringType()),
    T.StructField("county_fips", T.StringType()),
    T.StructField("res_ratio", T.DoubleType()),
    T.StructField("bus_ratio", T.DoubleType()),
    T.StructField("oth_ratio", T.DoubleType()),
    T.StructField("tot_ratio", T.DoubleType()),
    T.StructField("year", T.IntegerType()),
])

COUNTY_AREA_SCHEMA = T.StructType([
    T.StructField("statefp", T.StringType()),
    T.StructField("countyfp", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("aland", T.LongType()),
    T.StructField("awater", T.LongType()),
    T.StructField("year", T.IntegerType()),
])

COUNTY_MEASURES_SCHEMA = T.StructType([
    T.StructField("state_desc", T.StringType()),
    T.StructField("location_name", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("measure", T.StringType()),
    T.StructField("data_value", T.DoubleType()),
    T.StructField("data_value_type", T.StringType()),
])

SCHEMAS = {
    "partd_claims": PARTD_CLAIMS_SCHEMA,
    "npi_snapshots": NPI_SNAPSHOTS_SCHEMA,
    "op_payments": OP_PAYMENTS_SCHEMA,
    "op_refresh": OP_REFRESH_SCHEMA,
    "op_addresses": OP_ADDRESSES_SCHEMA,
    "ndc_codes": NDC_CODES_SCHEMA,
    "county_rankings": COUNTY_RANKINGS_SCHEMA,
    "zip_county": ZIP_COUNTY_SCHEMA,
    "county_area": COUNTY_AREA_SCHEMA,
    "county_measures": COUNTY_MEASURES_SCHEMA,
}


def table_location(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one input table with its fixed schema, columns by name."""
    schema = SCHEMAS[name]
    df = spark.read.parquet(table_location(base, name))
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


class Tables:
    """The input tables below one base folder, read lazily on demand."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base, name)

    def partd_claims(self) -> DataFrame:
        return self.read("partd_claims")

    def npi_snapshots(self) -> DataFrame:
        return self.read("npi_snapshots")

    def op_payments(self) -> DataFrame:
        return self.read("op_payments")

    def op_refresh(self) -> DataFrame:
        return self.read("op_refresh")

    def op_addresses(self) -> DataFrame:
        return self.read("op_addresses")

    def ndc_codes(self) -> DataFrame:
        return self.read("ndc_codes")

    def county_rankings(self) -> DataFrame:
        return self.read("county_rankings")

    def zip_county(self) -> DataFrame:
        return self.read("zip_county")

    def county_area(self) -> DataFrame:
        return self.read("county_area")

    def county_measures(self) -> DataFrame:
        return self.read("county_measures")
