"""The study's tables from the CSV files that their publishers offer.

Files come one per year, with more columns than the study uses and in an order
that changes between years. Columns are found by header name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxpanel.functions.columns import parse_mdy
from rxpanel.sources.files import read_delimited, read_yearly_rows, split_rejects, write_checkpoint
from rxpanel.sources.tables import SCHEMAS

# Names in the publishers' headers where they are not the table's own names
# (case doesn't matter).
RENAMED = {
    "partd_claims": {},
    "op_payments": {
        "total_amount_usd": "Total_Amount_of_Payment_USDollars",
        "nature_of_payment": "Nature_of_Payment_or_Transfer_of_Value",
        "publication_date": "Payment_Publication_Date",
        **{f"drug_name_{i}": f"Name_of_Drug_or_Biological_or_Device_or_Medical_Supply_{i}" for i in range(1, 6)},
        **{f"ndc_{i}": f"Associated_Drug_or_Biological_NDC_{i}" for i in range(1, 6)},
    },
    "ndc_codes": {
        "ndc": "F3_ndc", "brand_name": "Brand Name", "rxcui": "F3_rxcui", "label": "F2_name", "tty": "F2_tty",
        "status": "F3_status", "start_yyyymm": "F3_startDate", "end_yyyymm": "F3_endDate",
    },
    "county_rankings": {"pct_rural": "% rural", "pct_nh_white": "% Non-Hispanic white"},
    "zip_county": {"county_fips": "COUNTY"},
    "county_area": {},
    "county_measures": {"state_desc": "StateDesc", "location_name": "LocationName"},
}


def year_column(name: str) -> str | None:
    """The column that the name of a table's file gives; the drug-code list has none."""
    return next((c for c in ("file_year", "year") if c in SCHEMAS[name].names), None)


# Table columns and their header names, by table.
PUBLISHED_HEADERS = {name: {c: renamed.get(c, c) for c in SCHEMAS[name].names if c != year_column(name)}
                     for name, renamed in RENAMED.items()}


def _typed(field: T.StructField) -> Column:
    text = F.col(field.name)
    if isinstance(field.dataType, T.DateType):
        return F.coalesce(parse_mdy(text), text.try_cast("date"))
    return text if isinstance(field.dataType, T.StringType) else text.try_cast(field.dataType)


def load_published(spark: SparkSession, name: str, paths_by_year: dict[int | None, str],
                   out: str) -> tuple[DataFrame, DataFrame]:
    """Load the yearly files of one table into ``out``; return (table, rejects).

    Text arrives unchanged, line breaks included. A number or date that can't be
    read is null. Short rows are kept with nulls; rows with more fields than
    their header are kept apart as rejects. A table without a year takes one
    path under the key None.
    """
    headers, year = PUBLISHED_HEADERS[name], year_column(name)
    rows = (read_yearly_rows(spark, paths_by_year, headers, year, multi_line=True) if year
            else read_delimited(spark, paths_by_year[None], headers, multi_line=True))
    typed = rows.select(*[_typed(f).alias(f.name) for f in SCHEMAS[name].fields], "reason", "raw_record")
    return split_rejects(write_checkpoint(typed, name, [year] if year else None, path=out))


def column_arrivals(table: DataFrame, name: str) -> DataFrame:
    """Per file year and column: rows, filled values, and the smallest and largest text.

    A value is filled when it is neither null nor empty. One grouping takes all columns.
    """
    year = year_column(name)
    text = {f.name: isinstance(f.dataType, T.StringType) for f in table.schema.fields if f.name != year}
    value = {c: F.nullif(F.col(c), F.lit("")) if is_text else F.col(c) for c, is_text in text.items()}
    no_text = F.lit(None).cast("string")
    columns = [F.struct(
        F.lit(c).alias("column_name"), F.count(F.lit(1)).alias("n_rows"), F.count(value[c]).alias("n_filled"),
        (F.min(value[c]) if text[c] else no_text).alias("min_value"),
        (F.max(value[c]) if text[c] else no_text).alias("max_value")) for c in text]
    by_year = table.groupBy((F.col(year) if year else F.lit(None)).cast("int").alias("file_year"))
    return by_year.agg(F.array(*columns).alias("columns")).select(
        F.lit(name).alias("source"), "file_year", F.inline("columns"))
