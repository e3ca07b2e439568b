"""Industry-payment jobs: yearly totals, deduplication, drug labels, reports.

Payment records are the largest input and the most skewed: one recipient can
hold a large share of all rows. Every job here therefore aggregates with
map-side partial aggregation (never a window or collect over raw rows of a
recipient), and drug labelling is a projection against the constant brand
list, so it needs neither a join nor a shuffle.

"Distinct rows" of the payment table: rows equal in record_id are equal, so a
job first prunes to the columns it needs plus record_id, and removes repeats
on that narrow projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxpanel import constants as C
from rxpanel.functions.columns import (
    first_brand_in,
    generics_named,
    names_any_brand,
    parse_mdy,
    parse_payment_date,
    payment_date_layout,
)
from rxpanel.operators.as_of import join_as_of
from rxpanel.operators.joins import broadcast_if_small
from rxpanel.operators.near_words import near_words
from rxpanel.plans.claims import approx_distinct
from rxpanel.session import partitions_for, scratch_path
from rxpanel.sources.files import read_parquet_by_pattern, stored_once, write_checkpoint
from rxpanel.sources.tables import OP_PAYMENTS_SCHEMA, Tables, table_location

NAMES = list(C.PAYMENT_NAME_COLUMNS)
DEDUPE_KEY_NAMES = NAMES[:4]
RECIPIENT = "covered_recipient_npi"


# ---------------------------------------------------------------- building blocks

def year_totals(payments: DataFrame) -> DataFrame:
    """Rows and dollars per (recipient, file year), all products, repeats counted."""
    return payments.groupBy(F.col(RECIPIENT).alias("npi"), F.col("file_year").alias("year")).agg(
        F.count(F.lit(1)).alias("num_payments"),
        F.coalesce(F.sum("total_amount_usd"), F.lit(0.0)).alias("total_payment"))


def dedupe_payments(payments: DataFrame) -> DataFrame:
    """One row per (recipient, file year, product names 1-4) with year totals.

    A single grouping by the dedupe key keeps one whole row per group (the
    least record_id, with its other columns). The recipient-year totals are
    joined on, so a recipient with very many payments is summed before the
    shuffle and its rows can be split. Names are upper-cased after the choice.
    """
    key = [F.col(RECIPIENT).alias("npi"), F.col("file_year").alias("year"), *[F.col(c) for c in DEDUPE_KEY_NAMES]]
    kept = F.min(F.struct("record_id", "drug_name_5", "total_amount_usd", "date_of_payment"))
    groups = payments.groupBy(*key).agg(kept.alias("_row"))
    totals = year_totals(payments).withColumnsRenamed({"npi": "_npi", "year": "_year"})
    same = F.col("npi").eqNullSafe(F.col("_npi")) & F.col("year").eqNullSafe(F.col("_year"))
    return groups.join(totals, same).select(
        "npi", "year",
        *[F.upper(c).alias(c) for c in DEDUPE_KEY_NAMES],
        F.upper("_row.drug_name_5").alias("drug_name_5"),
        F.col("_row.record_id").alias("record_id"),
        F.col("_row.total_amount_usd").alias("total_amount_usd"),
        parse_mdy(F.col("_row.date_of_payment")).alias("payment_date"),
        "num_payments",
        "total_payment",
    )


def generic_labels(deduped: DataFrame) -> DataFrame:
    """One row per (recipient, year, generic) named by any product name."""
    labelled = deduped.select("npi", "year", "num_payments", "total_payment",
                              F.explode(generics_named(NAMES)).alias("gnrc_name"))
    return labelled.groupBy("npi", "year", "gnrc_name").agg(
        F.lit(1).alias("payment_encounter"),
        F.max("num_payments").alias("num_payments"),
        F.max("total_payment").alias("total_payment"))


def payment_labels_frame(tables: Tables) -> DataFrame:
    return generic_labels(dedupe_payments(tables.op_payments()))


def distinct_records(payments: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct payment rows narrowed to ``columns`` (record_id is always kept)."""
    cols = ["record_id"] + [c for c in columns if c != "record_id"]
    return payments.select(*cols).distinct()


def labelled_records(payments: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct payment rows, one per studied generic their product names name."""
    rows = distinct_records(payments, list(dict.fromkeys(columns + NAMES)))
    return rows.select(*dict.fromkeys(["record_id"] + columns),
                       F.explode(generics_named(NAMES)).alias("gnrc_name"))


# ---------------------------------------------------------------- jobs

def payment_year_totals(spark: SparkSession, base: str) -> DataFrame:
    """Payment rows and dollars per recipient and file year, before dedupe."""
    return year_totals(Tables(spark, base).op_payments())


def yearly_payment_totals_from_files(spark: SparkSession, paths_by_year: dict[int, str]) -> DataFrame:
    """The same totals from one payment file (or folder) per year.

    Each file is read with the fixed schema and tagged with the year of the
    file, which is the year a payment is counted in.
    """
    frames = []
    columns = [f.name for f in OP_PAYMENTS_SCHEMA.fields if f.name != "file_year"]
    schema = OP_PAYMENTS_SCHEMA
    for year in sorted(paths_by_year):
        df = spark.read.schema(schema).parquet(paths_by_year[year])
        frames.append(df.select(*columns).withColumn("file_year", F.lit(int(year))))
    union = frames[0]
    for f in frames[1:]:
        union = union.unionByName(f)
    return year_totals(union)


def payment_dedupe(spark: SparkSession, base: str) -> DataFrame:
    """One payment row per recipient, year and first four product names."""
    return dedupe_payments(Tables(spark, base).op_payments())


def payment_generic_labels(spark: SparkSession, base: str) -> DataFrame:
    """Recipient-years labelled with each studied generic their payments name."""
    return payment_labels_frame(Tables(spark, base))


def payment_date_parse(spark: SparkSession, base: str) -> DataFrame:
    """Payment date text as a date, with the layout that parsed it."""
    p = Tables(spark, base).op_payments()
    d = F.col("date_of_payment")
    return p.select("record_id", d, parse_payment_date(d).alias("payment_date"),
                    payment_date_layout(d).alias("layout"))


QUARANTINE_REASONS = ("npi_missing", "date_invalid", "amount_missing", "amount_negative",
                      "year_mismatch")


def quarantine_reasons(payments: DataFrame) -> DataFrame:
    """Payments with an array of the rules each row fails."""
    date = parse_payment_date("date_of_payment")
    amount = F.col("total_amount_usd")
    rules = [
        ("npi_missing", F.col(RECIPIENT).isNull()),
        ("date_invalid", date.isNull()),
        ("amount_missing", amount.isNull()),
        ("amount_negative", amount < 0),
        ("year_mismatch", F.year(date) != F.col("program_year")),
    ]
    reasons = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]),
                       lambda r: r.isNotNull())
    return payments.withColumn("reasons", reasons)


def split_quarantine(payments: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write payments once, partitioned into ``status=clean`` and
    ``status=quarantine``; return (clean rows, quarantined rows with reasons)."""
    flagged = quarantine_reasons(payments).withColumn(
        "status", F.when(F.size("reasons") > 0, F.lit("quarantine")).otherwise(F.lit("clean")))
    flagged.write.mode("overwrite").partitionBy("status").parquet(path)
    stored = payments.sparkSession.read.parquet(path)
    clean = stored.where(F.col("status") == "clean").select(*payments.columns)
    bad = stored.where(F.col("status") == "quarantine").select(*payments.columns, "reasons")
    return clean, bad


def payments_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Payment rows unusable for analysis, one row per failed rule."""
    _, bad = split_quarantine(Tables(spark, base).op_payments(), scratch_path(spark, "payments_split"))
    return bad.select("record_id", "file_year", F.explode("reasons").alias("reason"))


def payments_late_records(spark: SparkSession, base: str) -> DataFrame:
    """Records published in a later year's file than their program year."""
    p = Tables(spark, base).op_payments().where(F.col("file_year") > F.col("program_year"))
    rows = distinct_records(p, ["program_year", "file_year", "total_amount_usd"])
    return rows.groupBy("program_year", "file_year").agg(
        F.count_distinct("record_id").alias("n_records"),
        F.coalesce(F.sum("total_amount_usd"), F.lit(0.0)).alias("total_amount"))


def glp1_recipient_records(payments: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct rows with a recipient and a studied brand in any product name."""
    p = payments.where(F.col(RECIPIENT).isNotNull() & names_any_brand(NAMES))
    return distinct_records(p, columns)


def top_paid_providers(spark: SparkSession, base: str, k: int = 100) -> DataFrame:
    """The ``k`` recipients with the most GLP-1-related dollars, all years.

    The ordered limit is planned as a per-partition top-k followed by one
    merge of k rows per partition, so no full sort of recipients happens.
    """
    rows = glp1_recipient_records(Tables(spark, base).op_payments(),
                                  ["covered_recipient_npi", "total_amount_usd"])
    per_npi = rows.groupBy(F.col(RECIPIENT).alias("npi")).agg(
        F.coalesce(F.sum("total_amount_usd"), F.lit(0.0)).alias("total_amount"),
        F.count_distinct("record_id").alias("n_records"))
    order = [F.col("total_amount").desc(), F.col("npi").asc()]
    top = per_npi.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "npi", "total_amount", "n_records")


def approx_payment_amount_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Median and 90th percentile payment per generic and program year.

    ``percentile_approx`` keeps a bounded summary per group (relative rank
    error 1/10000), merged across partitions, instead of sorting each group.
    """
    p = Tables(spark, base).op_payments().where(F.col("total_amount_usd").isNotNull())
    rows = labelled_records(p, ["program_year", "total_amount_usd"])
    q = F.percentile_approx("total_amount_usd", [0.5, 0.9], 10000)
    return (rows.groupBy("gnrc_name", "program_year")
            .agg(F.count(F.lit(1)).alias("n_rows"), q.alias("_q"))
            .select("gnrc_name", "program_year", "n_rows",
                    F.col("_q")[0].alias("median_amount"), F.col("_q")[1].alias("p90_amount")))


def payments_by_nature_generic_year(spark: SparkSession, base: str) -> DataFrame:
    """GLP-1-related dollars and records by nature of payment, generic, year."""
    rows = labelled_records(Tables(spark, base).op_payments(),
                            ["nature_of_payment", "program_year", "total_amount_usd"])
    return rows.groupBy("nature_of_payment", "gnrc_name", "program_year").agg(
        F.count_distinct("record_id").alias("n_records"),
        F.coalesce(F.sum("total_amount_usd"), F.lit(0.0)).alias("total_amount"))


def monthly_payment_amounts(spark: SparkSession, base: str) -> DataFrame:
    """Monthly GLP-1-related dollars, records and recipients per generic."""
    rows = labelled_records(Tables(spark, base).op_payments(),
                            ["covered_recipient_npi", "date_of_payment", "total_amount_usd"])
    dated = rows.withColumn("payment_date", parse_payment_date("date_of_payment")) \
        .where(F.col("payment_date").isNotNull())
    return dated.groupBy("gnrc_name", F.trunc("payment_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_records"),  # each record occurs once per generic
        F.count_distinct(F.col(RECIPIENT)).alias("n_recipients"),
        F.coalesce(F.sum("total_amount_usd"), F.lit(0.0)).alias("total_amount"))


def payment_brand_name_variants(spark: SparkSession, base: str) -> DataFrame:
    """Raw product-name spellings that contain a studied brand, with counts."""
    p = Tables(spark, base).op_payments()
    names = p.select(F.explode(F.array(*NAMES)).alias("raw_name")).where(F.col("raw_name").isNotNull())
    counted = names.groupBy("raw_name").agg(F.count(F.lit(1)).alias("n_slots"))
    brand = first_brand_in("raw_name")
    return (counted.select("raw_name", brand.alias("brand"), "n_slots")
            .where(F.col("brand").isNotNull())
            .select("raw_name", "brand", (F.col("raw_name") == F.col("brand")).alias("exact_match"),
                    "n_slots"))


def payment_concentration(spark: SparkSession, base: str, top: int = 10) -> DataFrame:
    """Share of GLP-1-related dollars held by the top recipients per year.

    Per-(year, recipient) totals come from a partial aggregation; the top
    recipients per year come from a ranked window that Spark limits on the
    map side before the shuffle, so no task holds all recipients of a year.
    """
    rows = glp1_recipient_records(Tables(spark, base).op_payments(),
                                  ["covered_recipient_npi", "program_year", "total_amount_usd"])
    per = rows.groupBy("program_year", F.col(RECIPIENT).alias("npi")).agg(
        F.coalesce(F.sum("total_amount_usd"), F.lit(0.0)).alias("total"))
    w = Window.partitionBy("program_year").orderBy(F.col("total").desc(), F.col("npi").asc())
    ranked = per.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= top)
    tops = ranked.groupBy("program_year").agg(
        F.sum(F.when(F.col("_rank") == 1, F.col("total"))).alias("_top1"),
        F.sum("total").alias("_top10"))
    years = per.groupBy("program_year").agg(F.count(F.lit(1)).alias("n_recipients"),
                                            F.sum("total").alias("total_amount"))

    def share(c: str):
        return F.when(F.col("total_amount") != 0, F.col(c) / F.col("total_amount"))

    return years.join(tops, "program_year").select(
        "program_year", "n_recipients", "total_amount",
        share("_top1").alias("top1_share"), share("_top10").alias("top10_share"))


def approx_distinct_paid_recipients(spark: SparkSession, base: str) -> DataFrame:
    """Distinct paid recipients per generic and program year, by sketch."""
    p = Tables(spark, base).op_payments().where(F.col(RECIPIENT).isNotNull())
    labelled = p.select("covered_recipient_npi", "program_year",
                        F.explode(generics_named(NAMES)).alias("gnrc_name"))
    return approx_distinct(labelled, ["gnrc_name", "program_year"], "covered_recipient_npi",
                           "approx_recipients")


def payments_by_pattern(spark: SparkSession, folder: str,
                        pattern: str = "op_payments*.parquet") -> DataFrame:
    """All payment files below ``folder`` whose name matches ``pattern``, one scan."""
    return read_parquet_by_pattern(spark, folder, pattern).select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in OP_PAYMENTS_SCHEMA.fields])


# ---------------------------------------------------------------- misspelt names, registry as of the payment

def misspelt_brands(payments: DataFrame, edits: int = 2) -> DataFrame:
    """Payment rows with a misspelt studied brand, whose generic none of their names gives.

    ``payments`` has record_id, delivery, the recipient and the product names. A word is
    an unbroken run of the letters A-Z. The distinct words are compared with the brands
    once, and the few misspellings among them are looked up in all rows.
    """
    words = F.flatten(F.transform(F.array(*NAMES), lambda n: F.regexp_extract_all(
        F.coalesce(F.upper(n), F.lit("")), F.lit("[A-Z]+"), F.lit(0))))
    rows = payments.select("record_id", "delivery", F.col(RECIPIENT).alias("npi"), generics_named(NAMES).alias("found"),
                           F.explode(F.array_distinct(words)).alias("word"))
    brands = payments.sparkSession.createDataFrame(
        [(b, g) for g, names in C.BRANDS_BY_GENERIC.items() for b in names], "brand string, gnrc_name string")
    near = near_words(rows.select("word").distinct(), brands.select(F.col("brand").alias("target")), edits)
    near = write_checkpoint(near, "near_brands").withColumnRenamed("target", "brand").join(F.broadcast(brands), "brand")
    missed = rows.join(broadcast_if_small(near), "word").where(~F.array_contains("found", F.col("gnrc_name")))
    return missed.groupBy("record_id", "delivery", "brand", "gnrc_name").agg(
        F.min("npi").alias("npi"), F.min(F.struct("edits", "word")).alias("_first")).select(
        "record_id", "delivery", "brand", "gnrc_name", "npi", "_first.word", "_first.edits")


def payments_misspelt_brands(spark: SparkSession, base: str) -> DataFrame:
    """Published and later delivered payments that the study misses because a brand is misspelt."""
    t = Tables(spark, base)
    first = t.op_payments().withColumn("delivery", F.lit(None).cast("int"))
    return misspelt_brands(first.unionByName(t.op_refresh().drop("change_type")))


def registry_as_of(payments: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Each payment record with its recipient's registry attributes as of the month of payment."""
    def months(year: Column, month: Column) -> Column:
        return year * 12 + month - 1

    date = parse_payment_date("date_of_payment")
    records = payments.groupBy("record_id").agg(F.min(F.struct(RECIPIENT, date.alias("date"))).alias("r")).select(
        "record_id", F.col(f"r.{RECIPIENT}").alias("npi"), F.col("r.date").alias("payment_date"),
        months(F.year("r.date"), F.month("r.date")).alias("month"))
    history = snapshots.where(F.col("month").between(1, 12)).select(
        "npi", months(F.col("year"), F.col("month")).alias("month"), "classification", "pcredential", "ploczip")
    return join_as_of(records, history, "npi", "month").select(
        "record_id", "npi", "payment_date", F.floor(F.col("as_of") / 12).cast("int").alias("snapshot_year"),
        (F.col("as_of") % 12 + 1).cast("int").alias("snapshot_month"), (F.col("month") - F.col("as_of")).alias("months_old"),
        "classification", "pcredential", "ploczip")


def payments_registry_as_of(spark: SparkSession, base: str) -> DataFrame:
    """Registry attributes of each payment's recipient as they stood when it was made."""
    t = Tables(spark, base)
    return registry_as_of(t.op_payments(), t.npi_snapshots())


# The records of one recipient are spread over as many tasks until they are summed.
RECIPIENT_SLICES = 32


def payment_totals_all_levels(spark: SparkSession, base: str) -> DataFrame:
    """GLP-1-related payments by generic, program year, nature and specialty, with all subtotals.

    A record that names two generics counts once where generics are taken together.
    The specialty is the prescriber type found on most of the recipient's claims.

    Payments are reduced to one row per recipient and lowest level. All levels of one
    recipient are then totalled in one place, so that counting recipients needs no
    distinct count, and the tasks become more, not larger, when the input grows.
    """
    t = Tables(spark, base)
    parts = partitions_for(spark, *[table_location(base, name) for name in ("op_payments", "partd_claims")])
    types = (t.partd_claims().where("prscrbr_npi is not null and prscrbr_type is not null")
             .repartition(parts, "prscrbr_npi").distinct()
             .groupBy(F.col("prscrbr_npi").alias("npi"), "prscrbr_type").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("npi").agg(F.min(F.struct(-F.col("n"), "prscrbr_type")).alias("_t"))
             .select("npi", F.col("_t.prscrbr_type").alias("specialty")))
    records = (t.op_payments().where(names_any_brand(NAMES))
               .select("record_id", RECIPIENT, "program_year", "nature_of_payment", "total_amount_usd", *NAMES,
                       F.pmod(F.xxhash64("record_id"), F.lit(RECIPIENT_SLICES)).alias("_slice"))
               .repartition(parts, RECIPIENT, "_slice").distinct())
    labels = records.select(RECIPIENT, "_slice", "program_year", "nature_of_payment", "total_amount_usd",
                            F.posexplode(generics_named(NAMES)).alias("_label", "gnrc_name"))
    # The first label of each record stands for it where generics are taken together.
    first = F.col("_label") == 0
    small = labels.groupBy(RECIPIENT, "_slice", "program_year", "nature_of_payment", "gnrc_name").agg(
        F.count(F.lit(1)).alias("n"), F.sum("total_amount_usd").alias("amount"),
        F.count_if(first).alias("n_first"), F.sum(F.when(first, F.col("total_amount_usd"))).alias("amount_first"))
    small = small.repartition(parts, RECIPIENT).join(types, F.col(RECIPIENT) == F.col("npi"), "left")

    flags = {"gnrc_name": "all_generics", "program_year": "all_years", "nature_of_payment": "all_natures",
             "specialty": "all_specialties"}
    levels = small.withColumn("_level", F.explode(F.sequence(F.lit(0), F.lit(2 ** len(flags) - 1))))
    levels = levels.withColumns({flag: F.col("_level").bitwiseAND(1 << i) != 0 for i, flag in enumerate(flags.values())})
    levels = levels.select(
        RECIPIENT, *[F.when(~F.col(flag), F.col(c)).alias(c) for c, flag in flags.items()], *flags.values(),
        F.when(F.col("all_generics"), F.col("n_first")).otherwise(F.col("n")).alias("n"),
        F.when(F.col("all_generics"), F.col("amount_first")).otherwise(F.col("amount")).alias("amount"))
    keys = [*flags, *flags.values()]
    each = levels.groupBy(RECIPIENT, *keys).agg(F.sum("n").alias("n"), F.sum("amount").alias("amount"))
    return each.groupBy(*keys).agg(F.sum("n").alias("n_records"), F.count(RECIPIENT).alias("n_recipients"),
                                   F.coalesce(F.sum("amount"), F.lit(0.0)).alias("total_amount"))


OVERLAP_LOG_ENTRIES = 13  # sketches keep up to 2**13 hashes and are exact below; the error is about 1 % of a union


def recipient_sketches(payments: DataFrame) -> DataFrame:
    """One small summary of the distinct recipients of each generic and program year."""
    labelled = payments.where(F.col(RECIPIENT).isNotNull()).select(
        RECIPIENT, F.col("program_year").alias("year"), F.explode(generics_named(NAMES)).alias("gnrc"))
    return labelled.groupBy("gnrc", "year").agg(F.theta_sketch_agg(RECIPIENT, OVERLAP_LOG_ENTRIES).alias("sketch"))


def sketch_overlaps(sketches: DataFrame) -> DataFrame:
    """Estimated sizes and common recipients of every two groups, from their summaries alone."""
    a, b = (sketches.withColumnsRenamed({c: f"{c}_{side}" for c in sketches.columns}) for side in "ab")
    # As many rows as generics times years; the result has one for each pair.
    pairs = a.join(F.broadcast(b), F.struct("gnrc_a", "year_a") < F.struct("gnrc_b", "year_b"))
    size = F.theta_sketch_estimate
    return pairs.select("gnrc_a", "year_a", "gnrc_b", "year_b", size("sketch_a").alias("n_a"), size("sketch_b").alias("n_b"),
                        size(F.theta_intersection("sketch_a", "sketch_b")).alias("n_both"))


def paid_recipient_overlap(spark: SparkSession, base: str) -> DataFrame:
    """Recipients that any two generics and program years have in common, estimated from stored summaries."""
    return sketch_overlaps(stored_once(spark, base, "recipient_sketches", lambda: recipient_sketches(
        Tables(spark, base).op_payments()), ["op_payments"]))
