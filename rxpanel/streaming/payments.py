"""Streaming jobs over arriving payment files.

Payment files are read as a file stream. Running aggregates live in Spark's
state store, whose progress is kept in the checkpoint location: a restarted
stream resumes from the last committed micro-batch, neither losing nor
counting rows twice. No watermark is set, because late rows must still
change the result (an earlier payment date lowers a first date; every row
counts towards totals); the state therefore holds one small record per key.

Each micro-batch writes the keys that it changed into its own folder
(``epoch=N``), and every ``FULL_EVERY``-th one the whole result. A reader takes the
newest row of each key from the last whole result on. It reads finished folders
only, and a replayed micro-batch rewrites the same folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rxpanel.plans.codes import clean_code_list, first_dates_long, payment_codes
from rxpanel.functions.columns import parse_payment_date
from rxpanel.operators.dedupe import keep_max
from rxpanel.operators.joins import broadcast_if_small
from rxpanel.session import exists, list_dirs, scratch_path
from rxpanel.sources.tables import OP_PAYMENTS_SCHEMA, Tables

PAYMENT_FILE_PATTERN = "op_payments*.parquet"
FULL_EVERY = 100  # micro-batches from one whole result to the next
FIRST_PAYMENT_KEYS = ["npi", "category", "name"]
TOTALS_KEYS = ["npi", "year"]


def payment_stream(spark: SparkSession, folder: str, pattern: str = PAYMENT_FILE_PATTERN,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Payment tables in ``folder`` matching ``pattern`` (files or folders of part files), as a stream."""
    reader = spark.readStream.schema(OP_PAYMENTS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{pattern}")


def newest_rows(spark: SparkSession, sink: str, keys: list[str], before: int | None = None) -> DataFrame | None:
    """The newest row of each key that a stream wrote into ``sink`` (before an epoch)."""
    done = [int(d.split("=")[1]) for d in list_dirs(spark, sink)
            if d.startswith("epoch=") and exists(spark, f"{sink}/{d}/_SUCCESS")]
    done = [e for e in done if before is None or e < before]
    if not done:
        return None
    whole = max((e for e in done if is_full(e)), default=0)
    rows = spark.read.option("basePath", sink).parquet(*[f"{sink}/epoch={e:09d}" for e in done if e >= whole])
    return keep_max(rows, keys, [F.col("epoch")]).drop("epoch")


def is_full(epoch: int) -> bool:
    return epoch % FULL_EVERY == FULL_EVERY - 1


def epoch_writer(sink: str, keys: list[str]):
    def write(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        earlier = newest_rows(spark, sink, keys, before=epoch_id) if is_full(epoch_id) else None
        if earlier is not None:
            both = earlier.withColumn("_new", F.lit(0)).unionByName(batch.withColumn("_new", F.lit(1)))
            batch = keep_max(both, keys, [F.col("_new")]).drop("_new")
        batch.write.mode("overwrite").parquet(f"{sink}/epoch={epoch_id:09d}")
    return write


def latest_result(spark: SparkSession, sink: str, keys: list[str]) -> DataFrame:
    """The result so far of a stream that writes into ``sink``."""
    rows = newest_rows(spark, sink, keys)
    if rows is None:
        raise FileNotFoundError(f"no finished result below {sink}")
    return rows


def first_payment_aggregate(stream: DataFrame, code_list: DataFrame) -> DataFrame:
    """Running first payment date per (npi, category, name).

    Repeated rows need no removal here: they cannot change a minimum.
    """
    codes = payment_codes(stream, ["covered_recipient_npi", "date_of_payment"])
    hits = codes.join(broadcast_if_small(code_list), "ndc11").select(
        "record_id", "covered_recipient_npi",
        parse_payment_date("date_of_payment").alias("payment_date"),
        "generic_name", "brand_name")
    return first_dates_long(hits)


def start_first_payment_stream(spark: SparkSession, source: str, code_list: DataFrame,
                               checkpoint: str, sink: str,
                               max_files_per_trigger: int | None = None) -> StreamingQuery:
    agg = first_payment_aggregate(payment_stream(spark, source, max_files_per_trigger=max_files_per_trigger),
                                  code_list)
    return (agg.writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint)
            .foreachBatch(epoch_writer(sink, FIRST_PAYMENT_KEYS))
            .trigger(availableNow=True)
            .start())


def totals_aggregate(stream: DataFrame) -> DataFrame:
    """Running payment rows and dollar sum per (npi, file year)."""
    return stream.groupBy(F.col("covered_recipient_npi").alias("npi"),
                          F.col("file_year").alias("year")).agg(
        F.count(F.lit(1)).alias("num_payments"),
        F.coalesce(F.sum("total_amount_usd"), F.lit(0.0)).alias("total_payment"))


def start_totals_stream(spark: SparkSession, source: str, checkpoint: str, sink: str,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    agg = totals_aggregate(payment_stream(spark, source, max_files_per_trigger=max_files_per_trigger))
    return (agg.writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint)
            .foreachBatch(epoch_writer(sink, TOTALS_KEYS))
            .trigger(availableNow=True)
            .start())


def streaming_first_payment(spark: SparkSession, base: str, run: str | None = None) -> DataFrame:
    """First payment dates per recipient and drug, maintained by a stream.

    Streams the payment files found below ``base`` until all available rows
    are processed and returns the resulting table. ``run`` names the folder of
    the stream's progress and results: a later call with it takes up new files.
    """
    run = run or scratch_path(spark, "stream_first_payment")
    codes = clean_code_list(Tables(spark, base).ndc_codes())
    q = start_first_payment_stream(spark, base, codes, f"{run}/checkpoint", f"{run}/result")
    q.awaitTermination()
    return latest_result(spark, f"{run}/result", FIRST_PAYMENT_KEYS).select(
        "npi", "category", "name", "first_payment_date")


def streaming_payment_totals(spark: SparkSession, base: str, run: str | None = None) -> DataFrame:
    """Per-recipient yearly payment counts and totals, maintained by a stream.

    ``run`` names the folder of the stream's progress and results, as above.
    """
    run = run or scratch_path(spark, "stream_payment_totals")
    q = start_totals_stream(spark, base, f"{run}/checkpoint", f"{run}/result")
    q.awaitTermination()
    return latest_result(spark, f"{run}/result", TOTALS_KEYS).select(
        "npi", "year", "num_payments", "total_payment")
