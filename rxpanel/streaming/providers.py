"""Registry history kept current while monthly snapshots stream in.

The stream's state holds one row per provider and month: the first of that month's
snapshots. It doesn't depend on the order of arrival, and a late month is simply one
more row. Spans of unchanged attributes are read off the months, so a late snapshot
splits, lengthens or joins spans without being treated on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rxpanel.functions.columns import zip5
from rxpanel.session import scratch_path
from rxpanel.sources.tables import NPI_SNAPSHOTS_SCHEMA
from rxpanel.streaming.payments import epoch_writer, latest_result

SNAPSHOT_FILE_PATTERN = "npi_snapshots*.parquet"
MONTH_KEYS = ["npi", "period"]
ATTRIBUTES = ["zip", "pcredential", "taxonomy_code"]


def monthly_states(snapshots: DataFrame) -> DataFrame:
    """The state of each provider in each month with a snapshot; of several, the first in text order, nulls last."""
    rows = snapshots.where(F.col("month").between(1, 12)).select(
        "npi", (F.col("year").cast("long") * 100 + F.col("month")).alias("period"), zip5("ploczip").alias("zip"), *ATTRIBUTES[1:])
    order = [x for c in ATTRIBUTES for x in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))]
    return rows.groupBy(*MONTH_KEYS).agg(F.min(F.struct(*order)).alias("s")).select(*MONTH_KEYS, *[f"s.{c}" for c in ATTRIBUTES])


def spans(months: DataFrame) -> DataFrame:
    """Neighbouring months with equal attributes as one span, up to the next span's first month."""
    order = Window.partitionBy("npi").orderBy("period")
    state = F.struct(*ATTRIBUTES)
    before = F.lag(state).over(order)
    starts = months.withColumn("_new", before.isNull() | ~state.eqNullSafe(before)).where("_new")
    return starts.select("npi", F.col("period").alias("from_yyyymm"), F.lead("period").over(order).alias("until_yyyymm"), *ATTRIBUTES)


def start_history_stream(spark: SparkSession, source: str, checkpoint: str, sink: str,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    reader = spark.readStream.schema(NPI_SNAPSHOTS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return (monthly_states(reader.parquet(f"{source.rstrip('/')}/{SNAPSHOT_FILE_PATTERN}"))
            .writeStream.outputMode("update").option("checkpointLocation", checkpoint)
            .foreachBatch(epoch_writer(sink, MONTH_KEYS)).trigger(availableNow=True).start())


def streaming_provider_history(spark: SparkSession, base: str, run: str | None = None) -> DataFrame:
    """Dated history of each provider's practice ZIP, credential and taxonomy, maintained by a stream.

    ``run`` names the folder of the stream's progress and results: a later call with it takes up new files.
    """
    run = run or scratch_path(spark, "stream_provider_history")
    start_history_stream(spark, base, f"{run}/checkpoint", f"{run}/result").awaitTermination()
    return spans(latest_result(spark, f"{run}/result", MONTH_KEYS))
