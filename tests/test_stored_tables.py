"""Stored results follow their input; tables may be files or folders; odd values don't stop a job."""

from __future__ import annotations

import re
import tempfile

import pytest
from pyspark.sql import functions as F

from rxpanel import session
from rxpanel.plans import panel, payments, providers, study_tables
from rxpanel.session import setting
from rxpanel.sources.files import stored_once
from rxpanel.streaming import payments as streaming
from rxpanel.streaming.payments import streaming_payment_totals


def test_stored_table_is_reused_until_the_input_changes(spark):
    base = tempfile.mkdtemp(prefix="run-input-")
    calls = []

    def build():
        calls.append(1)
        return spark.read.parquet(f"{base}/t.parquet")

    spark.range(3).write.parquet(f"{base}/t.parquet")
    assert [stored_once(spark, base, "stored-test", build).count() for _ in range(2)] == [3, 3]
    assert len(calls) == 1
    spark.range(5).write.mode("append").parquet(f"{base}/t.parquet")
    assert stored_once(spark, base, "stored-test", build).count() == 8


def test_only_the_named_tables_renew_a_stored_one(spark):
    base = tempfile.mkdtemp(prefix="run-input-")
    calls = []

    def build():
        calls.append(1)
        return spark.read.parquet(f"{base}/a.parquet")

    spark.range(3).write.parquet(f"{base}/a.parquet")
    for n in (1, 2):
        assert stored_once(spark, base, "stored-one", build, ["a"], "id").count() == 3
        spark.range(n).write.mode("append").parquet(f"{base}/other.parquet")
    assert len(calls) == 1


def test_panel_reads_rows_by_provider_without_exchange(spark, sf0001):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        a = panel.with_npi_indicator(panel.stored_analysis_set(spark, sf0001)).groupBy("npi").agg(F.max("pay_indicator"))
        assert "Exchange" not in a._jdf.queryExecution().executedPlan().toString()
        with setting(spark, "spark.sql.requireAllClusterKeysForCoPartition", "false"):
            rows = panel.stored_claims_with_provider(spark, sf0001)
            grid = panel.balanced_panel_frame(rows)._jdf.queryExecution().executedPlan().toString()
    # The names of the grid are looked up, and its provider-years are built from the stored rows in place.
    assert "hashpartitioning(npi" not in grid


def test_payment_tables_in_nested_folders(spark, sf0001):
    base = tempfile.mkdtemp(prefix="run-nested-")
    whole = spark.read.parquet(f"{sf0001}/op_payments.parquet")
    whole.where("file_year < 2021").write.parquet(f"{base}/op_payments_early.parquet")
    whole.where("file_year >= 2021").repartition(2).write.parquet(f"{base}/late/deep/op_payments_late.parquet")
    assert payments.payments_by_pattern(spark, base).count() == whole.count()


def test_payment_tables_as_file_or_folder(spark, sf0001):
    base = tempfile.mkdtemp(prefix="run-folder-")
    whole = spark.read.parquet(f"{sf0001}/op_payments.parquet")
    whole.repartition(3).write.parquet(f"{base}/op_payments.parquet")
    assert payments.payments_by_pattern(spark, base).count() == payments.payments_by_pattern(spark, sf0001).count()
    same = [sorted(map(tuple, streaming_payment_totals(spark, d).select("npi", "year", "num_payments").collect()), key=str)
            for d in (base, sf0001)]
    assert same[0] == same[1] and same[0]


def test_stream_resumes_with_new_files_only(spark, sf0001):
    base, run = tempfile.mkdtemp(prefix="run-files-"), tempfile.mkdtemp(prefix="run-stream-")
    whole = spark.read.parquet(f"{sf0001}/op_payments.parquet")
    early, late = whole.where("file_year < 2021"), whole.where("file_year >= 2021")
    early.write.parquet(f"{base}/op_payments_a.parquet")
    assert streaming_payment_totals(spark, base, run).agg(F.sum("num_payments")).first()[0] == early.count()
    late.write.parquet(f"{base}/op_payments_b.parquet")
    assert streaming_payment_totals(spark, base, run).agg(F.sum("num_payments")).first()[0] == whole.count()


def test_stream_result_over_many_small_batches(spark, sf0001, monkeypatch):
    monkeypatch.setattr(streaming, "FULL_EVERY", 3)  # whole results at epochs 2 and 5
    base, run = tempfile.mkdtemp(prefix="run-files-"), tempfile.mkdtemp(prefix="run-stream-")
    whole = spark.read.parquet(f"{sf0001}/op_payments.parquet")
    whole.repartition(7).write.parquet(f"{base}/op_payments.parquet")
    streaming.start_totals_stream(spark, base, f"{run}/checkpoint", f"{run}/result", max_files_per_trigger=1).awaitTermination()
    found = streaming.latest_result(spark, f"{run}/result", streaming.TOTALS_KEYS)
    columns = ["npi", "year", "num_payments"]
    expected = payments.year_totals(whole).select(*columns)
    assert sorted(map(tuple, found.select(*columns).collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)
    assert spark.read.parquet(f"{run}/result/epoch=000000006").count() < found.count()


def test_oversized_enumeration_year_gives_no_years(spark):
    rows = spark.createDataFrame([(1, 2022.0), (2, 9e12), (3, 1999.0)], "npi long, enu_year double")
    found = {(r.npi, r.year) for r in panel.provider_years(rows).collect()}
    assert found == {(1, 2022), (1, 2023), *((3, y) for y in range(2018, 2024))}


def test_month_outside_the_year_counts_as_missing(spark):
    rows = spark.createDataFrame(
        [(1, 2019, 13, "a", "MD", "t"), (1, 2019, 5, "b", "MD", "t")],
        "npi long, year int, month int, ploczip string, pcredential string, taxonomy_code string")
    spans = providers.attribute_history(rows).orderBy("span").collect()
    assert [(s.ploczip, str(s.valid_from)) for s in spans] == [("a", "2019-01-01"), ("b", "2019-05-01")]


def buckets_read(df) -> list[str]:
    """How many buckets each scan of a stored table has."""
    return re.findall(r"SelectedBucketsCount: \d+ out of (\d+)", df._jdf.queryExecution().executedPlan().toString())


@pytest.fixture(scope="module")
def larger(spark, sf0001):
    """A copy of the small tables whose stored results are laid out like those of a large input."""
    base = tempfile.mkdtemp(prefix="run-larger-")
    for name in [*panel.ANALYSIS_TABLES, "zip_county", "county_rankings", "county_area", "county_measures"]:
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{base}/{name}.parquet")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(session, "PARTITION_BYTES", 10_000)
        panel.stored_analysis_set(spark, base)
    return base


def test_larger_inputs_are_stored_in_more_buckets(spark, sf0001, larger):
    shuffled = int(spark.conf.get("spark.sql.shuffle.partitions"))
    years = panel.years_of_practice(spark, larger)
    assert buckets_read(years) and all(int(n) > shuffled for n in buckets_read(years))
    assert "Exchange" not in years._jdf.queryExecution().executedPlan().toString()
    assert sorted(years.collect()) == sorted(panel.years_of_practice(spark, sf0001).collect())


def test_study_report_reads_the_panel_in_small_buckets(spark, sf0001, larger):
    report = study_tables.study_tables_report(spark, larger)
    shuffled = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert buckets_read(report) and all(int(n) > shuffled for n in buckets_read(report))
    counts = ["study_table", "label", "n_paid", "n_unpaid", "npi_paid", "npi_unpaid"]
    assert set(report.select(*counts).collect()) == set(study_tables.study_tables_report(spark, sf0001).select(*counts).collect())


def test_yearly_county_tests_read_the_panel_in_small_buckets(spark, sf0001, larger):
    tests = study_tables.county_context_welch_by_year(spark, larger)
    shuffled = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert buckets_read(tests) and all(int(n) > shuffled for n in buckets_read(tests))
    counts = ["year", "measure", "n_a", "n_b"]
    assert set(tests.select(*counts).collect()) == set(study_tables.county_context_welch_by_year(spark, sf0001).select(*counts).collect())


def test_panel_rows_are_stored_by_the_tasks_that_join_them(spark, larger):
    files = panel.stored_analysis_set(spark, larger).inputFiles()
    places = [re.search(r"part-(\d+)-.*_(\d+)\.c\d+", f).groups() for f in files]  # the task's partition and the bucket
    assert len(places) > 10 and all(int(task) == int(bucket) for task, bucket in places)


def numbers(spark, monkeypatch) -> str:
    """A folder with one file of numbers, many times larger than the parts that a task is to read."""
    base = tempfile.mkdtemp(prefix="run-numbers-")
    spark.range(100_000, numPartitions=1).write.parquet(f"{base}/numbers.parquet")
    monkeypatch.setattr(session, "PARTITION_BYTES", 10_000)
    return base


def test_tables_are_built_from_small_parts_of_their_files(spark, monkeypatch):
    base, parts = numbers(spark, monkeypatch), []

    def build():
        rows = spark.read.parquet(f"{base}/numbers.parquet")
        parts.append(rows.rdd.getNumPartitions())
        return rows

    assert stored_once(spark, base, "numbers_read", build).distinct().count() == 100_000
    assert parts[0] > 20
    assert spark.read.parquet(f"{base}/numbers.parquet").rdd.getNumPartitions() == 1  # unchanged for others


def test_exchanged_rows_are_sorted_and_written_in_small_parts(spark, monkeypatch):
    monkeypatch.setattr(session, "PARTITION_BYTES", 1 << 20)  # Spark makes no smaller parts of exchanged rows
    base = tempfile.mkdtemp(prefix="run-numbers-")
    spark.range(4_000_000).write.parquet(f"{base}/numbers.parquet")
    stored = stored_once(spark, base, "numbers_grouped", lambda: spark.read.parquet(f"{base}/numbers.parquet").distinct())
    assert stored.count() == 4_000_000
    assert len(stored.inputFiles()) > 2 * spark.sparkContext.defaultParallelism
