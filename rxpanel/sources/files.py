"""File ingest and sinks: yearly delimited files, pattern scans, checkpoints.

Raw yearly extracts arrive as delimited text, one file (or folder) per year.
Columns are taken as text by their names in each file's header and tagged with
the file's year. Rows with missing trailing fields are kept (the missing fields
are null); rows with more fields than the header, or that cannot be parsed, are
rejected.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxpanel.session import (
    exists,
    files_digest,
    find_by_name,
    list_dirs,
    partitions_for,
    read_text,
    scratch_path,
    setting,
    small_tasks,
    table_path,
    write_text,
)
from rxpanel.sources.tables import table_location

CORRUPT_COLUMN = "_corrupt_record"

# Quoted empty fields ("") are read as this mark and turned back into empty
# text, so they stay distinct from missing fields, which are read as null.
EMPTY_MARK = "\u001e"

# A field separator outside double quotes.
_UNQUOTED_COMMA = ',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def _field_count(line: Column) -> Column:
    return F.size(F.split(line, _UNQUOTED_COMMA))


def read_delimited(spark: SparkSession, path: str | list[str], columns: dict[str, str] | list[str],
                   multi_line: bool = False) -> DataFrame:
    """Rows of delimited text as text columns, chosen by their names in the header.

    ``columns`` lists the wanted columns, or maps each to its name in the
    header. Case, order and further columns don't matter; a column that the
    header lacks is null. Each row also has ``reason``, null for good rows and
    ``too_many_fields`` (more than the header) or ``unparsable`` for rejects,
    with the row as delivered in ``raw_record``. A field that holds nothing but
    the record separator U+001E reads as empty text. ``multi_line`` allows line
    breaks inside quotes; each file is then read by one task.
    """
    names = columns if isinstance(columns, dict) else {c: c for c in columns}
    # With pruned columns the reader wouldn't notice rows that are too long.
    reader = (spark.read.option("header", True).option("mode", "PERMISSIVE").option("columnPruning", False)
              .option("columnNameOfCorruptRecord", CORRUPT_COLUMN)
              .option("escape", '"').option("emptyValue", EMPTY_MARK).option("multiLine", multi_line))
    header = [h.strip("\ufeff ").lower() for h in reader.csv(path).columns]
    places = [f"_{i}" for i in range(len(header))]
    raw = reader.schema(", ".join(f"{c} string" for c in [*places, CORRUPT_COLUMN])).csv(path)

    def field(name: str) -> Column:
        if name.lower() not in header:
            return F.lit(None).cast("string")
        value = F.col(places[header.index(name.lower())])
        return F.when(value == EMPTY_MARK, "").otherwise(value)

    # The reader marks short rows as corrupt too, but they are kept: their
    # missing trailing fields are null.
    line = F.col(CORRUPT_COLUMN)
    odd_quotes = (F.length(line) - F.length(F.regexp_replace(line, '"', ""))) % 2 == 1
    reason = F.when(_field_count(line) > len(header), "too_many_fields").when(odd_quotes, "unparsable")
    return raw.select(*[field(name).alias(c) for c, name in names.items()], reason.alias("reason"),
                      F.when(reason.isNotNull(), line).alias("raw_record"))


def read_yearly_rows(spark: SparkSession, paths_by_year: dict[int, str | list[str]],
                     columns: dict[str, str] | list[str], year_column: str = "year",
                     multi_line: bool = False) -> DataFrame:
    """One delimited file (or folder) per year, each by its own header, tagged with that year."""
    return reduce(DataFrame.unionByName, [
        read_delimited(spark, path, columns, multi_line).withColumn(year_column, F.lit(int(year)))
        for year, path in sorted(paths_by_year.items())])


def split_rejects(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The good rows, and the rejects with their reason and delivered text."""
    return rows.where("reason is null").drop("reason", "raw_record"), rows.where("reason is not null")


def read_yearly(spark: SparkSession, paths_by_year: dict[int, str | list[str]],
                columns: dict[str, str] | list[str], year_column: str = "year") -> tuple[DataFrame, DataFrame]:
    """Good rows and rejects of yearly files, both tagged with their year."""
    return split_rejects(read_yearly_rows(spark, paths_by_year, columns, year_column))


def paths_by_partition(spark: SparkSession, folder: str) -> dict[int, str]:
    """The folders ``name=number`` directly in ``folder``, by their number."""
    return {int(d.split("=")[1]): f"{folder}/{d}" for d in list_dirs(spark, folder) if "=" in d}


def read_parquet_by_pattern(spark: SparkSession, folder: str, pattern: str,
                            schema: T.StructType | None = None) -> DataFrame:
    """Read every Parquet table below ``folder``, at any depth, whose name matches ``pattern``.

    A table may be one file or a folder of part files. All of them are planned
    and read as a single scan.
    """
    reader = spark.read.option("recursiveFileLookup", "true")
    if schema is not None:
        reader = reader.schema(schema)
    paths = find_by_name(spark, folder, pattern)
    if not paths:
        raise FileNotFoundError(f"no table {pattern} below {folder}")
    return reader.parquet(*paths)


def write_checkpoint(df: DataFrame, name: str, partition_by: list[str] | None = None,
                     path: str | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table and return the table read back.

    The table lives below ``spark.checkpoint.dir`` unless a path is given.
    Reading it back cuts the lineage: later stages start from stored files.
    """
    spark = df.sparkSession
    target = path or scratch_path(spark, name)
    writer = df.write.mode("overwrite")
    if partition_by:
        # Few large files for each partition instead of one from every task.
        spread = df.hint("rebalance", *[F.col(c) for c in partition_by])
        writer = spread.write.mode("overwrite").partitionBy(*partition_by)
    writer.parquet(target)
    back = spark.read.schema(df.schema).parquet(target)
    return back.select(*df.columns)


# Part of every stored table's name; raise it when a stored table's meaning changes.
STORED_VERSION = 2


def stored_once(spark: SparkSession, base: str, name: str, build: Callable[[], DataFrame],
                tables: Iterable[str] | None = None, by: str | None = None, spread: bool = False,
                together: bool = False) -> DataFrame:
    """``build()`` written below the checkpoint folder once, read back.

    A small file says where the table lies. Its name holds a digest of the paths,
    sizes and times of the input files: of ``tables``, or of all files below ``base``.
    Later jobs and sessions read the stored table as long as these stay the same.
    Of two jobs that build it at once, each writes its own folder, and one is used.

    With ``by``, rows are laid out in buckets of that column, more of them for larger
    inputs. Joins, groupings and windows by it then start from the stored files without
    an exchange, and sort one bucket at a time in memory. ``spread`` reads such a table
    as if it had no layout. ``together`` says that the rows come from tables stored by
    the same column and were joined in place, so they aren't exchanged again to be written.
    """
    inputs = [base] if tables is None else [table_location(base, t) for t in tables]
    digest = files_digest(spark, *inputs)
    pointer = table_path(spark, f"{name}/{STORED_VERSION}-{digest}.json")
    if not exists(spark, pointer):
        folder, buckets = scratch_path(spark, name), partitions_for(spark, *inputs)
        # The table is also built in as many partitions, so no task sorts more rows when the input grows.
        with setting(spark, "spark.sql.shuffle.partitions", str(buckets)), small_tasks(spark):
            if by is None:
                write_checkpoint(build(), name, path=folder)
            else:
                write_buckets(build(), by, buckets, folder, together)
        try:
            write_text(spark, pointer, json.dumps({"folder": folder, "buckets": buckets}))
        except FileExistsError:  # another job was faster
            pass
    stored = json.loads(read_text(spark, pointer))
    if by is None or spread:
        return spark.read.parquet(stored["folder"])
    return read_buckets(spark, by, stored["buckets"], stored["folder"])


def write_buckets(df: DataFrame, by: str, buckets: int, folder: str, together: bool = False) -> None:
    """Write rows as Parquet in ``buckets`` buckets of ``by``, each sorted by it.

    Rows are first brought together by ``by``, so a bucket gets few files. A value
    that holds a large share of the rows is spread over several tasks and files.
    Rows that lie ``together`` already are written by the tasks that make them.
    """
    table = f"written_{uuid.uuid4().hex}"
    spark = df.sparkSession
    with setting(spark, "spark.sql.requireAllClusterKeysForCoPartition", "false"):
        rows = df if together else df.hint("rebalance", buckets, F.col(by))
        (rows.write.format("parquet").bucketBy(buckets, by).sortBy(by)
         .option("path", folder).saveAsTable(table))
    spark.sql(f"DROP TABLE {table}")  # of the session's catalog; the files stay


def read_buckets(spark: SparkSession, by: str, buckets: int, folder: str) -> DataFrame:
    """The table that ``write_buckets`` wrote into ``folder``, with its layout known to Spark."""
    table = f"by_{by}_{hashlib.sha256(folder.encode()).hexdigest()[:24]}"
    if not spark.catalog.tableExists(table):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(folder).schema)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet "
                  f"CLUSTERED BY (`{by}`) SORTED BY (`{by}`) INTO {buckets} BUCKETS LOCATION '{folder}'")
    return spark.table(table)


def write_csv_na(df: DataFrame, path: str) -> None:
    """Write one CSV folder with a header row and ``NA`` for missing values."""
    (df.write.mode("overwrite")
     .option("header", True)
     .option("nullValue", "NA")
     .option("emptyValue", "")
     .option("dateFormat", "yyyy-MM-dd")
     .csv(path))


def read_csv_na(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by :func:`write_csv_na` back with its schema."""
    return (spark.read.schema(schema)
            .option("header", True)
            .option("nullValue", "NA")
            .option("dateFormat", "yyyy-MM-dd")
            .csv(path))
