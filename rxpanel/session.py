"""Spark session settings and the shared folder for checkpoints.

Jobs write intermediate tables (checkpoints) below the folder the cluster
names in ``spark.checkpoint.dir``. Those tables cut long lineages, so a lost
executor only recomputes work since the last checkpoint, and they are read
again by later runs.
"""

from __future__ import annotations

import fnmatch
import hashlib
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job relies on. AQE re-plans joins at run time, coalesces
# small shuffle partitions and splits skewed ones (one provider can hold a
# large share of all payment rows).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "rxpanel",
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Folder for checkpoint tables, read from ``spark.checkpoint.dir``.

    When the setting is absent on a local master (tests, a laptop) a fresh
    folder is made and registered; on a cluster the setting is required,
    because a machine-local folder would not survive the loss of that machine.
    """
    sc = spark.sparkContext
    # The setting comes first: Spark's own checkpoint folder lies below it and is new in each session.
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return str(root).rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="rxpanel-checkpoints-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/") if sc.getCheckpointDir() else root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the checkpoint root for one run's output."""
    return f"{checkpoint_root(spark)}/{name}/run-{uuid.uuid4().hex[:12]}"


def table_path(spark: SparkSession, name: str) -> str:
    """A stable folder below the checkpoint root, shared by later runs."""
    return f"{checkpoint_root(spark)}/tables/{name}"


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, using the Hadoop file system of the session."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def files_digest(spark: SparkSession, *folders: str) -> str:
    """Digest of the paths, sizes and modification times of all files below the folders (or of files)."""
    found = []
    for folder in folders:
        p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        files = fs.listFiles(p, True) if fs.exists(p) else None
        while files is not None and files.hasNext():
            f = files.next()
            found.append(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(found)).encode()).hexdigest()[:24]


# Input files that one partition answers for. Rows take many times this size once they are sorted in memory.
PARTITION_BYTES = 8 << 20


def partitions_for(spark: SparkSession, *folders: str) -> int:
    """How many partitions the rows of these files need, so that each task's share stays small at any input size.

    At least the session's number of shuffle partitions, doubled as often as the size of the files asks for.
    """
    size = 0
    for folder in folders:
        p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        size += fs.getContentSummary(p).getLength() if fs.exists(p) else 0
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    while n * PARTITION_BYTES < size:
        n *= 2
    return n


def find_by_name(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Paths of the files and folders at any depth below ``folder`` whose names match; none within a match."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found, waiting = [], [p]
    while waiting:
        for status in fs.listStatus(waiting.pop()):
            name = status.getPath().getName()
            if fnmatch.fnmatchcase(name, pattern):
                found.append(status.getPath().toString())
            elif status.isDirectory() and name[0] not in "._":
                waiting.append(status.getPath())
    return sorted(found)


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """A session setting that holds within the block."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Tasks started within the block read a small part of their files or exchanged rows, at any input size.

    Groupings that keep whole rows sort what a task reads, also before the exchange. By
    default that is up to 128 MB of compressed files, too much to sort in memory.
    """
    with (setting(spark, "spark.sql.files.maxPartitionBytes", str(PARTITION_BYTES)),
          setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", str(PARTITION_BYTES))):
        yield


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file that appears whole or not at all."""
    jvm = spark.sparkContext._jvm
    target, part = (jvm.org.apache.hadoop.fs.Path(x) for x in (path, f"{path}.{uuid.uuid4().hex}.part"))
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(part, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if not fs.rename(part, target):
        raise FileExistsError(path)


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files directly in ``path`` (empty when it does not exist)."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isFile()) if fs.exists(p) else []


def read_text(spark: SparkSession, path: str) -> str:
    """The content of a small text file, read without a Spark job."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    stream = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(p)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
