"""Output files and tables through the Hadoop FileSystem of the path.

Nothing that exists before a call is removed.  A job that "replaces" an
output writes a new snapshot folder beside the earlier ones, named so that
names sort by time (or by micro-batch), and readers take the newest complete
snapshot; only a job's own staging folders are removed, in the same call that
made them.

Single named files (the reports) are written as a one-partition folder next
to their target, whose part file is then moved onto the target name.  Only
report-sized frames (one row per state, or two lines) go through one
partition, and they get there through a shuffle, so the work before it keeps
its parallelism.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from provider_analytics.sources.csv import WRITE_OPTIONS


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists."""
    fs, p = _fs(spark, path)
    return fs.exists(p)


def remove_own(spark: SparkSession, path: str) -> None:
    """Removes a staging folder or file the calling job created in this call."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def move(spark: SparkSession, src: str, dst: str) -> None:
    """Moves ``src`` to a ``dst`` that must not exist yet."""
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    if fs.exists(d):
        raise FileExistsError(dst)
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


def mkdirs(spark: SparkSession, path: str) -> None:
    """Creates a folder and its parents."""
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def touch(spark: SparkSession, path: str) -> None:
    """Creates a new empty file; an existing file is an error."""
    fs, p = _fs(spark, path)
    fs.create(p, False).close()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Sorted entry names of a folder; empty when it does not exist."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p))


def run_label(prefix: str = "run") -> str:
    """A new snapshot name that sorts after every earlier one from this clock."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{prefix}-{stamp}-{uuid.uuid4().hex[:12]}"


def latest_snapshot(spark: SparkSession, folder: str, prefix: str = "run", marker: str = "_SUCCESS") -> str:
    """Path of the newest complete snapshot ``{prefix}-*`` under ``folder``.

    A snapshot is complete when it holds ``marker``.
    """
    for name in reversed(list_names(spark, folder)):
        if name.startswith(f"{prefix}-") and exists(spark, f"{folder}/{name}/{marker}"):
            return f"{folder}/{name}"
    raise FileNotFoundError(f"no complete snapshot under {folder}")


def write_snapshot(df: DataFrame, folder: str, label: str | None = None) -> str:
    """Writes ``df`` as a new Parquet snapshot under ``folder``; returns its path.

    A failed write removes its own partial snapshot, so earlier snapshots, and
    the newest complete one that readers take, stay as they were.
    """
    spark = df.sparkSession
    path = f"{folder}/{label or run_label()}"
    if exists(spark, path):
        raise FileExistsError(path)
    try:
        df.write.mode("errorifexists").parquet(path)
    except Exception:
        remove_own(spark, path)
        raise
    return path


def write_parts(parts: dict[str, DataFrame], folder: str) -> str:
    """Writes each frame under its name (``column=value``) in one new snapshot under ``folder``; returns its path.

    Each is written as it comes.  Spark's ``partitionBy`` would first sort the
    rows of a task, which holds them all in memory.  The snapshot is marked
    complete when all parts are written, and a failure removes it.
    """
    spark = next(iter(parts.values())).sparkSession
    path = f"{folder}/{run_label()}"
    try:
        for name, df in parts.items():
            df.write.mode("errorifexists").parquet(f"{path}/{name}")
        touch(spark, f"{path}/_SUCCESS")
    except Exception:
        remove_own(spark, path)
        raise
    return path


def read_latest_snapshot(spark: SparkSession, folder: str, prefix: str = "run") -> DataFrame:
    """The newest complete snapshot under ``folder`` as a DataFrame."""
    return spark.read.parquet(latest_snapshot(spark, folder, prefix))


def _single_part(spark: SparkSession, folder: str) -> str | None:
    fs, p = _fs(spark, folder)
    parts = [s.getPath().toString() for s in fs.listStatus(p) if s.getPath().getName().startswith("part-")]
    if len(parts) > 1:
        raise OSError(f"expected one part file in {folder}, found {len(parts)}")
    return parts[0] if parts else None


def _place(spark: SparkSession, folder: str, path: str) -> None:
    part = _single_part(spark, folder)
    if part is None:
        touch(spark, path)
    else:
        move(spark, part, path)
    remove_own(spark, folder)


def write_single_text(df: DataFrame, path: str) -> None:
    """Writes a one-string-column frame as a new text file at ``path``."""
    spark = df.sparkSession
    if exists(spark, path):
        raise FileExistsError(path)
    folder = f"{path}.parts-{uuid.uuid4().hex}"
    df.repartition(1).write.mode("errorifexists").text(folder)
    _place(spark, folder, path)


def write_single_csv(df: DataFrame, path: str, order_by: list[str] | None = None) -> None:
    """Writes ``df`` as one new headered RFC 4180 CSV file at ``path``, rows
    sorted by ``order_by`` when given."""
    spark = df.sparkSession
    if exists(spark, path):
        raise FileExistsError(path)
    folder = f"{path}.parts-{uuid.uuid4().hex}"
    one = df.repartition(1)
    if order_by:
        one = one.sortWithinPartitions(*order_by)
    one.write.mode("errorifexists").options(**WRITE_OPTIONS).csv(folder)
    part = _single_part(spark, folder)
    if part is None or _fs(spark, part)[0].getFileStatus(_fs(spark, part)[1]).getLen() == 0:
        # An empty frame writes no header; the report still gets one.
        header = ",".join(df.columns)
        remove_own(spark, folder)
        spark.createDataFrame([(header,)], "value string").coalesce(1).write.text(folder)
    _place(spark, folder, path)
