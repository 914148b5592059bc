"""File outputs on shared storage (any Hadoop file system path)."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shardwise.functions.text import csv_safe

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "lineSep": "\n",
}
# The writer quotes an empty string ("") and leaves a null unquoted and empty;
# a null marker that never occurs in text keeps the two apart on reading.
CSV_READ_OPTIONS = {**CSV_WRITE_OPTIONS, "mode": "FAILFAST", "multiLine": "false", "nullValue": "\u0000"}


# Shuffle files go as soon as a query ends, not when Spark next collects garbage, and
# Python functions get a few megabytes of long texts at a time.
COPY_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


# Folders that each open `working_copies` will remove, the innermost last.
_working: ContextVar[tuple[list[str], ...]] = ContextVar("working", default=())


class RunFolderExistsError(RuntimeError):
    """The run-stamped output folder already exists; nothing was written."""


def hadoop_path(spark: SparkSession, path: str):
    """The Hadoop file system and path object for ``path`` (any scheme the cluster knows)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    fs, p = hadoop_path(spark, path)
    return bool(fs.exists(p))


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """The session has these settings inside, and what it had before afterwards."""
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def working_copies(spark: SparkSession) -> Iterator[None]:
    """Copies that :func:`materialize` writes inside are removed at the end, unless they outlive it.

    For a step of a long job whose result is written before the end: nothing that
    is still to be computed may read the other copies afterwards.
    """
    written: list[str] = []
    token = _working.set((*_working.get(), written))
    try:
        yield
    finally:
        _working.reset(token)
        for path in written:
            fs, folder = hadoop_path(spark, path)
            fs.delete(folder, True)


def materialize(rows: DataFrame, name: str, outlives: bool = False) -> DataFrame:
    """Write ``rows`` once as Parquet under the shared output root and read them back.

    Jobs that both write a report and return their result use the copy for
    both, so the input is scanned and aggregated once, and a lost executor
    re-reads the copy instead of recomputing the job. Shuffle files of the write
    are gone afterwards, so the steps of a long job don't add up on the disks.
    A copy that ``outlives`` the innermost :func:`working_copies` belongs to the one around it, if any.
    """
    from shardwise.session import fresh_path

    spark = rows.sparkSession
    path = fresh_path(spark, name)
    removed_by = _working.get()[: -1 if outlives else None]
    if removed_by:
        removed_by[-1].append(path)
    with session_settings(spark, COPY_SETTINGS):
        rows.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def write_text(lines: DataFrame, path: str, column: str = "line") -> None:
    """One element per line, no quoting or header; fails if ``path`` exists."""
    lines.select(column).write.mode("errorifexists").option("lineSep", "\n").text(path)


def write_text_once(lines: DataFrame, path: str, column: str = "line") -> None:
    """:func:`write_text`, unless ``path`` exists; a write that was cut short leaves no ``path`` behind."""
    spark = lines.sparkSession
    if path_exists(spark, path):
        return
    staging = f"{path.rstrip('/')}.staging-{uuid.uuid4().hex[:12]}"
    write_text(lines, staging, column)
    move_new(spark, staging, path)


def move_new(spark: SparkSession, staged: str, path: str) -> None:
    """Give a finished folder its final name, which must be free."""
    fs, source = hadoop_path(spark, staged)
    _, target = hadoop_path(spark, path)
    if fs.exists(target):
        raise FileExistsError(path)
    fs.mkdirs(target.getParent())
    if not fs.rename(source, target):
        raise RuntimeError(f"could not move the result to {path}")


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Lines of every file under ``path``, split at line feeds only."""
    return spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "line")


def csv_lines(rows: DataFrame) -> DataFrame:
    """Each row rendered as one CSV line, in a column ``value``.

    Text is quoted when it holds a comma, a quote, a line break or white space
    at either end, with inner quotes doubled; an empty string is written as
    ``""`` and a null as nothing, so the two stay apart. Zone-less timestamps
    get six fraction digits; other values use Spark's string form.
    """
    rendered = []
    for name, dtype in rows.dtypes:
        col = F.col(name)
        if dtype == "string":
            text = F.when(col == "", F.lit('""')).otherwise(csv_safe(col, extra_triggers="\r\n"))
        elif dtype in ("timestamp_ntz", "timestamp"):
            text = F.date_format(col, CSV_WRITE_OPTIONS["timestampNTZFormat"])
        else:
            text = col.cast("string")
        rendered.append(F.coalesce(text, F.lit("")))
    return rows.select(F.concat_ws(",", *rendered).alias("value"))


def write_csv(rows: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """CSV shards, each starting with the header line; every value survives a re-read.

    Lines are rendered on the JVM by :func:`csv_lines`. Each partition makes one
    file, whatever record limit the session sets. Its first row (the one whose
    ``monotonically_increasing_id`` has a zero row part) carries the header line
    in front of it, so every shard starts with the header, without a shuffle or
    Python.
    """
    header = ",".join(rows.columns)
    first_in_partition = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) == 0
    shards = csv_lines(rows).select(
        F.when(first_in_partition, F.concat(F.lit(header + "\n"), F.col("value"))).otherwise(F.col("value")).alias("value")
    )
    shards.write.mode(mode).option("lineSep", "\n").option("maxRecordsPerFile", 0).text(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """CSV shards written by :func:`write_csv`, read with a declared schema; empty text stays empty, not null."""
    return spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)


def write_single_csv(rows: DataFrame, path: str, order_by: list[str]) -> None:
    """Exactly one CSV file with a header at ``path``, rows in ``order_by`` order.

    Only for bounded results: the rows meet in one task. They are written to
    a sibling folder made for this call, the one part file is renamed to
    ``path``, and that folder is removed.
    """
    spark = rows.sparkSession
    staging = f"{path.rstrip('/')}.staging-{uuid.uuid4().hex[:12]}"
    rows.repartition(1).sortWithinPartitions(*order_by).write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).csv(staging)
    fs, staging_path = hadoop_path(spark, staging)
    parts = [s.getPath() for s in fs.listStatus(staging_path) if s.getPath().getName().startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {staging}, found {len(parts)}")
    _, target = hadoop_path(spark, path)
    if fs.exists(target):
        raise FileExistsError(path)
    if not fs.rename(parts[0], target):
        raise RuntimeError(f"could not move the result to {path}")
    fs.delete(staging_path, True)


def claim_run_folder(spark: SparkSession, root: str, run_stamp: str) -> str:
    """Create ``root/run_stamp`` for one run, failing when an earlier run already made it.

    The claim ends with an exclusive create of a ``_RUN`` marker (hidden from
    Spark readers), so two runs started at once cannot both get the folder.
    """
    folder = f"{root.rstrip('/')}/{run_stamp}"
    fs, p = hadoop_path(spark, folder)
    if fs.exists(p):
        raise RunFolderExistsError(f"run folder already exists: {folder}")
    fs.mkdirs(p)
    _, marker = hadoop_path(spark, f"{folder}/_RUN")
    if not fs.createNewFile(marker):
        raise RunFolderExistsError(f"another run claimed the folder first: {folder}")
    return folder
