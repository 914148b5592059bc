"""Stream plumbing: file-table sources, idempotent per-batch sinks and their readers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shardwise.session import fresh_path
from shardwise.sinks.files import hadoop_path
from shardwise.sources.tables import table_path

BATCH_PREFIX = "batch_id="


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table read as a stream of its files, with the table's own schema.

    A table stored as one file is matched by a one-file glob, since the file
    stream source watches folders and globs.
    """
    path = table_path(tables_dir, name)
    schema = spark.read.parquet(path).schema
    fs, p = hadoop_path(spark, path)
    if fs.getFileStatus(p).isFile():
        parent, file_name = path.rsplit("/", 1)
        path = f"{parent}/[{file_name[0]}]{file_name[1:]}"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def stream_paths(spark: SparkSession, name: str, outputs: int) -> tuple[list[str], str]:
    """Fresh output folders and a checkpoint folder for one stream run."""
    base = fresh_path(spark, f"stream-{name}")
    return [f"{base}/out{i}" for i in range(outputs)], f"{base}/checkpoint"


def _start(writer, checkpoint: str, trigger: dict | None, state_partitions: int | None = None) -> StreamingQuery:
    """Start a query; its state is spread over ``state_partitions`` partitions (default: one for each core of the cluster).

    A streaming query fixes its shuffle partition count when it first starts
    and keeps it in its checkpoint, so restarts reuse it whatever the session
    says; the session setting is only borrowed for the first start.
    """
    spark = SparkSession.getActiveSession()
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions or spark.sparkContext.defaultParallelism))
    try:
        return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def start_query(writer, checkpoint: str, trigger: dict | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Start any configured stream writer with a checkpoint (default trigger: everything available now)."""
    return _start(writer, checkpoint, trigger, state_partitions)


def batch_folder_writer(
    stream: DataFrame,
    outputs: Callable[[DataFrame], dict[str, DataFrame]],
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append each micro-batch's outputs as Parquet folders named by the batch id.

    A replayed batch (after a failure between writing and committing) overwrites
    its own folders, so every batch lands exactly once. The batch is persisted
    while its outputs are written, so the source is read once per batch.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for path, rows in outputs(batch).items():
                rows.write.mode("overwrite").parquet(f"{path}/{BATCH_PREFIX}{batch_id}")
        finally:
            batch.unpersist()

    return _start(stream.writeStream.foreachBatch(write), checkpoint, trigger)


def complete_table_writer(
    aggregated: DataFrame, path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the complete result of a streaming aggregation: one full snapshot per batch id.

    Readers take the newest completed snapshot. Snapshots this query wrote
    more than one batch ago are removed as new ones land, so a long-running
    stream keeps at most two of its own.
    """
    written: list[int] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/{BATCH_PREFIX}{batch_id}")
        if batch_id not in written:
            written.append(batch_id)
        while len(written) > 2:
            old = written.pop(0)
            fs, folder = hadoop_path(batch.sparkSession, f"{path}/{BATCH_PREFIX}{old}")
            fs.delete(folder, True)

    return _start(aggregated.writeStream.outputMode("complete").foreachBatch(write), checkpoint, trigger)


def _batch_folders(spark: SparkSession, path: str) -> list[tuple[int, str]]:
    fs, p = hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    found = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith(BATCH_PREFIX) and fs.exists(status.getPath().suffix("/_SUCCESS")):
            found.append((int(name[len(BATCH_PREFIX):]), status.getPath().toString()))
    return sorted(found)


def read_batch_folders(spark: SparkSession, path: str, schema: str, after: int = -1) -> DataFrame:
    """What :func:`batch_folder_writer` appended under ``path``, in batches after the given id (default: all)."""
    folders = [(batch_id, folder) for batch_id, folder in _batch_folders(spark, path) if batch_id > after]
    if not folders:
        return spark.createDataFrame([], schema)
    columns = [c.strip().split(" ")[0] for c in schema.split(",")]
    return spark.read.schema(schema).parquet(*[f for _, f in folders]).select(*columns)


def last_committed_batch(spark: SparkSession, checkpoint: str) -> int:
    """The id of the last batch that a query with this checkpoint has finished; -1 before the first."""
    fs, commits = hadoop_path(spark, f"{checkpoint}/commits")
    names = [status.getPath().getName() for status in fs.listStatus(commits)] if fs.exists(commits) else []
    return max((int(name) for name in names if name.isdigit()), default=-1)


def read_complete_table(spark: SparkSession, path: str) -> DataFrame:
    """The latest complete snapshot written by :func:`complete_table_writer`."""
    folders = _batch_folders(spark, path)
    if not folders:
        raise FileNotFoundError(f"no completed snapshot under {path}")
    return spark.read.parquet(folders[-1][1])
