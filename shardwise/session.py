"""Session helpers: building a session and finding shared output folders."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "shardwise.output.dir"
JDBC_URL_CONF = "shardwise.jdbc.url"


def build_session(master: str | None = None, app_name: str = "shardwise", **conf: str) -> SparkSession:
    """A session on ``master`` (default: what ``spark-submit`` names, else this machine) with adaptive execution on, UTC as the session time zone, and
    RocksDB for streaming state (the message ids kept for deduplication grow
    with the stream and stay off the JVM heap there)."""
    builder = SparkSession.builder.appName(app_name)
    if master or "PYSPARK_GATEWAY_PORT" not in os.environ:
        builder = builder.master(master or "local[*]")
    builder = (
        builder
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When the session has none and runs in local mode (tests, a laptop), a
    fresh local folder is created and installed as the checkpoint folder, so
    later calls agree. On a cluster a missing setting is an error: a folder on
    the driver's disk is not visible to executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        sc.setCheckpointDir(conf_dir)
        return sc.getCheckpointDir() or conf_dir
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir (or shardwise.output.dir) to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shardwise-ckpt-"))
    return sc.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Root folder for job outputs: ``shardwise.output.dir`` or the checkpoint folder."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_root(spark).rstrip("/") + "/shardwise-output"


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the output root, one per call."""
    return f"{output_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def unique_name(prefix: str) -> str:
    """A new table name: ``prefix`` plus a random suffix."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"
