"""Session helpers: the settings every job relies on, and the lineage-cut folder."""

from __future__ import annotations

import os
import re
import tempfile

from pyspark.sql import SparkSession

# Settings that results depend on: timestamps are UTC, ANSI arithmetic on, JSON objects may repeat a key.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Spark broadcasts a table when its files are small, but a row takes about ten times more memory than in a file.
# Without this, tables with millions of rows are gathered on the driver.
SIZE_CONF = {"spark.sql.sources.fileCompressionFactor": "10"}

# The JVM does not compile methods of more than 8,000 bytes and runs them many times slower. Above this limit Spark
# generates many small methods instead of one; reading the values of a JSON message takes that many.
CODE_CONF = {"spark.sql.codegen.hugeMethodLimit": "8000"}

# Settings for throughput at scale; callers may override them.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Recording the calling line of every column expression doubles the time to build large plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "ledgerflow",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = {**DEFAULT_CONF, **REQUIRED_CONF, "spark.sql.shuffle.partitions": str(shuffle_partitions)}
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    prepare(spark)
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings that results, the driver's memory and decoding depend on to an existing session."""
    for key, value in {**REQUIRED_CONF, **SIZE_CONF, **CODE_CONF}.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for cutting lineage.

    Uses the cluster's ``spark.checkpoint.dir`` when set. Only a local run (one
    machine) may leave it unset: it gets a fresh folder under the temporary
    directory. On a cluster the setting must name shared storage.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="ledgerflow-ckpt-")
        spark.conf.set("spark.checkpoint.dir", configured)
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A path under the checkpoint folder for intermediate tables of one run."""
    base = checkpoint_dir(spark)
    return os.path.join(base, name)


def materialize(df, label: str):
    """Write ``df`` to a fresh table under the checkpoint folder and read it back.

    Cuts lineage with a single job (a reliable RDD checkpoint computes its
    input twice). Returns ``(frame, path)``; the path belongs to the caller.
    """
    import uuid

    spark = df.sparkSession
    path = scratch_path(spark, f"{label}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.parquet(path), path


def remove_scratch(spark: SparkSession, path: str) -> None:
    """Delete a table this process wrote with ``materialize``."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)
