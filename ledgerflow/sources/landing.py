"""Replaying a message table as an arrival-ordered file stream.

Backfills and drills feed a stored message table to the stream job. The table
is range-partitioned by (arrived_at, msg_id) into files whose modification
times follow arrival order, so a file source with ``maxFilesPerTrigger``
delivers micro-batches in arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.sources.store import _hadoop_fs


def land_messages(spark: SparkSession, messages: DataFrame, folder: str, files: int) -> str:
    (messages.repartitionByRange(files, F.col("arrived_at"), F.col("msg_id"))
     .sortWithinPartitions("arrived_at", "msg_id")
     .write.mode("errorifexists").parquet(folder))
    fs, p, jvm = _hadoop_fs(spark, folder)
    parts = sorted((s.getPath() for s in fs.listStatus(p) if s.getPath().getName().startswith("part-")),
                   key=lambda x: x.getName())
    base = 1_600_000_000_000
    for i, path in enumerate(parts):
        fs.setTimes(path, base + i * 1000, -1)
    return folder
