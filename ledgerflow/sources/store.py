"""A batch-keyed output store with atomic publication.

Every attempt at a batch writes to folders of its own, ``<root>/<table>/batch_id=<id>/attempt=<name>``.
A marker that names the attempt is created last, and readers follow the newest marker of each batch.
A half-written batch is never visible, and a batch done again after it was published leaves the
published version readable until the new one is complete.
The root must be on storage every executor and the driver share.
"""

from __future__ import annotations

import os
import time
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMITS = "_commits"
WRITES_AT_ONCE = 4


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p, jvm


class BatchStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._attempts: dict[int, str] = {}

    def path(self, table: str, batch_id: int | None = None) -> str:
        """The folder of a table, or of its published version for a batch."""
        base = os.path.join(self.root, table)
        return base if batch_id is None else self._folder(table, batch_id, self._published()[batch_id])

    def _folder(self, table: str, batch_id: int, attempt: str) -> str:
        return os.path.join(self.root, table, f"batch_id={batch_id}", f"attempt={attempt}")

    def _attempt(self, batch_id: int) -> str:
        return self._attempts.setdefault(batch_id, f"a{time.time_ns():020d}-{uuid.uuid4().hex[:8]}")

    def write(self, table: str, batch_id: int, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(self._folder(table, batch_id, self._attempt(batch_id)))

    def write_all(self, batch_id: int, tables: dict[str, DataFrame]) -> None:
        """Write several tables of a batch, a few at a time: small tables leave most of a cluster idle."""
        self._attempt(batch_id)
        with ThreadPoolExecutor(WRITES_AT_ONCE) as pool:
            for done in [pool.submit(self.write, name, batch_id, df) for name, df in tables.items()]:
                done.result()

    def commit(self, batch_id: int) -> None:
        """Publish what this store has written for the batch since it was last published."""
        attempt = self._attempts.pop(batch_id, None)
        if attempt:
            fs, p, _ = _hadoop_fs(self.spark, os.path.join(self.root, COMMITS, f"{batch_id}.{attempt}"))
            fs.create(p, True).close()

    def _published(self) -> dict[int, str]:
        fs, p, _ = _hadoop_fs(self.spark, os.path.join(self.root, COMMITS))
        if not fs.exists(p):
            return {}
        names = sorted(s.getPath().getName().split(".", 1) for s in fs.listStatus(p))
        return {int(batch_id): attempt for batch_id, attempt in names}

    def committed(self) -> list[int]:
        return sorted(self._published())

    def _versions(self, table: str, keep) -> list[str]:
        """Published folders of a table, oldest batch first, for the batches that ``keep`` accepts."""
        fs, _, jvm = _hadoop_fs(self.spark, self.root)
        folders = [self._folder(table, b, attempt) for b, attempt in sorted(self._published().items()) if keep(b)]
        return [folder for folder in folders if fs.exists(jvm.org.apache.hadoop.fs.Path(folder))]

    def read(self, table: str, schema=None, upto: int | None = None, with_batch: bool = False) -> DataFrame | None:
        """All committed batches of ``table`` (up to and including ``upto``), or None when there are none.

        ``with_batch`` keeps the column ``batch_id``.
        """
        paths = self._versions(table, lambda b: upto is None or b <= upto)
        if not paths:
            return None
        reader = self.spark.read.option("basePath", self.path(table))
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*paths).drop("attempt", *([] if with_batch else ["batch_id"]))

    def read_latest(self, table: str, before: int | None = None) -> DataFrame | None:
        """The newest committed version of a snapshot table written before batch ``before``."""
        paths = self._versions(table, lambda b: before is None or b < before)
        return self.spark.read.parquet(paths[-1]) if paths else None


def content_digest(df: DataFrame) -> tuple[int, str]:
    """Row count and an order-independent digest of a table's contents."""
    row = df.agg(F.count(F.lit(1)).alias("n"),
                 F.sum(F.xxhash64(*[F.col(c) for c in df.columns]).cast("decimal(38,0)")).alias("h")).first()
    return int(row["n"]), str(row["h"])
