"""The continuous consumer: micro-batches of the message stream through the batch rules.

``foreachBatch`` hands each micro-batch to ``process_batch`` with the state
left by earlier batches (accounts, loans, card history and the ids already
processed) read from a batch-keyed store. Every output of batch ``b`` is
written under ``batch_id=b`` with overwrite and a commit marker is written
last, so a batch that is redone after a failure or restart replaces its own
partial files and readers never see half a batch. Progress (source offsets)
lives in the query's checkpoint location.

Decisions are made in arrival order, each seeing all effects of messages that
arrived earlier, in this or any earlier batch; redelivered copies of a
``msg_id`` are processed once, even across batches.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.config import DEFAULT_FRAUD, FraudSettings
from ledgerflow.plans import pipeline
from ledgerflow.session import checkpoint_dir, prepare
from ledgerflow.sources import tables
from ledgerflow.sources.landing import land_messages
from ledgerflow.sources.store import BatchStore


class StopRequested(RuntimeError):
    """Raised by a drill to stop the stream in the middle of a batch."""


class StreamConsumer:
    def __init__(self, spark: SparkSession, state_folder: str, out_root: str, flows=pipeline.ALL_FLOWS,
                 settings: FraudSettings = DEFAULT_FRAUD, stop_in_batch: int | None = None):
        self.spark = prepare(spark)  # before the stream starts: each batch runs with the settings of that moment
        self.state_folder = state_folder
        self.store = BatchStore(spark, out_root)
        self.flows = tuple(flows)
        self.settings = settings
        self.stop_in_batch = stop_in_batch

    def _initial(self, name: str) -> DataFrame:
        return tables.read_table(self.spark, self.state_folder, name)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        store = self.store
        accounts = store.read_latest("accounts", before=batch_id) or self._initial("accounts")
        loans = store.read_latest("loans", before=batch_id) or self._initial("loans")
        history = self._initial("card_transactions")
        earlier = store.read("card_history", schema=tables.CARD_LEDGER, upto=batch_id - 1)
        if earlier is not None:
            history = history.unionByName(earlier)
        messages = batch.select(*[f.name for f in tables.MESSAGES.fields])
        seen = store.read("seen", upto=batch_id - 1)
        if seen is not None:
            messages = messages.join(seen, "msg_id", "left_anti")
        out = pipeline.process_batch(spark, messages, accounts, loans, self._initial("cards"), self._initial("users"),
                                     history, flows=self.flows, order_time="arrived_at", settings=self.settings,
                                     recent_history=True)
        try:
            self._publish(out, batch_id)
        finally:
            pipeline.release(out)

    def _publish(self, out: dict[str, DataFrame], batch_id: int) -> None:
        store = self.store
        for i, name in enumerate(pipeline.OUTPUTS):
            if name in out:
                store.write(name, batch_id, out[name])
            if self.stop_in_batch == batch_id and i == 2:
                self.stop_in_batch = None
                raise StopRequested(f"stopped in batch {batch_id}")
        counts = out["outcomes"].groupBy("flow", "outcome", "status").agg(F.count(F.lit(1)).alias("messages"))
        before = store.read_latest("decision_counts", before=batch_id)
        if before is not None:
            counts = (counts.unionByName(before).groupBy("flow", "outcome", "status")
                      .agg(F.sum("messages").alias("messages")))
        store.write("decision_counts", batch_id, counts)
        store.commit(batch_id)

    def start(self, source: DataFrame, checkpoint: str, available_now: bool = True,
              processing_time: str = "10 seconds"):
        writer = source.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
        return writer.start()


def message_stream(spark: SparkSession, folder: str, max_files: int = 1) -> DataFrame:
    """The landed message files of ``folder`` read as a stream with the declared envelope schema."""
    return (spark.readStream.schema(tables.MESSAGES).option("maxFilesPerTrigger", max_files)
            .parquet(folder))


class StreamRun:
    """One run of the consumer over a stored message table, replayed as a file stream."""

    def __init__(self, spark: SparkSession, folder: str, flows=pipeline.ALL_FLOWS, files: int = 4,
                 max_files: int = 2, settings: FraudSettings = DEFAULT_FRAUD):
        self.spark = spark
        self.folder = folder
        base = os.path.join(checkpoint_dir(spark), f"stream-{uuid.uuid4().hex}")
        self.landing = os.path.join(base, "landing")
        self.out_root = os.path.join(base, "out")
        self.checkpoint = os.path.join(base, "checkpoint")
        self.flows = flows
        self.files = files
        self.max_files = max_files
        self.settings = settings
        land_messages(spark, tables.read_table(spark, folder, "messages"), self.landing, files)

    def run(self, stop_in_batch: int | None = None) -> BatchStore:
        consumer = StreamConsumer(self.spark, self.folder, self.out_root, self.flows, self.settings, stop_in_batch)
        query = consumer.start(message_stream(self.spark, self.landing, self.max_files), self.checkpoint)
        try:
            query.awaitTermination()
        except Exception as err:
            if stop_in_batch is None or "stopped in batch" not in str(err):
                raise
        return consumer.store
