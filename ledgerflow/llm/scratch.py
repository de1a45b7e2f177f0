"""Intermediate tables in the shared checkpoint folder, deleted by the run that wrote them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.session import materialize, remove_scratch


class Scratch:
    """Writes intermediate tables so that a lost executor costs a reread, not a recomputation.

    ``keep`` writes a frame and returns it reread. ``drop`` deletes tables that no unread result
    depends on any more; tables behind a returned frame stay in the checkpoint folder.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.paths: dict[int, str] = {}

    def keep(self, frame: DataFrame, label: str) -> DataFrame:
        table, path = materialize(frame, label)
        self.paths[id(table)] = path
        return table

    def drop(self, *tables: DataFrame) -> None:
        for table in tables:
            path = self.paths.pop(id(table), None)
            if path:
                remove_scratch(self.spark, path)
