"""The corpus pipeline: raw documents in, a sharded training mix out.

Each stage takes ``(spark, docs, sf_dir)``, works on all documents that the stage before it kept, and
returns a DataFrame that is written before the next stage reads it. All stages but the last return
the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.batches import bound_batches
from ledgerflow.llm.decontaminate import find_benchmark_copies
from ledgerflow.llm.jaccard_join import similar_components
from ledgerflow.llm.language_id import fit_dictionaries, language_of
from ledgerflow.llm.mixture import mix_sources
from ledgerflow.llm.scratch import Scratch
from ledgerflow.llm.sharding import place_in_shards


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language can be told; a missing ``lang`` is filled in.

    If no document names its language, none can be learned and all documents stay.
    """
    dictionaries = fit_dictionaries(docs)
    if not dictionaries:
        return docs
    bound_batches(spark)
    found = docs.select(F.struct("*").alias("doc"), language_of(F.col("text"), dictionaries).alias("found"))
    lang = F.coalesce("doc.lang", "found.lang").alias("lang")
    return found.where("not found.rejected").select(
        [lang if name == "lang" else F.col("doc").getField(name).alias(name) for name in docs.columns])


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Leave out some documents. Their ids are written first: if the table is small, Spark sends it to
    the documents instead of shuffling all texts."""
    return docs.join(Scratch(docs.sparkSession).keep(ids, "left-out"), "doc_id", "left_anti").select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, the one with the least id, of each group of near duplicates."""
    groups = similar_components(docs)
    return _without(docs, groups.where("doc_id <> component_id").select("doc_id"))


def no_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold a copy of a benchmark item."""
    copies = find_benchmark_copies(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return _without(docs, copies.select("doc_id").distinct())


def weighted_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as the mix of sources does: never, once or twice."""
    copies = mix_sources(docs).where("copies > 0").select("doc_id", "copies")
    taken = docs.select("doc_id", F.struct("*").alias("doc")).join(copies, "doc_id")
    return taken.select("doc", F.explode(F.expr("sequence(1, int(copies))"))).select("doc.*")


def balanced_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add to every document of the mix its shard; shards hold nearly equal bytes."""
    return place_in_shards(docs)


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each),
    ("decontamination", no_benchmarks),
    ("mixture", weighted_mix),
    ("sharding", balanced_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is written to the shared checkpoint folder."""
    scratch = Scratch(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        before, docs = docs, scratch.keep(stage(spark, docs, sf_dir), f"corpus-{name}")
        scratch.drop(before)
    return docs
