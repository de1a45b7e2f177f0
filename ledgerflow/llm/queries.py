"""Queries over a folder of tables (``documents``, ``pages``, ``benchmark``), one for each operation.

Each takes ``(spark, folder)``, applies its operation to the whole table and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.decontaminate import find_benchmark_copies
from ledgerflow.llm.jaccard_join import similar_components
from ledgerflow.llm.language_id import predict_languages
from ledgerflow.llm.line_dedup import drop_repeated_lines
from ledgerflow.llm.merkle import fingerprint_edits
from ledgerflow.llm.mixture import mix_sources
from ledgerflow.llm.packing import pack_documents
from ledgerflow.llm.page_text import extract_pages
from ledgerflow.llm.sharding import shard_by_bytes
from ledgerflow.llm.surrogates import replace_personal_data
from ledgerflow.llm.tokenizer_alignment import align_tokenizers
from ledgerflow.llm.top_matches import top_matches


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    return predict_languages(_table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in one of 24 shards of nearly equal bytes."""
    return shard_by_bytes(_table(spark, folder, "documents"), shards=24)


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Documents linked by a Jaccard similarity of 0.85 or more on four-word shingles."""
    return similar_components(_table(spark, folder, "documents"), width=4, percent=85)


def repeated_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What every document loses when lines that three or more documents hold stay in one only."""
    kept = drop_repeated_lines(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def benchmark_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, exactly or edited."""
    return find_benchmark_copies(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Merkle fingerprints of every document and of an edited version of it."""
    return fingerprint_edits(_table(spark, folder, "documents"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    return mix_sources(_table(spark, folder, "documents"))


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return extract_pages(_table(spark, folder, "pages"))


def surrogate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data replaced by surrogates.

    The key comes from the session's ``spark.ledgerflow.surrogates.key``. Without it, a fixed key
    makes the surrogates repeatable but not secret.
    """
    key = spark.conf.get("spark.ledgerflow.surrogates.key", "not secret")
    return replace_personal_data(_table(spark, folder, "documents"), key.encode())


def packed_token_rows(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token ids, packed into rows of 2048."""
    return pack_documents(_table(spark, folder, "documents"))


def tokenizer_links(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a sentence-piece tokenizer correspond in every document."""
    return align_tokenizers(_table(spark, folder, "documents"), digest=True).withColumnRenamed("groups", "groups_sha256")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = _table(spark, folder, "embeddings")
    return top_matches(vectors, vectors.where("vec_id % 50 = 0"), k=5)
