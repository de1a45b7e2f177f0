"""Language identification by compression.

Every learned language has a zstandard raw-content dictionary: pieces of labelled texts in lower case.
A text is compressed with each dictionary, and the language whose dictionary makes it smallest is predicted.
When the runner-up is almost as small, the prediction is marked as rejected.
"""

from __future__ import annotations

import re

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.batches import bound_batches

# The dictionaries are fitted on at most this many labelled texts a language, one piece of each.
SAMPLE_TEXTS = 64
PIECE_CHARS = 1000
LEVEL = 6
# Long texts are compressed in parts, so that the dictionary matters all the way through.
PART_BYTES = 8192
# Smallest relative gain over the runner-up that still counts as a decision.
MIN_MARGIN = 0.002

_LETTER = re.compile(r"[^\W\d_]")


def fit_dictionaries(labelled: DataFrame) -> dict[str, bytes]:
    """Fit one dictionary a language from ``doc_id``, ``text`` and ``lang``.

    The sample is bounded (``SAMPLE_TEXTS`` texts a language, ``PIECE_CHARS`` characters of each) and
    repeatable: documents are dealt into slots by a hash of their id and each slot gives one. Rows
    with a null text or language teach nothing. The dictionaries together grow with the number of
    languages only.
    """
    mark = F.xxhash64(F.col("doc_id").cast("string"))
    rows = labelled.where("lang is not null").withColumn("mark", mark)
    chosen = rows.groupBy("lang", F.pmod("mark", F.lit(SAMPLE_TEXTS)).alias("slot")).agg(F.min("mark").alias("mark"))
    marks = [row.mark for row in chosen.select("mark").distinct().collect()]
    start = F.lit(1) + F.pmod("mark", F.greatest(F.length("text") - PIECE_CHARS, F.lit(1))).cast("int")
    pieces = rows.where(F.col("mark").isin(marks) & F.col("text").isNotNull()).select(
        "lang", "mark", F.substring("text", start, F.lit(PIECE_CHARS)).alias("piece"))
    found: dict[str, list[str]] = {}
    for row in sorted(pieces.distinct().collect(), key=lambda r: (r.lang, r.mark, r.piece)):
        found.setdefault(row.lang, []).append(row.piece)
    return {lang: "\n".join(own).lower().encode() for lang, own in found.items()}


def language_of(text: Column, dictionaries: dict[str, bytes]) -> Column:
    """Predict the language of whole texts: a struct of ``lang``, ``score`` and ``rejected``.

    ``score`` is the relative gain over the runner-up, from 0 to 1. Null texts and texts without a
    letter are ``und`` with score 0 and rejected, as is everything when no language was learned.
    """
    languages = sorted(dictionaries)

    @F.pandas_udf("lang string, score double, rejected boolean")
    def classify(texts: pd.Series) -> pd.DataFrame:
        packers = []
        for lang in languages:
            words = zstandard.ZstdCompressionDict(dictionaries[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            words.precompute_compress(level=LEVEL)
            packers.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=words, write_content_size=False,
                                                    write_dict_id=False))
        found = []
        for text in texts:
            if text is None or not languages or not _LETTER.search(text):
                found.append(("und", 0.0, True))
                continue
            data = text.lower().encode()
            parts = [data[k:k + PART_BYTES] for k in range(0, len(data), PART_BYTES)]
            sizes = [sum(len(packer.compress(part)) for part in parts) for packer in packers]
            best = min(range(len(sizes)), key=sizes.__getitem__)
            rest = min((size for k, size in enumerate(sizes) if k != best), default=None)
            score = 1.0 if rest is None else 1.0 - sizes[best] / rest
            found.append((languages[best], score, score < MIN_MARGIN))
        return pd.DataFrame(found, columns=["lang", "score", "rejected"])

    return classify(text)


def predict_languages(docs: DataFrame) -> DataFrame:
    """Learn from three quarters of the labelled documents and predict the language of all.

    Documents whose ``crc32(doc_id)`` leaves 2 when divided by 4 are held out: they never teach.
    Returns ``doc_id``, ``held_out``, ``lang_pred``, ``score`` and ``rejected`` for every row.
    """
    bound_batches(docs.sparkSession)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    dictionaries = fit_dictionaries(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_of(F.col("text"), dictionaries).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected")
