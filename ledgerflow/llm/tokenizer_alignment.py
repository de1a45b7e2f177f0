"""How the tokens of two tokenizers correspond, text by text and over the whole corpus.

Both tokenizers cut the same bytes. Offsets at which tokens of both end divide a text into groups, and
every token of the first tokenizer is linked to all tokens of the second one in its group. How many
documents link two ids tells which id of the other vocabulary stands for an id most often, which is
what moving embeddings or probabilities from one model to another needs.

Documents are shuffled by their text first. Each distinct text is tokenized and aligned once, and its
links count as often as the text occurs.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import re
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.batches import bound_batches
from ledgerflow.llm.packing import PATTERN
from ledgerflow.llm.scratch import Scratch
from ledgerflow.llm.words import pieces

#: Scores of the commonest id pairs are sent to all executors: at most this many rows, at any size.
COMMON_PAIRS = 400_000
# Groups with more links than this are linked by their distinct ids, not token by token.
WIDE_GROUP = 4096
# White space beyond this many characters in a row is more than the fast byte-level tokenizer can split.
LONG_SPACE = re.compile(r"\s{50000}")
# Words are remembered until they hold about this many characters.
KNOWN_CHARACTERS = 5_000_000

ALIGNED = ("text_hash binary, copies long, n_a long, n_b long, n_groups long, n_links long, groups string, "
           "pairs array<long>, times array<long>")


def _bytes_of_letters() -> dict[str, int]:
    """Byte-level vocabularies write each byte as one letter: printable Latin-1 as itself, the rest from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class ByteTokenizer:
    """A byte-level tokenizer file (JSON). Texts are read with a space before them."""

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        special = {token["content"] for token in content["added_tokens"]}
        letters = _bytes_of_letters()
        ranks = {bytes(letters[c] for c in piece): number
                 for piece, number in content["model"]["vocab"].items() if piece not in special}
        self.size = max(ranks.values()) + 1
        self.lengths = np.zeros(self.size, dtype=np.int64)
        self.lengths[list(ranks.values())] = [len(token) for token in ranks]
        # Both read the same vocabulary; the first is faster, the second has no limit on white space.
        self._fast = tiktoken.Encoding("alignment", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._any = Tokenizer.from_file(path)
        self._any.encode_special_tokens = True

    def encode(self, texts: list[str]) -> list[np.ndarray | None]:
        """For each text the ids of a space and the text, or None if they do not spell it."""
        return [self._checked(" " + text) for text in texts]

    def _checked(self, text: str) -> np.ndarray | None:
        if len(text) > 50_000 and LONG_SPACE.search(text):
            ids = np.array(self._any.encode(text, add_special_tokens=False).ids, dtype=np.uint32)
        else:
            ids = self._fast.encode_to_numpy(text, disallowed_special=())
        return ids if int(self.lengths[ids].sum()) == len(text.encode()) else None


class PieceTokenizer:
    """A sentence-piece model with byte fallback, which puts a space before every text itself.

    No piece holds a space after another character, so words can be encoded one by one, and common
    words are encoded once.
    """

    SPACE = "▁"
    WORDS = re.compile(" *[^ ]+| +")

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self._model = SentencePieceProcessor(model_file=path)
        self.size = self._model.vocab_size()
        names = [self._model.id_to_piece(k) for k in range(self.size)]
        self._tokens = [bytes([int(name[3:5], 16)]) if self._model.is_byte(k) else name.replace(self.SPACE, " ").encode()
                        for k, name in enumerate(names)]
        self.lengths = np.array([len(token) for token in self._tokens], dtype=np.int64)
        self._by_word = not any(re.search(f"[^{self.SPACE}]{self.SPACE}", name) for name in names)
        self._space = [self._model.piece_to_id(self.SPACE)]
        self._known: dict[str, list[int] | None] = {}
        self._held = 0

    def _checked(self, texts: list[str]) -> list[list[int] | None]:
        found = [ids if text else self._space for text, ids in zip(texts, self._model.encode(texts, num_threads=1))]
        return [ids if b"".join([self._tokens[k] for k in ids]) == b" " + text.encode() else None
                for text, ids in zip(texts, found)]

    def encode(self, texts: list[str]) -> list[np.ndarray | None]:
        """For each text the ids of a space and the text, or None if they do not spell it."""
        split = [self.WORDS.findall(" " + text) if self._by_word and self.SPACE not in text else [" " + text]
                 for text in texts]
        if self._held > KNOWN_CHARACTERS:
            self._known.clear()
            self._held = 0
        new = list(set(chain.from_iterable(split)).difference(self._known))
        self._known.update(zip(new, self._checked([word[1:] for word in new])))
        self._held += sum(map(len, new))
        found = []
        for words in split:
            try:
                found.append(np.fromiter(chain.from_iterable(map(self._known.__getitem__, words)), np.int64))
            except TypeError:  # a word that the model does not spell
                found.append(None)
        return found


def _starts(counts: np.ndarray) -> np.ndarray:
    return np.cumsum(counts) - counts


@functools.lru_cache(maxsize=2)
def _labels(size_a: int, size_b: int) -> list[str]:
    """The text of every id with what follows it: another of its side, or the end of its side of the group."""
    return ([f"{k}{end}" for k in range(size_a) for end in ",|"] + [f"{k}{end}" for k in range(size_b) for end in ",;"])


def align(a_ids: list[np.ndarray], b_ids: list[np.ndarray], a_lengths: np.ndarray, b_lengths: np.ndarray):
    """Align the tokens of several texts at once.

    Each text's two id lists spell the same bytes. Returns the number of groups, the number of links and
    the groups as text for each text, and all linked id pairs ``(text, a * len(b_lengths) + b, times)``.
    """
    texts, size_b = len(a_ids), len(b_lengths)
    counts_a, counts_b = (np.array([len(ids) for ids in side], dtype=np.int64) for side in (a_ids, b_ids))
    a, b = (np.concatenate(side).astype(np.int64) for side in (a_ids, b_ids))
    ends_a, ends_b = np.cumsum(a_lengths[a]), np.cumsum(b_lengths[b])
    here_a, here_b = (np.zeros(int(ends_a[-1]) + 1, dtype=bool) for _ in range(2))
    here_a[ends_a] = here_b[ends_b] = True
    cut_a, cut_b = here_b[ends_a], here_a[ends_b]
    group_a, group_b = np.cumsum(cut_a) - cut_a, np.cumsum(cut_b) - cut_b
    size_of_a, size_of_b = np.bincount(group_a), np.bincount(group_b)
    first_a, first_b = _starts(size_of_a), _starts(size_of_b)
    text_of = np.repeat(np.arange(texts), counts_a)[first_a]
    n_groups = np.bincount(text_of, minlength=texts)
    links = size_of_a * size_of_b
    n_links = np.zeros(texts, dtype=np.int64)
    np.add.at(n_links, text_of, links)

    label = np.empty(len(a) + len(b), dtype=np.int64)
    label[np.arange(len(a)) + first_b[group_a]] = 2 * a + cut_a
    label[np.arange(len(b)) + (first_a + size_of_a)[group_b]] = 2 * (len(a_lengths) + b) + cut_b
    names, label = _labels(len(a_lengths), size_b), label.tolist()
    bounds = np.cumsum([0, *(counts_a + counts_b)]).tolist()
    groups = ["".join([names[k] for k in label[low:high]])[:-1] for low, high in zip(bounds, bounds[1:])]

    wide = links > WIDE_GROUP
    partners = np.where(wide, 0, size_of_b)[group_a]
    left = np.repeat(np.arange(len(a)), partners)
    right = np.arange(len(left)) - np.repeat(_starts(partners) - first_b[group_a], partners)
    step = len(a_lengths) * size_b
    found, times = np.unique(text_of[group_a[left]] * step + a[left] * size_b + b[right], return_counts=True)
    found, times = [found], [times]
    for group in np.flatnonzero(wide):
        own_a, many_a = np.unique(a[first_a[group]:first_a[group] + size_of_a[group]], return_counts=True)
        own_b, many_b = np.unique(b[first_b[group]:first_b[group] + size_of_b[group]], return_counts=True)
        found.append((text_of[group] * step + own_a[:, None] * size_b + own_b).ravel())
        times.append((many_a[:, None] * many_b).ravel())
    found, times = np.concatenate(found), np.concatenate(times)
    if wide.any():
        found, place = np.unique(found, return_inverse=True)
        total = np.zeros(len(found), dtype=np.int64)
        np.add.at(total, place, times)
        times = total
    return n_groups, n_links, groups, (found // step, found % step, times)


@functools.lru_cache(maxsize=1)
def load_tokenizers(a_path: str, b_path: str) -> tuple[ByteTokenizer, PieceTokenizer]:
    return ByteTokenizer(a_path), PieceTokenizer(b_path)


def _aligned(batch: pa.RecordBatch, a_path: str, b_path: str, digest: bool):
    a_side, b_side = load_tokenizers(a_path, b_path)
    for at, texts in pieces(batch["text"]):
        texts = texts.to_pylist()
        both = [(at + k, a, b) for k, (a, b) in enumerate(zip(a_side.encode(texts), b_side.encode(texts)))
                if a is not None and b is not None]
        if not both:
            continue
        rows, a_ids, b_ids = zip(*both)
        n_groups, n_links, groups, (owner, pairs, times) = align(a_ids, b_ids, a_side.lengths, b_side.lengths)
        if digest:
            groups = [hashlib.sha256(text.encode()).hexdigest() for text in groups]
        bounds = pa.array(np.searchsorted(owner, np.arange(len(rows) + 1)).astype(np.int32))
        kept = batch.take(pa.array(rows))
        yield pa.RecordBatch.from_arrays([
            kept["text_hash"], kept["copies"], pa.array([len(x) for x in a_ids], pa.int64()),
            pa.array([len(x) for x in b_ids], pa.int64()), pa.array(n_groups, pa.int64()), pa.array(n_links, pa.int64()),
            pa.array(groups, pa.string()), pa.ListArray.from_arrays(bounds, pa.array(pairs)),
            pa.ListArray.from_arrays(bounds, pa.array(times))],
            names=["text_hash", "copies", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"])


def _text_hash():
    return F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("text_hash")


def align_tokenizers(docs: DataFrame, a_path: str | None = None, b_path: str | None = None,
                     digest: bool = False) -> DataFrame:
    """Align two tokenizers on every document and rate the links by the whole corpus.

    ``a_path`` is a byte-level tokenizer file and ``b_path`` a sentence-piece model, by default those in the
    folder that TOKENIZER_DIR names; every executor must be able to read them. Returns for each document:

    * ``n_a``, ``n_b``: its tokens on both sides, of a space and the text
    * ``n_groups``, ``n_links``: the groups between common token ends, and the linked token pairs
    * ``groups``: the groups, as ``a1,a2|b1;a3|b2,b3`` (with ``digest`` their SHA-256, for storing less)
    * ``n_best``: links whose id pair occurs in as many documents as any pair of its first id
    * ``count_sum``: how many documents hold the id pair, summed over the links

    Texts that are null, empty or not spelled exactly by both tokenizers have no tokens: zeros and an empty
    ``groups``. Repeated rows each count as a document. Long texts are aligned whole, one at a time. An empty
    table gives an empty result. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    spark = docs.sparkSession
    folder = os.environ.get("TOKENIZER_DIR", "")
    a_path, b_path = a_path or os.path.join(folder, "byte_bpe_50k.json"), b_path or os.path.join(folder, "piece_bpe_32k.model")
    size_b = load_tokenizers(a_path, b_path)[1].size
    bound_batches(spark)
    scratch = Scratch(spark)

    def run(batches):
        for batch in batches:
            yield from _aligned(batch, a_path, b_path, digest)

    distinct = docs.where("text <> ''").groupBy("text").agg(F.count("*").alias("copies"))
    aligned = scratch.keep(distinct.select("text", _text_hash(), "copies").mapInArrow(run, ALIGNED)
                           .withColumn("text_no", F.monotonically_increasing_id()), "aligned-texts")

    counted = aligned.select("copies", F.explode("pairs").alias("pair")).groupBy("pair").agg(
        F.sum("copies").alias("docs"), F.count("*").alias("texts"))
    counted = scratch.keep(counted.withColumn("a", F.expr(f"pair div {size_b}")), "pair-counts")
    most = counted.groupBy("a").agg(F.max("docs").alias("most"))
    rated = scratch.keep(counted.join(most, "a").select(
        "pair", "texts", "docs", (F.col("docs") == F.col("most")).cast("long").alias("best")), "pair-ratings")

    # A pair found in more than one of COMMON_PAIRS uses is common, so there are fewer of them than that.
    uses = rated.agg(F.sum("texts")).first()[0] or 0
    is_common = F.col("texts") * COMMON_PAIRS > uses
    common = F.broadcast(rated.where(is_common).drop("texts"))
    used = aligned.select("text_no", F.inline(F.arrays_zip(F.col("pairs").alias("pair"), F.col("times").alias("times"))))
    used = used.toDF("text_no", "pair", "times")
    sums = [F.sum(F.col("times") * F.col("best")).alias("n_best"), F.sum(F.col("times") * F.col("docs")).alias("count_sum")]
    by_text = used.join(common, "pair").groupBy("text_no").agg(*sums).unionByName(
        used.join(common.select("pair"), "pair", "left_anti").join(rated.where(~is_common).drop("texts"), "pair")
        .groupBy("text_no").agg(*sums))
    by_text = by_text.groupBy("text_no").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))

    measures = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    found = aligned.join(by_text, "text_no").select("text_hash", "groups", *measures)
    return docs.select("doc_id", _text_hash()).join(found, "text_hash", "left").select(
        "doc_id", *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in measures],
        F.coalesce("groups", F.lit("")).alias("groups"))
