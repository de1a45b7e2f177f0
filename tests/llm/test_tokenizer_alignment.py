"""Aligning two tokenizers against a brute-force version, on texts made up for the tests."""

import hashlib
import os
import random
from collections import Counter, defaultdict
from itertools import product

import pytest

from ledgerflow.llm import tokenizer_alignment

TEXTS = ["An odd sentence, with Umläute and <|endoftext|> inside.", "日本語 text\n\n  with   spaces  ", "same", "same", "a", " ",
         None, "", "a ▁ literal mark", "<s> tags </s>", "\t\ttabs\r\n", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa" * 9,
         "word " * 4000, " " * 120_000 + "x", "the the the the"]


@pytest.fixture(scope="module")
def rows():
    dice = random.Random(5)
    mixed = ["".join(dice.choice("abc é\n,.'s日<0x41> ") for _ in range(60)) for _ in range(20)]
    return [(k, text, "extra") for k, text in enumerate(TEXTS + mixed)]


def _brute_force(rows):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    left = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    left.encode_special_tokens = True
    right = SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    letters = tokenizer_alignment._bytes_of_letters()
    groups, holders = {}, Counter()
    for doc_id, text, _ in rows:
        groups[doc_id] = []
        if not text:
            continue
        a = [(k, bytes(letters[c] for c in left.id_to_token(k))) for k in left.encode(" " + text, add_special_tokens=False).ids]
        b = [(k, bytes([int(p[3:5], 16)]) if right.is_byte(k) else p.replace("▁", " ").encode())
             for k in right.encode(text) for p in [right.id_to_piece(k)]]
        if not b"".join(t for _, t in a) == b"".join(t for _, t in b) == b" " + text.encode():
            continue
        at, ends = [0, 0], [{}, {}]
        for side, tokens in enumerate((a, b)):
            for k, (_, token) in enumerate(tokens):
                at[side] += len(token)
                ends[side][at[side]] = k + 1
        last = (0, 0)
        for end in sorted(ends[0].keys() & ends[1].keys()):
            now = ends[0][end], ends[1][end]
            groups[doc_id].append(([k for k, _ in a[last[0]:now[0]]], [k for k, _ in b[last[1]:now[1]]]))
            last = now
        holders.update({pair for own in groups[doc_id] for pair in product(*own)})
    most = defaultdict(int)
    for (a, _), n in holders.items():
        most[a] = max(most[a], n)
    found = {}
    for doc_id, own in groups.items():
        links = [pair for group in own for pair in product(*group)]
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in own)
        found[doc_id] = (sum(len(a) for a, _ in own), sum(len(b) for _, b in own), len(own), len(links),
                         sum(holders[pair] == most[pair[0]] for pair in links), sum(holders[pair] for pair in links), text)
    return found


@pytest.mark.parametrize("common", [400_000, 50])
def test_alignment_equals_brute_force(spark, rows, monkeypatch, common):
    monkeypatch.setattr(tokenizer_alignment, "COMMON_PAIRS", common)
    docs = spark.createDataFrame(rows, "doc_id long, text string, pair string").repartition(3)
    found = {r[0]: tuple(r[1:]) for r in tokenizer_alignment.align_tokenizers(docs).collect()}
    expected = _brute_force(rows)
    assert found == expected
    assert expected[8] == (0, 0, 0, 0, 0, 0, "") and expected[0][0] > 10
    digests = tokenizer_alignment.align_tokenizers(docs, digest=True).collect()
    assert {r.doc_id: r.groups for r in digests} == {
        k: hashlib.sha256(v[-1].encode()).hexdigest() if v[-1] else "" for k, v in expected.items()}


def test_wide_groups_are_linked_by_their_distinct_ids(rows, monkeypatch):
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    a_side, b_side = tokenizer_alignment.load_tokenizers(*paths)
    texts = [text for _, text, _ in rows if text and "▁" not in text]
    ids = a_side.encode(texts), b_side.encode(texts), a_side.lengths, b_side.lengths
    whole = tokenizer_alignment.align(*ids)
    monkeypatch.setattr(tokenizer_alignment, "WIDE_GROUP", 2)
    split = tokenizer_alignment.align(*ids)
    assert whole[2] == split[2] and all((x == y).all() for x, y in zip(whole[3], split[3]))


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert tokenizer_alignment.align_tokenizers(docs).count() == 0
