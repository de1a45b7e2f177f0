"""Operations on documents against brute force, on small rows made up for the tests.

The rows include null, empty and repeated texts, and columns that the operations do not know.
"""

import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import (batches, decontaminate, jaccard_join, language_id, line_dedup, merkle, mixture, packing,
                            sharding, surrogates)

WORDS = {"aa": "lom dar sen tol mira vas kelo rin".split(), "bb": "швы над рек дом лист свет окно пар".split()}


def _texts():
    dice = random.Random(3)
    base = [" ".join(dice.choice(WORDS["aa" if k % 2 else "bb"]) + str(dice.randint(0, 99)) for _ in range(60)) for k in range(12)]
    near = [text.replace(" ", "\n", 3) + " end" for text in base[:5]]
    shared = "This very line stands in several documents."
    lines = [f"{shared}\nown line number {k} of this text\n  {shared.upper()}  " for k in range(5)]
    return base + near + base[:3] + lines + [None, "", " \n\t", "one", "one", "ONE", "two words", "x" * 5000, "a b c d e f g " * 3000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k * 3, text, "aa" if k % 2 else "bb", None if k % 7 == 0 else f"s{k % 3}", k, "extra")
            for k, text in enumerate(_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, size long, mark string").repartition(4)


@pytest.fixture(scope="module")
def texts(docs):
    return {row.doc_id: row.text for row in docs.collect()}


def _words(text):
    return (text or "").encode().lower().split()


@pytest.mark.parametrize("width,percent", [(4, 85), (5, 80), (2, 50)])
def test_similar_components(docs, texts, width, percent):
    sets = {k: {tuple(w[i:i + width]) for i in range(max(1, len(w) - width + 1))} if (w := _words(t)) else set()
            for k, t in texts.items()}
    group = {k: k for k in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_components(docs, width, percent).collect()}
    assert found == {k: (len(sets[k]), group[k]) for k in sets}


def test_results_do_not_depend_on_batches(docs, monkeypatch):
    want = sorted(jaccard_join.similar_components(docs, 2, 50).collect())
    monkeypatch.setattr(batches, "BATCH_BYTES", 1000)
    assert sorted(jaccard_join.similar_components(docs, 2, 50).collect()) == want


def test_repeated_lines(docs, texts):
    blank = " \t\n\r\x0b\x0c"
    holders = defaultdict(set)
    for doc_id, text in texts.items():
        for line in (text or "").split("\n"):
            holders[line.strip(blank).lower()].add(doc_id)
    want = {}
    for doc_id, text in texts.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(k := x.strip(blank).lower()) < 20 or len(holders[k]) < 3 or max(holders[k]) == doc_id]
        want[doc_id] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    found = {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert found == want
    assert sum(dropped for _, dropped, _ in found.values()) > 0


def test_perfect_hash_is_minimal():
    values = np.random.default_rng(1).integers(-2**63, 2**63 - 1, 5000)
    sizes, bits = line_dedup.build_hash(values)
    assert sorted(line_dedup.look_up(sizes, bits, values)) == list(range(5000))


def test_fingerprints_of_edits(docs, texts):
    order = sorted(texts)
    found = {r.doc_id: r for r in merkle.fingerprint_edits(docs).collect()}
    for at, doc_id in enumerate(order):
        text, following = texts[doc_id] or "", texts[order[(at + 1) % len(order)]] or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        row = found[doc_id]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= row.near_next <= 1 and (row.fingerprint == row.edited_fingerprint) == (text == edited)
    prints = {(texts[k] or "", r.fingerprint) for k, r in found.items()}
    assert len(prints) == len({text for text, _ in prints}) == len({mark for _, mark in prints})


def test_shards(docs, texts):
    rows = sharding.shard_by_bytes(docs, 3).collect()
    assert {r.doc_id: r.size for r in rows} == {k: len((t or "").encode()) + 8 for k, t in texts.items()}
    for shard in range(3):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))


def test_shards_are_balanced_and_a_later_map_moves_few_documents(spark):
    rows = [(k, "é" * (k % 97), "x", k) for k in range(9000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, shard long")
    first = sharding.shard_by_bytes(docs, 4)
    sizes = Counter()
    for r in first.collect():
        sizes[r.shard] += r.size
        assert r.text_crc32 == zlib.crc32(("é" * (r.doc_id % 97)).encode())
    assert max(sizes.values()) < 1.02 * min(sizes.values())
    placed = sharding.place_in_shards(docs, 4)
    assert placed.columns == ["doc_id", "text", "source", "shard", "virtual_slot", "map_version"]
    before = {r.doc_id: r.shard for r in placed.collect()}
    assert before == {r.doc_id: r.shard for r in first.collect()}
    earlier = sharding.slot_map(docs.select(sharding.slot_of(F.col("doc_id")).alias("virtual_slot"),
                                            sharding.size_of(F.col("text")).alias("size")), 4)
    after = sharding.place_in_shards(docs, 5, earlier).collect()
    moved = [r for r in after if r.shard != before[r.doc_id]]
    assert {r.map_version for r in after} == {2} and {r.shard for r in moved} == {4}
    assert len(moved) < len(rows) / 4


def test_rebalancing_moves_few_slots():
    sizes = {slot: 100 + slot % 7 for slot in range(sharding.SLOTS)}
    plan = sharding.assign_slots(sizes, 8)
    grown = sharding.rebalance(plan, sizes, 9)
    moved = [slot for slot in range(sharding.SLOTS) if plan[slot] != grown[slot]]
    loads = Counter()
    for slot, shard in enumerate(grown):
        loads[shard] += sizes[slot]
    assert {grown[slot] for slot in moved} == {8} and len(moved) < sharding.SLOTS / 8
    assert max(loads.values()) < 1.05 * min(loads.values())


def test_mixture(docs, texts):
    rows = mixture.mix_sources(docs).collect()
    assert {r.doc_id: r.size for r in rows} == {k: len(_words(t)) for k, t in texts.items()}
    again = mixture.mix_sources(docs.repartition(7)).collect()
    assert {r.doc_id: r.taken for r in rows} == {r.doc_id: r.taken for r in again}
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert all(r.taken in (0, r.size, 2 * r.size) for r in own)
        assert own[0].source_size == sum(r.size for r in own) and own[0].target <= 2 * own[0].source_size


def test_targets_and_budgets():
    assert mixture.share_targets([10, 100, 100], [3, 1, 2], 210) == pytest.approx([20, 190 / 3, 380 / 3])
    dice = random.Random(5)
    for _ in range(200):
        lengths = sorted(dice.sample(range(1, 60), 8))
        counts = [dice.randint(1, 9) for _ in lengths]
        budget = dice.randint(0, sum(n * c for n, c in zip(lengths, counts)))
        taken = mixture.fill_budget(lengths, counts, budget)
        assert all(0 <= t <= c for t, c in zip(taken, counts))
        assert 0 <= budget - sum(n * t for n, t in zip(lengths, taken)) <= max(lengths)


def test_languages(spark):
    dice = random.Random(9)
    rows = [(k, " ".join(dice.choices(WORDS[lang], k=30)), lang) for k in range(200) for lang in [dice.choice(["aa", "bb"])]]
    rows += [(1000, None, "aa"), (1001, "12 34 !", "bb"), (1002, " ".join(WORDS["bb"]), None)]
    found = {r.doc_id: r for r in language_id.predict_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    held = [(found[k].lang_pred, lang) for k, _, lang in rows[:200] if found[k].held_out]
    assert held and all(a == b for a, b in held)
    assert found[1000].lang_pred == found[1001].lang_pred == "und" and found[1002].lang_pred == "bb"
    assert all(0 <= r.score <= 1 for r in found.values())


def test_benchmark_copies(spark):
    dice = random.Random(11)
    word = lambda: "".join(dice.choice("aeiou") + dice.choice("bdklmnrst") for _ in range(3))
    items = [" ".join(word() for _ in range(40)) for _ in range(20)]
    filler = lambda: " ".join(word() for _ in range(150))
    edited = items[1].split()
    edited[5], edited[21] = "changed", "too"
    del edited[30]
    texts = [filler(), f"{filler()} {items[0].upper()}! {filler()}", f"{filler()}\n{' '.join(edited)}.", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tests = spark.createDataFrame([*enumerate(items), (99, None), (100, "too short")], "item_id long, text string")
    found = decontaminate.find_benchmark_copies(docs, tests).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 0), (2, 1)]
    assert {r.doc_id: r.score for r in found}[1] == 1.0


def test_packing_gives_back_every_token(docs, texts):
    encoding = packing.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).words
    parts = defaultdict(dict)
    for row in packing.pack_documents(docs, row_tokens=256).collect():
        ids, places = np.frombuffer(row.ids, "<u2"), np.frombuffer(row.positions, "<u2")
        assert len(ids) == 256 and row.segment_ends[-1] == row.n_tokens
        for low, high, doc_id, part in zip(row.segment_ends, row.segment_ends[1:], row.doc_ids, row.parts):
            assert list(places[low:high]) == list(range(high - low))
            parts[doc_id][part] = ids[low:high]
    whole = {k: np.concatenate([own[part] for part in sorted(own)]).tolist() for k, own in parts.items()}
    assert {k: encoding.decode(ids[:-1]) for k, ids in whole.items()} == {k: t or "" for k, t in texts.items()}


def test_surrogates(spark):
    """All persons, numbers and addresses are made up for the test."""
    text = ("Frau Anna Schmidt wrote to ann@mail.example.com. Mr Schmidt called +1 (212) 555-0123 from 10.0.0.7, "
            "card 4111 1111 1111 1111. Version 2.0 of 2024.")
    rows = [(1, text), (2, "ANN@MAIL.EXAMPLE.COM"), (3, None), (4, "Plain text, version 4.0.")]
    rows += [(k, f"u{k % 10}@a.example") for k in range(10, 60)]
    out = {r.doc_id: r.text for r in surrogates.replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), b"key").collect()}
    for value in ("Anna", "Schmidt", "ann@", "555-0123", "10.0.0.7", "4111"):
        assert value not in out[1]
    assert out[1].endswith("Version 2.0 of 2024.") and out[3] is None and out[4] == rows[3][1]
    assert out[2].lower() in out[1]
    first, second = out[1].split()[2], out[1].split("Mr ")[1].split()[0]
    assert first == second and out[1].split()[1] in surrogates.GIVEN_NAMES["latin-f"]
    assert len({out[k] for k in range(10, 60)}) == 10


def test_long_white_space_is_encoded_like_short(spark):
    encoder = packing.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    dice = random.Random(3)
    for _ in range(300):
        text = "".join(dice.choice(["a", "b1", ".", " ", "  ", "\n", "\t ", " \x1c", "\u3000", "'s"]) * dice.randint(1, 4) for _ in range(12))
        assert encoder.encode(text, 3).tolist() == encoder.words.encode(text, disallowed_special=())
    texts = ["a" + " " * 1_200_000 + "b", "\n" * 1_200_000]
    assert [encoder.words.decode(encoder.encode(text)) for text in texts] == texts
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sum(r.n_tokens for r in packing.pack_documents(docs).collect()) == sum(len(encoder.encode(t)) + 1 for t in texts)


def test_long_secrets_go_and_other_long_numbers_stay():
    """The secret is made up for the test."""
    dice = random.Random(4)
    secret = "".join(dice.choice("aB3dE5gH7jK9") for _ in range(900))
    text = f"At 1735689600123 the book 9781234567897123 had key {secret} and card no. 1234 5678 9012 3456."
    assert [text[a:b] for a, b, *_ in surrogates.find_entities(text)] == [secret, "1234 5678 9012 3456"]
