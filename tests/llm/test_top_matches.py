"""Exact search by bounds against a search over all pairs, on vectors made up for the tests."""

import math

import numpy as np
import pytest

from ledgerflow.llm import top_matches


def _rows():
    dice = np.random.default_rng(7)
    rows = [(k * 7, (dice.normal(size=8) + k % 3).tolist()) for k in range(400)]
    rows += [(k * 7, rows[5][1]) for k in range(400, 500)]
    odd = [None, [], [1.0, None] + [0.0] * 6, [math.nan] * 8, [math.inf] + [0.0] * 7, [0.5, 0.5], [0.0] * 8]
    return [(k, v, "extra") for k, v in rows] + [(5000 + 50 * k, v, None) for k, v in enumerate(odd)]


def _brute_force(rows, k):
    kept = {i: [math.floor(256 * x) for x in v] + [0] * (8 - len(v)) for i, v, _ in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    found = []
    for query in kept:
        if query % 50 == 0:
            scores = sorted((-sum(x * y for x, y in zip(kept[query], v)), i) for i, v in kept.items() if i != query)
            found += [(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("block_rows", [4096, 40])
@pytest.mark.parametrize("k", [1, 5, 600])
def test_equals_search_over_all_pairs(spark, monkeypatch, block_rows, k):
    monkeypatch.setattr(top_matches, "BLOCK_ROWS", block_rows)
    rows = _rows()
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, part string").repartition(3)
    found = top_matches.top_matches(vectors, vectors.where("vec_id % 50 = 0"), k)
    assert sorted(map(tuple, found.collect())) == _brute_force(rows, k)


def test_every_depth_bounds_the_scores():
    dice = np.random.default_rng(3)
    block = top_matches.Block(np.arange(500), np.floor(dice.normal(size=(500, 6)) * 256))
    queries = np.floor(dice.normal(size=(9, 6)) * 256)
    up, down, scores = np.maximum(queries, 0), np.minimum(queries, 0), queries @ block.vectors.T
    for level in range(len(top_matches.DEPTHS)):
        assert (block.lower(up, down, level) <= scores).all() and (scores <= block.upper(up, down, level)).all()
    assert (block.lower(up, down, level) == scores).all() and (block.upper(up, down, level) == scores).all()


def test_no_vectors(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert top_matches.top_matches(empty, empty).count() == 0
