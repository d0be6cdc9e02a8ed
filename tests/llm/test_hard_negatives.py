"""Hard negatives against a plain comparison of all vectors, on numbers made up for these tests."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, tile int, vector string, asks int"


def made_up_vectors(n: int = 700) -> list[tuple]:
    """Clustered vectors made up for these tests, with copies, nulls, odd numbers and one of another length."""
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(5, 6))
    rows = [(i, (centres[i % 5] + rng.normal(size=6) * 0.7).astype(np.float32).tolist(), int(rng.integers(0, 4))) for i in range(n)]
    rows += [(n + i, rows[8][1], i % 4) for i in range(60)]
    rows[3], rows[4], rows[5] = (3, None, 1), (4, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1), (5, [math.nan] * 6, 2)
    rows[6], rows[7], rows[40] = (6, [math.inf] * 6, 2), (7, rows[7][1], None), (40, [1.0, 2.0], 3)
    rows[20] = (20, [0.0] * 6, 1)
    return [*rows, rows[10], rows[11], (2000, [], 1)]


def compared(rows: list[tuple]) -> set[tuple]:
    usable = {r[0]: (np.floor(256 * np.array(r[1], float)), r[2]) for r in rows
              if r[1] and r[2] is not None and all(x is not None and math.isfinite(x) for x in r[1])}
    results = set()
    for anchor, (vector, label) in usable.items():
        if anchor % 20:
            continue
        scores = sorted((-int(v @ vector), i) for i, (v, _) in usable.items() if i != anchor and len(v) == len(vector))
        for positive_score, positive in [s for s in scores if usable[s[1]][1] == label][:5]:
            hard = [s for s in scores if usable[s[1]][1] != label and 30 * -positive_score <= -100 * s[0] <= 90 * -positive_score]
            results |= {(anchor, positive, rank, i, -positive_score, -s) for rank, (s, i) in enumerate(hard[:10], 1)}
    return results


@pytest.mark.parametrize("tile,leaf", [(4096, 128), (100, 8)])
def test_negatives_equal_a_plain_comparison(spark, monkeypatch, tile, leaf):
    monkeypatch.setattr(hard_negatives, "TILE", tile)
    monkeypatch.setattr(hard_negatives, "LEAF", leaf)
    rows = made_up_vectors()
    vectors = spark.createDataFrame([(*r, 1, "clash", 2) for r in rows], SCHEMA).repartition(3)
    got = [tuple(r) for r in hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 20 == 0).collect()]
    assert len(got) == len(set(got)) and set(got) == compared(rows)


def test_a_search_opens_few_nodes_of_separate_clusters(monkeypatch):
    rng = np.random.default_rng(1)
    vectors = np.floor(np.repeat(np.eye(3) * 1000, 800, axis=0) + rng.normal(size=(2400, 3)) * 10)
    monkeypatch.setattr(hard_negatives, "LEAF", 20)
    tree = hard_negatives.PackedTree(np.arange(2400), np.zeros(2400, int), vectors)
    opened = []
    monkeypatch.setattr(hard_negatives.heapq, "heappop", lambda q, pop=hard_negatives.heapq.heappop: opened.append(1) or pop(q))
    found = tree.search(vectors[0], [(-np.inf, np.inf)], 5, 0, 0, True)[0]
    scores = vectors[1:] @ vectors[0]
    assert [s for s, _ in found] == sorted(scores, reverse=True)[:5] and len(opened) < 40  # of 129 nodes


def test_no_vectors(spark):
    assert hard_negatives.mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []
