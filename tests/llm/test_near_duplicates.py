"""Comparison of documents that share many shingles."""

from __future__ import annotations

import numpy as np

from strata.llm import near_duplicates


def test_estimate_from_the_union_is_exact_for_small_sets_and_close_for_large_ones():
    rng = np.random.default_rng(1)
    for size, exact in ((10, True), (5000, False)):
        pool = np.unique(rng.integers(0, 2**63, 3 * size, dtype=np.uint64))
        rng.shuffle(pool)
        a, b = np.sort(pool[:2 * size]), np.sort(pool[size // 2:5 * size // 2])
        true = len(np.intersect1d(a, b)) / len(np.union1d(a, b))
        sketch = 32 if exact else 1000
        found = near_duplicates.union_estimate(a[:sketch], b[:sketch], sketch)
        assert found == true if exact else abs(found - true) < 0.06


def test_many_short_documents_that_share_half_their_shingles():
    """No two are linked but the last two, and the sets of all pairs never lie in memory together."""
    rng = np.random.default_rng(2)
    common = rng.integers(0, 2**60, 5, dtype=np.uint64)
    sets = {i: np.unique(np.concatenate([common, rng.integers(0, 2**63, 5, dtype=np.uint64)])) for i in range(20_000)}
    sets[20_000] = sets[19_999][:9]
    found = [link for batch in near_duplicates._links(sets, 0.85, 32) for link in zip(*batch.to_pydict().values())]
    assert found == [(19_999, 20_000)]
