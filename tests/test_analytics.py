"""Analytics jobs: exact ones against DuckDB, estimates within their stated bounds,
iterative algorithms against brute force, clustering against its laws."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from strata.plans import analytics, jobs, reference_sql
from tests.compare import assert_same_rows, duck_rows
from tests.conftest import data_dir

SCALE = "sf0.01"


@pytest.fixture(scope="module")
def fact(spark):
    return jobs.sales_fact(spark, data_dir(SCALE)).checkpoint(eager=True)


@pytest.mark.parametrize("job", ["product_pair_counts", "heavy_hitter_products"])
def test_exact_analytics_match_reference_sql(spark, job):
    folder = data_dir(SCALE)
    assert_same_rows(getattr(jobs, job)(spark, folder), folder, reference_sql.statement(job))


def test_frequent_itemsets_are_exactly_the_frequent_sets(spark, fact):
    got = analytics.frequent_itemsets(fact, 0.005).collect()
    assert max(r["size"] for r in got) <= 4
    _, expected = duck_rows(data_dir(SCALE), reference_sql.statement("frequent_itemsets"))
    assert sorted((tuple(r["items"]), r["baskets"]) for r in got) == sorted((tuple(i), n) for i, _, n in expected)


def test_distinct_customer_estimates_within_bounds(spark, fact):
    folder = data_dir(SCALE)
    _, exact = duck_rows(folder, reference_sql.statement("build_sales_fact").rsplit("SELECT * FROM fact", 1)[0]
                         + "SELECT periodo, departamento, count(DISTINCT cliente_id) FROM fact GROUP BY 1, 2")
    truth = {(p, d): n for p, d, n in exact}
    got = {(r["periodo"], r["departamento"]): r["customers"] for r in analytics.approx_distinct_customers(fact).collect()}
    assert set(got) == set(truth)
    for key, n in truth.items():
        bound = 0.05 * n if n >= 1000 else 50
        assert abs(got[key] - n) <= bound, (key, got[key], n)


def test_invoice_value_quantiles_within_rank_bound(spark, fact):
    values = defaultdict(list)
    for r in analytics.invoice_values(fact).collect():
        values[(r["periodo"], r["tipo_compra"])].append(r["value"])
    for r in analytics.approx_invoice_value_quantiles(fact).collect():
        vals = sorted(values[(r["periodo"], r["tipo_compra"])])
        n = len(vals)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == r[col]]
            assert ranks, (col, r[col])
            assert min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_sampled_sales_repeat_for_a_seed(spark, fact):
    a = sorted(analytics.sampled_monthly_sales(fact, seed=3).collect(), key=repr)
    b = sorted(analytics.sampled_monthly_sales(fact, seed=3).collect(), key=repr)
    assert a == b
    total = sum(r["sample_rows"] for r in a)
    assert 0.08 * fact.count() < total < 0.12 * fact.count()


def test_copurchase_rank_matches_power_iteration(spark, fact):
    got = {r["producto_id"]: (r["rank"], r["position"]) for r in analytics.product_copurchase_rank(fact).collect()}
    nodes = sorted(got)
    index = {p: i for i, p in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for r in analytics.copurchase_edges(fact).collect():
        w[index[r["src"]], index[r["dst"]]] = r["w"]
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        dangling = r[out == 0].sum()
        flow = (r[out > 0] / out[out > 0]) @ w[out > 0]
        r = 0.15 / n + 0.85 * (flow + dangling / n)
    assert abs(sum(v for v, _ in got.values()) - 1.0) < 1e-9
    for p in nodes:
        assert abs(got[p][0] - r[index[p]]) < 1e-9
    order = sorted(nodes, key=lambda p: (-got[p][0], p))
    assert [got[p][1] for p in order] == list(range(1, n + 1))


def test_identity_components_match_union_find(spark):
    from strata.plans import bronze, silver
    src = jobs.sources(spark, data_dir(SCALE))
    raw, _ = bronze.ingest_purchases(src, jobs.LOAD_AT)
    typed = silver.typed_purchases(raw)
    links = {(r[0], r[1]) for r in typed.where("cliente_id IS NOT NULL AND num_documento IS NOT NULL "
                                               "AND num_documento <> '00000000'")
             .select("cliente_id", "num_documento").collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_doc = defaultdict(list)
    for c, d in links:
        by_doc[d].append(c)
        find(c)
    for ids in by_doc.values():
        for other in ids[1:]:
            ra, rb = find(ids[0]), find(other)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for c in parent:
        groups[find(c)].append(c)
    expected = {(c, min(g), len(g)) for g in groups.values() if len(g) >= 2 for c in g}
    got = {(r[0], r[1], r[2]) for r in analytics.customer_identity_components(typed).collect()}
    assert got == expected


def test_customer_segments_keep_their_laws(spark, fact):
    rows = analytics.customer_segments(fact, "2025-06-30").collect()
    x = np.array([[r["x_recency"], r["x_frequency"], r["x_monetary"]] for r in rows])
    seg = np.array([r["segment"] for r in rows])
    assert len({r["cliente_id"] for r in rows}) == len(rows)
    assert set(seg) == {0, 1, 2, 3}
    assert np.allclose(x.mean(axis=0), 0, atol=1e-9) and np.allclose(x.std(axis=0), 1, atol=1e-9)
    centres = {s: x[seg == s].mean(axis=0) for s in set(seg)}
    for point, s in zip(x, seg):
        d = {k: ((point - c) ** 2).sum() for k, c in centres.items()}
        assert d[s] <= min(d.values()) + 1e-9


def test_merged_month_sketches_estimate_the_union(spark, fact):
    from pyspark.sql import functions as F
    sketches = analytics.customer_sketches(fact, by=("periodo",))
    months = [r[0] for r in sketches.where("periodo IS NOT NULL").orderBy("periodo").select("periodo").collect()][-2:]
    pair = sketches.where(F.col("periodo").isin(months))
    est = analytics.merge_customer_sketches(pair).first()["customers"]
    exact = fact.where(F.col("periodo").isin(months) & F.col("cliente_id").isNotNull()).select("cliente_id").distinct().count()
    assert abs(est - exact) <= (0.05 * exact if exact >= 1000 else 50)
