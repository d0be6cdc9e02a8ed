"""Learned models reach their quality bars on held-out data."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from strata.plans import jobs, models
from tests.conftest import data_dir

SCALE = "sf0.01"


def test_shipping_classifier_beats_or_matches_majority(spark):
    from strata.plans import bronze, silver
    folder = data_dir(SCALE)
    out = jobs.shipping_delay_classifier(spark, folder).checkpoint(eager=True)
    raw_p, _ = bronze.ingest_purchases(jobs.sources(spark, folder), jobs.LOAD_AT)
    typed = silver.typed_purchases(raw_p)
    train = typed.where(F.col("grupo_dias_envio").isNotNull() & (F.col("fecha_orden") < F.lit("2025-01-01")))
    majority = train.groupBy("grupo_dias_envio").count().orderBy(F.desc("count")).first()[0]
    expected_rows = typed.where(F.col("grupo_dias_envio").isNotNull() & (F.col("fecha_orden") >= F.lit("2025-01-01"))).count()
    assert out.count() == expected_rows
    acc, base = out.agg(F.avg((F.col("actual") == F.col("predicted")).cast("double")),
                        F.avg((F.col("actual") == F.lit(majority)).cast("double"))).first()
    assert acc >= base
    assert {r[0] for r in out.select("predicted").distinct().collect()} <= {
        "[0 - 3 días]", "[4 - 7 días]", "[más de 8 días]"}


def test_product_classifier_accuracy(spark):
    out = jobs.product_category_classifier(spark, data_dir(SCALE)).collect()
    assert out and all(r["producto_id"] % 5 == 0 for r in out)
    assert sum(r["actual"] == r["predicted"] for r in out) / len(out) >= 0.8


def test_churn_model_auc(spark):
    rows = jobs.customer_churn_model(spark, data_dir(SCALE)).collect()
    assert rows and all(r["cliente_id"] % 5 == 0 and 0.0 <= r["score"] <= 1.0 for r in rows)
    pos = [r["score"] for r in rows if r["churned"]]
    neg = [r["score"] for r in rows if not r["churned"]]
    auc = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    assert auc >= 0.6


def test_forecast_no_worse_than_same_month_last_year(spark):
    fact = jobs.sales_fact(spark, data_dir(SCALE))
    out = models.monthly_sales_forecast(fact).collect()
    assert out
    monthly = {(r[0], r[1]): r[2] for r in fact.groupBy("departamento", "periodo").agg(F.sum("subtotal")).collect()}
    import datetime as dt
    naive = []
    for r in out:
        last_year = dt.date(r["periodo"].year - 1, r["periodo"].month, 1)
        naive.append(abs(monthly[(r["departamento"], last_year)] - r["actual"]) / r["actual"])
    assert sum(r["ape"] for r in out) / len(out) <= sum(naive) / len(naive) + 1e-12


def test_recommendations_reach_as_many_customers_as_the_best_sellers(spark):
    folder, until = data_dir("sf0.01"), dt.date(2025, 1, 1)
    offers = jobs.product_recommendations(spark, folder).collect()
    fact = [r for r in jobs.sales_fact(spark, folder).select("cliente_id", "producto_id", "fecha_orden").collect()
            if r.fecha_orden and r.cliente_id not in (None, 1)]
    past, later, offered = defaultdict(set), defaultdict(set), defaultdict(dict)
    for r in fact:
        (past if r.fecha_orden < until else later)[r.cliente_id].add(r.producto_id)
    for r in offers:
        offered[r.cliente_id][r.position] = r.producto_id
    assert offered.keys() == past.keys()
    assert all(sorted(o) == list(range(1, 11)) and len(set(o.values())) == 10 for o in offered.values())
    buyers = Counter(p for products in past.values() for p in products)
    best_sellers = set(sorted(buyers, key=lambda p: (-buyers[p], p))[:10])
    judged = past.keys() & later.keys()
    hit = sum(bool(set(offered[c].values()) & later[c]) for c in judged)
    assert hit >= 0.9 * sum(bool(best_sellers & later[c]) for c in judged)


def test_recommendations_follow_tastes(spark):
    # Made-up purchases for this test: two groups of customers, each with twenty products of its own.
    rng = random.Random(4)
    rows = [(c, 20 * (c % 2) + rng.randrange(20), dt.date(2024, rng.randrange(1, 13), 5)) for c in range(2, 202) for _ in range(12)]
    rows += [(1, 5, dt.date(2024, 3, 1)), (None, 5, dt.date(2024, 3, 1)), (3, 5, None), (400, 3, dt.date(2025, 2, 1))]
    fact = spark.createDataFrame(rows, "cliente_id int, producto_id long, fecha_orden date")
    offers = models.product_recommendations(fact).collect()
    assert {r.cliente_id for r in offers} == set(range(2, 202))
    assert sum(r.producto_id // 20 == r.cliente_id % 2 for r in offers) > 0.95 * len(offers)
    assert models.product_recommendations(fact.limit(0)).collect() == []
