"""Customer and basket analytics over the sales fact.

Sketches keep a fixed-size summary per group (HyperLogLog for distinct
customers, a quantile summary for invoice values) that merges across
partitions and across groups, so their memory does not grow with the data.
Graph algorithms (connected components, PageRank) iterate joins and
aggregations on edge and node DataFrames, cutting the lineage with a
reliable checkpoint every few rounds so plans stay small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from strata.operators.components import connected_components
from strata.operators.keys import assign_sequential_ids
from strata.plans.reports import rfm_features
from strata.operators.columns import parse_as_of


# -- sketches -------------------------------------------------------------------------

def customer_sketches(fact: DataFrame, by: tuple[str, ...] = ("periodo", "departamento"),
                      lg_k: int = 12) -> DataFrame:
    """One HyperLogLog sketch of distinct customer ids per group (mergeable binary)."""
    return fact.where(F.col("cliente_id").isNotNull()).groupBy(*by).agg(
        F.hll_sketch_agg("cliente_id", lg_k).alias("sketch"))


def approx_distinct_customers(fact: DataFrame, lg_k: int = 12) -> DataFrame:
    """Estimated distinct customers per month and region from HyperLogLog sketches.

    With ``lg_k = 12`` the relative standard error is about 1.6%; small
    groups are counted almost exactly by the sketch's list mode.
    """
    keyed = fact.groupBy("periodo", "departamento").agg(
        F.hll_sketch_agg(F.col("cliente_id"), lg_k).alias("sketch"))
    return keyed.select("periodo", "departamento",
                        F.hll_sketch_estimate("sketch").cast("long").alias("customers"))


def merge_customer_sketches(sketches: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Union sketches over the groups not in ``by`` and estimate the union's distinct customers."""
    return sketches.groupBy(*by).agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("customers"))


def invoice_values(fact: DataFrame) -> DataFrame:
    """(periodo, tipo_compra, factura, value): unrounded invoice totals, all-null invoices left out."""
    return (fact.where(F.col("factura").isNotNull())
            .groupBy("periodo", "tipo_compra", "factura").agg(F.sum("subtotal").alias("value"))
            .where(F.col("value").isNotNull()))


def approx_invoice_value_quantiles(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of invoice value per month and channel.

    The quantile summary keeps rank error below ``1 / accuracy`` of the group.
    """
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    return (invoice_values(fact).groupBy("periodo", "tipo_compra").agg(q.alias("_q"))
            .select("periodo", "tipo_compra", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def heavy_hitter_products(fact: DataFrame, share: float = 0.01) -> DataFrame:
    """Products on more than ``share`` of all fact rows, with their row counts.

    Counts per product are combined map-side, so the shuffle carries one row
    per product and map task; the counts are exact, which is within any
    over-estimate bound.
    """
    counts = fact.groupBy("producto_id").agg(F.count(F.lit(1)).alias("lines")).checkpoint(eager=True)
    total = counts.agg(F.sum("lines")).first()[0] or 0
    return counts.where(F.col("lines") > F.lit(total * share)).select("producto_id", "lines")


def sampled_monthly_sales(fact: DataFrame, seed: int = 7, fraction: float = 0.1) -> DataFrame:
    """Monthly sales estimated from a Bernoulli sample of fact rows (same rows for the same seed).

    A row is drawn by a hash of the seed, its ids and its number among rows
    with the same ids, so the sample does not depend on how rows are placed.
    ``est_sales`` is the sampled sum scaled by ``1 / fraction``; for a month
    with n rows its standard error is about ``sqrt((1 - f) / (f n))`` times
    the root mean square of the row values.
    """
    ids = [c for c in ("venta_id", "detalle_id", "factura") if c in fact.columns]
    nth = F.row_number().over(W.partitionBy(*ids).orderBy(F.xxhash64(*[c for c in fact.columns if c != "fecha_actualizacion"])))
    drawn = F.pmod(F.xxhash64(F.lit(seed), *ids, nth), F.lit(1_000_000)) < round(fraction * 1_000_000)
    kept = fact.withColumn("_drawn", drawn).where("_drawn")
    return kept.groupBy("periodo").agg((F.sum("subtotal") / fraction).alias("est_sales"),
                                       F.count(F.lit(1)).alias("sample_rows"))


# -- baskets ---------------------------------------------------------------------------

def baskets(fact: DataFrame) -> DataFrame:
    """(factura, producto_id): each invoice's distinct products."""
    return (fact.where(F.col("factura").isNotNull() & F.col("producto_id").isNotNull())
            .select("factura", "producto_id").distinct())


def product_pair_counts(fact: DataFrame, min_invoices: int = 20) -> DataFrame:
    """Product pairs bought on at least ``min_invoices`` common invoices, with lift.

    A pair can only reach the threshold if both products do, so baskets are
    first cut to products on ``min_invoices`` or more invoices; only then are
    the pairs within each basket formed (at most the basket's distinct
    products squared, which the catalogue bounds).
    """
    items = baskets(fact).checkpoint(eager=True)
    n_baskets = items.select("factura").distinct().count()
    counts = items.groupBy("producto_id").agg(F.count(F.lit(1)).alias("n"))
    frequent = counts.where(F.col("n") >= min_invoices)
    kept = items.join(frequent.select("producto_id"), "producto_id", "left_semi")
    a = kept.select("factura", F.col("producto_id").alias("product_a"))
    b = kept.select("factura", F.col("producto_id").alias("product_b"))
    pairs = (a.join(b, "factura").where(F.col("product_a") < F.col("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("invoices"))
             .where(F.col("invoices") >= min_invoices))
    ca = counts.select(F.col("producto_id").alias("product_a"), F.col("n").alias("_na"))
    cb = counts.select(F.col("producto_id").alias("product_b"), F.col("n").alias("_nb"))
    lift = F.col("invoices") * F.lit(n_baskets) / (F.col("_na") * F.col("_nb"))
    return pairs.join(ca, "product_a").join(cb, "product_b").select(
        "product_a", "product_b", "invoices", lift.alias("lift"))


def frequent_itemsets(fact: DataFrame, min_support: float = 0.005) -> DataFrame:
    """Every product set on at least ``min_support`` of the baskets (parallel FP-growth)."""
    basket_sets = baskets(fact).groupBy("factura").agg(F.collect_list("producto_id").alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=1.0).fit(basket_sets)
    return model.freqItemsets.select(F.array_sort(F.col("items")).cast("array<bigint>").alias("items"),
                                     F.size("items").cast("int").alias("size"),
                                     F.col("freq").cast("long").alias("baskets"))


def copurchase_edges(fact: DataFrame) -> DataFrame:
    """Undirected weighted edges (src, dst, w), both directions: invoices holding both products."""
    items = baskets(fact)
    a = items.select("factura", F.col("producto_id").alias("src"))
    b = items.select("factura", F.col("producto_id").alias("dst"))
    return a.join(b, "factura").where(F.col("src") != F.col("dst")).groupBy("src", "dst").agg(
        F.count(F.lit(1)).cast("double").alias("w"))


def product_copurchase_rank(fact: DataFrame, damping: float = 0.85, tol: float = 1e-12) -> DataFrame:
    """Weighted PageRank of products in the co-purchase graph, with positions.

    r = (1 - d)/n + d * (sum over neighbours j of r_j w_ij / W_j + dangling mass / n),
    where W_j is j's total edge weight; products without edges spread their
    rank evenly. Iterates until the largest change is below ``tol``.
    """
    nodes = fact.where(F.col("producto_id").isNotNull()).select("producto_id").distinct().checkpoint(eager=True)
    n = nodes.count()
    edges = copurchase_edges(fact).checkpoint(eager=True)  # read twice below
    out_w = edges.groupBy("src").agg(F.sum("w").alias("w_total"))
    norm = edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("w_total")).alias("p")).checkpoint(eager=True)
    has_edges = out_w.select(F.col("src").alias("producto_id"), F.lit(True).alias("linked"))
    rank = nodes.withColumn("rank", F.lit(1.0 / n)).join(has_edges, "producto_id", "left").fillna(
        {"linked": False}).checkpoint(eager=True)
    dangling = rank.where(~F.col("linked")).agg(F.coalesce(F.sum("rank"), F.lit(0.0))).first()[0]
    while True:
        spread = norm.join(rank.select(F.col("producto_id").alias("src"), F.col("rank")), "src").groupBy(
            F.col("dst").alias("producto_id")).agg(F.sum(F.col("rank") * F.col("p")).alias("inflow"))
        new = (rank.select("producto_id", "linked", F.col("rank").alias("old"))
               .join(spread, "producto_id", "left")
               .select("producto_id", "linked", "old",
                       (F.lit((1 - damping) / n) + F.lit(damping) * (F.coalesce("inflow", F.lit(0.0))
                                                                     + F.lit(dangling / n))).alias("rank")))
        new = new.checkpoint(eager=True)
        # One pass gives the convergence measure and the next round's dangling mass.
        delta, dangling = new.agg(F.max(F.abs(F.col("rank") - F.col("old"))),
                                  F.coalesce(F.sum(F.when(~F.col("linked"), F.col("rank"))), F.lit(0.0))).first()
        delta = delta or 0.0
        rank = new.drop("old")
        if delta < tol:
            break
    ordered = rank.withColumn("_neg", -F.col("rank"))
    positioned = assign_sequential_ids(ordered, ["_neg", "producto_id"], "position")
    return positioned.select("producto_id", "rank", F.col("position").cast("int").alias("position"))


# -- customers ---------------------------------------------------------------------------

def customer_identity_components(typed_purchases: DataFrame) -> DataFrame:
    """Customer ids linked through a shared document number, grouped into connected sets.

    Each document links its customers to the smallest of them, so a document
    shared by very many ids costs one grouped minimum, not all their pairs.
    Chains of any length end in one group.
    """
    links = (typed_purchases.where(F.col("cliente_id").isNotNull() & F.col("num_documento").isNotNull()
                                   & (F.col("num_documento") != "00000000"))
             .select(F.col("cliente_id").cast("long").alias("a"), F.col("num_documento").alias("doc")).distinct())
    heads = links.groupBy("doc").agg(F.min("a").alias("b"))
    label = connected_components(links.join(heads, "doc").select("a", "b"))
    sizes = label.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return label.join(sizes, "component").select(
        F.col("node").cast("int").alias("cliente_id"), F.col("component").cast("int").alias("group_id"), "group_size")


def customer_segments(fact: DataFrame, as_of: str | dt.date = "2025-06-30", k: int = 4,
                      seed: int = 11) -> DataFrame:
    """Four customer segments by standardised recency, frequency and spend.

    Starts from Spark ML's k-means (k-means|| initialisation) and finishes
    with Lloyd rounds on DataFrames until no customer changes segment, so
    every customer sits with its nearest centre and every centre is the mean
    of its members.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    feats = rfm_features(fact, parse_as_of(as_of))
    stats = feats.agg(*[F.avg(c).alias(f"m_{c}") for c in ("recency_days", "frequency", "monetary")],
                      *[F.stddev_pop(c).alias(f"s_{c}") for c in ("recency_days", "frequency", "monetary")]).first()

    def z(c: str):
        sd = stats[f"s_{c}"] or 1.0
        return ((F.col(c) - F.lit(stats[f"m_{c}"])) / F.lit(sd if sd else 1.0)).alias(f"x_{c.split('_')[0]}")

    x = feats.select("cliente_id", z("recency_days"), z("frequency"), z("monetary")).checkpoint(eager=True)
    cols = ["x_recency", "x_frequency", "x_monetary"]
    vec = VectorAssembler(inputCols=cols, outputCol="features").transform(x)
    model = KMeans(k=k, seed=seed, maxIter=50, featuresCol="features", predictionCol="segment").fit(vec)
    assigned = model.transform(vec).select("cliente_id", *cols, F.col("segment").cast("int")).checkpoint(eager=True)
    while True:
        # k rows: one centre per segment.
        centres = {r["segment"]: [r[f"c_{c}"] for c in cols] for r in
                   assigned.groupBy("segment").agg(*[F.avg(c).alias(f"c_{c}") for c in cols]).collect()}
        for empty in sorted(set(range(k)) - set(centres)):
            # A segment without members starts again at the customer farthest from all centres.
            far = F.least(F.lit(float("inf")), *[sum((F.col(c) - F.lit(x)) ** 2 for c, x in zip(cols, at))
                                                 for at in centres.values()])
            row = assigned.select(*cols, far.alias("_far")).orderBy(F.desc("_far"), *cols).first()
            if row is None or not row["_far"]:
                break  # fewer different customers than segments
            centres[empty] = [row[c] for c in cols]
        dist = [(segment, sum((F.col(c) - F.lit(x)) ** 2 for c, x in zip(cols, at))) for segment, at in sorted(centres.items())]
        best = None
        for seg, d in dist:
            best = (d, F.lit(seg)) if best is None else (
                F.least(best[0], d), F.when(d < best[0], F.lit(seg)).otherwise(best[1]))
        new = assigned.select("cliente_id", *cols, F.col("segment").alias("_old"),
                              best[1].cast("int").alias("segment")).checkpoint(eager=True)
        moved = new.where(F.col("segment") != F.col("_old")).limit(1).count()
        assigned = new.drop("_old")
        if not moved:
            break
    return assigned.select("cliente_id", "segment", *cols)
