"""Learned models over the star schema, trained and scored with Spark ML.

Features are built with DataFrame aggregations; the models are Spark ML
estimators, so training and scoring run distributed. Each job holds out
data the way its question needs (later orders, unseen products, other
customers, later months) and reports predictions for the held-out rows.
"""

from __future__ import annotations

import datetime as dt
import sys
from collections.abc import Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier, LogisticRegression, NaiveBayes
from pyspark.ml.feature import (HashingTF, IndexToString, NGram, OneHotEncoder, RegexTokenizer,
                                StringIndexer, VectorAssembler)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.session import shared_dir

SPLIT_DATE = dt.date(2025, 1, 1)

# Ship this module's helpers to executors with the task, so the per-region
# pandas step needs no installed copy of the package on the workers.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _majority(train: DataFrame, label: str) -> str:
    return train.groupBy(label).count().orderBy(F.desc("count"), label).first()[label]


# -- shipping-time bucket ---------------------------------------------------------------

def shipping_features(typed_purchases: DataFrame, lines: DataFrame) -> DataFrame:
    """What is known when a purchase is ordered: channel, region, payment, seller,
    calendar month and weekday, and its invoice's line count, units and value."""
    per_invoice = lines.where(F.col("factura").isNotNull()).groupBy("factura").agg(
        F.count(F.lit(1)).cast("double").alias("n_lines"),
        F.coalesce(F.sum("unidades"), F.lit(0)).cast("double").alias("n_units"),
        F.coalesce(F.sum("subtotal"), F.lit(0.0)).alias("value"))
    return (typed_purchases.where(F.col("grupo_dias_envio").isNotNull() & F.col("fecha_orden").isNotNull())
            .select("venta_id", "factura", "fecha_orden", "grupo_dias_envio",
                    F.coalesce("tipo_compra", F.lit("?")).alias("tipo_compra"),
                    F.coalesce("departamento", F.lit("?")).alias("departamento"),
                    F.coalesce("metodo_pago", F.lit("?")).alias("metodo_pago"),
                    F.coalesce("vendedor", F.lit("?")).alias("vendedor"),
                    F.month("fecha_orden").cast("string").alias("mes"),
                    F.dayofweek("fecha_orden").cast("string").alias("dia"))
            .join(per_invoice, "factura", "left")
            .fillna({"n_lines": 0.0, "n_units": 0.0, "value": 0.0}))


def shipping_delay_classifier(typed_purchases: DataFrame, lines: DataFrame,
                              split: dt.date = SPLIT_DATE) -> DataFrame:
    """Train on orders before ``split`` and predict the bucket of orders from ``split`` on.

    A multinomial logistic regression is compared on a slice of the training
    orders with always predicting the most frequent bucket; the better of the
    two scores the later orders.
    """
    data = shipping_features(typed_purchases, lines).checkpoint(eager=True)
    train = data.where(F.col("fecha_orden") < F.lit(split))
    test = data.where(F.col("fecha_orden") >= F.lit(split))
    cats = ["tipo_compra", "departamento", "metodo_pago", "vendedor", "mes", "dia"]
    label_idx = StringIndexer(inputCol="grupo_dias_envio", outputCol="label").fit(train)
    stages = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep") for c in cats]
    stages += [OneHotEncoder(inputCols=[f"{c}_i" for c in cats], outputCols=[f"{c}_v" for c in cats],
                             handleInvalid="keep"),
               VectorAssembler(inputCols=[f"{c}_v" for c in cats] + ["n_lines", "n_units", "value"],
                               outputCol="features"),
               label_idx,
               LogisticRegression(maxIter=100, regParam=0.01, family="multinomial"),
               IndexToString(inputCol="prediction", outputCol="predicted", labels=label_idx.labels)]
    majority = _majority(train, "grupo_dias_envio")
    fit_part = train.where(F.xxhash64("venta_id", "factura", "fecha_orden") % 5 != 0)
    check_part = train.where(F.xxhash64("venta_id", "factura", "fecha_orden") % 5 == 0)
    trial = Pipeline(stages=stages).fit(fit_part).transform(check_part)
    model_acc, base_acc = trial.agg(
        F.avg((F.col("predicted") == F.col("grupo_dias_envio")).cast("double")),
        F.avg((F.lit(majority) == F.col("grupo_dias_envio")).cast("double"))).first()
    if (model_acc or 0.0) >= (base_acc or 0.0):
        scored = Pipeline(stages=stages).fit(train).transform(test)
        predicted = F.col("predicted")
    else:
        scored, predicted = test, F.lit(majority)
    return scored.select("venta_id", F.col("grupo_dias_envio").alias("actual"), predicted.alias("predicted"))


# -- product category from the name -------------------------------------------------------

def product_category_classifier(products: DataFrame, holdout_every: int = 5) -> DataFrame:
    """File products into categories from their names (words, word pairs, letter trigrams).

    Trains a multinomial naive Bayes on products whose key is not a multiple
    of ``holdout_every`` and predicts the others, those without a category included.
    """
    named = products.where(F.col("producto").isNotNull()).select(
        "producto_id", "producto", "categoria",
        F.lower("producto").alias("_text"),
        F.split(F.regexp_replace(F.lower("producto"), r"(.)", "$1\u0001"), "\u0001").alias("_chars"))
    train = named.where((F.col("producto_id") % holdout_every != 0) & F.col("categoria").isNotNull())
    label_idx = StringIndexer(inputCol="categoria", outputCol="label").fit(train)
    # The pipeline wants a known label on every row; predictions do not use it.
    test = (named.where(F.col("producto_id") % holdout_every == 0).withColumnRenamed("categoria", "_actual")
            .withColumn("categoria", F.lit(label_idx.labels[0])))
    stages = [RegexTokenizer(inputCol="_text", outputCol="_words", pattern=r"[^\p{L}\p{N}]+"),
              NGram(n=2, inputCol="_words", outputCol="_bigrams"),
              NGram(n=3, inputCol="_chars", outputCol="_trigrams"),
              HashingTF(inputCol="_words", outputCol="_fw", numFeatures=1 << 14),
              HashingTF(inputCol="_bigrams", outputCol="_fb", numFeatures=1 << 14),
              HashingTF(inputCol="_trigrams", outputCol="_ft", numFeatures=1 << 14),
              VectorAssembler(inputCols=["_fw", "_fb", "_ft"], outputCol="features"),
              label_idx, NaiveBayes(smoothing=0.5, modelType="multinomial"),
              IndexToString(inputCol="prediction", outputCol="predicted", labels=label_idx.labels)]
    scored = Pipeline(stages=stages).fit(train).transform(test)
    return scored.select("producto_id", "producto", F.col("_actual").alias("actual"), "predicted")


# -- customer churn --------------------------------------------------------------------------

def churn_features(fact: DataFrame, cutoff: dt.date = SPLIT_DATE, horizon_end: dt.date = dt.date(2025, 6, 30),
                   walk_in: int = 1) -> DataFrame:
    """Per customer with history before ``cutoff``: behaviour features and the churn label."""
    known = fact.where(F.col("cliente_id").isNotNull() & (F.col("cliente_id") != walk_in))
    before = known.where(F.col("fecha_orden") < F.lit(cutoff))
    per_inv = before.groupBy("cliente_id", "factura").agg(
        F.max("fecha_orden").alias("_last"), F.min("fecha_orden").alias("_first"),
        F.sum(F.coalesce("subtotal", F.lit(0.0))).alias("_value"),
        F.max((F.col("tipo_compra") == "Online").cast("int")).alias("_online"))
    feats = per_inv.groupBy("cliente_id").agg(
        F.datediff(F.lit(cutoff), F.max("_last")).cast("double").alias("recency"),
        F.datediff(F.lit(cutoff), F.min("_first")).cast("double").alias("tenure"),
        F.count("factura").cast("double").alias("frequency"),
        F.sum("_value").alias("monetary"),
        F.avg("_online").cast("double").alias("online_share"))
    months = before.groupBy("cliente_id").agg(
        F.countDistinct("periodo").cast("double").alias("active_months"),
        F.countDistinct(F.when(F.col("fecha_orden") >= F.date_sub(F.lit(cutoff), 180), F.col("factura")))
        .cast("double").alias("recent_invoices"),
        F.mode("departamento").alias("region"))
    later = (known.where((F.col("fecha_orden") >= F.lit(cutoff)) & (F.col("fecha_orden") <= F.lit(horizon_end)))
             .select("cliente_id").distinct().withColumn("_bought", F.lit(True)))
    gap = F.col("tenure") / F.greatest(F.col("frequency") - 1, F.lit(1.0))
    feats = feats.withColumn("avg_gap", gap).withColumn("overdue", F.col("recency") / (gap + 1.0))
    return (feats.join(months, "cliente_id").join(later, "cliente_id", "left")
            .select("*", F.col("_bought").isNull().alias("churned")).drop("_bought")
            .fillna({"region": "?"}))


def customer_churn_model(fact: DataFrame, holdout_every: int = 5) -> DataFrame:
    """Gradient-boosted trees on history features; scores customers whose id is a
    multiple of ``holdout_every`` with the probability that they churned."""
    data = churn_features(fact).withColumn("label", F.col("churned").cast("double")).checkpoint(eager=True)
    train = data.where(F.col("cliente_id") % holdout_every != 0)
    test = data.where(F.col("cliente_id") % holdout_every == 0)
    nums = ["recency", "tenure", "frequency", "monetary", "online_share", "active_months",
            "recent_invoices", "avg_gap", "overdue"]
    stages = [StringIndexer(inputCol="region", outputCol="region_i", handleInvalid="keep"),
              VectorAssembler(inputCols=nums + ["region_i"], outputCol="features"),
              GBTClassifier(maxIter=40, maxDepth=3, seed=5, maxBins=64)]
    scored = Pipeline(stages=stages).fit(train).transform(test)
    return scored.select(F.col("cliente_id").cast("int"), "churned",
                         vector_to_array("probability")[1].alias("score"))


# -- regional sales forecast ----------------------------------------------------------------

FORECAST_SCHEMA = T.StructType([
    T.StructField("departamento", T.StringType()), T.StructField("periodo", T.DateType()),
    T.StructField("method", T.StringType()), T.StructField("stage", T.StringType()),
    T.StructField("forecast", T.DoubleType()), T.StructField("actual", T.DoubleType())])


def _month_add(d: dt.date, k: int) -> dt.date:
    total = d.year * 12 + d.month - 1 + k
    return dt.date(total // 12, total % 12 + 1, 1)


def _region_forecasts(origin: dt.date, horizon: int, backtest_origins: int = 9):
    """Per region (one small monthly series): candidate forecasts for the ``horizon``
    months from ``origin`` and, as a rolling backtest, from each of the
    ``backtest_origins`` earlier months, each using only the months before it."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        series = dict(zip(pd.to_datetime(pdf["periodo"]).dt.date, pdf["sales"]))
        region = pdf["departamento"].iloc[0]
        out = []
        starts = [("test", origin)] + [("backtest", _month_add(origin, -k))
                                       for k in range(horizon, horizon + backtest_origins)]
        for stage, start in starts:
            history = {m: v for m, v in series.items() if m < start}
            last12 = [history.get(_month_add(start, -i)) for i in range(1, 13)]
            last3 = [v for v in last12[:3] if v is not None]
            year = [v for v in last12 if v is not None]
            prev_year = [v for v in (history.get(_month_add(start, -i)) for i in range(13, 25)) if v is not None]
            growth = sum(year) / sum(prev_year) if year and prev_year and sum(prev_year) > 0 else 1.0
            for h in range(horizon):
                month = _month_add(start, h)
                if stage == "backtest" and month >= origin:
                    continue
                actual = series.get(month)
                seasonal = history.get(_month_add(month, -12))
                same_months = [v for m, v in history.items() if m.month == month.month]
                recent = sum(last3) / len(last3) if last3 else None
                candidates = {
                    "seasonal_naive": seasonal,
                    "seasonal_mean": sum(same_months) / len(same_months) if same_months else None,
                    "recent_mean": recent,
                    "year_mean": sum(year) / len(year) if year else None,
                    "seasonal_growth": seasonal * growth if seasonal is not None else None,
                    "seasonal_recent": 0.5 * seasonal + 0.5 * recent if seasonal is not None and recent else None,
                }
                for method, value in candidates.items():
                    out.append((region, month, method, stage, value, actual))
        return pd.DataFrame(out, columns=[f.name for f in FORECAST_SCHEMA.fields])

    return run


def monthly_sales_forecast(fact: DataFrame, origin: dt.date = dt.date(2025, 4, 1), horizon: int = 3,
                           switch_margin: float = 0.1) -> DataFrame:
    """Forecast each region's sales for the ``horizon`` months from ``origin``.

    Candidate methods (same month last year, mean of the same month over
    earlier years, recent mean, yearly mean, the seasonal value scaled by
    yearly growth, a seasonal-recent blend) are scored by a rolling backtest
    over the months before ``origin``, each forecast using only data before
    its own start. Same month last year is the benchmark; another method
    replaces it only when its mean absolute percentage error on the
    backtest is at least ``switch_margin`` lower, so noise in a short
    history does not pick a worse method. Regions
    need sales in each of the twelve months before ``origin``.
    """
    monthly = (fact.where(F.col("departamento").isNotNull() & F.col("periodo").isNotNull())
               .groupBy("departamento", "periodo").agg(F.sum("subtotal").alias("sales")))
    window = [_month_add(origin, -i) for i in range(1, 13)]
    regions = (monthly.where(F.col("periodo").isin([F.lit(m) for m in window]) & F.col("sales").isNotNull())
               .groupBy("departamento").agg(F.count(F.lit(1)).alias("_n"))
               .where(F.col("_n") == 12).select("departamento"))
    series = monthly.join(regions, "departamento", "left_semi")
    cands = series.groupBy("departamento").applyInPandas(_region_forecasts(origin, horizon),
                                                        FORECAST_SCHEMA).checkpoint(eager=True)
    ape = F.abs(F.col("forecast") - F.col("actual")) / F.col("actual")
    scores = (cands.where((F.col("stage") == "backtest") & F.col("forecast").isNotNull()
                          & F.col("actual").isNotNull() & (F.col("actual") != 0))
              .groupBy("method").agg(F.avg(ape).alias("mape"), F.count(F.lit(1)).alias("n")))
    full = scores.agg(F.max("n")).first()[0]
    # One row per candidate method.
    ranked = {r["method"]: r["mape"] for r in scores.where(F.col("n") == full).collect()} if full else {}
    method = "seasonal_naive"
    if ranked:
        challenger = min(ranked, key=lambda m: (ranked[m], m))
        benchmark = ranked.get("seasonal_naive")
        if benchmark is None or ranked[challenger] <= (1 - switch_margin) * benchmark:
            method = challenger
    return (cands.where((F.col("stage") == "test") & (F.col("method") == method))
            .select("departamento", "periodo", "forecast", "actual", ape.alias("ape")))


# -- recommendations ---------------------------------------------------------------------

WALK_IN_CUSTOMER = 1
TASTES = (1, 4, 16)  # numbers of hidden tastes to try; a single one amounts to how popular a product is


def product_recommendations(fact: DataFrame, until: dt.date = dt.date(2025, 1, 1), offers: int = 10,
                            tastes: Sequence[int] = TASTES, check_months: int = 3) -> DataFrame:
    """Ten products to offer each customer, best first, learnt from all purchases before ``until``.

    Customers and products are factorised into hidden tastes (alternating least squares over how often
    each customer bought each product). How many tastes there are is decided by the last ``check_months``
    of the past: the number whose offers reach most customers there is taken, the smallest if equal.
    The walk-in customer, who is many people, is left out.
    """
    known = fact.where(F.col("cliente_id").isNotNull() & (F.col("cliente_id") != WALK_IN_CUSTOMER) & (F.col("fecha_orden") < F.lit(until)))
    since = F.col("fecha_orden") >= F.add_months(F.lit(until), -check_months)
    shared_dir(fact.sparkSession)
    bought = known.groupBy("cliente_id", F.col("producto_id").cast("int").alias("producto_id")).agg(
        F.count(F.lit(1)).alias("times"), F.count_if(since).alias("lately")).checkpoint(eager=True)
    if bought.isEmpty():
        return _offers(None, bought, offers)
    earlier = bought.where("times > lately").select("cliente_id", "producto_id", (F.col("times") - F.col("lately")).alias("times"))
    later = bought.where("lately > 0").select("cliente_id", "producto_id")
    buyers = later.select("cliente_id").distinct()  # offers to anyone else can't be checked
    reached = {}
    if not earlier.isEmpty():
        for number in tastes:
            offered = _offers(_tastes(earlier, number), earlier, offers, buyers)
            reached[number] = offered.join(later, ["cliente_id", "producto_id"]).select("cliente_id").distinct().count()
    chosen = max(tastes, key=lambda number: (reached.get(number, 0), -number))
    return _offers(_tastes(bought, chosen), bought, offers)


def _tastes(bought: DataFrame, number: int) -> ALSModel:
    return ALS(rank=number, implicitPrefs=True, userCol="cliente_id", itemCol="producto_id", ratingCol="times",
               maxIter=8, seed=1).fit(bought)


def _offers(model: ALSModel | None, bought: DataFrame, offers: int, customers: DataFrame | None = None) -> DataFrame:
    """What to offer all customers that the model knows, or only some of them."""
    if model is None:
        return bought.select("cliente_id", F.lit(1).alias("position"), F.col("producto_id").cast("long"))
    found = model.recommendForAllUsers(offers) if customers is None else model.recommendForUserSubset(customers, offers)
    return found.select("cliente_id", F.posexplode("recommendations.producto_id").alias("nth", "producto_id")).select(
        "cliente_id", (F.col("nth") + 1).alias("position"), F.col("producto_id").cast("long").alias("producto_id"))
