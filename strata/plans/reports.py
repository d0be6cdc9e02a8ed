"""Sales reports over the star schema.

Each report is an aggregation over the sales fact (or the typed purchases)
that Spark plans as partial plus final hash aggregation, so hot groups
(one region, one seller, the walk-in customer) are combined map-side before
any shuffle. Distinct invoice counts are planned as a group-by on
(group, invoice) followed by a count, which avoids the expand-based plan of
a distinct aggregate mixed with sums. Window functions run only on the
already aggregated rows (one per month, or per month and product).

Money is summed unrounded and rounded half-up to 2 decimals at the end.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata import schemas as S
from strata.functions import round_money, utc_date
from strata.operators.aggregates import invoices_and_sales, order_by_period
from strata.operators.columns import parse_as_of
from strata.operators.history import valid_on
from strata.operators.keys import assign_sequential_ids
from strata.operators.ranking import asc, desc, first_per_key

STATUS_COLUMNS = [1, 2, 3, 4, 5]


def _per_invoice(fact: DataFrame, by: Sequence[str], extra: Sequence[Column] = ()) -> DataFrame:
    """One row per group and invoice (null invoice as one row) with its partial sums."""
    return fact.groupBy(*by, "factura").agg(F.sum("subtotal").alias("_sales"),
                                            F.count(F.lit(1)).alias("_lines"),
                                            F.sum("unidades").alias("_units"), *extra)


def delivered_sales(fact: DataFrame) -> DataFrame:
    """Monthly invoices and sales of shipped-and-closed purchases (status 5) only."""
    return order_by_period(invoices_and_sales(fact.where(F.col("estado") == 5), ["periodo"]))


def monthly_sales_as_known(fact: DataFrame) -> DataFrame:
    """Each month's invoices and sales as they were known by the end of every month in which more of them landed.

    ``fact`` has ``known``, the time from which a row was known. An invoice counts from its first row on.
    """
    keys, month = ["periodo", "known_month"], F.trunc(utc_date("known"), "month").alias("known_month")
    per = fact.groupBy("periodo", "factura", month).agg(F.sum("subtotal").alias("_sales"))
    first = per.groupBy("periodo", "factura").agg(F.min("known_month").alias("known_month")).groupBy(*keys).agg(
        F.count("factura").alias("_new"))
    grown = per.groupBy(*keys).agg(F.sum("_sales").alias("_sales")).alias("g").join(first.alias("n"), (
        F.col("g.periodo").eqNullSafe(F.col("n.periodo")) & (F.col("g.known_month") == F.col("n.known_month"))), "left")
    so_far = Window.partitionBy("g.periodo").orderBy("g.known_month")
    return grown.select("g.periodo", "g.known_month", F.sum(F.coalesce("_new", F.lit(0))).over(so_far).alias("invoices"),
                        round_money(F.sum("_sales").over(so_far)).alias("sales"))


def sales_by_type_at_order(fact: DataFrame, history: DataFrame) -> DataFrame:
    """Monthly lines, invoices and sales by the customer and document type that were valid on each order's date."""
    types = ["tipo_cliente", "tipo_documento"]
    per = _per_invoice(valid_on(fact, history, "cliente_id", "fecha_orden", types), ["periodo", *types])
    return per.groupBy("periodo", *types).agg(F.sum("_lines").alias("lines"), F.count("factura").alias("invoices"),
                                              round_money(F.sum("_sales")).alias("sales"))


def category_rollup(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Lines, units and sales by category pair, by category and overall (levels 2, 1, 0).

    Sums per product come first, so only one row per product is joined and rolled up.
    """
    per = fact.groupBy("producto_id").agg(F.count(F.lit(1)).alias("_lines"), F.sum("unidades").alias("_units"),
                                          F.sum("subtotal").alias("_sales"))
    rows = per.join(products.select("producto_id", "categoria", "subcategoria"), "producto_id", "left")
    rolled = rows.rollup("categoria", "subcategoria").agg(
        F.grouping_id().alias("_g"), F.coalesce(F.sum("_lines"), F.lit(0)).alias("lines"),
        F.sum("_units").cast("long").alias("units"), round_money(F.sum("_sales")).alias("sales"))
    level = F.when(F.col("_g") == 0, 2).when(F.col("_g") == 1, 1).otherwise(0).cast("int")
    return rolled.select(level.alias("level"), "categoria", "subcategoria", "lines", "units", "sales")


def customer_lifetime_value(fact: DataFrame) -> DataFrame:
    """First and last order, invoices, sales, average ticket and channels per customer."""
    per_inv = (fact.where(F.col("cliente_id").isNotNull())
               .groupBy("cliente_id", "factura")
               .agg(F.sum("subtotal").alias("_sales"), F.min("fecha_orden").alias("_first"),
                    F.max("fecha_orden").alias("_last"),
                    F.collect_set("tipo_compra").alias("_channels")))
    agg = per_inv.groupBy("cliente_id").agg(
        F.min("_first").alias("first_order"), F.max("_last").alias("last_order"),
        F.count("factura").alias("invoices"), F.sum("_sales").alias("_sales"),
        F.size(F.array_distinct(F.flatten(F.collect_set("_channels")))).cast("int").alias("channels"))
    return agg.select("cliente_id", "first_order", "last_order", "invoices",
                      round_money("_sales").alias("sales"),
                      F.when(F.col("invoices") > 0, F.col("_sales") / F.col("invoices")).alias("avg_ticket"),
                      "channels")


def payment_method_mix(fact: DataFrame) -> DataFrame:
    """Invoices and sales per month and payment method, with the share of the month's invoices."""
    per = _mark_first(_per_invoice(fact.where(F.col("factura").isNotNull()), ["periodo", "metodo_pago"]),
                      ["periodo", "factura"], "metodo_pago")
    agg = per.groupBy("periodo", "metodo_pago").agg(
        F.count("factura").alias("invoices"), round_money(F.sum("_sales")).alias("sales"), F.sum("_first").alias("_new"))
    month = F.sum("_new").over(Window.partitionBy("periodo"))
    return agg.select("periodo", "metodo_pago", "invoices", "sales", (F.col("invoices") / month).alias("share"))


def seller_channel_mix(fact: DataFrame) -> DataFrame:
    """Per month and seller: invoices per channel, their shares of all sellers' invoices, and the in-person part.

    An invoice whose repeated records name two sellers counts for both, but once in the month's total.
    """
    per = (fact.where(F.col("periodo").isNotNull() & F.col("factura").isNotNull())
           .select("periodo", "vendedor", "tipo_compra", "factura").distinct())
    per = _mark_first(per, ["periodo", "tipo_compra", "factura"], "vendedor")
    names = {"in_person": S.PRESENCIAL, "online": S.ONLINE}
    agg = per.groupBy("periodo", "vendedor").agg(
        *[F.count(F.when(F.col("tipo_compra") == channel, 1)).alias(name) for name, channel in names.items()],
        *[F.sum(F.when(F.col("tipo_compra") == channel, F.col("_first"))).alias(f"_{name}") for name, channel in names.items()])
    month = {name: F.sum(f"_{name}").over(Window.partitionBy("periodo")) for name in names}
    return agg.select("periodo", "vendedor", *names, *[
        F.when(month[name] > 0, F.col(name) / month[name]).alias(f"{name}_share") for name in names],
        (F.col("in_person") / (F.col("in_person") + F.col("online"))).alias("in_person_mix"))


def _mark_first(rows: DataFrame, keys: Sequence[str], by: str) -> DataFrame:
    """Add ``_first``: 1 on one row per ``keys`` and 0 on the others, so that sums of it count distinct keys."""
    nth = F.row_number().over(Window.partitionBy(*keys).orderBy(by))
    return rows.withColumn("_first", (nth == 1).cast("int"))


def basket_size_distribution(fact: DataFrame) -> DataFrame:
    """How many invoices carry 1, 2, 3, ... fact rows, and their sales, per channel."""
    per = _per_invoice(fact.where(F.col("factura").isNotNull()), ["tipo_compra"])
    sizes = per.groupBy("factura").agg(F.sum("_lines").alias("size"))
    return (per.join(sizes, "factura")
            .groupBy("tipo_compra", "size")
            .agg(F.count("factura").alias("invoices"), round_money(F.sum("_sales")).alias("sales"))
            .select("tipo_compra", F.col("size").cast("long").alias("size"), "invoices", "sales"))


def offer_line_share(purchases: DataFrame, lines: DataFrame) -> DataFrame:
    """Per month: fact rows, rows under a promotion, their share and their sales."""
    joined = (purchases.select("factura", "periodo").where(F.col("periodo").isNotNull())
              .join(lines.select("factura", "oferta_id", "subtotal"), "factura"))
    offer = F.col("oferta_id").isNotNull()
    agg = joined.groupBy("periodo").agg(
        F.count(F.lit(1)).alias("lines"), F.count(F.when(offer, 1)).alias("offer_lines"),
        F.sum(F.when(offer, F.col("subtotal"))).alias("_offer_sales"))
    return agg.select("periodo", "lines", "offer_lines",
                      (F.col("offer_lines") / F.col("lines")).alias("offer_share"),
                      round_money("_offer_sales").alias("offer_sales"))


def price_change_history(purchases: DataFrame, lines: DataFrame) -> DataFrame:
    """Every distinct unit price of each product with its first and last order date."""
    joined = (purchases.select("factura", "fecha_orden").where(F.col("fecha_orden").isNotNull())
              .join(lines.select("factura", "producto_id", "precio_unitario")
                    .where(F.col("precio_unitario").isNotNull()), "factura"))
    return joined.groupBy("producto_id", "precio_unitario").agg(
        F.min("fecha_orden").alias("first_date"), F.max("fecha_orden").alias("last_date"),
        F.count(F.lit(1)).alias("lines"))


def order_status_funnel(purchases: DataFrame) -> DataFrame:
    """Purchase records per month in each status, one column per status."""
    estado = F.col("estado")
    aggs = [F.count(F.when(estado == s, 1)).alias(f"status_{s}") for s in STATUS_COLUMNS]
    aggs += [F.count(F.when(estado.isNotNull() & ~estado.isin(STATUS_COLUMNS), 1)).alias("status_other"),
             F.count(F.when(estado.isNull(), 1)).alias("status_null"),
             F.count(F.lit(1)).alias("_all")]
    agg = purchases.groupBy("periodo").agg(*aggs)
    return agg.select("periodo", *[f"status_{s}" for s in STATUS_COLUMNS], "status_other", "status_null",
                      (F.col("status_5") / F.col("_all")).alias("shipped_share"))


def daily_sales(fact: DataFrame) -> DataFrame:
    """Invoices, lines, units and sales per order day and channel."""
    per = _per_invoice(fact, ["fecha_orden", "tipo_compra"])
    return per.groupBy("fecha_orden", "tipo_compra").agg(
        F.count("factura").alias("invoices"), F.sum("_lines").alias("lines"),
        F.sum("_units").cast("long").alias("units"), round_money(F.sum("_sales")).alias("sales"))


def sales_by_department_month(fact: DataFrame) -> DataFrame:
    """Invoices, units and sales per month and region, with the region's share of the month."""
    per = _per_invoice(fact, ["periodo", "departamento"])
    agg = per.groupBy("periodo", "departamento").agg(
        F.count("factura").alias("invoices"), F.sum("_units").cast("long").alias("units"),
        F.sum("_sales").alias("_sales"))
    month_total = F.sum("_sales").over(Window.partitionBy("periodo"))
    return agg.select("periodo", "departamento", "invoices", "units", round_money("_sales").alias("sales"),
                      F.when(month_total != 0, F.col("_sales") / month_total).alias("share"))


def sales_by_channel_month(fact: DataFrame) -> DataFrame:
    """Invoices, sales and average ticket per month and channel."""
    per = _per_invoice(fact, ["periodo", "tipo_compra"])
    agg = per.groupBy("periodo", "tipo_compra").agg(F.count("factura").alias("invoices"),
                                                    F.sum("_sales").alias("_sales"))
    return agg.select("periodo", "tipo_compra", "invoices", round_money("_sales").alias("sales"),
                      F.when(F.col("invoices") > 0, F.col("_sales") / F.col("invoices")).alias("avg_ticket"))


def seller_ranking_month(fact: DataFrame) -> DataFrame:
    """Sellers ranked by rounded sales within each month (competition ranking)."""
    per = invoices_and_sales(fact.where(F.col("periodo").isNotNull()), ["periodo", "vendedor"],
                             invoices_name="invoices", sales_name="sales")
    rank = F.rank().over(Window.partitionBy("periodo").orderBy(F.col("sales").desc_nulls_last()))
    return per.select("periodo", "vendedor", "invoices", "sales", rank.cast("int").alias("rank"))


def top_products_per_month(fact: DataFrame, products: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` products by units in each month (ties by product key)."""
    per = (fact.where(F.col("periodo").isNotNull() & F.col("unidades").isNotNull())
           .groupBy("periodo", "producto_id")
           .agg(F.sum("unidades").cast("long").alias("units"), round_money(F.sum("subtotal")).alias("sales")))
    pos = F.row_number().over(Window.partitionBy("periodo").orderBy(F.col("units").desc(),
                                                                    F.col("producto_id").asc()))
    ranked = per.withColumn("position", pos.cast("int")).where(F.col("position") <= top)
    return (ranked.join(products.select("producto_id", "producto"), "producto_id", "left")
            .select("periodo", "position", "producto_id", "producto", "units", "sales"))


def _monthly_rounded_sales(fact: DataFrame) -> DataFrame:
    return (fact.where(F.col("periodo").isNotNull()).groupBy("periodo")
            .agg(round_money(F.sum("subtotal")).alias("sales")))


def month_over_month_growth(fact: DataFrame) -> DataFrame:
    """Each month's sales against the previous calendar month's."""
    monthly = _monthly_rounded_sales(fact)
    prev = monthly.select(F.add_months("periodo", 1).alias("periodo"), F.col("sales").alias("prev_sales"))
    out = monthly.join(prev, "periodo", "left")
    growth = F.when(F.col("prev_sales").isNotNull() & (F.col("prev_sales") != 0),
                    (F.col("sales") - F.col("prev_sales")) / F.col("prev_sales"))
    return out.select("periodo", "sales", "prev_sales", growth.alias("growth"))


def running_sales_year_to_date(fact: DataFrame) -> DataFrame:
    """Monthly sales and their running total from January of the same year."""
    monthly = _monthly_rounded_sales(fact)
    ytd = F.sum("sales").over(Window.partitionBy(F.year("periodo")).orderBy("periodo")
                              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return monthly.select("periodo", "sales", ytd.alias("ytd_sales"))


def dormant_customers(fact: DataFrame, as_of: str | dt.date = "2025-06-30", days: int = 90) -> DataFrame:
    """Repeat customers (two or more invoices) whose last order is more than ``days`` before ``as_of``."""
    ref = F.lit(parse_as_of(as_of))
    rows = fact.where(F.col("cliente_id").isNotNull() & (F.col("fecha_orden") <= ref))
    per = rows.groupBy("cliente_id", "factura").agg(F.sum("subtotal").alias("_sales"),
                                                    F.max("fecha_orden").alias("_last"))
    agg = per.groupBy("cliente_id").agg(F.max("_last").alias("last_order"), F.count("factura").alias("invoices"),
                                        round_money(F.sum("_sales")).alias("sales"))
    return agg.where((F.col("invoices") >= 2) & (F.datediff(ref, F.col("last_order")) > days))


def customer_reactivation(fact: DataFrame, days: int = 90) -> DataFrame:
    """Returns of repeat customers (two or more earlier invoices) after more than ``days`` without an order."""
    dated = fact.where(F.col("cliente_id").isNotNull() & F.col("fecha_orden").isNotNull())
    invoices = dated.groupBy("cliente_id", "factura").agg(F.min("fecha_orden").alias("_first"),
                                                          F.collect_set("fecha_orden").alias("_dates"))
    # One row per customer and order date, with the invoices first seen on it.
    per = (invoices.select("cliente_id", "_first", F.explode("_dates").alias("return_date"))
           .groupBy("cliente_id", "return_date").agg(F.count(F.when(F.col("_first") == F.col("return_date"), 1)).alias("_new")))
    order = Window.partitionBy("cliente_id").orderBy("return_date")
    rows = per.select("cliente_id", "return_date", F.lag("return_date").over(order).alias("last_order"),
                      F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, -1)).alias("_earlier"))
    gap = F.datediff("return_date", "last_order")
    return rows.where((gap > days) & (F.col("_earlier") >= 2)).select(
        F.trunc("return_date", "month").alias("periodo"), "cliente_id", "return_date", "last_order", gap.alias("gap_days"))


def overdue_orders(typed: DataFrame, as_of: str | dt.date = "2025-06-30") -> DataFrame:
    """Sales whose promised delivery date lies before ``as_of`` and that were not shipped, as landed by then.

    The record that landed last speaks for a sale.
    """
    ref = F.lit(parse_as_of(as_of))
    known = typed.where(F.col("venta_id").isNotNull() & (utc_date("recibido") <= ref)).select(
        "venta_id", "factura", "estado", "fecha_entrega", "fecha_envio", "recibido")
    current = first_per_key(known, ["venta_id"], [desc("recibido"), desc("estado"), desc("fecha_envio"),
                                                  desc("fecha_entrega"), asc("factura")])
    open_ = ~F.col("estado").eqNullSafe(S.STATUS_SHIPPED) & F.col("fecha_envio").isNull()
    return current.where(open_ & (F.col("fecha_entrega") < ref)).select(
        "venta_id", "factura", "estado", "fecha_entrega", F.datediff(ref, "fecha_entrega").alias("days_overdue"))


def sales_counted_once(purchases: DataFrame, lines: DataFrame) -> DataFrame:
    """Reported lines and sales per month next to those with every invoice line counted once.

    Both inputs are typed rows with ``recibido``. Counted once, a line has the
    month of its invoice's last landed record and the subtotal of its own last
    landed row. Repeats are multiplied as counts per invoice, never as rows.
    """
    purchases = purchases.where(F.col("factura").isNotNull()).select("factura", "periodo", "recibido")
    lines = lines.where(F.col("factura").isNotNull()).select("factura", "detalle_id", "subtotal", "recibido")
    value, none = F.coalesce("subtotal", F.lit(0.0)), [F.lit(0).cast("long"), F.lit(0.0)]
    records = purchases.groupBy("factura", "periodo").agg(F.count(F.lit(1)).alias("_records"))
    totals = lines.groupBy("factura").agg(F.count(F.lit(1)).alias("_lines"), F.sum(value).alias("_sales"))
    reported = records.join(totals, "factura").select(
        "periodo", F.col("_records") * F.col("_lines"), F.col("_records") * F.col("_sales"), *none)
    once = first_per_key(lines, ["factura", "detalle_id"], [desc("recibido"), desc("subtotal")]).groupBy("factura").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum(value).alias("_sales"))
    month = first_per_key(purchases, ["factura"], [desc("recibido"), desc("periodo")])
    net = month.join(once, "factura").select("periodo", *none, "_lines", "_sales")
    names = ["reported_lines", "reported_sales", "net_lines", "net_sales"]
    return reported.union(net).toDF("periodo", *names).groupBy("periodo").agg(*[F.sum(n).alias(n) for n in names])


def lines_by_store(typed_lines_keyed: DataFrame, purchases: DataFrame) -> DataFrame:
    """Lines, units, sales and invoices per store, for lines whose invoice arrived."""
    invoices = purchases.select("factura").where(F.col("factura").isNotNull()).distinct()
    matched = typed_lines_keyed.join(invoices, "factura", "left_semi")
    per = matched.groupBy("tienda", "factura").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("unidades").alias("_units"), F.sum("subtotal").alias("_sales"))
    return per.groupBy("tienda").agg(
        F.sum("_lines").alias("lines"), F.sum("_units").cast("long").alias("units"),
        round_money(F.sum("_sales")).alias("sales"), F.count("factura").alias("invoices"))


def shipping_bucket_counts(purchases: DataFrame) -> DataFrame:
    """Purchase records and mean shipping days per channel and shipping bucket."""
    return purchases.groupBy("tipo_compra", "grupo_dias_envio").agg(
        F.count(F.lit(1)).alias("purchases"), F.avg("dias_envio").alias("avg_days"))


def delivery_lead_time_stats(purchases: DataFrame) -> DataFrame:
    """Shipping days per region and channel: count, mean, extremes, lower median, negatives.

    The median is an exact discrete percentile: Spark keeps a value-to-count
    map per group, bounded by the number of distinct day counts.
    """
    shipped = purchases.where(F.col("dias_envio").isNotNull())
    return shipped.groupBy("departamento", "tipo_compra").agg(
        F.count(F.lit(1)).alias("shipped"), F.avg("dias_envio").alias("avg_days"),
        F.min("dias_envio").alias("min_days"), F.max("dias_envio").alias("max_days"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY dias_envio)").cast("int").alias("median_days"),
        F.count(F.when(F.col("dias_envio") < 0, 1)).alias("negative"))


def customer_cohorts(purchases: DataFrame) -> DataFrame:
    """Distinct customers of each first-purchase-month cohort buying in each later month."""
    active = (purchases.where(F.col("cliente_id").isNotNull() & F.col("periodo").isNotNull())
              .select("cliente_id", "periodo").distinct())
    cohort = active.groupBy("cliente_id").agg(F.min("periodo").alias("cohort"))
    months = F.months_between("periodo", "cohort").cast("int")
    return (active.join(cohort, "cliente_id")
            .groupBy("cohort", months.alias("months_since"))
            .agg(F.count(F.lit(1)).alias("customers")))


def repeat_purchase_rate(purchases: DataFrame) -> DataFrame:
    """Per month: buying customers, how many had bought in an earlier month, and the rate."""
    active = (purchases.where(F.col("cliente_id").isNotNull() & F.col("periodo").isNotNull())
              .select("cliente_id", "periodo").distinct())
    first = active.groupBy("cliente_id").agg(F.min("periodo").alias("_first"))
    agg = active.join(first, "cliente_id").groupBy("periodo").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count(F.when(F.col("periodo") > F.col("_first"), 1)).alias("returning"))
    return agg.select("periodo", "customers", "returning", (F.col("returning") / F.col("customers")).alias("rate"))


def customer_type_by_document(customers: DataFrame) -> DataFrame:
    """Customers per declared type and document type."""
    return customers.groupBy("tipo_cliente", "tipo_documento").agg(F.count("cliente_id").alias("customers"))


def late_arrival_report(typed: DataFrame) -> DataFrame:
    """Per month and channel: purchases, late ones (over 14 days), worst delay, and those
    landing on or after the third month after the order month."""
    rows = typed.where(F.col("fecha_orden").isNotNull())
    landed = utc_date("recibido")
    delay = F.datediff(landed, F.col("fecha_orden"))
    return (rows.select("periodo", "tipo_compra", delay.alias("_delay"),
                        (landed >= F.add_months("periodo", 3)).alias("_outside"))
            .groupBy("periodo", "tipo_compra")
            .agg(F.count(F.lit(1)).alias("purchases"), F.count(F.when(F.col("_delay") > 14, 1)).alias("late_purchases"),
                 F.max("_delay").cast("int").alias("max_delay_days"),
                 F.count(F.when(F.col("_outside"), 1)).alias("outside_window")))


def rfm_scores(fact: DataFrame, as_of: str | dt.date = "2025-06-30") -> DataFrame:
    """Recency, frequency and monetary value per customer with 1-5 scores.

    Each score cuts the customers, sorted on that measure, into five
    consecutive groups whose sizes differ by at most one. Positions come from
    a parallel numbering, not a global window, so no single task sorts all
    customers.
    """
    ref = parse_as_of(as_of)
    feats = rfm_features(fact, ref).checkpoint(eager=True)
    n = F.lit(feats.count())
    scored = feats
    for measure, sort_key, score in (("recency_days", F.col("recency_days").cast("double"), "r_score"),
                                     ("frequency", -F.col("frequency").cast("double"), "f_score"),
                                     ("monetary", -F.col("monetary"), "m_score")):
        keyed = assign_sequential_ids(scored.withColumn("_sort", sort_key), ["_sort", "cliente_id"], "_pos")
        scored = keyed.withColumn(score, (F.lit(6) - _ntile5(F.col("_pos"), n)).cast("int")).drop("_sort", "_pos")
    return scored.select("cliente_id", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score")


def _ntile5(pos: Column, n: Column) -> Column:
    """Group (1-5) of 1-based position ``pos`` among ``n`` rows, earlier groups larger."""
    base = F.floor(n / 5)
    rem = n - base * 5
    big = rem * (base + 1)
    return F.when(pos <= big, F.floor((pos - 1) / (base + 1)) + 1).otherwise(
        rem + F.floor((pos - big - 1) / base) + 1).cast("int")


def rfm_features(fact: DataFrame, as_of: dt.date) -> DataFrame:
    """recency_days, frequency and monetary per customer from fact rows up to ``as_of``."""
    rows = fact.where(F.col("cliente_id").isNotNull() & (F.col("fecha_orden") <= F.lit(as_of)))
    per = rows.groupBy("cliente_id", "factura").agg(F.sum(F.coalesce("subtotal", F.lit(0.0))).alias("_m"),
                                                    F.max("fecha_orden").alias("_last"))
    return per.groupBy("cliente_id").agg(
        F.datediff(F.lit(as_of), F.max("_last")).cast("int").alias("recency_days"),
        F.count("factura").alias("frequency"), F.sum("_m").alias("monetary"))


def dashboard_tiles(fact: DataFrame) -> DataFrame:
    """Monthly tiles for the sales dashboard, in long form (tile, periodo, value):
    invoices, sales, average ticket, buying customers, units and shipped share."""
    per = (fact.where(F.col("periodo").isNotNull())
           .groupBy("periodo", "factura")
           .agg(F.sum("subtotal").alias("_s"), F.sum("unidades").alias("_u"),
                F.max((F.col("estado") == 5).cast("int")).alias("_shipped"),
                F.min("cliente_id").alias("_c")))
    month = per.groupBy("periodo").agg(
        F.count("factura").cast("double").alias("invoices"), F.sum("_s").alias("_sales"),
        F.sum("_u").cast("double").alias("units"),
        F.avg(F.when(F.col("factura").isNotNull(), F.col("_shipped"))).alias("shipped_share"))
    customers = (fact.where(F.col("periodo").isNotNull()).groupBy("periodo")
                 .agg(F.count_distinct("cliente_id").cast("double").alias("customers")))
    tiles = month.join(customers, "periodo", "left").select(
        "periodo", "invoices", round_money("_sales").alias("sales"),
        F.when(F.col("invoices") > 0, F.col("_sales") / F.col("invoices")).alias("avg_ticket"),
        "customers", "units", "shipped_share")
    names = ["invoices", "sales", "avg_ticket", "customers", "units", "shipped_share"]
    return tiles.select("periodo", F.explode(F.array(*[
        F.struct(F.lit(n).alias("tile"), F.col(n).cast("double").alias("value")) for n in names])).alias("t")
    ).select("t.tile", "periodo", "t.value")
