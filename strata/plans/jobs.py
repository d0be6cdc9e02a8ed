"""Runnable jobs: each reads the landing tables in a folder and returns a DataFrame.

Every job takes ``(spark, folder)`` where ``folder`` holds
``compras_presencial.parquet``, ``compras_online.parquet`` and
``detalles_tienda.parquet``. Jobs that store tables keep them in their own
database under the session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.columns import require_keys
from strata.operators.joins import join_lines
from strata.plans import analytics, bronze, gold, loads, models, quality, reconcile, reports, silver
from strata.sinks.warehouse import Warehouse, default_root
from strata.sources.landing import RawSources

UTC = dt.timezone.utc

# Load time stamped on rows written by these jobs, fixed so results repeat.
LOAD_AT = dt.datetime(2025, 8, 11, 0, 0, 0, tzinfo=UTC)

# Start of the latest landing batch: the prior state of an incremental load
# is what a full load made of the rows landed before it, at that time.
LATEST_BATCH_START = dt.datetime(2025, 6, 1, 0, 0, 0, tzinfo=UTC)

DEFAULT_AS_OF = loads.DEFAULT_AS_OF


def sources(spark: SparkSession, folder: str) -> RawSources:
    return RawSources.from_dir(spark, folder)


def warehouse(spark: SparkSession, folder: str, job: str) -> Warehouse:
    """A warehouse private to ``job`` and the input ``folder``."""
    tag = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:10]
    database = f"strata_{job}_{tag}"
    wh = Warehouse(spark, default_root(spark, database), database)
    wh.create_tables()
    return wh


# -- raw layer -----------------------------------------------------------------------

def ingest_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Land both purchase channels in ``bronze_compras`` (invalid documents to their
    quarantine table) and return the stored raw rows."""
    rows, invalid = bronze.ingest_purchases(sources(spark, folder), LOAD_AT)
    wh = warehouse(spark, folder, "ingest_purchases")
    wh.refresh("bronze_compras", rows)
    wh.refresh("bronze_documentos_invalidos", invalid)
    return wh.read("bronze_compras")


def ingest_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Land the per-store line files in ``bronze_detalles`` and return the stored raw rows."""
    wh = warehouse(spark, folder, "ingest_lines")
    wh.refresh("bronze_detalles", bronze.ingest_lines(sources(spark, folder), LOAD_AT))
    return wh.read("bronze_detalles")


def bronze_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Write both raw tables in full and return their row counts."""
    wh = warehouse(spark, folder, "bronze_refresh")
    return loads.bronze_refresh(wh, sources(spark, folder), LOAD_AT).to_df(spark)


# -- entity layer -------------------------------------------------------------------

def _raw(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    src = sources(spark, folder)
    purchases, _ = bronze.ingest_purchases(src, LOAD_AT)
    return purchases, bronze.ingest_lines(src, LOAD_AT)


def clean_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Typed purchases of both channels with shipping days, bucket and month."""
    raw_p, _ = _raw(spark, folder)
    return silver.clean_purchases(raw_p, LOAD_AT)


def build_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The customer dimension from each customer's latest purchase."""
    raw_p, _ = _raw(spark, folder)
    return silver.build_customers(raw_p, LOAD_AT)


def build_products(spark: SparkSession, folder: str) -> DataFrame:
    """The product dimension with keys numbered in name order."""
    _, raw_l = _raw(spark, folder)
    return silver.build_products(raw_l, LOAD_AT)


def clean_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed invoice lines with subtotal and product key."""
    _, raw_l = _raw(spark, folder)
    return silver.clean_lines(raw_l, silver.build_products(raw_l, LOAD_AT), LOAD_AT)


def silver_historical_load(spark: SparkSession, folder: str) -> DataFrame:
    """Raw refresh, then a full rebuild of the four entity tables; row counts."""
    wh = warehouse(spark, folder, "silver_historical_load")
    loads.bronze_refresh(wh, sources(spark, folder), LOAD_AT)
    return loads.silver_historical_load(wh, LOAD_AT).to_df(spark)


# -- publishing layer ---------------------------------------------------------------

def sales_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The sales fact built in memory from all landed rows."""
    raw_p, raw_l = _raw(spark, folder)
    products = silver.build_products(raw_l, LOAD_AT)
    return gold.build_fact(silver.clean_purchases(raw_p, LOAD_AT),
                           silver.clean_lines(raw_l, products, LOAD_AT), LOAD_AT)


def sales_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The sales fact's rows without product keys, for reports that need none.

    Every named product is in the product dimension, so the dimension need not be built to know which lines count.
    """
    raw_p, raw_l = _raw(spark, folder)
    lines = require_keys(silver.typed_lines(raw_l), ["detalle_id", "producto"])
    return join_lines(silver.clean_purchases(raw_p, LOAD_AT), lines, "factura", gold.FACT_PURCHASE_COLUMNS,
                      ["detalle_id", "unidades", "subtotal"])


def build_sales_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Build the sales fact, store it partitioned by month and return the stored table."""
    wh = warehouse(spark, folder, "build_sales_fact")
    wh.overwrite_partitioned("gold_fact_compras", sales_fact(spark, folder))
    return wh.read("gold_fact_compras")


def monthly_sales_report(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct invoices and rounded sales per order month over the whole fact."""
    return gold.monthly_sales(sales_rows(spark, folder))


def historical_load(spark: SparkSession, folder: str) -> DataFrame:
    """The whole layered load in full mode; returns the monthly report of the stored fact."""
    wh = warehouse(spark, folder, "historical_load")
    return loads.historical_load(wh, sources(spark, folder), LOAD_AT)


def publish_dimension_views(spark: SparkSession, folder: str) -> DataFrame:
    """Full entity load, then the dimension views; returns the product view."""
    wh = warehouse(spark, folder, "publish_dimension_views")
    loads.bronze_refresh(wh, sources(spark, folder), LOAD_AT)
    loads.silver_historical_load(wh, LOAD_AT)
    loads.publish_views(wh)
    return wh.read_view("gold_dim_productos")


# -- reports over the fact and the entities ------------------------------------------

def _entities(spark: SparkSession, folder: str):
    """(typed purchases, clean purchases, products, clean lines) from all landed rows."""
    raw_p, raw_l = _raw(spark, folder)
    products = silver.build_products(raw_l, LOAD_AT)
    return raw_p, raw_l, products, silver.clean_purchases(raw_p, LOAD_AT), silver.clean_lines(raw_l, products, LOAD_AT)


def delivered_sales_report(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly invoices and sales counting only shipped and closed purchases."""
    return reports.delivered_sales(sales_rows(spark, folder))


def category_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, units and sales by category pair, by category and overall."""
    _, _, products, purchases, lines = _entities(spark, folder)
    return reports.category_rollup(gold.build_fact(purchases, lines, LOAD_AT), products)


def customer_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's first and last order, invoices, sales, ticket and channels."""
    return reports.customer_lifetime_value(sales_rows(spark, folder))


def payment_method_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Invoices and sales per month and payment method with the method's share."""
    return reports.payment_method_mix(sales_rows(spark, folder))


def basket_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Invoices by number of fact rows, per channel."""
    return reports.basket_size_distribution(sales_rows(spark, folder))


def offer_line_share(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly share of lines and sales sold under a promotion."""
    _, _, _, purchases, lines = _entities(spark, folder)
    return reports.offer_line_share(purchases, lines)


def price_change_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each product's distinct unit prices with first and last order dates."""
    _, _, _, purchases, lines = _entities(spark, folder)
    return reports.price_change_history(purchases, lines)


def order_status_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase records per month in each status."""
    return reports.order_status_funnel(clean_purchases(spark, folder))


def daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Invoices, lines, units and sales per order day and channel."""
    return reports.daily_sales(sales_rows(spark, folder))


def sales_by_department_month(spark: SparkSession, folder: str) -> DataFrame:
    """Invoices, units, sales and share per month and region."""
    return reports.sales_by_department_month(sales_rows(spark, folder))


def sales_by_channel_month(spark: SparkSession, folder: str) -> DataFrame:
    """Invoices, sales and average ticket per month and channel."""
    return reports.sales_by_channel_month(sales_rows(spark, folder))


def seller_ranking_month(spark: SparkSession, folder: str) -> DataFrame:
    """Sellers ranked by sales within each month."""
    return reports.seller_ranking_month(sales_rows(spark, folder))


def top_products_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best-selling products by units in each month."""
    _, _, products, purchases, lines = _entities(spark, folder)
    return reports.top_products_per_month(gold.build_fact(purchases, lines, LOAD_AT), products)


def month_over_month_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Each month's sales against the previous calendar month's."""
    return reports.month_over_month_growth(sales_rows(spark, folder))


def running_sales_year_to_date(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sales and their running total within the year."""
    return reports.running_sales_year_to_date(sales_rows(spark, folder))


def dormant_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Repeat customers without a purchase in the 90 days before 2025-06-30."""
    return reports.dormant_customers(sales_rows(spark, folder), DEFAULT_AS_OF, 90)


def rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Recency, frequency and monetary scores (1-5) as of 2025-06-30."""
    return reports.rfm_scores(sales_rows(spark, folder), DEFAULT_AS_OF)


def seller_channel_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Each seller's share of the in-person and of the online invoices per month."""
    return reports.seller_channel_mix(sales_rows(spark, folder))


def customer_reactivation(spark: SparkSession, folder: str) -> DataFrame:
    """Customers returning after more than 90 days without an order."""
    return reports.customer_reactivation(sales_rows(spark, folder), 90)


def overdue_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders not shipped by their promised delivery date, as known on 2025-06-30."""
    raw_p, _ = _raw(spark, folder)
    return reports.overdue_orders(silver.typed_purchases(raw_p), DEFAULT_AS_OF)


def sales_counted_once(spark: SparkSession, folder: str) -> DataFrame:
    """How far repeated landings inflate each month's sales."""
    raw_p, raw_l = _raw(spark, folder)
    return reports.sales_counted_once(silver.typed_purchases(raw_p),
                                      require_keys(silver.typed_lines(raw_l), ["detalle_id", "producto"]))


def load_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run a full load and report the rows it wrote and dropped per table."""
    wh = warehouse(spark, folder, "load_report")
    loads.historical_load(wh, sources(spark, folder), LOAD_AT)
    return loads.read_load_report(wh, LOAD_AT)


def lines_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, units, sales and invoices per store (file-name stem)."""
    raw_p, raw_l, products, purchases, _ = _entities(spark, folder)
    keyed = (silver.typed_lines(raw_l).where(F.col("detalle_id").isNotNull())
             .join(products.select("producto"), "producto", "left_semi"))
    return reports.lines_by_store(keyed, purchases)


def shipping_bucket_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase records and mean shipping days per channel and shipping bucket."""
    return reports.shipping_bucket_counts(clean_purchases(spark, folder))


def delivery_lead_time_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Shipping-day statistics per region and channel for shipped purchases."""
    return reports.delivery_lead_time_stats(clean_purchases(spark, folder))


def customer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Customers of each first-purchase month buying again in later months."""
    return reports.customer_cohorts(clean_purchases(spark, folder))


def repeat_purchase_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly share of buying customers who had bought before."""
    return reports.repeat_purchase_rate(clean_purchases(spark, folder))


def customer_type_by_document(spark: SparkSession, folder: str) -> DataFrame:
    """Customers per declared type and document type."""
    return reports.customer_type_by_document(build_customers(spark, folder))


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Late landings per order month and channel, to size the reload window."""
    raw_p, _ = _raw(spark, folder)
    return reports.late_arrival_report(silver.typed_purchases(raw_p))


# -- data quality ------------------------------------------------------------------------

def _invalid_documents(spark: SparkSession, folder: str) -> DataFrame:
    _, invalid = bronze.ingest_purchases(sources(spark, folder), LOAD_AT)
    return invalid


def invoices_without_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase records with no invoice line, left out of the fact."""
    _, _, _, purchases, lines = _entities(spark, folder)
    return quality.invoices_without_lines(purchases, lines)


def orphan_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines whose invoice never arrived, with store and value."""
    raw_p, raw_l = _raw(spark, folder)
    return quality.orphan_lines(raw_l, raw_p)


def reconcile_header_totals(spark: SparkSession, folder: str) -> DataFrame:
    """In-person invoices whose keyed subtotal disagrees with their lines."""
    raw_p, raw_l, products, _, lines = _entities(spark, folder)
    return quality.reconcile_header_totals(silver.typed_purchases(raw_p), lines)


def raw_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw field, rows whose present text fails the cleaning rules."""
    raw_p, raw_l = _raw(spark, folder)
    return quality.raw_quality_report(raw_p, raw_l, _invalid_documents(spark, folder))


def quarantine_invalid_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Unloadable purchase and line records with reasons, stored in the quarantine table."""
    raw_p, raw_l = _raw(spark, folder)
    rejected = quality.quarantine_invalid_rows(raw_p, raw_l, _invalid_documents(spark, folder))
    wh = warehouse(spark, folder, "quarantine_invalid_rows")
    wh.reload("cuarentena", rejected)
    return wh.read("cuarentena")


def duplicate_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    """Sale and line ids arriving more than once: copies and distinct versions."""
    raw_p, raw_l = _raw(spark, folder)
    return quality.duplicate_rows_report(raw_p, raw_l)


def product_category_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Products filed under several category pairs, with the kept pair."""
    _, raw_l = _raw(spark, folder)
    return quality.product_category_conflicts(raw_l)


def customer_documents_reference_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Documents as the original handling cut them, and whether that changes them."""
    raw_p, _ = _raw(spark, folder)
    return quality.customer_documents_reference_mode(raw_p)


def ambiguous_merge_check(spark: SparkSession, folder: str) -> DataFrame:
    """Line ids that a rerun of the incremental load would match more than once."""
    _, _, _, _, lines = _entities(spark, folder)
    return reconcile.ambiguous_line_matches(lines, lines)


# -- analytics ---------------------------------------------------------------------------

def approx_distinct_customers_month(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct customers per month and region (HyperLogLog)."""
    return analytics.approx_distinct_customers(sales_rows(spark, folder))


def approx_invoice_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, p90 and p99 of invoice value per month and channel."""
    return analytics.approx_invoice_value_quantiles(sales_rows(spark, folder))


def heavy_hitter_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products on more than 1% of all fact rows."""
    return analytics.heavy_hitter_products(sales_fact(spark, folder))


def sampled_monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sales estimated from a 10% sample of fact rows."""
    return analytics.sampled_monthly_sales(sales_rows(spark, folder), seed=7)


def product_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Product pairs bought together on at least 20 invoices, with lift."""
    return analytics.product_pair_counts(sales_fact(spark, folder), 20)


def frequent_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    """Product sets on at least 0.5% of invoices."""
    return analytics.frequent_itemsets(sales_fact(spark, folder), 0.005)


def product_copurchase_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Products ranked by PageRank in the co-purchase graph."""
    return analytics.product_copurchase_rank(sales_fact(spark, folder))


def customer_identity_components(spark: SparkSession, folder: str) -> DataFrame:
    """Customer ids linked through shared document numbers."""
    raw_p, _ = _raw(spark, folder)
    return analytics.customer_identity_components(silver.typed_purchases(raw_p))


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Four customer segments by recency, frequency and spend."""
    return analytics.customer_segments(sales_rows(spark, folder), DEFAULT_AS_OF)


# -- learned models ----------------------------------------------------------------------

def shipping_delay_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the shipping-time bucket of 2025 orders from earlier orders."""
    raw_p, _, _, _, lines = _entities(spark, folder)
    return models.shipping_delay_classifier(silver.typed_purchases(raw_p), lines)


def product_category_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predict product categories from product names for held-out products."""
    _, raw_l = _raw(spark, folder)
    return models.product_category_classifier(silver.build_products(raw_l, LOAD_AT))


def customer_churn_model(spark: SparkSession, folder: str) -> DataFrame:
    """Score held-out customers with the probability that they stopped buying in 2025."""
    return models.customer_churn_model(sales_rows(spark, folder))


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Ten products to offer each customer next, learnt from purchases before 2025."""
    return models.product_recommendations(sales_fact(spark, folder))


def monthly_sales_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast April to June 2025 sales per region and compare with what happened."""
    return models.monthly_sales_forecast(sales_rows(spark, folder))


def dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run a full load, publish the dashboard tiles from its stored fact and return the published table."""
    wh = warehouse(spark, folder, "dashboard_refresh")
    loads.historical_load(wh, sources(spark, folder), LOAD_AT)
    wh.reload("gold_tablero", reports.dashboard_tiles(wh.read("gold_fact_compras")))
    return wh.read("gold_tablero")


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Store every version of each customer with its dates and return the stored table."""
    wh = warehouse(spark, folder, "customer_history")
    wh.reload("silver_historial_clientes", silver.customer_history(_raw(spark, folder)[0]))
    return wh.read("silver_historial_clientes")


def sales_by_type_at_order(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sales by the customer type and document type valid when each order was placed."""
    return reports.sales_by_type_at_order(sales_rows(spark, folder), silver.customer_history(_raw(spark, folder)[0]))


def monthly_sales_as_known(spark: SparkSession, folder: str) -> DataFrame:
    """How each month's reported sales grew as purchases and lines landed."""
    raw_p, raw_l = _raw(spark, folder)
    purchases = silver.typed_purchases(raw_p).select("periodo", "factura", F.col("recibido").alias("purchase_known"))
    lines = require_keys(silver.typed_lines(raw_l), ["detalle_id", "producto"]).select("factura", "subtotal", "recibido")
    rows = join_lines(purchases, lines, "factura")
    return reports.monthly_sales_as_known(rows.withColumn("known", F.greatest("purchase_known", "recibido")))


def online_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Fields of the online purchase documents compared with the declared raw table."""
    return quality.online_schema_drift(sources(spark, folder).online)


def product_spelling_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Products that differ from another one only in case, spacing or Unicode form, with the main one of each group."""
    _, _, products, _, lines = _entities(spark, folder)
    return quality.product_spelling_groups(products, lines)


def trailing_month_window(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases of the reference date's month and the two months before it."""
    from strata.operators.columns import trailing_months
    return trailing_months(clean_purchases(spark, folder), "periodo", DEFAULT_AS_OF, 3)
