"""Entity layer: typed purchases, customers, products and invoice lines.

All cleaning is one projection per table built from native column
expressions; the customer and product choices are aggregations that
combine map-side, and product keys are numbered in parallel.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata import schemas as S
from strata.functions import (
    bucket, clean_code, clean_text, days_between, default_if_blank, document_type, full_name,
    line_subtotal, month_start, null_if_in, pad_document, parse_date, proper_name, split_code,
    to_double, to_int,
)
from strata.operators.columns import audit_time, conform, require_keys
from strata.operators.history import validity_intervals
from strata.operators.joins import lookup_key
from strata.operators.keys import assign_sequential_ids
from strata.operators.ranking import asc, desc, first_per_key


def typed_purchases(raw: DataFrame, truncate_documents: bool = False) -> DataFrame:
    """Every raw purchase typed and cleaned, with the customer attributes kept.

    Columns are the silver purchase columns plus ``num_documento``,
    ``tipo_documento``, ``nombre_completo``, ``tipo_cliente``, ``subtotal_texto``
    (the keyed header total), ``documento_texto`` (the trimmed document as
    written) and ``recibido``.
    """
    customer_text, document_text = split_code("cliente_code")
    estado = to_int("estado")
    fecha_orden = parse_date("fecha_orden", S.ORDER_DATE_FORMAT)
    fecha_envio = parse_date(null_if_in("fecha_envio", S.SHIP_DATE_SENTINELS), S.SHIP_DATE_FORMAT)
    typed = raw.select(
        to_int("venta_id").alias("venta_id"),
        clean_code("factura").alias("factura"),
        F.col("tipo_compra"),
        fecha_orden.alias("fecha_orden"),
        parse_date("fecha_entrega", S.DELIVERY_DATE_FORMAT).alias("fecha_entrega"),
        fecha_envio.alias("fecha_envio"),
        estado.alias("estado"),
        to_int(customer_text).alias("cliente_id"),
        default_if_blank("vendedor", S.NO_SELLER).alias("vendedor"),
        clean_text("departamento").alias("departamento"),
        clean_text("metodo_pago").alias("metodo_pago"),
        pad_document(document_text, 8, truncate=truncate_documents).alias("num_documento"),
        full_name(proper_name("nombres"), proper_name("apellidos")).alias("nombre_completo"),
        clean_code("tipo_cliente").alias("tipo_cliente"),
        F.col("subtotal").alias("subtotal_texto"),
        document_text.alias("documento_texto"),
        F.col("recibido"),
    )
    return (typed
            .withColumn("dias_envio", days_between("fecha_orden", "fecha_envio", F.col("estado") == S.STATUS_SHIPPED))
            .withColumn("grupo_dias_envio", bucket("dias_envio", S.SHIPPING_BOUNDS, S.SHIPPING_LABELS))
            .withColumn("periodo", month_start("fecha_orden"))
            .withColumn("tipo_documento", document_type("num_documento")))


def clean_purchases(raw: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """One typed row per raw purchase record, repeats kept (``silver_compras``)."""
    return conform(typed_purchases(raw).withColumn("fecha_actualizacion", audit_time(at)), S.SILVER_COMPRAS)


def customer_choice_order():
    """Which purchase speaks for a customer: latest order date, then highest sale
    number, then the smallest name, type and document."""
    return [desc("fecha_orden"), desc("venta_id"), asc("nombre_completo"),
            asc("tipo_cliente"), asc("num_documento")]


def build_customers(raw: DataFrame, at: dt.datetime | None = None,
                    truncate_documents: bool = False) -> DataFrame:
    """One row per customer id from its latest purchase over all records (``silver_clientes``)."""
    typed = require_keys(typed_purchases(raw, truncate_documents), ["cliente_id"]).select(
        "cliente_id", "fecha_orden", "venta_id", "nombre_completo", "tipo_cliente",
        "num_documento", "tipo_documento")
    chosen = first_per_key(typed, ["cliente_id"], customer_choice_order())
    return conform(chosen.withColumn("fecha_actualizacion", audit_time(at)), S.SILVER_CLIENTES)


def customer_history(raw: DataFrame) -> DataFrame:
    """Every version of each customer's document, name and type with its dates (``silver_historial_clientes``).

    On each order date the customer is as the record says that would speak for
    the customer on that day. The last version is the row of :func:`build_customers`,
    for customers with any order date.
    """
    values = ["tipo_documento", "num_documento", "nombre_completo", "tipo_cliente"]
    typed = require_keys(typed_purchases(raw), ["cliente_id", "fecha_orden"]).select("cliente_id", "fecha_orden", "venta_id", *values)
    daily = first_per_key(typed, ["cliente_id", "fecha_orden"], customer_choice_order()[1:])
    return conform(validity_intervals(daily, "cliente_id", "fecha_orden", values), S.CUSTOMER_HISTORY)


def typed_lines(raw_lines: DataFrame) -> DataFrame:
    """Every raw line typed, none dropped, with its store and landing time."""
    return raw_lines.select(
        to_int("detalle_id").alias("detalle_id"),
        clean_code("factura").alias("factura"),
        to_int("oferta_id").alias("oferta_id"),
        clean_text("producto").alias("producto"),
        clean_code("categoria").alias("categoria"),
        clean_code("subcategoria").alias("subcategoria"),
        to_int("unidades").alias("unidades"),
        to_double("precio_unitario").alias("precio_unitario"),
        line_subtotal(to_int("unidades"), to_double("precio_unitario")).alias("subtotal"),
        F.substring_index(F.col("nombre_archivo"), ".", 1).alias("tienda"),
        F.col("recibido"),
    )


def product_choice_order():
    """Which line files a product: lowest line id, then smallest category pair."""
    return [asc("detalle_id"), asc("categoria"), asc("subcategoria")]


def choose_product_categories(raw_lines: DataFrame) -> DataFrame:
    """(producto, categoria, subcategoria): one category pair per product name."""
    lines = require_keys(typed_lines(raw_lines), ["producto"]).select(
        "producto", "detalle_id", "categoria", "subcategoria")
    # Numbers are reduced in a hash table, whole rows only after a sort: so each pair's lowest line id comes first.
    lowest = lines.groupBy("producto", "categoria", "subcategoria").agg(F.min("detalle_id").alias("detalle_id"))
    return first_per_key(lowest, ["producto"], product_choice_order()).select("producto", "categoria", "subcategoria")


def build_products(raw_lines: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """One row per product name, keys 1, 2, 3, ... in code-point order (``silver_productos``)."""
    chosen = choose_product_categories(raw_lines)
    keyed = assign_sequential_ids(chosen, ["producto"], "producto_id", start=1)
    return conform(keyed.withColumn("fecha_actualizacion", audit_time(at)), S.SILVER_PRODUCTOS)


def clean_lines(raw_lines: DataFrame, products: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """Typed lines with a line id and a known product, keyed by the product table (``silver_detalles``)."""
    lines = require_keys(typed_lines(raw_lines), ["detalle_id"])
    keyed = lookup_key(lines, products, on="producto", key="producto_id")
    return conform(keyed.withColumn("fecha_actualizacion", audit_time(at)), S.SILVER_DETALLES)
