"""Publishing layer: the sales fact and the monthly sales report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from strata import schemas as S
from strata.operators.aggregates import invoices_and_sales, order_by_period
from strata.operators.columns import audit_time, conform
from strata.operators.joins import join_lines

FACT_PURCHASE_COLUMNS = ["periodo", "venta_id", "tipo_compra", "fecha_orden", "fecha_entrega",
                         "fecha_envio", "estado", "cliente_id", "vendedor", "departamento",
                         "metodo_pago", "grupo_dias_envio"]
FACT_LINE_COLUMNS = ["detalle_id", "producto_id", "unidades", "subtotal"]


def build_fact(purchases: DataFrame, lines: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """One row per pairing of a purchase record with a line of the same invoice."""
    joined = join_lines(purchases, lines, "factura", FACT_PURCHASE_COLUMNS, FACT_LINE_COLUMNS)
    return conform(joined.withColumn("fecha_actualizacion", audit_time(at)), S.GOLD_FACT_COMPRAS)


def monthly_sales(fact: DataFrame) -> DataFrame:
    """Distinct invoices and rounded sales per order month, every status, nulls first."""
    return order_by_period(invoices_and_sales(fact, ["periodo"]))
