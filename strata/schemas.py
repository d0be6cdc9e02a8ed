"""Table layouts: column names, order and types of every stored table.

Names and labels stay in Spanish because they are the published layout of
the tables (compra = purchase, detalle = invoice line, factura = invoice,
cliente = customer, vendedor = seller, periodo = order month).
"""

from __future__ import annotations

from pyspark.sql import types as T

_TYPES = {
    "STRING": T.StringType(), "INT": T.IntegerType(), "BIGINT": T.LongType(),
    "DOUBLE": T.DoubleType(), "DATE": T.DateType(), "TIMESTAMP": T.TimestampType(),
    "BOOLEAN": T.BooleanType(),
}


def _type(name: str) -> T.DataType:
    if name.startswith("ARRAY<") and name.endswith(">"):
        return T.ArrayType(_type(name[6:-1]))
    return _TYPES[name]


def ddl(spec: str) -> T.StructType:
    """Build a StructType from ``"a INT, b STRING"`` (flat columns, all nullable)."""
    fields = []
    for part in spec.split(", "):
        name, type_name = part.strip().split(" ", 1)
        fields.append(T.StructField(name, _type(type_name.strip()), True))
    return T.StructType(fields)


# Fields of the online purchase documents, as they are spelled in the source.
ONLINE_FIELDS = ["VentaID", "Factura", "FechaOrden", "FechaEntrega", "FechaEnvio", "Estado",
                 "ClienteCode", "TipoCliente", "Nombres", "Apellidos", "Vendedor",
                 "Departamento", "MetodoPago", "Dispositivo", "Direccion"]

BRONZE_COMPRAS = ddl(
    "venta_id STRING, factura STRING, fecha_orden STRING, fecha_entrega STRING, "
    "fecha_envio STRING, estado STRING, cliente_code STRING, tipo_cliente STRING, "
    "nombres STRING, apellidos STRING, vendedor STRING, departamento STRING, "
    "metodo_pago STRING, subtotal STRING, dispositivo STRING, direccion STRING, "
    "tipo_compra STRING, fecha_carga TIMESTAMP, recibido TIMESTAMP")

# The purchase fields that every load relies on.
DECLARED_FIELDS = BRONZE_COMPRAS.fieldNames()[:14]

BRONZE_DETALLES = ddl(
    "detalle_id STRING, factura STRING, categoria STRING, subcategoria STRING, "
    "producto STRING, unidades STRING, precio_unitario STRING, oferta_id STRING, "
    "nombre_archivo STRING, fecha_carga TIMESTAMP, recibido TIMESTAMP")

SILVER_COMPRAS = ddl(
    "venta_id INT, factura STRING, tipo_compra STRING, fecha_orden DATE, "
    "fecha_entrega DATE, fecha_envio DATE, estado INT, cliente_id INT, vendedor STRING, "
    "departamento STRING, metodo_pago STRING, dias_envio INT, grupo_dias_envio STRING, "
    "periodo DATE, fecha_actualizacion TIMESTAMP")

SILVER_CLIENTES = ddl(
    "cliente_id INT, tipo_documento STRING, num_documento STRING, "
    "nombre_completo STRING, tipo_cliente STRING, fecha_actualizacion TIMESTAMP")

SILVER_PRODUCTOS = ddl(
    "producto_id BIGINT, producto STRING, categoria STRING, subcategoria STRING, "
    "fecha_actualizacion TIMESTAMP")

SILVER_DETALLES = ddl(
    "detalle_id INT, factura STRING, oferta_id INT, producto_id BIGINT, producto STRING, "
    "unidades INT, precio_unitario DOUBLE, subtotal DOUBLE, fecha_actualizacion TIMESTAMP")

GOLD_FACT_COMPRAS = ddl(
    "periodo DATE, venta_id INT, factura STRING, tipo_compra STRING, fecha_orden DATE, "
    "fecha_entrega DATE, fecha_envio DATE, estado INT, cliente_id INT, vendedor STRING, "
    "departamento STRING, metodo_pago STRING, grupo_dias_envio STRING, detalle_id INT, "
    "producto_id BIGINT, unidades INT, subtotal DOUBLE, fecha_actualizacion TIMESTAMP")

MONTHLY_SALES = ddl("periodo DATE, total_invoices BIGINT, total_sales DOUBLE")

TABLE_COUNTS = ddl("table_name STRING, row_count BIGINT")

QUARANTINE = ddl("source STRING, source_id STRING, reasons ARRAY<STRING>, recibido TIMESTAMP")

INVALID_DOCUMENTS = ddl("documento STRING, recibido TIMESTAMP")

# What was true of each customer, from when to when.
CUSTOMER_HISTORY = ddl(
    "cliente_id INT, tipo_documento STRING, num_documento STRING, nombre_completo STRING, "
    "tipo_cliente STRING, valid_from DATE, valid_to DATE")

# Latest figures of each load step: rows written per table, rows dropped for a null key.
LOAD_LOG = ddl("fecha_carga TIMESTAMP, paso STRING, tabla STRING, medida STRING, valor BIGINT")

# Landing files that were loaded into a raw table.
LOADED_FILES = ddl("table_name STRING, archivo STRING, landing_day DATE, row_count BIGINT, loaded_at TIMESTAMP")

# Dashboard tiles, one value per tile and month.
DASHBOARD = ddl("tile STRING, periodo DATE, value DOUBLE")

# Stored tables: schema and the month column they are partitioned by (or None).
TABLES = {
    "bronze_compras": (BRONZE_COMPRAS, None),
    "bronze_detalles": (BRONZE_DETALLES, None),
    "bronze_documentos_invalidos": (INVALID_DOCUMENTS, None),
    "silver_compras": (SILVER_COMPRAS, "periodo"),
    "silver_clientes": (SILVER_CLIENTES, None),
    "silver_productos": (SILVER_PRODUCTOS, None),
    "silver_detalles": (SILVER_DETALLES, None),
    "silver_historial_clientes": (CUSTOMER_HISTORY, None),
    "gold_fact_compras": (GOLD_FACT_COMPRAS, "periodo"),
    "gold_tablero": (DASHBOARD, None),
    "cuarentena": (QUARANTINE, None),
    "registro_cargas": (LOAD_LOG, None),
    "registro_archivos": (LOADED_FILES, None),
}

# Channel labels.
PRESENCIAL = "Presencial"
ONLINE = "Online"

# Seller label used when none is recorded.
NO_SELLER = "No Identificado"

# Shipping-time buckets: inclusive upper bounds in days and their labels;
# anything above the last bound falls in the final label.
SHIPPING_BOUNDS = [3, 7]
SHIPPING_LABELS = ["[0 - 3 días]", "[4 - 7 días]", "[más de 8 días]"]

# Sentinels that mean "not shipped" in the ship-date field.
SHIP_DATE_SENTINELS = ["NaN", '"NaN"', ""]

# Source date formats.
ORDER_DATE_FORMAT = "yyyy-MM-dd"
DELIVERY_DATE_FORMAT = "dd/MM/yyyy"
SHIP_DATE_FORMAT = "dd-MM-yy"

# Status code meaning shipped and closed.
STATUS_SHIPPED = 5
