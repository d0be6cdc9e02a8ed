"""Raw layer: land the purchase channels and the invoice lines as text.

Nothing is trimmed or typed here; names become snake case, each purchase
is tagged with its channel, and every row gets the load time ``fecha_carga``
next to its landing time ``recibido``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata import schemas as S
from strata.operators.columns import audit_time, conform, ensure_columns, snake_case_columns, tag_channel
from strata.operators.sets import union_sources
from strata.sources.documents import parse_documents
from strata.sources.landing import RawSources


def ingest_purchases(sources: RawSources, at: dt.datetime | None = None) -> tuple[DataFrame, DataFrame]:
    """Both channels as one raw text table, and the online documents that are not JSON objects.

    Returns ``(bronze_compras rows, invalid documents)``. The channels are
    stacked by name, so ``subtotal`` is null for online rows and
    ``dispositivo``/``direccion`` for in-person rows.
    """
    in_person = tag_channel(snake_case_columns(sources.in_person), S.PRESENCIAL)
    online, invalid = parse_documents(sources.online, "documento", S.ONLINE_FIELDS, keep=["recibido"])
    online = tag_channel(online, S.ONLINE)
    stacked = union_sources(in_person, online).withColumn("fecha_carga", audit_time(at))
    stacked = ensure_columns(stacked, {f.name: f.dataType for f in S.BRONZE_COMPRAS.fields})
    return conform(stacked, S.BRONZE_COMPRAS), conform(invalid, S.INVALID_DOCUMENTS)


def lines_as_landed(lines: DataFrame) -> DataFrame:
    """Snake-case the line columns and name the file column ``nombre_archivo``."""
    df = snake_case_columns(lines)
    if "archivo" in df.columns and "nombre_archivo" not in df.columns:
        df = df.withColumnRenamed("archivo", "nombre_archivo")
    return ensure_columns(df, {"oferta_id": "string"})


def ingest_lines(sources: RawSources, at: dt.datetime | None = None) -> DataFrame:
    """Invoice lines as one raw text table with their file name and load time."""
    df = lines_as_landed(sources.lines).withColumn("fecha_carga", audit_time(at))
    return conform(df, S.BRONZE_DETALLES)


def ingest(sources: RawSources, at: dt.datetime | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(bronze_compras, bronze_detalles, invalid documents)`` with one load time."""
    if at is None:
        # One load time for every table of the run.
        at = dt.datetime.now(dt.timezone.utc)
    purchases, invalid = ingest_purchases(sources, at)
    return purchases, ingest_lines(sources, at), invalid
