"""Projections and row filters: naming, tagging, conforming, month windows."""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_CAMEL_BOUNDARY = re.compile(r"([a-z0-9])([A-Z])")


def snake_case(name: str) -> str:
    """``VentaID`` -> ``venta_id``; ``HTTPCode`` -> ``httpcode``; spaces and accents stay."""
    return _CAMEL_BOUNDARY.sub(r"\1_\2", name).lower()


def snake_case_text(name: Column) -> Column:
    """:func:`snake_case` for names that stand in a column."""
    return F.lower(F.regexp_replace(name, _CAMEL_BOUNDARY.pattern, "$1_$2"))


def snake_case_columns(df: DataFrame) -> DataFrame:
    """Rename every column to snake case (a metadata-only projection)."""
    return df.toDF(*[snake_case(c) for c in df.columns])


def tag_channel(df: DataFrame, value: str, name: str = "tipo_compra") -> DataFrame:
    """Add a constant channel label."""
    return df.withColumn(name, F.lit(value))


def stamp(df: DataFrame, name: str, at: dt.datetime | Column | None = None) -> DataFrame:
    """Add an audit timestamp: ``at`` when given, else the query's start time."""
    return df.withColumn(name, audit_time(at))


def audit_time(at: dt.datetime | Column | None) -> Column:
    """A timestamp literal for ``at`` (``None`` means the current time)."""
    if at is None:
        return F.current_timestamp()
    if isinstance(at, Column):
        return at.cast("timestamp")
    return F.lit(at).cast("timestamp")


def ensure_columns(df: DataFrame, types: dict[str, T.DataType | str]) -> DataFrame:
    """Add each missing column as a typed null (for example ``oferta_id``)."""
    for name, dtype in types.items():
        if name not in df.columns:
            df = df.withColumn(name, F.lit(None).cast(dtype))
    return df


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select, cast and order columns to match ``schema``; a missing column fails."""
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"missing columns for {schema.simpleString()}: {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def require_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows where any key is null."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.where(cond) if cond is not None else df


def parse_as_of(as_of: str | dt.date) -> dt.date:
    """A reference date given as ``yyyy-MM-dd`` text or a date; anything else fails."""
    if isinstance(as_of, dt.datetime):
        return as_of.date()
    if isinstance(as_of, dt.date):
        return as_of
    text = str(as_of).strip()
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        raise ValueError(f"not a date as yyyy-MM-dd: {text!r}")
    return dt.date.fromisoformat(text)


def month_starts(as_of: str | dt.date, months: int = 3) -> list[dt.date]:
    """First days of ``as_of``'s month and of the ``months - 1`` months before, ascending."""
    d = parse_as_of(as_of)
    out = []
    for back in range(months - 1, -1, -1):
        total = d.year * 12 + (d.month - 1) - back
        out.append(dt.date(total // 12, total % 12 + 1, 1))
    return out


def in_months(col: str | Column, starts: Iterable[dt.date | None]) -> Column:
    """``col IN (<literal dates>)``, or null if ``None`` is among them: literal so that partition pruning applies."""
    c, starts = F.col(col) if isinstance(col, str) else col, list(starts)
    listed = c.isin([F.lit(s) for s in starts if s is not None])
    return c.isNull() | listed if None in starts else listed


def trailing_months(df: DataFrame, col: str, as_of: str | dt.date, months: int = 3) -> DataFrame:
    """Rows whose month column is ``as_of``'s month or one of the months before it.

    Whole months count (days after ``as_of`` included); null months drop out.
    """
    return df.where(in_months(col, month_starts(as_of, months)))
