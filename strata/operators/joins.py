"""Equi-joins of the star schema.

No broadcast is forced: the product dimension grows with the catalogue and
the purchase side with the data, so Spark picks broadcast or sort-merge from
measured sizes at run time (adaptive execution), and splits skewed invoice
partitions when one invoice number is hot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def lookup_key(df: DataFrame, dim: DataFrame, on: str = "producto",
               key: str = "producto_id") -> DataFrame:
    """Attach the dimension's surrogate key by an inner join on ``on``.

    Rows whose ``on`` is null or unknown to the dimension are dropped.
    """
    return df.join(dim.select(on, key), on, "inner")


def join_lines(headers: DataFrame, lines: DataFrame, on: str = "factura",
               header_cols: Sequence[str] | None = None,
               line_cols: Sequence[str] | None = None) -> DataFrame:
    """Inner join of purchase headers to their lines on the invoice number.

    Headers without lines and lines without a header drop out; a repeated
    header repeats its lines. Null never matches.
    """
    h = headers.select(on, *(c for c in (header_cols or headers.columns) if c != on))
    l = lines.select(on, *(c for c in (line_cols or lines.columns) if c != on))
    return h.join(l, on, "inner")
