"""One row per key: the latest, or the first under a chosen order.

Both are planned as an aggregation, not a window: each key keeps the
minimum of a struct whose leading fields encode the requested order and
whose trailing fields carry the row. A partial aggregation then reduces a
hot key (one customer with a sixth of all purchases, one product on a tenth
of all lines) to one row per map task before the shuffle, so no single task
ever holds a whole hot group.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Order:
    """One sort key: column, direction and where nulls go."""

    column: str
    descending: bool = False
    nulls_last: bool = True


def asc(column: str, nulls_last: bool = True) -> Order:
    return Order(column, False, nulls_last)


def desc(column: str, nulls_last: bool = True) -> Order:
    return Order(column, True, nulls_last)


def _ascending_key(df: DataFrame, o: Order) -> Column:
    c = F.col(o.column)
    if not o.descending:
        return c
    dtype = df.schema[o.column].dataType
    if isinstance(dtype, T.DateType):
        return -F.unix_date(c).cast("long")
    if isinstance(dtype, T.TimestampType):
        return -F.unix_micros(c)
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return -c.cast("decimal(20,0)") if isinstance(dtype, T.LongType) else -c.cast("long")
    if isinstance(dtype, (T.FloatType, T.DoubleType, T.DecimalType)):
        return -c
    raise TypeError(f"descending order on {dtype.simpleString()} is not supported")


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Order]) -> DataFrame:
    """Keep, for each key, the row that sorts first under ``order``.

    Remaining ties are broken by the row's other values, so the result is
    the same on every run. Rows with null keys form their own group, as in
    a ``GROUP BY``; filter them first if they must go.
    """
    keys = list(keys)
    fields, held = [], {}  # where the packed row holds each column, so that none is shuffled twice
    for i, o in enumerate(order):
        if o.descending or o.nulls_last:  # within a struct, nulls come first
            fields.append((F.col(o.column).isNull() if o.nulls_last else F.col(o.column).isNotNull()).alias(f"_n{i}"))
        fields.append(_ascending_key(df, o).alias(f"_k{i}"))
        if not o.descending:
            held.setdefault(o.column, f"_k{i}")
    for i, c in enumerate(c for c in df.columns if c not in keys and c not in held):
        fields.append(F.col(c).alias(f"_r{i}"))
        held[c] = f"_r{i}"
    best = df.groupBy(*keys).agg(F.min(F.struct(*fields)).alias("_best"))
    return best.select(*[F.col(c) if c in keys else F.col("_best")[held[c]].alias(c) for c in df.columns])


def latest_per_key(df: DataFrame, keys: Sequence[str], by: str,
                   tie_break: Sequence[Order] = ()) -> DataFrame:
    """The row with the greatest ``by`` per key (nulls last), then ``tie_break``."""
    return first_per_key(df, keys, [desc(by), *tie_break])


def one_per_key(df: DataFrame, keys: Sequence[str], tie_break: Sequence[Order]) -> DataFrame:
    """One row per key chosen by ``tie_break`` so the choice is repeatable."""
    return first_per_key(df, keys, tie_break)
