"""Scalar cleaning rules for raw purchase and line text.

Trimming removes leading and trailing spaces only (tabs stay), as Spark's
``trim`` does. Reads are lenient by default: text that does not match the
expected shape becomes null instead of failing the job; ``strict=True``
makes the same reads raise on bad input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT_TEXT = r"^[+-]?[0-9]+$"
_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# Exact shapes of the date formats the sources use, checked before parsing so
# that unpadded days or months (5/6/2025) are rejected rather than guessed.
_DATE_SHAPES = {
    "yyyy-MM-dd": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$",
    "dd/MM/yyyy": r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$",
    "dd-MM-yy": r"^[0-9]{2}-[0-9]{2}-[0-9]{2}$",
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_int(c: Column | str, strict: bool = False) -> Column:
    """Trimmed text read as a whole number in INT range, else null.

    ``'1.5'``, ``''`` and out-of-range values give null; ``'-1'`` gives -1.
    With ``strict=True`` a present value that cannot be read raises.
    """
    t = F.trim(_col(c))
    if strict:
        return F.when(t.isNull(), F.lit(None).cast("int")).otherwise(t.cast("int"))
    return F.when(t.rlike(_INT_TEXT), t.try_cast("int"))


def to_double(c: Column | str, strict: bool = False) -> Column:
    """Trimmed text read as a decimal number with a point, else null.

    A decimal comma (``'3,90'``), ``NaN`` and exponents give null.
    """
    t = F.trim(_col(c))
    if strict:
        return F.when(t.isNull(), F.lit(None).cast("double")).otherwise(t.cast("double"))
    return F.when(t.rlike(_DECIMAL_TEXT), t.try_cast("double"))


def parse_date(c: Column | str, fmt: str, strict: bool = False) -> Column:
    """Trimmed text parsed with ``fmt``; it must match exactly and exist.

    ``2025-02-30`` and ``5/6/2025`` (for ``dd/MM/yyyy``) give null.
    """
    t = F.trim(_col(c))
    if fmt == "dd-MM-yy":
        return parse_two_digit_year_date(t, strict=strict)
    parsed = F.to_date(t, fmt) if strict else F.try_to_date(t, fmt)
    shape = _DATE_SHAPES.get(fmt)
    return F.when(t.rlike(shape), parsed) if shape else parsed


def parse_two_digit_year_date(c: Column | str, strict: bool = False) -> Column:
    """``dd-MM-yy`` with the year read as 2000-2099; invalid days give null."""
    t = F.trim(_col(c))
    iso = F.concat(F.lit("20"), F.substring(t, 7, 2), F.lit("-"),
                   F.substring(t, 4, 2), F.lit("-"), F.substring(t, 1, 2))
    parsed = F.to_date(iso, "yyyy-MM-dd") if strict else F.try_to_date(iso, "yyyy-MM-dd")
    return F.when(t.rlike(_DATE_SHAPES["dd-MM-yy"]), parsed)


def null_if_in(c: Column | str, sentinels: Sequence[str]) -> Column:
    """Trimmed text, or null when it equals one of ``sentinels`` (case-sensitive)."""
    t = F.trim(_col(c))
    return F.when(~t.isin(list(sentinels)), t)


def clean_text(c: Column | str) -> Column:
    """Trim spaces, keep case."""
    return F.trim(_col(c))


def clean_code(c: Column | str) -> Column:
    """Trim and upper-case: invoice numbers, customer types, categories."""
    return F.upper(F.trim(_col(c)))


def default_if_blank(c: Column | str, default: str) -> Column:
    """Trimmed text, or ``default`` when null or empty after trimming."""
    return F.coalesce(F.nullif(F.trim(_col(c)), F.lit("")), F.lit(default))


def split_code(c: Column | str, sep: str = "-") -> tuple[Column, Column]:
    """Split ``<id>-<document>``: the text before the first ``sep`` and the
    trimmed text after the last one; without ``sep`` both are the whole value."""
    col = _col(c)
    return F.substring_index(col, sep, 1), F.trim(F.substring_index(col, sep, -1))


def days_between(start: Column | str, end: Column | str, only_if: Column) -> Column:
    """``end - start`` in days where ``only_if`` holds, else null; may be negative."""
    return F.when(only_if, F.datediff(_col(end), _col(start)))


def bucket(c: Column | str, upper_bounds: Sequence[int], labels: Sequence[str]) -> Column:
    """Label of the first inclusive upper bound the value is at or below;
    values above every bound take the last label; null stays null."""
    if len(labels) != len(upper_bounds) + 1:
        raise ValueError("need one more label than bounds")
    col = _col(c)
    expr = None
    for bound, label in zip(upper_bounds, labels):
        expr = F.when(col <= bound, F.lit(label)) if expr is None else expr.when(col <= bound, F.lit(label))
    expr = expr.otherwise(F.lit(labels[-1]))
    return F.when(col.isNotNull(), expr)


def month_start(c: Column | str) -> Column:
    """First day of the date's month."""
    return F.trunc(_col(c), "month")


def pad_document(c: Column | str, width: int = 8, truncate: bool = False) -> Column:
    """Trimmed document left-padded with ``0`` to ``width`` characters.

    Longer values are kept whole unless ``truncate`` is set, in which case
    they are cut to ``width`` characters (the original handling).
    """
    t = F.trim(_col(c))
    padded = F.lpad(t, width, "0")
    if truncate:
        return padded
    return F.when(F.length(t) >= width, t).otherwise(padded)


def document_type(c: Column | str) -> Column:
    """``DNI`` for 8 characters; ``RUC10``/``RUC20`` for 11 starting 10/20."""
    col = _col(c)
    n = F.length(col)
    prefix = F.substring(col, 1, 2)
    return (F.when(n == 8, F.lit("DNI"))
            .when((n == 11) & (prefix == "10"), F.lit("RUC10"))
            .when((n == 11) & (prefix == "20"), F.lit("RUC20")))


def proper_name(c: Column | str) -> Column:
    """Upper-case the first letter of each space-separated word, lower-case
    the rest, then trim: ``o'NEIL`` gives ``O'neil``."""
    return F.trim(F.initcap(_col(c)))


def full_name(first: Column | str, last: Column | str) -> Column:
    """``first`` + one space + ``last``; null when either part is null."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def line_subtotal(units: Column | str, price: Column | str) -> Column:
    """Units times unit price, unrounded; null when either is null."""
    return _col(units).cast("double") * _col(price)


def file_stem(c: Column | str) -> Column:
    """Text of a file name before its first dot: ``tienda.express.csv`` gives ``tienda``."""
    return F.substring_index(_col(c), ".", 1)


def round_money(c: Column | str, scale: int = 2) -> Column:
    """Round half-up to ``scale`` decimals (applied after summing)."""
    return F.round(_col(c), scale)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))
