"""JSON purchase documents read with every field as text.

Each document is parsed once with a schema of nullable strings, so a number
arrives as written (``5`` gives ``'5'``, ``1.50`` gives ``'1.50'``) and a nested object as its
compact JSON text. Documents that are not one JSON object (truncated text, a
bare array or string, text after the object) go to a quarantine instead of
the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.columns import snake_case

# Bare numbers, NaN and Infinity where a value may stand, and quoted strings, which are skipped. Spark would spell such
# values anew when it turns them into text.
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_BARE = (r"(?<![\w.+-])(?:NaN|[+-]?Infinity|-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=\s*[,}\]])")
_RESPELLED = r"[:\[,]\s*(?:NaN|[+-]?Infinity|-0|-?[0-9]+(?:\.|[eE]))"
_EDGE, BARE = "\ue000", "\ue001"  # characters for private use


def quote_bare_values(doc: Column) -> Column:
    """Turn bare numbers, NaN and Infinity into strings that start with ``BARE``, so that parsing keeps their spelling."""
    found = F.regexp_replace(doc, f"({_STRING})|({_BARE})", f"$1{_EDGE}$2{_EDGE}")
    return F.regexp_replace(F.replace(found, F.lit(_EDGE * 2), F.lit("")), f"{_EDGE}([^{_EDGE}]+){_EDGE}", f'"{BARE}$1"')


def _as_written(value: Column) -> Column:
    """Take the mark off a bare value, and the quotes too inside an object's text."""
    return F.replace(F.regexp_replace(value, f'"{BARE}([^"]*)"', "$1"), F.lit(BARE), F.lit(""))


def discover_fields(df: DataFrame, doc_col: str) -> list[str]:
    """Top-level keys found in any document, in first-seen-name order.

    Runs as one distributed distinct over the keys; only the key names,
    bounded by the schema's width, reach the driver.
    """
    keys = (df.select(F.explode(F.json_object_keys(F.regexp_replace(doc_col, r"\bNaN\b", "null"))).alias("k"))
            .distinct().orderBy("k").collect())
    return [r["k"] for r in keys]


def parse_documents(df: DataFrame, doc_col: str, fields: Sequence[str],
                    keep: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into (parsed rows, invalid documents).

    Parsed rows have one snake-case text column per field, plus ``keep``
    columns carried over; invalid rows keep ``doc_col`` and ``keep``.
    """
    schema = T.ArrayType(T.StructType([T.StructField(f, T.StringType(), True) for f in fields]))
    doc = F.col(doc_col)
    respelled = doc.rlike(_RESPELLED)
    kept = F.when(respelled, quote_bare_values(doc)).otherwise(doc)
    # As the only element of an array, a document is read to its end: text after the object makes the array invalid.
    read = F.struct(F.from_json(F.concat(F.lit("["), kept, F.lit("]")), schema).alias("j"), respelled.alias("marked"))
    # Exploding one element keeps Spark from moving the filters below the parser, which would parse a document once for each use.
    parsed = df.select(doc.alias("_doc"), *keep, F.explode_outer(F.array(read)).alias("_read")).select(
        "_doc", *keep, F.col("_read.j").alias("_j"), F.col("_read.marked").alias("_marked"))
    valid = F.coalesce((F.size("_j") == 1) & F.col("_j")[0].isNotNull() & F.col("_doc").rlike(r"^\s*\{"), F.lit(False))
    value = lambda f: F.col("_j")[0][f]
    rows = parsed.where(valid).select(
        *[F.when(F.col("_marked"), _as_written(value(f))).otherwise(value(f)).alias(snake_case(f)) for f in fields], *keep)
    return rows, parsed.where(~valid).select(F.col("_doc").alias(doc_col), *keep)
