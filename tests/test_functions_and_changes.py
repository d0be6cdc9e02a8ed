"""Edge cases of the cleaning rules and of the table-change operators, on small rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.functions import (bucket, default_if_blank, document_type, file_stem, pad_document, parse_date,
                              proper_name, split_code, to_double, to_int)
from strata.operators.columns import month_starts, snake_case
from strata.operators.keys import assign_sequential_ids
from strata.operators.ranking import asc, desc, first_per_key


def one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v")).alias("o")).collect()]


def test_snake_case_names():
    assert [snake_case(n) for n in ("VentaID", "Cliente_Code", "HTTPCode", "FechaOrden")] == [
        "venta_id", "cliente_code", "httpcode", "fecha_orden"]


def test_month_window():
    assert month_starts("2025-01-31") == [dt.date(2024, 11, 1), dt.date(2024, 12, 1), dt.date(2025, 1, 1)]
    assert month_starts("2025-06-30") == [dt.date(2025, 4, 1), dt.date(2025, 5, 1), dt.date(2025, 6, 1)]
    with pytest.raises(ValueError):
        month_starts("30/06/2025")


def test_whole_numbers(spark):
    assert one(spark, to_int, [" 7 ", "x", "1.5", "3000000000", "-1", "", None, "007"]) == [
        7, None, None, None, -1, None, None, 7]


def test_decimals(spark):
    assert one(spark, to_double, ["3.90", "3,90", "", "NaN", " 12 ", None]) == [3.9, None, None, None, 12.0, None]


def test_dates(spark):
    assert one(spark, lambda c: parse_date(c, "yyyy-MM-dd"), ["2025-02-30", " 2025-02-28 ", "2025-2-28"]) == [
        None, dt.date(2025, 2, 28), None]
    assert one(spark, lambda c: parse_date(c, "dd/MM/yyyy"), ["31/02/2025", "5/6/2025", "05/06/2025"]) == [
        None, None, dt.date(2025, 6, 5)]
    assert one(spark, lambda c: parse_date(c, "dd-MM-yy"), ["05-06-98", "NaN", '"NaN"', " ", "31-02-25"]) == [
        dt.date(2098, 6, 5), None, None, None, None]


def test_seller_default(spark):
    assert one(spark, lambda c: default_if_blank(c, "No Identificado"), [None, "  ", " Ana "]) == [
        "No Identificado", "No Identificado", "Ana"]


def test_split_code(spark):
    rows = spark.createDataFrame([("1-2-3",), ("77",), ("154- 71380982",)], "c string")
    out = rows.select(*[e.alias(n) for e, n in zip(split_code("c"), ("a", "b"))]).collect()
    assert [(r.a, r.b) for r in out] == [("1", "3"), ("77", "77"), ("154", "71380982")]


def test_shipping_bucket(spark):
    assert one(spark, lambda c: bucket(c, [3, 7], ["a", "b", "c"]), [-1, 3, 4, 7, 8, None], "int") == [
        "a", "a", "b", "b", "c", None]


def test_documents(spark):
    assert one(spark, pad_document, ["123456", "", "123456789", "20123456789"]) == [
        "00123456", "00000000", "123456789", "20123456789"]
    assert one(spark, lambda c: pad_document(c, truncate=True), ["20123456789"]) == ["20123456"]
    assert one(spark, document_type, ["00123456", "10123456789", "20123456789", "123456789", None]) == [
        "DNI", "RUC10", "RUC20", None, None]


def test_names_and_files(spark):
    assert one(spark, proper_name, ["ana-maría o'NEIL ", "  GABRIELA  "]) == ["Ana-maría O'neil", "Gabriela"]
    assert one(spark, file_stem, ["a.b.csv", "tienda_sur.csv"]) == ["a", "tienda_sur"]


UPSERT_SCHEMA = "k int, v string"


def test_sequential_ids_are_dense_and_repeatable(spark):
    names = [f"p{i:04d}" for i in range(500)] + ["Á", "a", "Z"]
    df = spark.createDataFrame([(n,) for n in reversed(names)], "name string")
    for parts in (3, 7):
        got = {r.name: r.id for r in assign_sequential_ids(df.repartition(parts), ["name"], "id", start=10).collect()}
        assert sorted(got.values()) == list(range(10, 10 + len(names)))
        assert [n for n, _ in sorted(got.items(), key=lambda kv: kv[1])] == sorted(names)


def test_first_per_key_order_and_nulls(spark):
    df = spark.createDataFrame([(1, dt.date(2025, 1, 1), 5, "b"), (1, dt.date(2025, 1, 1), 9, "a"),
                                (1, None, 99, "z"), (2, None, 1, "x"), (2, None, None, "y")],
                               "k int, d date, id int, name string")
    got = {r.k: r.name for r in first_per_key(df, ["k"], [desc("d"), desc("id"), asc("name")]).collect()}
    assert got == {1: "a", 2: "x"}


def test_new_keys_are_numbered_after_the_largest_stored_key(spark):
    from strata.operators.keys import assign_keys
    stored = spark.createDataFrame([("b", 7), ("d", 2)], "name string, id long")
    rows = spark.createDataFrame([("a",), ("b",), ("c",), ("e",)], "name string")
    got = {r.name: r.id for r in assign_keys(rows, stored, "name", "id").collect()}
    assert got == {"a": 8, "c": 9, "e": 10}


def _merge_by_hand(target, source):
    src = {}
    for k, v in source:
        if k is not None:
            src[k] = v
    out = [(k, src[k]) if k is not None and k in src else (k, v) for k, v in target]
    target_keys = {k for k, _ in target if k is not None}
    out += [(k, v) for k, v in source if k is None or k not in target_keys]
    return sorted(out, key=repr)


def test_first_per_key_carries_each_column_once(spark):
    df = spark.createDataFrame([(1, None, "b"), (1, 5, "a"), (1, None, "a")], "k int, x int, y string")
    first = first_per_key(df, ["k"], [asc("x", nulls_last=False), asc("y", nulls_last=False)])
    assert [tuple(r) for r in first.collect()] == [(1, None, "a")]
    # The aggregate's packed row has two values, not each one twice.
    packed = first._jdf.queryExecution().optimizedPlan().toString().split("min(struct(")[1].split(")")[0]
    assert packed.count(",") == 3
