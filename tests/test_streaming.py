"""Streaming jobs on small landing files built here: restarts neither lose nor repeat rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from strata.streaming import state

LINE_SCHEMA = ("detalle_id string, factura string, categoria string, subcategoria string, producto string, "
               "unidades string, precio_unitario string, oferta_id string, archivo string, recibido timestamp")


def _line(i, day, hour=0, factura="F-1", producto="Agua 1L"):
    # Made-up invoice lines for the test.
    return (i, factura, "Bebidas", "Aguas", producto, "2", "1.50", None, "tienda_sur.csv",
            dt.datetime(2025, 6, day, hour, 0, 0))


def _land(spark, folder, name, rows):
    spark.createDataFrame(rows, LINE_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, name))


def _stream(spark, folder):
    schema = spark.createDataFrame([], LINE_SCHEMA).schema
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").parquet(folder))


def test_dedupe_keeps_first_copy_and_quarantines_missing_ids(spark):
    root = tempfile.mkdtemp(prefix="strata-dedupe-")
    src, out, bad, ckpt = (os.path.join(root, n) for n in ("landing", "lines", "quarantine", "ckpt"))
    _land(spark, src, "d1", [_line("1", 1, 5, factura="B"), _line("1", 1, 5, factura="A"), _line("x", 1)])
    state.dedupe_lines(_stream(spark, src), out, bad, ckpt).awaitTermination()
    _land(spark, src, "d2", [_line("1", 2, factura="0"), _line("2", 2)])
    state.dedupe_lines(_stream(spark, src), out, bad, ckpt).awaitTermination()
    got = {r["detalle_id"]: r["factura"] for r in spark.read.parquet(out).collect()}
    assert got == {1: "A", 2: "F-1"}
    assert spark.read.parquet(bad).count() == 1


def test_stopped_replacement_is_finished_from_the_rows_put_aside(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="strata-replace-"), "table")
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (3, "a")], "id int, part string")
    rows.where("id = 3").write.partitionBy("part").parquet(path)  # the table as a stopped replacement left it
    rows.write.parquet(f"{path}_pending/7-0")

    def fails():
        raise AssertionError("the half-replaced table was read")

    state._replace_partitions(spark, path, "part", 7, fails)
    assert sorted(r["id"] for r in spark.read.parquet(path).collect()) == [1, 2, 3]
    state._replace_partitions(spark, path, "part", 8, lambda: rows.where("id = 2"))
    assert sorted(r["id"] for r in spark.read.parquet(path).collect()) == [1, 2, 3]
    assert not os.path.exists(f"{path}_pending/8-0")
