"""Landing files read back exactly: delimited text, mixed headers, JSON as text."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest

from strata.operators.columns import parse_as_of
from strata.plans import bronze
from strata.sources import RawSources, parse_documents, read_delimited, read_delimited_files, read_json_text
from strata.sources.files import array_elements, file_headers


def _write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_delimited_keeps_text_and_padding(spark):
    folder = tempfile.mkdtemp(prefix="strata-csv-")
    _write(folder, "Presencial.csv", "VentaID;Factura;Subtotal\n007; fp-1 ;1,50\n8;FP-2;\n")
    rows = read_delimited(spark, os.path.join(folder, "Presencial.csv"), sep=";").collect()
    assert [tuple(r) for r in rows] == [("007", " fp-1 ", "1,50"), ("8", "FP-2", None)]


def test_mixed_headers_align_by_name(spark):
    folder = tempfile.mkdtemp(prefix="strata-lines-")
    _write(folder, "tienda_sur.csv", "k|v|w\n1|a|x\n2|b|y\n")
    _write(folder, "tienda.express.csv", "k|w\n3|z\n")
    headers = {os.path.basename(file): header for file, header in file_headers(spark, folder).items()}
    assert headers == {"tienda_sur.csv": "k|v|w", "tienda.express.csv": "k|w"}
    got = sorted(tuple(r) for r in read_delimited_files(spark, folder, sep="|").select(
        "k", "v", "w", "nombre_archivo").collect())
    assert got == [("1", "a", "x", "tienda_sur.csv"), ("2", "b", "y", "tienda_sur.csv"),
                   ("3", None, "z", "tienda.express.csv")]


def test_json_fields_arrive_as_text(spark):
    folder = tempfile.mkdtemp(prefix="strata-json-")
    docs = [{"VentaID": 1, "Factura": "007", "Direccion": {"x": 1}}, {"VentaID": "2", "Estado": 1.5}]
    path = _write(folder, "Online.json", json.dumps(docs))
    rows = read_json_text(spark, path).collect()
    by_id = {r["VentaID"]: r for r in rows}
    assert by_id["1"]["Factura"] == "007" and json.loads(by_id["1"]["Direccion"]) == {"x": 1}
    assert by_id["2"]["Estado"] == "1.5"


def test_documents_split_valid_and_invalid(spark):
    # Made-up documents, one truncated on purpose, for this test.
    df = spark.createDataFrame([('{"VentaID":5,"FechaEnvio":NaN}',), ('{"VentaID":"6","FechaEnvio":"\\"NaN\\""}',),
                                ('{"VentaID":7,"Fecha',), ('[1,2]',)], "documento string")
    rows, invalid = parse_documents(df, "documento", ["VentaID", "FechaEnvio"])
    assert sorted(tuple(r) for r in rows.collect()) == [("5", "NaN"), ("6", '"NaN"')]
    assert invalid.count() == 2


def test_numbers_keep_their_spelling_at_any_depth(spark):
    # Made-up documents for this test.
    docs = ['{"A":{"a":1.50,"b":1e3,"s":"x: 2.50, {\\"y\\":3.0}"},"B":2.5}', '{"Extra":{"B":2.50},"B":2.5}', '{"A":[1.50,NaN,-0],"B":1E+5 }',
            '{"A":01,"B":1.5}', '{"A":1.5', '{5.0:1}']
    rows, invalid = parse_documents(spark.createDataFrame([(d,) for d in docs], "documento string"), "documento", ["A", "B"])
    assert {tuple(r) for r in rows.collect()} == {
        ('{"a":1.50,"b":1e3,"s":"x: 2.50, {\\"y\\":3.0}"}', "2.5"), (None, "2.5"), ("[1.50,NaN,-0]", "1E+5")}
    assert {r.documento for r in invalid.collect()} == set(docs[3:])


def test_reference_dates_are_written_in_full():
    assert parse_as_of(" 2025-06-03 ") == dt.date(2025, 6, 3)
    for text in ("2025-6-3", "03/06/2025", "2025-02-30", "20250603", ""):
        with pytest.raises(ValueError):
            parse_as_of(text)


def test_document_fields_are_discovered(spark):
    # Made-up documents for this test; one has a bare NaN, one is not JSON.
    df = spark.createDataFrame([('{"VentaID":1,"Estado":NaN}',), ('{"Factura":"F-1","VentaID":"2"}',), ('oops',)],
                               "documento string")
    from strata.sources import discover_fields
    assert discover_fields(df, "documento") == ["Estado", "Factura", "VentaID"]


def test_array_elements_keep_their_spelling():
    assert array_elements(' [ {"a": 1.50} ,\n{"b":[1,{"c":"]"}], "d":NaN}] ') == ['{"a": 1.50}', '{"b":[1,{"c":"]"}], "d":NaN}']
    assert array_elements("[]") == [] == array_elements(" [ ]\n")
    for broken in ('[{"a":1},{"b":', '[{"a":1}', '[{"a":1},]', '[{"a":1}] x', '{"a":1}', ""):
        assert array_elements(broken) == [broken]


def test_delivered_files_give_raw_rows(spark):
    # Made-up purchases and lines for this test; one JSON file is cut off on purpose.
    folder = tempfile.mkdtemp(prefix="strata-delivered-")
    for name in ("online", "tiendas"):
        os.mkdir(os.path.join(folder, name))
    head = "Factura;VentaID;FechaOrden;FechaEntrega;FechaEnvio;Estado;ClienteCode;TipoCliente;Nombres;Apellidos;Vendedor;Departamento;MetodoPago;Subtotal"
    _write(folder, "Presencial.csv", head + '\n F-1 ;007;2025-01-02;;"""NaN""";5;1-2;Persona;Ana;"";;Lima;;"1;5"\n')
    _write(folder, "online/a.json", '[{"VentaID":1.50,"Factura":"F-2"}]')
    _write(folder, "online/b.json", '[{"VentaID":3,"Fact')
    _write(folder, "tiendas/sur.csv", "DetalleID|Factura|Categoria|Subcategoria|Producto|Unidades|PrecioUnitario\n1|F-1|A|B|Pan|2|1.0\n")
    _write(folder, "tiendas/norte.csv", "OfertaID|DetalleID|Factura|Categoria|Subcategoria|Producto|Unidades|PrecioUnitario\n9|2|F-2|A|B|Pan|2|1.0\n")
    sources = RawSources.from_files(spark, *(os.path.join(folder, n) for n in ("Presencial.csv", "online", "tiendas")))
    purchases, lines, invalid = bronze.ingest(sources)
    rows = {r["tipo_compra"]: r for r in purchases.collect()}
    shop = rows["Presencial"]
    assert (shop["factura"], shop["venta_id"], shop["fecha_envio"], shop["apellidos"], shop["vendedor"], shop["subtotal"]) == (
        " F-1 ", "007", '"NaN"', "", None, "1;5")
    assert rows["Online"]["venta_id"] == "1.50" and rows["Online"]["recibido"] is not None
    assert sorted((r["detalle_id"], r["oferta_id"], r["nombre_archivo"]) for r in lines.collect()) == [
        ("1", None, "sur.csv"), ("2", "9", "norte.csv")]
    assert [r["documento"] for r in invalid.collect()] == ['[{"VentaID":3,"Fact']


def test_documents_are_parsed_once(spark):
    rows, invalid = parse_documents(spark.createDataFrame([('{"A":1}',)], "documento string"), "documento", ["A", "B"])
    for result in (rows, invalid):
        assert result._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1
