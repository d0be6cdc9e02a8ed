"""Results that must not depend on sizes, chain lengths, data placement or number spelling."""

from __future__ import annotations

from strata.plans import analytics, models
from strata.sources.documents import parse_documents


def test_long_chain_of_shared_documents_is_one_group(spark):
    rows = [(i, f"d{i + j}") for i in range(300) for j in (0, 1)] + [(900, "other"), (901, "00000000"), (902, "00000000")]
    found = analytics.customer_identity_components(spark.createDataFrame(rows, "cliente_id int, num_documento string"))
    assert {tuple(r) for r in found.collect()} == {(i, 0, 300) for i in range(300)}


def test_sample_does_not_depend_on_partitions(spark):
    fact = spark.range(4000).selectExpr("date'2024-01-01' as periodo", "int(id % 1500) as venta_id", "string(id % 700) as factura",
                                        "int(id % 50) as detalle_id", "double(id % 97) as subtotal")
    one, other = (sorted(map(tuple, analytics.sampled_monthly_sales(f, seed=3).collect()))
                  for f in (fact.coalesce(1), fact.repartition(7, "subtotal")))
    assert one == other and 300 < one[0][2] < 500


def test_uncategorised_products_get_a_prediction(spark):
    rows = [(i, f"{word} {i}", word.upper()) for i in range(1, 40) for word in [("leche", "jabon")[i % 2]]]
    rows += [(45, "leche 45", None)]
    found = {r.producto_id: r for r in models.product_category_classifier(
        spark.createDataFrame(rows, "producto_id long, producto string, categoria string")).collect()}
    assert found[45].actual is None and found[45].predicted == "LECHE" and found[5].actual == "JABON"


def test_documents_keep_number_spelling_and_reject_trailing_text(spark):
    """The documents are made up; some are deliberately broken."""
    texts = ['{"VentaID":1.50,"Estado":1e3}', '{"VentaID":7} xyz', '{"VentaID":1}{"VentaID":2}', '{"VentaID":1},{"VentaID":2}',
             '{"VentaID":NaN,"Estado":"1.0"}', '{"VentaID":5,"Estado":"a\\"b"}', "[1]", '{"VentaID":', "", None, "7", "{}"]
    rows, invalid = parse_documents(spark.createDataFrame([(t,) for t in texts], "d string"), "d", ["VentaID", "Estado"])
    assert [tuple(r) for r in rows.collect()] == [("1.50", "1e3"), ("NaN", "1.0"), ("5", 'a"b'), (None, None)]
    assert [r.d for r in invalid.collect()] == [texts[i] for i in (1, 2, 3, 6, 7, 8, 9, 10)]
