"""The product dimension's choice of one category pair per product, on small rows built here."""

from __future__ import annotations

from strata.plans.silver import choose_product_categories


def test_product_choice_sorts_no_whole_lines(spark):
    lines = [("7", "Tea", "b", "x"), ("3", "Tea", "b", "x"), ("3", "Tea", "a", "z"), (None, "Tea", "a", "a"), (None, "Nut", "c", None), (None, "Nut", None, "d")]
    raw = spark.createDataFrame(lines, "detalle_id string, producto string, categoria string, subcategoria string").selectExpr(
        "*", "'F1' factura", "'1' unidades", "'2.0' precio_unitario", "null oferta_id", "'s.csv' nombre_archivo", "current_timestamp() recibido")
    chosen = choose_product_categories(raw)
    assert sorted(map(tuple, chosen.collect())) == [("Nut", "C", None), ("Tea", "A", "Z")]
    plan = chosen._jdf.queryExecution().sparkPlan().toString()
    lowest_level = plan.splitlines()[-4:]
    assert any("HashAggregate" in line for line in plan.splitlines()) and not any("SortAggregate" in line for line in lowest_level)
