"""Whole loads into a scratch warehouse: reported figures, views, repeatability, argument checks."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from strata.plans import bronze, jobs, loads
from strata.sinks.warehouse import SchemaMismatchError, Warehouse
from strata.sources.landing import RawSources
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def loaded(spark, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "loads-wh"), "strata_loads")
    report = loads.historical_load(wh, jobs.sources(spark, data_dir("sf0.001")), jobs.LOAD_AT).collect()
    return wh, report


def _rows(df, drop=("fecha_actualizacion", "fecha_carga")):
    return sorted((tuple(r) for r in df.select(*[c for c in df.columns if c not in drop]).collect()), key=repr)


def test_report_figures_match_stored_tables(spark, loaded):
    wh, report = loaded
    assert report and report[0]["periodo"] is None or report == sorted(report, key=lambda r: r["periodo"])
    figures = {(r["paso"], r["tabla"], r["medida"]): r["valor"] for r in wh.read("registro_cargas").collect()}
    for table in ("bronze_compras", "bronze_detalles", "silver_compras", "silver_clientes", "silver_productos",
                  "silver_detalles", "gold_fact_compras"):
        step = table.split("_")[0]
        assert figures[(step, table, "filas")] == wh.read(table).count()
    typed = wh.read("bronze_detalles").where(
        F.trim("detalle_id").rlike(r"^[+-]?[0-9]+$").isNull() | ~F.trim("detalle_id").rlike(r"^[+-]?[0-9]+$"))
    assert figures[("silver", None, "descartadas_detalle_id")] == typed.count()


def test_views_follow_the_tables(spark, loaded):
    wh, _ = loaded
    view = wh.read_view("gold_dim_productos")
    assert view.columns == ["producto_id", "producto", "categoria", "subcategoria"]
    assert _rows(view) == _rows(wh.read("silver_productos"))
    assert wh.read_view("gold_dim_clientes").count() == wh.read("silver_clientes").count()


def test_second_full_load_changes_only_audit_times(spark, loaded):
    wh, _ = loaded
    before = {t: _rows(wh.read(t)) for t in ("silver_clientes", "silver_productos", "gold_fact_compras")}
    loads.historical_load(wh, jobs.sources(spark, data_dir("sf0.001")), jobs.LOAD_AT.replace(hour=5))
    assert {t: _rows(wh.read(t)) for t in before} == before


def test_bad_arguments_fail_before_work(spark, loaded):
    wh, _ = loaded
    src = jobs.sources(spark, data_dir("sf0.001"))
    with pytest.raises(ValueError):
        loads.run_load(wh, src, mode="semanal")
    with pytest.raises(ValueError):
        loads.run_load(wh, src, mode=" Historico ", as_of="30/06/2025")
    with pytest.raises(SchemaMismatchError):
        wh.reload("silver_clientes", wh.read("silver_productos"))


def test_incremental_load_parses_documents_once_for_its_plan(spark, loaded, monkeypatch):
    class Planned(Exception):
        pass

    def planned(wh, as_of, at, raw):
        assert "from_json" not in raw[0]._jdf.queryExecution().toString()
        raise Planned

    monkeypatch.setattr(loads, "plan_incremental", planned)
    with pytest.raises(Planned):
        loads.incremental_load(loaded[0], jobs.sources(spark, data_dir("sf0.001")), "2025-06-30", jobs.LOAD_AT)


class _StopsHalfWay(Warehouse):
    """A warehouse whose process ends once it has written one table."""

    def __init__(self, base: Warehouse, table: str):
        super().__init__(base.spark, base.root, base.database)
        self.stops_at = table

    def _write(self, table, df, months=None, add=False):
        written = super()._write(table, df, months, add)
        if table == self.stops_at:
            raise KeyboardInterrupt
        return written


def _tables(wh, drop=()):
    return {t: _rows(wh.read(t), drop) for t in wh.tables}


def test_replaced_months_leave_the_others(spark, loaded):
    wh, _ = loaded
    before = wh.read("gold_fact_compras").collect()
    new = spark.createDataFrame([r for r in before if r.periodo is None or r.periodo.year == 2024][:50], wh.schema("gold_fact_compras"))
    months = [None, *{r.periodo for r in before if r.periodo and r.periodo.year == 2024}]
    wh.replace_partitions("gold_fact_compras", new, months)
    want = [r for r in before if r.periodo not in months] + new.collect()
    assert _rows(wh.read("gold_fact_compras"), ()) == sorted(map(tuple, want), key=repr)
    wh.roll_back()
    assert _rows(wh.read("gold_fact_compras"), ()) == sorted(map(tuple, before), key=repr)


def test_stopped_loads_change_nothing(spark, scratch):
    src, name = jobs.sources(spark, data_dir("sf0.001")), "strata_stop"
    wh = Warehouse(spark, os.path.join(scratch, name), name)
    loads.historical_load(wh, src.landed_before(jobs.LATEST_BATCH_START), jobs.LATEST_BATCH_START)
    before = _tables(wh)
    for stopped_load in (loads.historical_load, lambda w, s, at: loads.incremental_load(w, s, "2025-06-30", at)):
        with pytest.raises(KeyboardInterrupt):
            stopped_load(_StopsHalfWay(wh, "gold_fact_compras"), src, jobs.LOAD_AT)
        assert _tables(wh) == before
        later = Warehouse(spark, wh.root, f"{name}_later")  # as another session finds the tables
        later.create_tables()
        assert _tables(later) == before
    loads.incremental_load(wh, src, "2025-06-30", jobs.LOAD_AT)
    straight = Warehouse(spark, os.path.join(scratch, f"{name}_straight"), f"{name}_straight")
    loads.historical_load(straight, src.landed_before(jobs.LATEST_BATCH_START), jobs.LATEST_BATCH_START)
    loads.incremental_load(straight, src, "2025-06-30", jobs.LOAD_AT)
    assert _tables(wh) == _tables(straight)


def test_undone_loads_leave_no_trace(spark, scratch):
    """A bad load is undone after the landing files of the load before it have been replaced."""
    src = jobs.sources(spark, data_dir("sf0.001"))
    early = src.landed_before(jobs.LATEST_BATCH_START)
    landing = os.path.join(scratch, "undone-landing")
    for table, rows in (("compras_presencial", early.in_person), ("compras_online", early.online), ("detalles_tienda", early.lines)):
        rows.write.parquet(f"{landing}/{table}.parquet")
    wh = Warehouse(spark, os.path.join(scratch, "undone"), "strata_undone")
    with pytest.raises(ValueError):
        wh.roll_back()
    loads.historical_load(wh, RawSources.from_dir(spark, landing), jobs.LATEST_BATCH_START)
    first, view = _tables(wh), _rows(wh.read_view("gold_dim_productos"))
    # Made-up bad files: prices without a decimal point and new product names that shift all keys.
    bad = src.lines.withColumns({"precio_unitario": F.lit("100"), "producto": F.concat(F.lit("*"), "producto")})
    bad.write.mode("overwrite").parquet(f"{landing}/detalles_tienda.parquet")
    loads.historical_load(wh, RawSources.from_dir(spark, landing), jobs.LOAD_AT)
    assert _tables(wh) != first
    wh.roll_back()
    assert _tables(wh) == first and _rows(wh.read_view("gold_dim_productos")) == view
    loads.incremental_load(wh, src, "2025-06-30", jobs.LOAD_AT)
    after_next = _tables(wh)
    wh.reload("silver_productos", wh.read("silver_productos").limit(1))
    wh.roll_back()
    assert _tables(wh) == after_next
    wh.roll_back()
    assert _tables(wh) == first
    clean = Warehouse(spark, os.path.join(scratch, "undone-clean"), "strata_undone_clean")
    loads.historical_load(clean, early, jobs.LATEST_BATCH_START)
    loads.incremental_load(clean, src, "2025-06-30", jobs.LOAD_AT)
    assert _tables(clean) == after_next
    wh.roll_back()
    assert wh.read("gold_fact_compras").isEmpty()


def test_late_rows_rewrite_only_the_months_they_change(spark, scratch):
    folder = data_dir("sf0.001")
    src = jobs.sources(spark, folder)
    wh = Warehouse(spark, os.path.join(scratch, "late"), "strata_late")
    loads.historical_load(wh, src.landed_before(jobs.LATEST_BATCH_START), jobs.LATEST_BATCH_START)
    old_keys = {r.producto: r.producto_id for r in wh.read("silver_productos").collect()}
    old_rows = Counter(r.periodo for r in wh.read("gold_fact_compras").collect())
    months = loads.backfill_late_rows(wh, src, jobs.LOAD_AT)
    named = lambda fact, products: fact.join(products.select("producto_id", "producto"), "producto_id").drop("producto_id")
    full = named(jobs.sales_fact(spark, folder), jobs.build_products(spark, folder))
    stored = named(wh.read("gold_fact_compras"), wh.read("silver_productos"))
    assert _rows(stored) == _rows(full)
    new_rows = Counter(r.periodo for r in stored.collect())
    assert set(months) == {m for m in new_rows if new_rows[m] > old_rows[m]} and set(new_rows) - set(months)
    times = {r.periodo: r.fecha_actualizacion for r in stored.collect()}
    early = min(times.values())
    assert all((times[m] > early) == (m in months) for m in times)
    new_keys = {r.producto: r.producto_id for r in wh.read("silver_productos").collect()}
    assert old_keys.items() <= new_keys.items() and len(set(new_keys.values())) == len(new_keys)
    states = wh.states()
    assert loads.backfill_late_rows(wh, src, jobs.LOAD_AT.replace(hour=4)) == [] and wh.states() == states


def _deliver(src, landing, days):
    """Write the landing rows of ``days`` as one file for each day and name."""
    for folder, rows in (("compras_presencial", src.in_person.withColumn("archivo", F.lit("tienda"))),
                         ("compras_online", src.online.withColumn("archivo", F.lit("web"))), ("detalles_tienda", src.lines)):
        day = F.to_date("recibido")
        rows.withColumn("landing_day", day).where(day.isin(days)).repartition("landing_day", "archivo").write.mode("append").partitionBy(
            "landing_day", "archivo").parquet(f"{landing}/{folder}")


def test_every_landing_file_is_loaded_once(spark, scratch):
    src, landing = jobs.sources(spark, data_dir("sf0.001")), os.path.join(scratch, "daily-files")
    days = sorted(r[0] for r in src.lines.select(F.to_date("recibido")).distinct().collect())[-12:]
    wh = Warehouse(spark, os.path.join(scratch, "files"), "strata_files")
    _deliver(src, landing, days[:5])
    first = {tuple(r) for r in loads.load_new_files(wh, landing, jobs.LATEST_BATCH_START).collect()}
    _deliver(src, landing, days[5:])
    with pytest.raises(KeyboardInterrupt):
        loads.load_new_files(_StopsHalfWay(wh, "bronze_detalles"), landing, jobs.LOAD_AT)
    assert {r.archivo for r in wh.read("registro_archivos").collect() if r.landing_day in days[5:]} <= {"tienda", "web"}
    files = {tuple(r) for r in loads.load_new_files(wh, landing, jobs.LOAD_AT).collect()}
    assert first < files and len(files) == len({f[:3] for f in files})
    states = wh.states()
    loads.load_new_files(wh, landing, jobs.LOAD_AT)
    assert wh.states() == states
    of_days = lambda df: df.where(F.to_date("recibido").isin(days))
    purchases, lines, invalid = bronze.ingest(RawSources(of_days(src.in_person), of_days(src.online), of_days(src.lines)))
    for table, rows in (("bronze_compras", purchases), ("bronze_detalles", lines), ("bronze_documentos_invalidos", invalid)):
        assert _rows(wh.read(table)) == _rows(rows), table
    names = Counter(r.nombre_archivo for r in lines.collect())
    counted = Counter()
    for table, name, _, rows, _ in files:
        counted[name] += rows if table == "bronze_detalles" else 0
    assert +counted == names
    wh.reload("bronze_detalles", lines.limit(3).select(*wh.read("bronze_detalles").columns))
    assert wh.read("bronze_detalles").count() == 3
