"""Incremental loads against merge rules written out in Python over rows that DuckDB derives from the landing tables."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from strata.plans import jobs, loads, reference_sql
from strata.sinks.warehouse import Warehouse
from tests.compare import LANDING_TABLES, duck_rows, normalise
from tests.conftest import data_dir

WINDOW = [dt.date(2025, 4, 1), dt.date(2025, 5, 1), dt.date(2025, 6, 1)]
TABLES = ("silver_clientes", "silver_productos", "silver_detalles", "silver_compras", "gold_fact_compras")
AUDIT = ("fecha_actualizacion", "fecha_carga")


def _derived(folder: str) -> dict[str, list[dict]]:
    base = (reference_sql.statement("build_sales_fact")).rsplit("SELECT", 1)[0]
    out = {}
    for table in TABLES:
        columns, rows = duck_rows(folder, f"{base} SELECT * FROM {'fact' if table == 'gold_fact_compras' else table}")
        out[table] = [{c: v for c, v in zip(columns, row) if c not in AUDIT} for row in rows]
    return out


def _upserted(stored: list[dict], source: list[dict], key: str) -> list[dict]:
    """Stored rows take the source's values; source rows with other keys, and those without a key, are added."""
    by_key = {r[key]: r for r in source if r[key] is not None}
    known = {r[key] for r in stored}
    return [by_key.get(r[key], r) for r in stored] + [r for r in source if r[key] is None or r[key] not in known]


def _expected(prior: dict, full: dict) -> dict[str, list[dict]]:
    keys = {p["producto"]: p["producto_id"] for p in prior["silver_productos"]}
    for name in sorted(p["producto"] for p in full["silver_productos"] if p["producto"] not in keys):
        keys[name] = max(keys.values()) + 1
    products = [p | {"producto_id": keys[p["producto"]]} for p in full["silver_productos"]]
    lines = _upserted(prior["silver_detalles"], [d | {"producto_id": keys[d["producto"]]} for d in full["silver_detalles"]], "detalle_id")
    window = [p for p in full["silver_compras"] if p["periodo"] in WINDOW]
    of_invoice = defaultdict(list)
    for line in lines:
        of_invoice[line["factura"]].append(line)
    columns = list(full["gold_fact_compras"][0])
    facts = [{c: (line if c in ("detalle_id", "producto_id", "unidades", "subtotal") else p)[c] for c in columns}
             for p in window if p["factura"] is not None for line in of_invoice[p["factura"]]]
    return {"silver_clientes": _upserted(prior["silver_clientes"], full["silver_clientes"], "cliente_id"),
            "silver_productos": products, "silver_detalles": lines,
            "silver_compras": [p for p in prior["silver_compras"] if p["periodo"] not in WINDOW] + window,
            "gold_fact_compras": _upserted(prior["gold_fact_compras"], facts, "detalle_id")}


def _stored(wh: Warehouse) -> dict[str, list[dict]]:
    return {t: [{c: v for c, v in r.asDict().items() if c not in AUDIT} for r in wh.read(t).collect()] for t in TABLES}


def _same(got: list[dict], want: list[dict]) -> bool:
    columns = sorted(want[0])
    return normalise([[r[c] for c in columns] for r in got]) == normalise([[r[c] for c in columns] for r in want])


@pytest.fixture(scope="module")
def case(spark, scratch):
    """A stored earlier load, all sources, and what the tables must hold after an incremental load."""
    folder, early = data_dir("sf0.001"), os.path.join(scratch, "early-landing")
    os.makedirs(early)
    for table in LANDING_TABLES:
        duckdb.sql(f"SET TimeZone = 'UTC'; COPY (SELECT * FROM '{folder}/{table}.parquet' WHERE recibido < '2025-06-01 00:00:00+00') "
                   f"TO '{early}/{table}.parquet'")
    src = jobs.sources(spark, folder)
    wh = Warehouse(spark, os.path.join(scratch, "rules"), "strata_rules")
    loads.historical_load(wh, src.landed_before(jobs.LATEST_BATCH_START), jobs.LATEST_BATCH_START)
    return wh, src, _expected(_derived(early), _derived(folder))


def _plain_changes(before: list[dict], after: list[dict], key: str) -> dict:
    groups = defaultdict(lambda: ([], []))
    for side, rows in enumerate((before, after)):
        for r in rows:
            groups[r[key]][side].append(r)
    out = {}
    for value, (old, new) in groups.items():
        counted = lambda rows, cs: Counter(tuple(r[c] for c in cs) for r in rows)
        columns = sorted(set((old or new)[0]) - {key})
        if counted(old, columns) != counted(new, columns):
            changed = [c for c in columns if counted(old, [c]) != counted(new, [c])] if old and new else None
            out[value] = ("changed" if old and new else "removed" if old else "inserted", len(old), len(new), changed)
    return out


def test_single_steps_follow_the_merge_rules(case):
    wh, src, want = case
    loads.bronze_refresh(wh, src, jobs.LOAD_AT)
    loads.upsert_customers(wh, jobs.LOAD_AT)
    loads.upsert_products(wh, jobs.LOAD_AT)
    loads.upsert_lines(wh, jobs.LOAD_AT)
    loads.replace_purchase_months(wh, "2025-06-30", jobs.LOAD_AT)
    loads.gold_incremental_load(wh, "2025-06-30", jobs.LOAD_AT)
    got = _stored(wh)
    assert [t for t in TABLES if not _same(got[t], want[t])] == []


def test_erased_customers_leave_no_copy(spark, scratch):
    src = jobs.sources(spark, data_dir("sf0.001"))
    wh = Warehouse(spark, os.path.join(scratch, "erased"), "strata_erased")
    loads.historical_load(wh, src, jobs.LOAD_AT)
    loads.historical_load(wh, src, jobs.LOAD_AT)  # leaves older copies
    before, fact = {r.cliente_id: r for r in wh.read("silver_clientes").collect()}, _stored(wh)["gold_fact_compras"]
    last = {r[0]: r[1] for r in wh.read("silver_compras").groupBy("cliente_id").agg(F.max("fecha_orden")).collect()}
    gone = {c for c in before if last[c] and last[c] < dt.date(2024, 6, 30)}
    assert loads.erase_inactive_customers(wh, "2025-06-30", months=12) == [] and gone
    after = {r.cliente_id: r for r in wh.read_view("gold_dim_clientes").collect()}
    assert after.keys() == before.keys()
    for c, r in after.items():
        old = before[c]
        assert tuple(r) == ((c, None, None, None, old.tipo_cliente) if c in gone else tuple(old)[:5])
    assert _same(_stored(wh)["gold_fact_compras"], fact)
    kept = {before[c].num_documento for c in before if c not in gone}
    secret = {before[c].num_documento.lstrip("0") for c in gone} - {d and d.lstrip("0") for d in kept} - {""}
    found = set()
    for folder, _, files in os.walk(wh.root):
        for name in files:
            if name.endswith(".parquet") and "invalidos" not in folder:
                found |= {str(v) for row in duckdb.sql(f"SELECT * FROM '{folder}/{name}'").fetchall() for v in row if v is not None}
    assert secret and not [v for v in found if any(v.endswith(s) for s in secret if len(s) > 5)]
    with pytest.raises(ValueError):
        wh.roll_back()
