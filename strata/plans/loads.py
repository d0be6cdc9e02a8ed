"""Whole loads: raw refresh, entity layer and sales fact, full or incremental.

Each load is one step: its tables are kept together, a load that stops half way
changes none, and the last one can be undone.

A full (``historico``) load rebuilds every table from the raw tables. An
incremental load upserts customers, products and lines from all raw rows,
replaces the purchases of the three months ending at ``as_of``, and merges
those months' facts into the stored fact by line id. Every next state is
computed and checked (schemas, ambiguous matches) before the first write,
so a failed check leaves the stored tables as they were.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce, wraps
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import schemas as S
from strata.functions import parse_date, split_code, to_int
from strata.operators.changes import check_unambiguous, row_changes, upsert
from strata.operators.columns import audit_time, conform, in_months, month_starts, parse_as_of
from strata.operators.keys import assign_sequential_ids
from strata.plans import bronze, gold, silver
from strata.session import shared_dir
from strata.sinks.warehouse import Warehouse, check_schema, staged
from strata.sources.landing import IN_PERSON_TABLE, LINES_TABLE, ONLINE_TABLE, RawSources

log = logging.getLogger(__name__)

MODES = ("historico", "incremental")
DEFAULT_AS_OF = "2025-06-30"

SILVER_TABLES = ["silver_compras", "silver_clientes", "silver_productos", "silver_detalles"]
CUSTOMER_VIEW_COLUMNS = ["cliente_id", "tipo_documento", "num_documento", "nombre_completo", "tipo_cliente"]
PRODUCT_VIEW_COLUMNS = ["producto_id", "producto", "categoria", "subcategoria"]


def parse_mode(mode: str) -> str:
    """``historico`` or ``incremental`` (trimmed, any case); anything else fails."""
    m = (mode or "").strip().lower()
    if m not in MODES:
        raise ValueError("mode must be 'historico' or 'incremental'")
    return m


@dataclass
class LoadReport:
    """Row counts of the stored tables after a load, and rows dropped for null keys."""

    row_counts: dict[str, int]
    dropped: dict[str, int] = field(default_factory=dict)

    def to_df(self, spark: SparkSession) -> DataFrame:
        rows = [(name, int(n)) for name, n in self.row_counts.items()]
        return spark.createDataFrame(rows, S.TABLE_COUNTS)


def table_counts(named: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) for each named DataFrame, as one stacked result."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in named.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.union(p)
    return out


def one_load(step: Callable) -> Callable:
    """Make all writes of ``step``, whose first argument is the warehouse, part of one load."""
    @wraps(step)
    def run(wh: Warehouse, *args, **kwargs):
        with wh.load():
            return step(wh, *args, **kwargs)

    return run


def _now(at: dt.datetime | None) -> dt.datetime:
    return at if at is not None else dt.datetime.now(dt.timezone.utc)


# -- raw layer -------------------------------------------------------------------------

@one_load
def bronze_refresh(wh: Warehouse, sources: RawSources, at: dt.datetime | None = None) -> LoadReport:
    """Land both raw tables in full with one load time; invalid documents go to quarantine."""
    at = _now(at)
    return _store_raw(wh, *bronze.ingest(sources, at), at)


def _store_raw(wh: Warehouse, purchases: DataFrame, lines: DataFrame, invalid: DataFrame, at: dt.datetime) -> LoadReport:
    counts = {"bronze_compras": wh.refresh("bronze_compras", purchases),
              "bronze_detalles": wh.refresh("bronze_detalles", lines)}
    report = LoadReport(counts, {"documentos_invalidos": wh.refresh("bronze_documentos_invalidos", invalid)})
    record(wh, "bronze", report, at)
    return report


def record(wh: Warehouse, step: str, report: LoadReport, at: dt.datetime) -> None:
    """Store a step's figures in the load report table, replacing that step's previous
    figures, so the table always shows the latest run of every step (a handful of rows)."""
    rows = [(at, step, t, "filas", int(n)) for t, n in report.row_counts.items()]
    rows += [(at, step, None, f"descartadas_{k}", int(n)) for k, n in report.dropped.items()]
    log.info("%s load: %s", step, report)
    fresh = wh.spark.createDataFrame(rows, S.LOAD_LOG)
    kept = wh.read("registro_cargas").where(F.col("paso") != step)
    wh.merge("registro_cargas", kept.unionByName(fresh))


def read_load_report(wh: Warehouse, at: dt.datetime) -> DataFrame:
    """What the full load of time ``at`` did, one row per table: rows written, dropped for a null key, invalid documents."""
    log_rows = wh.read("registro_cargas").where((F.col("fecha_carga") == F.lit(at)) & F.col("paso").isin("bronze", "silver", "gold"))
    # Rows without a line id or product are dropped from the lines, each counted once.
    dropped = {"silver_clientes": "descartadas_cliente_id", "silver_productos": "descartadas_producto",
               "silver_detalles": "descartadas_linea"}
    invalid = "descartadas_documentos_invalidos"
    table = F.col("tabla")
    for name, measure in {**dropped, "bronze_compras": invalid}.items():
        table = F.when(F.col("medida") == measure, name).otherwise(table)
    total = lambda which: F.sum(F.when(which, F.col("valor")).otherwise(0))
    return log_rows.select(table.alias("table_name"), "medida", "valor").where("table_name is not null").groupBy("table_name").agg(
        total(F.col("medida") == "filas").alias("rows_written"),
        total(F.col("medida").isin(*dropped.values())).alias("dropped_null_key"),
        total(F.col("medida") == invalid).alias("invalid_documents"))


def load_new_files(wh: Warehouse, landing: str, at: dt.datetime | None = None) -> DataFrame:
    """Add to the raw tables the rows of landing files that were not loaded before, and return the list of loaded files.

    ``landing`` holds the Parquet folders ``compras_presencial``, ``compras_online`` and ``detalles_tienda``, each
    partitioned by ``landing_day`` and ``archivo``, which together name a file. Rows and the record of their files are
    kept in the same step, so a load that stops and runs again neither loses nor repeats a file.
    """
    at, spark = _now(at), wh.spark
    shared_dir(spark)

    def new_rows(folder: str, table: str) -> tuple[DataFrame, DataFrame]:
        landed, file = spark.read.parquet(f"{landing}/{folder}"), ["landing_day", "archivo"]
        # Spark's driver has listed the files: their names tell which are new before any is opened.
        names = {tuple(unquote(unquote(part.split("=", 1)[1])) for part in path.split("/")[-3:-1]) for path in landed.inputFiles()}
        found = spark.createDataFrame([(dt.date.fromisoformat(day), name) for day, name in names], "landing_day date, archivo string")
        new = found.join(wh.read("registro_archivos").where(F.col("table_name") == table), file, "left_anti").checkpoint(eager=True)
        days = [r[0] for r in new.select("landing_day").distinct().collect()]  # a literal list, so that other days aren't read
        rows = landed.withColumn("archivo", F.col("archivo").cast("string")).where(in_months("landing_day", days)).join(
            new, file, "left_semi")
        files = rows.groupBy(*file).agg(F.count(F.lit(1)).alias("row_count"))
        return rows.drop("landing_day"), conform(files.withColumns({"table_name": F.lit(table), "loaded_at": audit_time(at)}), S.LOADED_FILES)

    with wh.load():
        in_person, shop_files = new_rows(IN_PERSON_TABLE, "bronze_compras")
        online, online_files = new_rows(ONLINE_TABLE, "bronze_compras")
        files = shop_files.unionByName(online_files).checkpoint(eager=True)
        if not files.isEmpty():
            rows, invalid = bronze.ingest_purchases(RawSources(in_person.drop("archivo"), online, None), at)
            wh.append("bronze_compras", rows)
            wh.append("bronze_documentos_invalidos", invalid)
            wh.append("registro_archivos", files)
    with wh.load():
        lines, files = new_rows(LINES_TABLE, "bronze_detalles")
        files = files.checkpoint(eager=True)
        if not files.isEmpty():
            wh.append("bronze_detalles", bronze.ingest_lines(RawSources(None, None, lines), at))
            wh.append("registro_archivos", files)
    return wh.read("registro_archivos")


# -- entity layer ----------------------------------------------------------------------

def _observe_null_keys(raw_purchases: DataFrame, raw_lines: DataFrame):
    """Raw inputs that count, while they are read for a write, the rows the entity
    tables drop for a null key (customer id, line id, product)."""
    from pyspark.sql import Observation
    from strata.functions import clean_text, split_code, to_int
    p_obs, l_obs = Observation(), Observation()
    customer_text, _ = split_code("cliente_code")
    p = raw_purchases.observe(p_obs, F.count(F.when(to_int(customer_text).isNull(), 1)).alias("cliente_id"))
    l = raw_lines.observe(l_obs, F.count(F.when(to_int("detalle_id").isNull(), 1)).alias("detalle_id"),
                          F.count(F.when(clean_text("producto").isNull(), 1)).alias("producto"),
                          F.count(F.when(to_int("detalle_id").isNull() | clean_text("producto").isNull(), 1)).alias("linea"))
    return p, l, p_obs, l_obs


def _dropped(p_obs, l_obs) -> dict[str, int]:
    return {"cliente_id": int(p_obs.get["cliente_id"]), "detalle_id": int(l_obs.get["detalle_id"]),
            "producto": int(l_obs.get["producto"]), "linea": int(l_obs.get["linea"])}


@one_load
def silver_historical_load(wh: Warehouse, at: dt.datetime | None = None) -> LoadReport:
    """Rebuild the four entity tables from the raw tables (products before lines)."""
    at = _now(at)
    raw_p, raw_l = wh.read("bronze_compras"), wh.read("bronze_detalles")
    obs_p, obs_l, p_obs, l_obs = _observe_null_keys(raw_p, raw_l)
    customers = silver.build_customers(obs_p, at)
    products = silver.build_products(raw_l, at)
    purchases = silver.clean_purchases(raw_p, at)
    for table, df in (("silver_clientes", customers), ("silver_productos", products),
                      ("silver_compras", purchases),
                      ("silver_detalles", silver.clean_lines(raw_l, products, at))):
        check_schema(df, wh.schema(table), table)
    counts = {"silver_clientes": wh.reload("silver_clientes", customers),
              "silver_productos": wh.reload("silver_productos", products)}
    counts["silver_detalles"] = wh.reload("silver_detalles", silver.clean_lines(obs_l, wh.read("silver_productos"), at))
    counts["silver_compras"] = wh.overwrite_partitioned("silver_compras", purchases)
    report = LoadReport({t: counts[t] for t in SILVER_TABLES}, _dropped(p_obs, l_obs))
    record(wh, "silver", report, at)
    return report


def upsert_products_keep_keys(stored: DataFrame, raw_lines: DataFrame,
                              at: dt.datetime | None = None) -> DataFrame:
    """Products matched by name take the source's category pair and audit time
    and keep their key; new names are numbered after the largest stored key."""
    source = silver.choose_product_categories(raw_lines).withColumn("fecha_actualizacion", audit_time(at))
    merged = upsert(stored, source, ["producto"], update=["categoria", "subcategoria", "fecha_actualizacion"])
    known = merged.where(F.col("producto_id").isNotNull())
    new = merged.where(F.col("producto_id").isNull()).drop("producto_id")
    top = stored.agg(F.max("producto_id")).first()[0] or 0
    numbered = assign_sequential_ids(new, ["producto"], "producto_id", start=int(top) + 1)
    return conform(known.unionByName(numbered.select(*known.columns)), S.SILVER_PRODUCTOS)


def upsert_customers(wh: Warehouse, at: dt.datetime | None = None) -> DataFrame:
    """Update stored customers in full by id from all raw purchases; insert new ones."""
    at = _now(at)
    stored = wh.read("silver_clientes")
    source = silver.build_customers(wh.read("bronze_compras"), at)
    check_unambiguous(stored, source, ["cliente_id"], "silver_clientes")
    wh.merge("silver_clientes", upsert(stored, source, ["cliente_id"]))
    return wh.read("silver_clientes")


def upsert_products(wh: Warehouse, at: dt.datetime | None = None) -> DataFrame:
    """Update stored products by name, keeping keys; number new products after them."""
    nxt = upsert_products_keep_keys(wh.read("silver_productos"), wh.read("bronze_detalles"), _now(at))
    wh.merge("silver_productos", nxt)
    return wh.read("silver_productos")


def upsert_lines(wh: Warehouse, at: dt.datetime | None = None) -> DataFrame:
    """Update stored lines in full by line id from all raw lines (keys from the
    stored products); fails before writing when a stored line matches twice."""
    at = _now(at)
    stored = wh.read("silver_detalles")
    source = staged(silver.clean_lines(wh.read("bronze_detalles"), wh.read("silver_productos"), at), "lines")
    check_unambiguous(stored, source, ["detalle_id"], "silver_detalles")
    wh.merge("silver_detalles", upsert(stored, source, ["detalle_id"]))
    return wh.read("silver_detalles")


def replace_purchase_months(wh: Warehouse, as_of: str | dt.date = DEFAULT_AS_OF,
                            at: dt.datetime | None = None) -> DataFrame:
    """Replace the stored purchases of the window months with all raw purchases of them."""
    window = month_starts(parse_as_of(as_of), 3)
    source = silver.clean_purchases(wh.read("bronze_compras"), _now(at))
    wh.replace_partitions("silver_compras", source, window)
    return wh.read("silver_compras")


@dataclass
class IncrementalPlan:
    """Every next state of an incremental load, computed before any write."""

    customers: DataFrame
    products: DataFrame
    lines: DataFrame
    window_purchases: DataFrame
    window: list[dt.date]
    fact_source: DataFrame
    dropped: dict[str, int] = field(default_factory=dict)


def plan_incremental(wh: Warehouse, as_of: str | dt.date = DEFAULT_AS_OF, at: dt.datetime | None = None,
                     raw: tuple[DataFrame, DataFrame] | None = None, with_facts: bool = True) -> IncrementalPlan:
    """Compute and check the next states of the entity tables and the fact source.

    They are built from ``raw`` purchases and lines, by default the stored ones. Nothing is written.
    Without ``with_facts`` the fact source is only checked, which takes its line ids alone.
    """
    at = _now(at)
    window = month_starts(parse_as_of(as_of), 3)
    raw_p, raw_l = raw or (wh.read("bronze_compras"), wh.read("bronze_detalles"))
    obs_p, obs_l, p_obs, l_obs = _observe_null_keys(raw_p, raw_l)
    stored_customers = wh.read("silver_clientes")
    customers_src = staged(silver.build_customers(obs_p, at), "customers")
    check_unambiguous(stored_customers, customers_src, ["cliente_id"], "silver_clientes")
    customers = upsert(stored_customers, customers_src, ["cliente_id"])

    products = staged(upsert_products_keep_keys(wh.read("silver_productos"), raw_l, at), "products")
    lines_src = staged(silver.clean_lines(obs_l, products, at), "lines")
    stored_lines = wh.read("silver_detalles")
    check_unambiguous(stored_lines, lines_src, ["detalle_id"], "silver_detalles")
    lines = staged(upsert(stored_lines, lines_src, ["detalle_id"]), "lines")

    window_purchases = staged(silver.clean_purchases(raw_p, at).where(in_months("periodo", window)), "purchases")
    fact_source = gold.build_fact(window_purchases, lines, at)
    if with_facts:
        fact_source = staged(fact_source, "facts")
    check_unambiguous(wh.read("gold_fact_compras"), fact_source, ["detalle_id"], "gold_fact_compras")
    for table, df in (("silver_clientes", customers), ("silver_productos", products),
                      ("silver_detalles", lines), ("silver_compras", window_purchases),
                      ("gold_fact_compras", fact_source)):
        check_schema(df, wh.schema(table), table)
    return IncrementalPlan(customers, products, lines, window_purchases, window, fact_source,
                           _dropped(p_obs, l_obs))


def silver_incremental_apply(wh: Warehouse, plan: IncrementalPlan) -> None:
    wh.merge("silver_clientes", plan.customers)
    wh.merge("silver_productos", plan.products)
    wh.merge("silver_detalles", plan.lines)
    wh.replace_partitions("silver_compras", plan.window_purchases, plan.window)


@one_load
def silver_incremental_load(wh: Warehouse, as_of: str | dt.date = DEFAULT_AS_OF,
                            at: dt.datetime | None = None) -> LoadReport:
    """Upsert customers, products and lines; replace the window's purchases."""
    at = _now(at)
    plan = plan_incremental(wh, as_of, at, with_facts=False)
    silver_incremental_apply(wh, plan)
    report = LoadReport({t: wh.row_count(t) for t in SILVER_TABLES}, plan.dropped)
    record(wh, "silver", report, at)
    return report


def _rows_by(df: DataFrame, by: Column | str) -> dict:
    """Row counts by month or day: a few rows, bounded by the calendar."""
    return {r[0]: r[1] for r in df.groupBy(by).count().collect()}


def _grown(before: dict, after: dict) -> list:
    return [month for month, rows in after.items() if rows > before.get(month, 0)]


@one_load
def backfill_late_rows(wh: Warehouse, sources: RawSources, at: dt.datetime | None = None) -> list[dt.date | None]:
    """Bring every table up to date with all landed rows, however late, and return the months of the fact that gained rows.

    Only these months of the fact, and those of the purchases that gained rows, are written. Which they are follows
    from row counts per invoice, before purchases and lines are joined. Products keep their keys; repeated line ids
    are stored as they come. If nothing has landed since the last load, nothing is written.
    """
    at, day = _now(at), F.to_date("recibido")
    landed = _rows_by(sources.in_person, day), _rows_by(sources.online, day), _rows_by(sources.lines, day)
    stored = wh.read("bronze_compras")
    online = stored.where(F.col("tipo_compra") == S.ONLINE).select("recibido").unionAll(
        wh.read("bronze_documentos_invalidos").select("recibido"))
    if landed == (_rows_by(stored.where(F.col("tipo_compra") == S.PRESENCIAL), day), _rows_by(online, day),
                  _rows_by(wh.read("bronze_detalles"), day)):
        return []
    bronze_refresh(wh, sources, at)
    raw_purchases, raw_lines = wh.read("bronze_compras"), wh.read("bronze_detalles")
    wh.reload("silver_clientes", silver.build_customers(raw_purchases, at))
    wh.merge("silver_productos", upsert_products_keep_keys(wh.read("silver_productos"), raw_lines, at))
    wh.reload("silver_detalles", silver.clean_lines(raw_lines, wh.read("silver_productos"), at))
    purchases = silver.clean_purchases(raw_purchases, at)
    wh.replace_partitions("silver_compras", purchases, _grown(
        _rows_by(wh.read("silver_compras"), "periodo"), _rows_by(purchases, "periodo")))

    purchases, lines = wh.read("silver_compras"), wh.read("silver_detalles")
    per_invoice = purchases.groupBy("factura", "periodo").agg(F.count("*").alias("purchases")).join(
        lines.groupBy("factura").agg(F.count("*").alias("lines")), "factura")
    full = {r[0]: r[1] for r in per_invoice.groupBy("periodo").agg(F.sum(F.col("purchases") * F.col("lines"))).collect()}
    months = _grown(_rows_by(wh.read("gold_fact_compras"), "periodo"), full)
    wh.replace_partitions("gold_fact_compras", gold.build_fact(purchases.where(in_months("periodo", months)), lines, at), months)
    publish_views(wh)
    record(wh, "backfill", LoadReport({t: wh.row_count(t) for t in [*SILVER_TABLES, "gold_fact_compras"]}), at)
    return months


# -- publishing layer ------------------------------------------------------------------

@one_load
def gold_historical_load(wh: Warehouse, at: dt.datetime | None = None) -> None:
    """Rebuild the sales fact from the stored purchases and lines."""
    at = _now(at)
    fact = gold.build_fact(wh.read("silver_compras"), wh.read("silver_detalles"), at)
    record(wh, "gold", LoadReport({"gold_fact_compras": wh.overwrite_partitioned("gold_fact_compras", fact)}), at)


def merge_fact(wh: Warehouse, source: DataFrame) -> None:
    """Merge fact rows into the stored fact by line id, rewriting only touched months.

    Touched months are the source's months and the current months of the
    stored rows it matches (a line can move to another month). ``source`` is
    read several times: pass a staged one.
    """
    stored = wh.read("gold_fact_compras")
    matched_months = stored.join(source.select("detalle_id").distinct(), "detalle_id", "left_semi").select("periodo")
    touched = source.select("periodo").union(matched_months).distinct().checkpoint(eager=True)
    # Months are few (bounded by the calendar): a literal list prunes the stored partitions.
    months = [r[0] for r in touched.collect()]
    keep = in_months("periodo", [m for m in months if m is not None])
    if None in months:
        keep = keep | F.col("periodo").isNull()
    stored_touched = stored.where(keep)
    merged = upsert(stored_touched, source, ["detalle_id"])
    # A stored row of an untouched month can still be matched only if its month
    # was added to ``touched`` above, so restricting the target is exact.
    wh.merge("gold_fact_compras", merged, touched=touched)


@one_load
def gold_incremental_load(wh: Warehouse, as_of: str | dt.date = DEFAULT_AS_OF,
                          at: dt.datetime | None = None) -> None:
    """Merge the window's facts (window purchases joined to all lines) into the stored fact."""
    at = _now(at)
    window = month_starts(parse_as_of(as_of), 3)
    purchases = wh.read("silver_compras").where(in_months("periodo", window))
    source = staged(gold.build_fact(purchases, wh.read("silver_detalles"), at), "facts")
    check_unambiguous(wh.read("gold_fact_compras"), source, ["detalle_id"], "gold_fact_compras")
    merge_fact(wh, source)


def publish_views(wh: Warehouse) -> None:
    """Customer and product dimensions as always-current views without audit columns."""
    wh.publish_view("gold_dim_clientes", "silver_clientes", CUSTOMER_VIEW_COLUMNS)
    wh.publish_view("gold_dim_productos", "silver_productos", PRODUCT_VIEW_COLUMNS)


# -- what loads do to stored rows ----------------------------------------------------------

ROW_IDS = {"silver_clientes": "cliente_id", "silver_productos": "producto_id", "silver_compras": "venta_id",
           "silver_detalles": "detalle_id", "gold_fact_compras": "detalle_id"}


def load_changes(before: Warehouse, after: Warehouse) -> DataFrame:
    """Rows of the entity tables and the fact that differ between two states, by row id; audit times don't count."""
    parts = [row_changes(before.read(t), after.read(t), key, ["fecha_actualizacion"]).select(F.lit(t).alias("table_name"), "*")
             for t, key in ROW_IDS.items()]
    return reduce(DataFrame.unionByName, parts)


def erase_inactive_customers(wh: Warehouse, as_of: str | dt.date = DEFAULT_AS_OF, months: int = 24) -> list[str]:
    """Erase names, documents and addresses of customers whose last order is over ``months`` months before ``as_of``.

    They go from the customer tables and the raw purchases; no row is removed, sales stay as they are, and customers
    without any order date are left alone. Earlier states of the tables are given up, since they hold the erased
    values. Older files that another session wrote stay; their folders are returned, to be deleted.
    """
    with wh.load():
        customer, _ = split_code("cliente_code")
        raw = wh.read("bronze_compras").withColumn("_id", to_int(customer))
        ordered = raw.select("_id", parse_date("fecha_orden", S.ORDER_DATE_FORMAT).alias("ordered"))
        gone = ordered.groupBy("_id").agg(F.max("ordered").alias("last")).where(
            F.col("_id").isNotNull() & (F.col("last") < F.add_months(F.lit(parse_as_of(as_of)), -months))).select(
            "_id", F.lit(True).alias("_gone")).checkpoint(eager=True)

        def erased(rows: DataFrame, values: dict[str, Column]) -> DataFrame:
            marked = rows.join(gone, "_id", "left")
            return marked.withColumns({c: F.when(F.col("_gone"), v).otherwise(F.col(c)) for c, v in values.items()}).drop("_id", "_gone")

        nothing, code = F.lit(None).cast("string"), F.col("cliente_code")
        kept_code = F.when(F.contains(code, F.lit("-")), F.concat(F.substring_index(code, "-", 1), F.lit("-"))).otherwise(code)
        wh.merge("bronze_compras", erased(raw, {"nombres": nothing, "apellidos": nothing, "direccion": nothing, "cliente_code": kept_code}))
        personal = {c: nothing for c in ("tipo_documento", "num_documento", "nombre_completo")}
        for table in ("silver_clientes", "silver_historial_clientes"):
            wh.merge(table, erased(wh.read(table).withColumn("_id", F.col("cliente_id")), personal))
    return wh.forget(["bronze_compras", "silver_clientes", "silver_historial_clientes"])


# -- whole loads -------------------------------------------------------------------------

@one_load
def historical_load(wh: Warehouse, sources: RawSources, at: dt.datetime | None = None) -> DataFrame:
    """Raw refresh, entity rebuild, fact rebuild and views; returns the monthly report."""
    at = _now(at)
    bronze_refresh(wh, sources, at)
    silver_historical_load(wh, at)
    gold_historical_load(wh, at)
    publish_views(wh)
    return gold.monthly_sales(wh.read("gold_fact_compras"))


@one_load
def incremental_load(wh: Warehouse, sources: RawSources, as_of: str | dt.date = DEFAULT_AS_OF,
                     at: dt.datetime | None = None) -> DataFrame:
    """Raw refresh, then entity upserts and window fact merge; returns the monthly report.

    All ambiguity and schema checks run on the incoming rows before any table,
    raw ones included, is written: a refused load changes nothing.
    """
    at = _now(at)
    purchases, lines, invalid = bronze.ingest(sources, at)
    # The plan reads the raw rows several times: the documents are parsed once for all of them.
    purchases, lines = staged(purchases, "raw-purchases"), staged(lines, "raw-lines")
    plan = plan_incremental(wh, as_of, at, (purchases, lines))
    _store_raw(wh, purchases, lines, invalid, at)
    silver_incremental_apply(wh, plan)
    merge_fact(wh, plan.fact_source)
    publish_views(wh)
    record(wh, "incremental", LoadReport({t: wh.row_count(t) for t in [*SILVER_TABLES, "gold_fact_compras"]},
                                         plan.dropped), at)
    return gold.monthly_sales(wh.read("gold_fact_compras"))


def run_load(wh: Warehouse, sources: RawSources, mode: str = "incremental",
             as_of: str | dt.date = DEFAULT_AS_OF, at: dt.datetime | None = None) -> DataFrame:
    """Entry point: ``mode`` is ``historico`` or ``incremental``; ``as_of`` must be a date."""
    m = parse_mode(mode)
    parse_as_of(as_of)
    if m == "historico":
        return historical_load(wh, sources, at)
    return incremental_load(wh, sources, as_of, at)
