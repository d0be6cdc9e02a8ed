"""Streaming jobs whose result depends on everything seen so far.

Keyed state lives in Spark's state store where an operator exists for it
(the purchase-line join, de-duplication); results are merged with
``foreachBatch`` into stored tables, rewriting only the partitions a batch
touches (order months, landing days or key buckets) in a way a replayed
batch cannot apply twice. New partitions are put aside whole before any old
one is replaced, so a stop half way loses nothing. Progress is kept in each query's checkpoint, so a
restart neither loses nor repeats batches.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from strata import schemas as S
from strata.functions import clean_code, clean_text, line_subtotal, month_start, parse_date, to_double, to_int, utc_date
from strata.operators.columns import snake_case_columns
from strata.operators.ranking import asc, first_per_key
from strata.plans import silver
from strata.plans.bronze import lines_as_landed
from strata.sources.documents import parse_documents
from strata.sinks.warehouse import file_system, hadoop_path, path_exists, staged
from strata.streaming.landing import few_state_partitions

BUCKETS = 64


def _start(df: DataFrame, checkpoint: str, fn, available_now: bool) -> StreamingQuery:
    w = df.writeStream.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.foreachBatch(fn).start()


def _read_if_exists(spark, path: str, schema: StructType | None = None) -> DataFrame | None:
    """The table stored at ``path``; with a ``schema`` it may be without files, as after a batch without readable rows."""
    if not path_exists(spark, path):
        return None
    return (spark.read.schema(schema) if schema else spark.read).parquet(path)


def _replace_partitions(spark: SparkSession, path: str, by: str, batch_id: int, next_state: Callable[[], DataFrame]) -> None:
    """Replace the partitions (``by``) of the table at ``path`` that ``next_state()`` has rows for.

    If the batch was stopped while it replaced them, its rows still lie aside
    and are written again, without looking at the half-replaced table.
    """
    tries = (f"{path}_pending/{batch_id}-{n}" for n in count())
    aside = next(p for p in tries if not path_exists(spark, p) or path_exists(spark, f"{p}/_SUCCESS"))
    made = not path_exists(spark, aside)
    if made:
        next_state().write.parquet(aside)
    # A partition's rows go to the same task: else every task writes a file into each of them.
    (spark.read.parquet(aside).repartition(by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(by).parquet(path))
    if made:
        # The mark of completeness goes first: rows that are only partly deleted must not be written again.
        for part in (f"{aside}/_SUCCESS", aside):
            file_system(spark, part).delete(hadoop_path(spark, part), True)


def _purchase_keys(in_person: DataFrame, online: DataFrame) -> DataFrame:
    """(kind, factura, periodo, subtotal) rows for purchase records of both channels."""
    person = snake_case_columns(in_person).select(
        F.lit("p").alias("kind"), clean_code("factura").alias("factura"),
        month_start(parse_date("fecha_orden", S.ORDER_DATE_FORMAT)).alias("periodo"),
        F.lit(None).cast("double").alias("subtotal"))
    docs, _ = parse_documents(online, "documento", ["Factura", "FechaOrden"])
    web = docs.select(F.lit("p").alias("kind"), clean_code("factura").alias("factura"),
                      month_start(parse_date("fecha_orden", S.ORDER_DATE_FORMAT)).alias("periodo"),
                      F.lit(None).cast("double").alias("subtotal"))
    return person.unionByName(web)


def _keyed_lines(lines: DataFrame) -> DataFrame:
    """(factura, subtotal) of lines that the entity layer keeps (line id and product present)."""
    return lines_as_landed(lines).where(
        to_int("detalle_id").isNotNull() & clean_text("producto").isNotNull()).select(
        clean_code("factura").alias("factura"),
        line_subtotal(to_int("unidades"), to_double("precio_unitario")).alias("subtotal"))


def fact_pairs(in_person: DataFrame, online: DataFrame, lines: DataFrame, pairs_path: str,
               checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Stream the sales fact's (periodo, factura, subtotal) rows as purchases and lines arrive.

    A stream-stream inner join on the invoice: each side is kept in Spark's
    state store, sharded by invoice across the cluster, so a line and its
    purchase pair up in whichever order they land, however far apart; every
    pair is emitted once, when its second side arrives, to an exactly-once
    file sink.
    """
    purchases = _purchase_keys(in_person, online).where(F.col("factura").isNotNull()).select("factura", "periodo")
    keyed = _keyed_lines(lines).where(F.col("factura").isNotNull())
    pairs = purchases.join(keyed, "factura").select("periodo", "factura", "subtotal")
    w = pairs.writeStream.option("checkpointLocation", checkpoint).format("parquet").option("path", pairs_path)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    with few_state_partitions(pairs.sparkSession):
        return w.outputMode("append").start()


def _merge_month_deltas(delta: DataFrame, table_path: str, batch_id: int, value_cols: list[str]) -> None:
    """Add one batch's per-month deltas to the running per-month totals.

    Only the months in the batch are rewritten. Each month row keeps the id
    of the last batch applied to it, so a batch replayed after a restart is
    not added twice.
    """
    _replace_partitions(delta.sparkSession, table_path, "periodo", batch_id,
                        lambda: _next_months(delta, table_path, batch_id, value_cols))


def _next_months(delta: DataFrame, table_path: str, batch_id: int, value_cols: list[str]) -> DataFrame:
    spark = delta.sparkSession
    delta = delta.checkpoint(eager=True)
    # One row per month present in the batch.
    months = [r[0] for r in delta.select("periodo").collect()]
    stored = StructType([*delta.schema.fields, StructField("last_batch", LongType())])
    current = _read_if_exists(spark, table_path, stored) if months else None
    if current is not None:
        in_batch = F.col("periodo").isin([F.lit(m) for m in months if m is not None])
        if None in months:
            in_batch = in_batch | F.col("periodo").isNull()
        current = current.where(in_batch).select("periodo", *value_cols, "last_batch")
        applied = {r[0] for r in current.where(F.col("last_batch") >= batch_id).select("periodo").collect()}
        delta = delta.where(~F.col("periodo").isin([F.lit(m) for m in applied if m is not None])
                            & ~(F.col("periodo").isNull() & F.lit(None in applied)))
        both = current.unionByName(delta.withColumn("last_batch", F.lit(-1).cast("long")))
        merged = both.groupBy("periodo").agg(*[F.sum(c).alias(c) for c in value_cols],
                                             F.greatest(F.max("last_batch"), F.lit(batch_id).cast("long"))
                                             .alias("last_batch"))
    else:
        merged = delta.withColumn("last_batch", F.lit(batch_id).cast("long"))
    return merged


def monthly_sales_totals(pairs: DataFrame, sales_path: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Per-month sales from streamed fact rows (exact decimal sums, so deltas add without drift)."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        delta = batch.groupBy("periodo").agg(
            F.sum(F.col("subtotal").cast("decimal(38,10)")).alias("sales"),
            F.count("subtotal").alias("priced_rows"))
        _merge_month_deltas(delta, sales_path, batch_id, ["sales", "priced_rows"])
    return _start(pairs, checkpoint, write_batch, available_now)


def monthly_invoice_counts(pairs: DataFrame, invoices_path: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Per-month distinct invoices from streamed fact rows: the first row of each
    (month, invoice) passes a streaming de-duplication kept in the state store."""
    firsts = pairs.select("periodo", "factura").dropDuplicates(["periodo", "factura"])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        delta = batch.groupBy("periodo").agg(F.count(F.lit(1)).alias("invoices"))
        _merge_month_deltas(delta, invoices_path, batch_id, ["invoices"])
    with few_state_partitions(pairs.sparkSession):
        return _start(firsts, checkpoint, write_batch, available_now)


def read_monthly_sales(spark, sales_path: str, invoices_path: str) -> DataFrame:
    """The monthly sales report from the running totals (one row per month)."""
    sales = spark.read.parquet(sales_path).select("periodo", "sales", "priced_rows")
    invoices = spark.read.parquet(invoices_path).select(F.col("periodo").alias("_p"), "invoices")
    joined = sales.join(invoices, sales["periodo"].eqNullSafe(invoices["_p"]), "full_outer")
    return joined.select(
        F.coalesce(F.col("periodo"), F.col("_p")).cast("date").alias("periodo"),
        F.coalesce(F.col("invoices"), F.lit(0)).cast("long").alias("total_invoices"),
        F.when(F.col("priced_rows") > 0, F.round(F.col("sales"), 2).cast("double")).alias("total_sales"))


def dedupe_lines(lines: DataFrame, output_path: str, quarantine_path: str, checkpoint: str,
                 repeat_window_days: int = 2, available_now: bool = True) -> StreamingQuery:
    """Keep the first copy of each line id: earliest landing time, then the smallest row.

    Repeats arrive within ``repeat_window_days`` of the first copy, so a
    batch is compared only with stored rows of the landing days from that
    many days before its earliest row; only those days are rewritten.
    Rows without a readable id go to the quarantine folder.
    """
    cols = [c for c in lines.columns]
    typed = lines.withColumn("_id", to_int("detalle_id"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        (batch.where(F.col("_id").isNull()).drop("_id").write.mode("overwrite")
         .parquet(f"{quarantine_path}/batch={batch_id}"))
        _replace_partitions(spark, output_path, "landing_day", batch_id, lambda: next_days(batch))

    def next_days(batch: DataFrame) -> DataFrame:
        spark = batch.sparkSession
        rows = (batch.where(F.col("_id").isNotNull())
                .select(F.col("_id").alias("detalle_id"), *[c for c in cols if c != "detalle_id"])
                .withColumn("landing_day", utc_date("recibido")))
        order = [asc("recibido", nulls_last=False)] + [asc(c, nulls_last=False) for c in rows.columns
                                                       if c not in ("recibido", "landing_day")]
        best_new = staged(first_per_key(rows, ["detalle_id"], order), "lines")
        bounds = best_new.agg(F.min("landing_day"), F.max("landing_day")).first()
        if bounds[0] is None:
            return best_new
        low = F.date_sub(F.lit(bounds[0]), repeat_window_days)
        stored = _read_if_exists(spark, output_path, best_new.schema)
        if stored is None:
            merged = best_new
            days = best_new.select("landing_day").distinct()
        else:
            recent = stored.where(F.col("landing_day") >= low).select(*best_new.columns)
            merged = first_per_key(recent.unionByName(best_new), ["detalle_id"], order)
            days = recent.select("landing_day").unionByName(best_new.select("landing_day")).distinct()
        # Every day in ``days`` is rewritten with its winners only.
        return merged.join(days, "landing_day", "left_semi")

    return _start(typed, checkpoint, write_batch, available_now)


def customer_latest(in_person: DataFrame, online: DataFrame, output_path: str, checkpoint: str,
                    available_now: bool = True) -> StreamingQuery:
    """Maintain the customer dimension so a late, older purchase never replaces a newer one.

    Each customer's chosen purchase keeps its ordering fields, so a new
    record replaces it only when it sorts first (latest order date, then
    highest sale number, then smallest name, type and document). Stored
    customers are spread over hash buckets; a batch rewrites only the
    buckets of its customers, and a row's ``fecha_actualizacion`` is the
    time of the batch that last changed it.
    """
    person = snake_case_columns(in_person)
    docs, _ = parse_documents(online, "documento", S.ONLINE_FIELDS, keep=["recibido"])
    fields = ["venta_id", "fecha_orden", "cliente_code", "tipo_cliente", "nombres", "apellidos"]
    stacked = person.select(*fields, "recibido").unionByName(docs.select(*fields, "recibido"))
    order = silver.customer_choice_order()
    keep = ["cliente_id", "fecha_orden", "venta_id", "nombre_completo", "tipo_cliente", "num_documento",
            "tipo_documento"]

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        _replace_partitions(batch.sparkSession, output_path, "bucket", batch_id, lambda: next_buckets(batch))

    def next_buckets(batch: DataFrame) -> DataFrame:
        spark = batch.sparkSession
        raw = batch.select(*fields, F.lit("x").alias("tipo_compra"), F.lit(None).cast("string").alias("factura"),
                           *[F.lit(None).cast("string").alias(c) for c in
                             ("fecha_entrega", "fecha_envio", "estado", "vendedor", "departamento",
                              "metodo_pago", "subtotal")], "recibido")
        typed = silver.typed_purchases(raw).where(F.col("cliente_id").isNotNull()).select(*keep)
        best_new = staged(first_per_key(typed, ["cliente_id"], order).withColumn(
            "bucket", F.pmod(F.hash("cliente_id"), F.lit(BUCKETS))).withColumn(
            "fecha_actualizacion", F.current_timestamp()), "customers")
        stored = _read_if_exists(spark, output_path, best_new.schema)
        if stored is None:
            merged = best_new
        else:
            buckets = best_new.select("bucket").distinct()
            old = stored.join(buckets, "bucket", "left_semi").select(*best_new.columns)
            merged = first_per_key(old.withColumn("_old", F.lit(0)).unionByName(best_new.withColumn("_old", F.lit(1))),
                                   ["cliente_id"], [*order, asc("_old")]).drop("_old")
        return merged

    return _start(stacked, checkpoint, write_batch, available_now)


def read_customers(spark, output_path: str) -> DataFrame:
    """The maintained customer dimension in its table layout."""
    return spark.read.parquet(output_path).select(*[f.name for f in S.SILVER_CLIENTES.fields])
