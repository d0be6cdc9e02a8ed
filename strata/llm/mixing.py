"""Mix document sources to target amounts of words by entropy balancing.

Each source has a target: how many of its words the mix takes. Among all
document rates that meet the targets, those closest to taking every document
once (in relative entropy) tilt exponentially with document size. The tilt of
each source solves a convex problem, by Newton steps on sums over the
documents. Rates are then rounded to whole copies, source by source, so that
the copies meet the targets too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from strata.llm.storage import discard, stored

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MAX_COPIES = 2
TOLERANCE = 1e-4
BITS = 10  # of a document's draw that each search step tells apart
LEVELS = 5
GROUP = 10_000
SPARE = 32

BEFORE = (W.unboundedPreceding, -1)


def word_count(text: Column) -> Column:
    """Words of a text, which are runs without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                   cap: int = MAX_COPIES) -> DataFrame:
    """Per ``origin``: ``source_size`` and ``target``, one row each.

    Sources in code point order, null last, get ``weights`` in turn and share
    ``share`` times all words by weight. No target exceeds ``cap`` times its
    source's size; what is cut off goes to the others by weight, until none is above.
    """
    sources = sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    turn = (F.row_number().over(W.orderBy("origin")) - 1) % len(weights) + 1
    sources = sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn))
    # Sources reach their cap in the order of size over weight. If all before one are at their caps, it and those
    # after it share the rest at some words per weight. The first that stays below its own cap sets that level.
    order = W.orderBy(F.col("source_size") / F.col("weight"), "origin")
    rest = (F.sum("source_size").over(W.partitionBy()) * share
            - F.coalesce(F.sum("source_size").over(order.rowsBetween(*BEFORE)), F.lit(0)) * cap)
    level = rest / F.sum("weight").over(order.rowsBetween(0, W.unboundedFollowing))
    most = F.col("source_size") * cap
    below = F.when(level * F.col("weight") <= most, level)
    return (sources.withColumn("below", below)
            .withColumn("level", F.first("below", ignorenulls=True).over(
                order.rowsBetween(W.unboundedPreceding, W.unboundedFollowing)))
            .select("origin", "source_size", F.coalesce(F.least(F.col("level") * F.col("weight"), most), most)
                    .cast("double").alias("target")))


def solve_tilts(counts: DataFrame, targets: DataFrame, cap: int = MAX_COPIES, tolerance: float = TOLERANCE) -> DataFrame:
    """The ``tilt`` of every origin: rates ``least(cap, exp(tilt * size))`` meet its target within ``tolerance``.

    ``counts`` has the number ``n`` of documents per origin and size, since
    equal sizes share a rate. Each round takes a Newton step on the logarithm
    of the words taken; a step that leaves the interval known to hold the
    solution, or follows one that gained little, halves the interval instead.
    The rounds end when every origin is met.
    """
    size, ratio = F.col("size"), F.col("target") / F.col("source_size")
    smallest = counts.where("size > 0").groupBy("origin").agg(F.min("size").alias("least"))
    state = stored(targets.join(smallest, "origin").select(
        "origin", "target",
        F.least(F.lit(0.0), F.log(ratio) / F.col("least")).alias("low"),
        F.greatest(F.lit(0.0), F.log(F.lit(float(cap))) / F.col("least") * (ratio > 1).cast("int")).alias("high"),
        F.when(ratio >= cap, F.lit(float("inf"))).otherwise(F.lit(0.0)).alias("tilt"),
        F.lit(float("inf")).alias("miss"), (ratio >= cap).alias("met")), "tilts")
    while not state.where("not met").isEmpty():
        rate = F.least(F.lit(float(cap)), F.exp(F.col("tilt") * size))
        sums = counts.where("size > 0").join(state.where("not met").select("origin", "tilt"), "origin").groupBy("origin").agg(
            F.sum(F.col("n") * size * rate).alias("taken"),
            F.sum(F.when(rate < cap, F.col("n") * size * size * rate).otherwise(0.0)).alias("slope"))
        tilt, miss = F.col("tilt"), F.log(F.col("taken") / F.col("target"))
        low, high = F.when(miss < 0, tilt).otherwise(F.col("low")), F.when(miss > 0, tilt).otherwise(F.col("high"))
        newton = tilt - miss * F.col("taken") / F.nullif("slope", F.lit(0.0))
        useful = (newton > low) & (newton < high) & (F.abs(miss) < F.col("miss") / 2)
        met = F.abs(miss) <= tolerance
        stepped = state.where("not met").join(sums, "origin").select(
            "origin", "target", low.alias("low"), high.alias("high"),
            F.when(met, tilt).when(useful, newton).otherwise((low + high) / 2).alias("tilt"),
            F.abs(miss).alias("miss"), met.alias("met"))
        following = stored(state.where("met").unionByName(stepped), "tilts")
        discard(state)
        state = following
    return state.select("origin", "tilt")


def round_rates(rated: DataFrame, targets: DataFrame, cap: int = MAX_COPIES) -> DataFrame:
    """Round each document's ``rate`` down or up to ``copies`` so that every origin takes its target.

    Documents are rounded up in the order of a hash draw over the rate's
    fraction, until the next would exceed the target. The end of that order is
    found by sums over ever narrower ranges of draws, so no task sorts a whole
    source. Last, a few documents whose sizes fit what is still missing get one copy more.
    """
    fraction = F.col("rate") - F.floor("rate")
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", "size"), 11) + 0.5) / 2.0**53
    draw = F.when(fraction > 0, uniform / (uniform + fraction))  # null: nothing to round
    docs = rated.select("*", F.floor("rate").cast("long").alias("whole"),
                        F.floor(draw * 2.0**(BITS * LEVELS)).cast("long").alias("draw"))
    whole = docs.groupBy("origin").agg(F.sum(F.col("whole") * F.col("size")).alias("whole_size"))
    # Range 0 of width 2**(BITS * LEVELS) holds all draws; below its start all documents are rounded up.
    edge = stored(targets.join(whole, "origin").select(
        "origin", F.lit(0).cast("long").alias("start"), (F.col("target") - F.col("whole_size")).alias("missing"),
        F.lit(0).cast("long").alias("rows")), "rounding")
    for level in range(1, LEVELS + 1):
        width = 2**(BITS * (LEVELS - level))
        inside = (F.col("draw") >= F.col("start")) & (F.col("draw") < F.col("start") + width * 2**BITS)
        parts = docs.join(edge, "origin").where(inside).groupBy(
            "origin", "start", "missing", (F.floor(F.col("draw") / width) * width).cast("long").alias("part")).agg(
            F.sum("size").alias("size"), F.count("*").alias("n"))
        upto = F.sum("size").over(W.partitionBy("origin").orderBy("part"))
        crossing = parts.select("*", upto.alias("upto")).where("upto > missing").groupBy("origin").agg(
            F.min(F.struct("part", (F.col("missing") - F.col("upto") + F.col("size")).alias("missing"), "n")).alias("at"))
        # Without a crossing every draw of the range is taken: the edge moves to its end.
        total = parts.groupBy("origin").agg(F.sum("size").alias("total"))
        edge = stored(edge.join(crossing, "origin", "left").join(total, "origin", "left").select(
            "origin", F.coalesce("at.part", F.col("start") + width * 2**BITS).alias("start"),
            F.coalesce("at.missing", F.col("missing") - F.coalesce("total", F.lit(0))).alias("missing"),
            F.coalesce("at.n", F.lit(0)).alias("rows")), "rounding")
        if edge.where(F.col("rows") > GROUP).isEmpty():
            break
    inside = (F.col("draw") >= F.col("start")) & (F.col("draw") < F.col("start") + width) & (F.col("rows") > 0)
    last = docs.join(edge, "origin").where(inside)
    upto = F.sum("size").over(W.partitionBy("origin").orderBy("draw", "doc_id").rowsBetween(W.unboundedPreceding, 0))
    fitting = last.select("origin", "doc_id", "size", upto.alias("upto"), "missing").where("upto <= missing")
    taken = fitting.groupBy("origin").agg(F.sum("size").alias("filled"))
    rounded = docs.join(edge.select("origin", "start", "missing"), "origin").join(
        fitting.select("origin", "doc_id", F.lit(1).alias("fits")).distinct(), ["origin", "doc_id"], "left").withColumn(
        "copies", F.col("whole") + F.coalesce((F.col("draw") < F.col("start")).cast("int"), F.lit(0)) + F.coalesce("fits", F.lit(0)))
    rounded = stored(rounded.join(taken, "origin", "left").select(
        "doc_id", "origin", "size", "rate", "copies", (F.col("missing") - F.coalesce("filled", F.lit(0))).alias("missing")), "copies")
    # A few documents per power of two in size, the largest first, each taken if it still fits.
    scale = F.floor(F.log2("size")).alias("scale")
    nth = F.row_number().over(W.partitionBy("origin", "scale").orderBy("size", "doc_id"))
    spare = (rounded.where((F.col("copies") < cap) & (F.col("size") > 0)).select("*", scale)
             .withColumn("nth", nth).where(F.col("nth") <= SPARE))
    chosen = spare.groupBy("origin").agg(F.first("missing").alias("missing"), F.sort_array(
        F.collect_list(F.struct("size", "doc_id")), False).alias("docs"))
    start = F.struct(F.col("missing"), F.array().cast("array<bigint>").alias("chosen"))
    chosen = chosen.select("origin", F.explode(F.aggregate("docs", start, lambda a, d: F.when(
        d["size"] <= a["missing"], F.struct((a["missing"] - d["size"]).alias("missing"),
                                            F.concat(a["chosen"], F.array(d["doc_id"])).alias("chosen"))).otherwise(a))["chosen"]
        ).alias("doc_id"), F.lit(1).alias("more"))
    return rounded.drop("missing").join(chosen, ["origin", "doc_id"], "left").withColumn(
        "copies", F.col("copies") + F.coalesce("more", F.lit(0))).drop("more")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                cap: int = MAX_COPIES) -> DataFrame:
    """One row per document: its ``size`` in words, its source's size and target, and how many ``copies`` the mix takes.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; other columns are
    ignored. Null sources form one source, after the others. Documents without
    words weigh nothing and are taken once. ``taken`` is copies times size, at
    most ``cap`` times the size. The same rows give the same mix; rows that
    repeat a ``doc_id`` are rounded alike.
    """
    # The letter puts the null source last and makes the name never null.
    origin = F.coalesce(F.concat(F.lit("s"), F.col("source").cast("string")), F.lit("t"))
    sizes = stored(docs.select(F.col("doc_id").cast("long"), origin.alias("origin"), word_count(F.col("text")).alias("size")), "sizes")
    targets = stored(source_targets(sizes, weights, share, cap), "targets")
    counts = stored(sizes.groupBy("origin", "size").agg(F.count("*").alias("n")), "size-counts")
    rate = F.when(F.col("size") == 0, 1.0).otherwise(F.least(F.lit(float(cap)), F.exp(F.col("tilt") * F.col("size"))))
    rated = sizes.join(solve_tilts(counts, targets, cap), "origin", "left").select("doc_id", "origin", "size", rate.alias("rate"))
    return round_rates(rated, targets, cap).join(targets, "origin").select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies", "rate",
        F.when(F.col("origin") != "t", F.substring("origin", F.lit(2), F.length("origin"))).alias("source"))


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself: every document of ``docs`` as often as :func:`mix_sources` takes it, in the same columns.

    Rows that repeat an id are taken equally often, and an empty table stays empty.
    """
    copies = mix_sources(docs, **settings).groupBy("doc_id").agg(F.max("copies").cast("int").alias("copies"))
    # The input's columns stay in a struct, so that none of them can clash with those added here.
    rows = docs.select(F.struct("*").alias("doc"), F.col("doc_id").cast("long").alias("id"))
    taken = rows.join(copies.hint("merge"), F.col("id").eqNullSafe(F.col("doc_id")))
    return taken.select("doc", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("doc.*")


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mix the sources of the whole ``documents`` table in turns of 5, 2 and 1 to one and a half times its words."""
    return mix_sources(spark.read.parquet(f"{sf_dir}/documents.parquet"))
