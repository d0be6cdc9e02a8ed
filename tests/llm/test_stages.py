"""Every stage of the corpus pipeline with clashing column names and with an empty table."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

CLASHING = ["row_key", "removed_lines", "removed_words", "kept", "doc", "id", "dropped_id", "component_id", "class", "copies", "mixed_id",
            "mix_copies", "mix_copy", "col", "origin", "size", "rate", "taken", "part", "number", "length", "sequence_id", "offset", "hash",
            "host", "kind", "start", "end", "label", "features", "place", "doc.text", "N w"]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_keeps_clashing_columns(spark, name, stage):
    """The texts are made up for this test."""
    text = F.concat_ws(" ", F.transform(F.sequence(F.lit(0), F.lit(60)), lambda i: F.hex(F.xxhash64("doc_id", i))))
    docs = spark.range(30).toDF("doc_id").select(
        "doc_id", F.when(F.col("doc_id") > 0, text).alias("text"), F.lit("s").alias("source"), F.lit(0).alias("n_chars"),
        *[F.lit(f"own {c}").alias(c) for c in CLASHING])
    result = stage(spark, docs, "")
    rows = result.collect()
    assert len({r.doc_id for r in rows}) >= 15
    if stage is not corpus_pipeline.STAGES[-1][1]:
        assert result.columns == docs.columns
        assert all(r[c] == f"own {c}" for r in rows for c in CLASHING)
    assert stage(spark, docs.limit(0), "").count() == 0
