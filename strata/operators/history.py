"""Validity intervals: what was true of a key, from when to when, and what was true on a date.

Intervals are half open: ``valid_from`` counts, ``valid_to`` is the next
interval's ``valid_from``, or null for the last one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def validity_intervals(dated: DataFrame, key: str, date: str, values: Sequence[str]) -> DataFrame:
    """Join neighbouring dates of a key with equal ``values`` (null equals null) into intervals.

    ``dated`` has one row per key and date, so a key has no more rows than the calendar has days.
    Values that come back later start a new interval.
    """
    by_date = Window.partitionBy(key).orderBy(date)
    state = F.struct(*values)
    starts = dated.withColumn("_before", F.lag(state).over(by_date)).where(~F.col("_before").eqNullSafe(state))
    return starts.select(key, *values, F.col(date).alias("valid_from"), F.lead(date).over(by_date).alias("valid_to"))


def valid_on(rows: DataFrame, history: DataFrame, key: str, date: str, values: Sequence[str]) -> DataFrame:
    """Add to each row the ``values`` that its key had on its date; null without key, date or interval.

    No row is lost or multiplied. The intervals are looked up once for each
    different pair of key and date, so a key with very many rows or very many
    intervals is never compared row by interval.
    """
    pairs = rows.select(key, date).where(F.col(key).isNotNull() & F.col(date).isNotNull()).distinct()
    marks = pairs.select(key, F.col(date).alias("_on"), F.lit(True).alias("_asked"), F.lit(None).alias("_valid")).unionByName(
        history.select(key, F.col("valid_from").alias("_on"), F.lit(False).alias("_asked"), F.struct(*values).alias("_valid")))
    # An interval that starts on a date comes before the questions about that date.
    latest = F.last("_valid", ignorenulls=True).over(Window.partitionBy(key).orderBy("_on", "_asked"))
    found = marks.withColumn("_valid", latest).where("_asked").select(
        F.col(key).alias("_key"), "_on", *[F.col(f"_valid.{v}").alias(v) for v in values])
    return rows.join(found, (F.col(key) == F.col("_key")) & (F.col(date) == F.col("_on")), "left").drop("_key", "_on")
