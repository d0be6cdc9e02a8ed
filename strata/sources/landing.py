"""The raw landing tables: in-person purchases, online documents, invoice lines.

Each arrives as text exactly as the source systems wrote it, with
``recibido``, the landing time of the file the row came from. The tables
are append-only by landing time, so ``landed_before`` reproduces what had
landed at any earlier moment (for replaying or back-filling a load).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.files import LANDED, read_delimited, read_delimited_files, read_json_documents

IN_PERSON_TABLE = "compras_presencial"
ONLINE_TABLE = "compras_online"
LINES_TABLE = "detalles_tienda"


@dataclass(frozen=True)
class RawSources:
    """The three landing tables as DataFrames."""

    in_person: DataFrame
    online: DataFrame
    lines: DataFrame

    @classmethod
    def from_dir(cls, spark: SparkSession, folder: str) -> "RawSources":
        """Read ``<folder>/<table>.parquet`` for each landing table."""
        folder = folder.rstrip("/")
        return cls(
            in_person=spark.read.parquet(f"{folder}/{IN_PERSON_TABLE}.parquet"),
            online=spark.read.parquet(f"{folder}/{ONLINE_TABLE}.parquet"),
            lines=spark.read.parquet(f"{folder}/{LINES_TABLE}.parquet"),
        )

    @classmethod
    def from_files(cls, spark: SparkSession, in_person: str, online: str, lines: str) -> "RawSources":
        """Read the files as the source systems deliver them, each a path, folder or pattern.

        ``in_person``: delimited by ``;``. ``online``: JSON arrays of purchase
        documents. ``lines``: one file per store, delimited by ``|``, whose
        headers may differ. A row's landing time is its file's modification time.
        """
        return cls(in_person=read_delimited(spark, in_person).select("*", F.col(LANDED).alias("recibido")),
                   online=read_json_documents(spark, online),
                   lines=read_delimited_files(spark, lines, landed_col="recibido"))

    def landed_before(self, cutoff: dt.datetime) -> "RawSources":
        """Only rows whose ``recibido`` is before ``cutoff`` (pushed to the Parquet scan)."""
        cond = F.col("recibido") < F.lit(cutoff)
        return RawSources(self.in_person.where(cond), self.online.where(cond), self.lines.where(cond))
