"""Intermediate tables in the cluster's shared folder.

A written table cuts the lineage: when an executor is lost, only the tasks
that read the table run again, not the work that made it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from strata.session import shared_dir

_made: dict[str, str] = {}  # folders that this process wrote, by their unique last name


def new_folder(spark: SparkSession, name: str) -> str:
    """A path that nothing uses yet, below the folder all executors share."""
    return f"{shared_dir(spark)}/llm/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and return the written table."""
    path = new_folder(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    _made[path.rsplit("/", 1)[1]] = path
    return df.sparkSession.read.schema(df.schema).parquet(path)


def discard(*tables: DataFrame) -> None:
    """Delete tables that :func:`stored` wrote in this process, once nothing reads them any more; others stay."""
    for table in tables:
        spark = table.sparkSession
        for name in {file.rsplit("/", 2)[1] for file in table.inputFiles()} & _made.keys():
            path = spark._jvm.org.apache.hadoop.fs.Path(_made.pop(name))
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
