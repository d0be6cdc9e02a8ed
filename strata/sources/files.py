"""Landing files: delimited text and JSON, read with every field as text."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Sequence
from urllib.parse import unquote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.sets import union_sources

LANDED = "_metadata.file_modification_time"
JSON_SPACE = re.compile(r"[ \t\r\n]*")


def read_delimited(spark: SparkSession, path: str | Sequence[str], sep: str = ";") -> DataFrame:
    """A delimited file with a header row; every field stays text (leading zeros survive).

    A quote inside a quoted field is doubled. An empty field is null, a quoted
    empty one is empty text. No field spans lines, so large files are split.
    """
    return (spark.read.option("header", True).option("sep", sep)
            .option("inferSchema", False).option("mode", "PERMISSIVE")
            .option("escape", '"').option("nullValue", "\0")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(path if isinstance(path, str) else list(path)))


def read_json_text(spark: SparkSession, path: str | Sequence[str], fields: Sequence[str] | None = None,
                   multi_line: bool = True) -> DataFrame:
    """JSON objects with every top-level field read as nullable text.

    With ``fields`` the schema is known and the files are read once;
    otherwise a first pass discovers the keys.
    """
    paths = path if isinstance(path, str) else list(path)
    if fields is None:
        fields = spark.read.option("multiLine", multi_line).json(paths).columns
        fields = [f for f in fields if f != "_corrupt_record"]
    schema = T.StructType([T.StructField(f, T.StringType(), True) for f in fields])
    return spark.read.schema(schema).option("multiLine", multi_line).json(paths)


def with_source_file(df: DataFrame, name: str = "nombre_archivo") -> DataFrame:
    """Record each row's source file name, without its directory."""
    return df.withColumn(name, F.col("_metadata.file_name"))


def file_headers(spark: SparkSession, path: str | Sequence[str]) -> dict[str, str]:
    """The first line of every file matched by ``path``; nothing else of a file is read."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    headers = {}
    for name in spark.read.text(path if isinstance(path, str) else list(path)).inputFiles():
        file = jvm.org.apache.hadoop.fs.Path(unquote(name))
        lines = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(file.getFileSystem(conf).open(file), "UTF-8"))
        headers[unquote(name)] = lines.readLine() or ""
        lines.close()
    return headers


def read_json_documents(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """One ``documento`` per element of the JSON array in each file, spelled as in the file, with ``recibido``.

    A file that is not one whole array comes back as a single document, so a
    file cut off half way ends in quarantine. Each file must fit in a task's
    memory, as always with JSON that is not one object per line.
    """
    paths = path if isinstance(path, str) else list(path)
    files = spark.read.text(paths, wholetext=True).select("value", F.col(LANDED).alias("recibido"))
    return files.mapInPandas(_documents, "documento string, recibido timestamp")


def _documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for text, landed in zip(batch["value"], batch["recibido"]):
            yield pd.DataFrame({"documento": array_elements(text), "recibido": landed})


def array_elements(text: str) -> list[str]:
    """The source text of each element of a JSON array, or the whole text if it is no complete array."""
    found, at, read = [], JSON_SPACE.match(text).end(), json.JSONDecoder().raw_decode
    if text[at:at + 1] != "[":
        return [text]
    at = JSON_SPACE.match(text, at + 1).end()
    while text[at:at + 1] != "]" or found:
        try:
            end = read(text, at)[1]
        except ValueError:
            return [text]
        found.append(text[at:end])
        at = JSON_SPACE.match(text, end).end()
        if text[at:at + 1] != ",":
            break
        at = JSON_SPACE.match(text, at + 1).end()
    whole = text[at:at + 1] == "]" and not text[at + 1:].strip()
    return found if whole else [text]


def read_delimited_files(spark: SparkSession, path: str | Sequence[str], sep: str = "|",
                         file_name_col: str | None = "nombre_archivo", landed_col: str | None = None) -> DataFrame:
    """Delimited files whose headers may differ, aligned by column name.

    Files are grouped by header; each group is read with its own header and
    the groups are stacked by name, so a column missing from some files is
    null there and no value shifts into another column. Only file paths and
    headers (one per file) reach the driver. ``landed_col`` adds each file's
    modification time.
    """
    groups: dict[str, list[str]] = {}
    for file, header in file_headers(spark, path).items():
        groups.setdefault(header, []).append(file)
    parts = []
    for _, files in sorted(groups.items()):
        part = read_delimited(spark, sorted(files), sep=sep)
        extra = {file_name_col: F.col("_metadata.file_name"), landed_col: F.col(LANDED)}
        part = part.select("*", *[value.alias(name) for name, value in extra.items() if name])
        parts.append(part)
    if not parts:
        raise FileNotFoundError(f"no files match {path}")
    return union_sources(*parts)
