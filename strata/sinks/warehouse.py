"""Stored tables: Parquet tables in the session catalog under one root folder.

Stored files never change. A write puts the new rows in a folder of their own
and then points the table, or the months it replaces, to them. Which folders
are current is listed in a small state file, written once a load has ended:
a load that stops half way leaves every table as it was, and the last load can
be undone, even if its source rows are gone. Plain Parquet gives one writer at
a time.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata import schemas as S
from strata.operators.columns import in_months
from strata.session import shared_dir


class SchemaMismatchError(ValueError):
    """A DataFrame does not fit the table it is written to."""


def _sql_type(dtype: T.DataType) -> str:
    return dtype.simpleString().upper()


def check_schema(df: DataFrame, schema: T.StructType, table: str = "") -> None:
    """Raise unless ``df`` has exactly the columns and types of ``schema`` (any order)."""
    have = {f.name: f.dataType for f in df.schema.fields}
    want = {f.name: f.dataType for f in schema.fields}
    if have != want:
        missing = sorted(set(want) - set(have))
        extra = sorted(set(have) - set(want))
        wrong = sorted(k for k in set(have) & set(want) if have[k] != want[k])
        raise SchemaMismatchError(f"{table}: missing {missing}, unexpected {extra}, wrong type {wrong}")


# Where a table's rows lie below the root: one folder for each partition, by its folder name, or for the whole table ("").
Folders = dict[str, str]
# A table without partition column that rows were added to has one folder for each addition, declared as partitions of PART.
PART = "_part"
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


class Warehouse:
    """The stored tables of one database, with every earlier state of them."""

    def __init__(self, spark: SparkSession, root: str, database: str = "strata",
                 tables: dict[str, tuple[T.StructType, str | None]] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        self.tables = dict(tables or S.TABLES)
        self._state, self._before = "", None  # names of the current state and of the one before its load
        self._folders: dict[str, Folders] = {}
        self._declared: set[str] = set()
        self._loading = False
        self._made: list[str] = []  # folders that this object wrote rows to

    # -- names -----------------------------------------------------------------
    def name(self, table: str) -> str:
        return f"{self.database}.{table}"

    def schema(self, table: str) -> T.StructType:
        return self.tables[table][0]

    def partition_column(self, table: str) -> str | None:
        return self.tables[table][1]

    def storage_columns(self, table: str) -> list[str]:
        """Column order on disk: the partition column goes last."""
        part = self.partition_column(table)
        cols = [f.name for f in self.schema(table).fields if f.name != part]
        return cols + ([part] if part else [])

    # -- states ------------------------------------------------------------------
    def states(self) -> list[str]:
        """The names of all stored states, in the order in which they were written."""
        folder = f"{self.root}/_states"
        if not path_exists(self.spark, folder):
            return []
        found = file_system(self.spark, folder).listStatus(hadoop_path(self.spark, folder))
        return sorted(f.getPath().getName() for f in found if not f.getPath().getName().startswith("_"))

    def _read_state(self, state: str) -> tuple[dict[str, Folders], str | None]:
        """The folders of a state, and the state before its load. Before the first load, tables lie at ``<root>/<table>``."""
        if not state:
            return {}, None
        path = f"{self.root}/_states/{state}"
        stream = file_system(self.spark, path).open(hadoop_path(self.spark, path))
        try:
            content = json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()
        return content["folders"], content["before"]

    def _write_state(self, before: str | None) -> None:
        """Make the current folders the state that later sessions find. The file appears whole or not at all."""
        self._state, self._before = f"{time.time_ns():020d}", before
        make_dirs(self.spark, f"{self.root}/_states")
        path, fs = f"{self.root}/_states/{self._state}", file_system(self.spark, self.root)
        draft = hadoop_path(self.spark, f"{self.root}/_states/_{self._state}")
        stream = fs.create(draft)
        stream.write(bytearray(json.dumps({"before": before, "folders": self._folders}).encode()))
        stream.close()
        if not fs.rename(draft, hadoop_path(self.spark, path)):
            raise OSError(f"can't write {path}")

    @contextmanager
    def load(self) -> Iterator[None]:
        """Make all writes within one load: together they are kept, dropped if it fails, and undone by :meth:`roll_back`.

        This session sees each table's new rows at once, later sessions once the load has ended. A load within a load is part of it.
        """
        if self._loading:
            yield
            return
        self.create_tables()
        self._loading, before = True, (self._state, dict(self._folders))
        try:
            yield
            if self._folders != before[1]:
                self._write_state(before[0])
        except BaseException:
            self._show(before[1])
            raise
        finally:
            self._loading = False

    def roll_back(self) -> None:
        """Undo the last load: every table holds again what it held before. Once more undoes the load before that."""
        self.create_tables()
        if self._before is None:
            raise ValueError(f"{self.database}: there is no load to undo")
        folders, before = self._read_state(self._before)
        self._show(folders)
        self._write_state(before)

    def at(self, state: str) -> Warehouse:
        """The tables of an earlier state, for reading, in a database of their own."""
        earlier = Warehouse(self.spark, self.root, f"{self.database}_{state or 'start'}", self.tables)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {earlier.database} LOCATION '{self.root}'")
        earlier._show(self._read_state(state)[0])
        return earlier

    @property
    def state(self) -> str:
        """The name of the current state."""
        self.create_tables()
        return self._state

    def forget(self, tables: Sequence[str]) -> list[str]:
        """Give up all earlier states, and delete the older files of ``tables`` that this object wrote.

        Returns the folders with older files of other sessions. They are no longer part of any state that
        can be restored, and whoever runs the warehouse can delete them.
        """
        self.create_tables()
        self._write_state(None)
        current = [f for folders in self._folders.values() for f in folders.values()]
        fs, left = file_system(self.spark, self.root), []
        versions = f"{self.root}/_versions"
        for version in fs.listStatus(hadoop_path(self.spark, versions)) if path_exists(self.spark, versions) else []:
            for table in tables:
                folder = f"_versions/{version.getPath().getName()}/{table}"
                if any(f"{c}/".startswith(f"{folder}/") for c in current) or not path_exists(self.spark, f"{self.root}/{folder}"):
                    continue
                if folder in self._made:
                    fs.delete(hadoop_path(self.spark, f"{self.root}/{folder}"), True)
                else:
                    left.append(f"{self.root}/{folder}")
        return left

    # -- declare and read ----------------------------------------------------------
    def create_tables(self) -> None:
        """Declare the database and its tables as the last complete load left them (idempotent).

        The session catalog may be in memory, so this runs in every session before tables are read.
        """
        if self._loading:
            return
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{self.root}'")
        state = (self.states() or [""])[-1]
        if state != self._state or not self._declared:
            folders, self._before = self._read_state(state)
            self._state = state
            self._show(folders)

    def _show(self, folders: dict[str, Folders]) -> None:
        """Point all tables to ``folders``."""
        changed = [t for t in self.tables if t not in self._declared or folders.get(t) != self._folders.get(t)]
        self._folders = dict(folders)
        for table in changed:
            self._declare(table)

    def _current(self, table: str) -> Folders:
        """The folders of a table's rows; before its first write they lie directly below the root."""
        part, home = self.partition_column(table), f"{self.root}/{table}"
        if table in self._folders or not part:
            return self._folders.get(table, {"": table})
        names = [f.getPath().getName() for f in file_system(self.spark, home).listStatus(hadoop_path(self.spark, home))]
        return {n: f"{table}/{n}" for n in names if n.startswith(f"{part}=")}

    def _declare(self, table: str) -> None:
        """Declare a table over its current folders. The declaration alone is dropped and made; files stay as they are."""
        schema, part = self.tables[table]
        make_dirs(self.spark, f"{self.root}/{table}")
        folders = self._current(table)
        columns = ", ".join(f"`{f.name}` {_sql_type(f.dataType)}" for f in schema.fields)
        if not part and "" not in folders:
            part, columns = PART, f"{columns}, `{PART}` INT"
        partitioned = f" PARTITIONED BY (`{part}`)" if part else ""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name(table)}")
        self.spark.sql(f"CREATE TABLE {self.name(table)} ({columns}) USING parquet{partitioned} "
                       f"LOCATION '{self.root}/{folders.get('', table)}'")
        if part and folders:
            def value(name: str) -> str:
                text = name.split("=", 1)[1]
                return "NULL" if text == NO_VALUE else text if part == PART else f"DATE'{text}'"

            places = " ".join(f"PARTITION (`{part}` = {value(n)}) LOCATION '{self.root}/{f}'" for n, f in sorted(folders.items()))
            self.spark.sql(f"ALTER TABLE {self.name(table)} ADD {places}")
        self._declared.add(table)

    def read(self, table: str) -> DataFrame:
        """The stored table with its columns in declared order."""
        return self.spark.table(self.name(table)).select(*[f.name for f in self.schema(table).fields])

    def row_count(self, table: str) -> int:
        return self.spark.table(self.name(table)).count()

    # -- writes ------------------------------------------------------------------------
    def _checked(self, table: str, df: DataFrame) -> DataFrame:
        check_schema(df, self.schema(table), self.name(table))
        return df.select(*self.storage_columns(table))

    def _write(self, table: str, df: DataFrame, months: Sequence[dt.date | None] | None = None, add: bool = False) -> int:
        """Store rows in a new folder and point the table to it, or only its listed months. Returns the rows written.

        With ``add``, the folder comes next to those that a table without partition column has.

        ``df`` may come from the table itself, whose files stay as they are.
        """
        part, version = self.partition_column(table), f"_versions/{time.time_ns():020d}/{table}"
        if part:
            # Rebalance on the month: rows of a month go to the same tasks, so each
            # task writes few folders, and adaptive execution splits a large month
            # over several tasks (and merges small ones) from measured sizes,
            # without the extra sampling pass of a range partitioning.
            df = df.hint("rebalance", F.col(part))
        # Count rows as they are written (no second scan of the data).
        written = Observation()
        df = df.observe(written, F.count(F.lit(1)).alias("rows"))
        self._made.append(version)
        (df.write.partitionBy(part) if part else df.write).parquet(f"{self.root}/{version}")
        folders = {"": version}
        if add:
            folders = {f"{PART}={i}": f for i, f in enumerate([*self._current(table).values(), version])}
        if part:
            kept = {} if months is None else dict(self._current(table))
            for month in months or ():
                kept.pop(f"{part}={NO_VALUE if month is None else month.isoformat()}", None)
            made = file_system(self.spark, self.root).listStatus(hadoop_path(self.spark, f"{self.root}/{version}"))
            names = [f.getPath().getName() for f in made if f.isDirectory()]
            folders = kept | {n: f"{version}/{n}" for n in names if n.startswith(f"{part}=")}
        self._folders = self._folders | {table: folders}
        self._declare(table)
        if not self._loading:
            self._write_state(self._state)
        return int(written.get["rows"])

    def refresh(self, table: str, df: DataFrame) -> int:
        """Replace all rows and the declared schema (raw tables); returns rows written."""
        self.tables[table] = (T.StructType([T.StructField(f.name, f.dataType, True) for f in df.schema.fields]),
                              self.partition_column(table))
        return self._write(table, df.select(*self.storage_columns(table)))

    def reload(self, table: str, df: DataFrame) -> int:
        """Replace all rows with ``df``'s; the table definition stays (schema checked first). Returns rows written."""
        return self._write(table, self._checked(table, df))

    def overwrite_partitioned(self, table: str, df: DataFrame) -> int:
        """Replace every partition with ``df``'s rows (schema checked first); returns rows written."""
        return self.reload(table, df)

    def append(self, table: str, df: DataFrame) -> int:
        """Add rows to a table without partition column (schema checked first); stored rows are not written again."""
        if self.partition_column(table):
            raise ValueError(f"{table} is partitioned: replace its partitions instead")
        return self._write(table, self._checked(table, df), add=True)

    def replace_partitions(self, table: str, source: DataFrame, values: Sequence[dt.date | None]) -> None:
        """Replace the listed partitions with ``source``'s rows in them; a listed
        partition without source rows ends empty, other partitions are untouched."""
        listed = in_months(self.partition_column(table), values)
        self._write(table, self._checked(table, source.where(listed)), values)

    def merge(self, table: str, next_state: DataFrame, touched: DataFrame | None = None) -> None:
        """Persist a next state computed from the table itself.

        For a partitioned table, ``touched`` (a one-column DataFrame of
        partition values) limits the rewrite to those partitions and
        ``next_state`` need only hold their rows.
        """
        if self.partition_column(table) is None or touched is None:
            self._write(table, self._checked(table, next_state))
        else:
            # Partition values are few: months, bounded by the calendar.
            self.replace_partitions(table, next_state, [r[0] for r in touched.distinct().collect()])

    # -- views -------------------------------------------------------------------------
    def publish_view(self, view: str, table: str, columns: Sequence[str]) -> None:
        """A view over the stored table: it always shows the table's current rows."""
        cols = ", ".join(f"`{c}`" for c in columns)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name(view)} AS SELECT {cols} FROM {self.name(table)}")

    def read_view(self, view: str) -> DataFrame:
        return self.spark.table(self.name(view))


def hadoop_path(spark: SparkSession, path: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)


def file_system(spark: SparkSession, path: str):
    """The file system that holds ``path`` (any Hadoop-supported scheme)."""
    return hadoop_path(spark, path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    return bool(file_system(spark, path).exists(hadoop_path(spark, path)))


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a folder the warehouse owns (and its parents) if it is missing."""
    if not path_exists(spark, path):
        file_system(spark, path).mkdirs(hadoop_path(spark, path))


def default_root(spark: SparkSession, database: str) -> str:
    """A folder for ``database`` under the session's shared checkpoint folder."""
    return f"{shared_dir(spark)}/warehouse/{database}"


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` worked out once and kept as Parquet in the shared folder, outside all stored tables.

    Unlike a checkpoint, it is compressed, and later steps read only the columns they use.
    """
    path = f"{shared_dir(df.sparkSession)}/staged/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
