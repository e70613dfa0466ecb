"""Writing, versioning and registering tables on plain Parquet.

Parquet has no transaction log, and overwriting a path from a DataFrame that
reads it fails.  Tables that get rewritten are therefore stored as numbered
version folders (``<root>/v000001``, ``v000002`` ...).  A rewrite goes to a new
folder; the table becomes the new version only once Spark has committed the
folder (its ``_SUCCESS`` marker exists), so readers see the old or the new
table, never half of one.

A change to some partitions of a table only writes those.  They go to a numbered
folder of their own (``u000003``), and each partition is read from the newest
committed folder that has it; all other files stay as they are.  Appends go to the
folder that a partition is read from.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Mapping, Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

_SUCCESS = "_SUCCESS"
#: How Spark names the folder of rows without a partition value.
_NO_VALUE = "__HIVE_DEFAULT_PARTITION__"
#: Table property with the newest version folder that a name was pointed to.
_NEWEST = "newest_folder"


def _quote(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def qualified(name: str, database: str | None = None) -> str:
    """A quoted, optionally database-qualified table identifier."""
    return f"{_quote(database)}.{_quote(name)}" if database else _quote(name)


def _writer(df: DataFrame, mode: str, exclude: Sequence[str], partition_column: str | None) -> DataFrameWriter:
    writer = df.drop(*exclude).write.mode(mode).format("parquet")
    if partition_column:
        writer = writer.partitionBy(partition_column)
    return writer


def append_partitioned(df: DataFrame, path: str, partition_column: str, exclude: Sequence[str] = ()) -> None:
    """Append rows to a table partitioned by one column."""
    _writer(df, "append", exclude, partition_column).save(path)


def overwrite_partitioned(df: DataFrame, path: str, partition_column: str, exclude: Sequence[str] = ()) -> None:
    """Replace a partitioned table entirely, partitions absent from the input included."""
    (_writer(df, "overwrite", exclude, partition_column)
     .option("partitionOverwriteMode", "static").save(path))


def write_unpartitioned(df: DataFrame, path: str, mode: str = "overwrite", exclude: Sequence[str] = ()) -> None:
    """Write an unpartitioned table in the given mode."""
    _writer(df, mode, exclude, None).save(path)


def save_table(df: DataFrame, name: str, path: str | None = None, mode: str = "overwrite",
               database: str | None = None, partition_column: str | None = None) -> None:
    """Write rows and register them under a catalog name (optionally at a location).

    ``mode="append"`` creates the table when it is missing.
    """
    writer = _writer(df, mode, (), partition_column)
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(qualified(name, database))


def use_database(spark: SparkSession, database: str) -> None:
    """Create the database if it is missing and make it current."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}")
    spark.catalog.setCurrentDatabase(database)


def _partition_spec(folder: str) -> str:
    """A partition in SQL, from its folder's name."""
    column, value = folder.split("=", 1)
    quoted = "null" if value == _NO_VALUE else "'" + unquote(value).replace("\\", "\\\\").replace("'", "\\'") + "'"
    return f"PARTITION ({_quote(unquote(column))}={quoted})"


def register_table(spark: SparkSession, name: str, path: str, partition_column: str | None = None,
                   database: str | None = None, partitions: Mapping[str, str] | None = None,
                   unmoved: Collection[str] = ()) -> None:
    """Bind a name to a stored location, replacing any earlier binding.

    ``partitions`` maps the names of partition folders to the places of their files,
    if these aren't all below ``path``; those in ``unmoved`` are where the name found
    them before.  A name in use moves to the new place without
    ever being absent: a reader finds each partition's old or new files.  Only a name
    whose columns differ from the new ones is dropped and made again.  Data files stay.
    A name whose table owns its files is refused, since they would be lost.
    """
    ident = qualified(name, database)
    known = spark.catalog.tableExists(ident)
    if known and spark.catalog.getTable(ident).tableType == "MANAGED":
        raise ValueError(f"{ident} owns its data files: move or drop that table before reusing its name")
    location = path.replace("'", "\\'")
    if known:
        stored = spark.read.parquet(path)
        listed = {c.name for c in spark.catalog.listColumns(ident) if c.isPartition}
        if spark.table(ident).schema != stored.schema or listed != ({partition_column} if partition_column else set()):
            spark.sql(f"DROP TABLE {ident}")
            known = False
    if not known:
        spark.catalog.createTable(ident, path=path, source="parquet")
        if partition_column:
            spark.sql(f"ALTER TABLE {ident} RECOVER PARTITIONS")
    else:
        spark.sql(f"ALTER TABLE {ident} SET LOCATION '{location}'")
    if partition_column and (known or partitions):
        if partitions is None:
            partitions = partition_folders(spark, path)
        if not known:
            unmoved = [folder for folder, place in partitions.items() if place == f"{path}/{folder}"]
        present = {r.partition for r in spark.sql(f"SHOW PARTITIONS {ident}").collect()}
        for folder, place in partitions.items():
            place = place.replace("'", "\\'")
            if folder not in present:
                spark.sql(f"ALTER TABLE {ident} ADD IF NOT EXISTS {_partition_spec(folder)} LOCATION '{place}'")
            elif folder not in unmoved:
                spark.sql(f"ALTER TABLE {ident} {_partition_spec(folder)} SET LOCATION '{place}'")
        for folder in present - set(partitions):
            spark.sql(f"ALTER TABLE {ident} DROP IF EXISTS {_partition_spec(folder)}")
    spark.catalog.refreshTable(ident)


def _folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in a folder, none if it doesn't exist."""
    root = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
    return [s.getPath().getName() for s in fs.listStatus(root) if s.isDirectory()] if fs.exists(root) else []


def partition_folders(spark: SparkSession, path: str) -> dict[str, str]:
    """Where each partition's files lie in a table folder."""
    return {name: f"{path}/{name}" for name in _folders(spark, path) if "=" in name}


def _number(folder: str) -> int:
    """The number of a version folder."""
    return int(re.search(r"\d+$", folder)[0])


class VersionedTable:
    """A table stored as numbered, fully committed version folders under ``root``."""

    def __init__(self, spark: SparkSession, root: str, partition_column: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.partition_column = partition_column

    def _numbered(self, kind: str) -> list[int]:
        """Numbers of the folders of one kind, committed or not."""
        return sorted(int(name[1:]) for name in _folders(self.spark, self.root) if re.fullmatch(kind + r"\d+", name))

    def _committed(self, path: str) -> bool:
        marker = self.spark._jvm.org.apache.hadoop.fs.Path(path, _SUCCESS)
        return marker.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(marker)

    def versions(self) -> list[int]:
        """Numbers of the committed whole versions in ascending order."""
        return [n for n in self._numbered("v") if self._committed(self.version_path(n))]

    def version_path(self, version: int) -> str:
        return f"{self.root}/v{version:06d}"

    def current_path(self) -> str | None:
        """The newest whole version; later changes of single partitions lie beside it."""
        versions = self.versions()
        return self.version_path(versions[-1]) if versions else None

    def changes(self) -> list[str]:
        """Folders of committed partition changes since the newest whole version, in order."""
        whole = (self.versions() or [0])[-1]
        paths = [f"{self.root}/u{n:06d}" for n in self._numbered("u") if n > whole]
        return [p for p in paths if self._committed(p)]

    def partitions(self) -> dict[str, str]:
        """Where the current files of each partition lie, by the name of its folder."""
        found: dict[str, str] = {}
        for path in [self.current_path(), *self.changes()]:
            found |= partition_folders(self.spark, path) if path else {}
        return found

    def exists(self) -> bool:
        return self.current_path() is not None

    def read(self) -> DataFrame:
        path = self.current_path()
        if path is None:
            raise FileNotFoundError(f"table at {self.root} has no committed version")
        if not self.changes():
            return self.spark.read.parquet(path)
        written: dict[str, list[str]] = {}
        for place in self.partitions().values():
            written.setdefault(place.rsplit("/", 1)[0], []).append(place)
        return reduce(DataFrame.unionByName, [
            self.spark.read.option("basePath", base).parquet(*places) for base, places in written.items()])

    def _next_number(self) -> int:
        """After all whole versions that are committed, and all partition changes."""
        return max([0, *self.versions(), *self._numbered("u")]) + 1

    def replace(self, df: DataFrame) -> str:
        """Write ``df`` as a new version; it becomes current when committed.

        A retried write goes to the same uncommitted folder and overwrites it,
        so a retry never doubles rows.
        """
        target = self.version_path(self._next_number())
        if self.partition_column:
            overwrite_partitioned(df, target, self.partition_column)
        else:
            write_unpartitioned(df, target, "overwrite")
        return target

    def replace_partitions(self, df: DataFrame, emptied: Sequence[object] = ()) -> str:
        """Write the partitions that ``df`` has rows of anew, and leave those in ``emptied`` without rows.

        Readers see all of the change or none of it.  The files of other partitions aren't touched.
        """
        numbers = [self._next_number() - 1, *self._numbered("v")]
        target = f"{self.root}/u{max(numbers) + 1:06d}"
        for value in emptied:
            folder = f"{self.partition_column}={_NO_VALUE if value is None else value}"
            write_unpartitioned(df.limit(0), f"{target}/{folder}", exclude=[self.partition_column])
        append_partitioned(df, target, self.partition_column)
        return target

    def append(self, df: DataFrame) -> str:
        """Append to the current version, or create the first version."""
        target = self.current_path()
        if target is None:
            return self.replace(df)
        if not self.partition_column:
            write_unpartitioned(df, target, "append")
            return target
        changed = self.changes()
        if changed:
            # A changed partition is read from a folder of its own, so its new rows belong there.
            places = self.partitions()
            rest, column = df, F.col(self.partition_column)
            for path in changed:
                names = [n.split("=", 1)[1] for n, place in places.items() if place.startswith(f"{path}/")]
                here = F.coalesce(column.cast("string"), F.lit(_NO_VALUE)).isin(names)
                if df.filter(here).limit(1).count():
                    append_partitioned(df.filter(here), path, self.partition_column)
                rest = rest.filter(~here)
            df = rest
        append_partitioned(df, target, self.partition_column)
        return target

    def register(self, name: str, database: str | None = None) -> None:
        """Point the catalog name at the current files."""
        path = self.current_path()
        if path is None:
            raise FileNotFoundError(f"table at {self.root} has no committed version")
        if not self.partition_column:
            register_table(self.spark, name, path, None, database)
            return
        # The name remembers the newest folder that it was pointed to: only later ones hold moved partitions.
        places, ident = self.partitions(), qualified(name, database)
        newest = ""
        if self.spark.catalog.tableExists(ident):
            newest = {r.key: r.value for r in self.spark.sql(f"SHOW TBLPROPERTIES {ident}").collect()}.get(_NEWEST, "")
        seen = newest.startswith(f"{self.root}/")
        unmoved = {f for f, place in places.items() if seen and _number(place.rsplit("/", 1)[0]) <= _number(newest)}
        register_table(self.spark, name, path, self.partition_column, database, places, unmoved)
        last = max([path, *self.changes()], key=_number).replace("'", "\\'")
        self.spark.sql(f"ALTER TABLE {ident} SET TBLPROPERTIES ('{_NEWEST}'='{last}')")
