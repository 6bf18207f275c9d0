"""Atomic table publication on plain Parquet folders.

A table is a root folder holding one sub-folder per version,
``<root>/v00000000000000000001`` and so on.  A writer always writes a new
version; Spark's output committer moves the files into place at job commit
and then writes ``_SUCCESS``, so a version without ``_SUCCESS`` is incomplete
and never read.  Readers resolve the newest complete version once and keep
that DataFrame, so a rebuild running meanwhile cannot mix versions into what
they serve.  A failed write leaves the previous version as the current one.

Tables with a date column can be kept in yearly slices (``sources.slices``): a
new version then writes only the years that changed and takes over the others.

This covers one writer per table.  Concurrent writers call for a transactional
table format with MERGE.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tickerlake.sources.slices import read_slices, slice_list, write_slices

_PREFIX = "v"
_DIGITS = 20
_MARKER = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath, _ = _fs(spark, path)
    return bool(fs.exists(jpath))


def _mark_complete(spark: SparkSession, folder: str) -> None:
    fs, jpath, _ = _fs(spark, f"{folder}/{_MARKER}")
    fs.create(jpath, False).close()


def _kept_slices(spark: SparkSession, folder: str | None, years: Collection[int] | None) -> dict[str, str]:
    """The slices in the list of ``folder`` that a write of ``years`` leaves as they are."""
    listed = slice_list(spark, folder) if folder and years is not None else None
    replaced = {str(year) for year in years or ()}
    return {year: path for year, path in listed["slices"].items() if year not in replaced} if listed else {}


class VersionedTable:
    """A table whose every write is a new, atomically visible version.

    With ``date_col`` it is kept in slices of that date's year.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType | None = None, date_col: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.date_col = date_col

    def version_path(self, version: int) -> str:
        return f"{self.root}/{_PREFIX}{version:0{_DIGITS}d}"

    def versions(self, complete_only: bool = True) -> list[int]:
        """Version numbers, oldest first; by default only complete ones."""
        fs, jpath, jvm = _fs(self.spark, self.root)
        if not fs.exists(jpath):
            return []
        found = []
        for status in fs.listStatus(jpath):
            name = status.getPath().getName()
            if not (status.isDirectory() and name.startswith(_PREFIX) and name[len(_PREFIX):].isdigit()):
                continue
            if not complete_only or fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), _MARKER)):
                found.append(int(name[len(_PREFIX):]))
        return sorted(found)

    def latest_version(self) -> int | None:
        found = self.versions()
        return found[-1] if found else None

    def exists(self) -> bool:
        return self.latest_version() is not None

    def read(self, version: int | None = None, years: Collection[int] | None = None) -> DataFrame:
        """Scan one complete version (the newest by default); of a table in slices, only ``years`` if given."""
        version = self.latest_version() if version is None else version
        if version is None:
            raise FileNotFoundError(f"no complete version of {self.root}")
        listed = slice_list(self.spark, self.version_path(version)) if self.date_col else None
        if listed:
            return read_slices(self.spark, self.root, listed, years)
        reader = self.spark.read
        if self.schema is not None:
            reader = reader.schema(self.schema)
        return reader.parquet(self.version_path(version))

    def read_or_empty(self) -> DataFrame:
        """The newest version, or zero rows of the declared schema."""
        if self.exists():
            return self.read()
        if self.schema is None:
            raise FileNotFoundError(f"no complete version of {self.root} and no schema")
        return self.spark.createDataFrame([], self.schema)

    def publish(
        self,
        df: DataFrame,
        version: int | None = None,
        sort_by: list[str] | None = None,
        years: Collection[int] | None = None,
    ) -> int:
        """Write ``df`` as a new version and return its number.

        The previous version stays readable until this one is complete.
        ``sort_by`` sorts every output file by those columns (a local sort,
        no shuffle) so that Parquet min/max statistics let point and range
        reads on them skip most row groups.  With ``years``, ``df`` holds all
        rows of those years, and a table in slices takes over its other years.
        """
        latest = self.latest_version()
        if version is None:
            # Skip numbers left by failed attempts as well as complete ones.
            taken = self.versions(complete_only=False)
            version = taken[-1] + 1 if taken else 1
        if self.date_col:
            kept = _kept_slices(self.spark, self.version_path(latest) if latest else None, years)
            folder = self.version_path(version)
            write_slices(df, self.root, folder.removeprefix(f"{self.root}/"), self.date_col, sort_by or [], kept)
            _mark_complete(self.spark, folder)
            return version
        if sort_by:
            df = df.sortWithinPartitions(*sort_by)
        df.write.mode("errorifexists").parquet(self.version_path(version))
        return version


class GoldSnapshot:
    """One resolved Gold version: every read goes to the same version."""

    def __init__(self, store: "GoldStore", version: int, locations: dict[str, str]):
        self.store = store
        self.version = version
        self.locations = locations

    def tables(self) -> list[str]:
        return sorted(self.locations)

    def slices(self, name: str) -> dict[str, str]:
        """The folder of each year of a table kept in slices; none if the version lacks it."""
        listed = slice_list(self.store.spark, self.locations[name]) if name in self.locations else None
        return listed["slices"] if listed else {}

    def read(self, name: str, years: Collection[int] | None = None) -> DataFrame:
        if name not in self.locations:
            raise KeyError(f"{name} is not in Gold version {self.version}")
        listed = slice_list(self.store.spark, self.locations[name])
        if listed:
            return read_slices(self.store.spark, self.store.root, listed, years)
        return self.store.spark.read.parquet(self.locations[name])


class GoldStore:
    """Several tables published together as one version.

    A version folder holds one sub-folder per table written in it and becomes
    visible when its own ``_SUCCESS`` marker is created, after every table of
    the version is complete.  A table skipped by a version keeps the one of
    the newest earlier version that has it.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._numbers = VersionedTable(spark, root)

    def version_path(self, version: int) -> str:
        return self._numbers.version_path(version)

    def versions(self) -> list[int]:
        return self._numbers.versions()

    def begin(self) -> int:
        """Reserve a new version number (not visible until ``commit``)."""
        taken = self._numbers.versions(complete_only=False)
        version = taken[-1] + 1 if taken else 1
        fs, jpath, _ = _fs(self.spark, self.version_path(version))
        fs.mkdirs(jpath)
        return version

    def write(self, version: int, name: str, df: DataFrame, sort_by: list[str] | None = None) -> str:
        """Write one table of ``version`` (sorted within files by ``sort_by``)."""
        path = f"{self.version_path(version)}/{name}"
        if sort_by:
            df = df.sortWithinPartitions(*sort_by)
        df.write.mode("errorifexists").parquet(path)
        return path

    def commit(self, version: int) -> None:
        """Make ``version`` visible (creates its ``_SUCCESS`` marker)."""
        _mark_complete(self.spark, self.version_path(version))

    def _tables_in(self, version: int) -> list[str]:
        fs, jpath, jvm = _fs(self.spark, self.version_path(version))
        names = []
        for status in fs.listStatus(jpath):
            name = status.getPath().getName()
            if status.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), _MARKER)):
                names.append(name)
        return names

    def resolve(self, version: int | None = None) -> GoldSnapshot:
        """Pin one complete version (the newest by default); each table comes
        from the newest complete version up to it that has the table."""
        complete = [v for v in self.versions() if version is None or v <= version]
        if not complete:
            raise FileNotFoundError(f"no complete Gold version in {self.root}")
        locations: dict[str, str] = {}
        for v in reversed(complete):
            for name in self._tables_in(v):
                locations.setdefault(name, f"{self.version_path(v)}/{name}")
        return GoldSnapshot(self, complete[-1], locations)


class GroupedTable:
    """One table of a group version that is being written.

    Offers what a load needs of a ``VersionedTable``, but what it publishes
    becomes visible only when the group commits the version.  With ``date_col``
    it is kept in slices of that date's year.
    """

    def __init__(self, store: GoldStore, version: int, name: str, schema: T.StructType, date_col: str | None = None):
        self.spark = store.spark
        self.store = store
        self.version = version
        self.name = name
        self.schema = schema
        self.date_col = date_col
        self.root = f"{store.root}/{name}"

    def _published(self) -> GoldSnapshot | None:
        snapshot = self.store.resolve() if self.store.versions() else None
        return snapshot if snapshot is not None and self.name in snapshot.locations else None

    def exists(self) -> bool:
        return self._published() is not None

    def in_newest_version(self) -> bool:
        """Whether the group's newest version wrote this table itself."""
        snapshot = self._published()
        return snapshot is not None and snapshot.locations[self.name].startswith(self.store.version_path(snapshot.version))

    def latest_version(self) -> int | None:
        snapshot = self._published()
        return None if snapshot is None else snapshot.version

    def read(self, version: int | None = None, years: Collection[int] | None = None) -> DataFrame:
        """The table as written in ``version``, or as last published; in slices, only ``years`` if given."""
        if version is not None:
            folder = f"{self.store.version_path(version)}/{self.name}"
            return GoldSnapshot(self.store, version, {self.name: folder}).read(self.name, years)
        snapshot = self._published()
        if snapshot is None:
            raise FileNotFoundError(f"{self.root} has no published version")
        return snapshot.read(self.name, years)

    def read_or_empty(self) -> DataFrame:
        return self.read() if self.exists() else self.spark.createDataFrame([], self.schema)

    def publish(
        self, df: DataFrame, sort_by: list[str] | None = None, years: Collection[int] | None = None
    ) -> int:
        if self.date_col is None:
            self.store.write(self.version, self.name, df, sort_by)
            return self.version
        published = self._published()
        kept = _kept_slices(self.spark, published.locations[self.name] if published else None, years)
        folder = f"{self.store.version_path(self.version)}/{self.name}"
        write_slices(df, self.store.root, folder.removeprefix(f"{self.store.root}/"), self.date_col, sort_by or [], kept)
        _mark_complete(self.spark, folder)
        return self.version
