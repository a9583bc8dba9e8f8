"""A folder of written tables, replaced whole build by build.

Layout under ``root``::

    builds/<build_id>/<table>/...      Parquet files of one table
    builds/<build_id>/_COMMITTED       marker written after every table of the build

A build becomes visible only when its marker exists, so a failed run leaves
the previous build readable and a rerun never doubles rows: it writes a new
build id.  Readers take, per table, the newest committed build holding it.
Build ids sort by creation time.  Old builds are kept; removing them is left
to the operator of the folder.

File-system calls go through Hadoop's FileSystem API, so the same code works
on a local disk, HDFS or an object store.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import uuid
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

MARKER = "_COMMITTED"
#: Codec of the written tables: neighbouring rows repeat most of their names and areas.
CODEC = "zstd"
#: Files that one task may keep open, one for each year of its rows.
OPEN_FILES = 64


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def touch(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.create(p, True).close()


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def delivery_stamp(spark: SparkSession, source_dir: str, tables: Sequence[str]) -> str:
    """A mark that changes when the files of any of the tables do (names, sizes or times)."""
    found = []
    for table in tables:
        fs, p = _fs(spark, f"{source_dir.rstrip('/')}/{table}.parquet")
        for f in fs.listStatus(p) if fs.exists(p) else []:
            found.append((table, f.getPath().getName(), f.getLen(), f.getModificationTime()))
    return hashlib.sha256(repr(sorted(found)).encode()).hexdigest()[:32]


def new_build_id() -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def files_side_by_side(spark: SparkSession) -> AbstractContextManager[None]:
    """Let each task fill the files of all its years at once, instead of sorting its rows first."""
    return _setting(spark, "spark.sql.maxConcurrentOutputFileWriters", str(OPEN_FILES))


def joins_where_units_lie(spark: SparkSession) -> AbstractContextManager[None]:
    """Let joins by unit and year use rows that are dealt by unit, instead of dealing them anew."""
    return _setting(spark, "spark.sql.requireAllClusterKeysForCoPartition", "false")


class WriteCheckError(RuntimeError):
    """The rows read back differ from the rows written."""


class Build:
    """One build in progress: tables are written into its folder, then committed."""

    def __init__(self, store: "TableStore", build_id: str):
        self.store = store
        self.build_id = build_id
        self.root = f"{store.root}/builds/{build_id}"
        self.rows: dict[str, int] = {}

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def write(self, table: str, df: DataFrame, partition_by: Sequence[str] = (),
              sort_within: Sequence[str] = (), verify: bool = True,
              as_dealt: bool = False) -> DataFrame:
        """Write ``df`` as ``table``; count rows while writing and check the read-back count.

        The row count is taken with an observation during the write itself,
        so the plan is not run twice.  Rows of one partition value are brought together
        first, in as many tasks as their size calls for, so that files stay few.  Rows are sorted within each task by
        ``sort_within`` (no global sort) to cluster files for min/max skipping.
        With ``as_dealt`` the rows, already few to a task and in order, are neither moved nor
        sorted: each task writes a file for each partition value it has.
        """
        obs = Observation(f"write_{table}_{self.build_id}")
        observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
        if partition_by and not as_dealt:
            observed = observed.hint("rebalance", *map(F.col, partition_by))
        if sort_within and not as_dealt:
            observed = observed.sortWithinPartitions(*sort_within)
        writer = observed.write.mode("overwrite").option("compression", CODEC)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if as_dealt:
            with files_side_by_side(self.store.spark):
                writer.parquet(self.path(table))
        else:
            writer.parquet(self.path(table))
        written = int(obs.get["rows"])
        back = self.store.spark.read.parquet(self.path(table))
        if verify:
            read = back.count()
            if read != written:
                raise WriteCheckError(f"{table}: wrote {written} rows, read back {read}")
        self.rows[table] = written
        return back

    def commit(self) -> None:
        touch(self.store.spark, f"{self.root}/{MARKER}")


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def begin(self) -> Build:
        return Build(self, new_build_id())

    def committed_builds(self) -> list[str]:
        builds = list_dirs(self.spark, f"{self.root}/builds")
        return [b for b in builds if path_exists(self.spark, f"{self.root}/builds/{b}/{MARKER}")]

    def path(self, table: str) -> str | None:
        """Folder of the newest committed version of ``table`` (None if there is none)."""
        for build_id in reversed(self.committed_builds()):
            candidate = f"{self.root}/builds/{build_id}/{table}"
            if path_exists(self.spark, candidate):
                return candidate
        return None

    def read(self, table: str) -> DataFrame:
        path = self.path(table)
        if path is None:
            raise FileNotFoundError(f"no committed build holds table {table!r} in {self.root}")
        return self.spark.read.parquet(path)
