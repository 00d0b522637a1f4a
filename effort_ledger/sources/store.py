"""The tables the jobs write: bookings by month, ticket snapshots, quarantine and rejects.

Writes are arranged so that a job stopped at any point can simply be run again:

* tables written whole (the tickets) are numbered snapshots. A write adds one and never touches
  the one being read; the newest complete snapshot counts.
* tables replaced by partition (the bookings, by month) keep their rows in folders that are never
  written twice. A small snapshot names the folder that holds each partition, so any number of
  partitions changes in one step, when the next snapshot is complete. Others are not rewritten.
* quarantine and reject tables are logs: a run adds the rows of files that no finished run
  covered, so running again adds nothing.

Rows are gathered by partition with a rebalance: adaptive execution gives a small partition few
files, and splits one that holds much of the table over several tasks.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_PLACES = T.StructType([T.StructField("partition", T.StringType()),
                        T.StructField("write", T.StringType())])

_FILE = T.StructField("file_seq", T.LongType())


def in_values(column: Column, values: Iterable) -> Column:
    """Whether ``column`` has one of ``values``; null matches null."""
    values = list(values)
    found = column.isin([value for value in values if value is not None])
    return F.coalesce(found, F.lit(None in values))


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def _list_dirs(spark: SparkSession, path: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a staging folder that the running job made itself."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def overwrite_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Replace exactly the partitions present in ``df``; others stay as they are."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(path))


class Snapshots:
    """A table as numbered snapshots ``v=<n>``; the highest complete one is current."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def versions(self) -> list[int]:
        found = []
        for name in _list_dirs(self.spark, self.path):
            if name.startswith("v=") and exists(self.spark, f"{self.path}/{name}/_SUCCESS"):
                found.append(int(name[2:]))
        return sorted(found)

    def read(self) -> DataFrame:
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"no snapshot under {self.path}")
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/v={versions[-1]}")

    def seed(self, rows: DataFrame) -> None:
        if not self.versions():
            self.write_new(rows)

    def write_new(self, rows: DataFrame) -> str:
        """Write ``rows`` as the next snapshot and return its folder."""
        versions = self.versions()
        target = f"{self.path}/v={(versions[-1] + 1) if versions else 1}"
        rows.select(*self.schema.names).write.mode("overwrite").parquet(target)
        return target


class PartitionedTable:
    """A table whose partitions, the values of ``column``, are replaced in one step.

    ``writes/write=<id>`` holds the rows of one replacement. The current snapshot under ``current``
    has one row per partition: its value and the write that holds it. Replaced rows stay on disk,
    so a reader that began before the change can finish; :meth:`superseded` lists them.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, column: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.column = column
        self.current = Snapshots(spark, f"{self.path}/current", _PLACES)

    def exists(self) -> bool:
        return bool(self.current.versions())

    def _places(self) -> dict[str | None, str]:
        """Per partition, as text, the write that holds it."""
        return dict(self.current.read().collect()) if self.exists() else {}

    def _rows_of(self, writes: Iterable[str]) -> DataFrame:
        folders = [f"{self.path}/writes/write={write}" for write in writes]
        schema = T.StructType([*self.schema.fields, T.StructField("write", T.StringType())])
        if not folders:
            return self.spark.createDataFrame([], schema)
        return (self.spark.read.schema(schema).option("basePath", f"{self.path}/writes")
                .parquet(*folders))

    def read(self) -> DataFrame:
        """The current rows. A filter on the partition column prunes folders."""
        places = self._places()
        named = F.lit(False)
        for write in sorted(set(places.values())):
            held = [value for value, place in places.items() if place == write]
            named |= (F.col("write") == write) & in_values(F.col(self.column).cast("string"), held)
        return self._rows_of(sorted(set(places.values()))).where(named).select(*self.schema.names)

    def _write(self, rows: DataFrame) -> str:
        write = uuid.uuid4().hex
        (rows.select(*self.schema.names).hint("rebalance", self.column)
         .write.partitionBy(self.column).parquet(f"{self.path}/writes/write={write}"))
        return write

    def _name(self, places: dict[str | None, str]) -> None:
        self.current.write_new(self.spark.createDataFrame(list(places.items()), _PLACES).coalesce(1))

    def replace(self, values: Iterable, rows: DataFrame) -> None:
        """Let ``rows`` be the whole new content of the partitions ``values``. Those without rows
        become empty. ``rows`` may be derived from this table."""
        write = self._write(rows)
        replaced = (None if value is None else str(value) for value in values)
        self._name(self._places() | dict.fromkeys(replaced, write))

    def write_new(self, rows: DataFrame) -> None:
        """Replace the whole table."""
        write = self._write(rows)
        values = self._rows_of([write]).select(F.col(self.column).cast("string")).distinct()
        self._name({row[0]: write for row in values.collect()})

    def seed(self, rows: DataFrame) -> None:
        """Fill the table when it was never written."""
        if not self.exists():
            self.write_new(rows)

    def superseded(self) -> list[str]:
        """Folders that the current snapshot does not name. Once no reader and no import is at
        work, they can be removed."""
        used = {f"write={write}" for write in self._places().values()}
        return [f"{self.path}/writes/{name}" for name in _list_dirs(self.spark, f"{self.path}/writes")
                if name not in used]


class FileLog:
    """A log to which every incoming file adds its rows once.

    A run writes ``rows/run=<n>``, ordered by file so that a reader can skip most of it, and then
    the files it covered as ``files/run=<n>``. That marks the run as finished; what a stopped run
    left behind does not count. The log has one folder per run, however many files there are.
    """

    def __init__(self, spark: SparkSession, path: str, key: T.StructField = _FILE):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = key.name
        self.files = Snapshots(spark, f"{self.path}/files", T.StructType([key]))

    def add(self, rows: DataFrame, files: DataFrame) -> None:
        """Log ``rows`` of the incoming ``files``, except for files that an earlier run covered."""
        runs = self.files.versions()
        files = files.select(self.key).distinct()
        if runs:
            known = self.spark.read.schema(self.files.schema).parquet(
                *[f"{self.path}/files/v={run}" for run in runs])
            files, rows = (table.join(known, self.key, "left_anti") for table in (files, rows))
            if files.isEmpty():
                return
        target = f"{self.path}/rows/run={(runs[-1] if runs else 0) + 1}"
        others = [name for name in rows.columns if name != self.key]
        rows.orderBy(self.key, *others).write.mode("overwrite").parquet(target)
        self.files.write_new(files)

    def read(self, schema: str) -> DataFrame:
        """The rows of all finished runs; ``schema`` names the columns."""
        folders = [f"{self.path}/rows/run={run}" for run in self.files.versions()]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*folders)


def write_table(df: DataFrame, path: str) -> None:
    """Replace a whole output table (a report or an export)."""
    df.write.mode("overwrite").parquet(path)


def read_back(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    return spark.read.parquet(path).select(*columns)
