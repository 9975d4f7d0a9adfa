"""Warehouse layers in the session catalog.

Each layer (raw, cleansed, gold) is a catalog database.  Every write of a
table goes to a new folder ``<root>/<layer>/<table>/build-<number>-<id>``, and
then the catalog entry points there.  Files of earlier builds stay, so results
and runs that still read them are not disturbed; they can be deleted once
nothing reads them.  A session whose catalog does not know a table reads its
newest complete build, so a run can go on in a new process.  The root defaults
to the session's warehouse directory, which on a cluster is shared storage.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerloom.sources.raw import TableSource

LAYERS = ("bronze", "silver", "gold")


# Tables are replaced one at a time in a process, whose sessions share a catalog.
_CATALOG_LOCK = threading.Lock()


@contextmanager
def _listing_folders(spark: SparkSession) -> Iterator[None]:
    """Settings for tables of many small partitions: partitions are found in
    the folder, not listed in the catalog, and a listing takes as many tasks as
    a shuffle instead of one for every partition."""
    wanted = {"spark.sql.hive.manageFilesourcePartitions": "false",
              "spark.sql.sources.parallelPartitionDiscovery.parallelism": spark.conf.get("spark.sql.shuffle.partitions")}
    with _CATALOG_LOCK:
        before = {name: spark.conf.get(name) for name in wanted}
        try:
            for name, value in wanted.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in before.items():
                spark.conf.set(name, value)


@contextmanager
def open_folders(spark: SparkSession, most: int) -> Iterator[None]:
    """While this lasts, a task that writes a partitioned table keeps up to
    ``most`` folders open at once instead of sorting its rows by folder, for
    which large tasks lack the memory."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, str(most))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _builds(spark: SparkSession, folder: str) -> list[tuple[str, bool]]:
    """(name, complete) of the builds in a table's folder, oldest first."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    names = sorted(s.getPath().getName() for s in fs.listStatus(path) if s.getPath().getName().startswith("build-"))
    done = lambda name: fs.exists(spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}/_SUCCESS"))
    return [(name, done(name)) for name in names]


class Warehouse:
    """Layers as catalog databases named ``<prefix><layer>`` with table
    folders under ``root``."""

    def __init__(self, spark: SparkSession, root: str | None = None, prefix: str = ""):
        self.spark = spark
        self.root = (root or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")
        self.prefix = prefix
        # What this object wrote, whatever other sessions do to the catalog.
        self._written: dict[tuple[str, str], DataFrame] = {}

    def database(self, layer: str) -> str:
        return f"{self.prefix}{layer}"

    def qualified(self, layer: str, name: str) -> str:
        return f"{self.database(layer)}.{name}"

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{self.database(layer)}/{name}"

    def ensure_layer(self, layer: str) -> None:
        """Creates the layer's database if absent."""
        with _CATALOG_LOCK:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database(layer)} LOCATION '{self.root}/{self.database(layer)}'")

    def overwrite(self, df: DataFrame, layer: str, name: str, partition_by: Sequence[str] = (),
                  balance: bool = True) -> DataFrame:
        """Replaces a table's data and schema and returns it read back, with
        the columns of ``df`` in order.  ``balance=False`` keeps the layout of
        the rows as it is."""
        builds = _builds(self.spark, self.path(layer, name))
        number = int(builds[-1][0].split("-")[1]) + 1 if builds else 1
        build = f"{self.path(layer, name)}/build-{number:08d}-{uuid.uuid4().hex[:8]}"
        if partition_by and balance:
            # Writing many small partitions costs time by files, not by bytes, so
            # the rows are dealt evenly to a fixed number of tasks.  Neighbouring
            # values share a task and a hot value is split by the hash.
            tasks = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            df = df.repartitionByRange(tasks, *partition_by, F.xxhash64(*df.columns))
        df.write.partitionBy(*partition_by).parquet(build, compression="zstd")
        self._point_at(layer, name, build, df.schema, partition_by)
        # The types of partition columns are those of df, not guessed from paths.
        with _listing_folders(self.spark):
            stored = self.spark.read.schema(df.schema).parquet(build).select(*df.columns)
        self._written[layer, name] = stored
        return stored

    def _point_at(self, layer: str, name: str, build: str, schema: StructType | None = None, partition_by: Sequence[str] = ()) -> None:
        """Registers the files of a build as the table.  Given the schema, no
        file is opened for it, so a table without rows can be registered too."""
        self.ensure_layer(layer)
        table = self.qualified(layer, name)
        columns = f"({', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in schema)})" if schema else ""
        partitions = f"PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
        with _listing_folders(self.spark):
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")
            self.spark.sql(f"CREATE TABLE {table} {columns} USING parquet {partitions} LOCATION '{build}'")

    def read(self, layer: str, name: str) -> DataFrame:
        """The table as this object wrote it, as the catalog has it, or else
        its newest complete build."""
        if (layer, name) in self._written:
            return self._written[layer, name]
        if not self.exists(layer, name):
            complete = [build for build, done in _builds(self.spark, self.path(layer, name)) if done]
            if not complete:
                raise ValueError(f"{self.qualified(layer, name)} was never stored under {self.root}")
            self._point_at(layer, name, f"{self.path(layer, name)}/{complete[-1]}")
        return self.spark.table(self.qualified(layer, name))

    def source(self, layer: str) -> TableSource:
        return lambda name: self.read(layer, name)

    def exists(self, layer: str, name: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(layer, name))
