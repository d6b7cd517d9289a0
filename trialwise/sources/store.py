"""Folders of committed outputs that are safe to rerun.

Jobs that must survive restarts write each unit of work (a stream batch, a
table version) to ``<root>/<unit>/attempt=<uuid>``.  Spark writes a
``_SUCCESS`` marker when the write job commits, so a unit is done once any
attempt carries that marker; a rerun of a done unit is skipped and a failed
attempt is simply ignored.  Nothing is ever deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def child_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory())


def committed_attempt(spark: SparkSession, unit_path: str) -> str | None:
    """The first attempt folder of a unit that finished writing, if any."""
    for name in child_dirs(spark, unit_path):
        if name.startswith("attempt=") and exists(spark, f"{unit_path}/{name}/_SUCCESS"):
            return f"{unit_path}/{name}"
    return None


class UnitFolders:
    """Numbered units (stream batches or table versions) under one root."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = "unit"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix

    def unit_path(self, number: int) -> str:
        return f"{self.root}/{self.prefix}={number:012d}"

    def is_committed(self, number: int) -> bool:
        return committed_attempt(self.spark, self.unit_path(number)) is not None

    def write(self, df: DataFrame, number: int, partition_by: tuple[str, ...] = ()) -> bool:
        """Write ``df`` as unit ``number`` unless that unit is already
        committed.  Returns True when it wrote."""
        if self.is_committed(number):
            return False
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.unit_path(number)}/attempt={uuid.uuid4().hex}")
        return True

    def committed(self) -> list[tuple[int, str]]:
        """(number, path) of every committed unit, in order."""
        out = []
        for name in child_dirs(self.spark, self.root):
            if not name.startswith(f"{self.prefix}="):
                continue
            path = committed_attempt(self.spark, f"{self.root}/{name}")
            if path is not None:
                out.append((int(name.split("=", 1)[1]), path))
        return out

    def latest(self, before: int | None = None) -> tuple[int, str] | None:
        units = [u for u in self.committed() if before is None or u[0] < before]
        return units[-1] if units else None

    def read_all(self, schema) -> DataFrame:
        """Every committed unit as one DataFrame (empty with ``schema`` if none)."""
        paths = [p for _, p in self.committed()]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def read_latest(self, schema, before: int | None = None) -> DataFrame | None:
        unit = self.latest(before)
        return None if unit is None else self.spark.read.schema(schema).parquet(unit[1])


class PartitionedVersions:
    """A table in hash parts of its key, of which each version holds only the parts
    it changed; the table is the newest committed copy of every part."""

    def __init__(self, spark: SparkSession, root: str, key: str, parts: int = 64):
        self.versions = UnitFolders(spark, root, "version")
        self.spark, self.key, self.parts = spark, key, parts

    def part(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.parts)).cast("int")

    def write(self, df: DataFrame, number: int) -> bool:
        """Write whole parts as version ``number``, unless it is committed already."""
        rows = df.withColumn("part", self.part())
        return self.versions.write(rows.hint("rebalance", "part"), number, partition_by=("part",))

    def read(self, schema, parts: list[int] | None = None, before: int | None = None) -> DataFrame:
        """The table, or some of its parts, as of the version ``before``."""
        newest: dict[str, str] = {}
        for number, path in self.versions.committed():
            if before is None or number < before:
                newest |= {name: f"{path}/{name}" for name in child_dirs(self.spark, path) if name.startswith("part=")}
        paths = [path for name, path in newest.items() if parts is None or int(name.split("=")[1]) in parts]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)
