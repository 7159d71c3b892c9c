"""Stored tables on Parquet: idempotent appends and versioned rewrites.

Parquet has no keys and no MERGE, so the two write patterns of the loaders are
expressed with joins:

* ``append_absent`` inserts only the keys a table lacks; the stored row wins,
  and running the same load twice inserts nothing.
* ``VersionedTable`` rewrites a table as a new version folder and never
  overwrites the folder it reads, so an upsert that dies midway leaves the
  previous version intact.

Rows to be written are first materialised under the checkpoint folder, which
cuts their lineage: a write never re-reads the table it is appending to.
One writer per table is assumed.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.session import materialize


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None where nothing exists; an unreadable table raises."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    exists = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(where)
    return spark.read.parquet(path) if exists else None


def absent_rows(batch: DataFrame, target: DataFrame | None, keys: list[str]) -> DataFrame:
    """Rows of ``batch`` whose key the target lacks (the stored row wins),
    with its columns in their order."""
    if target is None:
        return batch
    return batch.join(target.select(*keys).distinct(), keys, "left_anti").select(*batch.columns)


def append_absent(batch: DataFrame, path: str, keys: list[str],
                  prune_on: str | None = None) -> int:
    """Append the batch rows whose key the table at ``path`` lacks; return how many."""
    return append_new(batch, path, keys, prune_on).count()


def append_new(batch: DataFrame, path: str, keys: list[str],
               prune_on: str | None = None) -> DataFrame:
    """Append the batch rows whose key the table at ``path`` lacks; return those rows.

    ``prune_on`` names an ordered key column (a bar time, a trade date).  The
    batch is then stored first, its range on that column read back, and the
    table's keys are read only within that range: the filter reaches the
    Parquet scan, so files and row groups of other days are skipped and a
    load of a few days never shuffles the keys of the whole history.
    """
    spark = batch.sparkSession
    target = read_if_exists(spark, path)
    if target is not None and prune_on is not None:
        batch = materialize(batch, "append-batch")
        lo, hi = batch.agg(F.min(prune_on), F.max(prune_on)).first()
        # A batch without any value in the range column (empty, or NULL keys,
        # which never equal a stored key) is compared with no stored rows.
        target = None if lo is None else target.filter(F.col(prune_on).between(lo, hi))
    new = materialize(absent_rows(batch, target, keys), "append")
    if not new.isEmpty():
        new.write.mode("append").parquet(path)
    return new


class VersionedTable:
    """A table stored as numbered version folders ``v=<n>`` under ``root``."""

    _VERSION = re.compile(r"v=(\d+)$")

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _versions(self) -> list[int]:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        fs = path.getFileSystem(conf)
        if not fs.exists(path):
            return []
        found = []
        for status in fs.listStatus(path):
            m = self._VERSION.search(status.getPath().getName())
            if m and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                found.append(int(m.group(1)))
        return sorted(found)

    def latest_version(self, before: int | None = None) -> int | None:
        versions = [v for v in self._versions() if before is None or v < before]
        return versions[-1] if versions else None

    def read(self, before: int | None = None) -> DataFrame | None:
        """The latest complete version, or the latest below ``before``."""
        v = self.latest_version(before)
        return None if v is None else self.spark.read.parquet(f"{self.root}/v={v}")

    def read_all(self, first: int, before: int) -> DataFrame | None:
        """The rows of all complete versions from ``first`` up to ``before``, that one excluded."""
        found = [f"{self.root}/v={v}" for v in self._versions() if first <= v < before]
        return self.spark.read.parquet(*found) if found else None

    def commit(self, df: DataFrame, version: int | None = None) -> int:
        """Write ``df`` as the next version (or as ``version``, replacing a
        half-written attempt of that same version) and return its number."""
        if version is None:
            latest = self.latest_version()
            version = 0 if latest is None else latest + 1
        df.write.mode("overwrite").parquet(f"{self.root}/v={version}")
        return version
