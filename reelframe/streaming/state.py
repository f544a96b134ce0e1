"""Versioned Parquet tables for ``foreachBatch`` sinks.

The micro-batch with id ``e`` starts from what earlier batches published, merges its own rows, and
publishes version ``e``.  A query that stops between publishing and Spark's commit runs batch ``e``
again with the same rows; the version is then already there and stays, so nothing counts twice.

Large tables are cut into buckets by a hash of their key.  A batch rewrites only the buckets that its
rows fall in, and the newest copies of all buckets make up the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.sources.sinks import _fs, path_exists, write_atomic


def _folders(spark: SparkSession, path: str, prefix: str) -> list[int]:
    """Numbers ``n`` of the folders ``<prefix>n`` in ``path``, in order."""
    fs, p = _fs(spark, path)
    names = [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()] if fs.exists(p) else []
    return sorted(int(n[len(prefix):]) for n in names if n.startswith(prefix) and n[len(prefix):].isdigit())


def read_latest(spark: SparkSession, root: str, before: int | None = None) -> DataFrame | None:
    """Newest version (below ``before`` when given) of a table without buckets, or None."""
    versions = [v for v in _folders(spark, root, "v=") if before is None or v < before]
    return spark.read.parquet(f"{root}/v={versions[-1]}") if versions else None


class StateTable:
    """A table that one run of a streaming query maintains in ``root``.

    ``keep`` copies of each bucket (of the whole table without ``keys``) stay, at least the two that a
    repeated batch needs.  Older ones are removed if this run wrote them; what an earlier run left is
    never touched.
    """

    def __init__(self, root: str, keys: list[str] | None = None, buckets: int = 64, keep: int = 3):
        self.root, self.keys, self.buckets, self.keep = root.rstrip("/"), keys, buckets, max(keep, 2)
        self._written: dict[int, list[int]] = {}

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")

    def buckets_of(self, rows: DataFrame) -> set[int]:
        """The buckets that rows with this table's keys fall in."""
        return {r[0] for r in rows.select(self._bucket()).distinct().collect()}

    def read(self, spark: SparkSession, before: int | None = None, only: set[int] | None = None) -> DataFrame | None:
        """The newest copies (below version ``before``) of all buckets or ``only`` some; None if there are none."""
        newest = {b: v for v in _folders(spark, self.root, "v=") if before is None or v < before
                  for b in _folders(spark, f"{self.root}/v={v}", "bucket=") if only is None or b in only}
        paths = [f"{self.root}/v={v}/bucket={b}" for b, v in sorted(newest.items())]
        return spark.read.parquet(*paths) if paths else None

    def with_earlier(self, rows: DataFrame, version: int, only: set[int]) -> DataFrame:
        """``rows`` and what the buckets ``only`` held before ``version``."""
        earlier = self.read(rows.sparkSession, version, only)
        return rows if earlier is None else rows.unionByName(earlier)

    def publish(self, df: DataFrame, version: int) -> None:
        """Write ``df``, whole buckets or the whole table, as ``version`` unless that is there already."""
        spark, path = df.sparkSession, f"{self.root}/v={version}"
        if path_exists(spark, path):
            return
        if self.keys:
            df = df.withColumn("bucket", self._bucket()).repartition("bucket")
        write_atomic(df, path, partition_by=["bucket"] if self.keys else None)
        for part in _folders(spark, path, "bucket=") if self.keys else [0]:
            copies = self._written.setdefault(part, [])
            copies.append(version)
            while len(copies) > self.keep:
                self._remove(spark, copies.pop(0), part)

    def _remove(self, spark: SparkSession, version: int, part: int) -> None:
        path = f"{self.root}/v={version}"
        fs, folder = _fs(spark, path)
        if self.keys:
            fs.delete(_fs(spark, f"{path}/bucket={part}")[1], True)
        if not _folders(spark, path, "bucket="):
            fs.delete(folder, True)
