"""A keyed table kept as numbered, immutable Parquet versions.

Spark cannot overwrite a Parquet folder it is reading from, and plain
Parquet has no MERGE. A ``VersionedTable`` therefore writes each new state
to ``<root>/v=<number>`` and reads the highest version whose write finished
(the folder holds Spark's ``_SUCCESS`` marker). A failed write leaves no
marker, so readers never see half a version, and rewriting the same version
number replaces it, which makes a retried write idempotent.

Paths go through Hadoop's FileSystem API so the same code works on local
disk, HDFS or an object store.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from pitchline.operators.current import latest_per_key

_PREFIX = "v="


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), jvm

    def committed_versions(self) -> list[int]:
        fs, jvm = self._fs()
        root = jvm.org.apache.hadoop.fs.Path(self.root)
        if not fs.exists(root):
            return []
        out = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if not name.startswith(_PREFIX):
                continue
            done = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(done):
                out.append(int(name[len(_PREFIX):]))
        return sorted(out)

    def path(self, version: int) -> str:
        return f"{self.root}/{_PREFIX}{version:012d}"

    def read(self, before: int | None = None) -> DataFrame:
        """The newest committed version, or the newest below ``before``; empty if none."""
        versions = self.committed_versions()
        if before is not None:
            versions = [v for v in versions if v < before]
        if not versions:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path(versions[-1]))

    def write(self, df: DataFrame, version: int) -> DataFrame:
        df.write.mode("overwrite").parquet(self.path(version))
        return self.spark.read.schema(self.schema).parquet(self.path(version))

    def next_version(self) -> int:
        versions = self.committed_versions()
        return (versions[-1] + 1) if versions else 0

    def merge_latest(
        self,
        updates: DataFrame,
        keys: Sequence[str],
        order: Sequence[str | Column],
        version: int | None = None,
    ) -> DataFrame:
        """Upsert: per key keep the row greatest in ``order`` over the table and the updates.

        The result is the same however the updates are split into batches
        and however often a batch is applied again.
        """
        if version is None:
            version = self.next_version()
        base = self.read(before=version)
        cols = [f.name for f in self.schema.fields]
        merged = latest_per_key(base.select(*cols).unionByName(updates.select(*cols)), keys, order)
        return self.write(merged, version)
