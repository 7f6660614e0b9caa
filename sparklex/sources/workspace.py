"""The shared folder where jobs write the tables they hand between stages.

A job run gets its own folder under the cluster's ``spark.checkpoint.dir``
(a shared, fault-tolerant location such as HDFS or an object store), so stage
outputs survive executor loss and later stages read them instead of
recomputing long lineages. Writing a stage and reading it back is also how
lineage is cut: nothing relies on executor-local storage.
"""

from __future__ import annotations

import tempfile
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by the session's ``spark.checkpoint.dir``.

    When the session names none, one is set: a fresh temporary folder in local
    mode (one machine), else a folder under the shared warehouse directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if spark.sparkContext.master.startswith("local"):
            root = tempfile.mkdtemp(prefix="run-")
        else:
            root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


class Workspace:
    """A run folder for stage tables, under the shared checkpoint folder."""

    def __init__(self, spark: SparkSession, root: str | None = None, name: str | None = None):
        self.spark = spark
        base = root.rstrip("/") if root else checkpoint_root(spark)
        self.root = f"{base}/sparklex-{name or uuid.uuid4().hex[:16]}"
        self._tables: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def has(self, name: str) -> bool:
        return name in self._tables

    def get(self, name: str) -> DataFrame:
        return self._tables[name]

    def write(self, df: DataFrame, name: str, partition_by: list | None = None) -> DataFrame:
        """Write ``df`` as Parquet under ``name`` (overwriting) and read it back.

        Stages are read whole, so no value ranges are kept for skipping parts."""
        writer = df.write.mode("overwrite").option("parquet.column.statistics.enabled", False) \
            .option("parquet.size.statistics.enabled", False)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))
        out = self.spark.read.parquet(self.path(name))
        self._tables[name] = out
        return out

    def in_order(self, name: str) -> DataFrame:
        """The written table ``name`` with its rows in the order of its files.

        Spark reads the larger files of a folder first, so each is read by itself."""
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path(name)}/part-*")
        fs = folder.getFileSystem(self.spark._jsc.hadoopConfiguration())
        table, files = self._tables[name], sorted(x.getPath().toString() for x in fs.globStatus(folder))
        return reduce(DataFrame.union, [self.spark.read.schema(table.schema).parquet(f) for f in files] or [table])

    def stage(self, name: str, build) -> DataFrame:
        """Return the stage table ``name``, writing ``build()`` the first time."""
        if name not in self._tables:
            self.write(build(), name)
        return self._tables[name]
