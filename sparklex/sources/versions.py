"""Tables that one load after another updates, with a version that readers see.

A load writes the new tables into a folder of its own and then makes them the
current version by renaming one small file, so readers see either the old
version or the new one, whole, and a failed load changes nothing. Of two loads
that start from the same version only one can finish. Former versions stay on
disk until their owner removes them.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from sparklex.sources.workspace import checkpoint_root


class VersionedTables:
    """Named tables under ``root`` that change together.

    ``root/versions`` has a file for each version, named by its number, which
    holds the name of the folder with its tables.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._files = self._path("versions").getFileSystem(spark._jsc.hadoopConfiguration())

    def _path(self, name: str):
        return self._hadoop.Path(f"{self.root}/{name}")

    def version(self) -> int:
        """The number of the current version, 0 if there is none yet."""
        if not self._files.exists(self._path("versions")):
            return 0
        names = [f.getPath().getName() for f in self._files.listStatus(self._path("versions"))]
        return max((int(n) for n in names if n.isdigit()), default=0)

    def read(self, name: str, version: int | None = None) -> DataFrame | None:
        """A table of the current version, or of an earlier one; None if there is none."""
        number = version or self.version()
        if not number:
            return None
        folder = self.spark.read.text(f"{self.root}/versions/{number:08d}").first()[0]
        return self.spark.read.parquet(f"{self.root}/{folder}/{name}")

    def commit(self, after: int, **tables: DataFrame) -> int:
        """Write ``tables`` as the version that follows ``after``."""
        folder = f"tables-{uuid.uuid4().hex[:16]}"
        for name, table in tables.items():
            table.write.parquet(f"{self.root}/{folder}/{name}")
        mark, target = self._path(f"{folder}/version"), self._path(f"versions/{after + 1:08d}")
        out = self._files.create(mark)
        out.writeBytes(folder)
        out.close()
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(mark, target):
            raise RuntimeError(f"another load has finished version {after + 1} of {self.root}")
        return after + 1


def store_for(spark: SparkSession, name: str, data_dir: str, root: str | None = None) -> VersionedTables:
    """The tables under ``root``; by default those kept for ``data_dir`` in the
    shared folder of the session, so that every run over it finds them again."""
    source = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return VersionedTables(spark, root or f"{checkpoint_root(spark)}/{name}-{source}")
