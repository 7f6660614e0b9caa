"""Replay-safe micro-batch logs for ``foreachBatch`` sinks.

``foreachBatch`` is at-least-once: after a failure the same batch id can run
again. Each batch therefore writes its delta into its own
``<root>/batch_id=<n>`` folder, overwriting it, so a replay leaves the log
exactly as the first run did. Readers compact the log with an aggregation
(latest value per key, or distinct rows), which is also what a periodic
compaction job writes back as a snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


class BatchLog:
    """A folder of per-batch deltas with a ``batch_id`` partition column."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields]) \
            .write.mode("overwrite").parquet(f"{self.root}/batch_id={batch_id}")

    def _full_schema(self) -> T.StructType:
        return T.StructType(self.schema.fields + [T.StructField("batch_id", T.LongType())])

    def _deltas(self) -> DataFrame:
        if not path_exists(self.spark, self.root):
            return self.spark.createDataFrame([], self._full_schema())
        return self.spark.read.schema(self._full_schema()).parquet(self.root)

    def latest_snapshot(self) -> int | None:
        """The batch id the newest compaction covers, if any."""
        folder = f"{self.root}_snapshots"
        if not path_exists(self.spark, folder):
            return None
        jvm = self.spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(folder)
        fs = p.getFileSystem(self.spark._jsc.hadoopConfiguration())
        done = [st.getPath().getName() for st in fs.listStatus(p)]
        ids = [int(n.split("=", 1)[1]) for n in done if n.startswith("through=")
               and path_exists(self.spark, f"{folder}/{n}/_SUCCESS")]
        return max(ids) if ids else None

    def read(self, before: int | None = None) -> DataFrame:
        """All deltas (with ``batch_id``), or only those of batches before ``before``.

        After a compaction, the snapshot stands for every batch it covers (its
        rows carry that batch id) and only newer deltas are read.
        """
        through = self.latest_snapshot()
        if through is None or (before is not None and before <= through):
            df = self._deltas()
        else:
            snap = self.spark.read.schema(self.schema).parquet(f"{self.root}_snapshots/through={through}") \
                .withColumn("batch_id", F.lit(through).cast("long"))
            df = snap.unionByName(self._deltas().where(F.col("batch_id") > through))
        return df if before is None else df.where(F.col("batch_id") < before)

    def compact(self, reduce, through: int) -> None:
        """Write ``reduce(rows of batches up to through)`` as a snapshot.

        ``reduce`` gets the rows with their ``batch_id`` and must give rows the
        readers would derive anyway (for example the latest value per key), so
        reads before and after agree. Compact only committed batches. Deltas
        are kept; readers simply stop reading the ones the snapshot covers.
        """
        rows = self.read(before=through + 1)
        reduce(rows).select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields]) \
            .write.mode("overwrite").parquet(f"{self.root}_snapshots/through={through}")


def run_available(query_writer, timeout_s: float | None = None):
    """Start a ``DataStreamWriter`` that uses an ``availableNow`` trigger and
    wait until it has processed everything available."""
    q = query_writer.start()
    if timeout_s is None:
        q.awaitTermination()
    else:
        q.awaitTermination(timeout_s)
    if q.exception() is not None:
        raise q.exception()
    return q
