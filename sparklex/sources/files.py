"""CSV and TSV scans and sinks at the edges of the lexicon workload.

Stages exchange Parquet; CSV/TSV is what the lexicon is exported as and what
downstream loaders read. Writes are parallel (one part file per task) by
default. ``export_single_file`` joins the parts into one named file with the
Hadoop FileSystem API, so it works on any Hadoop-compatible store; on HDFS no
data pass through Spark's driver.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Marker for null in delimited files, so that an empty string and a null
# survive a write and read-back as themselves.
NULL_MARKER = "\\N"


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             sep: str = ",", escape: str = "\\", multi_line: bool = True,
             null_value: str = NULL_MARKER, infer_types: bool = False) -> DataFrame:
    """Read headed CSV. Without a schema every column is a nullable string,
    or has the type its values suggest with ``infer_types`` (one more scan).

    ``multi_line`` allows line breaks inside values; turn it off where there are
    none, so that Spark can split large files."""
    reader = spark.read.option("header", True).option("sep", sep).option("escape", escape) \
        .option("multiLine", multi_line).option("nullValue", null_value) \
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", infer_types)
    return reader.csv(path)


def read_csv_quoted(spark: SparkSession, path: str, schema: T.StructType | None = None, find_types: bool = False) -> DataFrame:
    """Read headed CSV whose quotes are escaped by doubling (``""``), such as
    ``write_csv_quoted`` writes. Nothing between two separators is null, ``""``
    an empty text. ``find_types`` gives columns the types of ``typed``."""
    # No text can equal a marker that is made up for this very read.
    reader = spark.read.option("header", True).option("escape", '"').option("multiLine", True).option("lineSep", "\n") \
        .option("nullValue", uuid.uuid4().hex).option("emptyValue", "") \
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    table = (reader if schema is None else reader.schema(schema)).csv(path)
    return typed(table) if find_types and schema is None else table


def write_csv_quoted(df: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write headed CSV with doubled quotes into a new folder. Null and the empty
    text, line breaks of all kinds and white space at the ends stay apart.

    Values may hold line breaks, so a file can't be split when it is read; none
    has more than ``rows_per_file`` rows. Every value is written as Spark casts
    it to text, times with all their digits."""
    df.select([F.col(f"`{c}`").cast("string").alias(c) for c in df.columns]).write \
        .option("header", True).option("escape", '"').option("nullValue", "").option("emptyValue", '""').option("lineSep", "\n") \
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False) \
        .option("maxRecordsPerFile", rows_per_file).csv(path)


def typed(table: DataFrame) -> DataFrame:
    """Turn text columns into ``bigint`` or ``timestamp_ntz`` where that loses
    nothing: every value, turned back into text, is what it was. So a column
    with an empty text, a leading zero or a single other value stays text, as
    does one without any value. One pass over the values decides."""
    def fits(c: str, kind: str):
        back = F.col(f"`{c}`").try_cast(kind).cast("string")
        return F.count(F.when(F.col(f"`{c}`").isNotNull() & ~back.eqNullSafe(F.col(f"`{c}`")), 1)) == 0

    kinds, texts = ("bigint", "timestamp_ntz"), [f.name for f in table.schema if isinstance(f.dataType, T.StringType)]
    checks = [F.array(F.count(f"`{c}`") > 0, *[fits(c, k) for k in kinds]) for c in texts]
    found = dict(zip(texts, table.agg(F.array(*checks)).first()[0])) if texts else {}

    def column(c: str):
        some, *fit = found.get(c, [False])
        kind = next((k for k, ok in zip(kinds, fit) if some and ok), None)
        return F.col(f"`{c}`").cast(kind).alias(c) if kind else F.col(f"`{c}`")

    return table.select([column(c) for c in table.columns])


def read_tsv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    return read_csv(spark, path, schema=schema, sep="\t")


def write_csv(df: DataFrame, path: str, sep: str = ",", mode: str = "overwrite",
              null_value: str = NULL_MARKER, header: bool = True, compression: str = "none") -> None:
    """Write CSV, headed by default, into a folder, one part per task, overwriting it.

    Nulls are written as ``null_value`` and empty strings as ``""``; values
    keep their leading and trailing whitespace (Spark trims it by default)."""
    df.write.mode(mode).option("header", header).option("sep", sep).option("escape", "\\") \
        .option("nullValue", null_value).option("emptyValue", '""').option("compression", compression) \
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)


def write_tsv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    write_csv(df, path, sep="\t", mode=mode)


def join_files(spark: SparkSession, fs, parts: list, joined) -> None:
    """Join the files ``parts``, none of them empty, into the new file ``joined``,
    in the folder of all but the first.

    HDFS appends files to another without moving their data, and ``parts`` are gone
    then. Other stores lack this or replace the first file, so there the bytes are copied."""
    hadoop = spark._jvm.org.apache.hadoop
    if fs.getUri().getScheme() == "hdfs":
        fs.rename(parts[0], joined)
        if parts[1:]:
            rest = spark.sparkContext._gateway.new_array(hadoop.fs.Path, len(parts) - 1)
            for i, part in enumerate(parts[1:]):
                rest[i] = part
            fs.concat(joined, rest)
        return
    out = fs.create(joined)
    for part in parts:
        source = fs.open(part)
        hadoop.io.IOUtils.copyBytes(source, out, spark._jsc.hadoopConfiguration(), False)
        source.close()
    out.close()


def export_single_file(df: DataFrame, folder: str, file_name: str, sep: str = ",") -> str:
    """Export a table of any size as one headed CSV/TSV file named ``file_name``.

    Spark writes headless parts in parallel into a fresh folder; they are then
    joined in order behind one header (see ``join_files``), and what this call made
    on the way is removed. An existing ``file_name`` is never replaced, and the name
    appears only once the file is complete.

    A name that ends in ``.gz`` gives a gzip file. Its parts are compressed as they
    are written, since gzip files put one after the other are one as well.
    """
    spark, folder = df.sparkSession, folder.rstrip("/")
    hadoop, conf = spark._jvm.org.apache.hadoop, spark._jsc.hadoopConfiguration()
    target = hadoop.fs.Path(f"{folder}/{file_name}")
    fs = target.getFileSystem(conf)
    if fs.exists(target):
        raise FileExistsError(f"{folder}/{file_name}")
    work = f"{folder}/_parts_{uuid.uuid4().hex[:12]}"
    header = spark.createDataFrame([tuple(df.columns)], T.StructType([T.StructField(c, T.StringType()) for c in df.columns]))
    compression = "gzip" if file_name.endswith(".gz") else "none"
    write_csv(header.coalesce(1), f"{work}/0", sep=sep, mode="errorifexists", header=False, compression=compression)
    write_csv(df, f"{work}/1", sep=sep, mode="errorifexists", header=False, compression=compression)
    found = [x for x in fs.globStatus(hadoop.fs.Path(f"{work}/[01]/part-*")) if x.getLen()]
    parts = [hadoop.fs.Path(p) for p in sorted(x.getPath().toString() for x in found)]
    joined = hadoop.fs.Path(f"{work}/1/joined")
    join_files(spark, fs, parts, joined)
    fs.rename(joined, target)
    fs.delete(hadoop.fs.Path(work), True)
    return f"{folder}/{file_name}"
