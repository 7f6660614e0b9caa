"""Jobs write their tables and exports; exports read back exactly."""

import gzip
import os
from collections import Counter

from sparklex.plans import crawl as PC
from sparklex.sources.files import export_single_file, join_files, read_csv, read_tsv, write_tsv
from sparklex.sources.workspace import Workspace


def run_root(df):
    """The run folder a job wrote its stage tables into."""
    path = df.inputFiles()[0].replace("file://", "").replace("file:", "")
    parts = path.split("/")
    for i, p in enumerate(parts):
        if p.startswith("sparklex-"):
            return "/".join(parts[: i + 1])
    raise AssertionError(path)


def as_rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_crawl_writes_folder_and_named_file(spark, sf001):
    articles = PC.crawl_news_site(spark, sf001)
    root = run_root(articles)
    assert os.path.isfile(os.path.join(root, "exports", "articles.csv"))
    back = read_csv(spark, os.path.join(root, "exports", "articles.csv"), articles.schema)
    assert as_rows(back) == as_rows(articles)
    folder = read_csv(spark, os.path.join(root, "articles_csv"), articles.schema)
    assert as_rows(folder) == as_rows(articles)


def test_delimited_round_trip_keeps_odd_values(spark):
    # Made-up values for the test: separators, quotes, backslashes, newlines,
    # an empty string and a null must all come back as they were.
    rows = [("a\tb", 'say "hi"', "back\\slash"), ("line\nbreak", "", None), ("-", "ڤچ", "'q'"),
            (" lead", "trail ", " both ")]
    df = spark.createDataFrame(rows, "x string, y string, z string")
    ws = Workspace(spark)
    write_tsv(df, ws.path("tsv"))
    assert as_rows(read_tsv(spark, ws.path("tsv"), df.schema)) == Counter(rows)
    target = export_single_file(df, ws.path("exports"), "odd.tsv", sep="\t")
    assert os.path.isfile(target.replace("file:", ""))
    assert as_rows(read_tsv(spark, target, df.schema)) == Counter(rows)
    many = export_single_file(df.repartition(4), ws.path("exports"), "many.tsv", sep="\t")
    assert os.path.isfile(many.replace("file:", ""))
    assert as_rows(read_tsv(spark, many, df.schema)) == Counter(rows)
    empty = export_single_file(df.limit(0), ws.path("exports"), "empty.tsv", sep="\t")
    assert read_tsv(spark, empty).columns == ["x", "y", "z"] and read_tsv(spark, empty).count() == 0
    assert sorted(os.listdir(ws.path("exports"))) == sorted(
        x for name in ("odd", "many", "empty") for x in (f"{name}.tsv", f".{name}.tsv.crc"))


def test_compressed_export_is_one_gzip_file(spark):
    df = spark.range(1000).selectExpr("id", "repeat('takrifan ', 50) AS definition").repartition(4)
    ws = Workspace(spark)
    target = export_single_file(df, ws.path("exports"), "words.csv.gz").replace("file:", "")
    with gzip.open(target, "rt") as f:
        header, *lines = f.read().splitlines()
    assert header == "id,definition" and sorted(int(line.split(",")[0]) for line in lines) == list(range(1000))
    assert os.path.getsize(target) < 50_000
    assert as_rows(read_csv(spark, target, df.schema)) == as_rows(df)


class AppendingFileSystem:
    """A local file system that joins files as HDFS does."""

    def __init__(self, fs):
        self.fs = fs

    def __getattr__(self, name):
        return getattr(self.fs, name)

    def getUri(self):
        return self

    def getScheme(self):
        return "hdfs"

    def concat(self, target, sources):
        target = target.toUri().getPath()
        with open(target, "ab") as out:
            for source in (x.toUri().getPath() for x in sources):
                assert os.path.dirname(source) == os.path.dirname(target) and os.path.getsize(source)
                with open(source, "rb") as f:
                    out.write(f.read())
                os.remove(source)


def test_parts_are_joined_in_place_where_possible(spark, tmp_path):
    path = spark._jvm.org.apache.hadoop.fs.Path
    real = path(str(tmp_path)).getFileSystem(spark._jsc.hadoopConfiguration()).getRawFileSystem()
    for kind, fs, n in [("joins", AppendingFileSystem(real), 3), ("copies", real, 3), ("joins", AppendingFileSystem(real), 1)]:
        folder = tmp_path / f"{kind}{n}"
        (folder / "0").mkdir(parents=True)
        (folder / "1").mkdir()
        files = [folder / "0" / "a", folder / "1" / "a", folder / "1" / "b"][:n]
        for i, file in enumerate(files):
            file.write_text(f"line {i}\n")
        join_files(spark, fs, [path(str(f)) for f in files], path(str(folder / "1" / "joined")))
        assert (folder / "1" / "joined").read_text() == "".join(f"line {i}\n" for i in range(n))


def test_command_line_writes_job_result(spark, sf001):
    from sparklex.__main__ import main
    ws = Workspace(spark)
    main(["graph_edges", sf001, "--out", ws.path("edges")])
    from sparklex.plans import serving
    assert as_rows(spark.read.parquet(ws.path("edges"))) == as_rows(serving.graph_edges(spark, sf001))
