"""What keeps jobs fast and small when the tables grow."""

import gc
import glob
import re

import pyarrow.parquet as pq

from sparklex.functions import html as H
from sparklex.operators import crawl as C
from sparklex.operators import tokens as TK
from sparklex.operators.lexicon import salted_join, to_occurrences
from sparklex.sources.workspace import Workspace
from sparklex.streaming import feed


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_salted_joins_compare_one_number(spark):
    rows = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "k string, id int")
    lookup = spark.createDataFrame([("a", 5), (None, 6)], "k string, id int")
    joined = salted_join(rows, lookup, "k", rows.groupBy("k").count().toDF("k", "n"), ["id"])
    assert re.search(r"Join \[_number#\d+L\], \[_key_number#\d+L\], Inner", plan(joined))
    assert [tuple(r) for r in joined.collect()] == [("a", 1, 5)]


def test_phrases_from_written_capitalised_words(spark, tmp_path):
    cased = spark.createDataFrame([(1, "Kuala Lumpur dan KUALA Terengganu"), (2, "")], "doc_id long, text string")
    TK.candidate_arrays(cased).write.parquet(f"{tmp_path}/cands")
    written = spark.read.parquet(f"{tmp_path}/cands")
    for job in (TK.entity_candidates, TK.candidate_phrases):
        assert sorted(job(written).collect()) == sorted(job(cased).collect()) != []


def test_pages_reach_python_in_small_batches(spark):
    pages = spark.createDataFrame([(1, "u", 200, "<article><p>a</p></article>"), (1, "v", 200, None)], "crawl_id int, url string, status int, body string")
    for job in (C.article_text, C.article_links, C.category_links):
        assert "BatchEvalPython" in plan(job(pages)) and "ArrowEvalPython" not in plan(job(pages))
    assert [tuple(r) for r in C.article_text(pages).collect()] == [(1, "u", "a")]


def test_page_trees_have_no_cycles():
    H.parse("<p>a</p>")
    gc.collect()
    gc.disable()
    try:
        H.parse("<div><p>a<p>b</div>" * 10)
        assert gc.collect() == 0
    finally:
        gc.enable()


def test_word_spread_deals_out_documents_before_it_counts(spark):
    tokens = spark.createDataFrame([(1, "x")], "doc_id long, words string")
    docs = spark.createDataFrame([(1, None)], "doc_id long, published_at timestamp_ntz")
    counting = plan(TK.word_spread(tokens, docs))
    assert re.search(r"hashpartitioning\(doc_id#\d+L, \d+\), REPARTITION_BY_COL", counting)
    assert not re.search(r"hashpartitioning\(doc_id#\d+L, words", counting)


def test_written_tables_are_read_in_order(spark):
    ws = Workspace(spark)
    # The later files are larger.
    ws.write(spark.range(0, 40_000, numPartitions=4).selectExpr("id", "repeat(uuid(), CAST(id / 10000 AS INT)) AS text"), "rows")
    assert [r.id for r in ws.in_order("rows").select("id").collect()] == list(range(40_000))


def test_stages_keep_no_value_ranges(spark):
    ws = Workspace(spark)
    assert ws.write(spark.range(10), "rows").count() == 10
    files = glob.glob(ws.path("rows").removeprefix("file:") + "/part-*")
    assert files and not any(pq.read_metadata(f).row_group(0).column(0).is_stats_set for f in files)


def test_occurrences_are_joined_in_small_shares(spark):
    tokens = spark.range(1000, numPartitions=1).selectExpr("id AS doc_id", "0 AS pos", "concat('kata', id) AS words")
    tags = tokens.selectExpr("words", "'kata nama' AS pos_tag")
    joined = to_occurrences(tokens, tags, ("pos_tag",), tokens.selectExpr("words", "1L AS n"))
    assert joined.count() == 1000 and joined.rdd.getNumPartitions() >= 8
