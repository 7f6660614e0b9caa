"""Word pairs, unlisted words, complete entity pages and the entity network on small rows made up for the test."""

from collections import Counter
from datetime import datetime

from pyspark.sql import functions as F

from sparklex.operators import dictionary as D
from sparklex.operators import graph as G
from sparklex.operators import tokens as TK
from sparklex.sources.workspace import Workspace


def test_collocations_equal_a_plain_count(spark):
    texts = ["aa bb cc aa bb", "bb aa", "aa aa aa", "dd", "", "cc aa bb dd"]
    pairs = [p for t in texts for p in zip(t.split(), t.split()[1:])]
    expected = {}
    for first, second in set(pairs):
        n, total = pairs.count((first, second)), len(pairs)
        a, b = sum(p[0] == first for p in pairs), sum(p[1] == second for p in pairs)
        if n * total > a * b:
            expected[first, second] = (n, round(a * b / total, 9), round(n * total / (a * b), 9))
    cleaned = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = TK.collocations(cleaned, Workspace(spark)).collect()
    assert {(r[0], r[1]): (r[2], round(r[3], 9), round(r[4], 9)) for r in got} == expected and len(got) == len(expected)
    assert TK.collocations(cleaned.where("false"), Workspace(spark)).count() == 0


def test_collocations_of_a_word_in_half_of_all_pairs(spark):
    """Many partners of one word, which are spread over several tasks."""
    texts = [f"hot w{i} x{i % 7}" for i in range(3000)] + ["x1 x2"] * 5
    pairs = Counter(p for t in texts for p in zip(t.split(), t.split()[1:]))
    firsts, seconds = Counter(), Counter()
    for (a, b), n in pairs.items():
        firsts[a] += n
        seconds[b] += n
    total = sum(pairs.values())
    expected = {p: n for p, n in pairs.items() if n * total > firsts[p[0]] * seconds[p[1]]}
    got = TK.collocations(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), Workspace(spark)).collect()
    assert {(r[0], r[1]): r[2] for r in got} == expected and len(got) == len(expected)


def test_components_of_a_long_chain_and_a_hub(spark):
    chain = [(f"c{i:03}", f"c{i + 1:03}") for i in range(150)]
    hub = [("hub", f"leaf{i}") for i in range(2000)]
    pairs = spark.createDataFrame(chain + hub + [("self", "self")], "a string, b string")
    members = pairs.select(F.col("a").alias("member")).union(pairs.select("b")).distinct()
    ws = Workspace(spark)
    got = {r.member: r.family for r in G.connected_components(members, pairs, ws).collect()}
    assert got == {x: "c000" for p in chain for x in p} | {x: "hub" for p in hub for x in p} | {"self": "self"}
    assert not ws.has("families_12")  # one step a round would take 151 rounds


def test_missing_words_ignore_failed_fetches(spark):
    day = lambda d: datetime(2024, 1, d)
    rows = [(1, "gone", 200, day(1)), (2, "gone", 404, day(2)), (3, "gone", 500, day(3)), (4, "back", 404, day(1)),
            (5, "back", 200, day(1)), (6, "failed", 500, day(1)), (7, "failed", None, day(2))]
    pages = spark.createDataFrame(rows, "fetch_id long, word string, status int, fetched_at timestamp_ntz")
    assert [r.words for r in D.missing_words(pages).collect()] == ["gone"]


def test_word_spread(spark):
    tokens = spark.createDataFrame([(1, "x"), (1, "x"), (2, "x"), (3, "x"), (4, "x"), (4, "y")], "doc_id long, words string")
    early, late = datetime(2024, 1, 1), datetime(2024, 2, 1)
    docs = spark.createDataFrame([(1, late), (3, early), (2, early), (4, None)], "doc_id long, published_at timestamp_ntz")
    got = {r[0]: tuple(r)[1:] for r in TK.word_spread(tokens, docs).collect()}
    assert got == {"x": (5, 4, early, late, 2), "y": (1, 1, None, None, None)}
