"""Jobs against SQL statements of their results, run by DuckDB over the same tables."""

from collections import Counter

import duckdb
import pytest

from sparklex.plans import lexicon as PL
from sparklex.plans import serving as PS

TABLES = ("news_articles", "dict_pages", "lexicon_feed")

CASES = [
    (PL.distinct_articles, PL.DISTINCT_ARTICLES_SQL),
    (PL.latest_dictionary_pages, PL.LATEST_DICTIONARY_PAGES_SQL),
    (PS.validate_lexicon_feed, PS.VALIDATE_LEXICON_FEED_SQL),
    (PS.graph_edges, PS.GRAPH_EDGES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_dir, job, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    expected = Counter(tuple(r) for r in cur.fetchall())
    df = job(spark, data_dir)
    assert df.columns == cols
    got = Counter(tuple(r) for r in df.collect())
    assert got == expected
