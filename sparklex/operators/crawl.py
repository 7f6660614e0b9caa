"""Extract category links, article links and article text from a site crawl.

Pages are parsed by Python functions that return plain arrays of strings;
positions, filters and per-page de-duplication are array expressions within
each page's row, and the walk order across categories and the per-crawl
article budget are joins and a rank-limited window (which Spark limits per
group on the map side, so a crawl with millions of links never sends them all
to one task).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparklex.functions import html
from sparklex.operators.snapshot import latest_by

SITE = "https://www.beritaselaran.example"
MAX_ARTICLES = 999

_STRINGS = T.ArrayType(T.StringType())


def _page_parser(parse):
    """A column function that applies ``parse`` to every page body.

    Pages are large, so Python gets a hundred at a time, not the thousands of an
    Arrow batch. The parsers are pure, but are declared non-deterministic so that
    the optimizer never copies a parse into a pushed-down filter (which would
    parse every page twice)."""
    return F.udf(lambda body: None if body is None else parse(body), _STRINGS, useArrow=False).asNondeterministic()


menu_names = _page_parser(html.menu_category_names)
hrefs = _page_parser(html.link_hrefs)
paragraphs = _page_parser(html.article_paragraphs)


def latest_site_pages(site_pages: DataFrame) -> DataFrame:
    """The latest fetch of every url within each crawl."""
    return latest_by(site_pages, ["crawl_id", "url"])


def category_links(pages: DataFrame, site: str = SITE) -> DataFrame:
    """``crawl_id, link_pos, category_url`` from each crawl's home page menu."""
    home = pages.where((F.col("url") == site) & (F.col("status") == 200))
    names = home.select("crawl_id", F.posexplode(menu_names("body")).alias("i", "name"))
    slug = F.replace(F.lower("name"), F.lit(" "), F.lit("-"))
    return names.select(
        "crawl_id", (F.col("i") + 1).cast("int").alias("link_pos"),
        F.concat(F.lit(site + "/"), slug).alias("category_url"))


def article_links(pages: DataFrame, site: str = SITE) -> DataFrame:
    """``crawl_id, page_url, link_pos, article_url``: distinct article hrefs per
    page, ranked by first appearance.

    A page's links come from one parsed body, so filtering and de-duplication
    happen inside the row (``array_distinct`` keeps first appearances in
    order); no shuffle is needed.
    """
    prefix = site + "/article/"
    kept = F.array_distinct(F.filter(hrefs("body"), lambda h: h.startswith(prefix)))
    links = pages.where(F.col("status") == 200).select(
        "crawl_id", F.col("url").alias("page_url"), F.posexplode(kept).alias("i", "article_url"))
    return links.select("crawl_id", "page_url", (F.col("i") + 1).cast("int").alias("link_pos"),
                        "article_url")


def article_text(pages: DataFrame) -> DataFrame:
    """``crawl_id, url, article`` for pages with an ``article`` element."""
    ps = pages.where(F.col("status") == 200).select("crawl_id", "url", paragraphs("body").alias("ps"))
    return ps.where(F.col("ps").isNotNull()).select(
        "crawl_id", "url", F.array_join("ps", " ").alias("article"))


def crawl_articles(categories: DataFrame, links: DataFrame, texts: DataFrame,
                   max_articles: int = MAX_ARTICLES) -> DataFrame:
    """The first non-empty articles of each crawl in menu, then link order.

    Empty or missing articles cost nothing; an article under two categories is
    kept each time. Articles are ranked by their addresses alone; only the texts
    of those that are kept are fetched, so ``texts`` is best a written table.
    Output: ``crawl_id, rank, category_url, article_url, article``.
    """
    texts = texts.withColumnRenamed("url", "article_url").where(F.col("article") != "")
    walk = categories.join(
        links.withColumnRenamed("page_url", "category_url").withColumnRenamed("link_pos", "article_pos"),
        ["crawl_id", "category_url"],
    ).join(texts.select("crawl_id", "article_url"), ["crawl_id", "article_url"])
    w = Window.partitionBy("crawl_id").orderBy("link_pos", "article_pos")
    kept = walk.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= max_articles)
    return kept.join(texts, ["crawl_id", "article_url"]).select(
        "crawl_id", "rank", "category_url", "article_url", "article")
