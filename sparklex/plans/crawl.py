"""Jobs over the news-site crawl snapshot: categories, links, texts, landing.

The snapshot is read with its declared schema; the latest fetch of every url
within each crawl is written once and every extraction reads that table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklex.operators import crawl as C
from sparklex.sources.files import export_single_file, write_csv
from sparklex.sources.tables import read_table, spread
from sparklex.sources.workspace import Workspace


class CrawlRun:
    def __init__(self, spark: SparkSession, data_dir: str, workspace: Workspace | None = None,
                 site: str = C.SITE):
        self.spark = spark
        self.data_dir = data_dir
        self.ws = workspace or Workspace(spark)
        self.site = site

    def pages(self) -> DataFrame:
        raw = read_table(self.spark, self.data_dir, "site_pages")
        return self.ws.stage("site_pages_latest", lambda: spread(C.latest_site_pages(raw), scan=raw))

    def categories(self) -> DataFrame:
        return C.category_links(self.pages(), self.site)

    def links(self) -> DataFrame:
        return C.article_links(self.pages(), self.site)

    def texts(self) -> DataFrame:
        return C.article_text(self.pages())


def category_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return CrawlRun(spark, data_dir).categories()


def article_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return CrawlRun(spark, data_dir).links()


def article_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return CrawlRun(spark, data_dir).texts()


def crawl_news_site(spark: SparkSession, data_dir: str, max_articles: int = C.MAX_ARTICLES) -> DataFrame:
    """Land the first non-empty articles of each crawl.

    Writes the articles table as headed CSV (overwriting its folder) and also
    exports it as one named CSV file.
    """
    run = CrawlRun(spark, data_dir)
    categories = run.ws.stage("categories", run.categories)
    # Only category pages are searched for links.
    listing = run.pages().join(categories.select("crawl_id", F.col("category_url").alias("url")), ["crawl_id", "url"], "left_semi")
    texts = run.ws.stage("article_texts", run.texts)
    articles = run.ws.stage("articles", lambda: C.crawl_articles(
        categories, C.article_links(listing, run.site), texts, max_articles))
    write_csv(articles, run.ws.path("articles_csv"))
    export_single_file(articles.orderBy("crawl_id", "rank"), run.ws.path("exports"), "articles.csv")
    return articles
