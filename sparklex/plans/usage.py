"""Jobs on how the news uses the words of the dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklex.operators import dictionary as D
from sparklex.operators import tokens as TK
from sparklex.operators import usage as U
from sparklex.operators.keys import newest_records
from sparklex.plans.lexicon import LexiconRun
from sparklex.sources.tables import read_table


def word_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each word's share of the news rises and falls from month to month:
    evidence of new and fading words."""
    run = LexiconRun(spark, data_dir)
    docs = TK.distinct_documents(read_table(spark, data_dir, "news_articles").select("doc_id", "published_at"))
    return U.trends(run.ws.stage("monthly_counts", lambda: U.monthly_counts(run.tokens(), docs)))


def usage_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """An example sentence from the news for every word that the dictionary has."""
    run = LexiconRun(spark, data_dir)
    return U.examples(run.documents(), D.words_by_lookup(run.dict_pages(), D.FOUND))


def score_article_tone(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tone of every article by the sentiment labels that the newest published
    dictionary records give its words."""
    run = LexiconRun(spark, data_dir)
    records = newest_records(read_table(spark, data_dir, "lexicon_feed"))
    return U.tone(run.tokens(), run.vocabulary(), records.select("words", F.col("fields")["sentiment"].alias("label")))
