"""Article messages: the short numbered text published to the message topic.

A message is ``Article n:``, a newline, the first 100 whitespace-separated
words of the article joined by single spaces, ``...`` and a newline. The same
expressions run on a batch DataFrame or a streaming one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparklex.functions.text import UNICODE_SPACE, strip_whitespace
from sparklex.operators import tokens as TK

MESSAGE_WORDS = 100
END_MARKER = "---"


def message_text(n: Column, article: Column, max_words: int = MESSAGE_WORDS) -> Column:
    words = F.split(strip_whitespace(article), f"[{UNICODE_SPACE}]+")
    head = F.array_join(F.slice(words, 1, max_words), " ")
    return F.concat(F.lit("Article "), n.cast("string"), F.lit(":\n"), head, F.lit("...\n"))


def article_messages(articles: DataFrame) -> DataFrame:
    """``doc_id, message`` for each distinct document with an article."""
    docs = TK.distinct_documents(articles).where(F.col("article").isNotNull())
    return docs.select("doc_id", message_text(F.col("doc_id"), F.col("article")).alias("message"))


def message_body(text: Column) -> Column:
    """The article words of a message: without the ``Article n:`` first line
    and without the final ``...``."""
    body = F.regexp_replace(text, r"\AArticle [0-9]+:(\n|\z)", "")
    return F.regexp_replace(body, r"\.\.\.\n?\z", "")
