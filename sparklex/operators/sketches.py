"""One-pass approximate corpus statistics.

* Vocabulary size: HyperLogLog++ (``approx_count_distinct``) with a 1 %
  relative standard deviation target.
* Heavy hitters: Spark's frequent-items sketch (``approx_top_k``). Its estimate
  is never below the true frequency, and the error shrinks with the number of
  items tracked.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, column: str, rsd: float = 0.01) -> DataFrame:
    return df.agg(F.approx_count_distinct(column, rsd).cast("double").alias(f"distinct_{column}"))


def heavy_hitters(df: DataFrame, column: str = "words", support: float = 0.005,
                  error: float = 0.0005) -> DataFrame:
    """Words with frequency at least ``support`` x N, with estimates that
    over-count by less than ``error`` x N.

    Every word at or above the support appears, and none below
    ``support - error`` does. Nulls are not reported.
    """
    most, tracked = ceil(2 / support), ceil(5 / error)
    top = F.call_function("approx_top_k", F.col(column), F.lit(most), F.lit(tracked))
    return df.agg(top.alias("top"), F.count(F.lit(1)).alias("n")) \
        .select("n", F.inline("top")) \
        .where(F.col("count") >= F.col("n") * support) \
        .select(F.col("item").alias(column), F.col("count").alias("est_frequency"))
