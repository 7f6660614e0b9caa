"""Generic table combinators: de-duplication and padded unions.

``deduplicate`` keeps one row per key with an explicit order (the first row
by ``order``; by default the row's own values, so the choice is stable), or
all distinct rows without a key. It aggregates with ``min_by``, which Spark
combines on the map side before the shuffle, so a key shared by a third of
the rows is reduced per task first.

``padded_union`` appends one table to another by column name, left columns
first; a column missing from one side is filled with a placeholder there
(``-`` by default) after both sides' values are cast to strings, while
existing nulls stay null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate(df: DataFrame, column: str | None = None, order=None) -> DataFrame:
    """One row per value of ``column`` (the first by ``order``), or distinct rows."""
    if column is None:
        return df.distinct()
    rest = [c for c in df.columns if c != column]
    if not rest:
        return df.select(column).distinct()
    key = F.struct(*(order or rest))
    first = F.min_by(F.struct(*rest), key).alias("_first")
    return df.groupBy(column).agg(first).select(column, *[F.col("_first")[c].alias(c) for c in rest]) \
        .select(*df.columns)


def padded_union(left: DataFrame, right: DataFrame, fill: str = "-") -> DataFrame:
    """Union by name with left columns first, then right-only columns.

    Columns present on both sides keep their values (cast to string when the
    types differ); a column absent from a side gets ``fill`` on that side.
    """
    cols = list(left.columns) + [c for c in right.columns if c not in left.columns]
    ltypes = dict(left.dtypes)
    rtypes = dict(right.dtypes)

    def side(df: DataFrame, own: dict, other: dict) -> DataFrame:
        out = []
        for c in cols:
            if c not in own:
                out.append(F.lit(fill).alias(c))
            elif c not in other or own[c] != other[c]:
                out.append(F.col(c).cast("string").alias(c))
            else:
                out.append(F.col(c))
        return df.select(*out)

    return side(left, ltypes, rtypes).unionByName(side(right, rtypes, ltypes))
