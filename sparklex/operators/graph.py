"""Project the exported dictionary onto a property graph, and word families.

Vertices and edges are produced by exploding each row into its node and edge
structs and aggregating: ``max_by`` keeps the properties of the last row that
holds a vertex (combined on the map side, so a frequent word is reduced before
the shuffle), and edges are a ``distinct``.

Word families are connected components of the word/root/derived-word graph,
found by iterative minimum-label propagation with joins; every round's labels
are written to the workspace, which cuts the lineage between rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparklex.operators.keys import FEED_ORDER
from sparklex.operators.lexicon import salted_join
from sparklex.sources.workspace import Workspace

# Node columns with the columns that become their properties.
DEFAULT_NODES = (
    ("words", ("definition", "kata_dasar", "entity_type", "sentiment")),
    ("kata_terbitan", ("num_variations",)),
    ("pos_tag", ("freq_of_use",)),
    ("word_length", ("length_category",)),
)
# Edges from the words node: (relationship, end node column).
DEFAULT_EDGES = (
    ("CAN_BE", "kata_terbitan"),
    ("IS_A", "pos_tag"),
    ("HAS_A", "word_length"),
)

def _props(cols) -> F.Column:
    entries = []
    for c in cols:
        entries += [F.lit(c), F.col(c).cast("string")]
    return F.create_map(*entries)


def vertex_candidates(rows: DataFrame, nodes=DEFAULT_NODES, order=FEED_ORDER) -> DataFrame:
    """``label, value, properties`` plus the row's order, one per node per row;
    node columns absent from ``rows`` are skipped."""
    present = [(n, p) for n, p in nodes if n in rows.columns]
    structs = [F.struct(F.lit(n).alias("label"), F.col(n).cast("string").alias("value"),
                        _props([c for c in p if c in rows.columns]).alias("properties"))
               for n, p in present]
    return rows.select(F.struct(*order).alias("_order"), F.explode(F.array(*structs)).alias("v")) \
        .where(F.col("v.value").isNotNull()) \
        .select("_order", "v.label", "v.value", "v.properties")


def vertices(rows: DataFrame, nodes=DEFAULT_NODES, order=FEED_ORDER) -> DataFrame:
    """One vertex per distinct non-null ``(label, value)``; properties come
    from the last row (in ``order``) holding it."""
    cands = vertex_candidates(rows, nodes, order)
    return cands.groupBy("label", "value").agg(
        F.max_by("properties", "_order").alias("properties"))


def edges(rows: DataFrame, edge_rules=DEFAULT_EDGES, src: str = "words") -> DataFrame:
    """Distinct directed edges ``src_label, src, rel, dst_label, dst`` from rows
    where both ends are non-null; rules naming an absent column are skipped."""
    rules = [(rel, dst) for rel, dst in edge_rules if dst in rows.columns]
    structs = [F.struct(F.lit(rel).alias("rel"), F.lit(dst).alias("dst_label"),
                        F.col(dst).cast("string").alias("dst")) for rel, dst in rules]
    out = rows.select(F.col(src).cast("string").alias("src"), F.explode(F.array(*structs)).alias("e"))
    return out.where(F.col("src").isNotNull() & F.col("e.dst").isNotNull()).select(
        F.lit(src).alias("src_label"), "src", "e.rel", "e.dst_label", "e.dst").distinct()


# -- word families -------------------------------------------------------------


def family_edges(parsed: DataFrame) -> DataFrame:
    """Undirected word-root and word-derived edges ``(a, b)`` of status-200 pages."""
    ok = parsed.where(F.col("status") == 200)
    root = ok.where(F.col("kata_dasar").isNotNull() & (F.col("kata_dasar") != "-")) \
        .select(F.col("word").alias("a"), F.col("kata_dasar").alias("b"))
    derived = ok.where(F.col("kata_terbitan").isNotNull() & (F.col("kata_terbitan") != "-")) \
        .select(F.col("word").alias("a"), F.explode(F.split("kata_terbitan", ", ", -1)).alias("b"))
    return root.unionByName(derived)


def family_members(parsed: DataFrame) -> DataFrame:
    ok = parsed.where(F.col("status") == 200).select(F.col("word").alias("member"))
    e = family_edges(parsed)
    return ok.unionByName(e.select(F.col("a").alias("member"))) \
        .unionByName(e.select(F.col("b").alias("member"))).distinct()


def connected_components(members: DataFrame, pairs: DataFrame, ws: Workspace,
                         name: str = "families") -> DataFrame:
    """``member, family``: the smallest member of each connected component.

    Each round every vertex takes the smallest label among its own, those of its
    neighbours and that of the vertex its label names, so labels cross a long
    chain in ever longer jumps. Rounds stop when no label changes. Edges are
    made symmetric and de-duplicated once; the label table is written every
    round. Rows of a vertex with very many neighbours, or of a very large
    component, are spread over several tasks.
    """
    sym = pairs.select(F.col("a").alias("src"), F.col("b").alias("dst")) \
        .unionByName(pairs.select(F.col("b").alias("src"), F.col("a").alias("dst"))) \
        .where(F.col("src") != F.col("dst")).distinct()
    sym = ws.write(sym, f"{name}_edges")
    neighbours = ws.write(sym.groupBy("src").agg(F.count(F.lit(1)).alias("n")), f"{name}_neighbours")
    labels = ws.write(members.select("member", F.col("member").alias("family")), f"{name}_0")
    i = 0
    while True:
        i += 1
        offers = salted_join(sym, labels.withColumnRenamed("member", "src"), "src", neighbours, ["dst"]) \
            .select(F.col("dst").alias("member"), "family")
        sizes = labels.groupBy("family").agg(F.count(F.lit(1)).alias("n"))
        of_label = labels.select(F.col("member").alias("family"), F.col("family").alias("next"))
        jumps = salted_join(labels, of_label, "family", sizes, ["member"]).select("member", F.col("next").alias("family"))
        best = labels.unionByName(offers).unionByName(jumps).groupBy("member").agg(F.min("family").alias("family"))
        new = ws.write(best, f"{name}_{i}")
        changed = new.alias("n").join(labels.alias("o"), "member") \
            .where(F.col("n.family") != F.col("o.family")).limit(1).count()
        labels = new
        if changed == 0:
            break
    return labels


def with_family_size(labels: DataFrame) -> DataFrame:
    sizes = labels.groupBy("family").agg(F.count(F.lit(1)).alias("family_size"))
    return labels.join(sizes, "family").select("member", "family", "family_size")
