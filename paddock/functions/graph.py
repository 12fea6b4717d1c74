"""Connected components of a distributed edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.session import shared_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node in `edges` (columns a, b).

    `component` is the smallest node reachable, the node itself included.
    Edges with a null end and self-loops are ignored, so a node without a
    link to another has no row. Each pass hangs every node's larger, then its
    smaller neighbours below the smallest one; the passes needed grow with the
    logarithm of the longest chain and end when no edge changes.
    """
    shared_dir(edges.sparkSession)
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    links = links.distinct().checkpoint()
    mark = _mark(links)
    while mark[0]:
        links = _hang_smaller(_hang_larger(links)).checkpoint()
        before, mark = mark, _mark(links)
        if mark == before:
            break
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)


def _mark(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())


def _hang_larger(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of its neighbourhood."""
    both = links.union(links.select("v", "u"))
    low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _hang_smaller(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    low = links.groupBy("u").agg(F.min("v").alias("m"))
    moved = links.join(low, "u").where("v <> m").select("v", "m")
    return low.union(moved).toDF("u", "v").distinct()
