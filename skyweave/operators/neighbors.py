"""Neighbours among the stored sources: nearest neighbour and
friends-of-friends groups, both over the grid cone join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyweave.operators.crossmatch import cone_join
from skyweave.session import checkpoint_root

SEP_DIGITS = 6


def neighbor_pairs(sources: DataFrame, radius_arcsec: float) -> DataFrame:
    """Ordered pairs (a, b) of distinct sources within the radius, both ways."""
    a = sources.select(F.col("id").alias("a_id"), F.col("designation").alias("a"),
                       F.col("ra").alias("a_ra"), F.col("dec").alias("a_dec"))
    b = sources.select(F.col("id").alias("b_id"), F.col("designation").alias("b"),
                       F.col("ra").alias("b_ra"), F.col("dec").alias("b_dec"))
    pairs = cone_join(a, b, radius_arcsec, "a_ra", "a_dec", "b_ra", "b_dec")
    return pairs.where(F.col("a_id") != F.col("b_id")).select("a", "b", "sep_arcsec")


def nearest_neighbors(sources: DataFrame, radius_arcsec: float = 300.0) -> DataFrame:
    """Per source: nearest other source within the radius (ties: smaller
    designation) and how many lie within it."""
    p = neighbor_pairs(sources, radius_arcsec)
    best = F.min(F.struct(F.col("sep_arcsec"), F.col("b")))
    g = p.groupBy("a").agg(best.alias("_n"), F.count("*").alias("n_within"))
    return g.select(F.col("a").alias("designation"), F.col("_n.b").alias("neighbor"),
                    F.round("_n.sep_arcsec", SEP_DIGITS).alias("sep_arcsec"), "n_within")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every vertex with the smallest vertex of its component.

    ``edges`` has columns (a, b).  Each round first points every vertex's larger
    neighbours at its smallest neighbour, then its smaller neighbours.  The
    edges turn into stars around the smallest vertices whatever the order of the
    names, and the rounds end only when a round changes nothing.  Edges are
    checkpointed every round, which keeps the lineage short and survives lost
    executors.  Returns (vertex, label).
    """
    checkpoint_root(edges.sparkSession)
    stars = (edges.where(F.col("a") != F.col("b"))
             .select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("n")).distinct().checkpoint())
    before = None
    while (now := _fingerprint(stars)) != before:
        before = now
        both = stars.unionByName(stars.select(F.col("n").alias("v"), F.col("v").alias("n")))
        least = both.groupBy("v").agg(F.min("n").alias("m")).select("v", F.least("v", "m").alias("m"))
        large = (both.join(least, "v").where(F.col("n") > F.col("v"))
                 .select(F.col("n").alias("v"), F.col("m").alias("n")).distinct().checkpoint())
        least = large.groupBy("v").agg(F.min("n").alias("m"))
        small = (large.join(least, "v").where(F.col("n") != F.col("m"))
                 .select(F.col("n").alias("v"), F.col("m").alias("n")))
        stars = small.unionByName(least.withColumnRenamed("m", "n")).distinct().checkpoint()
    roots = stars.select(F.col("n").alias("vertex"), F.col("n").alias("label")).distinct()
    return stars.select(F.col("v").alias("vertex"), F.col("n").alias("label")).unionByName(roots)


def _fingerprint(edges: DataFrame) -> tuple:
    """Edge count and combined hash, which tell whether a set of edges changed."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("v", "n"))).first())


def friends_of_friends(sources: DataFrame, link_arcsec: float = 300.0) -> DataFrame:
    """Groups of sources linked by chains of neighbours within ``link_arcsec``.

    Returns (designation, group_id, group_size) for groups of two or more;
    group_id is the smallest designation in the group.
    """
    pairs = neighbor_pairs(sources, link_arcsec).where(F.col("a") < F.col("b")).select("a", "b")
    labels = connected_components(pairs)
    sizes = labels.groupBy("label").agg(F.count("*").alias("group_size"))
    return labels.join(sizes, "label").select(
        F.col("vertex").alias("designation"), F.col("label").alias("group_id"), "group_size")
