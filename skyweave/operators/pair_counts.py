"""Counting pairs of sources by their separation, without listing the pairs.

Sources are filed in nested cells.  If even the nearest and farthest members of two
cells would fall into the same bin, the product of their counts is added at once.
Otherwise both cells are split, and only pairs of cells with few members are compared
member by member.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyweave.functions.sky import unit_vector
from skyweave.session import checkpoint_root

# Cells per unit of length double this many times from the widest cells to the narrowest.
WIDEST, NARROWEST, STEP = 3, 17, 2
# Cell pairs with up to this many pairs of members are opened; a task compares as many at once.
FEW = 1 << 16
SEP_DIGITS = 9
AXES = "xyz"


def _degrees(chord: Column) -> Column:
    return F.degrees(2 * F.asin(F.least(chord / 2, F.lit(1.0))))


def _bin(separation: Column, edges: list[float]) -> Column:
    """The first edge at or above a separation; their number if there is none."""
    found = F.lit(len(edges))
    for i in reversed(range(len(edges))):
        found = F.when(separation <= edges[i], i).otherwise(found)
    return found


def _cells(points: DataFrame, bits: int) -> DataFrame:
    """Cells at one width: ``cell``, the wider cell ``wide`` that holds it, members and their extent."""
    corners = [F.floor((F.col(a) + 1) * 2 ** bits) for a in AXES]
    return (points.withColumn("cell", F.struct(*(c.alias(a) for c, a in zip(corners, AXES))))
            .groupBy("cell").agg(F.count("*").alias("n"), *(f(a).alias(f"{name}_{a}") for a in AXES
                                                           for name, f in (("low", F.min), ("high", F.max))))
            .withColumn("wide", F.struct(*(F.shiftright(F.col("cell")[a], STEP).alias(a) for a in AXES))))


def _side(cells: DataFrame, side: str) -> DataFrame:
    return cells.select(F.struct("*").alias(side))


def _compare(limits: np.ndarray):
    """Count the member pairs of opened cells by bin; ``limits`` are the squared chords that end the bins."""
    def count(frames):
        for frame in frames:
            found = np.zeros(len(limits) + 1, dtype=np.int64)
            for same, first, last, *members in frame.itertuples(index=False, name=None):
                a, b = members[:3], members[3:]
                below = np.zeros(last - first, dtype=np.int64)
                step = max(1, FEW // len(b[0]))
                for start in range(0, len(a[0]), step):
                    apart = sum((one[start:start + step, None] - other) ** 2 for one, other in zip(a, b))
                    below += [np.count_nonzero(apart < limit) for limit in limits[first:last]]
                counts = np.diff(below, prepend=0, append=len(a[0]) * len(b[0]))
                if same:
                    # Each pair was met twice, and each member once with itself.
                    counts[0] -= len(a[0])
                    counts //= 2
                found[first:last + 1] += counts
            yield pd.DataFrame({"bin": np.arange(len(found), dtype=np.int32), "n": found})
    return count


def pair_counts(sources: DataFrame, edges: list[float]) -> DataFrame:
    """(bin, n_pairs): pairs of different rows by separation in degrees.

    ``sources`` has (ra, dec).  Separations are rounded to nine decimals.  Bin i holds
    those above the edge before it, up to and including ``edges[i]``; empty bins are absent.
    """
    checkpoint_root(sources.sparkSession)
    if 2 * math.sin(math.radians(edges[-1]) / 2) > 2.0 ** -WIDEST:
        raise ValueError("the last edge is wider than the widest cells")
    points = sources.select(*(v.alias(a) for v, a in zip(unit_vector("ra", "dec"), AXES)),
                            F.monotonically_increasing_id().alias("row")).checkpoint()
    gap = lambda a: F.greatest(F.col(f"b.low_{a}") - F.col(f"a.high_{a}"), F.col(f"a.low_{a}") - F.col(f"b.high_{a}"), F.lit(0.0))
    reach = lambda a: F.greatest(F.col(f"b.high_{a}") - F.col(f"a.low_{a}"), F.col(f"a.high_{a}") - F.col(f"b.low_{a}"))
    length = lambda part: F.sqrt(part("x") * part("x") + part("y") * part("y") + part("z") * part("z"))
    same = F.col("a.cell") == F.col("b.cell")
    margin = 10.0 ** (1 - SEP_DIGITS)
    # A separation rounds to an edge or less if it is less than half a unit of the last digit above it.
    limits = (2 * np.sin(np.radians(np.array(edges) + 0.5 * 10.0 ** -SEP_DIGITS) / 2)) ** 2
    spread = int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counted, pairs = None, None
    for bits in range(WIDEST, NARROWEST + 1, STEP):
        cells = _cells(points, bits).checkpoint()
        if pairs is None:
            near = _side(cells, "a").select("a", F.explode(F.array(*(
                F.struct(*((F.col("a.cell")[a] + step).alias(a) for a, step in zip(AXES, (i, j, k))))
                for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1)))).alias("at"))
            pairs = near.join(_side(cells, "b"), F.col("at") == F.col("b.cell")).where(F.col("a.cell") <= F.col("b.cell"))
        else:
            # A few cells make very many pairs, so the partitions are fixed: by size Spark would take a single one.
            inner = _side(cells, "b").withColumn("at_b", F.col("b.wide")).repartition(spread, "at_b")
            pairs = (pairs.select("wide_a", "wide_b").join(_side(cells, "a"), F.col("wide_a") == F.col("a.wide"))
                     .repartition(spread, "wide_b").join(inner.hint("merge"), F.col("wide_b") == F.col("at_b"))
                     .where((F.col("wide_a") != F.col("wide_b")) | (F.col("a.cell") <= F.col("b.cell"))))
        pairs = (pairs.withColumn("first", _bin(_degrees(length(gap)) - margin, edges))
                 .withColumn("last", _bin(_degrees(length(reach)) + margin, edges))
                 .where(F.col("first") < len(edges))
                 .withColumn("n", F.when(same, F.expr("a.n * (a.n - 1) div 2")).otherwise(F.col("a.n") * F.col("b.n")))
                 .select(F.col("a.cell").alias("wide_a"), F.col("b.cell").alias("wide_b"), "first", "last", "n").checkpoint())
        whole = pairs.where(F.col("first") == F.col("last")).select(F.col("first").alias("bin"), "n")
        split = pairs.where(F.col("first") != F.col("last"))
        few = F.col("n") <= (FEW if bits < NARROWEST else 1 << 62)
        corners = F.struct(*(F.floor((F.col(a) + 1) * 2 ** bits).alias(a) for a in AXES))
        wanted = split.where(few).select(F.explode(F.array("wide_a", "wide_b")).alias("cell")).distinct()
        members = (points.withColumn("cell", corners).join(wanted, "cell", "left_semi")
                   .groupBy("cell").agg(F.collect_list(F.struct(*AXES)).alias("m")))
        side = lambda name: members.select(F.col("cell").alias(f"wide_{name}"),
                                           *(F.col("m")[a].alias(f"{name}_{a}") for a in AXES))
        opened = (split.where(few).join(side("a").hint("merge"), "wide_a").join(side("b").hint("merge"), "wide_b")
                  .select((F.col("wide_a") == F.col("wide_b")).alias("same"), "first", "last",
                          *(f"{name}_{a}" for name in "ab" for a in AXES))
                  .mapInPandas(_compare(limits), "bin int, n long"))
        found = whole.unionByName(opened).groupBy("bin").agg(F.sum("n").alias("n"))
        counted = found if counted is None else counted.unionByName(found)
        pairs = split.where(~few)
        if pairs.isEmpty():
            break
    return counted.where(F.col("bin") < len(edges)).groupBy("bin").agg(F.sum("n").alias("n_pairs"))
