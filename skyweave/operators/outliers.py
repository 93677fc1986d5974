"""Sources whose infrared colours are unlike all others, by an isolation forest.

Random cuts set an unusual source apart sooner than a common one.  The trees are
grown from a bounded sample, and every source is scored.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COLOURS = {"w1_w2": ("w1mpro", "w2mpro"), "w2_w3": ("w2mpro", "w3mpro"), "w3_w4": ("w3mpro", "w4mpro"),
           "j_h": ("j_m_2mass", "h_m_2mass"), "h_k": ("h_m_2mass", "k_m_2mass"), "k_w1": ("k_m_2mass", "w1mpro")}
TREES = 100
SAMPLE_PER_TREE = 256
DEEPEST = 24


def _grow(points: np.ndarray, low: np.ndarray, high: np.ndarray, rng) -> tuple[np.ndarray, ...]:
    """One tree as arrays: the colour and value of each cut, the first of two children, the depth of leaves.

    Cuts fall anywhere in the node's part of the colour space, also where the sample
    has no points, so that a source outside the sample is set apart too.
    """
    colour, cut, child, depth = [0], [np.inf], [0], [0.0]
    todo = [(0, points, low, high, 0)]
    while todo:
        node, inside, low, high, deep = todo.pop()
        if len(inside) <= 1 or deep == DEEPEST or not (high > low).any():
            # Points that share a leaf would take about this many more cuts.
            depth[node] = deep + (2 * np.log(len(inside)) if len(inside) > 1 else 0)
            continue
        axis = rng.choice(np.flatnonzero(high > low))
        at = rng.uniform(low[axis], high[axis])
        colour[node], cut[node], child[node] = axis, at, len(cut)
        left = inside[:, axis] < at
        below, above = high.copy(), low.copy()
        below[axis] = above[axis] = at
        for part, lo, hi in ((inside[left], low, below), (inside[~left], above, high)):
            todo.append((len(cut), part, lo, hi, deep + 1))
            colour.append(0), cut.append(np.inf), child.append(0), depth.append(0.0)
    return np.array(colour), np.array(cut), np.array(child), np.array(depth)


def _depths(tree, points: np.ndarray) -> np.ndarray:
    colour, cut, child, depth = tree
    node, rows = np.zeros(len(points), np.int64), np.arange(len(points))
    while len(rows):
        rows = rows[child[node[rows]] > 0]
        at = node[rows]
        node[rows] = child[at] + (points[rows, colour[at]] >= cut[at])
    return depth[node]


def colour_outliers(sources: DataFrame, trees: int = TREES, sample_per_tree: int = SAMPLE_PER_TREE,
                    seed: int = 11) -> DataFrame:
    """(designation, score) of every source with all seven magnitudes; higher is more unusual.

    The sample are the ``trees * sample_per_tree`` distinct colours with the smallest hash.
    So scores depend on the colours alone, not on the order or partitioning of rows.
    """
    usable = F.lit(True)
    for band in sorted({band for pair in COLOURS.values() for band in pair}):
        usable = usable & F.col(band).isNotNull()
    coloured = sources.where(usable).select("designation", *[(F.col(a) - F.col(b)).alias(c) for c, (a, b) in COLOURS.items()])
    names = list(COLOURS)
    ranges = coloured.agg(*[F.min(c) for c in names], *[F.max(c) for c in names]).first()
    sample = np.array([tuple(r) for r in coloured.select(*names).distinct()
                       .orderBy(F.xxhash64(*names), *names).limit(trees * sample_per_tree).collect()], float)
    if not len(sample):
        return coloured.select("designation", F.lit(0.0).alias("score"))
    low, high = np.array(ranges[:len(names)], float), np.array(ranges[len(names):], float)
    rng = np.random.default_rng(seed)
    forest = [_grow(sample[rng.choice(len(sample), min(len(sample), sample_per_tree), replace=False)], low, high, rng)
              for _ in range(trees)]

    @F.pandas_udf("double")
    def score(*columns: pd.Series) -> pd.Series:
        points = np.column_stack(columns)
        return pd.Series(-sum(_depths(tree, points) for tree in forest) / len(forest))

    return coloured.select("designation", score(*names).alias("score"))
