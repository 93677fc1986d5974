"""Bounded-memory heavy-hitter sketch (Misra-Gries), built and merged on Spark.

Each task folds its rows into a summary of at most ``k`` counters, batch
by batch; summaries are then merged with the same rule.  Every estimate
undercounts by at most N / (k + 1), N being the number of rows, so any key
above that share is kept.  Only the summaries (k rows per task) are
shuffled, never the rows themselves.
"""

from __future__ import annotations

import sys
from typing import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyweave.session import checkpoint_root

# Ship this module's task code by value, so Python workers need only
# pandas, not this package, on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SUMMARY_SCHEMA = "key string, count long"


def _reduce(counts: pd.Series, k: int) -> pd.Series:
    """Keep at most ``k`` counters: subtract the (k+1)-th largest count."""
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    kept = counts - cut
    return kept[kept > 0]


def _summarise(k: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary, rows = pd.Series(dtype="int64"), 0
        for pdf in batches:
            rows += len(pdf)
            batch = pdf["key"].value_counts()
            summary = _reduce(summary.add(batch, fill_value=0).astype("int64"), k)
        yield pd.DataFrame({"key": [*summary.index.astype(str), None], "count": [*summary.values.astype("int64"), rows]})
    return run


def heavy_hitters(df: DataFrame, key: str, k: int = 2000) -> DataFrame:
    """Misra-Gries estimates of the frequent values of ``key``.

    Per-task summaries are merged by adding counters per key, a map-side
    combined aggregation.  Adding summaries keeps the guarantee: each
    estimate is at most the true count and at least the true count minus
    N / (k + 1).  The result holds at most ``k`` rows per task.
    """
    return _summary(df, key, k).where(F.col("key").isNotNull())


def _summary(df: DataFrame, key: str, k: int) -> DataFrame:
    """The merged estimates, and the number of all rows under a null key."""
    partial = df.select(F.col(key).cast("string").alias("key")).mapInPandas(_summarise(k), SUMMARY_SCHEMA)
    return partial.groupBy("key").agg(F.sum("count").alias("count"))


def top_heavy_hitters(df: DataFrame, key: str, n: int = 20, k: int = 2000, share: float = 0.009) -> DataFrame:
    """The ``n`` largest estimates and all others above ``share`` of the rows.

    The summary is checkpointed, so the rows are read once.
    """
    checkpoint_root(df.sparkSession)
    found = _summary(df, key, k).checkpoint()
    rows = found.where(F.col("key").isNull()).agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    found = found.where(F.col("key").isNotNull())
    top = found.orderBy(F.col("count").desc(), F.col("key")).limit(n)
    return top.unionByName(found.where(F.col("count") > share * rows)).distinct()
