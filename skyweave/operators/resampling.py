"""How far a consensus would vary had other volunteers voted."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESAMPLINGS = 2000
INTERVALS = "ddid string, label string, share double, low double, high double, stability double"


def _interval(seed: int, votes: list, resamplings: int) -> tuple:
    """Label, share, 5 % and 95 % quantile of the share, and how often the label wins."""
    labels = sorted({label for kind in votes for label in kind["labels"]}, key=str.encode)
    holds = np.array([[label in kind["labels"] for kind in votes] for label in labels], np.int64)
    counts = np.array([kind["n"] for kind in votes])
    support = holds @ counts
    # The first of the best is the smallest label.
    best = int(np.argmax(support))
    drawn = np.random.default_rng(seed % (1 << 64)).poisson(counts[:, None], (len(counts), resamplings))
    drawn = drawn[:, drawn.sum(axis=0) > 0]
    if not drawn.size:
        return labels[best], support[best] / counts.sum(), 1.0, 1.0, 1.0
    again = holds @ drawn
    shares = again[best] / drawn.sum(axis=0)
    low, high = np.quantile(shares, [0.05, 0.95], method="inverted_cdf")
    return labels[best], support[best] / counts.sum(), low, high, np.mean(np.argmax(again, axis=0) == best)


def consensus_intervals(labels: DataFrame, resamplings: int = RESAMPLINGS) -> DataFrame:
    """Each subject's consensus label with its share, the share's range and the label's stability.

    A resampling counts every labelled vote a Poisson number of times with mean 1.  Votes
    with the same labels are alike, and their counts add up to one Poisson number with
    their number as mean.  So a subject costs the same however many votes it has.  Seeds
    come from the subject, and reruns agree.
    """
    votes = (labels.where("classified_as is not null and vote_id is not null").groupBy("ddid", "vote_id")
             .agg(F.sort_array(F.collect_set("classified_as")).alias("labels")))
    kinds = votes.groupBy("ddid", "labels").agg(F.count("*").alias("n")).groupBy("ddid").agg(
        F.sort_array(F.collect_list(F.struct("labels", "n"))).alias("votes"))

    def run(batches):
        for batch in batches:
            rows = [(ddid, *_interval(seed, votes, resamplings))
                    for ddid, seed, votes in zip(batch["ddid"], batch["seed"], batch["votes"])]
            yield pd.DataFrame(rows, columns=["ddid", "label", "share", "low", "high", "stability"])

    return kinds.select("ddid", F.xxhash64("ddid").alias("seed"), "votes").mapInPandas(run, INTERVALS)
