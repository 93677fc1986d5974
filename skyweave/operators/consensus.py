"""Volunteer-weighted label consensus, refined over a fixed number of rounds."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _consensus(evidence: DataFrame, weights: DataFrame) -> DataFrame:
    scored = (evidence.join(weights, "user_name")
                      .groupBy("ddid", "label").agg(F.sum("w").alias("score")))
    # Sums of equal weights may differ in their last digits by order; rounding keeps ties.
    best = F.min(F.struct((-F.round("score", 9)).alias("_neg"), "label", "score"))
    return scored.groupBy("ddid").agg(
        best.alias("_b"), F.sum("score").alias("total_score")).select(
        "ddid", F.col("_b.label").alias("label"), F.col("_b.score").alias("score"), "total_score")


def weighted_consensus(evidence: DataFrame, rounds: int = 10) -> DataFrame:
    """Consensus label per subject, volunteers weighted by agreement.

    ``evidence`` holds distinct (user_name, ddid, label).  Every user starts
    at weight 1; each round scores labels by summed weights, takes each
    subject's top label (ties: smallest label), then sets a user's weight to
    (agreements + 1) / (triples + 2).  The weight table (one row per user)
    is checkpointed each round, so the lineage stays one round deep.
    Returns (ddid, label, score, total_score) of the last round.
    """
    ev = evidence.select("user_name", "ddid", "label").distinct().persist(StorageLevel.MEMORY_AND_DISK)
    weights = ev.select("user_name").distinct().withColumn("w", F.lit(1.0)).checkpoint()
    result = None
    for r in range(rounds):
        result = _consensus(ev, weights)
        if r == rounds - 1:
            break
        agree = (ev.join(result.select("ddid", F.col("label").alias("_c")), "ddid")
                   .groupBy("user_name")
                   .agg(F.count("*").alias("_t"),
                        F.sum((F.col("label") == F.col("_c")).cast("long")).alias("_a")))
        weights = agree.select("user_name", ((F.col("_a") + 1.0) / (F.col("_t") + 2.0)).alias("w")).checkpoint()
    final = result.checkpoint()
    ev.unpersist()
    return final
