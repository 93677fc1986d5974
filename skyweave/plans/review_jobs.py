"""Jobs over the later review round, in which volunteers vote on sources by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyweave.functions.cleaning import ntz_as_instant
from skyweave.operators.as_of import consensus_as_of
from skyweave.plans.run import CatalogRun
from skyweave.sources.documents import explode_labels


def reviews_as_of_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each review vote beside the consensus that subject votes had reached on its source by then."""
    run = CatalogRun(spark, data_dir)
    reviews = run.raw("review_votes").select(
        F.col("designation").alias("name"), ntz_as_instant("voted_at").alias("asked_at"), "vote_id", "label")
    subjects = run.subjects.select("ddid", F.col("wise_id").alias("name")).distinct().join(
        reviews.select("name").hint("merge"), "name", "left_semi")
    votes = (explode_labels(run.votes).where("vote_id is not null and classified_as is not null")
             .join(subjects.hint("merge"), "ddid")
             .select("name", "vote_id", F.col("classified_as").alias("label"), F.col("received_at").alias("arrived_at")))
    return consensus_as_of(reviews, votes).select(
        "vote_id", F.col("name").alias("designation"), "label", "consensus", "n_votes", "n_known")
