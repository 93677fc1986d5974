"""Jobs over the subject and vote dumps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyweave.functions.cleaning import ntz_as_instant
from skyweave.operators import resampling, sketches, votes as vo
from skyweave.sources.catalog_lines import clean_source_rows
from skyweave.plans.run import CatalogRun
from skyweave.sources.documents import parse_vote_docs
from skyweave.sources.name_lists import exclusion_names


def label_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct labels as written, with their lower-cased trimmed form."""
    return vo.label_vocabulary(CatalogRun(spark, data_dir).labels)


def label_counts_per_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each label was given per subject, re-exported votes once."""
    return vo.label_counts_per_subject(CatalogRun(spark, data_dir).labels)


def subject_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each subject's label with the most distinct votes and its share."""
    return vo.subject_consensus(CatalogRun(spark, data_dir).labels)


def consensus_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """How sure each subject's consensus is, had other volunteers voted."""
    return resampling.consensus_intervals(CatalogRun(spark, data_dir).labels)


def voter_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each volunteer's sittings: votes less than half an hour apart, with their pace."""
    return vo.voter_sessions(CatalogRun(spark, data_dir).votes)


def orphan_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subjects naming no stored source: excluded sources versus unknown names."""
    return find_orphan_subjects(CatalogRun(spark, data_dir))


def find_orphan_subjects(run: CatalogRun) -> DataFrame:
    """Subject lines of a run whose source name is not stored, with the reason."""
    names = exclusion_names(run.raw("exclusion_lines")).select("designation").distinct()
    # Names on the lists that some cleaned catalog line carries.
    cleaned = clean_source_rows(run.raw("wise_sources").select("designation"))
    excluded = (cleaned.where(F.col("designation").isNotNull()).select("designation")
                .join(names, "designation", "left_semi").distinct())
    return vo.orphan_subjects(run.subjects, run.sources, excluded)


def orphan_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label rows whose subject id names no loaded subject."""
    run = CatalogRun(spark, data_dir)
    return vo.orphan_votes(run.labels, run.subjects)


def subject_state_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subjects per workflow state, with repeated exports and state changes."""
    return vo.subject_state_counts(CatalogRun(spark, data_dir).subjects)


def voter_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each named volunteer's votes, subjects, labels and active period."""
    return vo.voter_activity(CatalogRun(spark, data_dir).votes)


def top_voters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most active named volunteers by distinct votes."""
    return vo.top_voters(vo.voter_activity(CatalogRun(spark, data_dir).votes))


def daily_vote_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Votes, volunteers and labels per day of classification."""
    return vo.daily_vote_counts(CatalogRun(spark, data_dir).votes)


def late_vote_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Votes that reached the dump more than a week after they were cast."""
    return vo.late_votes(CatalogRun(spark, data_dir).votes)


def duplicate_vote_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Votes exported more than once and whether the copies are identical."""
    run = CatalogRun(spark, data_dir)
    parsed = parse_vote_docs(run.raw("vote_docs").select(
        "line_id", ntz_as_instant("received_at").alias("received_at"), "doc"))
    parsed = parsed.where(F.col("_keys").isNotNull())
    return vo.duplicate_exports(parsed)


def subject_first_vote_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours from a subject's creation to its first and tenth distinct vote."""
    run = CatalogRun(spark, data_dir)
    created = run.subjects.groupBy("ddid").agg(F.min("created_at").alias("created")) \
                         .where(F.col("created").isNotNull())
    return vo.first_vote_latency(created, run.votes)


def approx_distinct_voters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct volunteers per subject (HyperLogLog++)."""
    return vo.approx_distinct_voters(CatalogRun(spark, data_dir).votes)


def approx_top_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most voted subjects and all others with over 1 % of the votes.

    Counts come from a bounded-memory heavy-hitter sketch.  It may undercount, so
    subjects are returned from an estimate of 0.9 % on.
    """
    votes = CatalogRun(spark, data_dir).votes
    top = sketches.top_heavy_hitters(votes, "ddid", n=20)
    return top.select(F.col("key").alias("ddid"), F.col("count").alias("est_lines"))


def label_color_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Colour statistics of sources grouped by their subjects' consensus label."""
    run = CatalogRun(spark, data_dir)
    cons = vo.subject_consensus(run.labels).select("ddid", "label")
    pairs = (run.subjects.where(F.col("wise_id").isNotNull())
             .select("ddid", F.col("wise_id").alias("designation")).distinct()
             .join(cons, "ddid")
             .join(run.sources.select("designation", (F.col("w1mpro") - F.col("w4mpro")).alias("c")),
                   "designation"))
    stats = pairs.groupBy("label").agg(
        F.count("*").alias("n_pairs"), F.count_distinct("designation").alias("n_sources"),
        F.avg("c").alias("mean_w1_w4"))
    med = vo.exact_median(pairs, "label", "c").withColumnRenamed("median", "median_w1_w4")
    return stats.join(med, "label", "left")


def weighted_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subject labels with volunteers weighted by agreement, over ten rounds."""
    from skyweave.operators.consensus import weighted_consensus as consensus
    run = CatalogRun(spark, data_dir)
    ev = (run.labels.where(F.col("user_name").isNotNull() & F.col("classified_as").isNotNull())
          .select("user_name", "ddid", F.col("classified_as").alias("label")))
    return consensus(ev, rounds=10)


def predict_candidate_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that volunteers would judge each unvoted source a good
    disk candidate, from a model trained on the voted ones.

    How well the model does on held-out sources is stored beside the labels."""
    from skyweave.models.quality import train_and_score, training_labels
    run = CatalogRun(spark, data_dir)
    labels = training_labels(run.subjects, vo.subject_consensus(run.labels))
    labels = run.warehouse.overwrite(labels, "training_labels")
    _, scored, area = train_and_score(run.sources, labels)
    run.warehouse.overwrite(spark.createDataFrame([(area,)], "area_under_roc double"), "model_score")
    return scored
