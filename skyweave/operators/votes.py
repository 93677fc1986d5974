"""Analytics over subjects, votes and their labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyweave.functions.cleaning import strip_ws, utc_date
from skyweave.operators.keys import assign_ids
from skyweave.sources.documents import label_count


def labelled(labels: DataFrame) -> DataFrame:
    return labels.where(F.col("classified_as").isNotNull())


def label_vocabulary(labels: DataFrame) -> DataFrame:
    l = labelled(labels)
    return l.groupBy(F.col("classified_as").alias("label")).agg(
        F.count("*").alias("n_rows"), F.count_distinct("vote_id").alias("n_votes"),
        F.count_distinct("ddid").alias("n_subjects")) \
        .select("label", F.lower(strip_ws("label")).alias("normalized"),
                "n_rows", "n_votes", "n_subjects")


def label_counts_per_subject(labels: DataFrame) -> DataFrame:
    """Rows and distinct votes per (subject, label as written).

    Both counts are combined map-side, so a subject holding a large share of
    the votes is an ordinary group.
    """
    return labelled(labels).groupBy("ddid", F.col("classified_as").alias("label")).agg(
        F.count("*").alias("n_rows"), F.count_distinct("vote_id").alias("n_votes"))


def subject_consensus(labels: DataFrame) -> DataFrame:
    """Each subject's label with the most distinct votes (ties: smallest label)."""
    # A vote's labels are few; its first one stands for the vote in the total, so
    # one pass gives both counts.
    votes = (labelled(labels).where(F.col("vote_id").isNotNull()).groupBy("ddid", "vote_id")
             .agg(F.collect_set("classified_as").alias("_labels")))
    per_label = (votes.select("ddid", F.posexplode("_labels").alias("_i", "label")).groupBy("ddid", "label")
                 .agg(F.count("*").alias("n_votes"), F.count_if(F.col("_i") == 0).alias("_firsts")))
    return per_label.groupBy("ddid").agg(
        F.min(F.struct((-F.col("n_votes")).alias("_neg"), "label", "n_votes")).alias("_t"),
        F.sum("_firsts").alias("n_labelled")).select(
        "ddid", F.col("_t.label").alias("label"), F.col("_t.n_votes").alias("n_votes"),
        "n_labelled", (F.col("_t.n_votes") / F.col("n_labelled")).alias("share"))


def orphan_subjects(subjects: DataFrame, stored_names: DataFrame, excluded_names: DataFrame) -> DataFrame:
    """Subject lines naming no stored source: 'excluded' or 'unknown'."""
    s = subjects.where(F.col("wise_id").isNotNull())
    orphans = s.join(stored_names.select(F.col("designation").alias("wise_id")), "wise_id", "left_anti")
    excl = excluded_names.select(F.col("designation").alias("wise_id"), F.lit(True).alias("_x")).distinct()
    return orphans.join(excl, "wise_id", "left").select(
        "line_id", "ddid", "wise_id",
        F.when(F.col("_x"), "excluded").otherwise("unknown").alias("status"))


def orphan_votes(labels: DataFrame, subjects: DataFrame) -> DataFrame:
    known = subjects.select("ddid").distinct()
    return labels.join(known, "ddid", "left_anti").groupBy("ddid").agg(
        F.count("*").alias("n_rows"), F.count_distinct("vote_id").alias("n_votes"),
        F.min("created_at").alias("first_created"))


def subject_state_counts(subjects: DataFrame) -> DataFrame:
    """Rows and subjects per state (NULL its own group), with subjects whose
    state differs between exports."""
    per_ddid = subjects.groupBy("ddid").agg(
        (F.count_distinct("state") + F.max(F.col("state").isNull().cast("int"))).alias("_n_states"))
    conflicting = per_ddid.where(F.col("_n_states") > 1).select("ddid", F.lit(1).alias("_c"))
    s = subjects.join(conflicting, "ddid", "left")
    return s.groupBy("state").agg(
        F.count("*").alias("n_rows"), F.count_distinct("ddid").alias("n_subjects"),
        F.count_distinct(F.when(F.col("_c") == 1, F.col("ddid"))).alias("n_conflicting"))


def voter_activity(votes: DataFrame) -> DataFrame:
    v = votes.where(F.col("user_name").isNotNull())
    return v.groupBy("user_name").agg(
        F.count_distinct("vote_id").alias("n_votes"),
        F.count_distinct("ddid").alias("n_subjects"),
        F.sum(label_count(F.col("_annotations"))).cast("long").alias("n_labels"),
        F.min("created_at").alias("first_vote"), F.max("created_at").alias("last_vote"))


def top_voters(activity: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most active voters; a distributed top-k, then ranks over
    those k rows only."""
    top = activity.orderBy(F.col("n_votes").desc(), F.col("user_name").asc()).limit(k)
    w = Window.orderBy(F.col("n_votes").desc(), F.col("user_name").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "user_name", "n_votes")


def daily_vote_counts(votes: DataFrame) -> DataFrame:
    v = votes.where(F.col("created_at").isNotNull())
    return v.groupBy(utc_date("created_at").alias("day")).agg(
        F.count_distinct("vote_id").alias("n_votes"),
        F.count_distinct("user_name").alias("n_users"),
        F.sum(label_count(F.col("_annotations"))).cast("long").alias("n_labels"))


def late_votes(votes: DataFrame, days: float = 7.0) -> DataFrame:
    lag = (F.unix_micros("received_at") - F.unix_micros("created_at")) / 86_400_000_000.0
    return (votes.where(F.col("created_at").isNotNull())
                 .select("line_id", "vote_id", "created_at", "received_at", lag.alias("lag_days"))
                 .where(F.col("lag_days") > days))


def duplicate_exports(parsed: DataFrame) -> DataFrame:
    """Votes on two or more lines; identical when every copy has the same text."""
    p = parsed.where(F.col("vote_id").isNotNull())
    g = p.groupBy("vote_id").agg(
        F.count("*").alias("n_lines"),
        F.min(F.struct("received_at", "line_id")).alias("_first"),
        (F.min("doc") == F.max("doc")).alias("identical"))
    return g.where(F.col("n_lines") >= 2).select(
        "vote_id", "n_lines", F.col("_first.line_id").alias("first_line_id"), "identical")


def approx_distinct_voters(votes: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct voters per subject, merged map-side."""
    return (votes.where(F.col("user_name").isNotNull())
                 .groupBy("ddid").agg(F.approx_count_distinct("user_name", rsd).alias("n_voters")))


def first_vote_latency(subject_created: DataFrame, votes: DataFrame, nth: int = 10) -> DataFrame:
    """Hours from subject creation to its first and ``nth`` distinct vote.

    The nth vote per subject uses a row_number filter, which Spark turns
    into a per-partition group limit before the shuffle, so even the hottest
    subject ships at most ``nth`` rows per task.
    """
    v = (votes.where(F.col("vote_id").isNotNull() & F.col("created_at").isNotNull())
              .groupBy("vote_id", "ddid").agg(F.min("created_at").alias("t")))
    counts = v.groupBy("ddid").agg(F.count("*").alias("n_votes"), F.min("t").alias("_first"))
    w = Window.partitionBy("ddid").orderBy("t", "vote_id")
    nth_t = (v.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= nth)
              .where(F.col("_rn") == nth).select("ddid", F.col("t").alias("_nth")))
    hours = lambda a, b: (F.unix_micros(a) - F.unix_micros(b)) / 3_600_000_000.0
    out = subject_created.join(counts, "ddid").join(nth_t, "ddid", "left")
    return out.select("ddid", "n_votes",
                      hours(F.col("_first"), F.col("created")).alias("hours_to_first"),
                      hours(F.col("_nth"), F.col("created")).alias("hours_to_tenth"))


def exact_median(df: DataFrame, group: str, value: str) -> DataFrame:
    """Exact median per group without gathering a group in one task.

    Rows get global ranks in (group, value) order from the distributed id
    assignment; per-group first ranks and counts then locate the one or two
    middle rows, whose mean is the median.
    """
    v = df.where(F.col(value).isNotNull()).select(group, value)
    ranked = assign_ids(v, [group, value], id_col="_rank")
    bounds = ranked.groupBy(group).agg(F.min("_rank").alias("_lo"), F.count("*").alias("_n"))
    pos = F.col("_rank") - F.col("_lo")
    mid = ranked.join(bounds, group).where(
        (pos == F.floor((F.col("_n") - 1) / 2)) | (pos == F.floor(F.col("_n") / 2)))
    return mid.groupBy(group).agg(F.avg(value).alias("median"))


def voter_sessions(votes: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sittings of each volunteer: votes that follow each other within less than the gap.

    A vote exported again counts once, at its earliest time.
    """
    once = (votes.where("user_name is not null and vote_id is not null and created_at is not null")
            .groupBy("user_name", "vote_id").agg(F.min("created_at").alias("t")))
    # Windows also join when they only touch, so one that ends just short of the gap keeps it out.
    gap = f"{gap_minutes * 60 - 1} seconds 999 milliseconds 999 microseconds"
    sittings = once.groupBy("user_name", F.session_window("t", gap)).agg(
        F.min("t").alias("started_at"), F.max("t").alias("ended_at"), F.count("*").alias("n_votes"))
    seconds = (F.unix_micros("ended_at") - F.unix_micros("started_at")) / 1_000_000
    return sittings.select("user_name", "started_at", "ended_at", "n_votes",
                           F.when(F.col("n_votes") > 1, seconds / (F.col("n_votes") - 1)).alias("seconds_per_vote"))
