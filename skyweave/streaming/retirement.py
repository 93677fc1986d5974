"""Retiring subjects from a stream of votes.

A subject is retired once its label is settled or votes on it have stopped, so
that volunteers can be shown others.  Lines come in the order they were received.
Spark's state store remembers which votes were seen.  What is known of the open
subjects is a table, and each batch commits its next version together with
the subjects that the batch retires.  A replayed batch therefore changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyweave.sources.documents import LABEL_KEY, parse_vote_docs
from skyweave.streaming.votes import batch_versions, first_arrivals

LEAD = 3
QUIET_DAYS = 180
DAY = 86_400_000_000

# Times are microseconds since 1970.
# A row without a label counts the subject's votes.  Only retired subjects have a reason.
TALLIES = "ddid string, label string, n long, at long, reason string, retired_at long"

# Stands for the time of all votes of earlier batches.
_BEFORE = -(1 << 62)


def new_votes(lines: DataFrame) -> DataFrame:
    """Each vote once, from its first line with a vote id, with its distinct labels.

    Rows without a subject only tell how late it is, as ``newest`` does in all rows.
    """
    parsed = parse_vote_docs(lines.select("line_id", "received_at", "doc"))
    counts = F.col("_reason").isNull() & F.col("vote_id").isNotNull()
    given = F.transform("_annotations", lambda m: F.try_element_at(m, F.lit(LABEL_KEY)))
    votes = parsed.select(F.when(counts, F.col("vote_id")).alias("_vote"), F.when(counts, F.col("ddid")).alias("ddid"),
                          F.array_distinct(F.filter(given, lambda x: x.isNotNull())).alias("labels"),
                          "received_at", "line_id")
    return first_arrivals(votes, F.col("_vote"), "ddid", "labels").select(
        F.when(F.col("new"), F.col("ddid")).alias("ddid"), "labels", F.unix_micros("received_at").alias("at"),
        "line_id", F.unix_micros("newest").alias("newest"))


def _quiet(tallies: DataFrame, votes: DataFrame, clock: int, quiet_days: int) -> DataFrame:
    """(ddid, end): subjects that got no vote for too long, and when that time was over."""
    last = tallies.where("label is null").select("ddid", "at", F.lit(-1).cast("long").alias("line_id"))
    following = F.coalesce(F.lead("at").over(Window.partitionBy("ddid").orderBy("at", "line_id")), F.lit(clock))
    return (last.unionByName(votes.select("ddid", "at", "line_id"))
            .select("ddid", following.alias("following"), (F.col("at") + quiet_days * DAY).alias("over"))
            .where("following > over").groupBy("ddid").agg(F.min("over").alias("at"))
            .select("ddid", F.struct("at", F.lit((1 << 63) - 1).alias("line_id"), F.lit("quiet").alias("reason")).alias("end")))


def _settled(tallies: DataFrame, votes: DataFrame, lead: int) -> DataFrame:
    """(ddid, end): subjects with a label far enough ahead, and the vote that put it there.

    A label gains one vote at a time.  So it leads all others by ``lead`` when it gets its
    n-th vote and no second label has had n - lead + 1 votes until then.
    """
    subject = Window.partitionBy("ddid")
    counts = tallies.where("label is not null").select("ddid", "label", "n")
    # Of earlier votes, only the highest counts can still decide.
    low = F.greatest(F.max("n").over(subject) - lead + 2, F.lit(1))
    before = (counts.withColumn("low", low).where("n >= low")
              .select("ddid", F.explode(F.sequence("low", "n")).alias("count"),
                      F.struct(F.lit(_BEFORE).alias("at"), F.lit(-1).cast("long").alias("line_id")).alias("vote")))
    nth = F.row_number().over(Window.partitionBy("ddid", "label").orderBy("vote"))
    since = (votes.select("ddid", F.explode("labels").alias("label"), F.struct("at", "line_id").alias("vote"))
             .withColumn("nth", nth).join(counts, ["ddid", "label"], "left")
             .select("ddid", (F.col("nth") + F.coalesce("n", F.lit(0))).alias("count"), "vote"))
    reached = Window.partitionBy("ddid", "count").orderBy("vote")
    known = F.max(F.when(F.col("vote.at") == _BEFORE, F.col("count"))).over(subject)
    rival = F.lag("second", lead - 1).over(subject.orderBy("count"))
    firsts = (before.unionByName(since)
              .withColumn("second", F.lead("vote").over(reached)).withColumn("place", F.row_number().over(reached))
              .where("place = 1").withColumn("known", F.coalesce(known, F.lit(0))).withColumn("rival", rival))
    ahead = (F.col("count") >= lead) & (F.col("count") > F.col("known"))
    return (firsts.where(ahead & (F.col("rival").isNull() | (F.col("rival") > F.col("vote"))))
            .groupBy("ddid").agg(F.min("vote").alias("vote"))
            .select("ddid", F.struct("vote.at", "vote.line_id", F.lit("settled").alias("reason")).alias("end")))


def next_tallies(tallies: DataFrame, votes: DataFrame, clock: int, lead: int = LEAD,
                 quiet_days: int = QUIET_DAYS) -> DataFrame:
    """Tallies of open subjects after ``votes``; those of retired subjects stop at their end.

    ``clock`` is when the newest line was received.
    """
    ends = (_quiet(tallies, votes, clock, quiet_days).unionByName(_settled(tallies, votes, lead))
            .groupBy("ddid").agg(F.min("end").alias("end")))
    total = F.array_append("labels", F.lit(None).cast("string"))
    added = votes.select("ddid", F.explode(total).alias("label"), F.lit(1).cast("long").alias("n"), "at", "line_id")
    counted = tallies.select("ddid", "label", "n", "at", F.lit(-1).cast("long").alias("line_id")).unionByName(added)
    in_time = F.col("end").isNull() | (F.struct("at", "line_id") <= F.struct("end.at", "end.line_id"))
    return (counted.join(ends, "ddid", "left").where(in_time)
            .groupBy("ddid", "label", F.col("end.reason").alias("reason"), F.col("end.at").alias("retired_at"))
            .agg(F.sum("n").alias("n"), F.max("at").alias("at"))
            .select("ddid", "label", "n", "at", "reason", "retired_at"))


def _tallies(spark: SparkSession, folders: list[str]) -> DataFrame:
    return spark.read.schema(TALLIES).parquet(*folders) if folders else spark.createDataFrame([], TALLIES)


def start_retirement(lines: DataFrame, root: str, checkpoint: str, lead: int = LEAD,
                     quiet_days: int = QUIET_DAYS) -> StreamingQuery:
    """Retire each subject once, after what has arrived in ``lines``; read it with :func:`retired_subjects`.

    A subject is settled when one label leads every other by ``lead`` votes, and quiet
    when no vote comes for ``quiet_days`` days after one.  Later votes change nothing.
    """
    def retire(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        versions = batch_versions(spark, root)
        if batch_id in versions:
            return
        earlier = [versions[b] for b in sorted(versions) if b < batch_id]
        batch.persist()
        clock = batch.agg(F.max("newest")).first()[0]
        if clock is not None:
            retired = _tallies(spark, earlier).where("reason is not null and label is null").select("ddid")
            votes = batch.where("ddid is not null").join(retired, "ddid", "left_anti")
            tallies = next_tallies(_tallies(spark, earlier[-1:]).where("reason is null"), votes, clock, lead, quiet_days)
            tallies.write.parquet(f"{root}/batch={batch_id}/{uuid.uuid4().hex}")
        batch.unpersist()

    return (new_votes(lines).writeStream.foreachBatch(retire).outputMode("update")
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def retired_subjects(spark: SparkSession, root: str) -> DataFrame:
    """(ddid, reason, retired_at, label, n_votes) of every subject retired so far."""
    best = F.min(F.when(F.col("label").isNotNull(), F.struct(-F.col("n"), "label")))
    return (_tallies(spark, list(batch_versions(spark, root).values())).where("reason is not null")
            .groupBy("ddid", "reason", "retired_at")
            .agg(best.alias("best"), F.max(F.when(F.col("label").isNull(), F.col("n"))).alias("n_votes"))
            .select("ddid", "reason", F.timestamp_micros("retired_at").alias("retired_at"),
                    F.col("best.label").alias("label"), "n_votes"))
