"""What was known at a moment: the leading label among votes that had arrived by then."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Events of one name are looked at in stretches of this many days.
STRETCH_DAYS = 7


def _carried(total: Column, by: list[str]) -> Column:
    """An aggregate over all earlier stretches."""
    return total.over(Window.partitionBy(*by).orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1))


def consensus_as_of(questions: DataFrame, votes: DataFrame, stretch_days: float = STRETCH_DAYS) -> DataFrame:
    """For each question, the label that most votes on its name supported by then.

    ``questions`` has (name, asked_at) and any columns of its own.  ``votes`` has
    (name, vote_id, label, arrived_at), with any number of copies.  A vote counts
    once per label, from its first arrival, and one that arrives at the very moment of a
    question counts.  Equal support goes to the smaller label.  Adds consensus, n_votes
    (its supporters) and n_known (all votes); NULL, 0 and 0 where nothing was known.

    Support only ever grows, so the leader at a moment is the best (support, label) that any
    vote had brought about by then: a running maximum.  Names with very many votes are
    split into stretches of time.  Each stretch starts from the totals carried over from
    those before it, which are one row for each stretch and label.  These totals grow with
    the votes, so they are merged with them, not broadcast from the driver.
    """
    width = int(stretch_days * 86_400_000_000)
    stretch = F.floor(F.col("at") / width).alias("stretch")
    support = votes.groupBy("name", "vote_id", "label").agg(F.min(F.unix_micros("arrived_at")).alias("at"))
    # A vote's first label to arrive also stands for the vote itself.
    own = Window.partitionBy("name", "vote_id").orderBy("at", "label")
    support = support.select("name", "label", "at", stretch, (F.row_number().over(own) == 1).cast("long").alias("first"))

    by_label = support.groupBy("name", "label", "stretch").agg(F.count("*").alias("n"), F.sum("first").alias("firsts"))
    by_label = by_label.withColumn("before", F.coalesce(_carried(F.sum("n"), ["name", "label"]), F.lit(0)))
    leader = lambda n: F.struct((-n).alias("lead"), F.col("label"))
    carried = by_label.groupBy("name", "stretch").agg(
        F.min(leader(F.col("before") + F.col("n"))).alias("best"), F.sum("firsts").alias("known"))

    here = Window.partitionBy("name", "stretch", "label").orderBy("at").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    brought = (support.withColumn("n", F.count("*").over(here))
               .join(by_label.select("name", "label", "stretch", "before").hint("merge"), ["name", "label", "stretch"])
               .select("name", "stretch", "at", "first", leader(F.col("before") + F.col("n")).alias("best")))
    asked = questions.select("name", F.unix_micros("asked_at").alias("at"), F.struct("*").alias("question")).select(
        "name", stretch, "at", F.lit(0).cast("long").alias("first"), "question")
    by_then = Window.partitionBy("name", "stretch").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    answered = (brought.unionByName(asked, allowMissingColumns=True)
                .withColumn("best", F.min("best").over(by_then)).withColumn("known", F.sum("first").over(by_then))
                .where(F.col("question").isNotNull()))

    # Totals carried into each stretch that has a question, whether or not it has votes.
    marks = carried.unionByName(asked.select("name", "stretch").distinct(), allowMissingColumns=True).groupBy(
        "name", "stretch").agg(F.min("best").alias("best"), F.sum("known").alias("known"))
    marks = marks.select("name", "stretch", _carried(F.min("best"), ["name"]).alias("best_before"),
                         _carried(F.sum("known"), ["name"]).alias("known_before"))
    found = answered.join(marks.hint("merge"), ["name", "stretch"]).withColumn("best", F.least("best", "best_before"))
    return found.select("question.*", F.col("best.label").alias("consensus"),
                        F.coalesce(-F.col("best.lead"), F.lit(0)).cast("long").alias("n_votes"),
                        (F.col("known") + F.coalesce("known_before", F.lit(0))).alias("n_known"))
