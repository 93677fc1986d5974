"""Mixing sources to target weights by systematic sampling.

A source's target divided by its size is the number of copies expected of each
of its documents.  Documents line up within their source, longest first; each
adds its expected copies to a running sum that starts at one random offset, and
is taken once for every whole number the sum passes.  What the documents above
average length miss of their share goes to the expected copies of the others, so a
few very long documents don't carry a source past its target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyweave.llm.tables import stored

WEIGHTS = (5, 2, 1)
SHARE_PERCENT = 150
MOST_COPIES = 2
# Copies are summed in whole steps of this size, so sums are exact and reruns agree.
STEPS = 1 << 24


def word_count(text: Column) -> Column:
    """Words of a text, parted by space, tab, line feed, vertical tab, form feed or return."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share_percent: int = SHARE_PERCENT,
                   most: int = MOST_COPIES) -> DataFrame:
    """Share out a word budget between sources (source, source_size).

    Sources in code point order, null last, take the weights in turn.  A target
    stops at ``most`` times its source's size and what is over goes to the others
    by weight.  There is one row per source, so the single window is small.
    Adds (target).
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    listed = sizes.withColumn("weight", F.element_at(
        F.array(*map(F.lit, weights)), ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int")).cast("double"))
    listed = listed.withColumn("cap", (F.col("source_size") * most).cast("double"))
    everything = Window.partitionBy()
    full_first = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    upto = full_first.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    budget = F.sum("source_size").over(everything) * (share_percent / 100)
    left = budget - (F.sum("cap").over(upto) - F.col("cap"))
    weight_left = F.sum("weight").over(everything) - F.sum("weight").over(upto) + F.col("weight")
    rated = listed.withColumn("rate", left / weight_left)
    rated = rated.withColumn("full", F.col("rate") >= F.col("cap") / F.col("weight"))
    # The rate grows while sources fill up, and the first source with room sets it for the rest.
    final = F.min(F.when(~F.col("full"), F.struct(F.col("cap") / F.col("weight"), "rate"))).over(everything)["rate"]
    return rated.select("source", "source_size",
                        F.when(F.col("full"), F.col("cap")).otherwise(F.col("weight") * final).alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share_percent: int = SHARE_PERCENT,
                most: int = MOST_COPIES, seed: int = 0, id_column: str = "doc_id", text_column: str = "text",
                source_column: str = "source") -> DataFrame:
    """How many copies of each document the mix takes.

    Returns (id, size, source_size, target, copies, taken): words of the document
    and of its source, the source's target in words, and copies and words taken.
    A null text has no words; a null source is a source of its own.  Rows that
    repeat an id are documents of their own.  Other columns are ignored.
    """
    sized = stored(docs.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"),
                               word_count(F.col(text_column)).alias("size")), "document-sizes")
    targets = stored(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")),
                                    weights, share_percent, most), "source-targets")
    line = [F.col("source"), F.col("size").desc(), F.col("id")]
    lined = stored(sized.repartitionByRange(*line).sortWithinPartitions(*line)
                   .withColumn("place", F.monotonically_increasing_id()), "documents-in-line")
    # The upper bits of a place name its range, so each range counts its own documents.
    lined = lined.withColumn("range", F.shiftright("place", 33))
    ranges = lined.groupBy("source", "range").agg(F.count("*").alias("n"), F.min("place").alias("start"))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))

    same = lambda a, b: a["source"].eqNullSafe(b["source"])
    totals = sized.groupBy("source").agg(F.count("*").alias("docs"))
    plan = ranges.join(targets, same(ranges, targets)).drop(targets["source"])
    plan = plan.join(totals, same(plan, totals)).drop(totals["source"])
    # Stored, so that Spark knows how small it is and leaves a source's documents where they are.
    plan = stored(plan.select("source", "range", "start", "before", "docs", "source_size", "target",
                              _steps(F.col("target"), F.col("source_size"), most).alias("step"),
                              F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(STEPS)).alias("offset")), "mix-plan")
    rows = lined.join(plan, same(lined, plan) & (lined["range"] == plan["range"])).drop(plan["source"], plan["range"])
    rows = rows.withColumn("nth", F.col("place") - F.col("start") + F.col("before") + 1)
    long = F.col("size") * F.col("docs") > F.col("source_size")

    long_taken = _passed(F.col("nth") * F.col("step") + F.col("offset"), F.col("step")) * F.col("size")
    first = stored(rows.where(long).groupBy("source").agg(
        F.count("*").alias("n_long"), F.sum("size").alias("long_size"), F.sum(long_taken).alias("long_taken")),
        "long-documents")
    rows = rows.join(first, same(rows, first), "left").drop(first["source"])
    others = F.when(F.col("n_long").isNull(), F.col("step")).otherwise(
        _steps(F.col("target") - F.col("long_taken"), F.col("source_size") - F.col("long_size"), most))
    own = F.when(long, F.col("step")).otherwise(others)
    n_long = F.coalesce("n_long", F.lit(0))
    reached = F.least("nth", n_long) * F.col("step") + F.greatest(F.col("nth") - n_long, F.lit(0)) * own
    copies = _passed(reached + F.col("offset"), own)
    return rows.select(F.col("id").alias(id_column), "size", "source_size", "target", copies.alias("copies"),
                       (copies * F.col("size")).alias("taken"))


def _steps(words: Column, size: Column, most: int) -> Column:
    """Expected copies, in steps, of documents of ``size`` words that shall give ``words``."""
    share = F.floor(words / F.when(size > 0, size) * STEPS)
    return F.coalesce(F.greatest(F.least(share, F.lit(most * STEPS)), F.lit(0)), F.lit(0)).cast("long")


def _passed(reached: Column, step: Column) -> Column:
    """Whole numbers that the running sum passed with its last step."""
    return F.shiftright(reached, 24) - F.shiftright(reached - step, 24)
