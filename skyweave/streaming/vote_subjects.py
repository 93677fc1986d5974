"""Joining votes with their subjects while both dumps are still arriving.

A vote may come long before its subject or long after it.  It is written when its
subject is there.  Votes whose subject never comes are written once both dumps have
ended, which a closing line in each tells.  Until then Spark's state store holds the
votes and subjects seen, so a stopped join resumes where it was; for large dumps
set the store to RocksDB, which keeps them on disk.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from skyweave.sources.documents import parse_subject_docs, parse_vote_docs, subject_fields

FIRST_SUBJECTS = "ddid string, wise_id string, state string, phase timestamp"
JOINED = "line_id long, vote_id string, ddid string, wise_id string, state string, found boolean"


def close_dump(spark: SparkSession, landing: str) -> None:
    """Add the line without id or document that ends a dump."""
    spark.createDataFrame([(None, None)], "line_id long, doc string").write.mode("append").parquet(landing)


def _phase():
    """The event time of a line: one instant for all of a dump, and a later one for its end."""
    return F.when(F.col("line_id").isNull(), F.timestamp_seconds(F.lit(10 * 86400))).otherwise(
        F.timestamp_seconds(F.lit(86400)))


def _first_subject(key, copies, state):
    """The export with the smallest line id, unless an earlier batch had one."""
    if state.exists:
        return
    state.update((True,))
    first = None
    for chunk in copies:
        # Most subjects have a single export, which needs no sorting.
        if first is not None or len(chunk) > 1:
            chunk = pd.concat([first, chunk]).sort_values("line_id").head(1)
        first = chunk
    yield first[["ddid", "wise_id", "state", "phase"]]


def start_first_subjects(lines: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Write of each subject the first export; ``lines`` (line_id, doc) come by rising line id."""
    parsed = parse_subject_docs(lines.select("line_id", "doc"))
    fields = subject_fields()
    ddid = F.coalesce(fields["ddid"], F.lit("\u0000end"))
    subjects = parsed.where("_reason is null or line_id is null").select(
        ddid.alias("ddid"), fields["wise_id"].alias("wise_id"), fields["state"].alias("state"),
        _phase().alias("phase"), "line_id")
    return (subjects.groupBy("ddid").applyInPandasWithState(_first_subject, FIRST_SUBJECTS, "seen boolean", "append",
                                                            GroupStateTimeout.NoTimeout)
            .writeStream.format("parquet").option("path", table).option("checkpointLocation", checkpoint)
            .outputMode("append").trigger(availableNow=True).start())


def start_vote_subjects(lines: DataFrame, subjects: str, table: str, checkpoint: str) -> StreamingQuery:
    """Write each valid vote of ``lines`` (line_id, doc) once, with or without its subject.

    ``subjects`` is the table that :func:`start_first_subjects` writes.
    """
    votes = (parse_vote_docs(lines.select("line_id", "doc")).where("_reason is null or line_id is null")
             .select("line_id", "vote_id", "ddid", _phase().alias("phase")).withWatermark("phase", "1 hour"))
    known = (lines.sparkSession.readStream.schema(FIRST_SUBJECTS).parquet(subjects)
             .withColumnsRenamed({"ddid": "s_ddid", "phase": "s_phase"}).withWatermark("s_phase", "1 hour"))
    same = F.expr("ddid = s_ddid and s_phase >= phase - interval 1 hour and s_phase <= phase + interval 1 hour")
    joined = votes.join(known, same, "leftOuter").select(
        "line_id", "vote_id", "ddid", "wise_id", "state", F.col("s_ddid").isNotNull().alias("found"))
    return (joined.writeStream.format("parquet").option("path", table).option("checkpointLocation", checkpoint)
            .outputMode("append").trigger(availableNow=True).start())


def read_vote_subjects(spark: SparkSession, table: str) -> DataFrame:
    """The votes written so far."""
    return spark.read.schema(JOINED).parquet(table)
