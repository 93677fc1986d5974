"""Exclusion lists: source names listed in IPAC text tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyweave.functions.cleaning import strip_ws

LIST_PREFIX = "remove_"


def exclusion_names(lines: DataFrame, prefix: str = LIST_PREFIX) -> DataFrame:
    """Names listed in the exclusion files, one row per kept line.

    ``lines`` has (file_name, line_no, text).  Only files named with the
    list prefix count.  Each line is stripped of white space at both ends
    and kept when it starts with an upper-case ``J``; header lines start
    with a backslash or a bar and blanks are empty, so they drop out.
    """
    stripped = strip_ws("text")
    return (lines.where(F.col("file_name").startswith(prefix))
                 .select("file_name", "line_no", stripped.alias("designation"))
                 .where(F.col("designation").startswith("J"))
                 .dropDuplicates(["file_name", "line_no"]))


def read_name_files(spark, pattern: str) -> DataFrame:
    """Read list files as (file_name, line_no, text) rows, one per line.

    Each list file is read whole and split on LF, so line numbers are exact
    whatever the file's size or split; list files are small tables of
    names.  A trailing CR stays part of its line.
    """
    files = spark.read.text(pattern, wholetext=True)
    # A final LF ends the last line rather than starting an empty one.
    body = F.regexp_replace(F.col("value"), r"\n\z", "")
    lines = files.select(
        F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1).alias("file_name"),
        F.posexplode(F.split(body, "\n")).alias("_i", "text"))
    return lines.select("file_name", (F.col("_i") + 1).cast("long").alias("line_no"), "text")


def exclusion_list_audit(lines: DataFrame, prefix: str = LIST_PREFIX) -> DataFrame:
    """Compare each list file's declared row count with the names it holds."""
    lists = lines.where(F.col("file_name").startswith(prefix))
    stripped = strip_ws("text")
    declared_text = F.regexp_replace(F.substring_index(stripped, "=", -1), r"\s", "")
    declared = (lists.where(stripped.startswith("\\RowsRetrieved") & stripped.contains("="))
                     .groupBy("file_name")
                     .agg(F.min_by(declared_text.try_cast("bigint"), F.col("line_no"))
                          .alias("declared")))
    names = (exclusion_names(lines, prefix).groupBy("file_name")
             .agg(F.count("*").alias("names"),
                  F.count_distinct("designation").alias("distinct_names")))
    files = lists.select("file_name").distinct()
    band = F.regexp_extract("file_name", r"glat([^_]*)_", 1)
    out = (files.join(declared, "file_name", "left").join(names, "file_name", "left")
           .select("file_name",
                   F.when(F.col("file_name").rlike(r"glat[^_]*_"), band).alias("band"),
                   "declared",
                   F.coalesce("names", F.lit(0)).cast("bigint").alias("names"),
                   F.coalesce("distinct_names", F.lit(0)).cast("bigint").alias("distinct_names")))
    return out.withColumn("ok", F.coalesce(F.col("declared") == F.col("names"), F.lit(False)))
