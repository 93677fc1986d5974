"""Exclusion lists that arrive after the catalog was loaded."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyweave.plans.catalog import SOURCE_TABLE_NAME
from skyweave.plans.report_jobs import REPORT_TABLE
from skyweave.schemas import CATALOGS, SOURCE_TABLE
from skyweave.sinks.tables import Warehouse
from skyweave.sources.name_lists import exclusion_names


def apply_exclusions(warehouse: Warehouse, exclusion_lines: DataFrame) -> DataFrame:
    """Remove the listed sources from the stored source, match and report tables.

    Returns one row per source removed: designation, n_matches (the match tables
    that held it) and in_report.  Other rows keep their ids; subjects and votes
    are not touched.  Names of no stored source do nothing, so a repeated call
    removes nothing.  The source table changes last: after a stop, the same call
    removes what is left.  Tables without a removed source are not written.
    """
    names = exclusion_names(exclusion_lines).select("designation").distinct()
    sources = warehouse.read(SOURCE_TABLE_NAME, SOURCE_TABLE)
    gone = warehouse.overwrite(sources.join(names, "designation", "left_semi").select("id", "designation"),
                               "_excluded")
    ids = gone.select(F.col("id").alias("file_id"))
    matches = {spec.match_table: warehouse.read(spec.match_table, spec.match_schema()) for spec in CATALOGS}
    held = reduce(DataFrame.unionByName, (
        table.select("file_id").join(ids, "file_id", "left_semi").distinct().withColumn("held_by", F.lit(name))
        for name, table in matches.items()))
    # Only rows that a refresh wrote have a version column.
    report = warehouse.spark.read.option("mergeSchema", True).parquet(warehouse.path(REPORT_TABLE))
    reported = report.select("designation").join(gone, "designation", "left_semi").distinct()
    removed = warehouse.overwrite(
        gone.join(held.groupBy(F.col("file_id").alias("id")).agg(F.collect_set("held_by").alias("held_by")), "id", "left")
            .join(reported.withColumn("in_report", F.lit(True)), "designation", "left")
            .select("designation", F.coalesce("held_by", F.array().cast("array<string>")).alias("held_by"),
                    F.coalesce("in_report", F.lit(False)).alias("in_report")), "_removed")

    affected = {row[0] for row in removed.select(F.explode("held_by")).distinct().collect()}
    for name in affected:
        warehouse.replace(matches[name].join(ids, "file_id", "left_anti").select(*matches[name].columns), name)
    if not removed.where("in_report").isEmpty():
        warehouse.replace(report.join(gone, "designation", "left_anti"), REPORT_TABLE)
    if not gone.isEmpty():
        warehouse.replace(sources.join(gone, "id", "left_anti"), SOURCE_TABLE_NAME)
    return removed.select("designation", F.size("held_by").alias("n_matches"), "in_report")
