"""Jobs over the catalog lines and the exclusion lists.

Each job takes a session and the folder holding the input tables and
returns a DataFrame; the stored tables go to a fresh warehouse folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyweave.functions.cleaning import strip_ws
from skyweave.operators import keys
from skyweave.plans.run import CatalogRun
from skyweave.sources import name_lists
from skyweave.sources.catalog_lines import clean_source_rows as _clean_rows


def build_source_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all catalog lines into the source table, one row per designation,
    after removing every name on the exclusion lists."""
    return CatalogRun(spark, data_dir).sources


def clean_source_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalog line cleaned and bound to the stored types, repeats kept."""
    return _clean_rows(CatalogRun(spark, data_dir).raw("wise_sources"))


def duplicate_designations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Designations on more than one catalog line, and whether repeats agree."""
    return keys.duplicate_designations(CatalogRun(spark, data_dir).raw("wise_sources"))


def exclusion_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every source name listed in the exclusion files."""
    return name_lists.exclusion_names(CatalogRun(spark, data_dir).raw("exclusion_lines"))


def exclusion_list_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each exclusion file checked against the row count its header declares."""
    return name_lists.exclusion_list_audit(CatalogRun(spark, data_dir).raw("exclusion_lines"))


def exclusion_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed names: how many files and lines list them, and whether the
    catalog holds them."""
    run = CatalogRun(spark, data_dir)
    names = name_lists.exclusion_names(run.raw("exclusion_lines"))
    per_name = names.groupBy("designation").agg(
        F.count_distinct("file_name").alias("n_files"), F.count("*").alias("n_lines"))
    # Probe the catalog with the (small) list of names: a semi join streams
    # the catalog once instead of de-duplicating all of its names.
    catalog = (run.raw("wise_sources").select(strip_ws("designation").alias("designation"))
               .join(per_name.select("designation"), "designation", "left_semi")
               .distinct().withColumn("in_catalog", F.lit(True)))
    return (per_name.join(catalog, "designation", "left")
            .select("designation", "n_files", "n_lines",
                    F.coalesce("in_catalog", F.lit(False)).alias("in_catalog")))


def assign_source_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense ids 1..n for the distinct trimmed designations, in code-point order."""
    run = CatalogRun(spark, data_dir)
    names = run.raw("wise_sources").select(strip_ws("designation").alias("designation")).distinct()
    return keys.assign_ids(names, ["designation"]).select("designation", "id")
