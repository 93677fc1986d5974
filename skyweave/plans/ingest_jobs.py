"""Jobs that flatten the subject and vote dumps into stored tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyweave.plans.run import CatalogRun
from skyweave.schemas import CATALOGS, stored_tables
from skyweave.sources import documents


def ingest_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the subject dump into the subjects table, one row per valid line.

    Unreadable lines go to a quarantine table with their raw text and reason.
    """
    run = CatalogRun(spark, data_dir)
    stored = run.store_subjects()
    return stored.select("line_id", "ddid", "wise_id", "state", "im_2massj", "im_2massk")


def subject_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subject dump lines the ingest refuses, with the first failing reason."""
    docs = CatalogRun(spark, data_dir).raw("subject_docs").select("line_id", "doc")
    return documents.subject_rejects(docs)


def ingest_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the vote dump into one classification row per label annotation."""
    run = CatalogRun(spark, data_dir)
    stored = run.store_classifications()
    return stored.select("line_id", "position", "vote_id", "ddid", "classified_as", "created_at")


def vote_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vote dump lines the ingest refuses, with the first failing reason."""
    docs = CatalogRun(spark, data_dir).raw("vote_docs").select("line_id", "doc")
    return documents.vote_rejects(docs)


def load_all_tables(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Create and fill all eight stored tables and report what each holds.

    Returns (table_name, n_rows, n_linked): rows, and those whose source or
    subject is stored too.  With ``work_dir`` a stopped load is taken up again.
    """
    run = CatalogRun(spark, data_dir, work_dir)
    tables = stored_tables()
    for name, schema in tables.items():
        run.warehouse.create_if_absent(name, schema)
    sources = run.sources
    run.add_dump(*(run.raw(name).select("line_id", "doc") for name in ("subject_docs", "vote_docs")))
    run.enrich_many(list(CATALOGS))

    read = lambda name: run.warehouse.read(name, tables[name])
    parents = {"subjects": ("wise_id", sources.select("designation")),
               "classifications": ("ddid", read("subjects").select("ddid"))}
    counts = [sources.agg(F.lit("sed").alias("table_name"), F.count("*").alias("n_rows"),
                          F.lit(None).cast("long").alias("n_linked"))]
    for name in [t for t in tables if t != "sed"]:
        column, parent = parents.get(name, ("file_id", sources.select("id")))
        known = parent.toDF(column).distinct().withColumn("_known", F.lit(1))
        counts.append(read(name).select(column).join(known, column, "left").agg(
            F.lit(name).alias("table_name"), F.count("*").alias("n_rows"), F.count("_known").alias("n_linked")))
    return reduce(DataFrame.unionByName, counts)
