"""The survey's result as a table: confirmed sources with an infrared excess."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyweave.functions.cleaning import clean_double
from skyweave.operators import photometry, selection
from skyweave.operators.crossmatch import nearest_per_catalog, tagged_catalogs
from skyweave.operators.report import source_label_summary
from skyweave.plans.photometry_jobs import unique_clean_lines
from skyweave.plans.run import CatalogRun
from skyweave.schemas import CATALOGS, HIP

CANDIDATE_TABLE = "candidate_catalog"
CONFIRMING_LABEL = "good"


def publish_candidates(run: CatalogRun) -> DataFrame:
    """Write the candidate catalog, in the place of an earlier one, and return it.

    It holds the stored sources that the excess rule selects and whose top label
    confirms them.  Only these are fitted and matched with other catalogs.  Distances are in
    parsecs, from the parallax.  What a source lacks is NULL and never drops it.
    """
    votes = source_label_summary(run.sources, run.subjects, run.labels).where(F.col("top_label") == CONFIRMING_LABEL)
    excess = selection.excess_candidates(unique_clean_lines(run)).select("designation", "excess_sigma")
    confirmed = run.warehouse.overwrite(
        run.sources.join(excess.hint("merge"), "designation")
        .join(votes.select("designation", "n_votes", "good_share").hint("merge"), "designation"),
        "_confirmed_sources")
    positions = confirmed.where("ra is not null and dec is not null").select(
        F.col("id").alias("_sid"), F.col("designation").alias("_sdes"), F.col("ra").alias("_sra"), F.col("dec").alias("_sdec"))
    catalogs = tagged_catalogs({s.name: (run.staged(s), list(s.payload)) for s in CATALOGS})
    parallax = clean_double(F.col("_payload")[HIP.payload.index("Plx")])
    matches = (nearest_per_catalog(positions, catalogs, HIP.radius_arcsec).groupBy(F.col("_sdes").alias("designation"))
               .agg(F.count("*").cast("int").alias("n_catalogs"),
                    F.max(F.when(F.col("_cat") == HIP.name, parallax)).alias("parallax")))
    stars = photometry.photosphere_excess(confirmed).select("designation", "temperature", "w4_excess")
    catalog = confirmed.join(stars, "designation", "left").join(matches, "designation", "left").select(
        "designation", "ra", "dec", "excess_sigma", "n_votes", "good_share", "temperature", "w4_excess",
        F.when(F.col("parallax") > 0, 1000 / F.col("parallax")).alias("distance_pc"),
        F.coalesce("n_catalogs", F.lit(0)).alias("n_catalogs"))
    run.warehouse.replace(catalog, CANDIDATE_TABLE)
    return run.warehouse.read(CANDIDATE_TABLE)


def publish_candidate_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confirmed infrared-excess sources with star temperature, excess and distance."""
    return publish_candidates(CatalogRun(spark, data_dir))
