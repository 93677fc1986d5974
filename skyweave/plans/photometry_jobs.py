"""Selection and photometry jobs over the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyweave.operators import outliers, photometry, selection
from skyweave.plans.run import CatalogRun
from skyweave.sources.catalog_lines import clean_source_rows, first_row_per_key
from skyweave.schemas import CLEAN_LINE_SCHEMA


def unique_clean_lines(run: CatalogRun) -> DataFrame:
    """First cleaned line per designation, all columns, no exclusions."""
    cleaned = clean_source_rows(run.catalog_lines(), keep_order=True)
    cols = [f.name for f in CLEAN_LINE_SCHEMA.fields if f.name != "designation"]
    return first_row_per_key(cleaned, "designation", columns=cols)


def select_excess_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-measured, unblended, artifact-free sources with a significant
    mid-infrared excess, by the survey's recorded rule."""
    return selection.excess_candidates(unique_clean_lines(CatalogRun(spark, data_dir)))


def band_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regenerated exclusion lists: extended candidates per latitude band."""
    cands = selection.excess_candidates(unique_clean_lines(CatalogRun(spark, data_dir)))
    return selection.band_exclusions(cands)


def source_colors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infrared colours and excess significance of every stored source."""
    return photometry.source_colors(CatalogRun(spark, data_dir).sources)


def sources_per_latitude_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored sources and excess candidates per five-degree latitude band."""
    run = CatalogRun(spark, data_dir)
    cands = selection.excess_candidates(unique_clean_lines(run))
    return photometry.latitude_bands(run.sources, cands)


def sky_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored sources per one-degree cell of right ascension and declination."""
    return photometry.sky_density(CatalogRun(spark, data_dir).sources)


def band_magnitude_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, spread and range of every magnitude and error column."""
    return photometry.column_stats(CatalogRun(spark, data_dir).sources)


def source_sed_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each source's photometry in long form, one row per band."""
    return photometry.sed_long(CatalogRun(spark, data_dir).sources)


def approx_magnitude_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles of the four infrared magnitudes."""
    return photometry.magnitude_quantiles(CatalogRun(spark, data_dir).sources)


def fit_photosphere_excess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored source's star as a blackbody, and its excess over it at 22 micrometres."""
    return photometry.photosphere_excess(CatalogRun(spark, data_dir).sources)


def colour_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How unusual the infrared colours of each stored source are; higher scores are odder."""
    return outliers.colour_outliers(CatalogRun(spark, data_dir).sources)


def candidate_vote_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Excess candidates that are stored sources, with what volunteers said.

    One row per candidate in the source table: its excess significance, the
    number of its subjects with a consensus, the consensus of its lowest such
    subject, and the share of distinct votes behind that label.  Candidates
    never shown to volunteers keep NULL vote columns.
    """
    from pyspark.sql import functions as F
    from skyweave.operators import votes as vo
    run = CatalogRun(spark, data_dir)
    cands = selection.excess_candidates(unique_clean_lines(run)).join(
        run.sources.select("designation"), "designation", "left_semi")
    cons = vo.subject_consensus(run.labels).select("ddid", "label", "n_votes", "share")
    subj = (run.subjects.where(F.col("wise_id").isNotNull())
            .select(F.col("wise_id").alias("designation"), "ddid").distinct())
    per_source = subj.join(cons, "ddid").groupBy("designation").agg(
        F.count("*").alias("n_subjects"),
        F.min(F.struct("ddid", "label", "share")).alias("_c"))
    return cands.join(per_source, "designation", "left").select(
        "designation", "excess_sigma", "ext_flg",
        F.coalesce("n_subjects", F.lit(0)).cast("long").alias("n_subjects"),
        F.col("_c.ddid").alias("ddid"), F.col("_c.label").alias("consensus"),
        F.col("_c.share").alias("share"))
