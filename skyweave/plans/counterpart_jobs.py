"""Counterparts of sources that move, lie in crowded fields or compete for a star."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyweave.functions.sky import valid_position
from skyweave.operators import counterparts
from skyweave.operators.crossmatch import cone_join
from skyweave.plans.run import CatalogRun
from skyweave.schemas import CATALOGS, HIP, URAT

# Catalog positions hold for 2000.0; the survey saw its sources in 2010.5.
YEARS_BETWEEN = 10.5


def match_moving_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest star of each catalog with proper motions, where it stood when the survey looked."""
    run = CatalogRun(spark, data_dir)
    stars = reduce(DataFrame.unionByName, (
        run.staged(spec).select(F.lit(spec.name).alias("catalog"), "row_id", spec.ra, spec.dec, "pmRA", "pmDE")
        for spec in (HIP, URAT)))
    return counterparts.nearest_moving_star(run.positioned_sources(), stars, YEARS_BETWEEN)


def match_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each urat row near a source is its counterpart, given how crowded the field is."""
    run = CatalogRun(spark, data_dir)
    return counterparts.match_probabilities(run.positioned_sources(), run.staged(URAT))


def one_to_one_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sources matched with each catalog so that no two claim one star; copies of a row are one star."""
    run = CatalogRun(spark, data_dir)
    stars = reduce(DataFrame.unionByName, (
        run.staged(spec).where(valid_position(spec.ra, spec.dec))
        .groupBy(F.lit(spec.name).alias("catalog"), F.col(spec.ra).alias("_RAJ2000"), F.col(spec.dec).alias("_DEJ2000"))
        .agg(F.min("row_id").alias("row_id")) for spec in CATALOGS))
    pairs = cone_join(run.positioned_sources().select("designation", "ra", "dec"), stars)
    return counterparts.match_one_to_one(
        pairs.withColumn("sep_arcsec", F.round("sep_arcsec", counterparts.SEP_DIGITS)))
