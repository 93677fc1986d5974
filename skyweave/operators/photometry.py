"""Photometry summaries of the stored sources."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyweave.operators.selection import excess_sigma
from skyweave.schemas import PHOTOMETRY_COLUMNS

# Band name, magnitude column, error column and band centre (micrometres).
BANDS = [
    ("W1", "w1mpro", "w1sigmpro", 3.4),
    ("W2", "w2mpro", "w2sigmpro", 4.6),
    ("W3", "w3mpro", "w3sigmpro", 12.0),
    ("W4", "w4mpro", "w4sigmpro", 22.0),
    ("J", "j_m_2mass", "j_msig_2mass", 1.235),
    ("H", "h_m_2mass", "h_msig_2mass", 1.662),
    ("K", "k_m_2mass", "k_msig_2mass", 2.159),
]

# Flux of a star of magnitude zero in each band (jansky).
ZERO_FLUX = {"J": 1594.0, "H": 1024.0, "K": 666.7, "W1": 309.54, "W4": 8.363}
STAR_BANDS = ("J", "H", "K", "W1")
TEMPERATURES = range(2000, 20001, 100)
# Second radiation constant (micrometre kelvin).
RADIATION = 14387.77


def source_colors(sources: DataFrame) -> DataFrame:
    c = F.col
    return sources.select(
        "designation",
        (c("w1mpro") - c("w2mpro")).alias("w1_w2"),
        (c("w2mpro") - c("w3mpro")).alias("w2_w3"),
        (c("w3mpro") - c("w4mpro")).alias("w3_w4"),
        (c("w1mpro") - c("w4mpro")).alias("w1_w4"),
        (c("k_m_2mass") - c("w1mpro")).alias("k_w1"),
        excess_sigma(c("w1mpro"), c("w4mpro"), c("w1sigmpro"), c("w4sigmpro")).alias("excess_sigma"))


def sed_long(sources: DataFrame) -> DataFrame:
    """One row per source and band with a magnitude."""
    entries = F.array(*[F.struct(F.lit(b).alias("band"), F.lit(w).alias("wavelength_um"),
                                 F.col(m).alias("mag"), F.col(e).alias("err"))
                        for b, m, e, w in BANDS])
    return (sources.select("designation", F.explode(entries).alias("_b"))
                   .select("designation", "_b.*").where(F.col("mag").isNotNull()))


def column_stats(sources: DataFrame, columns=PHOTOMETRY_COLUMNS) -> DataFrame:
    """Count, mean, sample stddev, min and max of each column (long form)."""
    long = sources.unpivot([], list(columns), "column_name", "value")
    v = F.col("value")
    return long.groupBy("column_name").agg(
        F.count(v).alias("n"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("stddev"),
        F.min(v).alias("min"), F.max(v).alias("max"))


def magnitude_quantiles(sources: DataFrame, columns=("w1mpro", "w2mpro", "w3mpro", "w4mpro"),
                        probs=(0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99),
                        accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles with a mergeable quantile sketch per column.

    Rank error is at most n / ``accuracy``.
    """
    long = sources.unpivot([], list(columns), "column_name", "value").where(F.col("value").isNotNull())
    q = long.groupBy("column_name").agg(
        F.percentile_approx("value", list(probs), accuracy).alias("_q"))
    ps = F.array(*[F.lit(float(p)) for p in probs])
    return q.select("column_name", F.explode(F.arrays_zip(ps.alias("p"), F.col("_q").alias("value"))).alias("_z")) \
            .select("column_name", F.col("_z.p").alias("p"), F.col("_z.value").alias("value"))


def sky_density(sources: DataFrame) -> DataFrame:
    ra = F.col("ra").cast("double")
    dec = F.col("dec").cast("double")
    ra_cell = F.pmod(F.floor(ra), F.lit(360)).cast("int")
    dec_cell = F.least(F.floor(dec), F.lit(89)).cast("int")
    return (sources.where(F.col("ra").isNotNull() & F.col("dec").isNotNull())
                   .groupBy(ra_cell.alias("ra_cell"), dec_cell.alias("dec_cell"))
                   .agg(F.count("*").alias("n"), F.avg("w1mpro").alias("mean_w1")))


def latitude_bands(sources: DataFrame, candidates: DataFrame, width: int = 5) -> DataFrame:
    lo = F.least(F.floor(F.col("glat").cast("double") / width) * width, F.lit(90 - width)).cast("int")
    flagged = sources.join(candidates.select("designation").distinct()
                           .withColumn("_exc", F.lit(1)), "designation", "left")
    return (flagged.where(F.col("glat").isNotNull())
                   .groupBy(lo.alias("lo"))
                   .agg(F.count("*").alias("n_sources"),
                        F.count("_exc").alias("n_excess")))


def blackbody_magnitude(band: str, temperature: float) -> float:
    """Magnitude of a blackbody in a band, up to a constant that all bands share."""
    wavelength = next(w for b, _, _, w in BANDS if b == band)
    flux = wavelength ** -3 / math.expm1(RADIATION / (wavelength * temperature))
    return -2.5 * math.log10(flux / ZERO_FLUX[band])


def photosphere_excess(sources: DataFrame, temperatures=TEMPERATURES) -> DataFrame:
    """Fit a blackbody to J, H, K and W1 and compare it with the source in W4.

    The best temperature has the least chi2 at its best brightness; the lower one
    wins a tie.  ``w4_excess`` is positive when the source is brighter than its
    star, and NULL without a W4 magnitude.  Sources that lack one of the four
    magnitudes or a positive error give no row.
    """
    columns = {b: (F.col(m), F.col(e)) for b, m, e, _ in BANDS}
    usable, finite = F.lit(True), lambda c: F.abs(c) < float("inf")
    for band in STAR_BANDS:
        mag, err = columns[band]
        usable = usable & finite(mag) & finite(err) & (err > 0)
    weights = [1 / (columns[b][1] * columns[b][1]) for b in STAR_BANDS]
    fitted = sources.where(usable).select(
        "designation", F.col("w4mpro"), *[columns[b][0].alias(f"_m{b}") for b in STAR_BANDS],
        *[w.alias(f"_w{b}") for b, w in zip(STAR_BANDS, weights)])

    grid = F.array(*[F.struct(F.lit(t).alias("t"), *[F.lit(blackbody_magnitude(b, t)).alias(b) for b in ZERO_FLUX])
                     for t in temperatures])
    total = sum((F.col(f"_w{b}") for b in STAR_BANDS[1:]), F.col(f"_w{STAR_BANDS[0]}"))

    def with_brightness(star):
        apart = [F.col(f"_w{b}") * (F.col(f"_m{b}") - star[b]) for b in STAR_BANDS]
        return F.struct(star.alias("star"), (sum(apart[1:], apart[0]) / F.col("_total")).alias("c"))

    def with_chi2(fit):
        star, c = fit["star"], fit["c"]
        off = [F.col(f"_m{b}") - star[b] - c for b in STAR_BANDS]
        terms = [F.col(f"_w{b}") * o * o for b, o in zip(STAR_BANDS, off)]
        return F.struct(sum(terms[1:], terms[0]).alias("chi2"), star["t"].alias("t"), (c + star["W4"]).alias("w4"))

    best = F.array_min(F.transform(F.transform(grid, with_brightness), with_chi2))
    # Exploding the single best fit keeps Spark from repeating the search for each column.
    return (fitted.withColumn("_total", total)
            .select("designation", "w4mpro", F.explode(F.array(best)).alias("_fit"))
            .select("designation", F.col("_fit.t").alias("temperature"), F.col("_fit.chi2").alias("chi2"),
                    (F.col("_fit.w4") - F.col("w4mpro")).alias("w4_excess")))
