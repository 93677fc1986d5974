"""The survey's recorded selection of mid-infrared excess candidates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Galactic latitude bands (lo, hi] for which exclusion lists were recorded.
EXCLUSION_BANDS = [(-60, -50), (-30, -25), (-25, -20), (-20, -15),
                   (15, 20), (20, 25), (25, 30), (50, 60)]

# Artifact flag letters that reject a source at flag positions 1 and 4.
ARTIFACT_FLAGS = ["D", "H", "O", "P"]


def excess_sigma(w1: Column, w4: Column, w1sig: Column, w4sig: Column) -> Column:
    root = F.sqrt(w1sig * w1sig + w4sig * w4sig)
    return F.when(root != 0, (w1 - w4) / root)


def excess_condition(df_cols=None) -> Column:
    """All conditions of the recorded rule; a NULL operand fails, except
    that a NULL ``xscprox`` passes."""
    c = F.col
    root = F.sqrt(c("w1sigmpro") ** 2 + c("w4sigmpro") ** 2)
    flag1 = F.substring(c("cc_flags"), 1, 1)
    flag4 = F.substring(c("cc_flags"), 4, 1)
    conds = [
        c("w1mpro") > 3.5,
        c("w4mpro") < c("w1mpro") - 0.25,
        c("w1mpro") > c("w4mpro") + 5 * root,
        c("w4sigmpro").isNotNull(), c("w1sigmpro").isNotNull(),
        c("w4snr") >= 10, c("w4rchi2") < 1.3, c("w4nm") > 5, c("w1snr") >= 10,
        c("na") == 0, c("nb") == 1, c("n_2mass") == 1,
        c("cc_flags").isNotNull(),
        ~flag1.isin(ARTIFACT_FLAGS), ~flag4.isin(ARTIFACT_FLAGS),
        c("xscprox").isNull() | (c("xscprox") > 30),
    ]
    out = conds[0]
    for cond in conds[1:]:
        out = out & cond
    return F.coalesce(out, F.lit(False))


def excess_candidates(rows: DataFrame) -> DataFrame:
    """Cleaned, unique catalog rows passing the selection rule."""
    sigma = excess_sigma(F.col("w1mpro"), F.col("w4mpro"), F.col("w1sigmpro"), F.col("w4sigmpro"))
    return rows.where(excess_condition()).select(
        "designation", "w1mpro", "w4mpro", sigma.alias("excess_sigma"), "glat", "ext_flg")


def band_label(lo: int, hi: int) -> str:
    return f"{lo:+03d}to{hi:+03d}"


def band_exclusions(candidates: DataFrame, bands=EXCLUSION_BANDS) -> DataFrame:
    """Extended candidates per latitude band (lo, hi], one pass over the rows."""
    glat = F.col("glat")
    which = F.lit(None).cast("string")
    for lo, hi in reversed(bands):
        which = F.when((glat > lo) & (glat <= hi), F.lit(band_label(lo, hi))).otherwise(which)
    return (candidates.where((F.col("ext_flg") > 0) & glat.isNotNull())
                      .select(which.alias("band"), "designation")
                      .where(F.col("band").isNotNull()))
