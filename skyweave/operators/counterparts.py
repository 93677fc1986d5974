"""Choosing counterparts when the nearest row isn't enough.

Stars move between the catalog's epoch and the survey's, crowded fields put strangers
beside a source, and two sources can lie near one star.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyweave.functions.sky import (chord2, chord2_to_arcsec, chord_for_arcsec, moved_vector, unit_vector,
                                    valid_position)
from skyweave.operators.crossmatch import join_vectors
from skyweave.session import checkpoint_root

SEP_DIGITS = 6
# Catalog rows are counted together in cells of this part of the radius.
CELLS_PER_RADIUS = 8


def with_vectors(df: DataFrame, ra: str, dec: str, side: str) -> DataFrame:
    """Rows with a valid position, and its unit vector in ``_<side>x``, ``_<side>y`` and ``_<side>z``."""
    return df.where(valid_position(ra, dec)).withColumns(
        {f"_{side}{axis}": v for axis, v in zip("xyz", unit_vector(ra, dec))})


def nearest_moving_star(sources: DataFrame, stars: DataFrame, years: float, radius_arcsec: float = 1.0) -> DataFrame:
    """The nearest star of each catalog after ``years`` of proper motion.

    ``sources`` has (designation, ra, dec).  ``stars`` has (catalog, row_id, _RAJ2000,
    _DEJ2000, pmRA, pmDE); motions are in milliarcseconds a year, and a missing one counts
    as none.  Stars are moved before the search, so it costs the same however far they
    went.  Equally near stars go by the smaller row_id.  Returns (designation, catalog,
    row_id, sep_arcsec, unmoved_sep_arcsec).
    """
    way = lambda c: F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0)) * (years / 1000)
    then = with_vectors(stars, "_RAJ2000", "_DEJ2000", "o")
    moved = then.withColumns({f"_r{axis}": v for axis, v in zip(
        "xyz", moved_vector("_RAJ2000", "_DEJ2000", way("pmRA"), way("pmDE")))})
    pairs = join_vectors(with_vectors(sources.select("designation", "ra", "dec"), "ra", "dec", "l"),
                         moved.select("catalog", "row_id", *(f"_{s}{a}" for s in "or" for a in "xyz")), radius_arcsec)
    unmoved = chord2_to_arcsec(chord2("_lx", "_ly", "_lz", "_ox", "_oy", "_oz"))
    best = F.min(F.struct(F.round("sep_arcsec", SEP_DIGITS).alias("sep_arcsec"), "row_id",
                          F.round(unmoved, SEP_DIGITS).alias("unmoved_sep_arcsec")))
    return pairs.groupBy("designation", "catalog").agg(best.alias("b")).select(
        "designation", "catalog", "b.row_id", "b.sep_arcsec", "b.unmoved_sep_arcsec")


def count_within(points: DataFrame, rows: DataFrame, radius_arcsec: float) -> DataFrame:
    """How many of ``rows`` lie at most ``radius_arcsec`` from each point.

    ``points`` has a unique ``key`` and its unit vector as ``_lx``, ``_ly``, ``_lz``;
    ``rows`` has ``_rx``, ``_ry``, ``_rz``.  Rows are first counted in small cells.  A cell
    wholly inside the radius adds its count unopened, so in a crowded field only rows near
    the rim are compared one by one.  Returns (key, n), without points that have no rows.
    """
    c = chord_for_arcsec(radius_arcsec)
    side, wide = c / CELLS_PER_RADIUS, 2 * c
    cell = [F.floor(F.col(f"_r{axis}") / side).alias(f"_f{axis}") for axis in "xyz"]
    filed = rows.select("_rx", "_ry", "_rz", *cell)
    names = ["_fx", "_fy", "_fz"]
    ends = [f(f"_r{axis}").alias(f"_{name}{axis}") for axis in "xyz" for name, f in (("low", F.min), ("high", F.max))]
    cells = filed.groupBy(*names).agg(F.count("*").alias("held"), *ends)
    near = points.select("key", "_lx", "_ly", "_lz")
    for axis in "xyz":
        # A cell is looked up by its lowest corner, which may lie up to one side further off.
        v = F.col(f"_l{axis}")
        near = near.withColumn(f"_c{axis}", F.explode(F.sequence(F.floor((v - c - side) / wide), F.floor((v + c) / wide))))
        cells = cells.withColumn(f"_c{axis}", F.floor(F.col(f"_low{axis}") / wide))
    gap = lambda a: F.greatest(F.col(f"_low{a}") - F.col(f"_l{a}"), F.col(f"_l{a}") - F.col(f"_high{a}"), F.lit(0.0))
    reach = lambda a: F.greatest(F.col(f"_high{a}") - F.col(f"_l{a}"), F.col(f"_l{a}") - F.col(f"_low{a}"))
    square = lambda part: part("x") * part("x") + part("y") * part("y") + part("z") * part("z")
    # Sums of squares may differ in the last digit from those of the rows themselves.
    met = near.join(cells, ["_cx", "_cy", "_cz"]).where(square(gap) <= c * c * (1 + 1e-9)).withColumn(
        "whole", square(reach) < c * c * (1 - 1e-9)).select("key", "_lx", "_ly", "_lz", *names, "held", "whole")
    rim = met.where(~F.col("whole")).join(filed, names).where(
        chord2("_lx", "_ly", "_lz", "_rx", "_ry", "_rz") <= c * c).select("key", F.lit(1).cast("long").alias("held"))
    return met.where("whole").select("key", "held").unionByName(rim).groupBy("key").agg(F.sum("held").alias("n"))


def match_probabilities(sources: DataFrame, rows: DataFrame, match_arcsec: float = 5.0, field_arcsec: float = 300.0,
                        spread_arcsec: float = 0.5) -> DataFrame:
    """The probability of each candidate to be a source's counterpart, and that of none.

    ``sources`` has (designation, ra, dec) and ``rows`` (row_id, _RAJ2000, _DEJ2000).
    Candidates lie within ``match_arcsec``.  A true counterpart scatters around the source
    with ``spread_arcsec`` on each axis; a stranger is as likely anywhere, by the density of
    rows between ``match_arcsec`` and ``field_arcsec`` around the source.  Returns
    (designation, row_id, p_match, p_none); sources without candidates have no rows.
    """
    left = with_vectors(sources.select(F.col("designation").alias("key"), "ra", "dec"), "ra", "dec", "l")
    right = with_vectors(rows.select("row_id", "_RAJ2000", "_DEJ2000"), "_RAJ2000", "_DEJ2000", "r")
    pairs = join_vectors(left, right, match_arcsec).select("key", "_lx", "_ly", "_lz", "row_id", "sep_arcsec")
    close = pairs.groupBy("key").agg(F.count("*").alias("close"), *(F.first(f"_l{a}").alias(f"_l{a}") for a in "xyz"))
    field = close.join(count_within(close, right, field_arcsec), "key").select(
        "key", ((F.col("n") - F.col("close") + 1) / (math.pi * (field_arcsec ** 2 - match_arcsec ** 2))).alias("density"))
    variance = spread_arcsec ** 2
    weight = F.exp(-F.col("sep_arcsec") * F.col("sep_arcsec") / (2 * variance)) / (2 * math.pi * variance * F.col("density"))
    weighed = pairs.join(field, "key").withColumn("weight", weight)
    total = 1 + F.sum("weight").over(Window.partitionBy("key"))
    return weighed.select(F.col("key").alias("designation"), "row_id", (F.col("weight") / total).alias("p_match"),
                          (1 / total).alias("p_none"))


def match_one_to_one(pairs: DataFrame) -> DataFrame:
    """Pair sources and stars so that no two sources claim one star.

    ``pairs`` has (catalog, designation, row_id, sep_arcsec), each pair once.  In every
    round a pair is matched if it comes first both for its source and for its star; closer
    pairs come first, then smaller designations and row ids.  Pairs of matched sources and
    stars then drop out, which makes way for others.  The rounds end when none is left, and
    give what going through all pairs in that order would.
    """
    checkpoint_root(pairs.sparkSession)
    place = F.struct("sep_arcsec", "designation", "row_id")
    source, star = Window.partitionBy("catalog", "designation"), Window.partitionBy("catalog", "row_id")
    columns = ["catalog", "designation", "row_id", "sep_arcsec"]
    left, matched = pairs.select(columns).checkpoint(), []
    while not left.isEmpty():
        first = (left.withColumn("source_first", F.min(place).over(source))
                 .withColumn("match", (F.min(place).over(star) == place) & (F.col("source_first") == place))
                 .withColumn("star_taken", F.max("match").over(star))
                 .withColumn("source_taken", F.max("match").over(source)).checkpoint())
        matched.append(first.where("match").select(columns))
        left = first.where(~F.col("star_taken") & ~F.col("source_taken")).select(columns)
    found = left.select(columns)
    for part in matched:
        found = found.unionByName(part)
    return found.select("designation", "catalog", "row_id", "sep_arcsec")
