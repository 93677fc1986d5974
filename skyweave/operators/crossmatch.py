"""Positional cross-match: cone join, nearest match and match status.

Spark has no spatial join, and a bare distance condition would plan as a
nested loop.  Positions are turned into unit vectors and bucketed into a
3-D grid of cubes; each catalog row lands in one cube and each source is
sent to the (at most eight) cubes its search sphere touches.  The match is
then a hash equi-join on the cube, followed by an exact chord test, so it
needs no special case at the poles or the RA 0/360 seam and each pair is
produced once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyweave.functions.cleaning import clean_double
from skyweave.functions.sky import (chord2, chord2_to_arcsec, chord_for_arcsec,
                                    unit_vector, valid_position)

# Smallest cube side, in arcseconds.  Cubes much wider than the search
# radius keep the replication of sources near 1.2x; for wide radii the
# side grows to twice the radius so a source still touches at most 8 cubes.
MIN_CELL_ARCSEC = 32.0


def cell_side(radius_arcsec: float, cell_arcsec: float | None = None) -> float:
    cell = cell_arcsec or max(MIN_CELL_ARCSEC, 2.0 * radius_arcsec)
    if cell < 2.0 * radius_arcsec:
        raise ValueError("cell must be at least twice the search radius")
    return chord_for_arcsec(cell)


def _with_vectors(df: DataFrame, ra: str, dec: str, p: str) -> DataFrame:
    x, y, z = unit_vector(ra, dec)
    return (df.where(valid_position(ra, dec))
              .withColumn(f"{p}x", x).withColumn(f"{p}y", y).withColumn(f"{p}z", z))


def cone_join(left: DataFrame, right: DataFrame, radius_arcsec: float = 1.0,
              left_ra: str = "ra", left_dec: str = "dec",
              right_ra: str = "_RAJ2000", right_dec: str = "_DEJ2000",
              cell_arcsec: float | None = None) -> DataFrame:
    """All (left, right) pairs at most ``radius_arcsec`` apart, inclusive.

    Rows without a valid position are skipped.  The two inputs must not
    share column names.  Adds ``sep_arcsec`` (unrounded).
    """
    clash = set(left.columns) & set(right.columns)
    if clash:
        raise ValueError(f"cone_join inputs share columns: {sorted(clash)}")
    pairs = join_vectors(_with_vectors(left, left_ra, left_dec, "_l"), _with_vectors(right, right_ra, right_dec, "_r"),
                         radius_arcsec, cell_arcsec)
    return pairs.select(*left.columns, *right.columns, "sep_arcsec")


def join_vectors(left: DataFrame, right: DataFrame, radius_arcsec: float,
                 cell_arcsec: float | None = None) -> DataFrame:
    """All pairs at most ``radius_arcsec`` apart of rows that carry unit vectors.

    Those are ``_lx``, ``_ly``, ``_lz`` on the left and ``_rx``, ``_ry``, ``_rz`` on the right.
    Keeps all columns and adds ``sep_arcsec`` (unrounded).
    """
    c = chord_for_arcsec(radius_arcsec)
    w = cell_side(radius_arcsec, cell_arcsec)
    for axis in "xyz":
        right = right.withColumn(f"_c{axis}", F.floor(F.col(f"_r{axis}") / w))
        v = F.col(f"_l{axis}")
        left = left.withColumn(f"_c{axis}", F.explode(F.sequence(F.floor((v - c) / w), F.floor((v + c) / w))))
    d2 = chord2("_lx", "_ly", "_lz", "_rx", "_ry", "_rz")
    return (left.join(right, ["_cx", "_cy", "_cz"]).where(d2 <= c * c).drop("_cx", "_cy", "_cz")
            .withColumn("sep_arcsec", chord2_to_arcsec(d2)))


def _order_key(col: str):
    """Sort key placing NULL and NaN after every number."""
    v = F.col(col)
    missing = v.isNull() | F.isnan(v)
    return [missing.alias(f"_m_{col}"), F.when(missing, None).otherwise(v).alias(f"_v_{col}")]


def nearest_match(pairs: DataFrame, key: str, tie_cols: list[str], id_col: str,
                  keep_cols: list[str], sep_col: str = "sep_arcsec") -> DataFrame:
    """One row per ``key``: the nearest pair, ties broken by ``tie_cols``
    (NULL and NaN last) and then ``id_col``.  Adds ``n_matches``.

    A ``min`` over a struct lets Spark reduce each source's candidates
    map-side, so a crowded field never lands whole in one task.
    """
    order = [F.col(sep_col).alias("_sep")]
    for t in tie_cols:
        order += _order_key(t)
    order.append(F.col(id_col).alias("_id"))
    payload = [F.col(c).alias(c) for c in dict.fromkeys([id_col, sep_col] + keep_cols)]
    best = F.min(F.struct(*order, F.struct(*payload).alias("_p")))
    agg = pairs.groupBy(key).agg(best.alias("_b"), F.count("*").alias("n_matches"))
    return agg.select(key, "_b._p.*", "n_matches")


def clean_payload(df: DataFrame, payload: list[str]) -> DataFrame:
    """NaN to NULL and 7-decimal rounding on the payload columns."""
    return df.select(*[clean_double(c).alias(c) if c in payload else F.col(c)
                       for c in df.columns])


def match_status(sources: DataFrame, counts: DataFrame, catalogs: list[str],
                 resolved: DataFrame | None = None, source_id: str = "id") -> DataFrame:
    """Per (source, catalog): matched, no_data, no_position or already_resolved.

    ``counts`` holds (id, catalog, n_candidates) for sources with at least
    one candidate; ``resolved`` optionally holds (id, catalog) pairs that
    were already in a match table before this run.  Sources are fanned out
    to the catalogs with an exploded literal list, not a join.
    """
    fan = sources.select(source_id, "designation", "ra", "dec",
                         F.explode(F.array(*[F.lit(n) for n in catalogs])).alias("catalog"))
    out = fan.join(counts.select(source_id, "catalog", "n_candidates"), [source_id, "catalog"], "left")
    if resolved is not None:
        done = resolved.select(source_id, "catalog").distinct().withColumn("_done", F.lit(True))
        out = out.join(done, [source_id, "catalog"], "left")
    else:
        out = out.withColumn("_done", F.lit(None).cast("boolean"))
    n = F.coalesce(F.col("n_candidates"), F.lit(0)).cast("long")
    no_pos = F.col("ra").isNull() | F.col("dec").isNull()
    status = (F.when(no_pos, "no_position")
               .when(F.col("_done"), "already_resolved")
               .when(n > 0, "matched")
               .otherwise("no_data"))
    return out.select(source_id, "designation", "catalog", status.alias("status"),
                      F.when(no_pos, F.lit(0).cast("long")).otherwise(n).alias("n_candidates"))


def tagged_catalogs(catalogs: dict, ra: str = "_RAJ2000", dec: str = "_DEJ2000") -> DataFrame:
    """Union of several staged catalogs as (catalog, row_id, ra, dec, payload).

    ``catalogs`` maps a name to (DataFrame, payload column list); payloads
    of different lengths travel as one array of doubles in payload order.
    """
    out = None
    for name, (df, payload) in catalogs.items():
        t = df.select(F.lit(name).alias("_cat"), F.col("row_id").alias("_rid"),
                      F.col(ra).alias("_cra"), F.col(dec).alias("_cdec"),
                      F.array(*[F.col(c).cast("double") for c in payload]).alias("_payload"))
        out = t if out is None else out.unionByName(t)
    return out


def nearest_per_catalog(sources: DataFrame, catalogs: DataFrame, radius_arcsec: float = 1.0,
                        done: DataFrame | None = None) -> DataFrame:
    """Nearest row of every catalog for every source, in one cone join.

    ``sources`` has (_sid, _sdes, _sra, _sdec); ``catalogs`` comes from
    :func:`tagged_catalogs`; ``done`` optionally lists (_sid, _cat) pairs to
    skip.  Ties on separation go to the smaller payload, compared value by
    value with NULL and NaN last, then to the smaller row id.  Returns
    (_sid, _sdes, _cat, _rid, sep_arcsec, _payload, n_matches).
    """
    pairs = cone_join(sources, catalogs, radius_arcsec, "_sra", "_sdec", "_cra", "_cdec")
    if done is not None:
        pairs = pairs.join(done, ["_sid", "_cat"], "left_anti")
    key = F.transform("_payload", lambda v: F.struct(
        (v.isNull() | F.isnan(v)).alias("m"), F.when(v.isNull() | F.isnan(v), None).otherwise(v).alias("v")))
    best = F.min(F.struct(F.col("sep_arcsec").alias("_sep"), key.alias("_k"), F.col("_rid"),
                          F.col("_sdes"), F.col("_payload")))
    agg = pairs.groupBy("_sid", "_cat").agg(best.alias("_b"), F.count("*").alias("n_matches"))
    return agg.select("_sid", F.col("_b._sdes").alias("_sdes"), "_cat", F.col("_b._rid").alias("_rid"),
                      F.col("_b._sep").alias("sep_arcsec"), F.col("_b._payload").alias("_payload"),
                      "n_matches")
