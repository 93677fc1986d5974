"""Cross-match jobs against the staged external catalogs."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyweave.functions.cleaning import strip_ws
from skyweave.functions.sky import named_position
from skyweave.operators import crossmatch
from skyweave.operators.pair_counts import pair_counts
from skyweave.plans.run import CatalogRun
from skyweave.plans.vote_jobs import find_orphan_subjects
from skyweave.schemas import CATALOGS, HIP, URAT, AIS, HIP_MAIN, IPHAS, CatalogSpec

SEP_DIGITS = 6


def cone_join_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staged urat row within one arcsecond of each stored source."""
    run = CatalogRun(spark, data_dir)
    p = run.pairs(URAT)
    return p.select(F.col("_sdes").alias("designation"), "row_id",
                    F.round("sep_arcsec", SEP_DIGITS).alias("sep_arcsec"))


def best_match_urat(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest staged urat row per source with any match within one arcsecond."""
    run = CatalogRun(spark, data_dir)
    b = run.best_matches(URAT)
    return b.select(F.col("_sdes").alias("designation"), "row_id",
                    F.round("sep_arcsec", SEP_DIGITS).alias("sep_arcsec"),
                    "n_matches", "pmRA", "Vmag")


def _enrich(spark: SparkSession, data_dir: str, spec: CatalogSpec) -> DataFrame:
    run = CatalogRun(spark, data_dir)
    batch = run.enrich(spec)
    counts = _counts(batch).withColumn("catalog", F.lit(spec.name))
    status = crossmatch.match_status(run.sources, counts, [spec.name])
    run.warehouse.overwrite(status, f"match_status_{spec.name}")
    return run.match_rows(spec).select("designation", *spec.payload)


def _counts(best: DataFrame) -> DataFrame:
    """Candidate counts per source from a best-match batch."""
    ref = "file_id" if "file_id" in best.columns else "_sid"
    return best.select(F.col(ref).alias("id"), F.col("n_matches").alias("n_candidates"))


def enrich_hip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parallax, proper motion and Hp magnitude from the nearest hip row."""
    return _enrich(spark, data_dir, HIP)


def enrich_urat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proper motion and B, V, g, r, i magnitudes from the nearest urat row."""
    return _enrich(spark, data_dir, URAT)


def enrich_ais(spark: SparkSession, data_dir: str) -> DataFrame:
    """Far and near ultraviolet magnitudes from the nearest ais row."""
    return _enrich(spark, data_dir, AIS)


def enrich_hip_main(spark: SparkSession, data_dir: str) -> DataFrame:
    """BT and VT magnitudes from the nearest hip_main row."""
    return _enrich(spark, data_dir, HIP_MAIN)


def enrich_iphas(spark: SparkSession, data_dir: str) -> DataFrame:
    """r, i and H-alpha magnitudes from the nearest iphas row."""
    return _enrich(spark, data_dir, IPHAS)


def _status_for(run: CatalogRun, specs) -> DataFrame:
    """Match status of a fresh run: candidate counts per source and catalog
    from one cone join against all catalogs."""
    from skyweave.operators.crossmatch import nearest_per_catalog, tagged_catalogs
    positions = run.positioned_sources().select(
        F.col("id").alias("_sid"), F.col("designation").alias("_sdes"),
        F.col("ra").alias("_sra"), F.col("dec").alias("_sdec"))
    cats = tagged_catalogs({s.name: (run.staged(s), list(s.payload)) for s in specs})
    best = nearest_per_catalog(positions, cats, specs[0].radius_arcsec)
    counts = best.select(F.col("_sid").alias("id"), F.col("_cat").alias("catalog"),
                         F.col("n_matches").alias("n_candidates"))
    return crossmatch.match_status(run.sources, counts, [s.name for s in specs])


def run_enrichments(run: CatalogRun, specs=CATALOGS) -> tuple[DataFrame, DataFrame]:
    """Run every enrichment into its match table; return (summary, status).

    Source positions are read once and all catalogs share one cone join.
    Each catalog skips the sources its table already holds and appends only
    new matches, so after a stop the same call resumes without duplicates.
    Sources already in a table before this run are reported as
    'already_resolved'.
    """
    before = None
    for spec in specs:
        run.warehouse.create_if_absent(spec.match_table, spec.match_schema())
        t = run.warehouse.read(spec.match_table, spec.match_schema()).select(
            F.col("file_id").alias("id"), F.lit(spec.name).alias("catalog"))
        before = t if before is None else before.unionByName(t)
    resolved = run.warehouse.overwrite(before.distinct(), "_resolved")
    batches = run.enrich_many(list(specs))
    counts = None
    for name, b in batches.items():
        c = _counts(b).withColumn("catalog", F.lit(name))
        counts = c if counts is None else counts.unionByName(c)
    status = run.warehouse.overwrite(
        crossmatch.match_status(run.sources, counts, [s.name for s in specs], resolved),
        "match_status")
    ids = run.positioned_sources().select(F.col("id").alias("file_id"))
    tagged = None
    for spec in specs:
        t = (run.warehouse.read(spec.match_table, spec.match_schema())
             .select("file_id", F.lit(spec.name).alias("catalog")))
        tagged = t if tagged is None else tagged.unionByName(t)
    matched = tagged.join(ids, "file_id").groupBy("catalog").agg(
        F.count_distinct("file_id").alias("matched"))
    n_sources = ids.count()
    names = run.spark.createDataFrame([(s.name, i) for i, s in enumerate(specs)],
                                      "catalog string, _k int")
    summary = (names.join(matched, "catalog", "left")
               .select("catalog", F.lit(n_sources).cast("long").alias("sources"),
                       F.coalesce("matched", F.lit(0)).cast("long").alias("matched"), "_k")
               .withColumn("no_data", F.col("sources") - F.col("matched"))
               .orderBy("_k").drop("_k"))
    return summary, status


def relink_subjects_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subjects with an unknown source name, linked to the source at the position in the name.

    The nearest source within one arcsecond wins, the smaller name if equally near.
    """
    run = CatalogRun(spark, data_dir)
    unknown = find_orphan_subjects(run).where(F.col("status") == "unknown")
    ra, dec = named_position(strip_ws("wise_id"))
    # Stored, or Spark would repeat the parsing of each name for every coordinate.
    lost = run.warehouse.overwrite(
        unknown.select("line_id", "ddid", "wise_id", ra.alias("_ra"), dec.alias("_dec")).where("_ra is not null"),
        "_unlinked_subjects")
    pairs = crossmatch.cone_join(lost, run.positioned_sources().select("designation", "ra", "dec"), 1.0,
                                 "_ra", "_dec", "ra", "dec")
    nearest = F.min(F.struct("sep_arcsec", "designation")).alias("_n")
    return pairs.groupBy("line_id", "ddid", "wise_id").agg(nearest).select(
        "line_id", "ddid", "wise_id", "_n.designation", F.round("_n.sep_arcsec", SEP_DIGITS).alias("sep_arcsec"))


def enrich_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """All five enrichments as one resumable job, with a per-catalog summary."""
    run = CatalogRun(spark, data_dir)
    summary, _ = run_enrichments(run)
    return summary


def match_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source and catalog: matched, no_data or no_position, with candidate counts."""
    run = CatalogRun(spark, data_dir)
    return _status_for(run, CATALOGS).drop("id")


def multi_catalog_sed(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide photometry row per source from its own bands and all five matches."""
    run = CatalogRun(spark, data_dir)
    wanted = {"hip": ["Plx", "Hpmag"], "urat": ["Bmag", "Vmag", "gmag", "rmag", "imag"],
              "ais": ["FUV", "NUV"], "hip_main": ["BTmag", "VTmag"], "iphas": ["r", "i", "ha"]}
    out = run.sources.select("id", "designation", "w1mpro", "w4mpro", "k_m_2mass")
    flags = []
    run.enrich_many(list(CATALOGS))
    for spec in CATALOGS:
        m = (run.warehouse.read(spec.match_table, spec.match_schema())
             .select(F.col("file_id").alias("id"), *wanted[spec.name],
                     F.lit(1).alias(f"_has_{spec.name}")))
        out = out.join(m, "id", "left")
        flags.append(F.coalesce(F.col(f"_has_{spec.name}"), F.lit(0)))
    n = flags[0]
    for f in flags[1:]:
        n = n + f
    cols = ["designation", "w1mpro", "w4mpro", "k_m_2mass", "Plx", "Hpmag", "Bmag", "Vmag",
            "gmag", "rmag", "imag", "FUV", "NUV", "BTmag", "VTmag", "r", "i", "ha"]
    return out.select(*cols, n.cast("int").alias("n_catalogs"))


def high_proper_motion_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sources whose urat match moves faster than 25 mas/yr."""
    run = CatalogRun(spark, data_dir)
    run.enrich(URAT)
    m = run.match_rows(URAT).where(F.col("pmRA").isNotNull() & F.col("pmDE").isNotNull())
    pm = F.sqrt(F.col("pmRA") ** 2 + F.col("pmDE") ** 2)
    return m.select("designation", "pmRA", "pmDE", pm.alias("pm_total")) \
            .where(F.col("pm_total") > 25)


def match_rate_by_latitude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match rate of each catalog per ten-degree band of galactic latitude."""
    run = CatalogRun(spark, data_dir)
    st = _status_for(run, CATALOGS).where(F.col("status") != "no_position")
    glat = run.sources.select("id", "glat").where(F.col("glat").isNotNull())
    lo = (F.floor(F.col("glat").cast("double") / 10) * 10).cast("int")
    g = (st.join(glat, "id").groupBy("catalog", lo.alias("lo"))
           .agg(F.count("*").alias("n_sources"),
                F.sum(F.when(F.col("status") == "matched", 1).otherwise(0)).cast("long")
                .alias("n_matched")))
    return g.withColumn("rate", F.col("n_matched") / F.col("n_sources"))


def dedupe_staged_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged urat rows that repeat another row under a new row id."""
    from skyweave.operators.catalog_quality import duplicate_rows
    run = CatalogRun(spark, data_dir)
    return duplicate_rows(run.staged(URAT), "row_id")


def nearest_neighbor_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each source's nearest other source within five arcminutes."""
    from skyweave.operators.neighbors import nearest_neighbors
    run = CatalogRun(spark, data_dir)
    return nearest_neighbors(run.positioned_sources(), 300.0)


def friends_of_friends_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of sources linked by chains of neighbours within five arcminutes."""
    from skyweave.operators.neighbors import friends_of_friends
    run = CatalogRun(spark, data_dir)
    return friends_of_friends(run.positioned_sources(), 300.0)


# Upper edges in degrees of the scales at which clustering is measured.
CLUSTERING_SCALES = [0.01 * 2 ** i for i in range(10)]


def sky_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many pairs of sources lie at each angular scale, against an even spread over the sky."""
    sources = CatalogRun(spark, data_dir).positioned_sources()
    n = sources.count()
    # The share of the sphere within an angle is the squared sine of half of it.
    within = [0.0, *(math.sin(math.radians(edge) / 2) ** 2 for edge in CLUSTERING_SCALES)]
    scales = spark.createDataFrame([(i, edge, n * (n - 1) / 2 * (within[i + 1] - within[i]))
                                    for i, edge in enumerate(CLUSTERING_SCALES)], "bin int, upper_deg double, expected double")
    n_pairs = F.coalesce("n_pairs", F.lit(0))
    return scales.join(pair_counts(sources, CLUSTERING_SCALES), "bin", "left").select(
        "bin", "upper_deg", n_pairs.alias("n_pairs"), "expected",
        F.when(F.col("expected") > 0, n_pairs / F.col("expected") - 1).alias("clustering"))


def match_separation_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far best matches lie from their sources, per catalog.

    One row per (catalog, bin) with bin = floor(10 * separation) / 10
    arcseconds of each source's nearest match within one arcsecond: the
    number of sources and their mean separation.  A profile that stays flat
    up to the radius points to chance matches; one that falls off points to
    real counterparts.
    """
    run = CatalogRun(spark, data_dir)
    out = None
    for spec in CATALOGS:
        b = run.best_matches(spec).select(F.lit(spec.name).alias("catalog"), "sep_arcsec")
        out = b if out is None else out.unionByName(b)
    bin_ = (F.floor(F.col("sep_arcsec") * 10) / 10).alias("bin_arcsec")
    return out.groupBy("catalog", bin_).agg(F.count("*").alias("n_sources"),
                                           F.avg("sep_arcsec").alias("mean_sep_arcsec"))
