"""Jobs without reference SQL, checked against other jobs over the small tables."""

import json
import math
import os

import pytest
from pyspark.sql import functions as F

from skyweave.plans import match_jobs, vote_jobs
from skyweave.plans.run import CatalogRun


@pytest.fixture(scope="module")
def small(data_root):
    path = os.path.join(data_root, "sf0.001")
    if not os.path.isdir(path):
        pytest.skip("sf0.001 is absent")
    return path


def test_separation_profile_bins_the_best_matches(spark, small):
    prof = match_jobs.match_separation_profile(spark, small).where(F.col("catalog") == "urat")
    best = match_jobs.best_match_urat(spark, small).collect()
    want = {}
    for r in best:
        b = math.floor(r["sep_arcsec"] * 10) / 10
        want[b] = want.get(b, 0) + 1
    got = {round(r["bin_arcsec"], 1): r["n_sources"] for r in prof.collect()}
    assert sum(got.values()) == len(best)
    assert set(got) <= {round(b, 1) for b in want} | {round(b - 0.1, 1) for b in want}


def test_top_subjects_sketch_is_close_to_exact(spark, small):
    est = {r["ddid"]: r["est_lines"] for r in vote_jobs.approx_top_subjects(spark, small).collect()}
    from skyweave.plans.run import CatalogRun
    votes = CatalogRun(spark, small).votes
    total = votes.count()
    exact = {r["ddid"]: r["count"] for r in votes.groupBy("ddid").count().collect()}
    heavy = [d for d, n in exact.items() if n > 0.01 * total]
    assert set(heavy) <= set(est) and len(est) >= min(20, len(exact))
    for d, e in est.items():
        assert e <= exact[d] + 0.001 * total and exact[d] - e <= 0.001 * total


def test_distinct_voters_estimate_within_five_percent(spark, small):
    from skyweave.plans.run import CatalogRun
    votes = CatalogRun(spark, small).votes.where(F.col("user_name").isNotNull())
    exact = {r["ddid"]: r["n"] for r in
             votes.groupBy("ddid").agg(F.count_distinct("user_name").alias("n")).collect()}
    got = {r["ddid"]: r["n_voters"] for r in vote_jobs.approx_distinct_voters(spark, small).collect()}
    assert set(got) == set(exact)
    for d, n in exact.items():
        assert abs(got[d] - n) <= 0.05 * n


def test_quantiles_rank_error(spark, small):
    from skyweave.plans.photometry_jobs import approx_magnitude_quantiles
    from skyweave.plans.run import CatalogRun
    q = approx_magnitude_quantiles(spark, small).collect()
    src = CatalogRun(spark, small).sources
    for r in q:
        vals = sorted(x[0] for x in src.select(r["column_name"]).collect() if x[0] is not None)
        n = len(vals)
        lo = sum(v < r["value"] for v in vals)
        hi = sum(v <= r["value"] for v in vals)
        target = r["p"] * n
        assert lo - 0.001 * n - 1 <= target <= hi + 0.001 * n + 1


def test_enrichment_resumes_and_reruns_without_duplicates(spark, small):
    from skyweave.plans.run import CatalogRun
    from skyweave.schemas import CATALOGS, URAT
    run = CatalogRun(spark, small)
    run.enrich(URAT)                      # a run that stopped after one catalog
    first, _ = match_jobs.run_enrichments(run)
    second, status = match_jobs.run_enrichments(run)
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, second.collect()))
    fresh = CatalogRun(spark, small)
    for spec in CATALOGS:
        stored = run.warehouse.read(spec.match_table, spec.match_schema())
        assert stored.count() == stored.select("file_id").distinct().count()
        want = fresh.best_matches(spec).count()
        assert stored.count() == want
    resolved = status.where(F.col("status") == "already_resolved").count()
    assert resolved == sum(r["matched"] for r in second.collect())


@pytest.mark.parametrize("job_name", ["build_source_catalog", "composite_report", "cone_join_pairs"])
def test_results_do_not_depend_on_partition_count(spark, small, job_name):
    from skyweave.plans import catalog_jobs, report_jobs
    job = {"build_source_catalog": catalog_jobs.build_source_catalog,
           "composite_report": report_jobs.composite_report,
           "cone_join_pairs": match_jobs.cone_join_pairs}[job_name]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(sorted(tuple(r) for r in job(spark, small).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_ingest_refuses_a_filled_table_unless_asked(spark, small):
    from skyweave.plans.run import CatalogRun
    from skyweave.sinks.tables import RejectedLinesError, TableNotEmptyError
    run = CatalogRun(spark, small)
    n = run.store_subjects().count()
    with pytest.raises(TableNotEmptyError):
        run.store_subjects()
    assert run.store_subjects(allow_append=True).count() == 2 * n
    rejects = run.warehouse.read("subject_rejects").count()
    if rejects:
        with pytest.raises(RejectedLinesError):
            CatalogRun(spark, small).store_subjects(strict=True)


def test_a_stopped_run_is_taken_up_again(spark, small):
    from skyweave.plans.match_jobs import run_enrichments
    from skyweave.plans.run import CatalogRun
    from skyweave.schemas import CATALOGS
    from skyweave.session import new_work_dir
    folder = new_work_dir(spark, "stopped")
    first = CatalogRun(spark, small, folder)
    first.enrich_many(list(CATALOGS[:2]))
    again = CatalogRun(spark, small, folder)
    summary, _ = run_enrichments(again)
    whole, _ = run_enrichments(CatalogRun(spark, small))
    assert sorted(map(tuple, summary.collect())) == sorted(map(tuple, whole.collect()))
    for spec in CATALOGS:
        ids = [r[0] for r in again.warehouse.read(spec.match_table).select("file_id").collect()]
        assert len(ids) == len(set(ids))
    with pytest.raises(ValueError):
        CatalogRun(spark, small + "/other", folder)


def test_loading_all_tables_twice_adds_nothing(spark, small):
    from skyweave.plans.ingest_jobs import load_all_tables
    from skyweave.plans.run import CatalogRun
    from skyweave.schemas import stored_tables
    from skyweave.session import new_work_dir
    folder = new_work_dir(spark, "all")
    run = CatalogRun(spark, small, folder)
    # Rows that a stopped load left behind without finishing the table.
    (CatalogRun(spark, small).sources.where("id % 3 = 0").write
     .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(run.warehouse.path("sed")))
    assert not run.warehouse.finished("sed")
    once = sorted(map(tuple, load_all_tables(spark, small, folder).collect()))
    assert once == sorted(map(tuple, load_all_tables(spark, small, folder).collect()))
    assert once == sorted(map(tuple, load_all_tables(spark, small).collect()))
    assert {name: n for name, n, _ in once}["subjects"] == run.subjects.count() and len(once) == 8
    for name in stored_tables():
        ids = run.warehouse.read(name).select("id")
        assert ids.where("id is null").isEmpty() and ids.distinct().count() == ids.count()


def test_a_later_dump_keeps_stored_rows_and_ids(spark, small):
    from skyweave.plans.run import CatalogRun
    run = CatalogRun(spark, small)
    parts = [[run.raw(t).where(f"line_id % 2 = {i}").select("line_id", "doc") for t in ("subject_docs", "vote_docs")]
             for i in (1, 0)]
    first = [sorted(map(tuple, t.select("id", "line_id").collect())) for t in run.add_dump(*parts[0])]
    run.add_dump(*parts[1])
    for before, table in zip(first, run.add_dump(*parts[1])):
        after = sorted(map(tuple, table.select("id", "line_id").collect()))
        assert after[:len(before)] == before and len({i for i, _ in after}) == len(after) > len(before)
        assert all(line % 2 == 0 for _, line in after[len(before):])


def test_ids_stay_distinct_over_appends(spark, small):
    from skyweave.plans.run import CatalogRun
    run = CatalogRun(spark, small)
    for store in (run.store_subjects, run.store_classifications):
        store()
        rows = store(allow_append=True)
        assert rows.select("id").distinct().count() == rows.count()


@pytest.mark.parametrize("name", ["ingest_votes", "load_all_tables"])
def test_loads_take_line_ids_that_lie_far_apart(spark, small, scratch, name):
    from skyweave.plans import ingest_jobs
    for table in os.listdir(small):
        rows = spark.read.parquet(f"{small}/{table}")
        if table == "vote_docs.parquet":
            first = rows.agg(F.min("line_id")).first()[0]
            rows = rows.withColumn("line_id", (F.col("line_id") - first) * 10 ** 14)
        rows.write.parquet(f"{scratch}/{table}")
    job = getattr(ingest_jobs, name)
    rows = lambda folder: sorted(map(repr, job(spark, folder).drop("line_id").collect()))
    assert rows(scratch) == rows(small)


def test_later_subjects_take_line_ids_that_lie_far_apart(spark, scratch):
    # Made-up subjects, one at each end of the line ids that fit.
    doc = lambda ddid: json.dumps({"_id": {"$oid": ddid}, "state": "active", "metadata": {"wise_id": "J"}, "location": {}})
    load = lambda *rows: spark.createDataFrame(rows, "line_id long, doc string")
    run = CatalogRun(spark, scratch)
    run.add_subjects(load((0, doc("a")), (6 * 10 ** 18, doc("b"))))
    rows = run.add_subjects(load((1, doc("c")), (6 * 10 ** 18 + 1, doc("d")))).orderBy("id").collect()
    assert {r["ddid"] for r in rows[:2]} == {"a", "b"} and {r["ddid"] for r in rows[2:]} == {"c", "d"}
    assert len({r["id"] for r in rows}) == 4
