from skyweave.plans import match_jobs, photometry_jobs, report_jobs
from skyweave.plans.publishing import publish_candidates
from skyweave.plans.run import CatalogRun


def test_candidate_catalog_agrees_with_the_jobs_it_sums_up(spark, data_root):
    folder = f"{data_root}/sf0.01"
    by_name = lambda job: {r["designation"]: r for r in job(spark, folder).collect()}
    excess, votes = by_name(photometry_jobs.select_excess_candidates), by_name(report_jobs.source_label_summary)
    stars, sed = by_name(photometry_jobs.fit_photosphere_excess), by_name(match_jobs.multi_catalog_sed)
    run = CatalogRun(spark, folder)
    first = publish_candidates(run)
    got = {r["designation"]: r for r in first.collect()}
    assert set(got) == {d for d in excess if d in sed and d in votes and votes[d]["top_label"] == "good"} and got
    for name, row in got.items():
        star, plx = stars.get(name), sed[name]["Plx"]
        assert (row["excess_sigma"], row["n_votes"], row["good_share"], row["n_catalogs"]) == (
            excess[name]["excess_sigma"], votes[name]["n_votes"], votes[name]["good_share"], sed[name]["n_catalogs"])
        assert (row["temperature"], row["w4_excess"]) == ((star["temperature"], star["w4_excess"]) if star else (None, None))
        assert row["distance_pc"] == (1000 / plx if plx and plx > 0 else None)
    # Readers of the first catalog keep it while a later run replaces it.
    again = publish_candidates(run)
    assert first.count() == again.count() == len(got) and first.inputFiles() != again.inputFiles()
