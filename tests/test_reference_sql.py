"""The jobs against the reference SQL, over the smallest input tables and
the odd copy with nulls, repeated rows and repeated keys."""

import os

import pytest

from skyweave.plans import (catalog_jobs, counterpart_jobs, ingest_jobs, match_jobs, photometry_jobs,
                            report_jobs, review_jobs, vote_jobs)
from skyweave.plans.reference_sql import ORACLES

from .compare import diff, duck, spark_rows

MODULES = [catalog_jobs, counterpart_jobs, ingest_jobs, match_jobs, photometry_jobs, report_jobs, review_jobs,
           vote_jobs]


def _job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"{data_dir} is absent")
    df = _job(name)(spark, data_dir)
    got = spark_rows(df.select(*[f"`{c}`" for c in df.columns]))
    want = duck(data_dir).execute(ORACLES[name]).fetchall()
    problem = diff(got, want)
    assert not problem, problem
